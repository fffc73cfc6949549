"""Jobs over the saved model catalog and the node tables of saved forests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.operators import evaluation as ev
from arrondi.operators import forests as fo
from arrondi.operators.panel import PANEL_KEYS, PANEL_MEDIANS
from arrondi.plans.features import forest_panel
from arrondi.sources.tables import read_table

# Every numeric column of the model panel a saved tree may test.
PANEL_FEATURES = (
    "code_postal", "year", "month", *PANEL_MEDIANS, "longitude", "latitude", "geo_cluster",
    "transaction_count", "total_transactions_train", "market_activity_ratio", "historical_tx_count",
)
FOREST_KINDS = ("random_forest", "custom_forest")


def split_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved forest and feature, the averaged share of rows reaching the feature's splits."""
    return fo.split_importance(read_table(spark, base_dir, "forest_nodes"))


def rank_features(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ten features of each saved forest by split importance."""
    return fo.rank_features(split_importance(spark, base_dir), k)


def load_model_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest readable bundle of each model family, or the family marked unavailable."""
    return fo.pick_bundles(read_table(spark, base_dir, "model_catalog"))


def readable_forests(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog = read_table(spark, base_dir, "model_catalog")
    return catalog.where(F.col("model_kind").isin(list(FOREST_KINDS)) & (F.col("artifact_status") == "ok")).select("model_id")


def score_saved_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each readable saved forest's prediction for every panel cell of both splits."""
    nodes = read_table(spark, base_dir, "forest_nodes").join(F.broadcast(readable_forests(spark, base_dir)), "model_id", "left_semi")
    scored = fo.score_forests(forest_panel(spark, base_dir), nodes, PANEL_FEATURES, PANEL_KEYS)
    return scored.select("model_id", *PANEL_KEYS, F.col("predicted").alias("predicted_price_m2"))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and test error measures of every readable saved forest on the same panel."""
    scored = score_saved_forest(spark, base_dir)
    actual = forest_panel(spark, base_dir).select(*PANEL_KEYS, F.col("price_per_sqrtm").alias("actual_price_m2"))
    res = scored.join(actual, list(PANEL_KEYS)).withColumn("error", F.col("predicted_price_m2") - F.col("actual_price_m2"))
    return ev.regression_metrics(res.where(F.col("predicted_price_m2").isNotNull())).select(
        "model_id", "split", "n_rows", "mae", "rmse", "r2"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

SPLIT_IMPORTANCE_SQL = """
WITH t AS (SELECT model_id, count(DISTINCT tree) AS trees FROM forest_nodes GROUP BY model_id),
c AS (SELECT model_id, tree, feature, sum(n_samples) AS credit FROM forest_nodes WHERE feature IS NOT NULL GROUP BY ALL),
s AS (SELECT *, credit / sum(credit) OVER (PARTITION BY model_id, tree) AS share FROM c)
SELECT s.model_id, s.feature, sum(share) / any_value(t.trees) AS importance FROM s JOIN t USING (model_id) GROUP BY ALL
"""

RANK_FEATURES_SQL = f"""
SELECT model_id, CAST(rk AS INT) AS rank, feature, importance FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS rk FROM ({SPLIT_IMPORTANCE_SQL})
) WHERE rk <= 10
"""

LOAD_MODEL_BUNDLES_SQL = """
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS rk FROM model_catalog
  WHERE artifact_status = 'ok' AND artifact_path IS NOT NULL
)
SELECT n.model_name, ok.model_id, ok.version, ok.artifact_path, ok.model_id IS NOT NULL AS available
FROM (SELECT DISTINCT model_name FROM model_catalog) n LEFT JOIN ok ON n.model_name = ok.model_name AND ok.rk = 1
"""
