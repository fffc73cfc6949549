"""Evaluation jobs over scored panel cells: current scores, residuals and error reports.

Scoring runs are merged into one current score per model and cell (latest wins);
every report reads the residuals of those current scores.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.functions.columns import round_even
from arrondi.operators import evaluation as ev
from arrondi.plans.cache import stored
from arrondi.session import cut_lineage, work_path
from arrondi.sources.export import export_csv_per_group, position_in_order
from arrondi.sources.tables import read_table

# The postal codes 75001 to 75020 and the years offered by default in the report filters.
DEFAULT_ZONES = tuple(range(75001, 75021))
DEFAULT_YEARS = (2024, 2025)
# Training cells of one partition.
FIT_ROWS = 1_000_000


def latest_scores_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current score table: every scoring run merged, written once per session."""
    return stored(spark, "current_scores", base_dir, lambda: ev.upsert_latest(None, read_table(spark, base_dir, "scored_panels")))


def latest_panel_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current score per model and panel cell: the latest scoring run wins."""
    return latest_scores_table(spark, base_dir)


def residuals_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.residuals(latest_scores_table(spark, base_dir))


def test_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return residuals_frame(spark, base_dir).where(F.col("split") == "test")


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of every current score with a prediction."""
    return residuals_frame(spark, base_dir)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R2 per model and split."""
    return ev.regression_metrics(residuals_frame(spark, base_dir))


def error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline error figures of each model on its test cells."""
    return ev.error_summary(test_residuals(spark, base_dir))


def error_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and postal code: test-cell count and mean actual, predicted and errors."""
    return ev.error_by(test_residuals(spark, base_dir), ["model_id", "code_postal"])


def error_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and month: test-cell count and mean actual, predicted and errors, in time order."""
    return ev.error_by(test_residuals(spark, base_dir), ["model_id", "year_month"]).orderBy("model_id", "year_month")


def error_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Signed test errors of each model in equal-width bins."""
    return ev.error_histogram(test_residuals(spark, base_dir), bins)


def prediction_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common axis range of actual and predicted prices per model and split."""
    return ev.prediction_range(residuals_frame(spark, base_dir))


def extreme_predictions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten best and ten worst test predictions of each model."""
    return ev.extreme_predictions(test_residuals(spark, base_dir), k)


def top_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, the 20 zones with the largest mean test error and the 15 with the most test cells."""
    return ev.top_zones(error_by_zone(spark, base_dir))


def filter_results(spark: SparkSession, base_dir: str, zones: Sequence[int] = DEFAULT_ZONES,
                   years: Sequence[int] = DEFAULT_YEARS, max_abs_pct_error: float = 100.0) -> DataFrame:
    """Residual rows of the chosen zones and years within the percentage-error limit."""
    return ev.filter_results(residuals_frame(spark, base_dir), zones, years, max_abs_pct_error)


def distinct_filter_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct postal codes and years of the scored cells."""
    return ev.distinct_values(read_table(spark, base_dir, "scored_panels"), ["code_postal", "year"]).select(
        "kind", F.col("value").cast("int")
    )


EXPORT_COLUMNS = ("code_postal", "year_month", "actual_price_m2", "predicted_price_m2", "abs_error", "abs_pct_error")


def export_report_csv(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write each model's rounded, sorted test results to ``<name>_v<version>_predictions.csv``.

    Returns the written rows with the model id and their line number in the file.
    """
    folder = folder or work_path(spark, "report_csv")
    catalog = read_table(spark, base_dir, "model_catalog").select("model_id", "model_name", "version")
    rows = test_residuals(spark, base_dir).join(F.broadcast(catalog), "model_id", "inner").select(
        "model_id", "model_name", "version", "code_postal", "year_month",
        *[round_even(c, 2).alias(c) for c in ("actual_price_m2", "predicted_price_m2", "abs_error", "abs_pct_error")],
    )
    order = [F.col("abs_error").desc_nulls_last(), F.col("code_postal").asc(), F.col("year_month").asc()]
    file_name = F.concat(F.col("model_name"), F.lit("_v"), F.col("version").cast("string"), F.lit("_predictions.csv"))
    export_csv_per_group(rows, folder, file_name, EXPORT_COLUMNS, order)
    return position_in_order(rows, ["model_id"], order).select("model_id", "position", *EXPORT_COLUMNS)


def _chosen(rows: DataFrame, zones: Sequence[int] | None, years: Sequence[int] | None, max_abs_pct_error: float | None) -> DataFrame:
    """Rows that pass the filters that are on; None turns a filter off."""
    if zones is not None:
        rows = rows.where(F.col("code_postal").isin(list(zones)))
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    if max_abs_pct_error is not None:
        rows = rows.where(F.col("abs_pct_error") <= max_abs_pct_error)
    return rows


def evaluation_report(spark: SparkSession, base_dir: str, folder: str | None = None, zones: Sequence[int] | None = None,
                      years: Sequence[int] | None = None, max_abs_pct_error: float | None = None) -> DataFrame:
    """The whole report job: every table is written under ``folder``; returns one line per table.

    Headline metrics cover all residuals. The other reports cover the given postal codes, years
    and percentage errors; without a filter they cover all residuals too.
    """
    folder = folder or work_path(spark, "evaluation_report")
    res = stored(spark, "report_residuals", base_dir, lambda: residuals_frame(spark, base_dir))
    filtered = _chosen(res, zones, years, max_abs_pct_error)
    test = filtered.where(F.col("split") == "test")
    zones = ev.error_by(test, ["model_id", "code_postal"])
    reports = {
        "regression_metrics": ev.regression_metrics(res),
        "error_summary": ev.error_summary(res.where(F.col("split") == "test")),
        "filtered_residuals": filtered,
        "error_by_zone": zones,
        "error_by_period": ev.error_by(test, ["model_id", "year_month"]),
        "error_histogram": ev.error_histogram(test),
        "prediction_range": ev.prediction_range(filtered),
        "extreme_predictions": ev.extreme_predictions(test),
        "top_zones": ev.top_zones(zones),
    }
    lines = []
    for name, table in reports.items():
        path = os.path.join(folder, name)
        table.write.parquet(path)
        lines.append((name, spark.read.parquet(path).count(), path))
    export_report_csv(spark, base_dir, os.path.join(folder, "csv"))
    return spark.createDataFrame(lines, "report string, rows bigint, path string")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

LATEST_PANEL_SCORES_SQL = """
SELECT score_id, model_id, split, code_postal, year, month, actual_price_m2, predicted_price_m2, transaction_count,
       scored_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, split, code_postal, year, month
                               ORDER BY scored_at DESC, score_id) AS rk
  FROM scored_panels
) WHERE rk = 1
"""

RESIDUALS_SQL = f"""
SELECT model_id, split, code_postal, year, month, printf('%04d-%02d', year, month) AS year_month,
       actual_price_m2, predicted_price_m2, predicted_price_m2 - actual_price_m2 AS error,
       abs(predicted_price_m2 - actual_price_m2) AS abs_error,
       CASE WHEN actual_price_m2 <> 0 THEN (predicted_price_m2 - actual_price_m2) / actual_price_m2 * 100 END AS pct_error,
       abs(CASE WHEN actual_price_m2 <> 0 THEN (predicted_price_m2 - actual_price_m2) / actual_price_m2 * 100 END)
         AS abs_pct_error
FROM ({LATEST_PANEL_SCORES_SQL}) WHERE predicted_price_m2 IS NOT NULL
"""

TEST_RESIDUALS_SQL = f"SELECT * FROM ({RESIDUALS_SQL}) WHERE split = 'test'"

REGRESSION_METRICS_SQL = f"""
SELECT model_id, split, count(*) AS n_rows, avg(abs_error) AS mae, avg(error * error) AS mse,
       sqrt(avg(error * error)) AS rmse,
       CASE WHEN var_pop(actual_price_m2) * count(*) <> 0
            THEN 1 - sum(error * error) / (var_pop(actual_price_m2) * count(*)) END AS r2
FROM ({RESIDUALS_SQL}) GROUP BY model_id, split
"""

ERROR_SUMMARY_SQL = f"""
SELECT model_id, count(*) AS n_rows, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse,
       avg(abs_error) AS mean_abs_error, quantile_cont(abs_error, 0.5) AS median_abs_error,
       min(abs_error) AS min_abs_error, max(abs_error) AS max_abs_error,
       quantile_cont(abs_error, 0.9) AS p90_abs_error, avg(abs_pct_error) AS mape,
       quantile_cont(abs_pct_error, 0.5) AS median_abs_pct_error
FROM ({TEST_RESIDUALS_SQL}) GROUP BY model_id
"""

_ERROR_MEANS = """count(*) AS n_rows, avg(actual_price_m2) AS mean_actual, avg(predicted_price_m2) AS mean_predicted,
       avg(error) AS mean_error, avg(abs_error) AS mean_abs_error, avg(abs_pct_error) AS mean_abs_pct_error"""

ERROR_BY_ZONE_SQL = f"SELECT model_id, code_postal, {_ERROR_MEANS} FROM ({TEST_RESIDUALS_SQL}) GROUP BY ALL"

ERROR_BY_PERIOD_SQL = f"SELECT model_id, year_month, {_ERROR_MEANS} FROM ({TEST_RESIDUALS_SQL}) GROUP BY ALL ORDER BY 1, 2"

ERROR_HISTOGRAM_SQL = f"""
WITH r AS ({TEST_RESIDUALS_SQL}),
g AS (SELECT model_id, min(error) AS lo, max(error) AS hi, (max(error) - min(error)) / 50 AS w FROM r GROUP BY model_id),
b AS (SELECT g.*, unnest(range(1, 51)) AS bin FROM g),
e AS (SELECT b.*, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end FROM b)
SELECT e.model_id, CAST(e.bin AS INT) AS bin, e.bin_start, e.bin_end,
       (SELECT count(*) FROM r WHERE r.model_id = e.model_id AND (
          (e.w = 0 AND e.bin = 1)
          OR (e.w <> 0 AND r.error >= e.bin_start AND r.error < e.bin_end)
          OR (e.w <> 0 AND e.bin = 50 AND r.error >= e.bin_end))) AS count
FROM e
"""

PREDICTION_RANGE_SQL = f"""
SELECT model_id, split, least(min(actual_price_m2), min(predicted_price_m2)) AS low,
       greatest(max(actual_price_m2), max(predicted_price_m2)) AS high
FROM ({RESIDUALS_SQL}) GROUP BY ALL
"""

EXTREME_PREDICTIONS_SQL = f"""
WITH r AS ({TEST_RESIDUALS_SQL}),
k AS (
  SELECT 'best' AS kind, *, row_number() OVER (PARTITION BY model_id ORDER BY abs_error, code_postal, year_month) AS rk
  FROM r
  UNION ALL
  SELECT 'worst', *, row_number() OVER (PARTITION BY model_id ORDER BY abs_error DESC, code_postal, year_month) FROM r
)
SELECT model_id, kind, CAST(rk AS INT) AS rank, code_postal, year_month,
       round_even(actual_price_m2 * 100, 0) / 100 AS actual_price_m2,
       round_even(predicted_price_m2 * 100, 0) / 100 AS predicted_price_m2,
       round_even(abs_error * 100, 0) / 100 AS abs_error, round_even(abs_pct_error * 100, 0) / 100 AS abs_pct_error
FROM k WHERE rk <= 10
"""

TOP_ZONES_SQL = f"""
WITH z AS ({ERROR_BY_ZONE_SQL}),
k AS (
  SELECT 'by_error' AS ranking, *, row_number() OVER (PARTITION BY model_id ORDER BY mean_abs_error DESC, code_postal) AS rk
  FROM z
  UNION ALL
  SELECT 'by_count', *, row_number() OVER (PARTITION BY model_id ORDER BY n_rows DESC, mean_abs_error DESC, code_postal)
  FROM z
)
SELECT model_id, ranking, CAST(rk AS INT) AS rank, code_postal, n_rows, mean_actual, mean_predicted, mean_abs_error
FROM k WHERE (ranking = 'by_error' AND rk <= 20) OR (ranking = 'by_count' AND rk <= 15)
"""

FILTER_RESULTS_SQL = f"""
SELECT * FROM ({RESIDUALS_SQL})
WHERE code_postal BETWEEN 75001 AND 75020 AND year IN (2024, 2025) AND abs_pct_error <= 100
"""

DISTINCT_FILTER_VALUES_SQL = """
SELECT DISTINCT 'code_postal' AS kind, code_postal AS value FROM scored_panels
UNION ALL SELECT DISTINCT 'year', year FROM scored_panels
ORDER BY 1, 2
"""

EXPORT_REPORT_CSV_SQL = f"""
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY abs_error DESC NULLS LAST, code_postal, year_month)
         AS INT) AS position,
       code_postal, year_month, actual_price_m2, predicted_price_m2, abs_error, abs_pct_error
FROM (
  SELECT r.model_id, r.code_postal, r.year_month,
         round_even(actual_price_m2 * 100, 0) / 100 AS actual_price_m2,
         round_even(predicted_price_m2 * 100, 0) / 100 AS predicted_price_m2,
         round_even(abs_error * 100, 0) / 100 AS abs_error, round_even(abs_pct_error * 100, 0) / 100 AS abs_pct_error
  FROM ({TEST_RESIDUALS_SQL}) r JOIN model_catalog USING (model_id)
)
"""


def mean_panel_app_report(spark: SparkSession, base_dir: str, zones: Sequence[int] | None = None,
                          years: Sequence[int] | None = None, max_abs_pct_error: float | None = None) -> DataFrame:
    """Actual and predicted mean price of every postal code and month, by a forest saved and loaded again.

    A random forest learns the train cells' unit price from the panel's other means, postal
    code, year and month. Headline figures, test errors by postal code and month, the best and
    worst five test predictions and the test cells as CSV are written beside the model, the
    latter ones for the chosen postal codes, years and errors. Returns one row per cell.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    from arrondi.functions.columns import residual_columns
    from arrondi.plans.features import monthly_mean_panel, stratified_split

    target = "price_per_sqrtm"
    cells = monthly_mean_panel(spark, base_dir).join(stratified_split(spark, base_dir), ["code_postal", "annee_mois"])
    means = [c for c in cells.columns if c not in ("code_postal", "annee_mois", "split", target, "valeur_fonciere")]
    features = [*means, "zone", "year", "month"]
    cells = cells.withColumns({
        "zone": F.col("code_postal").cast("double"),
        "year": F.substring("annee_mois", 1, 4).cast("double"),
        "month": F.substring("annee_mois", 6, 2).cast("double"),
    })
    filled = [f"{c}_filled" for c in features]
    forest = RandomForestRegressor(labelCol=target, numTrees=100, maxDepth=10, seed=42)
    steps = [Imputer(strategy="median", inputCols=features, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"), forest]
    # A written table in one order and partitioning, so that a seed draws the same rows each time.
    cells = cut_lineage(cells, "mean_panel_cells")
    train = cells.where((F.col("split") == "train") & F.col(target).isNotNull())
    train = train.repartitionByRange(math.ceil((train.count() + 1) / FIT_ROWS), "code_postal", "annee_mois")
    folder = work_path(spark, "mean_panel_report")
    Pipeline(stages=steps).fit(train.sortWithinPartitions("code_postal", "annee_mois")).save(f"{folder}/model")
    scored = PipelineModel.load(f"{folder}/model").transform(cells)
    scored = scored.withColumnsRenamed({target: "actual_price_m2", "prediction": "predicted_price_m2"}).withColumns(residual_columns(pct_digits=2))
    columns = ["code_postal", "annee_mois", "split", "actual_price_m2", "predicted_price_m2", "error", "abs_error", "pct_error", "abs_pct_error"]
    scored.select(*columns, F.col("year").cast("int").alias("year")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    ev.regression_metrics(cells, ["split"]).write.parquet(f"{folder}/headline")
    test = _chosen(cells.where("split = 'test'"), zones, years, max_abs_pct_error)
    mean_errors = [F.count("*").alias("n_rows"), F.avg("abs_error").alias("mae"), F.avg("error").alias("mean_error")]
    for key in ("code_postal", "annee_mois"):
        test.groupBy(key).agg(*mean_errors).write.parquet(f"{folder}/by_{key}")
    for name, order in (("best", F.col("abs_error").asc_nulls_last()), ("worst", F.col("abs_error").desc_nulls_last())):
        test.orderBy(order, "code_postal", "annee_mois").limit(5).write.parquet(f"{folder}/{name}")
    test.select(*columns).write.option("header", True).csv(f"{folder}/test_cells_csv")
    return cells.select(*columns)
