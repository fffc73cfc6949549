"""Model jobs on the zone-month panel: preprocessing, trees, forests, boosting and tuning.

The model panel is the feature panel joined with market activity. Fitted state is
learned from training cells only; test cells never change a fitted value.
Forests are grown by ``arrondi.models.trees``, single trees of all rows by
``arrondi.models.split_search``. Boosted models are in ``arrondi.plans.boosting``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.models.preprocessing import FOREST_FEATURES, TARGET, Preprocessor, index_categories as categories
from arrondi.models.preprocessing import one_hot_categories as indicators
from arrondi.models.split_search import best_splits, grow_tree
from arrondi.models.trees import TREE_DRAWS, TreeParams, grow_trees, impurity_importance, node_table
from arrondi.operators import evaluation as ev
from arrondi.operators.forests import score_forests
from arrondi.operators.panel import PANEL_KEYS
from arrondi.operators.splits import bootstrap_weights as draw_weights
from arrondi.operators.splits import positions
from arrondi.plans.cache import remembered_state, stored
from arrondi.plans.features import forest_panel, geo_centroids, panel_cells, panel_state, panel_table
from arrondi.session import cut_lineage, work_path
from arrondi.sources.bundles import save_bundle

KEYS = list(PANEL_KEYS)
# Forest inputs: the 30 panel features and the cluster id.
MODEL_FEATURES = (*FOREST_FEATURES, "geo_cluster")


# ---------------------------------------------------------------------------
# Panel and preprocessing
# ---------------------------------------------------------------------------


def model_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, "model_panel", base_dir, lambda: forest_panel(spark, base_dir))


def train_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_panel(spark, base_dir).where(F.col("split") == "train")


def preprocessor(spark: SparkSession, base_dir: str, features: Sequence[str] = FOREST_FEATURES) -> Preprocessor:
    """Median fill and scaling fitted on training cells, written once per session."""
    name = "preprocessor_" + str(len(features))

    def build() -> dict[str, str]:
        pre = Preprocessor.fit(train_cells(spark, base_dir), features)
        folder = work_path(spark, name)
        pre.fills_table.write.parquet(os.path.join(folder, "fills"))
        pre.scaling_table.write.parquet(os.path.join(folder, "scaling"))
        return {"fills": os.path.join(folder, "fills"), "scaling": os.path.join(folder, "scaling")}

    state = remembered_state(spark, name, base_dir, build)
    return Preprocessor(spark.read.parquet(state["fills"]), spark.read.parquet(state["scaling"]), features)


def fit_imputer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training median of each of the 30 panel features, with its input position."""
    return preprocessor(spark, base_dir).fills_table


def fit_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and population standard deviation of each filled panel feature."""
    return preprocessor(spark, base_dir).scaling_table


def fit_preprocessor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every panel cell's model input: filled, standardised ``num__`` features, one row per feature."""
    return preprocessor(spark, base_dir).long(model_panel(spark, base_dir), KEYS)


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text categories of cluster, year and month with their training indexes."""
    return categories(panel_table(spark, base_dir))


def one_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator columns of cluster, year and month for every panel cell, learned from the training cells."""
    return indicators(panel_table(spark, base_dir), KEYS)


# ---------------------------------------------------------------------------
# Trees and forests
# ---------------------------------------------------------------------------


def _tree_rows(cells: DataFrame, pre: Preprocessor, scaled: bool) -> DataFrame:
    """Training cells with dense time-ordered ids ``rid``, target ``y`` and feature array ``x``."""
    cols = pre.scaled() if scaled else pre.filled()
    placed = positions(cells, ("year", "month"), ("code_postal",), "rid")
    return placed.select("rid", *KEYS, F.col(TARGET).cast("double").alias("y"), F.array(*cols.values()).alias("x"))


def best_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best root split of the training cells for squared and for absolute error."""
    rows = _tree_rows(train_cells(spark, base_dir), preprocessor(spark, base_dir), scaled=False)
    rows = cut_lineage(rows.select(F.lit(1).cast("long").alias("node"), "y", "x"), "split_rows")
    names = F.array(*[F.lit(n) for n in FOREST_FEATURES])
    found = [best_splits(rows, criterion).select(F.lit(criterion).alias("criterion"), F.get(names, F.col("feature")).alias("feature"),
                                                 "threshold", "gain", "n_left", "n_right")
             for criterion in ("squared_error", "absolute_error")]
    return found[0].unionByName(found[1])


def fit_regression_tree(spark: SparkSession, base_dir: str, max_depth: int = 3) -> DataFrame:
    """A depth-3 squared-error tree of the training cells, one row per node."""
    rows = _tree_rows(train_cells(spark, base_dir), preprocessor(spark, base_dir), scaled=False)
    table = node_table(grow_tree(cut_lineage(rows.select("y", "x"), "split_rows"), max_depth), FOREST_FEATURES)
    return table.select("node", F.col("depth").cast("int"), F.col("feature").isNull().alias("is_leaf"), "feature",
                        "threshold", "n_samples", "value")


def bootstrap_weights(spark: SparkSession, base_dir: str, n_trees: int = 200, seed: int = 42) -> DataFrame:
    """Per tree, the draw count of each training cell in a bootstrap sample (drawn cells only)."""
    cells = positions(panel_cells(spark, base_dir).where(F.col("split") == "train"), ("year", "month"), ("code_postal",))
    return draw_weights(cells, n_trees, seed).select(
        F.col("tree").cast("int"), "code_postal", "year", "month", F.col("weight").cast("int")
    )


def fit_metrics(pred: DataFrame) -> DataFrame:
    res = pred.withColumn("error", F.col("predicted") - F.col("actual"))
    return ev.regression_metrics(res, ["split"], actual="actual").select("split", "n_rows", "mae", "rmse", "r2")


def panel_parts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The fitted state that panel features come from, as parts of a model's bundle."""
    state = panel_state(spark, base_dir)
    return {
        "centroids": geo_centroids(spark, base_dir),
        "station_statistics": spark.read.parquet(state["station_statistics"]),
        "start_and_centre": spark.read.parquet(state["start_and_centre"]),
    }


def _fit_forest(spark: SparkSession, base_dir: str, name: str, n_trees: int, params: TreeParams) -> dict[str, str]:
    pre = preprocessor(spark, base_dir, MODEL_FEATURES)
    rows = _tree_rows(train_cells(spark, base_dir), pre, scaled=True)
    weights = draw_weights(rows.select("rid").withColumnRenamed("rid", "position"), n_trees, params.seed,
                           max_draws=TREE_DRAWS).withColumnRenamed("position", "rid")
    nodes = grow_trees(rows, weights, params)
    folder = work_path(spark, name)
    table = node_table(nodes, MODEL_FEATURES, model_id=0)
    prepared = pre.transform(model_panel(spark, base_dir), keep=[*KEYS, TARGET])
    inputs = {f: F.col("num__" + f) for f in MODEL_FEATURES}
    pred = score_forests(prepared, table, inputs, KEYS, root=1).join(
        prepared.select(*KEYS, F.col(TARGET).alias("actual")), KEYS)
    save_bundle(spark, os.path.join(folder, "bundle"), panel_parts(spark, base_dir) | {
        "feature_order": spark.createDataFrame(list(enumerate(MODEL_FEATURES)), "position int, feature string"),
        "fill_values": pre.fills_table,
        "scaling": pre.scaling_table,
        "tree_nodes": table,
        "raw_nodes": nodes,
        "importance": impurity_importance(nodes, MODEL_FEATURES),
        "fit": fit_metrics(pred),
    })
    return {"bundle": os.path.join(folder, "bundle")}


def forest_state(spark: SparkSession, base_dir: str, name: str) -> dict[str, str]:
    if name == "random_forest":
        params = TreeParams("squared_error", max_depth=25, min_split=25, min_leaf=1, seed=42)
        return remembered_state(spark, name, base_dir, lambda: _fit_forest(spark, base_dir, name, 250, params))
    params = TreeParams("absolute_error", max_depth=30, min_split=15, min_leaf=1, seed=42)
    return remembered_state(spark, name, base_dir, lambda: _fit_forest(spark, base_dir, name, 200, params))


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned squared-error forest (250 trees, depth 25, 25 rows to split): fit on each split."""
    return spark.read.parquet(os.path.join(forest_state(spark, base_dir, "random_forest")["bundle"], "fit"))


def train_absolute_error_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline forest (200 trees, depth 30, 15 rows to split, absolute error, median leaves)."""
    return spark.read.parquet(os.path.join(forest_state(spark, base_dir, "absolute_forest")["bundle"], "fit"))


def model_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned forest's impurity-decrease importance of each of its 31 features."""
    nodes = spark.read.parquet(os.path.join(forest_state(spark, base_dir, "random_forest")["bundle"], "raw_nodes"))
    return impurity_importance(nodes, MODEL_FEATURES)


def save_model_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved bundle of the tuned forest: one row per stored part and its location."""
    return spark.read.parquet(os.path.join(forest_state(spark, base_dir, "random_forest")["bundle"], "manifest"))


# ---------------------------------------------------------------------------
# Forest grid search
# ---------------------------------------------------------------------------

# The forest grid, in the order that breaks ties.
GRID_TREES = (200, 250, 300)
GRID_DEPTHS = (25, 30, 35)
GRID_LEAVES = (1, 2, 3)
GRID_SPLITS = (15, 20, 25)


def tune_forest_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean validation MAE of every grid setting over expanding time folds, best marked,
    and a refit of the best setting on all training cells (saved as a bundle)."""
    return spark.read.parquet(grid_search_state(spark, base_dir)["results"])


def grid_search_state(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Locations of the grid search's results and of the refitted best forest's bundle."""
    return remembered_state(spark, "grid_search", base_dir, lambda: _search_grid(spark, base_dir))


def _search_grid(spark: SparkSession, base_dir: str, n_splits: int = 5, seed: int = 42) -> dict[str, str]:
    from arrondi.models.tuning import pack_paths_table, stopped_values

    pre = preprocessor(spark, base_dir, MODEL_FEATURES)
    rows = _tree_rows(train_cells(spark, base_dir), pre, scaled=True)
    rows = rows.select("rid", "y", "x")
    n = rows.count()
    size = n // (n_splits + 1)
    per_forest = max(GRID_TREES)
    weights, leaf_of = [], {}
    for fold in range(n_splits):
        start = n - (n_splits - fold) * size
        drawn = draw_weights(rows.where(F.col("rid") < start).select(F.col("rid").alias("position")), per_forest, seed, max_draws=TREE_DRAWS)
        for li, leaf in enumerate(GRID_LEAVES):
            group = fold * len(GRID_LEAVES) + li
            for t in range(per_forest):
                leaf_of[group * per_forest + t] = leaf
            weights.append(drawn.select((F.lit(group * per_forest) + F.col("tree")).alias("tree"),
                                        F.col("position").alias("rid"), "weight"))
    all_weights = weights[0]
    for w in weights[1:]:
        all_weights = all_weights.unionByName(w)
    params = TreeParams("squared_error", max_depth=max(GRID_DEPTHS), min_split=min(GRID_SPLITS), min_leaf=1,
                        seed=seed, min_leaf_by_tree=leaf_of)
    nodes = grow_trees(rows, all_weights, params)
    grouped = nodes.withColumn("group", (F.col("tree") / per_forest).cast("long")).withColumn(
        "tree", F.col("tree") % per_forest)
    packed = pack_paths_table(grouped)
    settings = [(d, s) for d in GRID_DEPTHS for s in GRID_SPLITS]
    valid = []
    for fold in range(n_splits):
        lo, hi = n - (n_splits - fold) * size, n - (n_splits - fold - 1) * size
        cells = rows.where((F.col("rid") >= lo) & (F.col("rid") < hi)).withColumn("fold", F.lit(fold))
        for li in range(len(GRID_LEAVES)):
            valid.append(cells.withColumn("group", F.lit(fold * len(GRID_LEAVES) + li).cast("long")))
    cells = valid[0]
    for v in valid[1:]:
        cells = cells.unionByName(v)
    values = stopped_values(cells, packed, "group", settings)
    exploded = values.select("fold", "group", "rid", "y", "tree", F.posexplode("values").alias("setting", "v"))
    sums = exploded.groupBy("fold", "group", "rid", "y", "setting").agg(
        *[F.avg(F.when(F.col("tree") < m, F.col("v"))).alias(f"p{m}") for m in GRID_TREES])
    maes = sums.groupBy("fold", "group", "setting").agg(
        *[F.avg(F.abs(F.col(f"p{m}") - F.col("y"))).alias(f"mae{m}") for m in GRID_TREES])
    folds = maes.groupBy((F.col("group") % len(GRID_LEAVES)).alias("leaf_i"), "setting").agg(
        *[F.avg(f"mae{m}").alias(f"mae{m}") for m in GRID_TREES]).collect()
    table = {}
    for r in folds:
        depth, split = settings[r["setting"]]
        for m in GRID_TREES:
            table[(m, depth, GRID_LEAVES[r["leaf_i"]], split)] = r[f"mae{m}"]
    order = [(m, d, leaf, s) for m in GRID_TREES for d in GRID_DEPTHS for leaf in GRID_LEAVES for s in GRID_SPLITS]
    best = min(range(len(order)), key=lambda i: (table[order[i]], i))
    m, d, leaf, s = order[best]
    refit = TreeParams("squared_error", max_depth=d, min_split=s, min_leaf=leaf, seed=seed)
    state = _fit_forest(spark, base_dir, "grid_search_refit", m, refit)
    results = spark.createDataFrame(
        [(*order[i], float(table[order[i]]), i == best) for i in range(len(order))],
        "n_estimators int, max_depth int, min_samples_leaf int, min_samples_split int, mean_mae double, is_best boolean",
    )
    state["results"] = os.path.join(os.path.dirname(state["bundle"]), "results")
    results.write.parquet(state["results"])
    return state
