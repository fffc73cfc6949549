"""Best splits of all rows, found by aggregation.

The rows of a node are never brought together: every row is compared with the node's few
candidate thresholds where it lies, and only sums per threshold are shuffled. The split rule
is that of ``arrondi.models.trees``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.models.trees import GAIN_TOLERANCE, MIN_STD, SPLIT_LEVELS
from arrondi.operators.quantiles import quantiles_long
from arrondi.session import cut_lineage

_CUT = ["node", "feature", "threshold"]


def candidate_cuts(rows: DataFrame) -> DataFrame:
    """(node, feature, threshold) of all candidates: at most 20 per node and feature."""
    values = rows.select("node", F.posexplode("x").alias("feature", "v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    distinct = cut_lineage(values.distinct(), "distinct_values")
    sizes = distinct.groupBy("node", "feature").agg(F.count("*").alias("size"), F.max("v").alias("largest"))
    known = cut_lineage(sizes, "value_counts")
    few = known.where(F.col("size") <= len(SPLIT_LEVELS))
    each = distinct.join(few, ["node", "feature"]).where(F.col("v") < F.col("largest"))
    wide = values.join(known.where(F.col("size") > len(SPLIT_LEVELS)), ["node", "feature"], "left_semi")
    levels = quantiles_long(wide, "v", [float(p) / 100 for p in SPLIT_LEVELS], ["node", "feature"])
    return each.select("node", "feature", F.col("v").alias("threshold")).union(
        levels.select("node", "feature", F.col("value").alias("threshold"))).distinct()


def _absolute_error(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the summed distance of ``y`` to its median."""
    medians = quantiles_long(rows, "y", [0.5], by).select(*by, F.col("value").alias("median"))
    return rows.join(medians, by).groupBy(*by).agg(F.sum(F.abs(F.col("y") - F.col("median"))).alias("error"), F.count("*").alias("size"))


def best_splits(rows: DataFrame, criterion: str = "squared_error", min_leaf: int = 1) -> DataFrame:
    """The best split of every node that has a valid one: node, feature, threshold, gain, n_left, n_right.

    ``rows`` holds ``node``, the target ``y`` and the array ``x`` of feature values.
    """
    cuts = cut_lineage(candidate_cuts(rows), "cuts").groupBy("node").agg(F.collect_list(F.struct("feature", "threshold")).alias("cuts"))
    means = rows.groupBy("node").agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("parent"))
    compared = (
        rows.join(cuts, "node").join(means, "node")
        .select("node", "n", "parent", (F.col("y") - F.col("mean")).alias("y"), "x", F.explode("cuts").alias("cut"))
        .select("node", "n", "parent", "y", "cut.*", F.coalesce(F.get("x", F.col("cut.feature")) <= F.col("cut.threshold"), F.lit(False)).alias("left"))
    )
    if criterion == "squared_error":
        total = F.sum(F.when(F.col("left"), F.col("y")).otherwise(0.0))
        sums = compared.groupBy(*_CUT, "n", "parent").agg(F.count_if("left").alias("n_left"), total.alias("total"))
        gain = F.col("total") * F.col("total") * F.try_divide(F.col("n"), F.col("n_left") * (F.col("n") - F.col("n_left"))) / F.col("n")
    else:
        errors = _absolute_error(compared, [*_CUT, "left"])
        sums = errors.groupBy(*_CUT).agg(F.sum("error").alias("total"), F.sum(F.when(F.col("left"), F.col("size")).otherwise(0)).alias("n_left"))
        sums = sums.join(_absolute_error(rows, ["node"]).select("node", F.col("size").alias("n"), (F.col("error") / F.col("size")).alias("parent")), "node")
        gain = F.col("parent") - F.col("total") / F.col("n")
    n_right = F.col("n") - F.col("n_left")
    valid = sums.where((F.col("n_left") >= max(min_leaf, 1)) & (n_right >= max(min_leaf, 1)))
    scored = cut_lineage(valid.select(*_CUT, gain.alias("gain"), "n_left", n_right.alias("n_right"), "parent"), "cut_gains")
    top = scored.groupBy("node").agg(F.max("gain").alias("top"))
    tied = scored.join(top, "node").where(F.col("gain") >= F.col("top") - GAIN_TOLERANCE * F.col("parent"))
    first = F.min(F.struct("feature", "threshold", "gain", "n_left", "n_right")).alias("first")
    return tied.groupBy("node").agg(first).select("node", "first.*")


def grow_tree(rows: DataFrame, max_depth: int, min_split: int = 2, min_leaf: int = 1) -> DataFrame:
    """A squared-error tree of all rows (``y``, ``x``), one row per node, in the columns of ``trees.NODE_SCHEMA``."""
    level = rows.select(F.lit(1).cast("long").alias("node"), "y", "x")
    grown = []
    for depth in range(max_depth + 1):
        nodes = level.groupBy("node").agg(F.count("*").alias("n_samples"), F.avg("y").alias("value"), F.stddev_pop("y").alias("std"))
        nodes = cut_lineage(nodes, "level_nodes")
        open_nodes = nodes.where((F.col("n_samples") >= min_split) & (F.col("std") >= MIN_STD)).select("node")
        if depth == max_depth or open_nodes.isEmpty():
            splits = nodes.select("node", *[F.lit(None).cast(t).alias(c) for c, t in (("feature", "int"), ("threshold", "double"), ("gain", "double"), ("n_left", "long"), ("n_right", "long"))]).limit(0)
        else:
            splits = cut_lineage(best_splits(level.join(open_nodes, "node", "left_semi"), min_leaf=min_leaf), "level_splits")
        grown.append(nodes.join(splits, "node", "left").select(
            F.lit(0).cast("long").alias("tree"), "node", F.lit(depth).alias("depth"), "n_samples", "value", F.col("feature").isNull().alias("is_leaf"),
            F.coalesce("feature", F.lit(-1)).alias("feature"), "threshold", "gain", F.coalesce("n_left", F.lit(0)).alias("n_left"), F.coalesce("n_right", F.lit(0)).alias("n_right")))
        if splits.isEmpty():
            break
        goes_left = F.coalesce(F.get("x", F.col("feature")) <= F.col("threshold"), F.lit(False))
        level = cut_lineage(level.join(splits, "node").select(F.when(goes_left, F.col("node") * 2).otherwise(F.col("node") * 2 + 1).alias("node"), "y", "x"), "tree_level")
    return reduce(DataFrame.unionByName, grown)
