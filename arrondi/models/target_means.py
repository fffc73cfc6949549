"""Categories as numbers: the mean target of a category, in which no row sees its own target.

The rows of a fit get a random order. A training row's number is the mean target of the
rows of its category that come before it, with the overall mean counted as one more row.
Rows that the fit doesn't learn from get the mean of all training rows of their category.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a category whose order one task resolves.
RANGE_ROWS = 1_000_000


def _long(rows: DataFrame, columns: Sequence[str], *more: str) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return rows.select("fit", *more, F.inline(F.array(*items)))


def category_means(train: DataFrame, columns: Sequence[str], target: str = "y") -> DataFrame:
    """Per ``fit``, column and category text of the training rows, the smoothed mean target ``mean``.

    A row with a null value stands for categories that no training row has.
    """
    prior = train.groupBy("fit").agg(F.avg(target).alias("prior"))
    sums = _long(train, columns, target).where(F.col("value").isNotNull()).groupBy("fit", "column_name", "value").agg(
        F.sum(target).alias("total"), F.count("*").alias("n"))
    known = sums.join(prior, "fit").select("fit", "column_name", "value", ((F.col("total") + F.col("prior")) / (F.col("n") + 1)).alias("mean"))
    other = prior.select("fit", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), F.lit(None).cast("string").alias("value"),
                         F.col("prior").alias("mean"))
    return known.unionByName(other)


def ordered_means(train: DataFrame, columns: Sequence[str], keys: Sequence[str], target: str = "y", seed: int = 42) -> DataFrame:
    """Every training row's number for each of ``columns``: its ``fit``, ``keys`` and one column each.

    ``keys`` tell the rows of a fit apart. A category's rows are cut into ranges of the random
    order, so a sum over the ranges before a row's own and one within it give the rows before it.
    """
    ranges = max(1, math.ceil(train.count() / RANGE_ROWS))
    long = _long(train, columns, *keys, target).withColumn("draw", F.xxhash64(F.lit(seed), *keys))
    long = long.withColumn("range", F.floor((F.col("draw") / F.lit(float(1 << 63)) + 1) / 2 * ranges))
    group = ["fit", "column_name", "value", "range"]
    totals = long.groupBy(*group).agg(F.sum(target).alias("total"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*group[:-1]).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("total", "n")])
    before = Window.partitionBy(*group).orderBy("draw", *keys).rowsBetween(Window.unboundedPreceding, -1)
    placed = long.select(*group, *keys, F.coalesce(F.sum(target).over(before), F.lit(0.0)).alias("total"), F.count(target).over(before).alias("n"))
    same = [placed[c].eqNullSafe(totals[c]) for c in group]
    joined = placed.join(totals, same).select(*[placed[c] for c in group], *keys, "total", "n", "total_earlier", "n_earlier")
    prior = train.groupBy("fit").agg(F.avg(target).alias("prior"))
    mean = (F.col("total") + F.col("total_earlier") + F.col("prior")) / (F.col("n") + F.col("n_earlier") + 1)
    numbers = joined.join(prior, "fit").withColumn("mean", F.when(F.col("value").isNull(), F.col("prior")).otherwise(mean))
    return numbers.groupBy("fit", *keys).agg(*[F.max(F.when(F.col("column_name") == c, F.col("mean"))).alias(c) for c in columns])


def with_category_means(rows: DataFrame, means: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its category's mean for the row's ``fit``; unknown categories get the overall mean.

    ``means`` has one row per category, so it is small wherever categories are.
    """
    for c in columns:
        known = means.where((F.col("column_name") == c) & F.col("value").isNotNull()).select("fit", F.col("value").alias(c), F.col("mean").alias(f"{c}_known"))
        other = means.where((F.col("column_name") == c) & F.col("value").isNull()).select("fit", F.col("mean").alias(f"{c}_other"))
        joined = rows.withColumn(c, F.col(c).cast("string")).join(known, ["fit", c], "left").join(other, "fit")
        rows = joined.withColumn(c, F.coalesce(f"{c}_known", f"{c}_other")).drop(f"{c}_known", f"{c}_other")
    return rows
