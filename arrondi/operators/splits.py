"""Positional and random splits, validation folds and bootstrap weights.

Spark has no row order, so every split states its order explicitly and breaks
ties with a unique id. No split puts all rows through one window: positions come
from small tables of per-key counts plus a rank inside each key, and the one key
that straddles a cut is resolved by an exact rank selection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrondi.operators.quantiles import values_at_ranks
from arrondi.session import broadcast_if_small, cut_lineage


def chronological_split(
    df: DataFrame,
    date: str = "date_mutation",
    id_col: str = "row_id",
    fraction: float = 0.8,
    train: str = "train",
    test: str = "test",
) -> DataFrame:
    """Adds ``split``: the first ``floor(fraction * n)`` rows by ``(date, id)`` are ``train``, the rest ``test``.

    Dates wholly before the cut are train and dates wholly after are test; inside the
    single date holding the cut, the rows up to the id at the remaining rank are train.
    One date, and so one month, may fall on both sides.
    """
    return split_at(df, split_dates(df, date, id_col, fraction), date, id_col, train, test)


def split_dates(df: DataFrame, date: str = "date_mutation", id_col: str = "row_id", fraction: float = 0.8) -> DataFrame:
    """The places of every date's rows around the cut of ``chronological_split``, one row per date."""
    per_date = df.groupBy(date).agg(F.count("*").alias("__c"))
    ordered = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dates = per_date.select(
        date,
        (F.sum("__c").over(ordered) - F.col("__c")).alias("__start"),
        F.sum("__c").over(ordered).alias("__end"),
        F.floor(F.lit(float(fraction)) * F.sum("__c").over(total)).cast("long").alias("__cut"),
    )
    dates = cut_lineage(dates)
    straddling = dates.where((F.col("__start") < F.col("__cut")) & (F.col("__cut") < F.col("__end")))
    targets = straddling.select(date, (F.col("__cut") - F.col("__start") - 1).alias("rank"))
    rows_of_date = df.join(F.broadcast(straddling.select(date)), date, "left_semi")
    last_train = values_at_ranks(rows_of_date, id_col, targets, [date]).select(date, F.col("value").alias("__last_id"))
    return dates.join(last_train, date, "left")


def split_at(df: DataFrame, dates: DataFrame, date: str = "date_mutation", id_col: str = "row_id", train: str = "train", test: str = "test") -> DataFrame:
    """Adds ``split`` to rows from the table that ``split_dates`` made."""
    joined = df.join(broadcast_if_small(dates), date, "left")
    split = (
        F.when(F.col("__end") <= F.col("__cut"), F.lit(train))
        .when(F.col("__start") >= F.col("__cut"), F.lit(test))
        .when(F.col(id_col) <= F.col("__last_id"), F.lit(train))
        .otherwise(F.lit(test))
    )
    return joined.withColumn("split", split).drop("__start", "__end", "__cut", "__last_id")


def positions(df: DataFrame, outer: Sequence[str], inner: Sequence[str], name: str = "position") -> DataFrame:
    """0-based position of every row in the order ``outer + inner``.

    The offset of each ``outer`` key comes from a running sum over the small table of
    per-key counts, and the rank inside a key from a window partitioned by that key.
    """
    outer, inner = list(outer), list(inner)
    counts = df.groupBy(*outer).agg(F.count("*").alias("__c"))
    running = Window.orderBy(*outer).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*outer, (F.sum("__c").over(running) - F.col("__c")).alias("__offset"))
    within = Window.partitionBy(*outer).orderBy(*inner)
    ranked = df.withColumn("__r", F.row_number().over(within) - 1)
    return (
        ranked.join(broadcast_if_small(offsets), outer, "inner")
        .withColumn(name, (F.col("__offset") + F.col("__r")).cast("long"))
        .drop("__offset", "__r")
    )


def expanding_folds(
    cells: DataFrame,
    outer: Sequence[str] = ("year", "month"),
    inner: Sequence[str] = ("code_postal",),
    n_splits: int = 5,
) -> DataFrame:
    """Expanding-window folds over rows in time order.

    With ``s = n // (k + 1)``, fold ``i`` validates positions ``[n - (k - i) s, n - (k - i - 1) s)``
    and trains on every position before. Returns the rows with ``fold`` and ``role``;
    rows outside a fold have no row for it.
    """
    k = int(n_splits)
    placed = positions(cells, outer, inner)
    with_n = placed.crossJoin(F.broadcast(placed.agg(F.count("*").alias("__n"))))
    size = F.floor(F.col("__n") / F.lit(k + 1))
    start = F.col("__n") - (F.lit(k) - F.col("fold")) * size
    end = F.col("__n") - (F.lit(k - 1) - F.col("fold")) * size
    exploded = with_n.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    role = F.when(F.col("position") < start, F.lit("train")).when(F.col("position") < end, F.lit("validate"))
    return exploded.withColumn("role", role).where(F.col("role").isNotNull()).drop("__n")


def stratified_split(
    cells: DataFrame,
    stratum: str,
    id_cols: Sequence[str],
    test_share: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Random split with exactly ``ceil(test_share * n)`` test rows shared among strata in proportion.

    Each stratum gets ``n_test * n_z / n`` test rows rounded down; the rows left over go
    to the strata with the largest remainders (ties to the lower stratum). Inside a
    stratum, rows are ordered by a seeded hash of their id columns.
    """
    per = cells.groupBy(stratum).agg(F.count("*").alias("__nz"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.sum("__nz").over(whole)
    n_test = F.ceil(F.lit(float(test_share)) * n)
    exact = n_test * F.col("__nz") / n
    quotas = per.select(stratum, "__nz", exact.alias("__exact"), n_test.alias("__ntest"))
    quotas = quotas.withColumn("__floor", F.floor("__exact"))
    by_remainder = Window.orderBy(F.desc(F.col("__exact") - F.col("__floor")), F.col(stratum))
    quotas = quotas.withColumn("__extra_rank", F.row_number().over(by_remainder))
    left = F.col("__ntest") - F.sum("__floor").over(whole)
    quotas = quotas.select(
        stratum, (F.col("__floor") + F.when(F.col("__extra_rank") <= left, 1).otherwise(0)).cast("long").alias("__quota")
    )
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])
    inside = Window.partitionBy(stratum).orderBy(key, *id_cols)
    ranked = cells.withColumn("__r", F.row_number().over(inside))
    joined = ranked.join(broadcast_if_small(quotas), stratum, "inner")
    split = F.when(F.col("__r") <= F.col("__quota"), F.lit("test")).otherwise(F.lit("train"))
    return joined.withColumn("split", split).drop("__r", "__quota")


def bootstrap_weights(
    rows: DataFrame, n_trees: int, seed: int = 42, position: str = "position", max_draws: int | None = None
) -> DataFrame:
    """Per tree, how often each row is drawn when ``n`` rows are drawn uniformly with replacement.

    ``max_draws`` bounds the number of draws of a tree; without it there are as many as rows.

    ``rows`` carries dense 0-based positions. Draw ``d`` of tree ``t`` picks position
    ``pmod(xxhash64(seed, t, d), n)``; draws are counted per ``(tree, position)`` and
    joined back to the rows. Rows never drawn by a tree have no row for it.
    """
    spark = rows.sparkSession
    n = rows.count()
    if n == 0:
        return rows.withColumn("tree", F.lit(0)).withColumn("weight", F.lit(0)).limit(0)
    size = n if max_draws is None else min(n, int(max_draws))
    draws = spark.range(int(n_trees) * size).select(
        (F.col("id") / F.lit(size)).cast("long").cast("int").alias("tree"),
        F.pmod(F.xxhash64(F.lit(int(seed)), F.floor(F.col("id") / F.lit(size)), F.col("id") % F.lit(size)), F.lit(n))
        .alias(position),
    )
    counts = draws.groupBy("tree", position).agg(F.count("*").cast("int").alias("weight"))
    return counts.join(broadcast_if_small(rows), position, "inner")


def expected_unique_share(n: int) -> float:
    """Expected share of rows a bootstrap sample never draws: ``(1 - 1/n)^n``."""
    return (1 - 1 / n) ** n if n else math.nan
