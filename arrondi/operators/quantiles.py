"""Exact and approximate quantiles per group, without holding a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a postal code holding a third of all sales would end in one task. The
exact operator here works in two passes that both combine map-side:

1. ``percentile_approx`` (a mergeable Greenwald-Khanna summary) brackets the target
   ranks of each group between two values ``L`` and ``H``; its rank error is at most
   ``n / accuracy`` and the bracket is three times wider than that.
2. One aggregation counts, per group, the values below ``L`` and the count of each
   distinct value inside ``[L, H]``. A running sum over that small histogram gives
   the values at the two ranks around position ``(n - 1) * p``, interpolated linearly.

Groups of at most ``exact_below`` values take their whole range as the bracket.
Only the bracket histogram goes through a window, so its size is bounded by the
accuracy, not by the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrondi.session import broadcast_if_small, cut_lineage

DEFAULT_ACCURACY = 10_000
EXACT_BELOW = 10_000
# Values of one group, in all columns together, that Spark's exact percentile may hold at once.
DIRECT_GROUP_LIMIT = 1_000_000


def largest_group(rows: DataFrame, keys: Sequence[str]) -> int:
    """Number of rows in the largest group (one small aggregate)."""
    row = rows.groupBy(*keys).agg(F.count("*").alias("n")).agg(F.max("n").alias("m")).first()
    return int(row["m"] or 0)


def _value_map(values: Mapping[str, Column] | Sequence[str] | str) -> dict[str, Column]:
    if isinstance(values, str):
        return {values: F.col(values)}
    if isinstance(values, Mapping):
        return dict(values)
    return {v: F.col(v) for v in values}


def long_values(df: DataFrame, values: Mapping[str, Column] | Sequence[str] | str, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot value columns into ``(by..., measure, v)`` rows, nulls removed (a narrow step)."""
    vals = _value_map(values)
    items = F.array(*[F.struct(F.lit(name).alias("measure"), expr.cast("double").alias("v")) for name, expr in vals.items()])
    return df.select(*by, F.inline(items)).where(F.col("v").isNotNull())


def _direct_quantiles(df: DataFrame, columns: Sequence[tuple[str, Column]], probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """Quantiles of groups that fit into a task, in the columns of ``quantiles_long``.

    Rows go to their group's task whole, because a row for every value would repeat the keys.
    """
    names = [f"__v{i}" for i in range(len(columns))]
    rows = df.select(*by, *[expr.cast("double").alias(v) for v, (_, expr) in zip(names, columns)])
    dealt = rows.repartition(*by) if by else rows
    qs = [float(p) for p in probs]
    found = dealt.groupBy(*by).agg(*[
        F.struct(F.lit(name).alias("measure"), F.percentile(v, qs).alias("__q"), F.count(v).alias("n")).alias(v)
        for v, (name, _) in zip(names, columns)
    ])
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in qs]).alias("prob"), F.col("__q").alias("value"))
    each = found.select(*by, F.inline(F.array(*names))).where(F.col("n") > 0)
    return each.select(*by, "measure", F.inline(pairs), "n").select(*by, "measure", "prob", "value", "n")


def quantiles_long(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str] | str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    exact_below: int = EXACT_BELOW,
    direct_limit: int = DIRECT_GROUP_LIMIT,
) -> DataFrame:
    """Exact, linearly interpolated quantiles as ``(by..., measure, prob, value, n)`` rows.

    ``value`` at probability ``p`` interpolates the sorted non-null values at position
    ``(n - 1) * p``, the definition of NumPy's default and SQL ``percentile_cont``.
    Groups with no non-null value have no row; null group keys form their own group.
    """
    by = list(by)
    keys = by + ["measure"]
    long = long_values(df, values, by)
    largest = largest_group(df, by)
    if largest <= direct_limit:
        columns = list(_value_map(values).items())
        at_once = max(1, direct_limit // max(largest, 1))
        parts = [_direct_quantiles(df, columns[k : k + at_once], probs, by) for k in range(0, len(columns), at_once)]
        return reduce(DataFrame.unionByName, parts)
    margin = 3.0 / accuracy
    bracket_probs: list[float] = []
    spec = []
    for p in probs:
        lo_p, hi_p = p - margin, p + margin
        lo_i = hi_i = -1
        if lo_p > 0:
            bracket_probs.append(lo_p)
            lo_i = len(bracket_probs) - 1
        if hi_p < 1:
            bracket_probs.append(hi_p)
            hi_i = len(bracket_probs) - 1
        spec.append((float(p), lo_i, hi_i))
    aggs = [F.count("*").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax")]
    if bracket_probs:
        aggs.append(F.percentile_approx("v", bracket_probs, accuracy).alias("approx"))
    else:
        aggs.append(F.lit(None).cast("array<double>").alias("approx"))
    stats = long.groupBy(*keys).agg(*aggs)
    per_prob = F.inline(F.array(*[
        F.struct(F.lit(p).alias("prob"), F.lit(lo_i).alias("lo_i"), F.lit(hi_i).alias("hi_i")) for p, lo_i, hi_i in spec
    ]))
    small = F.col("n") <= F.lit(exact_below)
    bounds = (
        stats.select(*keys, "n", "vmin", "vmax", "approx", per_prob)
        .select(
            *keys, "prob", "n",
            ((F.col("n") - 1) * F.col("prob")).alias("pos"),
            F.when(small | (F.col("lo_i") < 0), F.col("vmin"))
            .otherwise(F.element_at("approx", F.col("lo_i") + 1)).alias("lo_bound"),
            F.when(small | (F.col("hi_i") < 0), F.col("vmax"))
            .otherwise(F.element_at("approx", F.col("hi_i") + 1)).alias("hi_bound"),
        )
        .withColumn("k_lo", F.floor("pos").cast("long"))
        .withColumn("k_hi", F.ceil("pos").cast("long"))
    )
    # The bracket table has one row per group, measure and probability; it is written
    # once so the approximate pass is not repeated, then broadcast when it is small.
    b = broadcast_if_small(cut_lineage(bounds).withColumnsRenamed({k: f"__k_{k}" for k in keys}))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = c if cond is None else cond & c
    joined = long.join(b, cond).drop(*[f"__k_{k}" for k in keys])
    side = F.when(F.col("v") < F.col("lo_bound"), 0).when(F.col("v") > F.col("hi_bound"), 2).otherwise(1)
    grp = [*keys, "prob", "n", "pos", "k_lo", "k_hi"]
    hist = (
        joined.withColumn("side", side)
        .withColumn("v_in", F.when(F.col("side") == 1, F.col("v")))
        .groupBy(*grp, "side", "v_in")
        .agg(F.count("*").alias("cnt"))
    )
    w = Window.partitionBy(*[*keys, "prob"]).orderBy("side", "v_in").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("cnt").over(w))
    before = F.col("cum") - F.col("cnt")

    def at_rank(k: str) -> Column:
        return F.max(F.when((F.col("side") == 1) & (before <= F.col(k)) & (F.col(k) < F.col("cum")), F.col("v_in")))

    picked = hist.groupBy(*grp).agg(at_rank("k_lo").alias("v_lo"), at_rank("k_hi").alias("v_hi"))
    missing = F.col("v_lo").isNull() | F.col("v_hi").isNull()
    value = F.col("v_lo") + (F.col("pos") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo"))
    checked = F.when(missing, F.raise_error(F.lit("quantile bracket missed its rank"))).otherwise(value)
    return picked.select(*keys, "prob", checked.cast("double").alias("value"), "n")


def group_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    **kwargs,
) -> DataFrame:
    """Wide form: one row per group having a non-null value, one column per probability."""
    expr = F.col(value) if isinstance(value, str) else value
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    long = quantiles_long(df, {"value": expr}, probs, by, **kwargs)
    return long.groupBy(*by).agg(*[
        F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("value"))).alias(n) for p, n in zip(probs, names)
    ])


def group_medians(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str] | str,
    by: Sequence[str] = (),
    **kwargs,
) -> DataFrame:
    """Wide form: exact median of every value column per group, named like the column.

    A group where a column has no non-null value gets null for it; a group where every
    column is null has no row, so callers left-join this onto their own group table.
    """
    vals = _value_map(values)
    long = quantiles_long(df, vals, [0.5], by, **kwargs)
    return long.groupBy(*by).agg(*[
        F.max(F.when(F.col("measure") == F.lit(name), F.col("value"))).alias(name) for name in vals
    ])


def approx_group_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles in one map-side-combined pass: rank error at most ``n / accuracy``.

    Each result is one of the group's values (no interpolation), as ``(by..., prob, value)``.
    """
    expr = F.col(value) if isinstance(value, str) else value
    probs = [float(p) for p in probs]
    agg = df.where(expr.isNotNull()).groupBy(*by).agg(F.percentile_approx(expr.cast("double"), probs, accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("qs").alias("value"))
    return agg.select(*by, F.inline(pairs))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__k_{k}" for k in keys])


# Probability grid of the approximate pass that brackets an arbitrary rank.
_RANK_GRID = 1000


def values_at_ranks(
    df: DataFrame,
    value: str,
    targets: DataFrame,
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    exact_below: int = EXACT_BELOW,
    direct_limit: int = DIRECT_GROUP_LIMIT,
) -> DataFrame:
    """The value at a 0-based rank of each group's sorted non-null values.

    ``targets`` holds ``by`` columns and a ``rank`` column (one or more ranks per
    group). The approximate pass evaluates a fixed grid of probabilities, from which
    each rank's bracket is read; the exact pass is the same histogram as for
    quantiles. When no group exceeds ``direct_limit`` values, each group's sorted
    values are gathered and indexed instead. Returns ``(by..., rank, value)``; ranks outside ``[0, n)`` get null.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).alias("v")).where(F.col("v").isNotNull())
    t = targets.select(*by, F.col("rank").cast("long").alias("rank"))
    if largest_group(vals, by) <= direct_limit:
        sorted_vals = vals.groupBy(*by).agg(F.sort_array(F.collect_list("v")).alias("__vs"))
        hit = join_null_safe(t, sorted_vals, by, "inner").where(
            (F.col("rank") >= 0) & (F.col("rank") < F.size("__vs"))
        )
        return hit.select(*by, "rank", F.element_at("__vs", (F.col("rank") + 1).cast("int")).alias("value"))
    grid = [i / _RANK_GRID for i in range(_RANK_GRID + 1)]
    stats = vals.groupBy(*by).agg(
        F.count("*").alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile_approx("v", grid, accuracy).alias("approx"),
    )
    margin = 3.0 / accuracy
    frac = F.col("rank") / F.col("n")
    lo_i = F.greatest(F.floor((frac - F.lit(margin)) * _RANK_GRID), F.lit(0)).cast("int")
    hi_i = F.least(F.ceil((frac + F.lit(margin)) * _RANK_GRID), F.lit(_RANK_GRID)).cast("int")
    small = F.col("n") <= F.lit(exact_below)
    bounds = join_null_safe(t, stats, by, "inner").where((F.col("rank") >= 0) & (F.col("rank") < F.col("n"))).select(
        *by, "rank",
        F.when(small | (lo_i <= 0), F.col("vmin")).otherwise(F.element_at("approx", lo_i + 1)).alias("lo_bound"),
        F.when(small | (hi_i >= _RANK_GRID), F.col("vmax")).otherwise(F.element_at("approx", hi_i + 1)).alias("hi_bound"),
    )
    b = broadcast_if_small(cut_lineage(bounds).withColumnsRenamed({k: f"__k_{k}" for k in by}))
    cond = F.lit(True)
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    joined = vals.join(b, cond).drop(*[f"__k_{k}" for k in by])
    side = F.when(F.col("v") < F.col("lo_bound"), 0).when(F.col("v") > F.col("hi_bound"), 2).otherwise(1)
    hist = (
        joined.withColumn("side", side).withColumn("v_in", F.when(F.col("side") == 1, F.col("v")))
        .groupBy(*by, "rank", "side", "v_in").agg(F.count("*").alias("cnt"))
    )
    w = Window.partitionBy(*by, "rank").orderBy("side", "v_in").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("cnt").over(w))
    hit = (F.col("side") == 1) & (F.col("cum") - F.col("cnt") <= F.col("rank")) & (F.col("rank") < F.col("cum"))
    picked = hist.groupBy(*by, "rank").agg(F.max(F.when(hit, F.col("v_in"))).alias("value"))
    checked = F.when(F.col("value").isNull(), F.raise_error(F.lit("rank bracket missed its rank"))).otherwise(F.col("value"))
    return picked.select(*by, "rank", checked.alias("value"))
