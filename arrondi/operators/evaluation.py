"""Prediction-error reports over a table of scored panel cells.

Every report is a grouped aggregate (combined map-side), a per-group top-k that
Spark limits inside each partition before the shuffle, or a narrow projection.
Medians and percentiles use the exact quantile operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrondi.functions.columns import residual_columns, round_even, year_month
from arrondi.operators.quantiles import join_null_safe, quantiles_long

CELL_KEYS = ("model_id", "split", "code_postal", "year", "month")


def upsert_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str] = CELL_KEYS,
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Merge ``updates`` into ``current`` keeping one row per key: the latest ``scored_at``,
    the lowest ``score_id`` on a tie. Latest-wins is associative, so runs may be merged
    one at a time or all at once with the same result; a repeated run changes nothing.
    """
    rows = updates if current is None else current.unionByName(updates)
    order = order if order is not None else [F.col("scored_at"), -F.col("score_id")]
    cols = rows.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return rows.groupBy(*keys).agg(best.alias("__row")).select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def residuals(scores: DataFrame) -> DataFrame:
    """Errors of every score with a prediction: signed, absolute and in percent, with a ``yyyy-MM`` label."""
    errs = residual_columns("actual_price_m2", "predicted_price_m2")
    return scores.where(F.col("predicted_price_m2").isNotNull()).select(
        "model_id", "split", "code_postal", "year", "month", year_month("year", "month").alias("year_month"),
        "actual_price_m2", "predicted_price_m2", *[v.alias(k) for k, v in errs.items()],
    )


def regression_metrics(res: DataFrame, by: Sequence[str] = ("model_id", "split"), actual: str = "actual_price_m2",
                       error: str = "error") -> DataFrame:
    """MAE, MSE, RMSE and ``R2 = 1 - SSres / SStot`` per group; R2 is null when SStot is 0."""
    e = F.col(error)
    ss_res = F.sum(e * e)
    ss_tot = F.var_pop(actual) * F.count("*")
    return res.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(ss_tot != 0, F.lit(1.0) - ss_res / ss_tot).alias("r2"),
    )


def error_summary(res: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Count, mean signed error, RMSE, mean/median/min/max/90th percentile of ``abs_error``,
    MAPE and median ``abs_pct_error`` per group."""
    by = list(by)
    base = res.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg("error").alias("mean_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.min("abs_error").alias("min_abs_error"),
        F.max("abs_error").alias("max_abs_error"),
        F.avg("abs_pct_error").alias("mape"),
    )
    qs = quantiles_long(res, ["abs_error", "abs_pct_error"], [0.5, 0.9], by).groupBy(*by).agg(
        F.max(F.when((F.col("measure") == "abs_error") & (F.col("prob") == 0.5), F.col("value"))).alias("median_abs_error"),
        F.max(F.when((F.col("measure") == "abs_error") & (F.col("prob") == 0.9), F.col("value"))).alias("p90_abs_error"),
        F.max(F.when((F.col("measure") == "abs_pct_error") & (F.col("prob") == 0.5), F.col("value"))).alias("median_abs_pct_error"),
    )
    return join_null_safe(base, qs, by, "left").select(
        *by, "n_rows", "mean_error", "rmse", "mean_abs_error", "median_abs_error", "min_abs_error", "max_abs_error",
        "p90_abs_error", "mape", "median_abs_pct_error",
    )


def error_by(res: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row count and means of actual, predicted, signed, absolute and percentage errors per group."""
    return res.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg("actual_price_m2").alias("mean_actual"),
        F.avg("predicted_price_m2").alias("mean_predicted"),
        F.avg("error").alias("mean_error"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg("abs_pct_error").alias("mean_abs_pct_error"),
    )


def error_histogram(res: DataFrame, bins: int = 50, by: Sequence[str] = ("model_id",), value: str = "error") -> DataFrame:
    """Equal-width histogram of ``value`` over ``[min, max]`` per group, empty bins included.

    Bin ``b`` spans ``[lo + (b-1) w, lo + b w)``; the maximum goes to the last bin and a
    constant group puts everything in bin 1 with ``w = 0``.
    """
    by = list(by)
    ranges = res.groupBy(*by).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi")).withColumn(
        "__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    )
    x, lo, w = F.col(value), F.col("__lo"), F.col("__w")
    guess = F.floor((x - lo) / w).cast("int") + 1
    adjusted = (
        F.when(x < lo + (guess - 1) * w, guess - 1).when(x >= lo + guess * w, guess + 1).otherwise(guess)
    )
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)))
    counts = join_null_safe(res.select(*by, value), F.broadcast(ranges), by, "inner").where(x.isNotNull()).groupBy(
        *by, b.alias("bin")
    ).agg(F.count("*").alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).select(
        *by, "bin", (lo + (F.col("bin") - 1) * w).alias("bin_start"), (lo + F.col("bin") * w).alias("bin_end")
    )
    full = join_null_safe(grid, counts, [*by, "bin"], "left")
    return full.select(*by, F.col("bin").cast("int"), "bin_start", "bin_end",
                       F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def prediction_range(res: DataFrame, by: Sequence[str] = ("model_id", "split")) -> DataFrame:
    """Joint axis range: the smaller minimum and larger maximum of actual and predicted values."""
    return res.groupBy(*by).agg(
        F.least(F.min("actual_price_m2"), F.min("predicted_price_m2")).alias("low"),
        F.greatest(F.max("actual_price_m2"), F.max("predicted_price_m2")).alias("high"),
    )


def top_k(df: DataFrame, k: int, by: Sequence[str], order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked from 1 (a per-group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def extreme_predictions(res: DataFrame, k: int = 10, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Per group, the ``k`` smallest (``best``) and largest (``worst``) absolute errors,
    ties to the lower postal code, then month; reported values rounded to 2 places."""
    tie = [F.col("code_postal").asc(), F.col("year_month").asc()]
    best = top_k(res, k, by, [F.col("abs_error").asc(), *tie]).withColumn("kind", F.lit("best"))
    worst = top_k(res, k, by, [F.col("abs_error").desc(), *tie]).withColumn("kind", F.lit("worst"))
    both = best.unionByName(worst)
    return both.select(
        *by, "kind", F.col("rank").cast("int"), "code_postal", "year_month",
        *[round_even(c, 2).alias(c) for c in ("actual_price_m2", "predicted_price_m2", "abs_error", "abs_pct_error")],
    )


def top_zones(zone_stats: DataFrame, by_error: int = 20, by_count: int = 15, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Per group, the zones with the largest mean absolute error and those with the most rows."""
    cols = ["code_postal", "n_rows", "mean_actual", "mean_predicted", "mean_abs_error"]
    err = top_k(zone_stats, by_error, by, [F.col("mean_abs_error").desc(), F.col("code_postal").asc()]).withColumn(
        "ranking", F.lit("by_error"))
    cnt = top_k(zone_stats, by_count, by, [F.col("n_rows").desc(), F.col("mean_abs_error").desc(),
                                           F.col("code_postal").asc()]).withColumn("ranking", F.lit("by_count"))
    return err.unionByName(cnt).select(*by, "ranking", F.col("rank").cast("int"), *cols)


def filter_results(res: DataFrame, zones: Sequence[int], years: Sequence[int], max_abs_pct_error: float = 100.0) -> DataFrame:
    """Rows of the chosen zones and years whose percentage error is within the limit.

    An empty list keeps nothing and a null percentage error fails the limit.
    """
    if not zones or not years:
        return res.limit(0)
    return res.where(
        F.col("code_postal").isin(list(zones)) & F.col("year").isin(list(years))
        & (F.col("abs_pct_error") <= F.lit(float(max_abs_pct_error)))
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted distinct values of each column as ``(kind, value)`` rows."""
    out = None
    for c in cols:
        part = df.select(F.lit(c).alias("kind"), F.col(c).alias("value")).where(F.col("value").isNotNull()).distinct()
        out = part if out is None else out.unionByName(part)
    return out.orderBy("kind", "value")


def sort_rows(df: DataFrame, by: str, ascending: bool = True, tie: Sequence[str] = ()) -> DataFrame:
    """Order rows by one column with nulls last in both directions, ties by ``tie`` columns."""
    first = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    return df.orderBy(first, *[F.col(c).asc() for c in tie])
