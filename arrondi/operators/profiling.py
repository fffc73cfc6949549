"""Column profiles and null counts, each in a small number of combinable passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrondi.operators.quantiles import quantiles_long

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

PROFILE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, "
    "q75 double, max double, distinct bigint, top string, freq bigint"
)


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: ``count`` of non-null values, then

    * numbers: ``mean``, sample ``std``, ``min``, exact interpolated ``q25``/``q50``/``q75``, ``max``;
    * other columns: ``distinct`` non-null values, a most frequent value ``top`` as text and its ``freq``.

    Numeric moments come from one wide aggregate, quartiles from the exact quantile
    operator over all numeric columns at once, and text frequencies from one
    ``(column, value)`` count that combines map-side.
    """
    spark = df.sparkSession
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    other = [f for f in df.schema.fields if not isinstance(f.dataType, _NUMERIC)]
    parts: list[DataFrame] = []
    if numeric:
        aggs = []
        for c in numeric:
            x = F.col(c).cast("double")
            aggs += [
                F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
            ]
        wide = df.agg(*aggs)
        rows = F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
            )
            for c in numeric
        ]))
        moments = wide.select(rows)
        qs = quantiles_long(df, numeric, [0.25, 0.5, 0.75]).groupBy(F.col("measure").alias("column_name")).agg(
            F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q25"),
            F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("q50"),
            F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q75"),
        )
        parts.append(
            moments.join(qs, "column_name", "left").select(
                "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
                F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
            )
        )
    if other:
        pairs = F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in other]))
        counts = df.select(pairs).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        valued = F.col("value").isNotNull()
        per_col = counts.groupBy("column_name").agg(
            F.sum(F.when(valued, F.col("n")).otherwise(0)).alias("count"),
            F.count_if(valued).alias("distinct"),
            F.max_by(F.when(valued, F.col("value")), F.when(valued, F.col("n"))).alias("top"),
            F.max(F.when(valued, F.col("n"))).alias("freq"),
        )
        parts.append(
            per_col.select(
                "column_name", F.col("count").cast("bigint").alias("count"),
                *[F.lit(None).cast("double").alias(n) for n in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                "distinct", "top", "freq",
            )
        )
    if not parts:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, plus a ``total`` row summing them, in a single pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]))
    per_column = wide.select(rows)
    total = per_column.agg(F.lit("total").alias("column_name"), F.sum("null_count").cast("bigint").alias("null_count"))
    return per_column.select("column_name", F.col("null_count").cast("bigint")).unionByName(total)
