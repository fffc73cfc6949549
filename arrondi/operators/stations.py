"""Per-station statistics learned from training sales and the features derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.functions.columns import flag, round_even
from arrondi.operators.quantiles import group_medians, join_null_safe
from arrondi.session import broadcast_if_small

STATION_COLUMNS = (
    "station_avg_surface",
    "station_surface_std",
    "station_median_surface",
    "station_tx_count",
    "station_avg_rooms",
    "station_rooms_std",
    "station_median_rooms",
    "station_surface_range",
)


def group_stats(
    train: DataFrame,
    key: str = "nearest_metro_station",
    area: str = "surface_reelle_bati",
    rooms: str = "nombre_pieces_principales",
) -> DataFrame:
    """Surface and room statistics per station name, in the order the features need.

    Mean, sample std, exact median and count of the area and mean, std and median of
    the rooms, each rounded half-to-even to 2 places; then the range
    ``(mean + 2 std) - (mean - 2 std)`` from the rounded values (null when the std is);
    only then a std of exactly 0 becomes 1.
    """
    moments = train.groupBy(key).agg(
        F.avg(area).alias("station_avg_surface"),
        F.stddev_samp(area).alias("station_surface_std"),
        F.count("*").cast("double").alias("station_tx_count"),
        F.avg(rooms).alias("station_avg_rooms"),
        F.stddev_samp(rooms).alias("station_rooms_std"),
    )
    medians = group_medians(train, {"station_median_surface": F.col(area), "station_median_rooms": F.col(rooms)}, [key])
    stats = join_null_safe(moments, medians, [key], "left")
    rounded = stats.select(key, *[round_even(c, 2).alias(c) for c in stats.columns if c != key])
    avg, std = F.col("station_avg_surface"), F.col("station_surface_std")
    ranged = rounded.withColumn("station_surface_range", (avg + F.lit(2.0) * std) - (avg - F.lit(2.0) * std))
    one_if_zero = {c: F.when(F.col(c) == 0, F.lit(1.0)).otherwise(F.col(c)) for c in ("station_surface_std", "station_rooms_std")}
    return ranged.withColumns(one_if_zero).select(key, *STATION_COLUMNS)


def attach_group_stats(df: DataFrame, stats: DataFrame, key: str = "nearest_metro_station") -> DataFrame:
    """Left-join per-station statistics (a small, size-checked broadcast) onto every row."""
    return df.join(broadcast_if_small(stats), key, "left")


def fill_from_train_mean(df: DataFrame, cols: Sequence[str] = STATION_COLUMNS, split: str = "split", train: str = "train") -> DataFrame:
    """Fill each column's nulls with its mean over the training rows, nulls skipped, unrounded.

    The means are one aggregate row broadcast to every task.
    """
    means = df.where(F.col(split) == F.lit(train)).agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols])
    return (
        df.crossJoin(F.broadcast(means))
        .withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in cols})
        .drop(*[f"__mean_{c}" for c in cols])
    )


def relative_to_group(df: DataFrame, area: str = "surface_reelle_bati", rooms: str = "nombre_pieces_principales") -> DataFrame:
    """A sale against its station: z-scores of area and rooms and a strict larger-than-median flag."""
    return df.withColumns({
        "surface_vs_station_avg": F.try_divide(F.col(area) - F.col("station_avg_surface"), F.col("station_surface_std")),
        "rooms_vs_station_avg": F.try_divide(F.col(rooms) - F.col("station_avg_rooms"), F.col("station_rooms_std")),
        "larger_than_station_median": flag(F.col(area) > F.col("station_median_surface")),
    })
