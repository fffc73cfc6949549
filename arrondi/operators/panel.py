"""Zone-by-month panels and market-activity features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.functions.columns import year_month_from_date
from arrondi.operators.quantiles import group_medians, join_null_safe

# The 24 per-cell medians of the feature panel, in panel order.
PANEL_MEDIANS = (
    "price_per_sqrtm",
    "valeur_fonciere",
    "nombre_pieces_principales",
    "surface_reelle_bati",
    "surface_per_piece",
    "days_since_start",
    "dist_center",
    "nearest_metro_dist_km",
    "station_tx_count",
    "station_avg_surface",
    "station_surface_std",
    "station_median_surface",
    "station_avg_rooms",
    "station_rooms_std",
    "station_median_rooms",
    "station_surface_range",
    "surface_vs_station_avg",
    "rooms_vs_station_avg",
    "larger_than_station_median",
    "metro_count_300m",
    "metro_count_500m",
    "very_close_to_metro",
    "is_studio",
    "is_large",
)

PANEL_KEYS = ("split", "code_postal", "year", "month")


def monthly_panel(rows: DataFrame, keys: Sequence[str] = PANEL_KEYS, medians: Sequence[str] = PANEL_MEDIANS) -> DataFrame:
    """One row per ``keys`` group: exact medians of ``medians`` (nulls skipped), mean position,
    the most frequent ``geo_cluster`` (smallest on a tie) and the earliest ``date_mutation``.

    Moments, mode and minimum combine map-side in one aggregate; the medians come from
    the exact quantile operator over all columns at once, joined back by key.
    """
    keys = list(keys)
    base = rows.groupBy(*keys).agg(
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
        F.mode("geo_cluster", deterministic=True).cast("int").alias("geo_cluster"),
        F.min("date_mutation").alias("date_mutation"),
    )
    meds = group_medians(rows, {c: F.col(c).cast("double") for c in medians}, keys)
    joined = join_null_safe(base, meds, keys, "left")
    return joined.select(*keys, *[F.col(c).cast("double").alias(c) for c in medians], "longitude", "latitude",
                         "geo_cluster", "date_mutation")


def market_activity(
    rows: DataFrame,
    keys: Sequence[str] = PANEL_KEYS,
    zone: str = "code_postal",
    split: str = "split",
    train: str = "train",
) -> DataFrame:
    """Per panel cell: ``transaction_count`` and its zone's training activity.

    ``total_transactions_train`` is the zone's number of training sales, or for a zone
    without any, the unweighted mean over zones that have some;
    ``market_activity_ratio = transaction_count / total_transactions_train``;
    ``historical_tx_count`` is the same count with 0 for an unseen zone.
    """
    keys = list(keys)
    cells = rows.groupBy(*keys).agg(F.count("*").alias("transaction_count"))
    per_zone = rows.where(F.col(split) == F.lit(train)).groupBy(zone).agg(F.count("*").alias("__n_train"))
    mean_zone = per_zone.agg(F.avg("__n_train").alias("__mean_train"))
    joined = join_null_safe(cells, F.broadcast(per_zone), [zone], "left").crossJoin(F.broadcast(mean_zone))
    total = F.coalesce(F.col("__n_train").cast("double"), F.col("__mean_train"))
    return joined.select(
        *keys,
        "transaction_count",
        total.alias("total_transactions_train"),
        F.try_divide(F.col("transaction_count").cast("double"), total).alias("market_activity_ratio"),
        F.coalesce(F.col("__n_train"), F.lit(0)).cast("bigint").alias("historical_tx_count"),
    )


MEAN_PANEL_COLUMNS = ("price_per_sqrtm", "nombre_pieces_principales", "surface_reelle_bati", "valeur_fonciere", "longitude", "latitude")


def monthly_mean_panel(sales: DataFrame, zone: str = "code_postal", date: str = "date_mutation",
                       columns: Sequence[str] = MEAN_PANEL_COLUMNS) -> DataFrame:
    """Means per zone and ``yyyy-MM`` month label, in one combinable aggregate."""
    return sales.groupBy(zone, year_month_from_date(date).alias("annee_mois")).agg(
        *[F.avg(c).alias(c) for c in columns]
    )
