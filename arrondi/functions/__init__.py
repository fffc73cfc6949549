"""Scalar column expressions shared by the operators."""

from arrondi.functions.columns import (
    CITY_CENTRE,
    EARTH_RADIUS_KM,
    SURFACE_BANDS,
    bucketize,
    calendar_columns,
    commune_to_postal,
    day_of_week,
    dwelling_columns,
    flag,
    haversine_km,
    nan_to_null,
    nan_to_null_all,
    planar_distance,
    proximity_flag,
    residual_columns,
    round_even,
    split_year_month,
    unit_price,
    year_month,
    year_month_from_date,
)

__all__ = [
    "CITY_CENTRE",
    "EARTH_RADIUS_KM",
    "SURFACE_BANDS",
    "bucketize",
    "calendar_columns",
    "commune_to_postal",
    "day_of_week",
    "dwelling_columns",
    "flag",
    "haversine_km",
    "nan_to_null",
    "nan_to_null_all",
    "planar_distance",
    "proximity_flag",
    "residual_columns",
    "round_even",
    "split_year_month",
    "unit_price",
    "year_month",
    "year_month_from_date",
]
