"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Divisions use ``try_divide``: ANSI mode would otherwise fail on a zero denominator,
and a missing ratio is the right answer there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mean Earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0
# Reference point of the planar distance to the city centre, in degrees (longitude, latitude).
CITY_CENTRE = (2.3384444444444446, 48.86152777777778)
# Kilometres per degree used by the planar distance.
KM_PER_DEGREE = 111.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating NaN becomes SQL null, so aggregates skip it and comparisons fail."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column of ``df``."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.withColumns({name: nan_to_null(name) for name in floats})


def unit_price(value: str | Column = "valeur_fonciere", area: str | Column = "surface_reelle_bati") -> Column:
    """Price per square metre; null when either side is null or the area is 0."""
    return F.try_divide(col_(value), col_(area))


def day_of_week(date: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col_(date))


def calendar_columns(date: str | Column = "date_mutation") -> dict[str, Column]:
    """``year``, ``month`` and ``day_of_week`` (Monday 0) of a date column."""
    d = col_(date)
    return {"year": F.year(d), "month": F.month(d), "day_of_week": day_of_week(d)}


def year_month_from_date(date: str | Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(col_(date), "yyyy-MM")


def year_month(year: str | Column = "year", month: str | Column = "month") -> Column:
    """``yyyy-MM`` label from integer year and month."""
    return F.concat_ws(
        "-",
        F.lpad(col_(year).cast("string"), 4, "0"),
        F.lpad(col_(month).cast("string"), 2, "0"),
    )


def split_year_month(label: str | Column) -> dict[str, Column]:
    """Inverse of :func:`year_month`: integer ``year`` and ``month`` from a ``yyyy-MM`` label."""
    lab = col_(label)
    return {
        "year": F.substring(lab, 1, 4).try_cast("int"),
        "month": F.substring(lab, 6, 2).try_cast("int"),
    }


def commune_to_postal(code: str | Column) -> Column:
    """Postal code of an INSEE commune code: the third-last digit becomes 0.

    75112 becomes 75012, 75056 stays 75056; null stays null.
    """
    text = col_(code).cast("string")
    n = F.length(text)
    rewritten = F.concat(F.substring(text, 1, n - 3), F.lit("0"), F.substring(text, -2, 2))
    return F.when(n >= 3, rewritten).otherwise(text).try_cast("int")


def planar_distance(
    lon: str | Column = "longitude",
    lat: str | Column = "latitude",
    centre: tuple[float, float] = CITY_CENTRE,
) -> Column:
    """``111 * sqrt(dlon^2 + dlat^2)`` in km from ``centre``; ignores the latitude's shrinking of longitude."""
    dlon = col_(lon) - F.lit(centre[0])
    dlat = col_(lat) - F.lit(centre[1])
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlon * dlon + dlat * dlat)


def haversine_km(
    lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column
) -> Column:
    """Great-circle distance in km.

    ``a = sin^2(dlat/2) + cos lat1 * cos lat2 * sin^2(dlon/2)`` in radians and
    ``d = 2 * 6371 * asin(sqrt(min(a, 1)))``. Every term is written once, because array
    functions compute a repeated term anew for each element. Rounding may lift ``a`` above 1,
    where ``asin`` gives NaN, which stands for a quarter turn; ``least`` would skip a null.
    """
    p1 = F.radians(col_(lat1))
    p2 = F.radians(col_(lat2))
    half_dlat = (p2 - p1) / 2
    half_dlon = (F.radians(col_(lon2)) - F.radians(col_(lon1))) / 2
    a = F.pow(F.sin(half_dlat), F.lit(2.0)) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(half_dlon), F.lit(2.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.nanvl(F.asin(F.sqrt(a)), F.lit(math.pi / 2))


def proximity_flag(dist: str | Column, km: float = 0.1) -> Column:
    """1 when the distance is strictly under ``km``, else 0 (also when unknown)."""
    return F.coalesce((col_(dist) < F.lit(km)).cast("int"), F.lit(0))


def flag(cond: Column) -> Column:
    """0/1 integer of a condition; an unknown condition gives 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def dwelling_columns(area: str | Column = "surface_reelle_bati", rooms: str | Column = "nombre_pieces_principales") -> dict[str, Column]:
    """``surface_per_piece`` (0 rooms counts as 1), ``is_studio`` (1 room) and ``is_large`` (4 rooms or more)."""
    r = col_(rooms)
    denominator = F.when(r == 0, F.lit(1)).otherwise(r)
    return {
        "surface_per_piece": F.try_divide(col_(area), denominator),
        "is_studio": flag(r == 1),
        "is_large": flag(r >= 4),
    }


# Size bands of the living area: right-closed intervals (lower, upper] and their labels.
SURFACE_BANDS = ((9.0, 40.0, "small"), (40.0, 80.0, "medium"), (80.0, None, "large"))


def bucketize(c: str | Column, bands: Sequence[tuple[float, float | None, str]] = SURFACE_BANDS) -> Column:
    """Label of the right-closed band ``(lower, upper]`` holding the value; null outside every band."""
    x = col_(c)
    expr = None
    for lower, upper, label in bands:
        cond = x > F.lit(lower)
        if upper is not None:
            cond = cond & (x <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def round_even(c: str | Column, digits: int = 2) -> Column:
    """Round half to even on the scaled value: ``rint(x * 10^d) / 10^d``.

    Matches NumPy/pandas rounding of binary doubles, which ``round`` and ``bround`` do not.
    """
    scale = float(10**digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def residual_columns(
    actual: str | Column = "actual_price_m2", predicted: str | Column = "predicted_price_m2", pct_digits: int | None = None
) -> dict[str, Column]:
    """``error = predicted - actual``, ``abs_error``, ``pct_error`` (null when actual is 0) and ``abs_pct_error``.

    Percentages are rounded half to even to ``pct_digits`` places if it is given.
    """
    error = col_(predicted) - col_(actual)
    pct = F.try_divide(error, col_(actual)) * F.lit(100.0)
    pct = pct if pct_digits is None else round_even(pct, pct_digits)
    return {
        "error": error,
        "abs_error": F.abs(error),
        "pct_error": pct,
        "abs_pct_error": F.abs(pct),
    }
