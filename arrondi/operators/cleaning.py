"""Projections, filters and cleaning steps of sale and station tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrondi.functions.columns import commune_to_postal, unit_price
from arrondi.operators.quantiles import group_medians, group_quantiles, join_null_safe


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, drop and relabel columns (pruned down to the scan by the optimizer)."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    return df


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim surrounding whitespace from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def filter_sales(
    df: DataFrame,
    kind: str = "Appartement",
    nature: str = "Vente",
    min_area: float = 9.0,
) -> DataFrame:
    """Keep lines of one property type and transfer kind whose area is strictly above ``min_area``.

    Matches are exact and case-sensitive; a null in any of the three columns fails.
    """
    return df.where(
        (F.col("type_local") == F.lit(kind))
        & (F.col("nature_mutation") == F.lit(nature))
        & (F.col("surface_reelle_bati") > F.lit(float(min_area)))
    )


def replace_value(df: DataFrame, cols: Sequence[str], old=0, new=1) -> DataFrame:
    """Replace ``old`` by ``new`` in the given columns; nulls stay null."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c)) for c in cols})


def impute_group_median(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Fill a missing ``col`` with the exact median of its group.

    Every row of ``df`` counts toward the medians. A group with no value stays null,
    and a row whose group key is null gets null, even if it had a value.
    """
    by = list(by)
    medians = group_medians(df, {"__median": F.col(col)}, by)
    joined = join_null_safe(df, medians, by, "left")
    key_known = None
    for k in by:
        c = F.col(k).isNotNull()
        key_known = c if key_known is None else key_known & c
    filled = F.when(key_known, F.coalesce(F.col(col), F.col("__median")))
    return joined.withColumn(col, filled).drop("__median")


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def iqr_fence(df: DataFrame, col: str, low: float = 1.5, high: float = 1.0) -> DataFrame:
    """One-row table of the interquartile fence: ``q1``, ``q3``, ``lower``, ``upper``.

    Quartiles are exact and linearly interpolated over every non-null value.
    ``lower = q1 - low * IQR`` and ``upper = q3 + high * IQR``; asymmetric by default.
    """
    qs = group_quantiles(df, col, [0.25, 0.75], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        "q1", "q3",
        (F.col("q1") - F.lit(float(low)) * iqr).alias("lower"),
        (F.col("q3") + F.lit(float(high)) * iqr).alias("upper"),
    )


def iqr_filter(df: DataFrame, col: str, fence: DataFrame) -> DataFrame:
    """Keep rows with ``lower <= col <= upper``, bounds included; the fence is one broadcast row."""
    one = F.broadcast(fence.select(F.col("lower").alias("__lower"), F.col("upper").alias("__upper")))
    return (
        df.crossJoin(one)
        .where(F.col(col).between(F.col("__lower"), F.col("__upper")))
        .drop("__lower", "__upper")
    )


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose text starts with ``prefix``; case-sensitive, nulls fail."""
    return df.where(F.col(col).startswith(prefix))


def with_unit_price(df: DataFrame, value: str = "valeur_fonciere", area: str = "surface_reelle_bati") -> DataFrame:
    return df.withColumn("price_per_sqrtm", unit_price(value, area))


def postal_from_commune(df: DataFrame, col: str = "commune_code") -> DataFrame:
    return df.withColumn(col, commune_to_postal(col))


def sample_key(seed: int, id_col: str) -> Column:
    """A seeded 64-bit hash of the row id: a repeatable random order of rows."""
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def sample_rows(df: DataFrame, n: int, id_col: str = "row_id", seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows without replacement, repeatable for a seed.

    Rows are ranked by a seeded hash of their id. A pre-filter on the hash keeps a
    little more than ``n`` rows (six standard deviations of margin), so only about
    ``n`` rows reach the final ordered limit, whatever the table's size. When the
    margin was not enough the whole table is ranked instead.
    """
    total = df.count()
    if total <= n:
        return df
    key = sample_key(seed, id_col)
    fraction = min(1.0, (n + 6.0 * math.sqrt(n) + 10.0) / total)
    # Hash values are uniform over the signed 64-bit range; keep those below the cut.
    cut = int(-(2**63) + fraction * (2**64 - 1))
    candidates = df.where(key <= F.lit(cut)) if fraction < 1.0 else df
    if fraction < 1.0 and candidates.count() < n:
        candidates = df
    return candidates.orderBy(key, F.col(id_col)).limit(n)
