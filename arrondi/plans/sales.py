"""Sale cleaning jobs: from published extract lines to clean apartment sales.

Each public function takes a Spark session and the folder holding the tables and
returns a DataFrame. The cleaning chain is, in this order: stack the extracts by
name, keep apartment sales, count zero rooms as one, fill missing prices with the
postal code's median, drop incomplete lines, derive the price per square metre and
drop prices outside the asymmetric interquartile fence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.functions.columns import unit_price
from arrondi.operators.cleaning import (
    drop_incomplete,
    filter_sales,
    impute_group_median,
    iqr_fence,
    iqr_filter,
    replace_value,
    sample_rows,
)
from arrondi.operators.profiling import null_counts as count_nulls
from arrondi.operators.profiling import profile
from arrondi.operators.quantiles import approx_group_quantiles, group_quantiles
from arrondi.plans.cache import stored
from arrondi.session import cut_lineage, spread_if_small, work_path
from arrondi.sources.tables import read_csv_extracts, read_sales_extracts, read_table, write_table

# Columns that must all be present for a sale to be kept.
REQUIRED_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "valeur_fonciere",
    "adresse_nom_voie",
    "code_postal",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)

CLEAN_COLUMNS = (
    "row_id",
    "id_mutation",
    "date_mutation",
    "valeur_fonciere",
    "adresse_nom_voie",
    "code_postal",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
    "price_per_sqrtm",
)


def apartment_sales(raw: DataFrame) -> DataFrame:
    """Apartment sales above 9 m2 with zero rooms counted as one."""
    return replace_value(filter_sales(raw), ["nombre_pieces_principales"])


def priced_sales(raw: DataFrame) -> DataFrame:
    """Cleaning up to the unit price: filter, impute by postal code, drop incomplete, price."""
    kept = apartment_sales(raw)
    imputed = impute_group_median(kept, "valeur_fonciere", ["code_postal"])
    complete = drop_incomplete(imputed, REQUIRED_COLUMNS)
    return complete.withColumn("price_per_sqrtm", unit_price()).select(*CLEAN_COLUMNS)


def fence_sales(priced: DataFrame) -> DataFrame:
    """Drop unit prices outside ``[q1 - 1.5 IQR, q3 + 1.0 IQR]``."""
    return iqr_filter(priced, "price_per_sqrtm", iqr_fence(priced, "price_per_sqrtm"))


def clean_sales_frame(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain over stacked extract lines."""
    return fence_sales(cut_lineage(priced_sales(raw)))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every yearly extract with the declared schema, stacked by column name."""
    return read_sales_extracts(spark, base_dir)


def filter_apartment_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apartment sales larger than 9 m2 with zero rooms counted as one, repeats kept."""
    kept = apartment_sales(read_table(spark, base_dir, "mutations"))
    return kept.select("row_id", "code_postal", "valeur_fonciere", "surface_reelle_bati", "nombre_pieces_principales")


def impute_price_by_zone_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing sale prices filled with the exact median price of the same postal code."""
    kept = apartment_sales(read_table(spark, base_dir, "mutations"))
    return impute_group_median(kept, "valeur_fonciere", ["code_postal"]).select("row_id", "code_postal", "valeur_fonciere")


def priced_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced sales before the fence, written once per session."""
    return stored(spark, "priced_sales", base_dir, lambda: priced_sales(read_sales(spark, base_dir)))


def clean_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales, written once per session to the shared checkpoint folder."""
    return stored(spark, "clean_sales", base_dir, lambda: fence_sales(spread_if_small(priced_sales_table(spark, base_dir))))


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean apartment sales with their price per square metre, outliers removed."""
    return clean_sales_table(spark, base_dir)


def clean_csv_extracts(spark: SparkSession, paths: Sequence[str], target: str) -> DataFrame:
    """Clean the sales of published yearly CSV files and write them as headed CSV under ``target``.

    Returns the clean sales as written.
    """
    clean = cut_lineage(clean_sales_frame(read_csv_extracts(spark, paths)), "clean-csv-sales")
    write_table(clean, target, fmt="csv", mode="error")
    return clean


def rejected_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line that cleaning drops, with the first rule it fails.

    The lines are also written with all their columns to a table of their own.
    """
    raw = read_table(spark, base_dir, "mutations")
    priced = priced_sales_table(spark, base_dir).select("row_id", "price_per_sqrtm")
    fence = F.broadcast(iqr_fence(priced, "price_per_sqrtm").select("lower", "upper"))
    fails = lambda condition: ~F.coalesce(condition, F.lit(False))
    reason = (
        F.when(fails(F.col("type_local") == "Appartement"), "not_apartment")
        .when(fails(F.col("nature_mutation") == "Vente"), "not_sale")
        .when(fails(F.col("surface_reelle_bati") > 9), "too_small")
        .when(F.col("price_per_sqrtm").isNull(), "incomplete")
        .when(F.col("price_per_sqrtm") < F.col("lower"), "price_too_low")
        .when(F.col("price_per_sqrtm") > F.col("upper"), "price_too_high")
    )
    judged = raw.join(priced, "row_id", "left").crossJoin(fence).withColumn("reason", reason)
    rejected = cut_lineage(judged.where("reason is not null").select(*raw.columns, "reason"), "rejected-sale-lines")
    return rejected.select("row_id", "extract_year", "reason")


def sale_act_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unit price per sale act: its price over the built area of all its lines.

    Lines published again count once. Only acts with an apartment sale are kept.
    """
    raw = read_table(spark, base_dir, "mutations").drop("row_id", "extract_year", "loaded_at").distinct()
    apartment = (F.col("type_local") == "Appartement") & (F.col("nature_mutation") == "Vente") & (F.col("surface_reelle_bati") > 9)
    acts = raw.groupBy("id_mutation").agg(
        F.min("date_mutation").alias("date_mutation"),
        F.when(F.min("code_postal") == F.max("code_postal"), F.min("code_postal")).alias("code_postal"),
        F.count("*").alias("line_count"),
        F.count_if(apartment).alias("apartment_count"),
        F.sum("surface_reelle_bati").alias("total_surface"),
        F.max("valeur_fonciere").alias("valeur_fonciere"),
    )
    price = F.when(F.col("total_surface") > 0, F.col("valeur_fonciere") / F.col("total_surface"))
    return acts.where("apartment_count > 0").withColumn("price_per_sqrtm", price)


def price_iqr_fence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fence on unit price with the number of priced sales it keeps and drops."""
    priced = priced_sales_table(spark, base_dir)
    fence = F.broadcast(iqr_fence(priced, "price_per_sqrtm"))
    inside = F.col("price_per_sqrtm").between(F.col("lower"), F.col("upper"))
    return (
        priced.select("price_per_sqrtm").crossJoin(fence)
        .groupBy("q1", "q3", "lower", "upper")
        .agg(F.count_if(inside).alias("kept"), F.count_if(~inside | inside.isNull()).alias("dropped"))
    )


def zone_month_median_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median unit price and sale count per postal code and month."""
    sales = clean_sales_table(spark, base_dir).withColumns(
        {"year": F.year("date_mutation"), "month": F.month("date_mutation")}
    )
    by = ["code_postal", "year", "month"]
    counts = sales.groupBy(*by).agg(F.count("*").alias("transaction_count"))
    medians = group_quantiles(sales, "price_per_sqrtm", [0.5], by, names=["median_price_per_sqrtm"])
    return counts.join(medians, by, "left").select(*by, "median_price_per_sqrtm", "transaction_count")


def approx_zone_month_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median unit price per postal code and month (rank error at most 1 in 10,000)."""
    sales = clean_sales_table(spark, base_dir).withColumns(
        {"year": F.year("date_mutation"), "month": F.month("date_mutation")}
    )
    by = ["code_postal", "year", "month"]
    return sales.groupBy(*by).agg(
        F.percentile_approx("price_per_sqrtm", 0.5, 10_000).alias("median_price_per_sqrtm"),
        F.count("*").alias("transaction_count"),
    )


def approx_price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the priced sales' unit price in one combinable pass."""
    return approx_group_quantiles(priced_sales_table(spark, base_dir), "price_per_sqrtm", [0.25, 0.75])


def price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 25th, 50th, 75th and 90th percentiles of the clean sales' unit price."""
    from arrondi.operators.quantiles import quantiles_long

    long = quantiles_long(clean_sales_table(spark, base_dir), "price_per_sqrtm", [0.25, 0.5, 0.75, 0.9])
    return long.select("prob", "value")


def sample_sales(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """An exact-size, seeded random sample of clean sales without replacement."""
    return sample_rows(clean_sales_table(spark, base_dir), n, "row_id", seed)


def profile_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column profile of every raw sale line."""
    return profile(read_table(spark, base_dir, "mutations"))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw sale column and in total."""
    return count_nulls(read_table(spark, base_dir, "mutations"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check
# the distributed plans above with a naive, single-engine formulation.
# ---------------------------------------------------------------------------

APARTMENT_SALES_SQL = """
SELECT row_id, extract_year, id_mutation, date_mutation, nature_mutation, valeur_fonciere, adresse_nom_voie,
       code_postal, type_local, surface_reelle_bati,
       CASE WHEN nombre_pieces_principales = 0 THEN 1 ELSE nombre_pieces_principales END AS nombre_pieces_principales,
       longitude, latitude
FROM mutations
WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND surface_reelle_bati > 9
"""

IMPUTED_SALES_SQL = f"""
WITH kept AS ({APARTMENT_SALES_SQL}),
med AS (
  SELECT code_postal, quantile_cont(valeur_fonciere, 0.5) AS m
  FROM kept WHERE code_postal IS NOT NULL GROUP BY code_postal
)
SELECT kept.* REPLACE (
         CASE WHEN kept.code_postal IS NULL THEN NULL ELSE coalesce(kept.valeur_fonciere, med.m) END AS valeur_fonciere)
FROM kept LEFT JOIN med ON kept.code_postal = med.code_postal
"""

PRICED_SALES_SQL = f"""
SELECT row_id, id_mutation, date_mutation, valeur_fonciere, adresse_nom_voie, code_postal, surface_reelle_bati,
       nombre_pieces_principales, longitude, latitude, valeur_fonciere / surface_reelle_bati AS price_per_sqrtm
FROM ({IMPUTED_SALES_SQL})
WHERE id_mutation IS NOT NULL AND date_mutation IS NOT NULL AND valeur_fonciere IS NOT NULL
  AND adresse_nom_voie IS NOT NULL AND code_postal IS NOT NULL AND surface_reelle_bati IS NOT NULL
  AND nombre_pieces_principales IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
"""

PRICE_FENCE_SQL = f"""
WITH priced AS ({PRICED_SALES_SQL}),
q AS (SELECT quantile_cont(price_per_sqrtm, 0.25) AS q1, quantile_cont(price_per_sqrtm, 0.75) AS q3 FROM priced),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.0 * (q3 - q1) AS upper FROM q)
SELECT q1, q3, lower, upper,
       count(*) FILTER (WHERE price_per_sqrtm BETWEEN lower AND upper) AS kept,
       count(*) FILTER (WHERE NOT (price_per_sqrtm BETWEEN lower AND upper)) AS dropped
FROM priced, f GROUP BY q1, q3, lower, upper
"""

CLEAN_SALES_SQL = f"""
WITH priced AS ({PRICED_SALES_SQL}),
q AS (SELECT quantile_cont(price_per_sqrtm, 0.25) AS q1, quantile_cont(price_per_sqrtm, 0.75) AS q3 FROM priced)
SELECT priced.* FROM priced, q
WHERE price_per_sqrtm BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.0 * (q3 - q1)
"""

ZONE_MONTH_MEDIAN_PRICE_SQL = f"""
SELECT code_postal, CAST(year(date_mutation) AS INT) AS year, CAST(month(date_mutation) AS INT) AS month,
       quantile_cont(price_per_sqrtm, 0.5) AS median_price_per_sqrtm, count(*) AS transaction_count
FROM ({CLEAN_SALES_SQL}) GROUP BY ALL
"""

FILTER_APARTMENT_SALES_SQL = f"""
SELECT row_id, code_postal, valeur_fonciere, surface_reelle_bati, nombre_pieces_principales
FROM ({APARTMENT_SALES_SQL})
"""

IMPUTE_PRICE_BY_ZONE_MEDIAN_SQL = f"SELECT row_id, code_postal, valeur_fonciere FROM ({IMPUTED_SALES_SQL})"

PRICE_QUANTILES_SQL = f"""
SELECT unnest([0.25, 0.5, 0.75, 0.9]) AS prob,
       unnest(quantile_cont(price_per_sqrtm, [0.25, 0.5, 0.75, 0.9])) AS value
FROM ({CLEAN_SALES_SQL})
"""

READ_SALES_EXTRACTS_SQL = """
SELECT row_id, extract_year, id_mutation, date_mutation, nature_mutation, valeur_fonciere, adresse_nom_voie,
       code_postal, type_local, surface_reelle_bati, nombre_pieces_principales, longitude, latitude
FROM mutations
"""

NULL_COUNTS_SQL = """
WITH u AS (
  UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM mutations) ON COLUMNS(*) INTO NAME column_name VALUE v
), present AS (SELECT column_name, count(*) AS n FROM u GROUP BY column_name),
cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM mutations)),
per AS (
  SELECT cols.column_name, (SELECT count(*) FROM mutations) - coalesce(present.n, 0) AS null_count
  FROM cols LEFT JOIN present USING (column_name)
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM per
UNION ALL SELECT 'total', CAST(sum(null_count) AS BIGINT) FROM per
"""


SALE_ACT_PRICES_SQL = """
WITH lines AS (SELECT DISTINCT * EXCLUDE (row_id, extract_year, loaded_at) FROM mutations)
SELECT id_mutation, min(date_mutation) AS date_mutation,
       CASE WHEN count(DISTINCT code_postal) = 1 THEN min(code_postal) END AS code_postal,
       count(*) AS line_count,
       count(*) FILTER (type_local = 'Appartement' AND nature_mutation = 'Vente' AND surface_reelle_bati > 9) AS apartment_count,
       sum(surface_reelle_bati) AS total_surface, max(valeur_fonciere) AS valeur_fonciere,
       CASE WHEN sum(surface_reelle_bati) > 0 THEN max(valeur_fonciere) / sum(surface_reelle_bati) END AS price_per_sqrtm
FROM lines GROUP BY id_mutation HAVING apartment_count > 0
"""
