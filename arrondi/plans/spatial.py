"""Station cleaning and the sale-to-station spatial jobs.

Stations used by the spatial jobs are the clean city station rows with both
coordinates present; every row counts, so a station served by k lines counts k times.
Distances are great-circle kilometres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.functions.columns import (
    bucketize,
    calendar_columns,
    dwelling_columns,
    planar_distance,
    proximity_flag,
)
from arrondi.operators.cleaning import filter_prefix, postal_from_commune, project, strip_column_names
from arrondi.operators.geo import nearest_sites, radius_counts, radius_join
from arrondi.plans.cache import stored
from arrondi.plans.sales import CLEAN_COLUMNS, CLEAN_SALES_SQL, clean_sales_table
from arrondi.sources.tables import read_table

STATION_RENAMES = {"libelle_line": "line_name", "libelle_station": "station_name", "commune_code_insee": "commune_code"}
CLEAN_STATION_COLUMNS = ("station_row_id", "line_name", "station_name", "commune_code", "longitude", "latitude")
# Radii, in km, of the station counts.
COUNT_RADII = (0.3, 0.5)


def clean_stations_frame(raw: DataFrame, city_prefix: str = "Paris") -> DataFrame:
    """Station rows of the city, unused columns dropped, commune code turned into a postal code."""
    kept = filter_prefix(strip_column_names(raw), "commune_nom", city_prefix)
    renamed = project(kept, drop=["id_line", "commune_nom"], rename=STATION_RENAMES)
    return postal_from_commune(renamed, "commune_code").select(*CLEAN_STATION_COLUMNS)


def clean_stations_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean stations, written once per session to the shared checkpoint folder."""
    return stored(spark, "clean_stations", base_dir, lambda: clean_stations_frame(read_table(spark, base_dir, "stations")))


def clean_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city's transit station rows with postal codes."""
    return clean_stations_table(spark, base_dir)


def located_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_stations_table(spark, base_dir).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def nearest_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean sale, the nearest station row and its distance, however far."""
    res = nearest_sites(clean_sales_table(spark, base_dir), located_stations(spark, base_dir), k=1,
                        extra=("station_name", "line_name"))
    first = F.element_at("nearest", 1)
    return res.select("row_id", first["site_id"].alias("station_row_id"), first["station_name"].alias("station_name"),
                      first["line_name"].alias("line_name"), first["distance_km"].alias("distance_km"))


def nearest_k_stations(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per clean sale, the ``k`` nearest station rows, nearest first, ranked from 1."""
    res = nearest_sites(clean_sales_table(spark, base_dir), located_stations(spark, base_dir), k=k)
    return res.select("row_id", F.posexplode("nearest").alias("pos", "s")).select(
        "row_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("s.site_id").alias("station_row_id"),
        F.col("s.distance_km").alias("distance_km"),
    )


def stations_within_radius(spark: SparkSession, base_dir: str, km: float = 0.5) -> DataFrame:
    """Every (clean sale, station row) pair within ``km``, the bound included."""
    return radius_join(clean_sales_table(spark, base_dir), located_stations(spark, base_dir), km)


def station_counts_within_radii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station rows within 300 m and 500 m of every clean sale."""
    res = radius_counts(clean_sales_table(spark, base_dir), located_stations(spark, base_dir), COUNT_RADII,
                        names=["metro_count_300m", "metro_count_500m"])
    return res.select("row_id", F.col("metro_count_300m").cast("int"), F.col("metro_count_500m").cast("int"))


def enrich_sales_frame(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Every sale with calendar, distance, nearest-station, station-count and dwelling features added.

    The nearest station and both counts come from one spatial search, which carries the
    sales' columns along, so sales are never shuffled; the earliest sale date is a one-row
    aggregate broadcast to every task.
    """
    near = nearest_sites(sales, stations, k=1, extra=("station_name", "line_name"), count_radii=COUNT_RADII,
                         keep=[c for c in sales.columns if c != "row_id"])
    first = F.element_at("nearest", 1)
    near = near.select(
        *sales.columns,
        first["distance_km"].alias("nearest_metro_dist_km"),
        first["station_name"].alias("nearest_metro_station"),
        first["line_name"].alias("nearest_metro_line"),
        F.col("count_300m").cast("int").alias("metro_count_300m"),
        F.col("count_500m").cast("int").alias("metro_count_500m"),
    )
    start = F.broadcast(sales.agg(F.min("date_mutation").alias("__start")))
    unplaced = sales.where(F.col("latitude").isNull() | F.col("longitude").isNull())
    joined = near.unionByName(unplaced, allowMissingColumns=True).crossJoin(start).select(
        *near.columns,
        *[v.alias(k) for k, v in calendar_columns("date_mutation").items()],
        F.datediff("date_mutation", "__start").alias("days_since_start"),
        planar_distance().alias("dist_center"),
        *[v.alias(k) for k, v in dwelling_columns().items()],
        bucketize("surface_reelle_bati").alias("surface_category"),
    )
    return joined.select(
        *sales.columns, "year", "month", "day_of_week", "days_since_start", "dist_center", "nearest_metro_dist_km",
        "nearest_metro_station", "nearest_metro_line",
        F.coalesce("metro_count_300m", F.lit(0)).alias("metro_count_300m"),
        F.coalesce("metro_count_500m", F.lit(0)).alias("metro_count_500m"),
        proximity_flag("nearest_metro_dist_km", 0.1).alias("very_close_to_metro"),
        "surface_per_piece", "is_studio", "is_large", "surface_category",
    )


def enriched_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales with their features added, written once per session."""
    return stored(spark, "enriched_sales", base_dir,
                  lambda: enrich_sales_frame(clean_sales_table(spark, base_dir), located_stations(spark, base_dir)))


def enrich_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean sale with its calendar, distance, station and dwelling features."""
    clean = [c for c in CLEAN_COLUMNS if c != "row_id"]
    return enriched_sales_table(spark, base_dir).drop(*clean)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): brute-force pairs of every sale and station.
# ---------------------------------------------------------------------------

CLEAN_STATIONS_SQL = """
SELECT station_row_id, libelle_line AS line_name, libelle_station AS station_name,
       CAST(CASE WHEN length(CAST(commune_code_insee AS VARCHAR)) >= 3
                 THEN left(CAST(commune_code_insee AS VARCHAR), length(CAST(commune_code_insee AS VARCHAR)) - 3)
                      || '0' || right(CAST(commune_code_insee AS VARCHAR), 2)
                 ELSE CAST(commune_code_insee AS VARCHAR) END AS INT) AS commune_code,
       longitude, latitude
FROM stations WHERE starts_with(commune_nom, 'Paris')
"""

# Every pair of clean sale and located station with its great-circle distance.
SALE_STATION_PAIRS_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}),
t AS (SELECT * FROM ({CLEAN_STATIONS_SQL}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
p AS (
  SELECT s.row_id, t.station_row_id, t.station_name, t.line_name,
         sin((radians(t.latitude) - radians(s.latitude)) / 2) AS hy,
         sin((radians(t.longitude) - radians(s.longitude)) / 2) AS hx,
         cos(radians(s.latitude)) * cos(radians(t.latitude)) AS cc
  FROM s CROSS JOIN t
)
SELECT row_id, station_row_id, station_name, line_name,
       2 * 6371.0 * asin(sqrt(least(hy * hy + cc * (hx * hx), 1.0))) AS distance_km
FROM p
"""

NEAREST_STATION_SQL = f"""
SELECT row_id, station_row_id, station_name, line_name, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance_km, station_row_id) AS rk
  FROM ({SALE_STATION_PAIRS_SQL})
) WHERE rk = 1
"""

NEAREST_K_STATIONS_SQL = f"""
SELECT row_id, CAST(rk AS INT) AS rank, station_row_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance_km, station_row_id) AS rk
  FROM ({SALE_STATION_PAIRS_SQL})
) WHERE rk <= 3
"""

STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT row_id, station_row_id, distance_km FROM ({SALE_STATION_PAIRS_SQL}) WHERE distance_km <= 0.5
"""

STATION_COUNTS_WITHIN_RADII_SQL = f"""
SELECT s.row_id,
       CAST(count(p.row_id) FILTER (WHERE p.distance_km <= 0.3) AS INT) AS metro_count_300m,
       CAST(count(p.row_id) FILTER (WHERE p.distance_km <= 0.5) AS INT) AS metro_count_500m
FROM ({CLEAN_SALES_SQL}) s LEFT JOIN ({SALE_STATION_PAIRS_SQL}) p ON s.row_id = p.row_id
GROUP BY s.row_id
"""

ENRICH_SALES_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}),
n AS ({NEAREST_STATION_SQL}),
c AS ({STATION_COUNTS_WITHIN_RADII_SQL}),
st AS (SELECT min(date_mutation) AS d0 FROM s)
SELECT s.row_id, CAST(year(s.date_mutation) AS INT) AS year, CAST(month(s.date_mutation) AS INT) AS month,
       CAST(isodow(s.date_mutation) - 1 AS INT) AS day_of_week,
       CAST(s.date_mutation - st.d0 AS INT) AS days_since_start,
       111.0 * sqrt((s.longitude - 2.3384444444444446) * (s.longitude - 2.3384444444444446)
                    + (s.latitude - 48.86152777777778) * (s.latitude - 48.86152777777778)) AS dist_center,
       n.distance_km AS nearest_metro_dist_km, n.station_name AS nearest_metro_station,
       n.line_name AS nearest_metro_line, c.metro_count_300m, c.metro_count_500m,
       CAST(coalesce(n.distance_km < 0.1, false) AS INT) AS very_close_to_metro,
       s.surface_reelle_bati / CASE WHEN s.nombre_pieces_principales = 0 THEN 1 ELSE s.nombre_pieces_principales END
         AS surface_per_piece,
       CAST(coalesce(s.nombre_pieces_principales = 1, false) AS INT) AS is_studio,
       CAST(coalesce(s.nombre_pieces_principales >= 4, false) AS INT) AS is_large,
       CASE WHEN s.surface_reelle_bati > 9 AND s.surface_reelle_bati <= 40 THEN 'small'
            WHEN s.surface_reelle_bati > 40 AND s.surface_reelle_bati <= 80 THEN 'medium'
            WHEN s.surface_reelle_bati > 80 THEN 'large' END AS surface_category
FROM s CROSS JOIN st LEFT JOIN n ON s.row_id = n.row_id LEFT JOIN c ON s.row_id = c.row_id
"""
