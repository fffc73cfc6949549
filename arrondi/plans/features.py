"""Feature jobs: clusters, the chronological split, station statistics and the zone-month panel.

The panel job runs, in order: calendar, distance and station features of every
clean sale; geographic k-means; the 80/20 split by date; station statistics learned
from training sales, attached to every sale and filled with training means; then
the roll-up to one row per split, postal code and month with its market activity.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.functions.columns import CITY_CENTRE
from arrondi.operators.clustering import assign_clusters, cluster_summary as summarize_clusters, fit_geo_clusters
from arrondi.operators.panel import PANEL_KEYS, market_activity, monthly_mean_panel as mean_panel, monthly_panel
from arrondi.operators.splits import expanding_folds, split_at, split_dates, stratified_split as split_stratified
from arrondi.operators.stations import STATION_COLUMNS, attach_group_stats, fill_from_train_mean, group_stats, relative_to_group
from arrondi.plans.cache import remembered_state, stored
from arrondi.plans.sales import CLEAN_SALES_SQL, clean_sales_table
from arrondi.plans.spatial import ENRICH_SALES_SQL, enriched_sales_table
from arrondi.session import work_path

# k-means settings of the geographic clusters.
N_CLUSTERS = 20
N_RESTARTS = 10
MAX_ITER = 300
SEED = 42


def geo_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 renumbered k-means centroids of the clean sales, fitted and saved once per session."""
    return stored(spark, "geo_centroids", base_dir, lambda: fit_geo_clusters(
        clean_sales_table(spark, base_dir), N_CLUSTERS, N_RESTARTS, MAX_ITER, SEED)[0])


def clustered_sales_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, "clustered_sales", base_dir, lambda: assign_clusters(
        clean_sales_table(spark, base_dir).select("row_id", "longitude", "latitude"), geo_centroids(spark, base_dir)
    ).select("row_id", "geo_cluster", "distance_sq"))


def fit_geo_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean sale's geographic cluster, 0 to 19, from k-means with 10 restarts."""
    return clustered_sales_table(spark, base_dir).select("row_id", "geo_cluster")


def zone_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in centroids: each postal code's mean clean-sale position, numbered by code ascending."""
    means = clean_sales_table(spark, base_dir).groupBy("code_postal").agg(
        F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude")
    )
    packed = means.select(F.sort_array(F.collect_list(F.struct("code_postal", "longitude", "latitude"))).alias("cs"))
    return packed.select(F.posexplode("cs").alias("geo_cluster", "c")).select(
        F.col("geo_cluster").cast("int"), F.col("c.longitude").alias("longitude"), F.col("c.latitude").alias("latitude")
    )


def assign_nearest_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean sale's nearest postal-code centroid and its squared distance in degrees."""
    sales = clean_sales_table(spark, base_dir).select("row_id", "longitude", "latitude")
    return assign_clusters(sales, zone_centroids(spark, base_dir)).select("row_id", "geo_cluster", "distance_sq")


def cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean position and inertia of each postal-code centroid's cluster."""
    centroids = zone_centroids(spark, base_dir)
    sales = clean_sales_table(spark, base_dir).select("row_id", "longitude", "latitude")
    return summarize_clusters(assign_clusters(sales, centroids), centroids)


def with_split(spark: SparkSession, base_dir: str, sales: DataFrame) -> DataFrame:
    """Add ``split`` to clean sales; the dates around the cut are found once per session."""
    return split_at(sales, stored(spark, "split_dates", base_dir, lambda: split_dates(clean_sales_table(spark, base_dir))))


def split_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_split(spark, base_dir, clean_sales_table(spark, base_dir).select("row_id", "date_mutation")).select("row_id", "split")


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 80% of clean sales by date (then row id) are ``train``, the rest ``test``."""
    return split_table(spark, base_dir)


def sales_with_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean sale with its features and split."""
    return with_split(spark, base_dir, enriched_sales_table(spark, base_dir))


def station_statistics_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, "station_statistics", base_dir, lambda: group_stats(
        sales_with_split(spark, base_dir).where(F.col("split") == "train")
    ))


def station_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nearest station, rounded surface and room statistics of the training sales."""
    return station_statistics_table(spark, base_dir)


def with_station_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean sale with its features, split, station statistics and its comparison to them."""
    attached = attach_group_stats(sales_with_split(spark, base_dir), station_statistics_table(spark, base_dir))
    return relative_to_group(fill_from_train_mean(attached))


def station_relative_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with its station's training statistics, gaps filled, and its comparison to them."""
    return with_station_features(spark, base_dir).select(
        "row_id", "split", *STATION_COLUMNS, "surface_vs_station_avg", "rooms_vs_station_avg", "larger_than_station_median"
    )


def sale_features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per clean sale with every sale-level feature and its split.

    All of them are found row by row from small tables, so sales are never shuffled.
    """
    return stored(spark, "sale_features", base_dir, lambda: assign_clusters(
        with_station_features(spark, base_dir), geo_centroids(spark, base_dir)).drop("distance_sq"))


def panel_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, "zone_month_panel", base_dir, lambda: monthly_panel(sale_features_table(spark, base_dir)))


def panel_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keys of the feature panel's rows, without computing its features."""
    sales = with_split(spark, base_dir, clean_sales_table(spark, base_dir))
    return sales.select("split", "code_postal", F.year("date_mutation").alias("year"), F.month("date_mutation").alias("month")).distinct()


def panel_without_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature panel without its k-means cluster column."""
    return panel_table(spark, base_dir).drop("geo_cluster")


def zone_month_feature_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per split, postal code and month: feature medians, mean position, modal cluster, first date."""
    return panel_table(spark, base_dir)


def activity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, "market_activity", base_dir, lambda: market_activity(
        with_split(spark, base_dir, clean_sales_table(spark, base_dir).select("row_id", "code_postal", "date_mutation"))
        .withColumns({"year": F.year("date_mutation"), "month": F.month("date_mutation")})
    ))


def market_activity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per panel cell, its sale count and its zone's training activity with the unseen-zone fallbacks."""
    return activity_table(spark, base_dir)


def forest_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model panel: feature panel joined with market activity on split, postal code and month."""
    return panel_table(spark, base_dir).join(activity_table(spark, base_dir), list(PANEL_KEYS), "inner")


def build_panel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole feature job: clean sales and stations to the model panel, with fitted state saved.

    The fitted state (centroids, station statistics, start date and city centre) is
    written next to the panel so scoring can reuse it without refitting.
    """
    panel = forest_panel(spark, base_dir)
    panel_state(spark, base_dir)
    geo_centroids(spark, base_dir)
    return panel


def _write_panel_state(spark: SparkSession, base_dir: str) -> dict[str, str]:
    folder = work_path(spark, "panel_state")
    clean = clean_sales_table(spark, base_dir)
    clean.agg(F.min("date_mutation").alias("start_date")).crossJoin(
        spark.createDataFrame([CITY_CENTRE], "centre_longitude double, centre_latitude double")
    ).write.parquet(os.path.join(folder, "start_and_centre"))
    station_statistics_table(spark, base_dir).write.parquet(os.path.join(folder, "station_statistics"))
    return {"start_and_centre": os.path.join(folder, "start_and_centre"),
            "station_statistics": os.path.join(folder, "station_statistics")}


def panel_state(spark: SparkSession, base_dir: str) -> dict[str, str]:
    """Locations of the panel's fitted state: start date, city centre and station statistics."""
    return remembered_state(spark, "panel_state", base_dir, lambda: _write_panel_state(spark, base_dir))


def monthly_mean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means of unit price, rooms, area, value and position per postal code and month label."""
    return mean_panel(clean_sales_table(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded 75/25 split of mean-panel cells, stratified by postal code with exact quotas."""
    cells = mean_panel(clean_sales_table(spark, base_dir)).select("code_postal", "annee_mois")
    return split_stratified(cells, "code_postal", ["code_postal", "annee_mois"], test_share, seed).select(
        "code_postal", "annee_mois", "split"
    )


def expanding_time_folds(spark: SparkSession, base_dir: str, n_splits: int = 5) -> DataFrame:
    """Expanding-window folds over the training panel cells ordered by year, month and postal code."""
    cells = panel_cells(spark, base_dir).where(F.col("split") == "train").select("code_postal", "year", "month")
    return expanding_folds(cells, ("year", "month"), ("code_postal",), n_splits).select(
        F.col("fold").cast("int"), "code_postal", "year", "month", "role"
    )


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, panel cells and date range of each split and in total."""
    sales = with_split(spark, base_dir, clean_sales_table(spark, base_dir).select("row_id", "date_mutation"))
    per_split = sales.groupBy("split").agg(
        F.count("*").alias("sale_rows"), F.min("date_mutation").alias("first_date"), F.max("date_mutation").alias("last_date")
    )
    cells = panel_cells(spark, base_dir).groupBy("split").agg(F.count("*").alias("panel_cells"))
    parts = per_split.join(cells, "split", "full").select(
        "split", F.coalesce("sale_rows", F.lit(0)).alias("sale_rows"), F.coalesce("panel_cells", F.lit(0)).alias("panel_cells"),
        "first_date", "last_date",
    )
    total = parts.agg(
        F.lit("total").alias("split"), F.sum("sale_rows").alias("sale_rows"), F.sum("panel_cells").alias("panel_cells"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )
    return parts.unionByName(total).select(
        "split", F.col("sale_rows").cast("bigint"), F.col("panel_cells").cast("bigint"), "first_date", "last_date"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), naive formulations with global windows.
# ---------------------------------------------------------------------------

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT row_id,
       CASE WHEN row_number() OVER (ORDER BY date_mutation, row_id) <= floor(0.8 * count(*) OVER ())
            THEN 'train' ELSE 'test' END AS split
FROM ({CLEAN_SALES_SQL})
"""

SALE_SPLIT_FEATURES_SQL = f"""
SELECT c.*, e.* EXCLUDE (row_id), s.split
FROM ({CLEAN_SALES_SQL}) c JOIN ({ENRICH_SALES_SQL}) e USING (row_id) JOIN ({CHRONOLOGICAL_SPLIT_SQL}) s USING (row_id)
"""

STATION_STATISTICS_SQL = f"""
WITH g AS (
  SELECT nearest_metro_station,
         round_even(avg(surface_reelle_bati) * 100, 0) / 100 AS station_avg_surface,
         round_even(stddev_samp(surface_reelle_bati) * 100, 0) / 100 AS station_surface_std,
         round_even(quantile_cont(surface_reelle_bati, 0.5) * 100, 0) / 100 AS station_median_surface,
         CAST(count(*) AS DOUBLE) AS station_tx_count,
         round_even(avg(nombre_pieces_principales) * 100, 0) / 100 AS station_avg_rooms,
         round_even(stddev_samp(nombre_pieces_principales) * 100, 0) / 100 AS station_rooms_std,
         round_even(quantile_cont(nombre_pieces_principales, 0.5) * 100, 0) / 100 AS station_median_rooms
  FROM ({SALE_SPLIT_FEATURES_SQL}) WHERE split = 'train' GROUP BY nearest_metro_station
)
SELECT nearest_metro_station, station_avg_surface,
       CASE WHEN station_surface_std = 0 THEN 1.0 ELSE station_surface_std END AS station_surface_std,
       station_median_surface, station_tx_count, station_avg_rooms,
       CASE WHEN station_rooms_std = 0 THEN 1.0 ELSE station_rooms_std END AS station_rooms_std,
       station_median_rooms,
       (station_avg_surface + 2 * station_surface_std) - (station_avg_surface - 2 * station_surface_std)
         AS station_surface_range
FROM g
"""

STATION_RELATIVE_FEATURES_SQL = f"""
WITH j AS (
  SELECT s.row_id, s.split, s.surface_reelle_bati, s.nombre_pieces_principales, g.* EXCLUDE (nearest_metro_station)
  FROM ({SALE_SPLIT_FEATURES_SQL}) s LEFT JOIN ({STATION_STATISTICS_SQL}) g USING (nearest_metro_station)
), m AS (
  SELECT avg(station_avg_surface) AS a1, avg(station_surface_std) AS a2, avg(station_median_surface) AS a3,
         avg(station_tx_count) AS a4, avg(station_avg_rooms) AS a5, avg(station_rooms_std) AS a6,
         avg(station_median_rooms) AS a7, avg(station_surface_range) AS a8
  FROM j WHERE split = 'train'
), f AS (
  SELECT j.row_id, j.split, j.surface_reelle_bati, j.nombre_pieces_principales,
         coalesce(station_avg_surface, a1) AS station_avg_surface, coalesce(station_surface_std, a2) AS station_surface_std,
         coalesce(station_median_surface, a3) AS station_median_surface, coalesce(station_tx_count, a4) AS station_tx_count,
         coalesce(station_avg_rooms, a5) AS station_avg_rooms, coalesce(station_rooms_std, a6) AS station_rooms_std,
         coalesce(station_median_rooms, a7) AS station_median_rooms,
         coalesce(station_surface_range, a8) AS station_surface_range
  FROM j CROSS JOIN m
)
SELECT row_id, split, station_avg_surface, station_surface_std, station_median_surface, station_tx_count,
       station_avg_rooms, station_rooms_std, station_median_rooms, station_surface_range,
       CASE WHEN station_surface_std <> 0 THEN (surface_reelle_bati - station_avg_surface) / station_surface_std END
         AS surface_vs_station_avg,
       CASE WHEN station_rooms_std <> 0 THEN (nombre_pieces_principales - station_avg_rooms) / station_rooms_std END
         AS rooms_vs_station_avg,
       CAST(coalesce(surface_reelle_bati > station_median_surface, false) AS INT) AS larger_than_station_median
FROM f
"""

MARKET_ACTIVITY_FEATURES_SQL = f"""
WITH s AS (
  SELECT c.code_postal, CAST(year(c.date_mutation) AS INT) AS year, CAST(month(c.date_mutation) AS INT) AS month, p.split
  FROM ({CLEAN_SALES_SQL}) c JOIN ({CHRONOLOGICAL_SPLIT_SQL}) p USING (row_id)
), cells AS (SELECT split, code_postal, year, month, count(*) AS transaction_count FROM s GROUP BY ALL),
z AS (SELECT code_postal, count(*) AS n_train FROM s WHERE split = 'train' GROUP BY code_postal),
m AS (SELECT avg(n_train) AS mean_train FROM z)
SELECT split, code_postal, year, month, transaction_count,
       coalesce(CAST(n_train AS DOUBLE), mean_train) AS total_transactions_train,
       transaction_count / coalesce(CAST(n_train AS DOUBLE), mean_train) AS market_activity_ratio,
       CAST(coalesce(n_train, 0) AS BIGINT) AS historical_tx_count
FROM cells LEFT JOIN z USING (code_postal) CROSS JOIN m
"""

MONTHLY_MEAN_PANEL_SQL = f"""
SELECT code_postal, strftime(date_mutation, '%Y-%m') AS annee_mois, avg(price_per_sqrtm) AS price_per_sqrtm,
       avg(nombre_pieces_principales) AS nombre_pieces_principales, avg(surface_reelle_bati) AS surface_reelle_bati,
       avg(valeur_fonciere) AS valeur_fonciere, avg(longitude) AS longitude, avg(latitude) AS latitude
FROM ({CLEAN_SALES_SQL}) GROUP BY ALL
"""

ASSIGN_NEAREST_CENTROID_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}),
c AS (
  SELECT CAST(row_number() OVER (ORDER BY code_postal) - 1 AS INT) AS geo_cluster, lon, lat
  FROM (SELECT code_postal, avg(longitude) AS lon, avg(latitude) AS lat FROM s GROUP BY code_postal)
), d AS (
  SELECT s.row_id, c.geo_cluster,
         (s.longitude - c.lon) * (s.longitude - c.lon) + (s.latitude - c.lat) * (s.latitude - c.lat) AS distance_sq
  FROM s CROSS JOIN c
)
SELECT row_id, geo_cluster, distance_sq FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance_sq, geo_cluster) AS rk FROM d
) WHERE rk = 1
"""

CLUSTER_SUMMARY_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}),
c AS (
  SELECT CAST(row_number() OVER (ORDER BY code_postal) - 1 AS INT) AS geo_cluster, lon, lat
  FROM (SELECT code_postal, avg(longitude) AS lon, avg(latitude) AS lat FROM s GROUP BY code_postal)
), a AS (
  SELECT s.longitude, s.latitude, n.geo_cluster, n.distance_sq
  FROM s JOIN ({ASSIGN_NEAREST_CENTROID_SQL}) n USING (row_id)
), g AS (
  SELECT geo_cluster, count(*) AS size, avg(longitude) AS ml, avg(latitude) AS mt, sum(distance_sq) AS inertia
  FROM a GROUP BY geo_cluster
)
SELECT c.geo_cluster, CAST(coalesce(g.size, 0) AS BIGINT) AS size, coalesce(g.ml, c.lon) AS mean_longitude,
       coalesce(g.mt, c.lat) AS mean_latitude, coalesce(g.inertia, 0.0) AS inertia
FROM c LEFT JOIN g USING (geo_cluster)
"""

# The panel's medians and moments, without the k-means cluster, which has no fixed value.
PANEL_WITHOUT_CLUSTER_SQL = f"""
WITH r AS (
  SELECT s.*, x.* EXCLUDE (row_id, split)
  FROM ({SALE_SPLIT_FEATURES_SQL}) s JOIN ({STATION_RELATIVE_FEATURES_SQL}) x USING (row_id)
)
SELECT split, code_postal, year, month,
       {", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in (
           "price_per_sqrtm", "valeur_fonciere", "nombre_pieces_principales", "surface_reelle_bati",
           "surface_per_piece", "days_since_start", "dist_center", "nearest_metro_dist_km", "station_tx_count",
           "station_avg_surface", "station_surface_std", "station_median_surface", "station_avg_rooms",
           "station_rooms_std", "station_median_rooms", "station_surface_range", "surface_vs_station_avg",
           "rooms_vs_station_avg", "larger_than_station_median", "metro_count_300m", "metro_count_500m",
           "very_close_to_metro", "is_studio", "is_large"))},
       avg(longitude) AS longitude, avg(latitude) AS latitude, min(date_mutation) AS date_mutation
FROM r GROUP BY split, code_postal, year, month
"""

EXPANDING_TIME_FOLDS_SQL = f"""
WITH cells AS (
  SELECT DISTINCT code_postal, CAST(year(date_mutation) AS INT) AS year, CAST(month(date_mutation) AS INT) AS month
  FROM ({CLEAN_SALES_SQL}) c JOIN ({CHRONOLOGICAL_SPLIT_SQL}) p USING (row_id) WHERE p.split = 'train'
), pos AS (
  SELECT *, row_number() OVER (ORDER BY year, month, code_postal) - 1 AS p, count(*) OVER () AS n FROM cells
), folds AS (SELECT unnest(range(5)) AS fold)
SELECT CAST(fold AS INT) AS fold, code_postal, year, month,
       CASE WHEN p < n - (5 - fold) * (n // 6) THEN 'train' ELSE 'validate' END AS role
FROM pos CROSS JOIN folds
WHERE p < n - (5 - fold - 1) * (n // 6)
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS (SELECT c.date_mutation, p.split FROM ({CLEAN_SALES_SQL}) c JOIN ({CHRONOLOGICAL_SPLIT_SQL}) p USING (row_id)),
cells AS (SELECT split, count(*) AS panel_cells FROM ({MARKET_ACTIVITY_FEATURES_SQL}) GROUP BY split),
per AS (
  SELECT split, count(*) AS sale_rows, min(date_mutation) AS first_date, max(date_mutation) AS last_date
  FROM s GROUP BY split
), j AS (SELECT per.*, cells.panel_cells FROM per JOIN cells USING (split))
SELECT split, sale_rows, panel_cells, first_date, last_date FROM j
UNION ALL
SELECT 'total', sum(sale_rows)::BIGINT, sum(panel_cells)::BIGINT, min(first_date), max(last_date) FROM j
"""
