"""Geographic k-means: fitting with restarts, nearest-centroid assignment and summaries.

Fitting runs every restart on weighted grid cells first. The restart with the lowest
inertia over all positions then moves its centres until they rest. Cells that lie wholly
on one side of every border between clusters count as a whole; only the cells that a
border crosses are cut up, down to single positions where needed. So the result is a fixed
point over all positions, but the number of passes over them doesn't grow with the moves.
Clusters are renumbered by centroid
``(longitude, latitude)`` so ids do not depend on the seed. Assignment hands the
centroids to every task, so it never shuffles the points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from arrondi.session import spread_if_small

# Grids that the restarts are first fitted on, finest first. The last one has 64,800 cells on Earth.
CELLS_PER_DEGREE = (1024, 256, 64, 16, 4, 1)
MAX_CELLS = 65_000
# A cell that a border crosses is cut into so many parts a side.
CUTS = 4
# At most so many points, of all cells or of the crossed ones, are cut into their single positions, on a grid of this fineness.
MAX_SINGLE = 200_000
SINGLE_PER_DEGREE = 2.0**44
# Centres rest when none moves further than this, in degrees.
SETTLED_DEGREES = 1e-12
# Differences of squared distances up to this may come from rounding.
ROUNDING = 1e-14


def centroid_table(spark: SparkSession, centres: Sequence[Sequence[float]], lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """``(geo_cluster, lon, lat)`` rows for centroids given in cluster order."""
    rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, f"geo_cluster int, {lon} double, {lat} double")


def renumber_centroids(centroids: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Renumber clusters by centroid ``(lon, lat)`` ascending (the table has one row per centroid)."""
    ordered = centroids.select(F.sort_array(F.collect_list(F.struct(F.col(lon).alias("a"), F.col(lat).alias("b")))).alias("cs"))
    return ordered.select(F.posexplode("cs").alias("geo_cluster", "c")).select(
        F.col("geo_cluster").cast("int"), F.col("c.a").alias(lon), F.col("c.b").alias(lat)
    )


def assign_clusters(df: DataFrame, centroids: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Adds ``geo_cluster`` (nearest centroid, lowest id on a tie) and its squared distance ``distance_sq``.

    Distance is squared Euclidean on raw degrees. Every task gets the few centroids, so
    assignment is a narrow step over ``df``.
    """
    centres = centroids.orderBy("geo_cluster").select("geo_cluster", lon, lat).toPandas().to_numpy(dtype=float)

    @F.pandas_udf("geo_cluster int, distance_sq double")
    def nearest(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        px, py = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
        cluster, least = np.zeros(len(px), np.int32), np.full(len(px), np.inf)
        for number, cx, cy in centres:
            distance = (px - cx) * (px - cx) + (py - cy) * (py - cy)
            closer = distance < least
            cluster[closer], least[closer] = number, distance[closer]
        return pd.DataFrame({"geo_cluster": pd.Series(cluster).where(np.isfinite(least)).astype("Int32"), "distance_sq": pd.Series(least).where(np.isfinite(least))})

    found = df.withColumn("__best", nearest(F.col(lon).cast("double"), F.col(lat).cast("double")))
    return found.withColumns({c: F.col(f"__best.{c}") for c in ("geo_cluster", "distance_sq")}).drop("__best")


def cluster_summary(assigned: DataFrame, centroids: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Per centroid: ``size``, members' mean position (the centroid itself when empty) and ``inertia``."""
    stats = assigned.where(F.col("geo_cluster").isNotNull()).groupBy("geo_cluster").agg(
        F.count("*").alias("size"), F.avg(lon).alias("__mlon"), F.avg(lat).alias("__mlat"), F.sum("distance_sq").alias("__in")
    )
    return centroids.join(stats, "geo_cluster", "left").select(
        "geo_cluster",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("__mlon", F.col(lon)).alias("mean_longitude"),
        F.coalesce("__mlat", F.col(lat)).alias("mean_latitude"),
        F.coalesce("__in", F.lit(0.0)).alias("inertia"),
    )


def _cells(points: DataFrame, lon: str, lat: str, per_degree: float) -> DataFrame:
    """Mean position, row count, squared distances from the mean and extent of every occupied grid cell."""
    return points.groupBy(*[F.floor(F.col(c) * F.lit(float(per_degree))) for c in (lon, lat)]).agg(
        F.avg(lon).alias("x"), F.avg(lat).alias("y"), F.count("*").cast("double").alias("weight"),
        (F.count("*") * (F.var_pop(lon) + F.var_pop(lat))).alias("spread"),
        F.min(lon).alias("west"), F.max(lon).alias("east"), F.min(lat).alias("south"), F.max(lat).alias("north"),
    ).select("x", "y", "weight", "spread", "west", "east", "south", "north", F.lit(float(per_degree)).alias("per_degree"))


def _first_cells(points: DataFrame, lon: str, lat: str) -> pd.DataFrame:
    """The occupied cells of the finest grid with about ``MAX_CELLS`` of them."""
    counts = points.agg(*[
        F.approx_count_distinct(F.struct(*[F.floor(F.col(c) * F.lit(float(n))) for c in (lon, lat)])).alias(str(n)) for n in CELLS_PER_DEGREE
    ]).first()
    finest = next((n for n in CELLS_PER_DEGREE if counts[str(n)] <= MAX_CELLS), CELLS_PER_DEGREE[-1])
    return _cells(points, lon, lat, finest).toArrow().to_pandas().sort_values(["x", "y"])


def _crossed(cells: pd.DataFrame, centres: np.ndarray) -> np.ndarray:
    """Whether a border between two clusters may cross each cell's extent."""
    west, east, south, north = (cells[c].to_numpy() for c in ("west", "east", "south", "north"))
    x, y, half_x, half_y = (west + east) / 2, (south + north) / 2, (east - west) / 2, (north - south) / 2
    distance = (x[:, None] - centres[:, 0]) ** 2 + (y[:, None] - centres[:, 1]) ** 2
    own = distance.argmin(axis=1)
    apart = np.abs(centres[own][:, None] - centres)
    # How much nearer the own centre is than another, at the cell's worst corner.
    lead = distance - distance.min(axis=1)[:, None] - 2 * (half_x[:, None] * apart[..., 0] + half_y[:, None] * apart[..., 1])
    wide = np.maximum(half_x, half_y) > SETTLED_DEGREES
    return wide & ((lead <= ROUNDING) & (apart.max(axis=2) > 0)).any(axis=1)


def _cut(points: DataFrame, lon: str, lat: str, crossed: pd.DataFrame) -> pd.DataFrame:
    """Cut the crossed cells into smaller ones."""
    single, parts = crossed["weight"].sum() <= MAX_SINGLE, None
    for per_degree, cells in crossed.groupby("per_degree"):
        corners = {name: np.floor(cells[side].to_numpy() * per_degree).astype(np.int64) for name, side in (("i", "west"), ("j", "south"))}
        placed = points.select(lon, lat, *[F.floor(F.col(c) * F.lit(per_degree)).alias(name) for name, c in (("i", lon), ("j", lat))])
        inside = placed.join(F.broadcast(points.sparkSession.createDataFrame(pa.table(corners))), ["i", "j"], "left_semi")
        part = _cells(inside, lon, lat, SINGLE_PER_DEGREE if single else per_degree * CUTS)
        parts = part if parts is None else parts.unionByName(part)
    return parts.toArrow().to_pandas()


def _member_sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per cluster: its members' weight, weighted coordinate sums and weighted squared distances."""
    distance = (x[:, None] - centres[:, 0]) ** 2 + (y[:, None] - centres[:, 1]) ** 2
    own = distance.argmin(axis=1)
    parts = (weight, weight * x, weight * y, weight * distance[np.arange(len(x)), own])
    return np.stack([np.bincount(own, part, len(centres)) for part in parts], axis=1)


def _means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The clusters' mean positions; an empty cluster keeps its centre."""
    return np.where(sums[:, :1] > 0, sums[:, 1:3] / np.maximum(sums[:, :1], 1), centres)


def _settle(x: np.ndarray, y: np.ndarray, weight: np.ndarray, centres: np.ndarray, max_iter: int) -> np.ndarray:
    """Move centres to the means of their members until they rest."""
    for _ in range(max_iter):
        moved = _means(_member_sums(x, y, weight, centres), centres)
        if np.abs(moved - centres).max() <= SETTLED_DEGREES:
            break
        centres = moved
    return centres


def _fit_cells(cells: np.ndarray, k: int, max_iter: int, seed: int) -> np.ndarray:
    """One restart on weighted cells: centres drawn far from each other, then moved to their means until they rest."""
    x, y, weight = cells.T
    draws = np.random.default_rng(seed)
    centres = np.empty((0, 2))
    gap = np.ones(len(cells))
    for _ in range(k):
        share = weight * gap if (weight * gap).sum() > 0 else weight
        centres = np.vstack([centres, cells[draws.choice(len(cells), p=share / share.sum()), :2]])
        gap = np.minimum(gap if len(centres) > 1 else np.inf, (x - centres[-1, 0]) ** 2 + (y - centres[-1, 1]) ** 2)
    return _settle(x, y, weight, centres, max_iter)


def _sums_of_points(points: DataFrame, restarts: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """``_member_sums`` of all points for every restart's centres, in one pass."""
    names = ["n", "x", "y", "cost"]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {restart: np.zeros((len(centres), 4)) for restart, centres in restarts.items()}
        for frame in frames:
            x, y = frame.iloc[:, 0].to_numpy(), frame.iloc[:, 1].to_numpy()
            for restart, centres in restarts.items():
                totals[restart] += _member_sums(x, y, np.ones(len(x)), centres)
        for restart, total in totals.items():
            yield pd.DataFrame(total, columns=names).assign(restart=restart, cluster=np.arange(len(total)))[["restart", "cluster", *names]]

    sums = points.mapInPandas(add_up, "restart int, cluster int, n double, x double, y double, cost double")
    rows = sums.groupBy("restart", "cluster").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    return {restart: group.sort_values("cluster")[names].to_numpy() for restart, group in rows.groupby("restart")}


def fit_geo_clusters(
    df: DataFrame,
    k: int = 20,
    n_init: int = 10,
    max_iter: int = 300,
    seed: int = 42,
    lon: str = "longitude",
    lat: str = "latitude",
) -> tuple[DataFrame, float]:
    """Euclidean k-means on raw degrees with ``n_init`` seeded restarts, from coarse to fine.

    Every restart is fitted in a task of its own on weighted grid cells, whose number is
    bounded whatever the number of points. One pass over all points then measures the
    inertia of every restart, and the best one continues until its centres rest at the
    means of their members among all points. Returns its renumbered centroid table and its inertia.
    """
    spark = df.sparkSession
    points = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).select(F.col(lon).cast("double"), F.col(lat).cast("double"))
    points = spread_if_small(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pieces = _first_cells(points, lon, lat)
        if not len(pieces):
            return centroid_table(spark, [], lon, lat), 0.0
        cells = pieces[["x", "y", "weight"]].to_numpy()

        def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for restart in frame["id"]:
                    yield pd.DataFrame(_fit_cells(cells, k, max_iter, seed + restart), columns=["x", "y"]).assign(restart=restart)[["restart", "x", "y"]]

        fitted = spark.range(0, n_init, 1, n_init).mapInPandas(fit, "restart int, x double, y double").toPandas()
        restarts = {restart: group[["x", "y"]].to_numpy() for restart, group in fitted.groupby("restart")}
        sums = _sums_of_points(points, restarts)
        best = min(sums, key=lambda restart: (sums[restart][:, 3].sum(), restart))
        centres = restarts[best]
        if pieces["weight"].sum() <= MAX_SINGLE:
            pieces = _cells(points, lon, lat, SINGLE_PER_DEGREE).toArrow().to_pandas()
            centres = _settle(*pieces[["x", "y", "weight"]].to_numpy().T, centres, max_iter)
        while (crossed := _crossed(pieces, centres)).any():
            pieces = pd.concat([pieces[~crossed], _cut(points, lon, lat, pieces[crossed])], ignore_index=True)
            centres = _settle(*pieces[["x", "y", "weight"]].to_numpy().T, centres, max_iter)
    finally:
        points.unpersist()
    inertia = _member_sums(*pieces[["x", "y", "weight"]].to_numpy().T, centres)[:, 3].sum() + pieces["spread"].sum()
    return renumber_centroids(centroid_table(spark, centres.tolist(), lon, lat), lon, lat), float(inertia)
