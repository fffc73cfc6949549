"""Distributed spatial joins between many points (sales) and a table of sites (stations).

Spark has no distance index, and a distance predicate would plan as a nested-loop
join. Instead every position is mapped to a point ``(x, y, z)`` on the unit sphere
and to a cube of side ``km / 6371``. A chord is never longer than its arc, so two
positions within ``km`` of each other lie in the same or adjacent cubes, at the
poles and across the date line too. Each site is copied to the 27 cubes around its
own; the copies, grouped per cube, form a small lookup table that is broadcast
after a size check. Every point then reads the candidate sites of its own cube
through an equi-join and keeps, with array functions, those whose great-circle
distance is within range. The point side is never shuffled.

The nearest-site search works on small cubes instead of points: each cube that holds
points gets a list of sites that provably includes the ``k`` nearest ones of any point
in it. Only cubes without enough sites around them search again with a much
larger radius. The points are then read once, each measuring the sites of its cube.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrondi.functions.columns import EARTH_RADIUS_KM, haversine_km
from arrondi.session import broadcast_if_small, cut_lineage, spread_if_small

# Half the Earth's circumference: a radius that reaches every site.
MAX_RADIUS_KM = math.pi * EARTH_RADIUS_KM
# Relative widening of a cube so rounding never pushes an in-range pair two cubes apart.
_CELL_SLACK = 1e-9
# Cubes of the nearest-site search along its first radius.
CUBES_PER_RADIUS = 4
# Growth of the radius for cubes that have too few sites around them.
WIDENING = 16


def _unit_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi = F.radians(lat)
    lam = F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def within(km: float):
    """Array predicate: a measured site lies within ``km``."""
    limit = F.lit(float(km))
    return lambda s: s["distance_km"] <= limit


def count_within(near: str, km: float) -> Column:
    return F.size(F.filter(near, within(km)))


def _cell_side(km: float) -> float:
    return min(km, 2 * EARTH_RADIUS_KM) / EARTH_RADIUS_KM * (1 + _CELL_SLACK) + 1e-15


def cell_columns(lat: str | Column, lon: str | Column, km: float) -> dict[str, Column]:
    """Integer cube coordinates ``cx``, ``cy``, ``cz`` of a position for search radius ``km``."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    side = F.lit(_cell_side(km))
    x, y, z = _unit_xyz(lat, lon)
    return {"cx": F.floor(x / side), "cy": F.floor(y / side), "cz": F.floor(z / side)}


def site_grid(
    sites: DataFrame,
    km: float,
    site_id: str = "station_row_id",
    lat: str = "latitude",
    lon: str = "longitude",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Per cube, the array of sites lying in it or in one of its 26 neighbours."""
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    site = F.struct(
        F.col(site_id).alias("site_id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), *[F.col(c) for c in extra]
    )
    placed = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        site.alias("site"), *[v.alias(k) for k, v in cell_columns(lat, lon, km).items()]
    )
    copies = (
        placed.withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets)).withColumn("dz", F.explode(offsets))
        .select("site", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                (F.col("cz") + F.col("dz")).alias("cz"))
    )
    return copies.groupBy("cx", "cy", "cz").agg(F.collect_list("site").alias("cands"))


def _measured(sites: str, extra: Sequence[str]) -> Column:
    """The sites of an array with their distance from the row's position ``(__lat, __lon)``."""
    return F.transform(F.coalesce(F.col(sites), F.array()), lambda s: F.struct(
        haversine_km(F.col("__lat"), F.col("__lon"), s["lat"], s["lon"]).alias("distance_km"),
        s["site_id"].alias("site_id"), s["lat"].alias("lat"), s["lon"].alias("lon"), *[s[c].alias(c) for c in extra]))


def site_candidates(
    points: DataFrame,
    sites: DataFrame,
    km: float,
    point_id: str = "row_id",
    site_id: str = "station_row_id",
    lat: str = "latitude",
    lon: str = "longitude",
    extra: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each point with ``near``: its sites within ``km`` as ``struct(distance_km, site_id, lat, lon, extra...)``,
    sorted by distance, then site id. Points without a position get an empty array."""
    grid = broadcast_if_small(site_grid(sites, km, site_id, lat, lon, extra))
    cells = cell_columns(lat, lon, km)
    located = points.select(point_id, *keep, F.col(lat).alias("__lat"), F.col(lon).alias("__lon"),
                            *[v.alias(k) for k, v in cells.items()])
    joined = located.join(grid, ["cx", "cy", "cz"], "left")
    near = F.sort_array(F.filter(_measured("cands", extra), within(km)))
    return joined.select(point_id, *keep, "__lat", "__lon", near.alias("near"))


def radius_join(points: DataFrame, sites: DataFrame, km: float, point_id: str = "row_id", site_id: str = "station_row_id",
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """All (point, site) pairs with great-circle distance ``<= km``, the bound included."""
    cands = site_candidates(points, sites, km, point_id, site_id, lat, lon)
    return cands.select(point_id, F.inline("near")).select(
        point_id, F.col("site_id").alias(site_id), "distance_km"
    )


def radius_counts(points: DataFrame, sites: DataFrame, radii: Sequence[float] = (0.3, 0.5), point_id: str = "row_id",
                  site_id: str = "station_row_id", lat: str = "latitude", lon: str = "longitude",
                  names: Sequence[str] | None = None) -> DataFrame:
    """Per point, the number of site rows within each radius (0 when none), in one search."""
    names = list(names) if names is not None else [f"count_{int(round(r * 1000))}m" for r in radii]
    cands = site_candidates(points, sites, max(radii), point_id, site_id, lat, lon)
    return cands.select(point_id, *[
        count_within("near", r).alias(n) for r, n in zip(radii, names)
    ])


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    k: int = 1,
    start_km: float = 0.5,
    point_id: str = "row_id",
    site_id: str = "station_row_id",
    lat: str = "latitude",
    lon: str = "longitude",
    extra: Sequence[str] = (),
    count_radii: Sequence[float] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per point, ``nearest``: its ``k`` nearest sites (all if fewer), nearest first, ties to the lower site id.

    There is no distance cap. With ``count_radii`` the point also gets ``count_<m>m``
    columns, from the same pass. Columns in ``keep`` come along. Points without a position are left out.
    """
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        point_id, *keep, F.col(lat).alias("__lat"), F.col(lon).alias("__lon"),
        *[v.alias(f"__{c}") for c, v in cell_columns(lat, lon, start_km / CUBES_PER_RADIUS).items()])
    shared = cube_candidates(located, sites, k, start_km, site_id, lat, lon, extra, max(count_radii, default=0.0))
    near = _measured("__cands", extra)
    measured = located.join(broadcast_if_small(shared), ["__cx", "__cy", "__cz"]).select(
        point_id, *keep, (near if k == 1 else F.sort_array(near)).alias("near"))
    nearest = F.array_compact(F.array(F.array_min("near"))) if k == 1 else F.slice("near", 1, k)
    counts = [count_within("near", r).alias(f"count_{int(round(r * 1000))}m") for r in count_radii]
    return measured.select(point_id, *keep, nearest.alias("nearest"), *counts)


def cube_candidates(located: DataFrame, sites: DataFrame, k: int, start_km: float, site_id: str, lat: str, lon: str,
                    extra: Sequence[str], count_km: float) -> DataFrame:
    """Per cube that holds points, ``__cands``: sites that include the ``k`` nearest ones of every point in it.

    One of the cube's points stands for all. No other lies further from it than the cube's
    diagonal ``d``, so if its ``k``-th site is ``r`` away, every point has ``k`` sites within
    ``r + d``, and those are within ``r + 2d`` of the standing point. Sites within
    ``count_km`` of any point are included as well.
    """
    cube = ["__cx", "__cy", "__cz"]
    chord = math.sqrt(3) * _cell_side(start_km / CUBES_PER_RADIUS)
    diagonal = 2 * EARTH_RADIUS_KM * math.asin(min(chord / 2, 1.0)) * (1 + 1e-6) + 1e-6
    standing = located.groupBy(*cube).agg(F.min(F.struct("__lat", "__lon")).alias("p"))
    waiting = cut_lineage(standing.select(*cube, F.col("p.__lat").alias(lat), F.col("p.__lon").alias(lon)), "cubes")
    radius = max(start_km, count_km) + 2 * diagonal
    settled = None
    while True:
        last = radius >= MAX_RADIUS_KM
        found = site_candidates(spread_if_small(waiting), sites, min(radius, MAX_RADIUS_KM), cube[0], site_id, lat, lon, extra, cube[1:])
        kth = F.get("near", F.lit(k - 1))["distance_km"]
        reach = F.when(kth.isNotNull(), F.greatest(kth + F.lit(2 * diagonal), F.lit(count_km + diagonal)))
        found = found.withColumn("__reach", F.coalesce(reach, F.lit(math.inf)))
        found = cut_lineage(found.withColumn("__done", F.lit(last) | (F.col("__reach") <= F.lit(radius))), "cube_sites")
        part = found.where("__done").select(*cube, F.filter("near", lambda s: s["distance_km"] <= F.col("__reach")).alias("__cands"))
        settled = part if settled is None else settled.unionByName(part)
        waiting = found.where(~F.col("__done")).select(*cube, F.col("__lat").alias(lat), F.col("__lon").alias(lon))
        if last or waiting.isEmpty():
            return settled
        radius *= WIDENING


def nearest_site(points: DataFrame, sites: DataFrame, **kwargs) -> DataFrame:
    """Per point, the single nearest site's fields flattened: ``distance_km``, ``site_id`` and extras."""
    extra = kwargs.get("extra", ())
    res = nearest_sites(points, sites, k=1, **kwargs)
    first = F.element_at("nearest", 1)
    point_id = kwargs.get("point_id", "row_id")
    others = [c for c in res.columns if c not in (point_id, "nearest")]
    return res.select(point_id, first["site_id"].alias("site_id"), first["distance_km"].alias("distance_km"),
                      *[first[c].alias(c) for c in extra], *others)
