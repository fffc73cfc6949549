"""Sales keep their place while features are added to them, and few rows still use all cores."""

from __future__ import annotations

import datetime as dt
import re

from arrondi.operators.clustering import assign_clusters
from arrondi.plans.spatial import enrich_sales_frame

SALE = "row_id long, date_mutation date, surface_reelle_bati double, nombre_pieces_principales double, longitude double, latitude double"
STATION = "station_row_id long, station_name string, line_name string, longitude double, latitude double"


def test_features_are_added_without_joining_sales_to_themselves(spark):
    day = dt.date(2024, 3, 1)
    sales = spark.createDataFrame([(1, day, 20.0, 1.0, 2.35, 48.85), (2, day, 60.0, 3.0, None, None)], SALE)
    stations = spark.createDataFrame([(7, "North", "1", 2.35, 48.8501), (8, "South", "2", 2.35, 48.80)], STATION)
    enriched = enrich_sales_frame(sales, stations)
    assert not re.search(r"Join \[row_id#", enriched._jdf.queryExecution().sparkPlan().toString())
    found = {r["row_id"]: (r["nearest_metro_station"], r["metro_count_500m"], r["surface_reelle_bati"]) for r in enriched.collect()}
    assert found == {1: ("North", 1, 20.0), 2: (None, 0, 60.0)}


def test_nearest_centroid_takes_the_lowest_id_on_a_tie(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 2.0, 0.0), (3, None, 1.0)], "id int, longitude double, latitude double")
    centroids = spark.createDataFrame([(4, 1.0, 0.0), (2, -1.0, 0.0)], "geo_cluster int, longitude double, latitude double")
    found = {r["id"]: (r["geo_cluster"], r["distance_sq"]) for r in assign_clusters(points, centroids).collect()}
    assert found == {1: (2, 1.0), 2: (4, 1.0), 3: (None, None)}
