"""Queries without reference SQL, checked against direct computations on collected results."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from arrondi.operators import clustering
from arrondi.plans import features, saved_models, sales


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_saved_forest_scores_match_a_direct_walk(spark, base):
    scored = {(r["model_id"], r["split"], r["code_postal"], r["year"], r["month"]): r["predicted_price_m2"]
              for r in saved_models.score_saved_forest(spark, base).collect()}
    panel = features.forest_panel(spark, base).toPandas()
    nodes = spark.read.parquet(os.path.join(base, "forest_nodes.parquet")).toPandas()
    catalog = spark.read.parquet(os.path.join(base, "model_catalog.parquet")).toPandas()
    readable = catalog[catalog.model_kind.isin(["random_forest", "custom_forest"])
                       & (catalog.artifact_status == "ok")].model_id
    checked = 0
    for model_id in readable:
        model = nodes[nodes.model_id == model_id]
        trees = {t: g.set_index("node") for t, g in model.groupby("tree")}
        for _, cell in panel.iterrows():
            leaves = []
            for tree in trees.values():
                node = 0
                while isinstance(tree.at[node, "feature"], str):
                    value = cell[tree.at[node, "feature"]]
                    go_left = value is not None and not (isinstance(value, float) and math.isnan(value)) \
                        and value <= tree.at[node, "threshold"]
                    node = int(tree.at[node, "left_child"] if go_left else tree.at[node, "right_child"])
                leaves.append(tree.at[node, "value"])
            key = (model_id, cell["split"], cell["code_postal"], cell["year"], cell["month"])
            assert scored[key] == pytest.approx(float(np.mean(leaves)), rel=1e-12)
            checked += 1
    assert checked == len(scored)


def test_kmeans_result_is_a_fixed_point(spark, base):
    clusters = features.fit_geo_kmeans(spark, base).toPandas()
    clean = sales.clean_sales(spark, base).select("row_id", "longitude", "latitude").toPandas()
    centroids = features.geo_centroids(spark, base).toPandas().sort_values("geo_cluster")
    joined = clean.merge(clusters, on="row_id")
    assert sorted(centroids.geo_cluster) == list(range(20))
    assert list(centroids.sort_values(["longitude", "latitude"]).geo_cluster) == list(range(20))
    xy = joined[["longitude", "latitude"]].to_numpy()
    cents = centroids[["longitude", "latitude"]].to_numpy()
    d = ((xy[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(xy)), joined.geo_cluster.to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-12)
    means = joined.groupby("geo_cluster")[["longitude", "latitude"]].mean()
    for cid, row in means.iterrows():
        assert np.allclose(row.to_numpy(), cents[cid], atol=1e-9)


@pytest.mark.parametrize("singles", [200_000, 2_000])
def test_kmeans_rests_without_a_pass_for_every_move(spark, monkeypatch, singles):
    monkeypatch.setattr(clustering, "MAX_SINGLE", singles, raising=False)
    monkeypatch.setattr(clustering, "MAX_CELLS", 500)
    xy = np.random.default_rng(7).uniform(0, 1, (20_000, 2))
    points = spark.createDataFrame(pd.DataFrame(xy, columns=["longitude", "latitude"]))
    spark.sparkContext.setJobGroup(f"kmeans-{singles}", "fit clusters")
    try:
        centroids, inertia = clustering.fit_geo_clusters(points, k=12, n_init=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"kmeans-{singles}")) < (60 if singles > len(xy) else 150)
    centres = centroids.toPandas()[["longitude", "latitude"]].to_numpy()
    distance = ((xy[:, None] - centres) ** 2).sum(axis=2)
    own = distance.argmin(axis=1)
    means = np.stack([xy[own == k].mean(axis=0) for k in range(12)])
    assert np.abs(means - centres).max() < 1e-10
    assert abs(distance.min(axis=1).sum() - inertia) < 1e-8


def test_kmeans_with_fewer_positions_than_clusters(spark):
    points = spark.createDataFrame([(2.0, 48.0)] * 5 + [(3.0, 48.0), (None, 48.0)], "longitude double, latitude double")
    centroids, inertia = clustering.fit_geo_clusters(points, k=4, n_init=2)
    assert {(r["longitude"], r["latitude"]) for r in centroids.collect()} == {(2.0, 48.0), (3.0, 48.0)}
    assert inertia == 0
