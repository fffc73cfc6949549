"""Hand-computed cases for the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrondi.functions import columns as C
from arrondi.operators import cleaning, evaluation, panel, quantiles, splits, stations


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_group_median_fill(spark):
    df = spark.createDataFrame([(1, 1, 100.0), (2, 1, 200.0), (3, 1, None), (4, 2, None), (5, None, 500.0)],
                               "id int, zone int, value double")
    out = cleaning.impute_group_median(df, "value", ["zone"]).orderBy("id")
    assert rows(out, "value") == [(100.0,), (200.0,), (150.0,), (None,), (None,)]


@pytest.mark.parametrize("direct_limit", [1_000_000, 0])
def test_exact_quantiles_both_paths(spark, direct_limit):
    values = [float(v) for v in range(1, 9)] + [12.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    fence = quantiles.quantiles_long(df, "x", [0.25, 0.75], direct_limit=direct_limit).orderBy("prob").collect()
    q1, q3 = fence[0]["value"], fence[1]["value"]
    assert (q1, q3) == (np.percentile(values, 25), np.percentile(values, 75))
    lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.0 * (q3 - q1)
    assert (lower, upper) == (-3.0, 11.0)
    kept = cleaning.iqr_filter(df, "x", cleaning.iqr_fence(df, "x"))
    assert sorted(r["x"] for r in kept.collect()) == values[:-1]


def test_bracket_path_on_a_large_skewed_group(spark):
    rng = np.random.default_rng(1)
    big = rng.lognormal(size=30_000)
    data = [(0, float(v)) for v in big] + [(1, float(v)) for v in range(7)]
    df = spark.createDataFrame(data, "g int, v double")
    got = {r["g"]: r["value"] for r in quantiles.quantiles_long(df, "v", [0.5], ["g"], direct_limit=0).collect()}
    assert got[0] == pytest.approx(float(np.median(big)), rel=0, abs=0)
    assert got[1] == 3.0


@pytest.mark.parametrize("direct_limit", [1_000_000, 3])
def test_medians_of_several_columns_deal_rows_whole(spark, direct_limit):
    rows = [("a", 1.0, 5.0, None), ("a", 3.0, None, None), ("a", 8.0, 6.0, None), (None, 2.0, 4.0, 7.0), (None, 4.0, 4.0, None)]
    df = spark.createDataFrame(rows, "k string, x double, y double, z double")
    found = quantiles.group_medians(df, ["x", "y", "z"], ["k"], direct_limit=direct_limit)
    assert {tuple(r) for r in found.collect()} == {("a", 3.0, 5.5, None), (None, 3.0, 4.0, 7.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan.split("RepartitionByExpression")[1:]
    assert dealt and not any("Generate" in below.split("LogicalRDD")[0] for below in dealt)


def test_calendar_and_day_count(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    out = df.select(C.day_of_week("d").alias("dow"), F.datediff("d", F.lit("2024-01-01")).alias("days"))
    assert rows(out, "dow", "days") == [(0, 0), (6, 6)]


def test_commune_to_postal(spark):
    df = spark.createDataFrame([(75101,), (75120,), (75056,), (None,)], "c int")
    assert rows(df.select(C.commune_to_postal("c").alias("p")), "p") == [(75001,), (75020,), (75056,), (None,)]


def test_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    km = df.select(C.haversine_km("lat1", "lon1", "lat2", "lon2").alias("d")).first()["d"]
    assert km == pytest.approx(111.194927, abs=1e-6)
    planar = df.select(C.planar_distance("lon2", "lat2", (0.0, 0.0)).alias("d")).first()["d"]
    assert planar == pytest.approx(111.0)


def test_distance_computes_each_term_once(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0), (48.0, 2.0, None, 2.0)], "a double, b double, c double, d double")
    found = rows.select(C.haversine_km("a", "b", "c", "d").alias("km"))
    half = math.pi * C.EARTH_RADIUS_KM
    assert [r["km"] for r in found.collect()] == [pytest.approx(half), pytest.approx(half), None]
    assert found._jdf.queryExecution().analyzed().toString().upper().count("ASIN(") == 1
    assert found._jdf.queryExecution().analyzed().toString().upper().replace("ASIN(", "").count("SIN(") == 2


def test_surface_bands_and_rounding(spark):
    df = spark.createDataFrame([(9.0,), (9.5,), (40.0,), (40.1,), (80.0,), (81.0,)], "a double")
    assert [r[0] for r in df.select(C.bucketize("a")).collect()] == [None, "small", "small", "medium", "medium", "large"]
    df2 = spark.createDataFrame([(0.125,), (0.545,), (1.005,), (2.675,)], "x double")
    assert [r[0] for r in df2.select(C.round_even("x", 2)).collect()] == [0.12, 0.55, 1.0, 2.68]


def test_station_statistics_and_fill(spark):
    train = spark.createDataFrame(
        [("A", 20.0, 1), ("A", 40.0, 1), ("B", 30.0, 2), ("B", 30.0, 2), ("C", 50.0, 3)],
        "nearest_metro_station string, surface_reelle_bati double, nombre_pieces_principales int")
    st = {r["nearest_metro_station"]: r for r in stations.group_stats(train).collect()}
    assert st["A"]["station_surface_std"] == 14.14 and st["A"]["station_surface_range"] == pytest.approx(56.56)
    assert st["B"]["station_surface_std"] == 1.0 and st["B"]["station_surface_range"] == 0.0
    assert st["C"]["station_surface_std"] is None and st["C"]["station_surface_range"] is None
    sales = train.withColumn("split", F.lit("train")).unionByName(spark.createDataFrame(
        [("D", 60.0, 2, "test")], "nearest_metro_station string, surface_reelle_bati double, "
        "nombre_pieces_principales int, split string"))
    filled = {r["nearest_metro_station"]: r for r in
              stations.fill_from_train_mean(stations.attach_group_stats(sales, stations.group_stats(train))).collect()}
    assert filled["D"]["station_surface_std"] == pytest.approx(7.57)
    assert filled["C"]["station_surface_range"] == pytest.approx(28.28)
    assert filled["D"]["station_avg_surface"] == pytest.approx(34.0)
    assert filled["D"]["station_tx_count"] == pytest.approx(1.8)


def test_market_activity_fallbacks(spark):
    data = [("train", 1, 2024, 1)] * 4 + [("train", 2, 2024, 1)] * 2 + [("test", 3, 2024, 2)] * 3
    df = spark.createDataFrame(data, "split string, code_postal int, year int, month int")
    out = {r["code_postal"]: r for r in panel.market_activity(df).collect()}
    assert out[3]["total_transactions_train"] == 3.0 and out[3]["market_activity_ratio"] == 1.0
    assert out[3]["historical_tx_count"] == 0


def test_mode_takes_the_smallest_on_a_tie(spark):
    df = spark.createDataFrame([(c,) for c in (3, 3, 1, 1, 2)], "geo_cluster int")
    assert df.agg(F.mode("geo_cluster", deterministic=True)).first()[0] == 1


def test_chronological_split_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(i, dt.date(2024, 1, 1)) for i in range(7)], "row_id long, date_mutation date")
    out = dict(rows(splits.chronological_split(df), "row_id", "split"))
    assert [out[i] for i in range(7)] == ["train"] * 5 + ["test"] * 2


def test_expanding_folds(spark):
    cells = spark.createDataFrame([(75001, 2024, m) for m in range(1, 15)], "code_postal int, year int, month int")
    folds = splits.expanding_folds(cells, n_splits=5).collect()
    f0 = sorted((r["position"], r["role"]) for r in folds if r["fold"] == 0)
    assert f0 == [(0, "train"), (1, "train"), (2, "train"), (3, "train"), (4, "validate"), (5, "validate")]
    f4 = [r for r in folds if r["fold"] == 4]
    assert sum(r["role"] == "train" for r in f4) == 12 and sum(r["role"] == "validate" for r in f4) == 2


def test_stratified_split_quotas(spark):
    cells = spark.createDataFrame([(z, f"2024-{m:02d}") for z in (1, 2, 3) for m in range(1, 4 + 3 * z)],
                                  "code_postal int, annee_mois string")
    out = splits.stratified_split(cells, "code_postal", ["code_postal", "annee_mois"], 0.25, 42).collect()
    n = len(out)
    assert sum(r["split"] == "test" for r in out) == math.ceil(0.25 * n)
    again = splits.stratified_split(cells, "code_postal", ["code_postal", "annee_mois"], 0.25, 42).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_bootstrap_weights_sum_to_n(spark):
    cells = spark.range(50).withColumnRenamed("id", "position")
    w = splits.bootstrap_weights(cells, 20, 42).groupBy("tree").agg(F.sum("weight").alias("s")).collect()
    assert all(r["s"] == 50 for r in w) and len(w) == 20


def test_regression_metrics_and_summary(spark):
    res = spark.createDataFrame([(1, "test", a, p) for a, p in [(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)]],
                                "model_id int, split string, actual_price_m2 double, predicted_price_m2 double")
    res = res.withColumns(C.residual_columns())
    m = evaluation.regression_metrics(res).first()
    assert m["mae"] == pytest.approx(16.6667, abs=1e-4) and m["rmse"] == pytest.approx(19.1485, abs=1e-4)
    assert m["r2"] == pytest.approx(0.945)
    s = evaluation.error_summary(res).first()
    assert s["mean_error"] == pytest.approx(10.0) and s["mape"] == pytest.approx(8.3333, abs=1e-4)
    assert s["p90_abs_error"] == pytest.approx(26.0)


def test_upsert_latest_wins(spark):
    scores = spark.createDataFrame([
        (1, 1, "test", 75001, 2024, 9, 10.0, 11.0, 3, dt.datetime(2024, 1, 1)),
        (2, 1, "test", 75001, 2024, 9, 10.0, 12.0, 3, dt.datetime(2024, 2, 1)),
        (3, 1, "test", 75001, 2024, 9, 10.0, 12.0, 3, dt.datetime(2024, 2, 1)),
    ], "score_id long, model_id long, split string, code_postal int, year int, month int, actual_price_m2 double, "
       "predicted_price_m2 double, transaction_count int, scored_at timestamp")
    once = evaluation.upsert_latest(None, scores)
    twice = evaluation.upsert_latest(once, scores)
    assert rows(once, "score_id") == [(2,)] and rows(twice, "score_id") == [(2,)]


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = cleaning.sample_rows(df, 50, "row_id", 42).collect()
    b = cleaning.sample_rows(df, 50, "row_id", 42).collect()
    assert len(a) == 50 and len({r["row_id"] for r in a}) == 50 and a == b
