"""Boosted trees and category means against plain computations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrondi.models import boosting, target_means


def _rows(n: int = 300) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (n, 3)).astype(float)
    return x, x[:, 0] * 10 + (x[:, 1] > 5) * 30 + rng.normal(0, 1, n)


def _frame(spark, x, y, stops: int = 0, fits=(0,)):
    data = [(f, i, i < len(y) - stops, float(y[i]), [float(v) for v in x[i]]) for f in fits for i in range(len(y))]
    return spark.createDataFrame(data, "fit int, row long, learns boolean, y double, x array<double>")


def _plain(x, y, rounds, rate, depth, l2):
    """The same boosting by direct search over every value of every feature."""
    predicted = np.full(len(y), y.mean())

    def grow(rows, level):
        g = predicted[rows] - y[rows]
        best = (0.0, None)
        if level < depth:
            for f in range(x.shape[1]):
                for t in np.unique(x[rows, f])[:-1]:
                    left = x[rows, f] <= t
                    a, b, n = g[left].sum(), g[~left].sum(), left.sum()
                    gain = a * a / (n + l2) + b * b / (len(rows) - n + l2) - g.sum() ** 2 / (len(rows) + l2)
                    if gain > best[0] + 1e-9:
                        best = (gain, left)
        if best[1] is None:
            return [(rows, -rate * g.sum() / (len(rows) + l2))]
        return grow(rows[best[1]], level + 1) + grow(rows[~best[1]], level + 1)

    for _ in range(rounds):
        for rows, value in grow(np.arange(len(y)), 0):
            predicted[rows] += value
    return predicted


@pytest.mark.parametrize("task_rows", [1_000, 120])
def test_boosting_equals_a_direct_search(spark, monkeypatch, task_rows):
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    x, y = _rows()
    rows = _frame(spark, x, y)
    trees = boosting.fit_boosted_trees(rows, 3, {0: boosting.BoostParams(rounds=8, rate=0.3, depth=3)})
    found = {r.row: r.predicted for r in boosting.score_boosted(rows, trees, ["row"]).collect()}
    assert np.allclose([found[i] for i in range(len(y))], _plain(x, y, 8, 0.3, 3, 3.0))


def test_boosting_stops_after_the_best_round(spark):
    x, y = _rows()
    trees = boosting.fit_boosted_trees(_frame(spark, x, y, 80, (0, 1)), 3, {
        0: boosting.BoostParams(rounds=400, rate=0.3, depth=3, patience=10), 1: boosting.BoostParams(rounds=5, rate=0.3, depth=3)})
    curve = boosting.loss_curve(trees).orderBy("fit", "round").collect()
    losses = [r.validation_loss for r in curve if r.fit == 0]
    best = int(np.argmin(losses)) + 1
    assert [r.round for r in curve if r.fit == 0 and r.is_best] == [best] and len(losses) == min(400, best + 10)
    assert sum(r.fit == 1 for r in curve) == 5
    assert boosting.best_trees(trees).where("fit = 0").agg(F.max("tree")).first()[0] == best - 1


def test_importance_counts_only_tested_features(spark):
    x, y = _rows()
    x[:, 2] = 1.0
    trees = boosting.fit_boosted_trees(_frame(spark, x, y), 3, {0: boosting.BoostParams(rounds=10, rate=0.3, depth=3)})
    shares = {r.feature: r.importance for r in boosting.boosted_importance(trees, ["a", "b", "c"]).collect()}
    assert shares["c"] == 0 and shares["a"] > shares["b"] > 0 and sum(shares.values()) == pytest.approx(100)


@pytest.mark.parametrize("range_rows", [1_000, 7])
def test_category_means_leave_out_the_rows_own_target(spark, monkeypatch, range_rows):
    monkeypatch.setattr(target_means, "RANGE_ROWS", range_rows)
    rng = np.random.default_rng(3)
    data = [(0, i, float(rng.normal()), None if i % 11 == 0 else int(rng.integers(0, 4))) for i in range(60)]
    rows = spark.createDataFrame(data, "fit int, row long, y double, zone int")
    draws = {r.row: r.d for r in rows.select("row", F.xxhash64(F.lit(42), "row").alias("d")).collect()}
    prior = np.mean([d[2] for d in data])
    found = {r.row: r.zone for r in target_means.ordered_means(rows, ["zone"], ["row"]).collect()}
    for _, i, _, zone in data:
        before = [d[2] for d in data if d[3] == zone and zone is not None and draws[d[1]] < draws[i]]
        assert found[i] == pytest.approx((sum(before) + prior) / (len(before) + 1))
    means = target_means.category_means(rows, ["zone"])
    other = spark.createDataFrame([(0, 1, 2), (0, 2, 99), (0, 3, None)], "fit int, row long, zone int")
    scored = {r.row: r.zone for r in target_means.with_category_means(other, means, ["zone"]).collect()}
    two = [d[2] for d in data if d[3] == 2]
    assert scored == {1: pytest.approx((sum(two) + prior) / (len(two) + 1)), 2: pytest.approx(prior), 3: pytest.approx(prior)}
