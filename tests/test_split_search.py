"""Both split searches against a plain one that tries every candidate in turn."""

from __future__ import annotations

import numpy as np
import pytest

from arrondi.models import split_search


def plain_split(X, y, criterion):
    """Try every threshold of every feature; a later one must be clearly better."""
    def error(v):
        return np.var(v) if criterion == "squared_error" else np.mean(np.abs(v - np.median(v)))

    best = None
    for j in range(X.shape[1]):
        values = X[~np.isnan(X[:, j]), j]
        cuts = np.unique(values)[:-1] if len(np.unique(values)) <= 20 else np.percentile(values, np.linspace(5, 95, 20))
        for cut in cuts:
            left = X[:, j] <= cut
            if left.all() or not left.any():
                continue
            gain = error(y) - (left.sum() * error(y[left]) + (~left).sum() * error(y[~left])) / len(y)
            if best is None or gain > best[2] + 1e-9:
                best = (j, cut, gain, left.sum(), (~left).sum())
    return best


def sample(seed, n=90):
    """Made-up rows: a feature of few values, two that cut alike, one with gaps and one that is constant."""
    rng = np.random.default_rng(seed)
    a = rng.normal(size=n)
    gaps = np.where(rng.random(n) < 0.2, np.nan, rng.normal(size=n))
    X = np.stack([rng.integers(0, 4, n).astype(float), a, 2 * a, gaps, np.ones(n)], axis=1)
    return X, np.round(3 * a + X[:, 0] + rng.normal(size=n), 1)


@pytest.mark.parametrize("criterion", ["squared_error", "absolute_error"])
def test_distributed_search_equals_the_plain_one(spark, criterion):
    samples = {node: sample(node) for node in (2, 3)}
    rows = [(node, float(v), x.tolist()) for node, (X, y) in samples.items() for x, v in zip(X, y)]
    found = split_search.best_splits(spark.createDataFrame(rows, "node long, y double, x array<double>"), criterion).collect()
    assert {r["node"] for r in found} == set(samples)
    for r in found:
        assert tuple(r)[1:] == pytest.approx(plain_split(*samples[r["node"]], criterion), rel=1e-9)
