"""Scoring with saved bundles: unreadable models are passed over, missing features are errors."""

from __future__ import annotations

import pytest

from arrondi.functions.columns import residual_columns


@pytest.fixture
def cells(spark):
    rows = [("train", 75001, 2024, k, 100.0 * k, float(k)) for k in range(1, 5)]
    return spark.createDataFrame(rows, "split string, code_postal int, year int, month int, price_per_sqrtm double, area double")


def test_percentages_are_rounded_half_to_even(spark):
    row = spark.createDataFrame([(1600.0, 1602.0), (0.0, 1.0)], "a double, p double").select(
        *[v.alias(k) for k, v in residual_columns("a", "p", pct_digits=2).items()]).collect()
    assert [r.pct_error for r in row] == [0.12, None]
