"""Forecasts of postal codes' median prices."""

from __future__ import annotations

import os

import pytest

from arrondi.plans import features, forecasts, sales


def test_steady_growth_continues_and_fades(spark):
    months = [("live", zone, t, 50, price * 1.01 ** t) for zone, price in ((1, 100.0), (2, 100.0)) for t in range(30)]
    rows = forecasts.forecast_prices(spark.createDataFrame(months, "run string, code_postal int, t int, n long, price double")).collect()
    assert len(rows) == 24
    for r in rows:
        grown = sum(forecasts.TREND_KEPT ** h for h in range(1, r["horizon"] + 1))
        assert r["t"] == 29 + r["horizon"]
        assert r["predicted_price_m2"] == pytest.approx(100 * 1.01 ** (29 + grown))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_backtest_beats_the_mean_price(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    out = forecasts.forecast_zone_prices(spark, base).toPandas()
    train = sales.clean_sales(spark, base).join(features.chronological_split(spark, base), "row_id").where("split = 'train'")
    mean = train.agg({"price_per_sqrtm": "avg"}).first()[0]
    assert not out.duplicated(["run", "code_postal", "year", "month"]).any()
    assert (out.groupby(["run", "code_postal"]).size() == 12).all()
    assert out[out.run == "live"].actual_price_m2.isna().all()
    past = out[(out.run == "backtest") & out.actual_price_m2.notna()]
    assert past.error.abs().mean() < (past.actual_price_m2 - mean).abs().mean()
