"""Forecast of the median price per square metre of every postal code for the coming year.

Monthly medians are modelled on a logarithmic scale: a postal code's current level, in
which recent months and months with many sales weigh more, plus the city's yearly trend,
which fades with the horizon. Codes with few sales lean on the city's level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrondi.operators.quantiles import group_medians
from arrondi.plans.features import split_table
from arrondi.plans.sales import clean_sales_table
from arrondi.session import cut_lineage

HORIZONS = 12
# Months after which a monthly median weighs half as much.
HALF_LIFE = 6.0
# Months of history that the city's trend is read from.
TREND_MONTHS = 24
# Share of the trend that is left after each month of the horizon.
TREND_KEPT = 0.85
# Number of recent sales whose weight the city's level has in that of a postal code.
CITY_SALES = 5.0


def forecast_prices(months: DataFrame) -> DataFrame:
    """Forecasts for ``months``, the known (run, code_postal, t, n, price) with month number ``t`` and ``n`` sales.

    Returns one row per run, postal code and horizon 1 to 12, counted from the run's latest month.
    """
    origin = months.groupBy("run").agg(F.max("t").alias("origin"))
    known = months.join(F.broadcast(origin), "run").where("price > 0").withColumn("age", F.col("origin") - F.col("t"))
    known = known.withColumns({"log_price": F.log("price"), "weight": F.col("n") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)})
    city_months = known.where(F.col("age") < TREND_MONTHS).groupBy("run", "age").agg(
        (F.sum(F.col("n") * F.col("log_price")) / F.sum("n")).alias("log_price"))
    trend = city_months.groupBy("run").agg(F.coalesce(-F.regr_slope("log_price", "age"), F.lit(0.0)).alias("trend"))
    current = known.join(F.broadcast(trend), "run").withColumn("today", F.col("log_price") + F.col("trend") * F.col("age"))
    sums = [F.sum(F.col("weight") * F.col("today")).alias("total"), F.sum("weight").alias("weight")]
    city = current.groupBy("run", "trend", "origin").agg(*sums).select("run", "trend", "origin", (F.col("total") / F.col("weight")).alias("city"))
    zones = current.groupBy("run", "code_postal").agg(*sums).join(F.broadcast(city), "run")
    level = (F.col("total") + F.lit(CITY_SALES) * F.col("city")) / (F.col("weight") + F.lit(CITY_SALES))
    faded = F.lit(TREND_KEPT) * (1 - F.pow(F.lit(TREND_KEPT), F.col("horizon"))) / (1 - TREND_KEPT)
    return zones.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(HORIZONS)))).select(
        "run", "code_postal", (F.col("origin") + F.col("horizon")).alias("t"), "horizon",
        F.exp(level + F.col("trend") * faded).alias("predicted_price_m2"))


def forecast_zone_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median price forecasts of every postal code for twelve months, from all sales and, as a backtest, from training sales.

    ``actual_price_m2`` and ``error`` are null for months without sales, and so always in the ``live`` run.
    """
    sales = clean_sales_table(spark, base_dir).join(split_table(spark, base_dir), "row_id").where(F.col("code_postal").isNotNull())
    runs = F.when(F.col("split") == "train", F.array(F.lit("backtest"), F.lit("live"))).otherwise(F.array(F.lit("live")))
    rows = sales.select(F.explode(runs).alias("run"), "code_postal", "price_per_sqrtm",
                        (F.year("date_mutation") * 12 + F.month("date_mutation") - 1).alias("t"))
    keys = ["run", "code_postal", "t"]
    medians = group_medians(rows, {"price": F.col("price_per_sqrtm")}, keys)
    months = cut_lineage(rows.groupBy(*keys).agg(F.count("*").alias("n")).join(medians, keys), "zone_months")
    actual = months.where(F.col("run") == "live").select("code_postal", "t", F.col("price").alias("actual_price_m2"))
    return forecast_prices(months).join(actual, ["code_postal", "t"], "left").select(
        "run", "code_postal", F.floor(F.col("t") / 12).cast("int").alias("year"), (F.col("t") % 12 + 1).cast("int").alias("month"),
        "horizon", "predicted_price_m2", "actual_price_m2", (F.col("predicted_price_m2") - F.col("actual_price_m2")).alias("error"))
