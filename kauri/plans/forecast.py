"""Daily sales forecasts per city, with the method chosen by how well it did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.plans.star import Star, money_sum, with_city
from kauri.session import checkpoint_root

#: Dates of one forecast, dates it is made from, and earlier forecasts by which its method is chosen.
HORIZON, HISTORY, TRIALS = 28, 364, 3
METHODS = ["year_mean", "year_median", "quarter_median", "weekday_median"]


def city_days(spark: SparkSession, root: str) -> DataFrame:
    """(city, date, sales) for every city and date with sales."""
    star = Star.load(spark, root)
    return (with_city(star.lines, star.regions).where("order_date is not null and city is not null and total_revenue is not null")
            .groupBy("city", F.col("order_date").alias("date")).agg(F.coalesce(money_sum("total_revenue"), F.lit(0)).cast("double").alias("sales")))


def method_forecasts(days: DataFrame, starts: list[dt.date]) -> DataFrame:
    """The forecasts of every method for the dates from each start on, made only from earlier dates.

    A city without sales on a date sold 0. Only the last year before each start counts, so
    there are at most a few hundred rows per city, however many lines were sold.
    """
    first, last = min(starts) - dt.timedelta(HISTORY), max(starts) - dt.timedelta(1)
    every = days.select("city").distinct().select("city", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    filled = every.join(days, ["city", "date"], "left").na.fill(0.0, ["sales"])
    start = F.explode(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: (F.col("date") < s) & (F.col("date") >= F.date_sub(s, HISTORY))))
    past = filled.select("*", F.weekday("date").alias("weekday"), start.alias("start"))
    recent = F.when(F.col("date") >= F.date_sub("start", HISTORY // 4), F.col("sales"))
    overall = past.groupBy("city", "start").agg(
        F.avg("sales").alias("year_mean"), F.median("sales").alias("year_median"), F.median(recent).alias("quarter_median"))
    by_weekday = past.groupBy("city", "start", "weekday").agg(F.median("sales").alias("weekday_median"))
    return (overall.select("*", F.explode(F.sequence("start", F.date_add("start", HORIZON - 1))).alias("date"))
            .withColumn("weekday", F.weekday("date")).join(by_weekday, ["city", "start", "weekday"])
            .join(filled.withColumnRenamed("sales", "actual_sales"), ["city", "date"], "left"))


def forecast_city_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every city's forecast for the four weeks after the last sale, and for the last four weeks beside the actual sales.

    Of several simple methods each forecast uses the one whose last three forecasts,
    made in the same way from earlier dates, were off by the least over all cities.
    """
    checkpoint_root(spark)
    days = city_days(spark, root).checkpoint()
    last = days.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    starts = [last + dt.timedelta(1 - HORIZON * k) for k in range(TRIALS + 2)]
    forecasts = method_forecasts(days, starts).checkpoint()
    errors = {r["start"]: r for r in forecasts.where("actual_sales is not null").groupBy("start").agg(
        *[F.sum(F.abs(F.col(m) - F.col("actual_sales"))).alias(m) for m in METHODS]).collect()}
    results = []
    for k, split in enumerate(("future", "test")):
        tried = [errors[s] for s in starts[k + 1:k + 1 + TRIALS] if s in errors]
        best = min(METHODS, key=lambda m: sum(e[m] for e in tried))
        results.append(forecasts.where(F.col("start") == starts[k]).select(
            "city", "date", F.lit(split).alias("split"), "actual_sales", F.col(best).alias("forecast_sales")))
    return results[0].unionByName(results[1])
