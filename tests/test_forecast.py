"""City sales forecasts against a plain yearly mean, and against lines they must not see."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kauri.plans.forecast import HORIZON, city_days, forecast_city_sales, method_forecasts


@pytest.mark.parametrize("which", ["small_root", "medium_root", "odd_root"])
def test_forecast_beats_the_yearly_mean(spark, request, which):
    root = request.getfixturevalue(which)
    got = forecast_city_sales(spark, root).toPandas()
    days = city_days(spark, root).toPandas()
    last = days["date"].max()
    table = days.pivot(index="date", columns="city", values="sales")
    table = table.reindex([last - dt.timedelta(n) for n in range(392)]).fillna(0.0)
    assert len(got) == 2 * HORIZON * table.shape[1] == len(got.drop_duplicates(["city", "date"]))
    assert got["forecast_sales"].notna().all()
    future, test = got[got["split"] == "future"], got[got["split"] == "test"]
    assert future["actual_sales"].isna().all() and future["date"].min() == last + dt.timedelta(1)
    actual = test.pivot(index="date", columns="city", values="actual_sales")
    pd.testing.assert_frame_equal(actual, table.iloc[:HORIZON].sort_index(), check_names=False)
    plain = (table.iloc[:HORIZON] - table.iloc[HORIZON:].mean()).abs().sum().sum()
    assert (test["forecast_sales"] - test["actual_sales"]).abs().sum() <= plain


def test_forecasts_use_earlier_dates_only(spark):
    """Made-up sales: 7 on Mondays of one year, then 1,000 a day."""
    start = dt.date(2024, 1, 1)
    days = [("A", start - dt.timedelta(7 * n), 7.0) for n in range(1, 53)] + [("A", start + dt.timedelta(n), 1000.0) for n in range(28)]
    got = method_forecasts(spark.createDataFrame(days, "city string, date date, sales double"), [start, start + dt.timedelta(28)])
    rows = got.where(F.col("start") == start).orderBy("date").collect()
    assert [r["weekday_median"] for r in rows] == [7.0, 0, 0, 0, 0, 0, 0] * 4
    assert {(r["year_mean"], r["year_median"], r["actual_sales"]) for r in rows} == {(1.0, 0.0, 1000.0)}
