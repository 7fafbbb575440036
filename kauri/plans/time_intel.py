"""Time intelligence: running totals, moving averages and last-year comparisons.

Fact lines are first summed per (group, day) or per month; the windows then
run over those sums laid on a calendar spine, never over fact lines. Last-year
values come from equi-joins to the shifted period, not from ``lag``, which
would silently pick the wrong row whenever a period is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from kauri.functions.blanks import blank_subtract, ratio_minus_one
from kauri.functions.dates import REPORT_CALENDAR_END, REPORT_CALENDAR_START, day_spine
from kauri.plans.star import TYPED_LINES_SQL, Star, line_cost, money_query, money_sum, typed_lines, with_city


def _dated_lines(spark: SparkSession, root: str) -> DataFrame:
    return typed_lines(spark, root).where(F.col("order_date").isNotNull())


def month_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row (year, month_of_year) per calendar month from ``first`` to ``last``."""
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    idx = F.col("id") + F.lit(first.year * 12 + first.month - 1)
    return spark.range(max(n, 0)).select(
        F.floor(idx / 12).cast("int").alias("year"), (idx % 12 + 1).cast("int").alias("month_of_year"))


@money_query
def cumulative_sales_daily(spark: SparkSession, root: str,
                           start: dt.date = dt.date(2019, 1, 1),
                           end: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Running sales per city and day over a selected period, with and without earlier sales.

    Earlier sales enter as one pre-period sum per city, so the window spans
    only the selected days of each city.
    """
    star = Star.load(spark, root)
    lines = with_city(star.lines.where(F.col("order_date") <= F.lit(end)), star.regions)
    daily = lines.groupBy("city", "order_date").agg(money_sum("total_revenue").alias("s"))
    in_sel = F.col("order_date") >= F.lit(start)
    before = daily.where(~in_sel).groupBy("city").agg(F.sum("s").alias("pre"))
    selected = daily.where(in_sel)
    cities = selected.select("city").distinct()
    grid = cities.select("city", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    cond = grid["city"].eqNullSafe(selected["city"]) & (grid["date"] == selected["order_date"])
    filled = grid.join(selected, cond, "left").select(grid["city"], "date", "s")
    w = W.partitionBy("city").orderBy("date").rowsBetween(W.unboundedPreceding, W.currentRow)
    running = filled.withColumn("cumulative_sales_selected", F.sum("s").over(w))
    out = running.join(before, running["city"].eqNullSafe(before["city"]), "left")
    return out.select(
        running["city"], "date",
        blank_subtract(F.col("pre"), -F.col("cumulative_sales_selected")).alias("cumulative_sales"),
        "cumulative_sales_selected")


@money_query
def moving_averages_daily(spark: SparkSession, root: str,
                          start: dt.date = REPORT_CALENDAR_START,
                          end_exclusive: dt.date = REPORT_CALENDAR_END) -> DataFrame:
    """Seven-day moving averages over the reporting calendar, skipping days without sales.

    The window runs over one row per calendar day, a size fixed by the
    calendar, so a single ordered partition is cheap at any data volume.
    """
    lines = _dated_lines(spark, root).where(
        F.col("order_date").between(F.lit(start), F.lit(end_exclusive - dt.timedelta(days=1))))
    daily = lines.groupBy(F.col("order_date").alias("date")).agg(
        money_sum("total_revenue").alias("daily_sales"), F.count(F.lit(1)).alias("n"))
    cal = day_spine(spark, start, end_exclusive)
    series = cal.join(daily, "date", "left")
    w = W.orderBy("date").rowsBetween(-6, W.currentRow)
    ma = F.avg("daily_sales").over(w)
    no_zero = F.when(F.count(F.lit(1)).over(w) >= 7,
                     F.try_divide(F.sum("daily_sales").over(w),
                                  F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).over(w).cast("double")))
    return series.select("date", "daily_sales", ma.alias("moving_average"), ma.alias("moving_average_2"),
                         no_zero.alias("moving_average_no_zero"))


@money_query
def cumulative_sales_ly(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Per month of ``year``: its sales and the running sales of the previous year to that month's end."""
    lines = _dated_lines(spark, root).where(F.year("order_date").isin(year - 1, year))
    monthly = lines.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("month_of_year")) \
        .agg(money_sum("total_revenue").alias("s"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month_of_year"))
    now = monthly.where(F.col("y") == year).select("month_of_year", F.col("s").alias("total_sales"))
    ly = monthly.where(F.col("y") == year - 1).select("month_of_year", F.col("s").alias("s_ly"))
    grid = months.join(now, "month_of_year", "left").join(ly, "month_of_year", "left")
    w = W.orderBy("month_of_year").rowsBetween(W.unboundedPreceding, W.currentRow)
    return grid.select("month_of_year", "total_sales", F.sum("s_ly").over(w).alias("cumulative_sales_ly"))


def _monthly_sums(spark: SparkSession, root: str) -> DataFrame:
    lines = _dated_lines(spark, root)
    return lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_of_year")) \
        .agg(money_sum("total_revenue").alias("total_sales"), F.sum(line_cost()).alias("total_costs"))


@money_query
def year_over_year_monthly(spark: SparkSession, root: str,
                           first: dt.date = dt.date(2016, 1, 1),
                           last: dt.date = dt.date(2021, 5, 1)) -> DataFrame:
    """Monthly sales beside the same month last year and the project's change ratio."""
    monthly = _monthly_sums(spark, root)
    grid = month_spine(spark, first, last)
    now = grid.join(monthly, ["year", "month_of_year"], "left")
    prev = monthly.select((F.col("year") + 1).alias("year"), "month_of_year",
                          F.col("total_sales").alias("sales_ly"),
                          blank_subtract(F.col("total_sales"), F.col("total_costs")).alias("profits_ly"))
    out = now.join(prev, ["year", "month_of_year"], "left")
    return out.select("year", "month_of_year", "total_sales", "sales_ly", "profits_ly",
                      ratio_minus_one(F.col("sales_ly"), F.col("total_sales")).alias("pct_change_ly"))


@money_query
def ytd_comparison_monthly(spark: SparkSession, root: str,
                           first: dt.date = dt.date(2016, 1, 1),
                           last: dt.date = dt.date(2021, 5, 1)) -> DataFrame:
    """Calendar year-to-date sales per month against the same period last year.

    Year-to-date totals are running sums over a dense daily calendar from the
    year before ``first`` to the end of ``last``'s month, so the value at any
    date is one equi-join away: this month's last day for ``sales_ytd``, and
    that day moved back twelve months (29 February becoming 28 February) for
    ``sales_ytd_ly``.
    """
    start = dt.date(first.year - 1, 1, 1)
    end = (dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1))
    lines = _dated_lines(spark, root).where(F.col("order_date").between(F.lit(start), F.lit(end)))
    daily = lines.groupBy(F.col("order_date").alias("date")).agg(money_sum("total_revenue").alias("s"))
    days = day_spine(spark, start, end).join(daily, "date", "left")
    ytd_window = (W.partitionBy(F.year("date")).orderBy("date")
                  .rowsBetween(W.unboundedPreceding, W.currentRow))
    ytd = days.select("date", F.sum("s").over(ytd_window).alias("ytd"))
    months = month_spine(spark, first, last).withColumn(
        "month_end", F.last_day(F.make_date("year", "month_of_year", F.lit(1))))
    now = ytd.select(F.col("date").alias("month_end"), F.col("ytd").alias("sales_ytd"))
    before = ytd.select(F.col("date").alias("ly_end"), F.col("ytd").alias("sales_ytd_ly"))
    out = (months.join(now, "month_end", "left")
           .withColumn("ly_end", F.add_months("month_end", -12))
           .join(before, "ly_end", "left"))
    return out.select("year", "month_of_year", "sales_ytd", "sales_ytd_ly",
                      ratio_minus_one(F.col("sales_ytd_ly"), F.col("sales_ytd")).alias("pct_change_lytd"))


# Reference SQL (DuckDB dialect), written as literal per-row subqueries.
_T = "WITH " + TYPED_LINES_SQL

CUMULATIVE_SALES_DAILY_SQL = _T + """
, lc AS (SELECT t.order_date, t.total_revenue, r.city FROM typed t
         LEFT JOIN regions r ON r."index" = t.delivery_region_index WHERE t.order_date IS NOT NULL),
cities AS (SELECT DISTINCT city FROM lc WHERE order_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'),
grid AS (SELECT c.city, CAST(g.d AS DATE) AS date FROM cities c,
         generate_series(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY) g(d))
SELECT g.city, g.date,
  (SELECT sum(total_revenue) FROM lc WHERE lc.city IS NOT DISTINCT FROM g.city AND lc.order_date <= g.date)
    AS cumulative_sales,
  (SELECT sum(total_revenue) FROM lc WHERE lc.city IS NOT DISTINCT FROM g.city
     AND lc.order_date BETWEEN DATE '2019-01-01' AND g.date) AS cumulative_sales_selected
FROM grid g
"""

MOVING_AVERAGES_DAILY_SQL = _T + """
, daily AS (SELECT order_date AS date, sum(total_revenue) AS s, count(*) AS n FROM typed
            WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2016-01-01', DATE '2021-05-31', INTERVAL 1 DAY) g(d)),
series AS (SELECT c.date, d.s, d.n FROM cal c LEFT JOIN daily d ON d.date = c.date)
SELECT a.date, a.s AS daily_sales,
  (SELECT avg(b.s) FROM series b WHERE b.date BETWEEN a.date - 6 AND a.date) AS moving_average,
  (SELECT avg(b.s) FROM series b WHERE b.date BETWEEN a.date - 6 AND a.date) AS moving_average_2,
  CASE WHEN a.date >= DATE '2016-01-07' THEN
    (SELECT sum(b.s) / nullif(count(b.n), 0) FROM series b WHERE b.date BETWEEN a.date - 6 AND a.date) END
    AS moving_average_no_zero
FROM series a
"""

CUMULATIVE_SALES_LY_SQL = _T + """
, m AS (SELECT CAST(range AS INTEGER) AS month_of_year FROM range(1, 13))
SELECT m.month_of_year,
  (SELECT sum(total_revenue) FROM typed WHERE year(order_date) = 2020 AND month(order_date) = m.month_of_year)
    AS total_sales,
  (SELECT sum(total_revenue) FROM typed WHERE order_date BETWEEN DATE '2019-01-01'
     AND last_day(make_date(2019, m.month_of_year, 1))) AS cumulative_sales_ly
FROM m
"""

YEAR_OVER_YEAR_MONTHLY_SQL = _T + """
, months AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_of_year
             FROM generate_series(DATE '2016-01-01', DATE '2021-05-01', INTERVAL 1 MONTH) g(d)),
v AS (
  SELECT m.year, m.month_of_year,
    (SELECT sum(total_revenue) FROM typed WHERE year(order_date) = m.year AND month(order_date) = m.month_of_year)
      AS total_sales,
    (SELECT sum(total_revenue) FROM typed WHERE year(order_date) = m.year - 1
       AND month(order_date) = m.month_of_year) AS sales_ly,
    (SELECT CASE WHEN sum(total_revenue) IS NULL AND sum(order_quantity * total_unit_cost) IS NULL THEN NULL
                 ELSE coalesce(sum(total_revenue), 0) - coalesce(sum(order_quantity * total_unit_cost), 0) END
       FROM typed WHERE year(order_date) = m.year - 1 AND month(order_date) = m.month_of_year) AS profits_ly
  FROM months m)
SELECT *, coalesce(CASE WHEN total_sales <> 0 THEN sales_ly / total_sales END, 0) - 1 AS pct_change_ly FROM v
"""

YTD_COMPARISON_MONTHLY_SQL = _T + """
, months AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_of_year
             FROM generate_series(DATE '2016-01-01', DATE '2021-05-01', INTERVAL 1 MONTH) g(d)),
v AS (
  SELECT m.year, m.month_of_year,
    (SELECT sum(total_revenue) FROM typed WHERE order_date BETWEEN make_date(m.year, 1, 1)
       AND last_day(make_date(m.year, m.month_of_year, 1))) AS sales_ytd,
    (SELECT sum(total_revenue) FROM typed WHERE order_date BETWEEN make_date(m.year - 1, 1, 1)
       AND CAST(last_day(make_date(m.year, m.month_of_year, 1)) - INTERVAL 1 YEAR AS DATE)) AS sales_ytd_ly
  FROM months m)
SELECT *, coalesce(CASE WHEN sales_ytd <> 0 THEN sales_ytd_ly / sales_ytd END, 0) - 1 AS pct_change_lytd FROM v
"""
