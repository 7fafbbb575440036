"""Sales reports that answer one business question each: seasons, loyalty, baskets, delivery and growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from kauri.functions.blanks import blank_subtract, ratio_minus_one
from kauri.functions.dates import REPORT_CALENDAR_START, date_dimension, week_ending
from kauri.functions.formatting import format_long_date
from kauri.plans.star import TYPED_LINES_SQL, Star, as_double, line_cost, money_query, money_sum, typed_lines, with_city


@money_query
def sales_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Average daily sales for every month name and weekday of the reporting calendar, in calendar order.

    Only days with sales count in the average. All 84 combinations are returned.
    """
    daily = (typed_lines(spark, root).where(F.col("order_date").isNotNull())
             .groupBy(F.col("order_date").alias("date")).agg(money_sum("total_revenue").alias("s")))
    position = (F.col("month_of_year") - 1) * 7 + F.col("day_in_week") + 1
    return (date_dimension(spark).join(daily, "date", "left")
            .groupBy(position.cast("int").alias("position"), "short_month", "day_of_week_name")
            .agg(F.count(F.lit(1)).alias("calendar_days"), F.count("s").alias("days_with_sales"), F.sum("s").alias("total_sales"))
            .withColumn("avg_daily_sales", F.try_divide(as_double("total_sales"), as_double("days_with_sales")))
            .orderBy("position"))


@money_query
def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many of the customers who first bought in a month are active in later months, and their sales then.

    Lines are summed per customer and month first, so a customer with very
    many lines is one row per month when its first month is looked up.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = (typed_lines(spark, root).where("order_date is not null and customer_name_index is not null")
              .groupBy("customer_name_index", month).agg(money_sum("total_revenue").alias("s"))
              .withColumn("cohort_month", F.min("month").over(W.partitionBy("customer_name_index"))))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (active.groupBy("cohort_month", since.cast("int").alias("months_since_first"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("s").alias("total_sales")))
    everyone = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(W.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since_first", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than chance (``lift`` above 1).

    An order becomes its set of products, which is no longer than the product
    list however many lines the order has.
    """
    orders = (typed_lines(spark, root).where(F.col("product_description_index").isNotNull()).groupBy("order_number")
              .agg(F.array_sort(F.collect_set("product_description_index")).alias("products")))
    held = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (orders.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    out = (pairs.join(held.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
           .join(held.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b"))
    total = orders.select(F.count(F.lit(1))).scalar()
    lift = as_double("orders_together") * total / (as_double("orders_a") * as_double("orders_b"))
    return out.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


@money_query
def weekly_fulfilment_report(spark: SparkSession, root: str) -> DataFrame:
    """What each warehouse shipped per Monday-first week, and how long orders waited.

    Lines shipped before they were ordered are counted but left out of the waiting time.
    """
    waited = F.date_diff("ship_date", "order_date")
    return (typed_lines(spark, root).where(F.col("ship_date").isNotNull())
            .groupBy("warehouse_code", week_ending("ship_date").alias("week_ending"))
            .agg(F.count(F.lit(1)).alias("shipped_lines"), money_sum("total_revenue").alias("total_sales"),
                 F.count_if(waited < 0).alias("shipped_before_order"), F.avg(F.when(waited >= 0, waited)).alias("avg_days_to_ship"))
            .select("warehouse_code", "week_ending", format_long_date(F.col("week_ending")).alias("week_ending_text"),
                    "shipped_lines", "total_sales", "shipped_before_order", "avg_days_to_ship"))


@money_query
def city_period_comparison(spark: SparkSession, root: str, start: dt.date = dt.date(2020, 3, 1),
                           end: dt.date = dt.date(2020, 5, 31)) -> DataFrame:
    """Each city's sales of a period beside last year's, the year to date, the running total and the last week's daily mean.

    The lines are read once and summed per region and day before cities are looked up.
    """
    star = Star.load(spark, root)
    per_region = (star.lines.where(F.col("order_date").between(F.lit(REPORT_CALENDAR_START), F.lit(end)))
                  .groupBy("delivery_region_index", "order_date")
                  .agg(money_sum("total_revenue").alias("s"), F.sum(line_cost()).alias("k")))
    daily = with_city(per_region, star.regions).groupBy("city", "order_date").agg(F.sum("s").alias("s"), F.sum("k").alias("k"))

    def within(first: dt.date, last: dt.date, value: str) -> Column:
        return F.when(F.col("order_date").between(F.lit(first), F.lit(last)), F.col(value))

    start_ly, end_ly = start.replace(year=start.year - 1), end.replace(year=end.year - 1)
    sums = daily.groupBy("city").agg(
        F.sum(within(start, end, "s")).alias("total_sales"), F.sum(within(start_ly, end_ly, "s")).alias("sales_ly"),
        F.sum(within(start_ly, end_ly, "k")).alias("costs_ly"),
        F.sum(within(dt.date(end.year, 1, 1), end, "s")).alias("sales_ytd"),
        F.sum(within(dt.date(end.year - 1, 1, 1), end_ly, "s")).alias("sales_ytd_ly"),
        F.sum("s").alias("cumulative_sales"), F.avg(as_double(within(end - dt.timedelta(days=6), end, "s"))).alias("moving_average"))
    return sums.select(
        "city", "total_sales", "sales_ly", blank_subtract(F.col("sales_ly"), F.col("costs_ly")).alias("profits_ly"),
        ratio_minus_one(F.col("sales_ly"), F.col("total_sales")).alias("pct_change_ly"), "sales_ytd", "sales_ytd_ly",
        ratio_minus_one(F.col("sales_ytd_ly"), F.col("sales_ytd")).alias("pct_change_lytd"), "cumulative_sales", "moving_average")


# Reference SQL (DuckDB dialect).
_T = "WITH " + TYPED_LINES_SQL

SALES_SEASONALITY_SQL = _T + """
, cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2016-01-01', DATE '2021-05-31', INTERVAL 1 DAY) g(d)),
daily AS (SELECT order_date, sum(total_revenue) AS s FROM typed GROUP BY 1)
SELECT CAST((month(date) - 1) * 7 + isodow(date) AS INTEGER) AS position, strftime(date, '%b') AS short_month,
       dayname(date) AS day_of_week_name, count(*) AS calendar_days, count(s) AS days_with_sales, sum(s) AS total_sales,
       sum(s) / nullif(count(s), 0) AS avg_daily_sales
FROM cal LEFT JOIN daily ON order_date = date GROUP BY 1, 2, 3
"""

CUSTOMER_RETENTION_COHORTS_SQL = _T + """
, l AS (SELECT customer_name_index AS c, CAST(date_trunc('month', order_date) AS DATE) AS m, total_revenue FROM typed
        WHERE order_date IS NOT NULL AND customer_name_index IS NOT NULL),
f AS (SELECT c, min(m) AS cohort_month FROM l GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since_first, cohort_customers,
       count(DISTINCT c) AS active_customers, count(DISTINCT c) / cohort_customers AS retention, sum(total_revenue) AS total_sales
FROM l JOIN f USING (c) JOIN n USING (cohort_month) GROUP BY 1, 2, 3
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _T + """
, op AS (SELECT DISTINCT order_number AS o, product_description_index AS p FROM typed WHERE product_description_index IS NOT NULL),
n AS (SELECT p, count(*) AS orders FROM op GROUP BY 1)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM op) / (na.orders * nb.orders) AS lift
FROM op a JOIN op b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY a.p, b.p, na.orders, nb.orders
"""

WEEKLY_FULFILMENT_REPORT_SQL = _T + """
, s AS (SELECT *, ship_date + CAST(7 - isodow(ship_date) AS INTEGER) AS week_ending FROM typed WHERE ship_date IS NOT NULL)
SELECT warehouse_code, week_ending, strftime(week_ending, '%A, %-d %B %Y') AS week_ending_text, count(*) AS shipped_lines,
       sum(total_revenue) AS total_sales, count(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order,
       avg(ship_date - order_date) FILTER (WHERE ship_date >= order_date) AS avg_days_to_ship
FROM s GROUP BY 1, 2, 3
"""

CITY_PERIOD_COMPARISON_SQL = _T + """
, l AS (SELECT r.city, t.order_date AS d, t.total_revenue AS s, t.order_quantity * t.total_unit_cost AS k FROM typed t
        LEFT JOIN regions r ON r."index" = t.delivery_region_index WHERE t.order_date BETWEEN DATE '2016-01-01' AND DATE '2020-05-31'),
w AS (SELECT city, avg(s) AS moving_average FROM (SELECT city, d, sum(s) AS s FROM l WHERE d >= DATE '2020-05-25' GROUP BY 1, 2) GROUP BY 1),
v AS (SELECT city, sum(s) FILTER (WHERE d >= DATE '2020-03-01') AS total_sales,
        sum(s) FILTER (WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-05-31') AS sales_ly,
        sum(k) FILTER (WHERE d BETWEEN DATE '2019-03-01' AND DATE '2019-05-31') AS costs_ly,
        sum(s) FILTER (WHERE d >= DATE '2020-01-01') AS sales_ytd,
        sum(s) FILTER (WHERE d BETWEEN DATE '2019-01-01' AND DATE '2019-05-31') AS sales_ytd_ly, sum(s) AS cumulative_sales
      FROM l GROUP BY 1)
SELECT v.city, total_sales, sales_ly,
       CASE WHEN sales_ly IS NOT NULL OR costs_ly IS NOT NULL THEN coalesce(sales_ly, 0) - coalesce(costs_ly, 0) END AS profits_ly,
       coalesce(sales_ly / nullif(total_sales, 0), 0) - 1 AS pct_change_ly, sales_ytd, sales_ytd_ly,
       coalesce(sales_ytd_ly / nullif(sales_ytd, 0), 0) - 1 AS pct_change_lytd, cumulative_sales, moving_average
FROM v LEFT JOIN w ON w.city IS NOT DISTINCT FROM v.city
"""
