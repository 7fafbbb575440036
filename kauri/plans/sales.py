"""Business questions over the sales star: totals, members, lifetime and shares.

Every query takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a lazy DataFrame. Aggregations run on the fact lines
once per scope; dimension lookups are left joins on unique keys; windows only
ever run over pre-aggregated cells, never over fact lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from kauri.functions.blanks import blank_subtract, safe_divide
from kauri.functions.dates import (REPORT_CALENDAR_END, REPORT_CALENDAR_START,
                                   fiscal_year_label, week_ending, week_number)
from kauri.functions.formatting import format_count, format_currency, format_percent, format_short_date
from kauri.plans.star import (TYPED_LINES_SQL, Star, finish_kpis, kpi_aggregates, line_cost, money_query,
                              money_sum, typed_lines, with_city, with_customer_name, with_product_name)

NORTH_LATITUDE_LIMIT = -41.24


def island(latitude: Column) -> Column:
    """North above -41.24, South at or below; a blank latitude compares as 0, so North."""
    return F.when((latitude > NORTH_LATITUDE_LIMIT) | latitude.isNull(), F.lit("North")) \
        .otherwise(F.lit("South"))


def distinct_count_with_blank(c: Column) -> Column:
    """Distinct values of ``c`` where a null counts as one value of its own."""
    return F.count_distinct(F.struct(c.alias("v")))


def _year() -> Column:
    return F.year("order_date").alias("year")


@money_query
def sales_kpis_by_year_city(spark: SparkSession, root: str) -> DataFrame:
    """Sales, costs, profit, transactions, items and margin per year and city."""
    star = Star.load(spark, root)
    lines = with_city(star.lines, star.regions)
    agg = lines.groupBy(_year(), "city").agg(*kpi_aggregates())
    return finish_kpis(agg).select(
        "year", "city", "total_sales", "total_costs", "total_profits",
        "total_transactions", "total_items", "profit_margin")


@money_query
def default_summary_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """The model's default column totals of the sales table per channel."""
    lines = typed_lines(spark, root)
    return lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_quantity").alias("order_quantity"),
        money_sum("unit_price").alias("unit_price"),
        money_sum("total_unit_cost").alias("total_unit_cost"),
        money_sum("total_revenue").alias("total_revenue"),
    )


@money_query
def last_sale_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer name, the last day with sales and the sales of that whole day.

    Lines are summed per (customer index, day) before the name lookup, so a
    customer holding a large share of all lines reaches the join as one row
    per day, not as its lines.
    """
    star = Star.load(spark, root)
    per_index = (star.lines.where(F.col("order_date").isNotNull())
                 .groupBy("customer_name_index", "order_date").agg(money_sum("total_revenue").alias("s")))
    daily = (with_customer_name(per_index, star.customers)
             .groupBy("customer_names", "order_date").agg(F.sum("s").alias("day_sales"))
             .where(F.col("day_sales").isNotNull()))
    return daily.groupBy("customer_names").agg(
        F.max("order_date").alias("last_sales_date"),
        F.max_by("day_sales", "order_date").alias("last_sale_amount"),
    )


def member_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers, products and cities overall and among those with sales, per year.

    One scan of the lines yields the distinct (year, dimension, key) triples;
    a single lookup against the three dimensions stacked together and one
    aggregate per year then count the referenced names. Null keys are kept so
    that every year with lines has a row.
    """
    star = Star.load(spark, root)
    keys = star.lines.select(_year(), F.expr(
        "stack(3, 'customers', customer_name_index, 'products', product_description_index, "
        "'regions', delivery_region_index) AS (kind, key)")).distinct()
    names = (star.customers.select(F.lit("customers").alias("kind"), F.col("customer_index").alias("key"),
                                   F.col("customer_names").alias("name"))
             .unionByName(star.products.select(F.lit("products").alias("kind"), F.col("product_index").alias("key"),
                                               F.col("product_name").alias("name")))
             .unionByName(star.regions.select(F.lit("regions").alias("kind"), F.col("index").alias("key"),
                                              F.col("city").alias("name")))
             .withColumn("matched", F.lit(True)))
    joined = keys.join(names, ["kind", "key"], "left")

    def with_sales(kind: str) -> Column:
        return F.count_distinct(F.when((F.col("kind") == kind) & F.col("matched"), F.struct("name")))

    counts = joined.groupBy("year").agg(
        with_sales("customers").alias("customers_with_sales"),
        with_sales("products").alias("products_with_sales"),
        with_sales("regions").alias("countries_with_sales"))
    totals = {
        "total_customers": star.customers.select(distinct_count_with_blank(F.col("customer_names"))).scalar(),
        "total_products": star.products.select(distinct_count_with_blank(F.col("product_name"))).scalar(),
        "total_countries": star.regions.select(distinct_count_with_blank(F.col("city"))).scalar(),
    }
    return counts.select("year", *[v.alias(k) for k, v in totals.items()],
                         "customers_with_sales", "products_with_sales", "countries_with_sales")


@money_query
def avg_sales_per_customer_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Mean over customer names of each name's sales within a city.

    Lines are summed per (region, customer index) before the lookups.
    """
    star = Star.load(spark, root)
    per_index = star.lines.groupBy("delivery_region_index", "customer_name_index").agg(
        money_sum("total_revenue").alias("s"))
    named = with_customer_name(with_city(per_index, star.regions), star.customers)
    per_name = named.groupBy("city", "customer_names").agg(F.sum("s").alias("s"))
    return per_name.groupBy("city").agg(
        F.sum("s").alias("total_sales"),
        F.avg("s").alias("avg_sales_per_customer"),
    )


@money_query
def customer_lifetime_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The year's sales per customer name beside that name's lifetime figures.

    Lines are summed per (year, customer index) first; names, yearly cells
    and lifetime totals are all built from those sums.
    """
    star = Star.load(spark, root)
    per_index = star.lines.groupBy(_year(), "customer_name_index").agg(
        money_sum("total_revenue").alias("s"), F.sum(line_cost()).alias("k"), F.count(F.lit(1)).alias("n"))
    named = with_customer_name(per_index, star.customers)
    per_year = named.groupBy("year", "customer_names").agg(F.sum("s").alias("total_sales"))
    lifetime = finish_kpis(named.groupBy("customer_names").agg(
        F.sum("s").alias("total_sales"), F.sum("k").alias("total_costs"),
        F.sum("n").alias("total_transactions")))
    lifetime = lifetime.select(
        F.col("customer_names").alias("_name"),
        F.col("total_sales").alias("lifetime_sales"),
        F.col("total_profits").alias("lifetime_profits"),
        F.col("profit_margin").alias("lifetime_profit_margin"),
        F.col("total_transactions").alias("lifetime_transactions"),
    )
    joined = per_year.join(lifetime, per_year["customer_names"].eqNullSafe(lifetime["_name"]), "left")
    return joined.select("year", "customer_names", "total_sales", "lifetime_sales",
                         "lifetime_profits", "lifetime_profit_margin", "lifetime_transactions")


def _share_of_year(cells: DataFrame, value: str, out: str) -> DataFrame:
    """Divide each cell by its year's total; cell sums add up to the year's sum."""
    year_total = F.sum(value).over(W.partitionBy("year"))
    return cells.withColumn(out, safe_divide(F.col(value), year_total, 0.0))


@money_query
def sales_share_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product name's share of the year's sales across all products."""
    star = Star.load(spark, root)
    lines = with_product_name(star.lines, star.products)
    cells = lines.groupBy(_year(), "product_name").agg(money_sum("total_revenue").alias("total_sales"))
    return _share_of_year(cells, "total_sales", "pct_sales_products")


@money_query
def sales_share_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each city's share of the year's sales across all regions."""
    star = Star.load(spark, root)
    lines = with_city(star.lines, star.regions)
    cells = lines.groupBy(_year(), "city").agg(money_sum("total_revenue").alias("total_sales"))
    return _share_of_year(cells, "total_sales", "pct_sales_regions")


@money_query
def island_role_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per year as seen by the North and South row-security roles.

    A role filters the regions dimension, and through the relationship the
    fact: lines whose region is not visible to the role drop out.
    """
    star = Star.load(spark, root)
    regions = star.regions.select(F.col("index").alias("delivery_region_index"), "city",
                                  island(F.col("latitude")).alias("role"))
    seen = star.lines.join(regions, "delivery_region_index", "inner")
    return seen.groupBy("role", _year()).agg(
        money_sum("total_revenue").alias("total_sales"),
        F.count(F.lit(1)).alias("total_transactions"),
        distinct_count_with_blank(F.col("city")).alias("cities_with_sales"),
    )


@money_query
def star_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines with customer, product and region attributes attached."""
    star = Star.load(spark, root)
    lines = star.lines.select("order_number", "order_date", "customer_name_index",
                              "product_description_index", "delivery_region_index",
                              "order_quantity", "total_revenue")
    regions = star.regions.select(F.col("index").alias("delivery_region_index"), "suburb", "city",
                                  island(F.col("latitude")).alias("island"))
    out = with_product_name(with_customer_name(lines, star.customers), star.products)
    out = out.join(regions, "delivery_region_index", "left")
    return out.select("order_number", "order_date", "customer_name_index", "customer_names",
                      "product_description_index", "product_name", "delivery_region_index",
                      "suburb", "city", "island", "order_quantity", "total_revenue")


@money_query
def sales_by_ship_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales and transactions by the inactive ship-date relationship."""
    lines = typed_lines(spark, root)
    return lines.groupBy(F.year("ship_date").alias("ship_year"),
                         F.month("ship_date").alias("ship_month")).agg(
        money_sum("total_revenue").alias("total_sales"),
        F.count(F.lit(1)).alias("total_transactions"))


@money_query
def sales_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales and profits per fiscal year label of the reporting calendar."""
    lines = typed_lines(spark, root)
    d = F.col("order_date")
    in_calendar = d.between(F.lit(REPORT_CALENDAR_START),
                            F.lit(REPORT_CALENDAR_END - dt.timedelta(days=1)))
    fy = F.when(in_calendar, fiscal_year_label(d)).alias("fy")
    agg = lines.groupBy(fy).agg(money_sum("total_revenue").alias("total_sales"),
                                F.sum(line_cost()).alias("total_costs"))
    return agg.select("fy", "total_sales",
                      blank_subtract(F.col("total_sales"), F.col("total_costs")).alias("total_profits"))


@money_query
def sales_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales and items by Monday-first week numbers within each year."""
    lines = typed_lines(spark, root).where(F.col("order_date").isNotNull())
    return lines.groupBy(_year(), week_number("order_date").alias("week_number")).agg(
        F.max(week_ending("order_date")).alias("week_ending"),
        money_sum("total_revenue").alias("total_sales"),
        F.sum("order_quantity").alias("total_items"),
    ).select("year", "week_number", "week_ending", "total_sales", "total_items")


@money_query
def formatted_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Year-level key figures rendered with the model's format strings."""
    lines = typed_lines(spark, root)
    agg = finish_kpis(lines.groupBy(_year()).agg(
        *kpi_aggregates(),
        F.max(F.when(F.col("total_revenue").isNotNull(), F.col("order_date"))).alias("last_sales_date"),
    ))
    return agg.select(
        "year",
        format_currency(F.col("total_sales")).alias("total_sales_text"),
        format_count(F.col("total_transactions")).alias("total_transactions_text"),
        format_percent(F.col("profit_margin")).alias("profit_margin_text"),
        format_short_date(F.col("last_sales_date")).alias("last_sales_date_text"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month.

    A relative standard deviation of 1% keeps estimates well inside 5% of the
    exact count, while the sketch stays a few kilobytes per month however many
    lines there are, so no distinct set is ever shuffled.
    """
    lines = typed_lines(spark, root).where(F.col("order_date").isNotNull())
    return lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_name_index", rsd=0.01).alias("approx_customers"),
    )


@money_query
def approx_revenue_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per city.

    ``percentile_approx`` keeps a bounded quantile summary per city, with rank
    error at most n / accuracy; accuracy 10,000 is far inside 1% of n.
    """
    star = Star.load(spark, root)
    lines = with_city(star.lines.where(F.col("total_revenue").isNotNull()), star.regions)
    q = F.percentile_approx("total_revenue", [0.5, 0.9], 10000)
    return lines.groupBy("city").agg(F.count("total_revenue").alias("lines"), q.alias("q")).select(
        "city", "lines", F.col("q")[0].alias("p50_revenue"), F.col("q")[1].alias("p90_revenue"))


@money_query
def preview_typed_sales(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Up to ``n`` typed lines, any of them, for a quick look."""
    return typed_lines(spark, root).limit(n)


def padded_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Automatic date table: whole years from the earliest to the latest order date.

    The span is found by one aggregate; each year of it then expands to its
    days, so the work is spread over one row per year, not one giant array.
    """
    lines = typed_lines(spark, root)
    span = lines.agg(F.min(F.year("order_date")).alias("y0"), F.max(F.year("order_date")).alias("y1"))
    years = span.where(F.col("y0").isNotNull()).select(F.explode(F.sequence("y0", "y1")).alias("y"))
    days = years.repartition(F.col("y")).select(F.explode(F.sequence(
        F.make_date(F.col("y"), F.lit(1), F.lit(1)),
        F.make_date(F.col("y"), F.lit(12), F.lit(31)))).alias("date"))
    d = F.col("date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMMM").alias("month"),
        F.quarter(d).alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter"),
        F.dayofmonth(d).alias("day"),
    )


@money_query
def date_rollup_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, transactions and active customers from year down to day, with totals.

    The lines are read once and summed per (day, customer index). Sums roll up
    from daily sums. Distinct customers cannot be summed, but bitmaps of them can
    be merged: a name is the bit of its lowest customer index, each day has one
    bitmap for every 32,768 customers, and the higher levels combine those.
    """
    star = Star.load(spark, root)
    keys = [F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
            F.month("order_date").alias("month"), F.dayofmonth("order_date").alias("day")]
    per_customer_day = star.lines.groupBy(*keys, "customer_name_index").agg(
        money_sum("total_revenue").alias("s"), F.count(F.lit(1)).alias("n"))
    daily = per_customer_day.groupBy("year", "quarter", "month", "day").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    sums = daily.rollup("year", "quarter", "month", "day").agg(
        F.sum("s").alias("total_sales"), F.sum("n").alias("total_transactions"),
        F.grouping_id().alias("gid"))
    customers = star.customers.select(F.col("customer_index").alias("customer_name_index"), "customer_names")
    bits = customers.groupBy(F.col("customer_names").alias("name")).agg(F.min("customer_name_index").alias("bit"))
    numbered = customers.join(bits, F.col("customer_names").eqNullSafe(F.col("name"))).select("customer_name_index", "bit")
    parts = ["year", "quarter", "month", "day"]
    seen = (per_customer_day.join(numbered, "customer_name_index")
            .groupBy(*parts, F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("seen")))
    levels = seen.groupingSets([[*parts[:n], "bucket"] for n in range(len(parts) + 1)], *parts, "bucket").agg(
        F.bitmap_or_agg("seen").alias("seen"), F.grouping_id().alias("gid"))
    counts = levels.groupBy(*parts, F.shiftright("gid", 1).alias("gid")).agg(
        F.sum(F.bitmap_count("seen")).alias("customers_with_sales"))
    cond = sums["gid"] == counts["gid"]
    for k in ["year", "quarter", "month", "day"]:
        cond = cond & sums[k].eqNullSafe(counts[k])
    joined = sums.join(counts, cond, "left")
    level = (F.when(sums["gid"] == 15, "total").when(sums["gid"] == 7, "year")
             .when(sums["gid"] == 3, "quarter").when(sums["gid"] == 1, "month").otherwise("day"))
    return joined.select(
        level.alias("level_name"), sums["year"], sums["quarter"], sums["month"], sums["day"],
        "total_sales", "total_transactions",
        F.coalesce(counts["customers_with_sales"], F.lit(0)).alias("customers_with_sales"))


# Reference SQL (DuckDB dialect) for the queries above, written from their
# definitions with plain joins and subqueries. Tests compare each query with it.
_T = "WITH " + TYPED_LINES_SQL

SALES_KPIS_BY_YEAR_CITY_SQL = _T + """
, agg AS (
  SELECT CAST(year(t.order_date) AS INTEGER) AS year, r.city,
         sum(t.total_revenue) AS total_sales,
         sum(t.order_quantity * t.total_unit_cost) AS total_costs,
         count(*) AS total_transactions, sum(t.order_quantity) AS total_items
  FROM typed t LEFT JOIN regions r ON r."index" = t.delivery_region_index
  GROUP BY ALL)
SELECT year, city, total_sales, total_costs,
       CASE WHEN total_sales IS NULL AND total_costs IS NULL THEN NULL
            ELSE coalesce(total_sales, 0) - coalesce(total_costs, 0) END AS total_profits,
       total_transactions, CAST(total_items AS BIGINT) AS total_items,
       CASE WHEN total_sales IS NULL AND total_costs IS NULL THEN NULL
            WHEN total_sales IS NULL OR total_sales = 0 THEN 0.0
            ELSE (coalesce(total_sales, 0) - coalesce(total_costs, 0)) / total_sales END AS profit_margin
FROM agg
"""

DEFAULT_SUMMARY_BY_CHANNEL_SQL = _T + """
SELECT channel, count(*) AS lines, CAST(sum(order_quantity) AS BIGINT) AS order_quantity,
       sum(unit_price) AS unit_price, sum(total_unit_cost) AS total_unit_cost,
       sum(total_revenue) AS total_revenue
FROM typed GROUP BY channel
"""

LAST_SALE_BY_CUSTOMER_SQL = _T + """
, daily AS (
  SELECT c.customer_names, t.order_date, sum(t.total_revenue) AS s
  FROM typed t LEFT JOIN customers c ON c.customer_index = t.customer_name_index
  WHERE t.order_date IS NOT NULL GROUP BY ALL HAVING sum(t.total_revenue) IS NOT NULL),
last AS (SELECT customer_names, max(order_date) AS d FROM daily GROUP BY ALL)
SELECT l.customer_names, l.d AS last_sales_date, dy.s AS last_sale_amount
FROM last l JOIN daily dy ON dy.customer_names IS NOT DISTINCT FROM l.customer_names AND dy.order_date = l.d
"""

MEMBER_COUNTS_BY_YEAR_SQL = _T + """
, y AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM typed)
SELECT y.year,
  (SELECT count(DISTINCT customer_names) + max(CASE WHEN customer_names IS NULL THEN 1 ELSE 0 END) FROM customers) AS total_customers,
  (SELECT count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) FROM products) AS total_products,
  (SELECT count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) FROM regions) AS total_countries,
  (SELECT coalesce(count(DISTINCT c.customer_names) + max(CASE WHEN c.customer_names IS NULL THEN 1 ELSE 0 END), 0)
     FROM customers c WHERE c.customer_index IN
       (SELECT customer_name_index FROM typed t WHERE year(t.order_date) IS NOT DISTINCT FROM y.year)) AS customers_with_sales,
  (SELECT coalesce(count(DISTINCT p.product_name) + max(CASE WHEN p.product_name IS NULL THEN 1 ELSE 0 END), 0)
     FROM products p WHERE p.product_index IN
       (SELECT product_description_index FROM typed t WHERE year(t.order_date) IS NOT DISTINCT FROM y.year)) AS products_with_sales,
  (SELECT coalesce(count(DISTINCT r.city) + max(CASE WHEN r.city IS NULL THEN 1 ELSE 0 END), 0)
     FROM regions r WHERE r."index" IN
       (SELECT delivery_region_index FROM typed t WHERE year(t.order_date) IS NOT DISTINCT FROM y.year)) AS countries_with_sales
FROM y
"""

AVG_SALES_PER_CUSTOMER_BY_CITY_SQL = _T + """
, per_name AS (
  SELECT r.city, c.customer_names, sum(t.total_revenue) AS s
  FROM typed t LEFT JOIN regions r ON r."index" = t.delivery_region_index
  LEFT JOIN customers c ON c.customer_index = t.customer_name_index GROUP BY ALL)
SELECT city, sum(s) AS total_sales, avg(s) AS avg_sales_per_customer FROM per_name GROUP BY city
"""

CUSTOMER_LIFETIME_BY_YEAR_SQL = _T + """
, named AS (SELECT t.*, c.customer_names FROM typed t LEFT JOIN customers c ON c.customer_index = t.customer_name_index),
life AS (
  SELECT customer_names, sum(total_revenue) AS s, sum(order_quantity * total_unit_cost) AS k, count(*) AS n
  FROM named GROUP BY ALL)
SELECT CAST(year(n.order_date) AS INTEGER) AS year, n.customer_names, sum(n.total_revenue) AS total_sales,
  any_value(l.s) AS lifetime_sales,
  any_value(CASE WHEN l.s IS NULL AND l.k IS NULL THEN NULL ELSE coalesce(l.s, 0) - coalesce(l.k, 0) END) AS lifetime_profits,
  any_value(CASE WHEN l.s IS NULL AND l.k IS NULL THEN NULL WHEN l.s IS NULL OR l.s = 0 THEN 0.0
            ELSE (coalesce(l.s, 0) - coalesce(l.k, 0)) / l.s END) AS lifetime_profit_margin,
  any_value(l.n) AS lifetime_transactions
FROM named n JOIN life l ON l.customer_names IS NOT DISTINCT FROM n.customer_names
GROUP BY 1, 2
"""

SALES_SHARE_PRODUCTS_SQL = _T + """
, cells AS (
  SELECT CAST(year(t.order_date) AS INTEGER) AS year, p.product_name, sum(t.total_revenue) AS total_sales
  FROM typed t LEFT JOIN products p ON p.product_index = t.product_description_index GROUP BY ALL),
yt AS (SELECT CAST(year(order_date) AS INTEGER) AS year, sum(total_revenue) AS s FROM typed GROUP BY ALL)
SELECT c.year, c.product_name, c.total_sales,
  CASE WHEN c.total_sales IS NULL THEN NULL WHEN yt.s IS NULL OR yt.s = 0 THEN 0.0 ELSE c.total_sales / yt.s END
    AS pct_sales_products
FROM cells c JOIN yt ON yt.year IS NOT DISTINCT FROM c.year
"""

SALES_SHARE_REGIONS_SQL = _T + """
, cells AS (
  SELECT CAST(year(t.order_date) AS INTEGER) AS year, r.city, sum(t.total_revenue) AS total_sales
  FROM typed t LEFT JOIN regions r ON r."index" = t.delivery_region_index GROUP BY ALL),
yt AS (SELECT CAST(year(order_date) AS INTEGER) AS year, sum(total_revenue) AS s FROM typed GROUP BY ALL)
SELECT c.year, c.city, c.total_sales,
  CASE WHEN c.total_sales IS NULL THEN NULL WHEN yt.s IS NULL OR yt.s = 0 THEN 0.0 ELSE c.total_sales / yt.s END
    AS pct_sales_regions
FROM cells c JOIN yt ON yt.year IS NOT DISTINCT FROM c.year
"""

ISLAND_ROLE_SALES_SQL = _T + """
SELECT CASE WHEN r.latitude > -41.24 OR r.latitude IS NULL THEN 'North' ELSE 'South' END AS role,
       CAST(year(t.order_date) AS INTEGER) AS year, sum(t.total_revenue) AS total_sales,
       count(*) AS total_transactions,
       count(DISTINCT r.city) + max(CASE WHEN r.city IS NULL THEN 1 ELSE 0 END) AS cities_with_sales
FROM typed t JOIN regions r ON r."index" = t.delivery_region_index
GROUP BY 1, 2
"""

STAR_SALES_LINES_SQL = _T + """
SELECT t.order_number, t.order_date, t.customer_name_index, c.customer_names, t.product_description_index,
       p.product_name, t.delivery_region_index, r.suburb, r.city,
       CASE WHEN r."index" IS NULL THEN NULL WHEN r.latitude > -41.24 OR r.latitude IS NULL THEN 'North'
            ELSE 'South' END AS island,
       t.order_quantity, t.total_revenue
FROM typed t LEFT JOIN customers c ON c.customer_index = t.customer_name_index
LEFT JOIN products p ON p.product_index = t.product_description_index
LEFT JOIN regions r ON r."index" = t.delivery_region_index
"""

SALES_BY_SHIP_MONTH_SQL = _T + """
SELECT CAST(year(ship_date) AS INTEGER) AS ship_year, CAST(month(ship_date) AS INTEGER) AS ship_month,
       sum(total_revenue) AS total_sales, count(*) AS total_transactions
FROM typed GROUP BY 1, 2
"""

SALES_BY_FISCAL_YEAR_SQL = _T + """
, f AS (
  SELECT CASE WHEN order_date BETWEEN DATE '2016-01-01' AND DATE '2021-05-31' THEN
           'FY' || CASE WHEN month(order_date) >= 6
                        THEN CAST(CAST(right(CAST(year(order_date) AS VARCHAR), 2) AS INTEGER) + 1 AS VARCHAR)
                        ELSE right(CAST(year(order_date) AS VARCHAR), 2) END END AS fy,
         total_revenue, order_quantity * total_unit_cost AS cost
  FROM typed)
SELECT fy, sum(total_revenue) AS total_sales,
       CASE WHEN sum(total_revenue) IS NULL AND sum(cost) IS NULL THEN NULL
            ELSE coalesce(sum(total_revenue), 0) - coalesce(sum(cost), 0) END AS total_profits
FROM f GROUP BY fy
"""

SALES_BY_WEEK_SQL = _T + """
, w AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year,
         CAST(floor((dayofyear(order_date) - 1 + isodow(date_trunc('year', order_date)) - 1) / 7) + 1 AS INTEGER)
           AS week_number,
         CAST(order_date + CAST(7 - isodow(order_date) AS INTEGER) AS DATE) AS week_ending,
         total_revenue, order_quantity
  FROM typed WHERE order_date IS NOT NULL)
SELECT year, week_number, max(week_ending) AS week_ending, sum(total_revenue) AS total_sales,
       CAST(sum(order_quantity) AS BIGINT) AS total_items
FROM w GROUP BY 1, 2
"""

APPROX_DISTINCT_CUSTOMERS_EXACT_SQL = _T + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS lines, count(DISTINCT customer_name_index) AS approx_customers
FROM typed WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

PADDED_CALENDAR_SQL = _T + """
, span AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM typed)
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_no,
       monthname(d) AS month, CAST(quarter(d) AS INTEGER) AS quarter_no,
       'Qtr ' || CAST(quarter(d) AS VARCHAR) AS quarter, CAST(day(d) AS INTEGER) AS day
FROM span, generate_series(make_date(CAST(y0 AS INTEGER), 1, 1), make_date(CAST(y1 AS INTEGER), 12, 31),
                           INTERVAL 1 DAY) g(d)
WHERE y0 IS NOT NULL
"""

DATE_ROLLUP_SALES_SQL = _T + """
, named AS (
  SELECT t.order_date, t.total_revenue, c.customer_index IS NOT NULL AS matched, c.customer_names
  FROM typed t LEFT JOIN customers c ON c.customer_index = t.customer_name_index),
parts AS (
  SELECT CAST(year(order_date) AS INTEGER) AS y, CAST(quarter(order_date) AS INTEGER) AS q,
         CAST(month(order_date) AS INTEGER) AS m, CAST(day(order_date) AS INTEGER) AS d,
         total_revenue, matched, customer_names FROM named)
SELECT CASE grouping(y, q, m, d) WHEN 15 THEN 'total' WHEN 7 THEN 'year' WHEN 3 THEN 'quarter'
            WHEN 1 THEN 'month' ELSE 'day' END AS level_name,
       y AS year, q AS quarter, m AS month, d AS day,
       sum(total_revenue) AS total_sales, count(*) AS total_transactions,
       count(DISTINCT CASE WHEN matched THEN coalesce(customer_names, chr(1)) END) AS customers_with_sales
FROM parts GROUP BY ROLLUP (y, q, m, d)
"""

FORMATTED_KPIS_SQL = _T + """
, agg AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, sum(CAST(total_revenue AS DECIMAL(20,4))) AS s,
         sum(CAST(order_quantity * total_unit_cost AS DECIMAL(20,4))) AS k, count(*) AS n,
         max(CASE WHEN total_revenue IS NOT NULL THEN order_date END) AS d
  FROM typed GROUP BY 1),
m AS (SELECT *, CAST(s AS DOUBLE) AS sd,
             CASE WHEN s IS NULL AND k IS NULL THEN NULL ELSE CAST(coalesce(s, 0) - coalesce(k, 0) AS DOUBLE) END AS p
      FROM agg)
SELECT year,
  CASE WHEN sd IS NOT NULL THEN (CASE WHEN round(sd, 2) < 0 THEN '-' ELSE '' END) || '$'
       || format('{:,.2f}', abs(round(sd, 2))) END AS total_sales_text,
  format('{:,}', n) AS total_transactions_text,
  CASE WHEN p IS NOT NULL THEN
       format('{:,.0f}', round(CASE WHEN sd IS NULL OR sd = 0 THEN 0.0 ELSE p / sd END * 100)) || ' %' END
    AS profit_margin_text,
  strftime(d, '%-d/%m/%Y') AS last_sales_date_text
FROM m
"""
