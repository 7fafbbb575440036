"""The sales star: raw and typed order lines plus their three dimensions.

The raw layer keeps dates and money as the source text and types only the four
integer columns; the typed layer parses German-locale dates and money. Both are
pure projections, so a query over the typed lines is one scan whose filters and
column list reach the Parquet reader.

Dimension lookups are left joins on the dimension key. Dimension keys are
unique, so a lookup never drops or repeats a fact line. Spark picks the join
strategy from measured sizes: a broadcast hash join while the dimension stays
below the broadcast threshold, a shuffle join beyond it, with adaptive skew
handling for hot keys (one customer may hold a large share of all lines).
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from kauri.functions.blanks import blank_subtract, safe_divide
from kauri.functions.parsing import parse_german_date, parse_german_number, parse_integer
from kauri.sources.tables import read_table

SALES_COLUMNS = [
    "order_number", "order_date", "ship_date", "customer_name_index", "channel",
    "currency_code", "warehouse_code", "delivery_region_index",
    "product_description_index", "order_quantity", "unit_price", "total_unit_cost",
    "total_revenue",
]
INTEGER_COLUMNS = ["customer_name_index", "delivery_region_index",
                   "product_description_index", "order_quantity"]
DATE_COLUMNS = ["order_date", "ship_date"]
MONEY_COLUMNS = ["unit_price", "total_unit_cost", "total_revenue"]


def land_raw(raw_text: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw layer: integer columns typed, every other column copied unchanged.

    ``keep`` names extra columns to carry along unchanged after the 13.
    """
    return raw_text.select(*[
        parse_integer(c).alias(c) if c in INTEGER_COLUMNS else F.col(c)
        for c in SALES_COLUMNS
    ], *keep)


def refine(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed layer: German-locale dates and money parsed; failures become null."""
    out = []
    for c in SALES_COLUMNS:
        if c in DATE_COLUMNS:
            out.append(parse_german_date(c).alias(c))
        elif c in MONEY_COLUMNS:
            out.append(parse_german_number(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out, *keep)


def typed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed sales lines computed from the landed text table, repeated rows kept."""
    return refine(land_raw(read_table(spark, root, "sales_orders")))


class Star:
    """The fact and its dimensions, each read on first use.

    Each table is scanned only by the queries that use it; reading a table's
    footer costs a round trip to storage, so unused dimensions are never
    touched.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Star":
        return cls(spark, root)

    @functools.cached_property
    def lines(self) -> DataFrame:
        return typed_lines(self._spark, self._root)

    @functools.cached_property
    def customers(self) -> DataFrame:
        return read_table(self._spark, self._root, "customers")

    @functools.cached_property
    def products(self) -> DataFrame:
        return read_table(self._spark, self._root, "products")

    @functools.cached_property
    def regions(self) -> DataFrame:
        return read_table(self._spark, self._root, "regions")


def with_city(lines: DataFrame, regions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Attach ``city`` (and ``extra`` region columns) by delivery region index."""
    cols = ["city"] + (extra or [])
    dim = regions.select(F.col("index").alias("delivery_region_index"), *cols)
    return lines.join(dim, "delivery_region_index", "left")


def with_customer_name(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach ``customer_names`` by customer index; unmatched lines get null."""
    dim = customers.select(F.col("customer_index").alias("customer_name_index"), "customer_names")
    return lines.join(dim, "customer_name_index", "left")


def with_product_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach ``product_name`` by product index; unmatched lines get null."""
    dim = products.select(F.col("product_index").alias("product_description_index"), "product_name")
    return lines.join(dim, "product_description_index", "left")


MONEY_TYPE = "decimal(28,4)"


def money(c: Column | str) -> Column:
    """A money value as an exact decimal with four places; null from 10^24 on.

    A value too large to be money counts like text that is no number: it is
    left out of sums and stops no query.

    Sums of exact decimals do not depend on the order rows arrive in, so a
    total is the same however the data is partitioned, and a member's total
    always equals itself when compared across two aggregations (ranks).
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum of a money column; null when nothing is summed."""
    return F.sum(money(c))


def as_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def money_out(df: DataFrame) -> DataFrame:
    """Hand exact decimal money results out as doubles, the model's number type."""
    return df.select(*[
        F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ])


def money_query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query whose money columns are computed as decimals."""
    @functools.wraps(fn)
    def wrapper(*args, **kwargs) -> DataFrame:
        return money_out(fn(*args, **kwargs))
    return wrapper


def line_cost() -> Column:
    """Cost of a line: quantity times unit cost, null when either is null."""
    return money(F.col("order_quantity") * F.col("total_unit_cost"))


def kpi_aggregates() -> list[Column]:
    """Base aggregates of the key measures; finish with :func:`finish_kpis`."""
    return [
        as_double(money_sum("total_revenue")).alias("total_sales"),
        as_double(F.sum(line_cost())).alias("total_costs"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("order_quantity").alias("total_items"),
    ]


def total_profits(sales: Column | None = None, costs: Column | None = None) -> Column:
    return blank_subtract(F.col("total_sales") if sales is None else sales,
                          F.col("total_costs") if costs is None else costs)


def profit_margin(profits: Column, sales: Column) -> Column:
    """Profits over sales; 0 on a zero or null denominator; null without profits."""
    return safe_divide(profits, sales, 0.0)


def finish_kpis(agg: DataFrame) -> DataFrame:
    """Add profits and margin after the base aggregates."""
    return (agg.withColumn("total_profits", total_profits())
            .withColumn("profit_margin", profit_margin(F.col("total_profits"), F.col("total_sales"))))


# Reference SQL (DuckDB dialect) for the typed lines, the common first step of
# the sales oracles below and in the other plan modules. It restates the
# rules of ``refine(land_raw(...))`` independently of the Spark code.
TYPED_LINES_SQL = r"""
typed AS (
  SELECT
    order_number,
    CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN CAST(try_strptime(trim(order_date), '%d.%m.%Y') AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN CAST(try_strptime(trim(ship_date), '%d.%m.%Y') AS DATE) END AS ship_date,
    CASE WHEN regexp_full_match(trim(customer_name_index), '-?[0-9]+') THEN TRY_CAST(trim(customer_name_index) AS BIGINT)
         WHEN regexp_full_match(trim(customer_name_index), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round_even(TRY_CAST(trim(customer_name_index) AS DECIMAL(38,10)), 0) AS BIGINT) END AS customer_name_index,
    channel,
    currency_code,
    warehouse_code,
    CASE WHEN regexp_full_match(trim(delivery_region_index), '-?[0-9]+') THEN TRY_CAST(trim(delivery_region_index) AS BIGINT)
         WHEN regexp_full_match(trim(delivery_region_index), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round_even(TRY_CAST(trim(delivery_region_index) AS DECIMAL(38,10)), 0) AS BIGINT) END AS delivery_region_index,
    CASE WHEN regexp_full_match(trim(product_description_index), '-?[0-9]+') THEN TRY_CAST(trim(product_description_index) AS BIGINT)
         WHEN regexp_full_match(trim(product_description_index), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round_even(TRY_CAST(trim(product_description_index) AS DECIMAL(38,10)), 0) AS BIGINT) END AS product_description_index,
    CASE WHEN regexp_full_match(trim(order_quantity), '-?[0-9]+') THEN TRY_CAST(trim(order_quantity) AS BIGINT)
         WHEN regexp_full_match(trim(order_quantity), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round_even(TRY_CAST(trim(order_quantity) AS DECIMAL(38,10)), 0) AS BIGINT) END AS order_quantity,
    CASE WHEN regexp_full_match(trim(unit_price), '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(unit_price), '.', ''), ',', '.') AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(trim(total_unit_cost), '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(total_unit_cost), '.', ''), ',', '.') AS DOUBLE) END AS total_unit_cost,
    CASE WHEN regexp_full_match(trim(total_revenue), '-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(total_revenue), '.', ''), ',', '.') AS DOUBLE) END AS total_revenue
  FROM sales_orders
)"""

REFINE_SALES_ORDERS_SQL = "WITH " + TYPED_LINES_SQL + "\nSELECT * FROM typed\n"
