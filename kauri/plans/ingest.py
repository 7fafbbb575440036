"""The file-to-star path: land raw files, retype them, publish the star.

Raw layer: the sales file read with a fixed 13-column all-text schema and the
four integer columns typed. Typed layer: German-locale dates and money
parsed. Each table is one scan, one projection and one write. The star
refresh publishes its five tables together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kauri.functions.dates import date_dimension
from kauri.plans.star import SALES_COLUMNS, land_raw, refine
from kauri.sources.lake import layer_path, publish, read_published, replace_table, source_key
from kauri.sources.tables import read_table

SALES_FILE_SCHEMA = StructType([StructField(c, StringType(), True) for c in SALES_COLUMNS])
STAR_TABLES = ["customers", "products", "regions", "date", "sales_orders"]


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ";",
                   encoding: str = "UTF-8", header: bool = True, null_value: str | None = None) -> DataFrame:
    """Read delimited text with a fixed column list, every field as declared.

    A row ends at every newline; a delimiter inside double quotes is data.
    Missing trailing fields become null and extra fields are dropped. An empty
    field is empty text unless ``null_value`` is empty; a field equal to
    ``null_value`` is null.
    """
    reader = (spark.read.schema(schema)
              .option("sep", sep).option("header", header).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("multiLine", False)
              .option("mode", "PERMISSIVE"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_sales_file(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """The semicolon-separated sales order file: header row, exactly 13 text fields."""
    return read_delimited(spark, path, SALES_FILE_SCHEMA, sep=";", null_value=null_value)


def land_sales_file(spark: SparkSession, path: str, source: str, null_value: str | None = None) -> DataFrame:
    """Land a sales order file into the raw layer of ``source``, replacing that table; returns it.

    The raw table lives in the lake under a folder keyed by ``source`` (the
    landing location the file came from), so only the lake's own table is
    ever replaced.
    """
    target = layer_path(spark, f"raw/{source_key(source)}", "sales_orders_from_file")
    replace_table(land_raw(read_sales_file(spark, path, null_value)), target)
    return spark.read.parquet(target)


def land_raw_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land the sales order text table into the raw layer, replacing it."""
    target = layer_path(spark, f"raw/{source_key(root)}", "sales_orders")
    replace_table(land_raw(read_table(spark, root, "sales_orders")), target)
    return spark.read.parquet(target)


def refine_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Retype the raw sales order lines into the typed layer, replacing it."""
    raw = land_raw(read_table(spark, root, "sales_orders"))
    target = layer_path(spark, f"typed/{source_key(root)}", "sales_orders")
    replace_table(refine(raw), target)
    return spark.read.parquet(target)


def refresh_star(spark: SparkSession, root: str) -> DataFrame:
    """Land, retype and publish the five star tables in one run, all or none.

    The raw layer is written first. The typed tables are then written into a
    new, not yet visible version of the star and committed together, so
    readers see the previous star or the new one, never a mix; a stopped run
    leaves only an uncommitted version behind. Returns the row count of each
    published table.
    """
    key = source_key(root)
    dims = {name: read_table(spark, root, name) for name in ("customers", "products", "regions")}
    raw_sales = land_raw(read_table(spark, root, "sales_orders"))
    for name, df in {**dims, "sales_orders": raw_sales}.items():
        replace_table(df, layer_path(spark, f"raw/{key}", name))
    raw = {name: spark.read.parquet(layer_path(spark, f"raw/{key}", name))
           for name in ("customers", "products", "regions", "sales_orders")}
    typed = {
        "customers": raw["customers"], "products": raw["products"], "regions": raw["regions"],
        "date": date_dimension(spark), "sales_orders": refine(raw["sales_orders"]),
    }
    star_root = layer_path(spark, "star", key)
    version = publish(spark, star_root, typed)
    counts = [read_published(spark, star_root, name, version)
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name in STAR_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def published_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables of the latest published star for the given source."""
    star_root = layer_path(spark, "star", source_key(root))
    return {name: read_published(spark, star_root, name) for name in STAR_TABLES}


# Reference SQL (DuckDB dialect).
LAND_RAW_SALES_ORDERS_SQL = r"""
SELECT order_number, order_date, ship_date,
  CASE WHEN regexp_full_match(trim(customer_name_index), '-?[0-9]+') THEN TRY_CAST(trim(customer_name_index) AS BIGINT)
       WHEN regexp_full_match(trim(customer_name_index), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(round_even(TRY_CAST(trim(customer_name_index) AS DECIMAL(38,10)), 0) AS BIGINT) END AS customer_name_index,
  channel, currency_code, warehouse_code,
  CASE WHEN regexp_full_match(trim(delivery_region_index), '-?[0-9]+') THEN TRY_CAST(trim(delivery_region_index) AS BIGINT)
       WHEN regexp_full_match(trim(delivery_region_index), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(round_even(TRY_CAST(trim(delivery_region_index) AS DECIMAL(38,10)), 0) AS BIGINT) END AS delivery_region_index,
  CASE WHEN regexp_full_match(trim(product_description_index), '-?[0-9]+') THEN TRY_CAST(trim(product_description_index) AS BIGINT)
       WHEN regexp_full_match(trim(product_description_index), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(round_even(TRY_CAST(trim(product_description_index) AS DECIMAL(38,10)), 0) AS BIGINT) END AS product_description_index,
  CASE WHEN regexp_full_match(trim(order_quantity), '-?[0-9]+') THEN TRY_CAST(trim(order_quantity) AS BIGINT)
       WHEN regexp_full_match(trim(order_quantity), '-?([0-9]+\.[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(round_even(TRY_CAST(trim(order_quantity) AS DECIMAL(38,10)), 0) AS BIGINT) END AS order_quantity,
  unit_price, total_unit_cost, total_revenue
FROM sales_orders
"""

REFRESH_STAR_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'regions', count(*) FROM regions
UNION ALL SELECT 'date', 1978
UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
"""
