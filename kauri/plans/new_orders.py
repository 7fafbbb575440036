"""Entering new orders from landed files: checks, numbers, defaults and rejected orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kauri.functions.parsing import trimmed
from kauri.operators.ranking import number_rows
from kauri.plans.order_entry import fill_order_header_defaults
from kauri.session import checkpoint_root
from kauri.sources.lake import layer_path, publish, source_key
from kauri.sources.tables import read_table

LINES_TYPE = "array<struct<product_id:bigint,order_qty:bigint,unit_price:decimal(19,4)>>"
REQUEST_TYPE = ("request_id bigint, order_date timestamp_ntz, due_date timestamp_ntz, customer_id bigint, "
                f"purchase_order_number string, ship_method string, lines {LINES_TYPE}")


def order_requests(files: DataFrame) -> DataFrame:
    """The orders in all ``.jsonl`` files, one a line, with their file, line number and text.

    Text that is no JSON object gives an order without any values.
    """
    lines = (files.where(F.col("file_name").endswith(".jsonl"))
             .select("file_name", F.posexplode(F.split(F.col("content").cast("string"), "\n")).alias("line_number", "text")))
    return (lines.where(trimmed("text") != "")
            .select("file_name", (F.col("line_number") + 1).alias("line_number"), "text", F.from_json("text", REQUEST_TYPE).alias("r"))
            .select("file_name", "line_number", "text", "r.*")
            .withColumn("lines", F.coalesce("lines", F.array().cast(LINES_TYPE))))


def _faults() -> Column:
    """Reasons why an order can't be entered, as a list of texts."""
    reasons = {f"{c} is missing": F.col(c).isNull() for c in ("request_id", "order_date", "due_date", "customer_id", "ship_method")}
    reasons |= {
        "due_date is before order_date": F.col("due_date") < F.col("order_date"),
        "the customer does not exist": F.col("customer_id").isNotNull() & F.col("known_customer").isNull(),
        "a line lacks its product, quantity or price": F.exists(
            "lines", lambda x: x.product_id.isNull() | x.order_qty.isNull() | x.unit_price.isNull()),
        "a quantity is not above 0": F.exists("lines", lambda x: x.order_qty <= 0),
        "a price is below 0": F.exists("lines", lambda x: x.unit_price < 0),
        "a product does not exist": F.col("unknown_product"),
    }
    return F.filter(F.array(*[F.when(broken, F.lit(text)) for text, broken in reasons.items()]), lambda x: x.isNotNull())


def judged_requests(requests: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The orders with ``faults``, the list of reasons against each; it is empty for a good one."""
    place = ["file_name", "line_number"]
    known = customers.select("customer_id", F.lit(True).alias("known_customer")).distinct()
    unknown = (requests.select(*place, F.explode("lines.product_id").alias("product_id")).where("product_id is not null")
               .join(products.select("product_id"), "product_id", "left_anti")
               .select(*place, F.lit(True).alias("unknown_product")).distinct())
    return (requests.join(known, "customer_id", "left").join(unknown, place, "left")
            .select(*requests.columns, _faults().alias("faults")))


def _in_layout(df: DataFrame, layout: StructType) -> DataFrame:
    """The rows in the column order of a table, with null in the columns that they lack."""
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in layout])


def enter_new_orders(spark: SparkSession, root: str) -> DataFrame:
    """Enter the orders of the landed files, and set faulty ones aside with the reasons.

    Good orders are numbered on from the highest stored order, by ascending request,
    and get every default that order headers declare. New headers, their lines and
    the rejected orders are published together. Returns one row per entered order.
    """
    checkpoint_root(spark)
    headers, details = read_table(spark, root, "order_headers"), read_table(spark, root, "order_details")
    judged = judged_requests(order_requests(read_table(spark, root, "landed_files")), read_table(spark, root, "order_customers"),
                             read_table(spark, root, "catalog_products")).checkpoint()
    last_order = headers.agg(F.max("sales_order_id")).first()[0] or 0
    last_line = details.agg(F.max("sales_order_detail_id")).first()[0] or 0
    entered = (number_rows(judged.where(F.size("faults") == 0), ["request_id", "file_name", "line_number"], "sales_order_id")
               .withColumn("sales_order_id", F.col("sales_order_id") + last_order))

    given = ["customer_id", "due_date", "ship_method", "purchase_order_number"]
    new_headers = fill_order_header_defaults(entered.select("sales_order_id", "order_date", *given), given)
    lines = number_rows(entered.select("sales_order_id", F.posexplode("lines").alias("place", "line")),
                        ["sales_order_id", "place"], "sales_order_detail_id")
    new_details = lines.select(
        "sales_order_id", (F.col("sales_order_detail_id") + last_line).alias("sales_order_detail_id"), "line.*",
        F.lit(0).cast("decimal(19,4)").alias("unit_price_discount"), F.expr("uuid()").alias("rowguid"),
        F.localtimestamp().alias("modified_date"))
    publish(spark, layer_path(spark, "order_entry/new_orders", source_key(root)), {
        "order_headers": _in_layout(new_headers, headers.schema),
        "order_details": _in_layout(new_details, details.schema),
        "rejected_orders": judged.where(F.size("faults") > 0).select("file_name", "line_number", "request_id", "text", "faults"),
    })
    value = F.aggregate("lines", F.lit(0).cast("decimal(38,4)"),
                        lambda total, x: (total + x.order_qty * x.unit_price).cast("decimal(38,4)"))
    return entered.select(
        "request_id", "sales_order_id", "customer_id", F.lit(0).cast("smallint").alias("revision_number"),
        F.lit(1).cast("smallint").alias("status"), F.lit(True).alias("online_order_flag"),
        F.size("lines").cast("bigint").alias("order_lines"), value.alias("order_value"))


# Reference SQL (DuckDB dialect).
ENTER_NEW_ORDERS_SQL = """
WITH texts AS (SELECT unnest(string_split(decode(content), chr(10))) AS t FROM landed_files WHERE suffix(file_name, '.jsonl')),
orders AS (
  SELECT CAST(t->>'request_id' AS BIGINT) AS request_id, CAST(t->>'order_date' AS TIMESTAMP) AS order_date,
         CAST(t->>'due_date' AS TIMESTAMP) AS due_date, CAST(t->>'customer_id' AS BIGINT) AS customer_id, t->>'ship_method' AS ship_method,
         from_json(t->'lines', '[{"product_id": "BIGINT", "order_qty": "BIGINT", "unit_price": "DECIMAL(19,4)"}]') AS lines
  FROM texts WHERE trim(t) <> ''),
lines AS (SELECT request_id, unnest(lines) AS l FROM orders),
faulty AS (
  SELECT request_id FROM lines
  WHERE l.product_id IS NULL OR l.order_qty IS NULL OR l.unit_price IS NULL OR l.order_qty <= 0 OR l.unit_price < 0
     OR l.product_id NOT IN (SELECT product_id FROM catalog_products)),
totals AS (SELECT request_id, count(*) AS n, sum(CAST(l.order_qty AS DECIMAL(18,0)) * l.unit_price) AS v FROM lines GROUP BY 1)
SELECT o.request_id, (SELECT coalesce(max(sales_order_id), 0) FROM order_headers) + row_number() OVER (ORDER BY o.request_id) AS sales_order_id,
       o.customer_id, CAST(0 AS SMALLINT) AS revision_number, CAST(1 AS SMALLINT) AS status, true AS online_order_flag,
       coalesce(n, 0) AS order_lines, CAST(coalesce(v, 0) AS DECIMAL(38,4)) AS order_value
FROM orders o LEFT JOIN totals USING (request_id)
WHERE due_date >= order_date AND ship_method IS NOT NULL AND customer_id IN (SELECT customer_id FROM order_customers)
  AND o.request_id NOT IN (SELECT request_id FROM faulty)
"""
