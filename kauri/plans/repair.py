"""Finding and mending what is wrong in the landed sales data: lost cells and customers entered twice."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kauri.functions.parsing import parse_german_date, parse_german_number, parse_integer, trimmed
from kauri.plans.star import DATE_COLUMNS, INTEGER_COLUMNS, MONEY_COLUMNS, TYPED_LINES_SQL, money_query, money_sum, typed_lines
from kauri.sources.lake import layer_path, replace_table, source_key
from kauri.sources.tables import read_table

RETYPED = {**dict.fromkeys(DATE_COLUMNS, parse_german_date), **dict.fromkeys(INTEGER_COLUMNS, parse_integer),
           **dict.fromkeys(MONEY_COLUMNS, parse_german_number)}


def _lost_cells() -> Column:
    """The cells of a row whose text the load can't type, as an array of column name and text."""
    cells = [F.when(F.col(c).isNotNull() & parse(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
             for c, parse in RETYPED.items()]
    return F.array_compact(F.array(*cells))


def audit_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Texts of the sales order file that become null when they are typed, with the number of lines that hold them.

    The lines with such a text are written unchanged to a quarantine table in
    the lake; the report is made from that table.
    """
    path = layer_path(spark, "quarantine", f"sales_orders_{source_key(root)}")
    replace_table(read_table(spark, root, "sales_orders").where(F.size(_lost_cells()) > 0), path)
    return (spark.read.parquet(path).select(F.inline(_lost_cells()))
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines")))


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text with accented letters stored as one character each, which Spark has no function for."""
    return texts.str.normalize("NFC")


@money_query
def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per real customer, with the sales of all its customer rows.

    Names are one customer if they differ only in case, surrounding white space
    or in how accents are stored; a row without a name stays on its own. Which
    master row each customer row belongs to is written to a table in the lake.
    """
    name = trimmed(F.lower(composed("customer_names")))
    customers = (read_table(spark, root, "customers").select("customer_index", "customer_names", name.alias("name"))
                 .withColumn("key", F.when(F.col("name") != "", F.concat(F.lit("name "), "name"))
                             .otherwise(F.concat(F.lit("row "), "customer_index"))))
    masters = customers.groupBy("key").agg(F.min("customer_index").alias("master_index"), F.count(F.lit(1)).alias("merged_rows"),
                                           F.min_by("customer_names", "customer_index").alias("customer_name"))
    path = layer_path(spark, "mappings", f"customers_{source_key(root)}")
    replace_table(customers.join(masters, "key").select("customer_index", "master_index"), path)
    per_index = (typed_lines(spark, root).groupBy(F.col("customer_name_index").alias("customer_index"))
                 .agg(money_sum("total_revenue").alias("s"), F.count(F.lit(1)).alias("n")))
    sales = (spark.read.parquet(path).join(per_index, "customer_index").groupBy("master_index")
             .agg(F.sum("s").alias("total_sales"), F.sum("n").alias("n")))
    return masters.join(sales, "master_index", "left").select(
        "master_index", "customer_name", "merged_rows", "total_sales", F.coalesce("n", F.lit(0)).cast("long").alias("total_transactions"))


# Reference SQL (DuckDB dialect).
_T = "WITH " + TYPED_LINES_SQL

AUDIT_SALES_LOAD_SQL = _T + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, s.{c} AS raw_value, count(*) AS lines FROM sales_orders s POSITIONAL JOIN typed t "
    f"WHERE s.{c} IS NOT NULL AND t.{c} IS NULL GROUP BY s.{c}" for c in RETYPED)

MERGE_DUPLICATE_CUSTOMERS_SQL = _T + """
, c AS (SELECT *, coalesce(nullif(lower(trim(nfc_normalize(customer_names))), ''), 'row ' || customer_index) AS key FROM customers),
m AS (SELECT *, min(customer_index) OVER (PARTITION BY key) AS master_index FROM c)
SELECT master_index, (SELECT customer_names FROM customers x WHERE x.customer_index = master_index) AS customer_name,
       count(DISTINCT customer_index) AS merged_rows, sum(total_revenue) AS total_sales, count(order_number) AS total_transactions
FROM m LEFT JOIN typed ON customer_name_index = customer_index GROUP BY 1
"""
