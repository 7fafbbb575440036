"""The order-entry extract: declared rules, keys, defaults, ids and lookups.

Constraint names, status labels and default values are those the order
database declares; the jobs below enforce them after the fact over Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from kauri.operators.quality import (CheckRule, apply_defaults, check_columns, check_rules, duplicate_keys,
                                     fails, key_text, missing_references)
from kauri.operators.ranking import number_rows
from kauri.session import checkpoint_root, new_run_id
from kauri.sources.lake import latest_version, layer_path, publish, read_published, replace_table, source_key
from kauri.sources.tables import read_table

ORDER_TABLES = ["order_headers", "order_details", "order_customers", "catalog_products", "product_categories"]

# First column of each table: the id reported for a violating row.
ROW_ID = {
    "order_headers": "sales_order_id",
    "order_details": "sales_order_detail_id",
    "order_customers": "customer_id",
    "catalog_products": "product_id",
    "product_categories": "product_category_id",
}


# The thirteen declared check constraints, by table, as SQL predicates.
CHECK_RULES = {
    "order_headers": [
        CheckRule("CK_SalesOrderHeader_DueDate", "due_date >= order_date"),
        CheckRule("CK_SalesOrderHeader_Freight", "freight >= 0"),
        CheckRule("CK_SalesOrderHeader_ShipDate", "ship_date >= order_date OR ship_date IS NULL"),
        CheckRule("CK_SalesOrderHeader_Status", "status >= 0 AND status <= 8"),
        CheckRule("CK_SalesOrderHeader_SubTotal", "sub_total >= 0"),
        CheckRule("CK_SalesOrderHeader_TaxAmt", "tax_amt >= 0"),
    ],
    "order_details": [
        CheckRule("CK_SalesOrderDetail_OrderQty", "order_qty > 0"),
        CheckRule("CK_SalesOrderDetail_UnitPrice", "unit_price >= 0"),
        CheckRule("CK_SalesOrderDetail_UnitPriceDiscount", "unit_price_discount >= 0"),
    ],
    "catalog_products": [
        CheckRule("CK_Product_ListPrice", "list_price >= 0"),
        CheckRule("CK_Product_SellEndDate", "sell_end_date >= sell_start_date OR sell_end_date IS NULL"),
        CheckRule("CK_Product_StandardCost", "standard_cost >= 0"),
        CheckRule("CK_Product_Weight", "weight > 0"),
    ],
}

# Customer columns: declared NOT NULL columns and maximum text lengths.
CUSTOMER_NOT_NULL = ["customer_id", "password_hash", "password_salt", "rowguid", "modified_date"]
CUSTOMER_MAX_LENGTH = {
    "title": 8, "first_name": 50, "middle_name": 50, "last_name": 50, "suffix": 10,
    "company_name": 128, "sales_person": 256, "email_address": 50, "phone": 25,
    "password_hash": 128, "password_salt": 10,
}

# Declared primary and alternate keys, by table.
UNIQUE_KEYS = {
    "order_headers": [["sales_order_id"], ["rowguid"]],
    "order_details": [["sales_order_id", "sales_order_detail_id"], ["rowguid"]],
    "order_customers": [["customer_id"], ["rowguid"]],
    "catalog_products": [["product_id"], ["name"], ["product_number"], ["rowguid"]],
    "product_categories": [["product_category_id"], ["name"], ["rowguid"]],
}

# Declared foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "order_customers", "customer_id"),
    ("order_details", "sales_order_id", "order_headers", "sales_order_id"),
    ("order_details", "product_id", "catalog_products", "product_id"),
    ("catalog_products", "product_category_id", "product_categories", "product_category_id"),
    ("product_categories", "parent_product_category_id", "product_categories", "product_category_id"),
]

# Status codes of an order and their labels; any other value is invalid.
STATUS_TEXT = {1: "In process", 2: "Approved", 3: "Backordered", 4: "Rejected", 5: "Shipped", 6: "Cancelled"}
INVALID_STATUS_TEXT = "** Invalid **"

# Order header columns with declared defaults, in table order.
ORDER_HEADER_DEFAULT_COLUMNS = ["revision_number", "order_date", "status", "online_order_flag", "sub_total",
                                "tax_amt", "freight", "rowguid", "modified_date"]

# Public SQL Server error numbers for the kinds of violation logged.
ERROR_NUMBERS = {"check_order_rules": 547, "check_foreign_keys": 547, "check_unique_keys": 2627,
                 "check_customer_columns": 515}


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in ORDER_TABLES}


def check_order_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break the declared check constraints, one row per broken rule."""
    tables = _tables(spark, root)
    parts = [check_rules(tables[t], t, ROW_ID[t], rules) for t, rules in CHECK_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_customer_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customer columns that break their not-null or maximum-length rule, with counts."""
    return check_columns(read_table(spark, root, "order_customers"), CUSTOMER_NOT_NULL, CUSTOMER_MAX_LENGTH)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, for every declared key."""
    tables = _tables(spark, root)
    parts = [duplicate_keys(tables[t], t, cols) for t, keys in UNIQUE_KEYS.items() for cols in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference points to no existing parent row."""
    tables = _tables(spark, root)
    parts = [missing_references(tables[c], c, ROW_ID[c], fk, tables[p], pk) for c, fk, p, pk in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violation(check: str, rule, detail=None) -> "F.Column":
    """One broken rule: the check, the rule or key name, and the offending value if any."""
    return F.struct(F.lit(check).alias("check"), (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
                    (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))


def _with_position(df: DataFrame) -> DataFrame:
    """The table with ``_at``, each row's file and place in it, which tells repeated rows apart."""
    return df.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias("_at"))


def _broken_keys(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """(table_name, _at, v): each key and reference that a row of the table breaks.

    Only row positions and key values are shuffled, never whole rows.
    """
    df = tables[name]
    keys = df.select("_at", F.explode(F.array(*[
        F.struct(F.lit("+".join(cols)).alias("rule"), key_text(df, cols).alias("detail"))
        for cols in UNIQUE_KEYS[name]])).alias("k")).select("_at", "k.rule", "k.detail")
    repeated = keys.groupBy("rule", "detail").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    broken = keys.join(repeated, ["rule", "detail"], "left_semi").select(
        "_at", _violation("check_unique_keys", F.col("rule"), F.col("detail")).alias("v"))
    for child, fk, parent, pk in FOREIGN_KEYS:
        if child == name:
            known = tables[parent].select(F.col(pk).alias("_known")).distinct()
            orphans = (df.where(F.col(fk).isNotNull()).select("_at", F.col(fk).alias("_fk"))
                       .join(known, F.col("_fk") == F.col("_known"), "left_anti"))
            broken = broken.unionByName(orphans.select(
                "_at", _violation("check_foreign_keys", fk, F.col("_fk")).alias("v")))
    return broken.select(F.lit(name).alias("table_name"), "_at", "v")


def _row_violations(df: DataFrame, name: str, broken_keys: DataFrame) -> DataFrame:
    """The table with ``_violations``: every rule, key and reference a row breaks.

    Each entry holds the check, the rule and, for keys and references, the
    offending value, so that counts per duplicated key value come from the
    flagged rows themselves.
    """
    found = [F.when(fails(F.expr(r.predicate)), _violation("check_order_rules", r.name))
             for r in CHECK_RULES.get(name, [])]
    if name == "order_customers":
        found += [F.when(F.col(c).isNull(), _violation("check_customer_columns", f"not_null:{c}"))
                  for c in CUSTOMER_NOT_NULL]
        found += [F.when(F.char_length(F.col(c)) > n, _violation("check_customer_columns", f"max_length:{c}"))
                  for c, n in CUSTOMER_MAX_LENGTH.items()]
    none = F.array().cast("array<struct<check:string,rule:string,detail:string>>")
    own = F.filter(F.array(*found), lambda x: x.isNotNull()) if found else none
    keys = broken_keys.where(F.col("table_name") == name).select("_at", "_broken")
    return (df.join(keys, "_at", "left")
            .select(*[c for c in df.columns if c != "_at"],
                    F.concat(own, F.coalesce("_broken", none)).alias("_violations")))


def validate_order_entry(spark: SparkSession, root: str) -> DataFrame:
    """Run every order-entry check, log each violation, and publish clean tables.

    Broken keys and references are found first, on row positions and key
    values alone, and written to a table of their own. Joined to it once, every
    row gets the list of all it breaks and goes either to the quarantine or to
    the clean part of a new validated version, committed for all five tables
    together. Since the size of the written table is known, whole rows are not
    shuffled unless very many are faulty. The error log (one row per violation)
    and the returned counts per (check, table, rule) are read back from the
    written rows; a duplicated key counts once per distinct key value, every
    other rule once per row.
    """
    tables = {name: _with_position(df) for name, df in _tables(spark, root).items()}
    broken_keys = reduce(DataFrame.unionByName, [_broken_keys(tables, name) for name in ORDER_TABLES])
    keys_path = layer_path(spark, "order_entry/broken_keys", new_run_id())
    replace_table(broken_keys.groupBy("table_name", "_at").agg(F.collect_list("v").alias("_broken")), keys_path)
    broken_keys = spark.read.parquet(keys_path)
    flagged = {name: _row_violations(tables[name], name, broken_keys).withColumn(
        "state", F.when(F.size("_violations") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))
        for name in ORDER_TABLES}
    out_root = layer_path(spark, "order_entry/validated", source_key(root))
    version = publish(spark, out_root, flagged, partition_by=["state"])
    written = {name: read_published(spark, out_root, name, version) for name in ORDER_TABLES}

    broken = None
    for name, df in written.items():
        part = (df.where(F.col("state") == "quarantine")
                .select(F.lit(name).alias("table_name"), F.col(ROW_ID[name]).cast("bigint").alias("row_id"),
                        F.explode("_violations").alias("v"))
                .select("table_name", "row_id", "v.check", "v.rule", "v.detail"))
        broken = part if broken is None else broken.unionByName(part)

    error_number = F.lit(None).cast("int")
    for check, number in ERROR_NUMBERS.items():
        error_number = F.when(F.col("check") == check, F.lit(number)).otherwise(error_number)
    detail = F.when(F.col("detail").isNotNull(), F.concat(F.lit(" value "), F.col("detail"))).otherwise(F.lit(""))
    log = broken.select(
        F.localtimestamp().alias("error_time"), F.current_user().alias("user_name"),
        error_number.alias("error_number"), F.lit(16).alias("error_severity"), F.lit(1).alias("error_state"),
        F.col("check").alias("error_procedure"), F.lit(None).cast("int").alias("error_line"),
        F.concat_ws(": ", "table_name", "rule", F.concat(F.lit("row "), F.col("row_id").cast("string"), detail))
        .alias("error_message"))
    log.write.mode("append").parquet(layer_path(spark, "order_entry", "error_log"))

    unique = F.col("check") == "check_unique_keys"
    per_row = broken.where(~unique).groupBy("check", "table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"))
    per_value = broken.where(unique).groupBy("check", "table_name", "rule").agg(
        F.count_distinct(F.struct("detail")).alias("violations"))
    return per_row.unionByName(per_value)


def clean_order_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The clean rows of the latest validated version of each order-entry table."""
    out_root = layer_path(spark, "order_entry/validated", source_key(root))
    return {name: read_published(spark, out_root, name).where(F.col("state") == "clean")
            .drop("state", "_violations") for name in ORDER_TABLES}


def fill_order_header_defaults(headers: DataFrame, others: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Load order headers, filling each omitted defaulted column with its declared default.

    ``others`` are the columns without a default that are loaded too.

    Load time is one value for the whole load; each row gets a new random
    identifier. Columns present in the input keep their values, nulls included.
    """
    defaults = {
        "revision_number": F.lit(0).cast("smallint"),
        "order_date": F.localtimestamp(),
        "status": F.lit(1).cast("smallint"),
        "online_order_flag": F.lit(True),
        "sub_total": F.lit(0).cast("decimal(19,4)"),
        "tax_amt": F.lit(0).cast("decimal(19,4)"),
        "freight": F.lit(0).cast("decimal(19,4)"),
        "rowguid": F.expr("uuid()"),
        "modified_date": F.localtimestamp(),
    }
    order = ["sales_order_id"] + ORDER_HEADER_DEFAULT_COLUMNS + list(others)
    return apply_defaults(headers, defaults, order)


def assign_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids 1, 2, 3, ... for distinct order numbers in code-point order."""
    numbers = (read_table(spark, root, "sales_orders").select("order_number")
               .where(F.col("order_number").isNotNull()).distinct())
    return number_rows(numbers, ["order_number"], "sales_order_id")


def cascade_delete_orders(spark: SparkSession, root: str, status: int = 6) -> DataFrame:
    """Delete orders with the given status and, by the cascading reference, their lines.

    Remaining headers and details are written to a new location; the
    remaining detail rows, orphans included, are returned.
    """
    headers = read_table(spark, root, "order_headers")
    details = read_table(spark, root, "order_details")
    deleted = headers.where(F.col("status") == status).select("sales_order_id").distinct()
    kept_headers = headers.join(deleted, "sales_order_id", "left_anti")
    kept_details = details.join(deleted, "sales_order_id", "left_anti")
    out = layer_path(spark, "order_entry/cascade", new_run_id())
    replace_table(kept_headers, f"{out}/order_headers")
    replace_table(kept_details, f"{out}/order_details")
    return spark.read.parquet(f"{out}/order_details").select(*details.columns)


def duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses shared by several customers, ignoring case and trailing spaces."""
    customers = read_table(spark, root, "order_customers").where(F.col("email_address").isNotNull())
    return (customers.groupBy(F.rtrim(F.lower("email_address")).alias("email_key"))
            .agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customers") > 1))


def check_repeated_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales order lines that landed more than once with identical text in all columns."""
    lines = read_table(spark, root, "sales_orders")
    cols = lines.columns
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def status_text(status) -> "F.Column":
    """Label of an order status code; anything else, null included, is invalid."""
    expr = None
    for code, label in STATUS_TEXT.items():
        expr = (F.when(status == code, F.lit(label)) if expr is None
                else expr.when(status == code, F.lit(label)))
    return expr.otherwise(F.lit(INVALID_STATUS_TEXT))


def order_status_text(spark: SparkSession, root: str) -> DataFrame:
    """Every order header with the text of its status code."""
    headers = read_table(spark, root, "order_headers")
    return headers.select("sales_order_id", "revision_number", "status",
                          status_text(F.col("status")).alias("status_text"))


def register_customer_lookup(spark: SparkSession, customers: DataFrame, name: str) -> str:
    """Register the customer lookup table function over ``customers``; returns its name.

    ``<name>(id)`` returns the id, first and last name of the customers with
    that id, like the order database's inline table function.
    """
    view = f"{name}_source"
    customers.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT)
        RETURNS TABLE (customer_id BIGINT, first_name STRING, last_name STRING)
        RETURN SELECT customer_id, first_name, last_name FROM {view} WHERE customer_id = id""")
    return name


def orders_with_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its customer's first and last name, through the lookup table function.

    The function is applied laterally per header; Catalyst inlines and
    decorrelates it into an equi-join, so it scales like any join.
    """
    headers = read_table(spark, root, "order_headers")
    lookup = register_customer_lookup(spark, read_table(spark, root, "order_customers"),
                                      f"customer_information_{source_key(root)}")
    return spark.sql(
        f"""
        SELECT h.sales_order_id, h.revision_number, c.customer_id, c.first_name, c.last_name
        FROM {{headers}} h, LATERAL {lookup}(h.customer_id) c
        """, headers=headers)


def order_entry_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order headers totalled per calendar day of the order timestamp."""
    headers = read_table(spark, root, "order_headers")
    return headers.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.count_distinct("sales_order_id").alias("orders"),
        F.sum("sub_total").cast("decimal(38,4)").alias("sub_total"),
        F.sum("tax_amt").cast("decimal(38,4)").alias("tax_amt"),
        F.sum("freight").cast("decimal(38,4)").alias("freight"),
    )


def latest_revisions(headers: DataFrame) -> DataFrame:
    """One row per order: the highest revision, then the latest modification, wins.

    ``max_by`` over a struct aggregates partially before the shuffle, so a
    hot order id never gathers all its revisions in one place.
    """
    cols = headers.columns
    win = F.max_by(F.struct(*cols), F.struct("revision_number", "modified_date"))
    return headers.groupBy("sales_order_id").agg(win.alias("w")).select("w.*").select(*cols)


def current_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Upsert header revisions into the current-state table and return it.

    The merge takes the winning revision over the current table and the new
    rows together and commits the result as a new version, so a rerun with
    the same input leaves the table's content unchanged.
    """
    headers = read_table(spark, root, "order_headers")
    table_root = layer_path(spark, "order_entry/current_order_headers", source_key(root))
    version = latest_version(spark, table_root)
    merged = headers if version is None else \
        read_published(spark, table_root, "order_headers", version).select(*headers.columns).unionByName(headers)
    new_version = publish(spark, table_root, {"order_headers": latest_revisions(merged)})
    return read_published(spark, table_root, "order_headers", new_version)


# Reference SQL (DuckDB dialect).
CHECK_ORDER_RULES_SQL = """
SELECT 'order_headers' AS table_name, sales_order_id AS row_id, rowguid, r.rule
FROM order_headers, (VALUES
  ('CK_SalesOrderHeader_DueDate'), ('CK_SalesOrderHeader_Freight'), ('CK_SalesOrderHeader_ShipDate'),
  ('CK_SalesOrderHeader_Status'), ('CK_SalesOrderHeader_SubTotal'), ('CK_SalesOrderHeader_TaxAmt')) r(rule)
WHERE (r.rule = 'CK_SalesOrderHeader_DueDate' AND due_date < order_date)
   OR (r.rule = 'CK_SalesOrderHeader_Freight' AND freight < 0)
   OR (r.rule = 'CK_SalesOrderHeader_ShipDate' AND ship_date < order_date)
   OR (r.rule = 'CK_SalesOrderHeader_Status' AND (status < 0 OR status > 8))
   OR (r.rule = 'CK_SalesOrderHeader_SubTotal' AND sub_total < 0)
   OR (r.rule = 'CK_SalesOrderHeader_TaxAmt' AND tax_amt < 0)
UNION ALL
SELECT 'order_details', sales_order_detail_id, rowguid, r.rule
FROM order_details, (VALUES ('CK_SalesOrderDetail_OrderQty'), ('CK_SalesOrderDetail_UnitPrice'),
  ('CK_SalesOrderDetail_UnitPriceDiscount')) r(rule)
WHERE (r.rule = 'CK_SalesOrderDetail_OrderQty' AND order_qty <= 0)
   OR (r.rule = 'CK_SalesOrderDetail_UnitPrice' AND unit_price < 0)
   OR (r.rule = 'CK_SalesOrderDetail_UnitPriceDiscount' AND unit_price_discount < 0)
UNION ALL
SELECT 'catalog_products', product_id, rowguid, r.rule
FROM catalog_products, (VALUES ('CK_Product_ListPrice'), ('CK_Product_SellEndDate'), ('CK_Product_StandardCost'),
  ('CK_Product_Weight')) r(rule)
WHERE (r.rule = 'CK_Product_ListPrice' AND list_price < 0)
   OR (r.rule = 'CK_Product_SellEndDate' AND sell_end_date < sell_start_date)
   OR (r.rule = 'CK_Product_StandardCost' AND standard_cost < 0)
   OR (r.rule = 'CK_Product_Weight' AND weight <= 0)
"""

CHECK_CUSTOMER_COLUMNS_SQL = """
WITH v AS (
  SELECT 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM order_customers
  UNION ALL SELECT 'password_hash', 'not_null', count(*) FILTER (WHERE password_hash IS NULL) FROM order_customers
  UNION ALL SELECT 'password_salt', 'not_null', count(*) FILTER (WHERE password_salt IS NULL) FROM order_customers
  UNION ALL SELECT 'rowguid', 'not_null', count(*) FILTER (WHERE rowguid IS NULL) FROM order_customers
  UNION ALL SELECT 'modified_date', 'not_null', count(*) FILTER (WHERE modified_date IS NULL) FROM order_customers
  UNION ALL SELECT 'title', 'max_length', count(*) FILTER (WHERE length(title) > 8) FROM order_customers
  UNION ALL SELECT 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 50) FROM order_customers
  UNION ALL SELECT 'middle_name', 'max_length', count(*) FILTER (WHERE length(middle_name) > 50) FROM order_customers
  UNION ALL SELECT 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 50) FROM order_customers
  UNION ALL SELECT 'suffix', 'max_length', count(*) FILTER (WHERE length(suffix) > 10) FROM order_customers
  UNION ALL SELECT 'company_name', 'max_length', count(*) FILTER (WHERE length(company_name) > 128) FROM order_customers
  UNION ALL SELECT 'sales_person', 'max_length', count(*) FILTER (WHERE length(sales_person) > 256) FROM order_customers
  UNION ALL SELECT 'email_address', 'max_length', count(*) FILTER (WHERE length(email_address) > 50) FROM order_customers
  UNION ALL SELECT 'phone', 'max_length', count(*) FILTER (WHERE length(phone) > 25) FROM order_customers
  UNION ALL SELECT 'password_hash', 'max_length', count(*) FILTER (WHERE length(password_hash) > 128) FROM order_customers
  UNION ALL SELECT 'password_salt', 'max_length', count(*) FILTER (WHERE length(password_salt) > 10) FROM order_customers)
SELECT * FROM v WHERE violations > 0
"""

CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'order_headers' AS table_name, 'sales_order_id' AS key_name, coalesce(CAST(sales_order_id AS VARCHAR), '') AS key_value FROM order_headers
  UNION ALL SELECT 'order_headers', 'rowguid', coalesce(rtrim(lower(rowguid)), '') FROM order_headers
  UNION ALL SELECT 'order_details', 'sales_order_id+sales_order_detail_id',
    coalesce(CAST(sales_order_id AS VARCHAR), '') || '|' || coalesce(CAST(sales_order_detail_id AS VARCHAR), '') FROM order_details
  UNION ALL SELECT 'order_details', 'rowguid', coalesce(rtrim(lower(rowguid)), '') FROM order_details
  UNION ALL SELECT 'order_customers', 'customer_id', coalesce(CAST(customer_id AS VARCHAR), '') FROM order_customers
  UNION ALL SELECT 'order_customers', 'rowguid', coalesce(rtrim(lower(rowguid)), '') FROM order_customers
  UNION ALL SELECT 'catalog_products', 'product_id', coalesce(CAST(product_id AS VARCHAR), '') FROM catalog_products
  UNION ALL SELECT 'catalog_products', 'name', coalesce(rtrim(lower(name)), '') FROM catalog_products
  UNION ALL SELECT 'catalog_products', 'product_number', coalesce(rtrim(lower(product_number)), '') FROM catalog_products
  UNION ALL SELECT 'catalog_products', 'rowguid', coalesce(rtrim(lower(rowguid)), '') FROM catalog_products
  UNION ALL SELECT 'product_categories', 'product_category_id', coalesce(CAST(product_category_id AS VARCHAR), '') FROM product_categories
  UNION ALL SELECT 'product_categories', 'name', coalesce(rtrim(lower(name)), '') FROM product_categories
  UNION ALL SELECT 'product_categories', 'rowguid', coalesce(rtrim(lower(rowguid)), '') FROM product_categories)
SELECT table_name, key_name, key_value, count(*) AS occurrences FROM k GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'order_headers' AS child_table, 'customer_id' AS fk_column, h.sales_order_id AS child_id, h.customer_id AS missing_value
FROM order_headers h WHERE h.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_customers c WHERE c.customer_id = h.customer_id)
UNION ALL
SELECT 'order_details', 'sales_order_id', d.sales_order_detail_id, d.sales_order_id
FROM order_details d WHERE d.sales_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.sales_order_id = d.sales_order_id)
UNION ALL
SELECT 'order_details', 'product_id', d.sales_order_detail_id, d.product_id
FROM order_details d WHERE d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = d.product_id)
UNION ALL
SELECT 'catalog_products', 'product_category_id', p.product_id, p.product_category_id
FROM catalog_products p WHERE p.product_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.product_category_id = p.product_category_id)
UNION ALL
SELECT 'product_categories', 'parent_product_category_id', c.product_category_id, c.parent_product_category_id
FROM product_categories c WHERE c.parent_product_category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_categories p WHERE p.product_category_id = c.parent_product_category_id)
"""

ASSIGN_ORDER_IDS_SQL = """
SELECT order_number, row_number() OVER (ORDER BY order_number COLLATE "C") AS sales_order_id
FROM (SELECT DISTINCT order_number FROM sales_orders WHERE order_number IS NOT NULL)
"""

CASCADE_DELETE_ORDERS_SQL = """
SELECT * FROM order_details d
WHERE d.sales_order_id IS NULL
   OR d.sales_order_id NOT IN (SELECT sales_order_id FROM order_headers WHERE status = 6)
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT rtrim(lower(email_address)) AS email_key, count(*) AS customers, min(customer_id) AS first_customer_id
FROM order_customers WHERE email_address IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_REPEATED_FACT_ROWS_SQL = """
SELECT *, count(*) AS occurrences FROM sales_orders GROUP BY ALL HAVING count(*) > 1
"""

ORDER_STATUS_TEXT_SQL = """
SELECT sales_order_id, revision_number, status,
  CASE status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
    WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled' ELSE '** Invalid **' END AS status_text
FROM order_headers
"""

ORDERS_WITH_CUSTOMER_NAMES_SQL = """
SELECT h.sales_order_id, h.revision_number, h.customer_id, c.first_name, c.last_name
FROM order_headers h JOIN order_customers c ON c.customer_id = h.customer_id
"""

ORDER_ENTRY_DAILY_TOTALS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS header_rows, count(DISTINCT sales_order_id) AS orders,
  CAST(sum(sub_total) AS DECIMAL(38,4)) AS sub_total, CAST(sum(tax_amt) AS DECIMAL(38,4)) AS tax_amt,
  CAST(sum(freight) AS DECIMAL(38,4)) AS freight
FROM order_headers GROUP BY 1
"""

CURRENT_ORDER_HEADERS_SQL = """
SELECT DISTINCT ON (sales_order_id) *
FROM order_headers ORDER BY sales_order_id, revision_number DESC, modified_date DESC
"""
