"""Order-entry and warehouse queries against reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from kauri.plans import new_orders, order_entry, warehouse
from kauri.sources.lake import layer_path, read_if_present, read_published, source_key
from oracle import assert_same_rows

CASES = [
    (order_entry.check_order_rules, order_entry.CHECK_ORDER_RULES_SQL, None),
    (order_entry.check_customer_columns, order_entry.CHECK_CUSTOMER_COLUMNS_SQL, ["column_name", "rule"]),
    (order_entry.check_unique_keys, order_entry.CHECK_UNIQUE_KEYS_SQL, ["table_name", "key_name", "key_value"]),
    (order_entry.check_foreign_keys, order_entry.CHECK_FOREIGN_KEYS_SQL, None),
    (order_entry.assign_order_ids, order_entry.ASSIGN_ORDER_IDS_SQL, ["order_number"]),
    (order_entry.cascade_delete_orders, order_entry.CASCADE_DELETE_ORDERS_SQL, ["sales_order_detail_id"]),
    (order_entry.duplicate_customer_emails, order_entry.DUPLICATE_CUSTOMER_EMAILS_SQL, ["email_key"]),
    (order_entry.check_repeated_fact_rows, order_entry.CHECK_REPEATED_FACT_ROWS_SQL, None),
    (order_entry.order_status_text, order_entry.ORDER_STATUS_TEXT_SQL, None),
    (order_entry.orders_with_customer_names, order_entry.ORDERS_WITH_CUSTOMER_NAMES_SQL, None),
    (order_entry.order_entry_daily_totals, order_entry.ORDER_ENTRY_DAILY_TOTALS_SQL, ["order_day"]),
    (order_entry.current_order_headers, order_entry.CURRENT_ORDER_HEADERS_SQL, ["sales_order_id"]),
    (new_orders.enter_new_orders, new_orders.ENTER_NEW_ORDERS_SQL, ["request_id"]),
    (warehouse.product_feed_by_language, warehouse.PRODUCT_FEED_BY_LANGUAGE_SQL, ["culture", "product_id"]),
    (warehouse.payment_analysis, warehouse.PAYMENT_ANALYSIS_SQL, ["payment_type"]),
    (warehouse.all_categories, warehouse.ALL_CATEGORIES_SQL, ["product_category_id"]),
    (warehouse.category_paths, warehouse.CATEGORY_PATHS_SQL, ["product_category_id"]),
    (warehouse.category_rollup_sales, warehouse.CATEGORY_ROLLUP_SALES_SQL, ["product_category_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, query, sql, key):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root, key)


def test_validation_counts_match_the_individual_checks(spark, medium_root):
    from pyspark.sql import functions as F

    got = {(r["check"], r["table_name"], r["rule"]): r["violations"]
           for r in order_entry.validate_order_entry(spark, medium_root).collect()}
    want = {}
    for r in order_entry.check_order_rules(spark, medium_root).groupBy("table_name", "rule").count().collect():
        want[("check_order_rules", r["table_name"], r["rule"])] = r["count"]
    for r in order_entry.check_customer_columns(spark, medium_root).collect():
        want[("check_customer_columns", "order_customers", f"{r['rule']}:{r['column_name']}")] = r["violations"]
    for r in order_entry.check_unique_keys(spark, medium_root).groupBy("table_name", "key_name").count().collect():
        want[("check_unique_keys", r["table_name"], r["key_name"])] = r["count"]
    refs = order_entry.check_foreign_keys(spark, medium_root).groupBy("child_table", "fk_column").count()
    for r in refs.collect():
        want[("check_foreign_keys", r["child_table"], r["fk_column"])] = r["count"]
    assert got == want
    clean = order_entry.clean_order_tables(spark, medium_root)
    quarantined = spark.read.parquet(os.path.join(medium_root, "order_headers.parquet")).count() - \
        clean["order_headers"].count()
    bad_headers = order_entry.check_order_rules(spark, medium_root).where(F.col("table_name") == "order_headers")
    assert quarantined >= bad_headers.select("row_id", "rowguid").distinct().count()


def test_error_log_names_every_violation(spark, small_root, tmp_path):
    """One row per broken rule, key or reference; rows equal in all columns are told apart."""
    moment = dt.datetime(2024, 1, 2)
    fixed = {"order_date": moment, "due_date": moment, "modified_date": moment, "sell_start_date": moment, "status": 1,
             "sub_total": Decimal(1), "tax_amt": Decimal(1), "freight": Decimal(1), "order_qty": 1, "unit_price": Decimal(1),
             "unit_price_discount": Decimal(0), "list_price": Decimal(1), "standard_cost": Decimal(1),
             "password_hash": "made up", "password_salt": "made up"}
    rows = {
        "product_categories": [{"product_category_id": 1, "name": "Bikes", "rowguid": "a"},
                               {"product_category_id": 2, "name": "BIKES ", "rowguid": "b", "parent_product_category_id": 9}],
        "catalog_products": [{"product_id": 1, "name": "Tyre", "product_number": "T", "rowguid": "a", "product_category_id": 1}],
        "order_customers": [{"customer_id": 1, "rowguid": "a", "title": "Professor"}],
        "order_headers": [{"sales_order_id": 1, "rowguid": "a", "customer_id": 1},
                          {"sales_order_id": 2, "rowguid": "b", "customer_id": 5, "status": 9}],
        "order_details": [{"sales_order_id": 1, "sales_order_detail_id": 1, "rowguid": "a", "product_id": 1},
                          {"sales_order_id": 1, "sales_order_detail_id": 1, "rowguid": "a", "product_id": 1},
                          {"sales_order_id": 1, "sales_order_detail_id": 2, "rowguid": "c", "product_id": 1}],
    }
    for name, given in rows.items():
        schema = spark.read.parquet(os.path.join(small_root, f"{name}.parquet")).schema
        spark.createDataFrame([tuple({**fixed, **row}.get(c) for c in schema.names) for row in given], schema).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    log = layer_path(spark, "order_entry", "error_log")
    before = read_if_present(spark, log)
    seen = Counter() if before is None else Counter(r["error_message"] for r in before.collect())
    order_entry.validate_order_entry(spark, str(tmp_path))
    added = Counter(r["error_message"] for r in spark.read.parquet(log).collect()) - seen
    assert added == Counter({
        "product_categories: name: row 1 value bikes": 1, "product_categories: name: row 2 value bikes": 1,
        "product_categories: parent_product_category_id: row 2 value 9": 1,
        "order_customers: max_length:title: row 1": 1,
        "order_headers: CK_SalesOrderHeader_Status: row 2": 1, "order_headers: customer_id: row 2 value 5": 1,
        "order_details: sales_order_id+sales_order_detail_id: row 1 value 1|1": 2, "order_details: rowguid: row 1 value a": 2,
    })
    clean = order_entry.clean_order_tables(spark, str(tmp_path))
    assert {name: df.count() for name, df in clean.items()} == {
        "order_headers": 1, "order_details": 1, "order_customers": 0, "catalog_products": 1, "product_categories": 0}


def test_new_orders_are_stored_whole_and_faulty_ones_set_aside(spark, medium_root):
    entered = {r["sales_order_id"]: r for r in new_orders.enter_new_orders(spark, medium_root).collect()}
    out = layer_path(spark, "order_entry/new_orders", source_key(medium_root))
    headers, details, rejected = (read_published(spark, out, t) for t in ("order_headers", "order_details", "rejected_orders"))
    stored = spark.read.parquet(os.path.join(medium_root, "order_headers.parquet"))
    assert headers.columns == stored.columns
    assert {r["sales_order_id"] for r in headers.collect()} == set(entered)
    assert headers.where(" or ".join(f"{c} is null" for c in order_entry.ORDER_HEADER_DEFAULT_COLUMNS)).count() == 0
    assert {r[0]: r[1] for r in details.groupBy("sales_order_id").count().collect()} == {
        i: r["order_lines"] for i, r in entered.items() if r["order_lines"]}
    assert details.select("sales_order_detail_id").distinct().count() == details.count()
    requests = new_orders.order_requests(spark.read.parquet(os.path.join(medium_root, "landed_files.parquet"))).count()
    assert rejected.where("size(faults) > 0").count() == requests - len(entered) > 0


def test_reasons_against_made_up_orders(spark):
    """The orders are made up for the test."""
    lines = '"lines": [{"product_id": 1, "order_qty": 2, "unit_price": 1.5}]'
    head = '"order_date": "2024-01-02T00:00:00", "due_date": "2024-01-03T00:00:00", "ship_method": "AIR"'
    texts = [f'{{"request_id": 1, "customer_id": 1, {head}, {lines}}}', f'{{"request_id": 2, "customer_id": 1, {head}}}', "", "no order",
             f'{{"request_id": 3, "customer_id": 8, {head}, "lines": [{{"product_id": 7, "order_qty": 0, "unit_price": -1}}, null]}}']
    files = spark.createDataFrame([("a.jsonl", "\n".join(texts).encode()), ("b.csv", b"x")], "file_name string, content binary")
    got = new_orders.judged_requests(new_orders.order_requests(files), spark.createDataFrame([(1,)], "customer_id long"),
                                     spark.createDataFrame([(1,)], "product_id long"))
    assert {r["line_number"]: r["faults"] for r in got.collect()} == {
        1: [], 2: [],
        4: [f"{c} is missing" for c in ("request_id", "order_date", "due_date", "customer_id", "ship_method")],
        5: ["the customer does not exist", "a line lacks its product, quantity or price", "a quantity is not above 0",
            "a price is below 0", "a product does not exist"]}
