"""Business reports and data repair against reference SQL over the medium and odd table sets."""

from __future__ import annotations

import pytest

from kauri.plans import insights, repair, warehouse
from kauri.sources.lake import layer_path, source_key
from kauri.streaming import events
from oracle import assert_same_rows

CASES = [
    (insights.sales_seasonality, insights.SALES_SEASONALITY_SQL, ["position"]),
    (insights.customer_retention_cohorts, insights.CUSTOMER_RETENTION_COHORTS_SQL, ["cohort_month", "months_since_first"]),
    (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL, ["product_a", "product_b"]),
    (insights.weekly_fulfilment_report, insights.WEEKLY_FULFILMENT_REPORT_SQL, ["warehouse_code", "week_ending"]),
    (insights.city_period_comparison, insights.CITY_PERIOD_COMPARISON_SQL, ["city"]),
    (repair.audit_sales_load, repair.AUDIT_SALES_LOAD_SQL, ["column_name", "raw_value"]),
    (repair.merge_duplicate_customers, repair.MERGE_DUPLICATE_CUSTOMERS_SQL, ["master_index"]),
    (warehouse.taxi_demand_by_area_hour, warehouse.TAXI_DEMAND_BY_AREA_HOUR_SQL, ["pickup_geography_id", "pickup_hour"]),
    (warehouse.missing_translations, warehouse.MISSING_TRANSLATIONS_SQL, ["culture", "product_id"]),
    (warehouse.product_descriptions, warehouse.PRODUCT_DESCRIPTIONS_SQL, ["product_id", "culture", "description"]),
    (events.latest_machine_readings_stream, events.LATEST_MACHINE_READINGS_STREAM_SQL, ["machine_id", "reading_name"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, query, sql, key):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root, key) > 0


def test_quarantine_and_mapping_tables_cover_what_the_reports_say(spark, small_root):
    report = repair.audit_sales_load(spark, small_root).groupBy("column_name").sum("lines").collect()
    held = spark.read.parquet(layer_path(spark, "quarantine", f"sales_orders_{source_key(small_root)}"))
    assert max(r["sum(lines)"] for r in report) <= held.count() <= sum(r["sum(lines)"] for r in report)
    masters = repair.merge_duplicate_customers(spark, small_root)
    mapping = spark.read.parquet(layer_path(spark, "mappings", f"customers_{source_key(small_root)}"))
    assert mapping.count() == masters.groupBy().sum("merged_rows").first()[0]
