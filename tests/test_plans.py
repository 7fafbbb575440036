"""Plan checks: the queries stay inside the JVM, and scans read only the columns they use."""

from __future__ import annotations

import pytest

from kauri.plans import order_entry, ranking, sales, time_intel, warehouse

QUERIES = [sales.sales_kpis_by_year_city, sales.member_counts_by_year, sales.customer_lifetime_by_year,
           sales.date_rollup_sales, ranking.product_sales_rank, ranking.regional_sales_rank,
           time_intel.cumulative_sales_daily, time_intel.moving_averages_daily, order_entry.check_unique_keys,
           order_entry.current_order_headers, warehouse.category_rollup_sales]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_the_plan(spark, small_root, query):
    plan = physical_plan(query(spark, small_root))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_scans_are_pruned_and_filters_pushed(spark, small_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(sales.sales_kpis_by_year_city(spark, small_root))
    scan = [line for line in plan.splitlines() if "sales_orders.parquet" in line][0]
    assert "ReadSchema: struct<order_date:string,delivery_region_index:string,order_quantity:string," \
           "total_unit_cost:string,total_revenue:string>" in scan
    plan = physical_plan(warehouse.payment_analysis(spark, small_root))
    assert "GreaterThanOrEqual(date_id,20130101)" in plan and "LessThanOrEqual(date_id,20131231)" in plan
