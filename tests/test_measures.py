"""The general measure evaluator agrees with the dedicated queries it generalises."""

from __future__ import annotations

import os

import pytest
from kauri.plans import sales
from kauri.plans.star import Star
from oracle import _norm


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return _norm(a) == pytest.approx(_norm(b), rel=1e-9, abs=1e-6)


@pytest.fixture(scope="module")
def star(spark, small_root):
    return Star.load(spark, small_root)


def test_amounts_of_any_size_stop_no_query(spark, tmp_path, small_root):
    sales_orders = spark.read.parquet(os.path.join(small_root, "sales_orders.parquet")).limit(3).toPandas()
    sales_orders["order_date"], sales_orders["delivery_region_index"] = "1.2.2020", None
    # Made up for the test: a 20-digit amount, one that is too large to be money, and a plain one.
    sales_orders["total_revenue"] = ["12345678901234567890,00", "9" * 40, "2,50"]
    spark.createDataFrame(sales_orders).write.parquet(str(tmp_path / "sales_orders.parquet"))
    spark.read.parquet(os.path.join(small_root, "regions.parquet")).write.parquet(str(tmp_path / "regions.parquet"))
    [row] = sales.sales_kpis_by_year_city(spark, str(tmp_path)).collect()
    assert row["total_sales"] == pytest.approx(12345678901234567890 + 2.5) and row["total_transactions"] == 3
