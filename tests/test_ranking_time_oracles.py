"""Ranking and time-intelligence queries against reference SQL."""

from __future__ import annotations

import pytest

from kauri.plans import ranking, time_intel
from oracle import assert_same_rows

CASES = [
    (ranking.product_sales_rank, ranking.PRODUCT_SALES_RANK_SQL, ["year", "product_name"]),
    (ranking.city_sales_rank, ranking.CITY_SALES_RANK_SQL, ["year", "city"]),
    (ranking.regional_sales_rank, ranking.REGIONAL_SALES_RANK_SQL, ["year", "city"]),
    (ranking.regional_rank_selected, ranking.REGIONAL_RANK_SELECTED_SQL, ["year", "city"]),
    (ranking.top_region_sales, ranking.TOP_REGION_SALES_SQL, ["year"]),
    (time_intel.cumulative_sales_daily, time_intel.CUMULATIVE_SALES_DAILY_SQL, ["city", "date"]),
    (time_intel.moving_averages_daily, time_intel.MOVING_AVERAGES_DAILY_SQL, ["date"]),
    (time_intel.cumulative_sales_ly, time_intel.CUMULATIVE_SALES_LY_SQL, ["month_of_year"]),
    (time_intel.year_over_year_monthly, time_intel.YEAR_OVER_YEAR_MONTHLY_SQL, ["year", "month_of_year"]),
    (time_intel.ytd_comparison_monthly, time_intel.YTD_COMPARISON_MONTHLY_SQL, ["year", "month_of_year"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, query, sql, key):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root, key) > 0
