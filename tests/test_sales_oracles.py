"""Sales-star queries against reference SQL over the medium and odd table sets."""

from __future__ import annotations

import pytest

from kauri.plans import sales
from oracle import assert_same_rows

CASES = [
    (sales.sales_kpis_by_year_city, sales.SALES_KPIS_BY_YEAR_CITY_SQL, ["year", "city"]),
    (sales.default_summary_by_channel, sales.DEFAULT_SUMMARY_BY_CHANNEL_SQL, ["channel"]),
    (sales.last_sale_by_customer, sales.LAST_SALE_BY_CUSTOMER_SQL, ["customer_names"]),
    (sales.member_counts_by_year, sales.MEMBER_COUNTS_BY_YEAR_SQL, ["year"]),
    (sales.avg_sales_per_customer_by_city, sales.AVG_SALES_PER_CUSTOMER_BY_CITY_SQL, ["city"]),
    (sales.customer_lifetime_by_year, sales.CUSTOMER_LIFETIME_BY_YEAR_SQL, ["year", "customer_names"]),
    (sales.sales_share_products, sales.SALES_SHARE_PRODUCTS_SQL, ["year", "product_name"]),
    (sales.sales_share_regions, sales.SALES_SHARE_REGIONS_SQL, ["year", "city"]),
    (sales.island_role_sales, sales.ISLAND_ROLE_SALES_SQL, ["role", "year"]),
    (sales.star_sales_lines, sales.STAR_SALES_LINES_SQL, None),
    (sales.sales_by_ship_month, sales.SALES_BY_SHIP_MONTH_SQL, ["ship_year", "ship_month"]),
    (sales.sales_by_fiscal_year, sales.SALES_BY_FISCAL_YEAR_SQL, ["fy"]),
    (sales.sales_by_week, sales.SALES_BY_WEEK_SQL, ["year", "week_number"]),
    (sales.formatted_kpis, sales.FORMATTED_KPIS_SQL, ["year"]),
    (sales.padded_calendar, sales.PADDED_CALENDAR_SQL, ["date"]),
    (sales.date_rollup_sales, sales.DATE_ROLLUP_SALES_SQL, ["level_name", "year", "quarter", "month", "day"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, query, sql, key):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root, key) > 0
