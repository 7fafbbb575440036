"""Small hand-computed cases for the rules the large tables are too dense to expose.

Every input here is made up for the test: tiny tables written to a fresh
folder, each row chosen to hit one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from kauri.functions.parsing import parse_german_date, parse_german_number, parse_integer
from kauri.plans import ranking, sales, time_intel, warehouse
from kauri.plans.ingest import read_delimited
from kauri.plans.order_entry import CHECK_RULES, status_text
from kauri.plans.star import SALES_COLUMNS
from kauri.operators.quality import check_rules

SALES_SCHEMA = ", ".join(f"{c} string" for c in SALES_COLUMNS)


def write_root(spark, tables: dict) -> str:
    """Write (rows, schema) pairs as Parquet tables into a new folder and return it."""
    root = tempfile.mkdtemp(prefix="kauri-case-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def sale(order_date: str, revenue: str | None, region: str = "1", customer: str = "1", product: str = "1",
         quantity: str = "1", cost: str = "0,00", number: str = "SO-1"):
    return (number, order_date, order_date, customer, "Wholesale", "NZD", "WH-1", region, product, quantity,
            "1,00", cost, revenue)


def star_root(spark, lines, regions=None, customers=None, products=None) -> str:
    return write_root(spark, {
        "sales_orders": (lines, SALES_SCHEMA),
        "regions": (regions or [(1, "Sub", "City", 1, 174.0, -36.0, "a")],
                    "index bigint, suburb string, city string, postcode bigint, longitude double, "
                    "latitude double, address string"),
        "customers": (customers or [(1, "Cust")], "customer_index bigint, customer_names string"),
        "products": (products or [(1, "Prod")], "product_index bigint, product_name string"),
    })


def test_delimited_rows_keep_their_column_count(spark):
    folder = tempfile.mkdtemp(prefix="kauri-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write('a;b\n1;"a;b"\n2;x;extra\n3\n')
    rows = read_delimited(spark, folder, spark.createDataFrame([], "a string, b string").schema).collect()
    assert sorted((r["a"], r["b"]) for r in rows) == [("1", "a;b"), ("2", "x"), ("3", None)]


def test_locale_parsing(spark):
    df = spark.createDataFrame([("1.2.2019", "1.234,56", "2.5"), ("31.02.2019", "n/a", "3.5"),
                                (" 05.03.2019 ", "-12,5", "+5"), ("2019-03-04", "-", "x")], "d string, n string, i string")
    rows = df.select(parse_german_date("d").alias("d"), parse_german_number("n").alias("n"),
                     parse_integer("i").alias("i")).collect()
    assert [r["d"] for r in rows] == [dt.date(2019, 2, 1), None, dt.date(2019, 3, 5), None]
    assert [r["n"] for r in rows] == [1234.56, None, -12.5, None]
    assert [r["i"] for r in rows] == [2, 4, None, None]


def test_island_boundary(spark):
    df = spark.createDataFrame([(-41.23,), (-41.24,), (None,)], "lat double")
    assert [r[0] for r in df.select(sales.island(F.col("lat"))).collect()] == ["North", "South", "North"]


def test_top_five_region_rows_include_ties(spark):
    values = [9, 8, 7, 6, 5, 5, 1]
    regions = [(i + 1, f"s{i}", f"c{i}", 1, 174.0, -36.0, "a") for i in range(len(values))]
    lines = [sale("1.1.2019", f"{v},00", region=str(i + 1)) for i, v in enumerate(values)]
    root = star_root(spark, lines, regions=regions)
    row = ranking.top_region_sales(spark, root).first()
    assert (row["total_sales"], row["top_city_sales"], row["other_regions"]) == (41.0, 40.0, 1.0)


def test_last_sale_is_the_whole_last_day(spark):
    lines = [sale("1.1.2019", "3,00", number="SO-1"), sale("5.1.2019", "5,00", number="SO-2"),
             sale("5.1.2019", "7,00", number="SO-3"), sale("6.1.2019", None, number="SO-4")]
    row = sales.last_sale_by_customer(spark, star_root(spark, lines)).first()
    assert (row["last_sales_date"], row["last_sale_amount"]) == (dt.date(2019, 1, 5), 12.0)


def test_moving_averages_skip_days_without_sales(spark):
    lines = [sale("1.1.2016", "10,00"), sale("3.1.2016", "30,00")]
    rows = {r["date"]: r for r in time_intel.moving_averages_daily(spark, star_root(spark, lines))
            .where(F.col("date") <= dt.date(2016, 1, 10)).collect()}
    for day in range(3, 8):
        assert rows[dt.date(2016, 1, day)]["moving_average"] == 20.0
    assert rows[dt.date(2016, 1, 8)]["moving_average"] == 30.0
    assert all(rows[dt.date(2016, 1, d)]["moving_average_no_zero"] is None for d in range(1, 7))
    assert rows[dt.date(2016, 1, 7)]["moving_average_no_zero"] == 20.0


def test_running_totals_with_and_without_earlier_sales(spark):
    lines = [sale("31.12.2018", "10,00"), sale("2.1.2019", "30,00")]
    rows = {r["date"]: r for r in time_intel.cumulative_sales_daily(spark, star_root(spark, lines)).collect()}
    assert (rows[dt.date(2019, 1, 1)]["cumulative_sales"], rows[dt.date(2019, 1, 1)]["cumulative_sales_selected"]) \
        == (10.0, None)
    assert (rows[dt.date(2019, 1, 3)]["cumulative_sales"], rows[dt.date(2019, 1, 3)]["cumulative_sales_selected"]) \
        == (40.0, 30.0)


def test_leap_day_counts_once_in_last_years_february(spark):
    lines = [sale("29.2.2020", "5,00"), sale("28.2.2020", "1,00"), sale("1.2.2021", "200,00")]
    rows = {(r["year"], r["month_of_year"]): r for r in
            time_intel.year_over_year_monthly(spark, star_root(spark, lines)).collect()}
    feb = rows[(2021, 2)]
    assert (feb["total_sales"], feb["sales_ly"]) == (200.0, 6.0)
    assert feb["pct_change_ly"] == pytest.approx(6.0 / 200.0 - 1)
    assert rows[(2021, 3)]["pct_change_ly"] == -1.0


def test_payment_count_skips_null_types_but_sums_them(spark):
    amounts = [(20130105, None, Decimal(10)), (20130230, "Cash", Decimal(5)), (20130105, "Cash", Decimal(3))]
    root = write_root(spark, {"taxi_trips": (amounts,
                                             "date_id int, payment_type string, total_amount decimal(18,0)")})
    rows = {r["payment_type"]: r for r in warehouse.payment_analysis(spark, root).collect()}
    assert (rows[None]["payments_count"], float(rows[None]["total_amount_processed"])) == (0, 10.0)
    assert (rows["Cash"]["payments_count"], float(rows["Cash"]["total_amount_processed"])) == (1, 3.0)


def test_category_walk_skips_roots_orphans_and_cycles(spark):
    cats = [(1, None, "root"), (2, 1, "child"), (3, 2, "grandchild"), (4, 99, "orphan"), (5, 6, "c1"), (6, 5, "c2")]
    root = write_root(spark, {"product_categories": (cats, "product_category_id bigint, "
                                                           "parent_product_category_id bigint, name string")})
    got = sorted((r["product_category_id"], r["parent_product_category_name"])
                 for r in warehouse.all_categories(spark, root).collect())
    assert got == [(2, "root"), (3, "child")]
    paths = {r["product_category_id"]: (r["depth"], r["path"]) for r in warehouse.category_paths(spark, root).collect()}
    assert paths == {1: (0, "root"), 2: (1, "root > child"), 3: (2, "root > child > grandchild")}


def test_status_labels(spark):
    df = spark.createDataFrame([(0,), (5,), (7,), (None,)], "s smallint")
    assert [r[0] for r in df.select(status_text(F.col("s"))).collect()] == \
        ["** Invalid **", "Shipped", "** Invalid **", "** Invalid **"]


def test_unknown_check_results_pass(spark):
    df = spark.createDataFrame([(1, "g1", None), (2, "g2", 0.0), (3, "g3", 1.0)],
                               "product_id bigint, rowguid string, weight double")
    weight = [r for r in CHECK_RULES["catalog_products"] if r.name == "CK_Product_Weight"]
    assert [r["row_id"] for r in check_rules(df, "catalog_products", "product_id", weight).collect()] == [2]


def _made_up_workbook(sheets: dict) -> bytes:
    """A minimal two-part .xlsx built by hand; its content is made up for the test."""
    import io
    import zipfile
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    names = list(sheets)
    shared = sorted({v for rows in sheets.values() for row in rows for v in row if isinstance(v, str)})
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">' + "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(names)))
            + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        for i, n in enumerate(names):
            body = []
            for r, row in enumerate(sheets[n], start=1):
                cells = "".join(
                    (f'<c r="{chr(65 + c)}{r}" t="s"><v>{shared.index(v)}</v></c>' if isinstance(v, str)
                     else f'<c r="{chr(65 + c)}{r}"><v>{v}</v></c>') for c, v in enumerate(row) if v is not None)
                body.append(f'<row r="{r}">{cells}</row>')
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}'
                       "</sheetData></worksheet>")
    return buf.getvalue()


def test_year_to_date_last_year_stops_at_the_twenty_eighth(spark):
    lines = [sale("29.2.2020", "5,00"), sale("28.2.2020", "1,00"), sale("1.2.2021", "200,00")]
    rows = {(r["year"], r["month_of_year"]): r for r in
            time_intel.ytd_comparison_monthly(spark, star_root(spark, lines)).collect()}
    assert rows[(2021, 2)]["sales_ytd_ly"] == 1.0
    assert rows[(2021, 3)]["sales_ytd_ly"] == 6.0
    assert rows[(2020, 2)]["sales_ytd"] == 6.0


def test_file_listing_external_views_and_bound_parameters(spark):
    from kauri.sources.files import list_files, parameterized_query, register_external_csv, single_file

    root = tempfile.mkdtemp(prefix="kauri-files-")
    for folder, name, body in [("a", "January 2019.csv", "Date,Units\n2019-01-02,5\n"),
                               ("b", "January 2019.csv", "Date,Units\n2019-01-03,7\n")]:
        os.makedirs(os.path.join(root, folder))
        with open(os.path.join(root, folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    listing = list_files(spark, root)
    assert listing.count() == 2
    path = single_file(list_files(spark, root, folder="a", name="January 2019.csv"))
    assert path.endswith("/a/January 2019.csv")
    with pytest.raises(FileNotFoundError):
        single_file(list_files(spark, root, name="January 2019.csv"))
    view = register_external_csv(spark, "january_files_b", os.path.join(root, "b"))
    assert [(r["Date"], r["Units"]) for r in view.collect()] == [("2019-01-03", "7")]
    row = parameterized_query(spark, "SELECT :a AS a, :b AS b", {"a": 1, "b": 2}).first()
    assert (row["a"], row["b"]) == (1, 2)


def test_white_space_of_any_kind_around_cells_is_ignored(spark):
    row = spark.createDataFrame([("\t2.5 ", "\t1.234,56\r", " 31.12.2019\n")], "a string, b string, c string").select(
        parse_integer("a"), parse_german_number("b"), parse_german_date("c")).first()
    assert tuple(row) == (2, 1234.56, dt.date(2019, 12, 31))
