"""Daily sales files: new and corrected orders, rejected lines, and loading only what is new."""

from __future__ import annotations

import csv
import os
from collections import Counter

from kauri.plans.daily_sales import daily_lines, load_daily_sales_files
from kauri.plans.star import SALES_COLUMNS, typed_lines
from kauri.sources.lake import layer_path, read_all_published, source_key

HEADER = ";".join(SALES_COLUMNS)


def _line(order: str, quantity: int) -> str:
    """A made-up order line."""
    return f"{order};01.02.2021;03.02.2021;1;Export;EUR;W1;2;3;{quantity};1.234,50;1,00;2,00"


def _land(spark, root, name: str, *lines: str) -> None:
    content = "\n".join([HEADER, *lines, ""]).encode()
    spark.createDataFrame([(name, content)], "file_name string, content binary").write.mode("append").parquet(f"{root}/landed_files.parquet")


def _orders(df) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for r in df.collect():
        found.setdefault(r["order_number"], []).append(r["order_quantity"])
    return {k: sorted(v) for k, v in found.items()}


def test_latest_file_wins_in_any_order_of_loading(spark, tmp_path):
    """All orders and files are made up for the test."""
    root = str(tmp_path)
    stored = [_line("A", 1).split(";"), _line("B", 1).split(";"), _line("B", 1).split(";")]
    spark.createDataFrame(stored, ", ".join(f"{c} string" for c in SALES_COLUMNS)).write.parquet(f"{root}/sales_orders.parquet")
    _land(spark, root, "day 2.csv", _line("A", 20), _line("A", 21) + "\r", "", "too;short", _line("C", 22))
    assert _orders(load_daily_sales_files(spark, root)) == {"A": [20, 21], "B": [1, 1], "C": [22]}
    _land(spark, root, "day 1.csv", _line("A", 10), _line("D", 11))
    _land(spark, root, "day 3.csv", _line("C", 30), _line("C", 30), _line("E", 31) + ";more")
    want = {"A": [20, 21], "B": [1, 1], "C": [30, 30], "D": [11]}
    assert _orders(load_daily_sales_files(spark, root)) == want
    assert _orders(load_daily_sales_files(spark, root)) == want
    target = layer_path(spark, "typed/daily_sales", source_key(root))
    rejected = read_all_published(spark, target, "rejected").collect()
    assert {(r["file_name"], r["line_number"]) for r in rejected} == {("day 2.csv", 5), ("day 3.csv", 4)}
    assert read_all_published(spark, target, "files").count() == 3


def test_fields_keep_quoted_semicolons_and_quotes(spark):
    texts = [';"a;b";"say ""x""";;', '"open;a', "a", '""', ";" * 50000]
    files = spark.createDataFrame([("f.csv", "\n".join(["head", *texts]).encode())], "file_name string, content binary")
    got = {r["line_number"]: r["fields"] for r in daily_lines(files).collect()}
    assert got == {2: ["", "a;b", 'say "x"', "", ""], 3: ['"open;a'], 4: ["a"], 5: [""], 6: [""] * 50001}


def test_given_files_match_a_plain_reader(spark, medium_root):
    latest: dict[str, tuple[str, int]] = {}
    for f in spark.read.parquet(os.path.join(medium_root, "landed_files.parquet")).where("endswith(file_name, '.csv')").collect():
        for text in bytes(f["content"]).decode().split("\n")[1:]:
            fields = next(csv.reader([text.removesuffix("\r")], delimiter=";"), [])
            if len(fields) == len(SALES_COLUMNS):
                name, n = latest.get(fields[0], ("", 0))
                if f["file_name"] >= name:
                    latest[fields[0]] = (f["file_name"], n + 1 if f["file_name"] == name else 1)
    want = Counter({o: n for o, (_, n) in latest.items()})
    want.update(r["order_number"] for r in typed_lines(spark, medium_root).select("order_number").collect() if r["order_number"] not in latest)
    assert Counter(r["order_number"] for r in load_daily_sales_files(spark, medium_root).select("order_number").collect()) == want
