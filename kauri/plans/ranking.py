"""Ranking and top-N questions over the sales star.

Each query first aggregates the fact lines to the ranked members (one sum per
year and member), so the ranking window only sees dimension-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.operators.ranking import rank_against
from kauri.plans.sales import distinct_count_with_blank, island
from kauri.plans.star import TYPED_LINES_SQL, Star, money_query, money_sum
from kauri.session import checkpoint_root


def _year_lines(star: Star) -> DataFrame:
    return star.lines.select(F.year("order_date").alias("year"), "delivery_region_index",
                             "product_description_index", "total_revenue")


def _per_member(lines: DataFrame, key: str, dim: DataFrame, dim_key: str, attrs: list[str]) -> DataFrame:
    """Sales per (year, member key) from one scan, with the member's attributes looked up.

    ``matched`` tells whether the key names a dimension row. Cells of any
    coarser grain, and the candidates, are all built from these sums. The
    sums (years times members, dimension-sized) are checkpointed, so the fact
    lines are read exactly once per query however many branches use them.
    """
    sums = lines.groupBy("year", F.col(key).alias("member")).agg(money_sum("total_revenue").alias("s"))
    lookup = dim.select(F.col(dim_key).alias("member"), *attrs).withColumn("matched", F.lit(True))
    members = sums.join(lookup, "member", "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    checkpoint_root(lines.sparkSession)
    return members.checkpoint(eager=True)


@money_query
def product_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank each product name's yearly sales against every product row's sales."""
    star = Star.load(spark, root)
    members = _per_member(_year_lines(star), "product_description_index", star.products, "product_index",
                          ["product_name"])
    cells = members.groupBy("year", "product_name").agg(F.sum("s").alias("product_sales"))
    cands = members.where("matched").select("year", "member", F.col("s").alias("product_sales"))
    total = star.products.select(F.count(F.lit(1))).scalar()
    ranked = rank_against(cells, cands, ["year"], "product_sales", total, "product_sales_rank")
    return ranked.select("year", "product_name", "product_sales", "product_sales_rank")


def _region_members(star: Star) -> DataFrame:
    return _per_member(_year_lines(star), "delivery_region_index", star.regions, "index",
                       ["city", island(F.col("latitude")).alias("island")])


@money_query
def city_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank cities by yearly sales among all distinct cities; keep the top ten's sales."""
    star = Star.load(spark, root)
    cells = _region_members(star).groupBy("year", "city").agg(F.sum("s").alias("city_sales"))
    cities = star.regions.select("city").distinct()
    cands = cells.join(cities, cells["city"].eqNullSafe(cities["city"]), "left_semi")
    total = star.regions.select(distinct_count_with_blank(F.col("city"))).scalar()
    ranked = rank_against(cells, cands, ["year"], "city_sales", total, "country_sales_rank")
    return ranked.select(
        "year", "city", "city_sales", "country_sales_rank",
        F.col("country_sales_rank").alias("city_sales_rank"),
        F.when(F.col("country_sales_rank") <= 10, F.col("city_sales")).alias("top_10_countries"))


@money_query
def regional_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank each city's yearly sales against single region rows; keep the top five's sales."""
    star = Star.load(spark, root)
    members = _region_members(star)
    cells = members.groupBy("year", "city").agg(F.sum("s").alias("city_sales"))
    cands = members.where("matched").select("year", "member", F.col("s").alias("city_sales"))
    total = star.regions.select(F.count(F.lit(1))).scalar()
    ranked = rank_against(cells, cands, ["year"], "city_sales", total, "regional_sales_rank")
    return ranked.select("year", "city", "city_sales", "regional_sales_rank",
                         F.when(F.col("regional_sales_rank") <= 5, F.col("city_sales")).alias("top_5_cities"))


@money_query
def regional_rank_selected(spark: SparkSession, root: str) -> DataFrame:
    """Rank cities against region rows within the North island selection only."""
    star = Star.load(spark, root)
    members = _region_members(star).where(F.col("matched") & (F.col("island") == "North"))
    cells = members.groupBy("year", "city").agg(F.sum("s").alias("city_sales"))
    cands = members.select("year", "member", F.col("s").alias("city_sales"))
    total = star.regions.where(island(F.col("latitude")) == "North").select(F.count(F.lit(1))).scalar()
    ranked = rank_against(cells, cands, ["year"], "city_sales", total, "regional_rank_selected")
    return ranked.select("year", "city", "city_sales", "regional_rank_selected")


@money_query
def top_region_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales of the five best region rows (ties included) and of all others."""
    star = Star.load(spark, root)
    members = _region_members(star)
    cands = members.where("matched").select("year", "member", F.col("s").alias("v"))
    total = star.regions.select(F.count(F.lit(1))).scalar()
    ranked = rank_against(cands, cands, ["year"], "v", total, "r")
    split = ranked.groupBy("year").agg(
        F.sum(F.when(F.col("r") <= 5, F.col("v"))).alias("top_city_sales"),
        F.sum(F.when(F.col("r") > 5, F.col("v"))).alias("other_regions"))
    years = members.groupBy("year").agg(F.sum("s").alias("total_sales"))
    joined = years.join(split, years["year"].eqNullSafe(split["year"]), "left")
    return joined.select(years["year"], "total_sales", "top_city_sales", "other_regions")


# Reference SQL (DuckDB dialect): ranks as literal counts of larger candidates.
_T = "WITH " + TYPED_LINES_SQL
_Y = """
, ty AS (SELECT CAST(year(order_date) AS INTEGER) AS year,
            * REPLACE (CAST(total_revenue AS DECIMAL(20,4)) AS total_revenue) FROM typed),
years AS (SELECT DISTINCT year FROM ty)
"""

PRODUCT_SALES_RANK_SQL = _T + _Y + """
, cells AS (
  SELECT t.year, p.product_name, sum(t.total_revenue) AS product_sales
  FROM ty t LEFT JOIN products p ON p.product_index = t.product_description_index GROUP BY ALL),
cand AS (
  SELECT y.year, p.product_index,
         coalesce((SELECT sum(t.total_revenue) FROM ty t WHERE t.year IS NOT DISTINCT FROM y.year
                   AND t.product_description_index = p.product_index), 0) AS v
  FROM years y CROSS JOIN products p)
SELECT c.year, c.product_name, c.product_sales,
  1 + (SELECT count(*) FROM cand WHERE cand.year IS NOT DISTINCT FROM c.year
       AND cand.v > coalesce(c.product_sales, 0)) AS product_sales_rank
FROM cells c
"""

CITY_SALES_RANK_SQL = _T + _Y + """
, lc AS (SELECT t.*, r.city FROM ty t LEFT JOIN regions r ON r."index" = t.delivery_region_index),
cells AS (SELECT year, city, sum(total_revenue) AS city_sales FROM lc GROUP BY ALL),
cand AS (
  SELECT y.year, k.city,
         coalesce((SELECT sum(l.total_revenue) FROM lc l WHERE l.year IS NOT DISTINCT FROM y.year
                   AND l.city IS NOT DISTINCT FROM k.city), 0) AS v
  FROM years y CROSS JOIN (SELECT DISTINCT city FROM regions) k),
ranked AS (
  SELECT c.*, 1 + (SELECT count(*) FROM cand WHERE cand.year IS NOT DISTINCT FROM c.year
                   AND cand.v > coalesce(c.city_sales, 0)) AS rk
  FROM cells c)
SELECT year, city, city_sales, rk AS country_sales_rank, rk AS city_sales_rank,
       CASE WHEN rk <= 10 THEN city_sales END AS top_10_countries
FROM ranked
"""

REGIONAL_SALES_RANK_SQL = _T + _Y + """
, cells AS (
  SELECT t.year, r.city, sum(t.total_revenue) AS city_sales
  FROM ty t LEFT JOIN regions r ON r."index" = t.delivery_region_index GROUP BY ALL),
cand AS (
  SELECT y.year, r."index",
         coalesce((SELECT sum(t.total_revenue) FROM ty t WHERE t.year IS NOT DISTINCT FROM y.year
                   AND t.delivery_region_index = r."index"), 0) AS v
  FROM years y CROSS JOIN regions r),
ranked AS (
  SELECT c.*, 1 + (SELECT count(*) FROM cand WHERE cand.year IS NOT DISTINCT FROM c.year
                   AND cand.v > coalesce(c.city_sales, 0)) AS rk
  FROM cells c)
SELECT year, city, city_sales, rk AS regional_sales_rank,
       CASE WHEN rk <= 5 THEN city_sales END AS top_5_cities
FROM ranked
"""

REGIONAL_RANK_SELECTED_SQL = _T + _Y + """
, sel AS (SELECT * FROM regions WHERE latitude > -41.24 OR latitude IS NULL),
cells AS (
  SELECT t.year, s.city, sum(t.total_revenue) AS city_sales
  FROM ty t JOIN sel s ON s."index" = t.delivery_region_index GROUP BY ALL),
cand AS (
  SELECT y.year, s."index",
         coalesce((SELECT sum(t.total_revenue) FROM ty t WHERE t.year IS NOT DISTINCT FROM y.year
                   AND t.delivery_region_index = s."index"), 0) AS v
  FROM years y CROSS JOIN sel s)
SELECT c.year, c.city, c.city_sales,
  1 + (SELECT count(*) FROM cand WHERE cand.year IS NOT DISTINCT FROM c.year
       AND cand.v > coalesce(c.city_sales, 0)) AS regional_rank_selected
FROM cells c
"""

TOP_REGION_SALES_SQL = _T + _Y + """
, cand AS (
  SELECT y.year, r."index",
         (SELECT sum(t.total_revenue) FROM ty t WHERE t.year IS NOT DISTINCT FROM y.year
          AND t.delivery_region_index = r."index") AS v
  FROM years y CROSS JOIN regions r),
ranked AS (
  SELECT a.*, 1 + (SELECT count(*) FROM cand b WHERE b.year IS NOT DISTINCT FROM a.year
                   AND coalesce(b.v, 0) > coalesce(a.v, 0)) AS rk
  FROM cand a)
SELECT y.year, (SELECT sum(total_revenue) FROM ty WHERE ty.year IS NOT DISTINCT FROM y.year) AS total_sales,
  (SELECT sum(v) FROM ranked WHERE ranked.year IS NOT DISTINCT FROM y.year AND rk <= 5) AS top_city_sales,
  (SELECT sum(v) FROM ranked WHERE ranked.year IS NOT DISTINCT FROM y.year AND rk > 5) AS other_regions
FROM years y
"""
