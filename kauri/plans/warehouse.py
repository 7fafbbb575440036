"""Warehouse views: payment analysis, the category tree and product descriptions.

The category tree is walked with a recursive CTE from its roots, so orphans,
rows below them and detached cycles are never reached and the recursion ends.
Tree-shaped results are dimension-sized; sales are aggregated to categories
before they meet the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.functions.parsing import trimmed
from kauri.sources.tables import read_table

REACHABLE_CATEGORIES_SQL_TEXT = """
WITH RECURSIVE walk (product_category_id, parent_id, name, root_id, depth, path, lineage) AS (
  SELECT product_category_id, parent_product_category_id, name, product_category_id, 0,
         coalesce(name, ''), array(product_category_id)
  FROM {categories} WHERE parent_product_category_id IS NULL
  UNION ALL
  SELECT c.product_category_id, c.parent_product_category_id, c.name, w.root_id, w.depth + 1,
         concat(w.path, ' > ', coalesce(c.name, '')), concat(w.lineage, array(c.product_category_id))
  FROM {categories} c JOIN walk w ON c.parent_product_category_id = w.product_category_id
)
SELECT product_category_id, parent_id, name, root_id, depth, path, lineage FROM walk
"""


def reachable_categories(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Every category reachable from a root, with its root, depth, name path and lineage.

    ``lineage`` lists the ids from the root down to the category itself, so
    the (ancestor, descendant) closure is one ``explode`` away.
    """
    return spark.sql(REACHABLE_CATEGORIES_SQL_TEXT, categories=categories)


def payment_analysis(spark: SparkSession, root: str, year: int = 2013) -> DataFrame:
    """Trip count and total amount per payment type in one year.

    The count is of the payment type column, so the null group counts 0 but
    still has a sum. The year becomes a range on the integer date id, which
    reaches the Parquet row-group statistics, before ids that are not real
    dates are dropped.
    """
    trips = read_table(spark, root, "taxi_trips")
    d = F.try_to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    in_year = (F.col("date_id").between(year * 10000 + 101, year * 10000 + 1231)
               & d.isNotNull() & (F.year(d) == year))
    return trips.where(in_year).groupBy("payment_type").agg(
        F.count("payment_type").alias("payments_count"),
        F.sum("total_amount").cast("decimal(38,0)").alias("total_amount_processed"))


def taxi_demand_by_area_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips, their mean length, fares and share of tips per pickup area and hour of the day.

    Seconds outside a day have no hour; a missing area is a group of its own.
    """
    second = F.col("pickup_time_id")
    hour = F.when(second.between(0, 86399), F.floor(second / 3600)).cast("int")
    fares = F.sum("fare_amount").cast("decimal(38,0)")
    return read_table(spark, root, "taxi_trips").groupBy("pickup_geography_id", hour.alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_seconds").alias("avg_duration_seconds"),
        F.avg("trip_distance_miles").alias("avg_distance_miles"), fares.alias("total_fares"),
        F.try_divide(F.sum("tip_amount").cast("double"), fares.cast("double")).alias("tip_share"))


def all_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every reachable non-root category with its parent's name."""
    cats = read_table(spark, root, "product_categories")
    walk = reachable_categories(spark, cats).where(F.col("parent_id").isNotNull())
    parents = cats.select(F.col("product_category_id").alias("parent_id"),
                          F.col("name").alias("parent_product_category_name"))
    return walk.join(parents, "parent_id", "inner").select(
        "parent_product_category_name", F.col("name").alias("product_category_name"), "product_category_id")


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every reachable category with its root, depth and ' > '-joined name path."""
    cats = read_table(spark, root, "product_categories")
    return reachable_categories(spark, cats).select(
        "product_category_id", "root_id", F.col("depth").cast("int").alias("depth"), "path")


def line_total() -> Column:
    """Exact net total of an order line with eight places, to be rounded only after summing."""
    gross = (F.col("order_qty") * F.col("unit_price")).cast("decimal(24,4)")
    return gross * (F.lit(1) - F.col("unit_price_discount")).cast("decimal(10,4)")


def category_rollup_sales(spark: SparkSession, root: str) -> DataFrame:
    """Order-line count and net sales of each category and everything beneath it.

    Detail rows are summed per category first; the (ancestor, descendant)
    closure of the tree, taken from each category's lineage and
    dimension-sized, then rolls the sums up.
    """
    cats = read_table(spark, root, "product_categories")
    details = read_table(spark, root, "order_details")
    products = read_table(spark, root, "catalog_products").select("product_id", "product_category_id")
    per_category = (details.join(products, "product_id", "inner")
                    .groupBy("product_category_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(line_total()).alias("s")))
    closure = reachable_categories(spark, cats).select(
        F.explode("lineage").alias("ancestor_id"), F.col("product_category_id").alias("descendant_id"))
    rolled = (closure.join(per_category, closure["descendant_id"] == per_category["product_category_id"], "left")
              .groupBy(F.col("ancestor_id").alias("product_category_id"))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
                   F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(38,6)").alias("net_sales")))
    return rolled


def product_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and culture: id, name, model name, culture and description.

    Three inner joins through the model-description bridge; products without a
    model or a description drop out. Culture codes are fixed-width text, so
    trailing blanks are left off.
    """
    p = read_table(spark, root, "catalog_products").select("product_id", "name", "product_model_id")
    m = read_table(spark, root, "product_models").select("product_model_id", F.col("name").alias("product_model"))
    b = read_table(spark, root, "model_description_links").select("product_model_id", "product_description_id", F.rtrim("culture").alias("culture"))
    d = read_table(spark, root, "model_descriptions").select("product_description_id", "description")
    return (p.join(m, "product_model_id", "inner").join(b, "product_model_id", "inner")
            .join(d, "product_description_id", "inner")
            .select("product_id", "name", "product_model", "culture", "description"))


def missing_translations(spark: SparkSession, root: str) -> DataFrame:
    """Each product and catalogue language without a description, with the product's net sales.

    The languages a model has are one short list per model; a product lacks
    the languages of the catalogue that are not on its model's list.
    """
    culture = F.lower(F.rtrim("culture"))
    links = read_table(spark, root, "model_description_links")
    written = (read_table(spark, root, "model_descriptions").where(trimmed("description") != "").select("product_description_id"))
    translated = (links.join(written, "product_description_id", "left_semi")
                  .join(read_table(spark, root, "product_models"), "product_model_id", "left_semi")
                  .groupBy("product_model_id").agg(F.collect_set(culture).alias("translated")))
    sales = read_table(spark, root, "order_details").groupBy("product_id").agg(F.sum(line_total()).alias("s"))
    every = links.select(F.collect_set(culture)).scalar()
    products = read_table(spark, root, "catalog_products").select("product_id", F.col("name").alias("product_name"), "product_model_id")
    return (products.join(translated, "product_model_id", "left").join(sales, "product_id", "left")
            .select(F.explode(F.array_except(every, F.coalesce("translated", F.array().cast("array<string>")))).alias("culture"),
                    "product_id", "product_name", F.coalesce("s", F.lit(0)).cast("decimal(38,6)").alias("net_sales")))


def product_feed_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Every product in every catalogue language, described in English where a translation is missing.

    A model's descriptions are one short map from language to text, so that each
    product meets its texts in one join. Of several texts in one language the one
    with the lowest id counts; blank texts don't count.
    """
    culture = F.lower(F.rtrim("culture"))
    links = read_table(spark, root, "model_description_links")
    models = read_table(spark, root, "product_models").select("product_model_id", F.col("name").alias("product_model"))
    written = read_table(spark, root, "model_descriptions").where(trimmed("description") != "").select("product_description_id", "description")
    texts = (links.join(written, "product_description_id").groupBy("product_model_id", culture.alias("culture"))
             .agg(F.min_by("description", "product_description_id").alias("description"))
             .groupBy("product_model_id").agg(F.map_from_entries(F.collect_list(F.struct("culture", "description"))).alias("texts")))
    paths = reachable_categories(spark, read_table(spark, root, "product_categories")).select(
        "product_category_id", F.col("path").alias("category_path"))
    products = read_table(spark, root, "catalog_products").select(
        "product_id", F.col("name").alias("product_name"), "list_price", "product_model_id", "product_category_id")
    every = links.select(F.collect_set(culture)).scalar()
    feed = (products.join(models.join(texts, "product_model_id", "left"), "product_model_id", "left")
            .join(paths, "product_category_id", "left").withColumn("culture", F.explode(every)))
    own, english = F.try_element_at("texts", F.col("culture")), F.try_element_at("texts", F.lit("en"))
    return feed.select(
        "culture", "product_id", "product_name", "product_model", "category_path", "list_price",
        F.coalesce(own, english).alias("description"),
        F.when(own.isNotNull(), F.col("culture")).when(english.isNotNull(), F.lit("en")).alias("description_culture"))


# Reference SQL (DuckDB dialect).
TAXI_DEMAND_BY_AREA_HOUR_SQL = """
SELECT pickup_geography_id, CASE WHEN pickup_time_id BETWEEN 0 AND 86399 THEN pickup_time_id // 3600 END AS pickup_hour,
       count(*) AS trips, avg(trip_duration_seconds) AS avg_duration_seconds, avg(trip_distance_miles) AS avg_distance_miles,
       CAST(sum(fare_amount) AS DECIMAL(38,0)) AS total_fares,
       CAST(sum(tip_amount) AS DOUBLE) / nullif(CAST(sum(fare_amount) AS DOUBLE), 0) AS tip_share
FROM taxi_trips GROUP BY 1, 2
"""

PRODUCT_DESCRIPTIONS_SQL = """
SELECT p.product_id, p.name, m.name AS product_model, rtrim(l.culture) AS culture, d.description
FROM catalog_products p JOIN product_models m USING (product_model_id) JOIN model_description_links l USING (product_model_id)
JOIN model_descriptions d USING (product_description_id)
"""

MISSING_TRANSLATIONS_SQL = """
WITH languages AS (SELECT DISTINCT lower(rtrim(culture)) AS culture FROM model_description_links),
translated AS (
  SELECT p.product_id, lower(rtrim(l.culture)) AS culture FROM catalog_products p
  JOIN product_models m ON m.product_model_id = p.product_model_id
  JOIN model_description_links l ON l.product_model_id = m.product_model_id
  JOIN model_descriptions d ON d.product_description_id = l.product_description_id AND trim(d.description) <> '')
SELECT g.culture, p.product_id, p.name AS product_name,
       CAST(coalesce((SELECT sum(order_qty * unit_price * (1 - unit_price_discount)) FROM order_details o
                      WHERE o.product_id = p.product_id), 0) AS DECIMAL(38,6)) AS net_sales
FROM catalog_products p, languages g
WHERE NOT EXISTS (SELECT 1 FROM translated t WHERE t.product_id = p.product_id AND t.culture = g.culture)
"""

PAYMENT_ANALYSIS_SQL = """
SELECT payment_type, count(payment_type) AS payments_count,
       CAST(sum(total_amount) AS DECIMAL(38,0)) AS total_amount_processed
FROM taxi_trips
WHERE year(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) = 2013
  AND regexp_full_match(CAST(date_id AS VARCHAR), '[0-9]{8}')
GROUP BY payment_type
"""

_WALK = """
WITH RECURSIVE walk (product_category_id, parent_id, name, root_id, depth, path) AS (
  SELECT product_category_id, parent_product_category_id, name, product_category_id, 0, coalesce(name, '')
  FROM product_categories WHERE parent_product_category_id IS NULL
  UNION ALL
  SELECT c.product_category_id, c.parent_product_category_id, c.name, w.root_id, w.depth + 1,
         w.path || ' > ' || coalesce(c.name, '')
  FROM product_categories c JOIN walk w ON c.parent_product_category_id = w.product_category_id
)
"""

ALL_CATEGORIES_SQL = _WALK + """
SELECT p.name AS parent_product_category_name, w.name AS product_category_name, w.product_category_id
FROM walk w JOIN product_categories p ON p.product_category_id = w.parent_id
"""

CATEGORY_PATHS_SQL = _WALK + """
SELECT product_category_id, root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
"""

CATEGORY_ROLLUP_SALES_SQL = _WALK + """
, up (ancestor_id, descendant_id) AS (
  SELECT product_category_id, product_category_id FROM walk
  UNION ALL
  SELECT w.parent_id, u.descendant_id FROM up u JOIN walk w ON w.product_category_id = u.ancestor_id
  WHERE w.parent_id IS NOT NULL),
lines AS (
  SELECT p.product_category_id, d.order_qty * d.unit_price * (1 - d.unit_price_discount) AS t
  FROM order_details d JOIN catalog_products p ON p.product_id = d.product_id)
SELECT w.product_category_id,
  (SELECT count(*) FROM lines l JOIN up ON up.descendant_id = l.product_category_id
   WHERE up.ancestor_id = w.product_category_id) AS lines,
  CAST(coalesce((SELECT sum(l.t) FROM lines l JOIN up ON up.descendant_id = l.product_category_id
   WHERE up.ancestor_id = w.product_category_id), 0) AS DECIMAL(38,6)) AS net_sales
FROM walk w
"""

PRODUCT_FEED_BY_LANGUAGE_SQL = _WALK + """
, languages AS (SELECT DISTINCT lower(rtrim(culture)) AS culture FROM model_description_links),
texts AS (
  SELECT l.product_model_id, lower(rtrim(l.culture)) AS culture, arg_min(d.description, d.product_description_id) AS description
  FROM model_description_links l JOIN model_descriptions d USING (product_description_id)
  JOIN product_models m ON m.product_model_id = l.product_model_id
  WHERE trim(d.description) <> '' GROUP BY 1, 2)
SELECT g.culture, p.product_id, p.name AS product_name, m.name AS product_model, w.path AS category_path, p.list_price,
       coalesce(t.description, e.description) AS description,
       CASE WHEN t.description IS NOT NULL THEN g.culture WHEN e.description IS NOT NULL THEN 'en' END AS description_culture
FROM catalog_products p CROSS JOIN languages g
LEFT JOIN product_models m ON m.product_model_id = p.product_model_id
LEFT JOIN walk w ON w.product_category_id = p.product_category_id
LEFT JOIN texts t ON t.product_model_id = p.product_model_id AND t.culture = g.culture
LEFT JOIN texts e ON e.product_model_id = p.product_model_id AND e.culture = 'en'
"""
