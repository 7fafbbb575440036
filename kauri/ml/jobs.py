"""End-to-end model jobs over the typed sales lines.

Preparation follows the project's notebook flow: class balance report, type
inference, empty columns dropped, numeric and date features selected with the
target kept, a seeded 80/20 split, and imputation fitted on training rows only.
Unlike a notebook that pulls a capped sample to one machine, every step here
runs over all lines on the cluster.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType
from pyspark.sql.window import Window as W

from kauri.ml import prepare
from kauri.ml.search import (load_model, register_model, search, trials_frame, write_predictions)
from kauri.plans.star import SALES_COLUMNS, TYPED_LINES_SQL, typed_lines
from kauri.sources.lake import layer_path, read_if_present, replace_table, sanitize_table_name, source_key

CHANNEL_MODEL = "sales.channel_classifier"
REVENUE_MODEL = "sales.revenue_regressor"
DATE_FEATURES = ["order_date", "ship_date"]


def _model_name(base: str, root: str) -> str:
    return f"{base}.{source_key(root)}"


def class_balance_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sales channel, flagging the target as imbalanced above 80%."""
    return prepare.class_balance(typed_lines(spark, root), "channel").select(
        "channel", "row_count", "share", "is_imbalanced")


def infer_feature_types(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type of each typed sales column."""
    return prepare.infer_types(typed_lines(spark, root))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count per typed sales column and whether it is kept."""
    return prepare.non_null_counts(typed_lines(spark, root))


def select_features(spark: SparkSession, root: str, target: str = "channel") -> DataFrame:
    """Model inputs: numeric and date columns as features, the target kept apart."""
    lines = typed_lines(spark, root)
    roles = prepare.feature_roles(lines, target)
    return spark.createDataFrame(roles, "column_name string, role string")


def split_train_test(spark: SparkSession, root: str, target: str = "channel") -> DataFrame:
    """Labelled lines, each marked train or test by a seeded 80/20 split."""
    lines = prepare.typed_lines_with_row_id(spark, root).where(F.col(target).isNotNull())
    return lines.select(*SALES_COLUMNS, prepare.split_column(lines).alias("split"))


def _fitted_imputation(spark: SparkSession, root: str) -> list[prepare.Imputation]:
    """Fill values fitted on all sales lines, of which only the numeric columns are read."""
    lines = prepare.materialized_lines(spark, root, prepare.NUMERIC_FEATURES)
    return prepare.choose_imputation(lines, prepare.NUMERIC_FEATURES)


def imputation_plan(spark: SparkSession, root: str) -> DataFrame:
    """Fill strategy, skew and fitted value for each numeric feature column."""
    return prepare.imputation_table(spark, _fitted_imputation(spark, root))


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with missing numeric features filled by the fitted values."""
    filled = prepare.impute(typed_lines(spark, root), _fitted_imputation(spark, root))
    return filled.select(*SALES_COLUMNS)


def fill_missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with missing order and ship dates set to each column's most frequent date."""
    return prepare.fill_dates(typed_lines(spark, root), DATE_FEATURES).select(*SALES_COLUMNS)


def featurize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each sales line's imputed numeric and date columns as one feature vector."""
    from kauri.ml.search import featurizer
    from pyspark.ml import Pipeline

    prepared = prepare.fill_dates(prepare.impute(typed_lines(spark, root), _fitted_imputation(spark, root)), DATE_FEATURES)
    features = [c for c, role in prepare.feature_roles(prepared, "", keep=("row_id",)) if role == "feature"]
    model = Pipeline(stages=featurizer(prepared, features)).fit(prepared)
    return model.transform(prepared).select("order_number", "features")


def _prepared_split(spark: SparkSession, root: str, target: str) -> tuple[DataFrame, DataFrame, list[str], dict[str, object]]:
    """Train and test rows, the feature list, and a value for nulls in each feature, fitted on the training rows."""
    lines = prepare.materialized_lines(spark, root).where(F.col(target).isNotNull())
    lines = prepare.drop_empty_columns(prepare.apply_inferred_types(lines))
    lines = prepare.sanitize_names(lines)
    split = lines.withColumn("_split", prepare.split_column(lines))
    train = prepare.drop_empty_columns(split.where(F.col("_split") == "train").drop("_split"))
    test = split.where(F.col("_split") == "test").drop("_split")
    features = [c for c, role in prepare.feature_roles(train, target, keep=("row_id",)) if role == "feature"]
    plan = prepare.choose_imputation(train, [c for c in features if c in prepare.NUMERIC_FEATURES])
    whole = {c for c in features if isinstance(train.schema[c].dataType, IntegralType)}
    fills = {p.column: round(p.fill) if p.column in whole else p.fill for p in plan}
    return train, test, features, fills | prepare.date_modes(train, [c for c in features if c in DATE_FEATURES])


def _run_search(spark: SparkSession, root: str, target: str, task: str, model_base: str):
    name = _model_name(model_base, root)
    if task == "classification":
        balance = prepare.class_balance(typed_lines(spark, root), target)
        replace_table(balance, layer_path(spark, "models", f"_class_balance/{sanitize_table_name(name)}"))
    train, test, features, fills = _prepared_split(spark, root, target)
    result = search(train, features, target, task, fills)
    best_metric = max(t.metric for t in result.trials)
    version = register_model(spark, result.best, name, best_metric)
    trials = trials_frame(spark, result).withColumn("model_name", F.lit(name)).withColumn("version", F.lit(version))
    trials.write.mode("append").parquet(layer_path(spark, "models", "_trials"))
    return test, name, version, trials


def automl_classify_channel(spark: SparkSession, root: str) -> DataFrame:
    """Search channel classifiers, save the best, and score held-out lines into a predictions table."""
    test, name, version, _ = _run_search(spark, root, "channel", "classification", CHANNEL_MODEL)
    model = load_model(spark, name, int(version))
    scored = model.transform(test).select("order_number", "channel",
                                          F.col("predicted_label").alias("predicted_channel"))
    return write_predictions(spark, scored, f"{name}.test_predictions")


def automl_regress_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Search revenue regressors, save the best, and score held-out lines into a predictions table."""
    test, name, version, _ = _run_search(spark, root, "total_revenue", "regression", REVENUE_MODEL)
    model = load_model(spark, name, int(version))
    scored = model.transform(test).select("order_number", "total_revenue",
                                          F.col("prediction").cast("double").alias("predicted_revenue"))
    return write_predictions(spark, scored, f"{name}.test_predictions")


def model_trial_results(spark: SparkSession, root: str) -> DataFrame:
    """Trials of the latest channel model search for this source, running one if none exists."""
    name = _model_name(CHANNEL_MODEL, root)
    path = layer_path(spark, "models", "_trials")
    known = read_if_present(spark, path)
    latest = None if known is None else known.where(F.col("model_name") == name).agg(F.max(F.col("version").cast("int"))).first()[0]
    if latest is None:
        _, _, version, _ = _run_search(spark, root, "channel", "classification", CHANNEL_MODEL)
        latest = int(version)
    trials = spark.read.parquet(path).where((F.col("model_name") == name) & (F.col("version").cast("int") == latest))
    return trials.select("trial_id", "model_family", "metric", "is_best")


def score_channel(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Predicted channel of every labelled line. The model brings its own fill values, so whole columns may be empty."""
    return model.transform(lines.where(F.col("channel").isNotNull())).select(
        "order_number", "channel", F.col("predicted_label").alias("predicted_channel"))


def _channel_model(spark: SparkSession, root: str) -> PipelineModel:
    """The latest saved channel model for this source; if there is none yet, one is searched for first."""
    name = _model_name(CHANNEL_MODEL, root)
    try:
        return load_model(spark, name)
    except LookupError:
        _run_search(spark, root, "channel", "classification", CHANNEL_MODEL)
        return load_model(spark, name)


def batch_predict_channel(spark: SparkSession, root: str) -> DataFrame:
    """Score every labelled sales line with the latest saved channel model."""
    scored = score_channel(typed_lines(spark, root), _channel_model(spark, root))
    return write_predictions(spark, scored, f"{_model_name(CHANNEL_MODEL, root)}.batch_predictions")


def confusion_shares(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Lines per pair of true and predicted class, and their shares of either class."""
    pairs = scored.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("lines"))
    return pairs.select("*", *[(F.col("lines") / F.sum("lines").over(W.partitionBy(c))).alias(name) for c, name in (
        (actual, "share_of_channel"), (predicted, "share_of_predicted"))])


def channel_prediction_quality(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted channels of the held-out sales lines, to see which channels the saved model confuses."""
    model = _channel_model(spark, root)
    lines = prepare.typed_lines_with_row_id(spark, root).where(F.col("channel").isNotNull())
    test = lines.where(prepare.split_column(lines) == "test")
    return confusion_shares(score_channel(test, model), "channel", "predicted_channel")


# Reference SQL (DuckDB dialect) for the preparation steps with exact results.
_T = "WITH " + TYPED_LINES_SQL

CLASS_BALANCE_CHANNEL_SQL = _T + """
, c AS (SELECT channel, count(*) AS row_count FROM typed WHERE channel IS NOT NULL GROUP BY 1),
s AS (SELECT channel, row_count, row_count / sum(row_count) OVER () AS share FROM c)
SELECT channel, row_count, share, max(share) OVER () > 0.8 AS is_imbalanced FROM s
"""

DROP_EMPTY_COLUMNS_SQL = _T + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, count({c}) > 0 AS kept FROM typed"
    for c in SALES_COLUMNS)

INFER_FEATURE_TYPES_SQL = _T + "\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, CASE WHEN count({c}) > 0 AND coalesce(bool_and({c} = floor({c})), true) "
     f"THEN 'bigint' ELSE 'double' END AS inferred_type FROM typed"
     if c in ("unit_price", "total_unit_cost", "total_revenue") else
     f"SELECT '{c}' AS column_name, '{t}' AS inferred_type"
     for c, t in zip(SALES_COLUMNS, ["string", "date", "date", "bigint", "string", "string", "string", "bigint",
                                     "bigint", "bigint", "double", "double", "double"])])

SELECT_FEATURES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', '{'target' if c == 'channel' else 'feature'}')"
    for c in SALES_COLUMNS if c not in ("order_number", "currency_code", "warehouse_code")) + \
    ") AS t(column_name, role)"

FILL_MISSING_DATES_SQL = _T + """
, mo AS (SELECT order_date AS d FROM typed WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
ms AS (SELECT ship_date AS d FROM typed WHERE ship_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT order_number, coalesce(order_date, (SELECT d FROM mo)) AS order_date,
       coalesce(ship_date, (SELECT d FROM ms)) AS ship_date, customer_name_index, channel, currency_code,
       warehouse_code, delivery_region_index, product_description_index, order_quantity, unit_price,
       total_unit_cost, total_revenue
FROM typed
"""
