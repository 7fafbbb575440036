"""Feature preparation against brute-force pandas, and model jobs on held-out rows."""

from __future__ import annotations

import datetime as dt
import statistics
import time

import pytest
from pyspark.sql import functions as F

from kauri.ml import jobs, prepare
from kauri.plans.star import typed_lines


@pytest.fixture(scope="module")
def lines_pdf(spark, medium_root):
    return typed_lines(spark, medium_root).toPandas()


def test_class_balance_matches_counts(spark, medium_root, lines_pdf):
    got = {r["channel"]: (r["row_count"], r["share"], r["is_imbalanced"])
           for r in jobs.class_balance_channel(spark, medium_root).collect()}
    counts = lines_pdf["channel"].dropna().value_counts()
    assert set(got) == set(counts.index)
    for k, n in counts.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / counts.sum())
        assert got[k][2] is bool(counts.max() / counts.sum() > 0.8)


def test_largest_class_of_exactly_eighty_percent_is_balanced(spark):
    df = spark.createDataFrame([("a",)] * 8 + [("b",)] * 2, "c string")
    assert not any(r["is_imbalanced"] for r in prepare.class_balance(df, "c").collect())


def test_type_inference_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, 1.5, None, "x"), (2.0, None, None, "1")], "a double, b double, c double, d string")
    assert {r[0]: r[1] for r in prepare.infer_types(df).collect()} == \
        {"a": "bigint", "b": "double", "c": "double", "d": "string"}
    counts = {r["column_name"]: (r["non_null_count"], r["kept"]) for r in prepare.non_null_counts(df).collect()}
    assert counts == {"a": (2, True), "b": (1, True), "c": (0, False), "d": (2, True)}


def test_feature_selection_keeps_target_and_typed_columns(spark, medium_root):
    got = {r["column_name"]: r["role"] for r in jobs.select_features(spark, medium_root).collect()}
    assert got["channel"] == "target"
    assert {c for c, r in got.items() if r == "feature"} == {
        "order_date", "ship_date", "customer_name_index", "delivery_region_index", "product_description_index",
        "order_quantity", "unit_price", "total_unit_cost", "total_revenue"}


def test_split_is_repeatable_and_close_to_eighty_twenty(spark, medium_root):
    a = jobs.split_train_test(spark, medium_root)
    b = jobs.split_train_test(spark, medium_root)
    assert a.exceptAll(b).count() == 0
    share = a.select(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
    assert a.where(F.col("channel").isNull()).count() == 0


def test_split_is_not_worked_out_again_in_every_pass(spark):
    passes = spark.sparkContext.accumulator(0)

    def count(batches):
        passes.add(1)
        yield from batches

    rows = spark.range(0, 1000, 1, 1).withColumnRenamed("id", "row_id").mapInArrow(count, "row_id long")
    split = rows.select(prepare.split_column(rows).alias("split"))
    before = passes.value
    assert split.where("split = 'test'").count() == 200
    assert passes.value == before + 1


def test_small_skewed_column_takes_the_median(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 2, 2, 3, 6]], "x double")
    (plan,) = prepare.choose_imputation(df, ["x"])
    assert plan.strategy == "median" and plan.skew > 1 and plan.fill == 2.0
    assert prepare.mode_value(df, "x") == 1.0


@pytest.mark.parametrize("values", [
    [7.0], [1.0, 2.0], [5.0] * 400 + [9.0] * 400, [float(v * v % 1009) for v in range(3000)],
    [-1e300, 1e300] + [float(v) for v in range(501)], [0.0] * 999 + [float(v) for v in range(1000)],
], ids=["one", "two", "two values", "many", "far apart", "half equal"])
def test_median_is_exact_when_its_range_is_narrowed(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    assert prepare.exact_median(df, "x", accuracy=20) == statistics.median(values)


def test_imputation_plan_matches_pandas(spark, medium_root, lines_pdf):
    got = {r["column_name"]: r for r in jobs.imputation_plan(spark, medium_root).collect()}
    for c in prepare.NUMERIC_FEATURES:
        s = lines_pdf[c].dropna().astype(float)
        skew = 0.0 if s.nunique() == 1 else float(s.skew())
        assert got[c]["skew"] == pytest.approx(skew, rel=1e-6, abs=1e-9)
        expected = float(s.mean()) if skew <= 1 else float(s.median())
        assert got[c]["strategy"] == ("mean" if skew <= 1 else "median")
        assert float(got[c]["fill_value"]) == pytest.approx(expected, rel=1e-9)


def test_imputed_and_date_filled_lines(spark, medium_root, lines_pdf):
    filled = jobs.impute_features(spark, medium_root)
    assert filled.count() == len(lines_pdf)
    nulls = filled.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in prepare.NUMERIC_FEATURES]).first()
    assert all(v == 0 for v in nulls)
    dates = jobs.fill_missing_dates(spark, medium_root)
    for c in ("order_date", "ship_date"):
        counts = lines_pdf[c].dropna().value_counts()
        mode = min(d for d, n in counts.items() if n == counts.max())
        got = dates.where(F.col(c).isNotNull()).count()
        assert got == len(lines_pdf)
        extra = dates.where(F.col(c) == mode).count() - counts[mode]
        assert extra == lines_pdf[c].isna().sum()


def test_channel_classifier_beats_the_majority_class(spark, medium_root):
    out = jobs.automl_classify_channel(spark, medium_root)
    pdf = out.toPandas()
    split = jobs.split_train_test(spark, medium_root).toPandas()
    train_classes = set(split.loc[split["split"] == "train", "channel"])
    majority = split.loc[split["split"] == "train", "channel"].value_counts().idxmax()
    assert abs(len(pdf) / len(split) - 0.2) <= 0.01
    assert set(pdf["predicted_channel"]) <= train_classes
    accuracy = (pdf["channel"] == pdf["predicted_channel"]).mean()
    assert accuracy >= (pdf["channel"] == majority).mean()
    trials = jobs.model_trial_results(spark, medium_root).toPandas()
    assert 1 <= len(trials) <= 10 and trials["is_best"].sum() == 1
    assert trials.loc[trials["is_best"], "metric"].iloc[0] == trials["metric"].max()
    quality = jobs.channel_prediction_quality(spark, medium_root).toPandas()
    assert quality["lines"].sum() == len(pdf)
    assert dict(quality.set_index(["channel", "predicted_channel"])["lines"]) == dict(pdf.groupby(["channel", "predicted_channel"]).size())
    assert quality.groupby("channel")["share_of_channel"].sum().tolist() == pytest.approx([1.0] * pdf["channel"].nunique())
    assert quality.groupby("predicted_channel")["share_of_predicted"].sum().tolist() == pytest.approx([1.0] * pdf["predicted_channel"].nunique())
    first = jobs.batch_predict_channel(spark, medium_root).toPandas()
    again = jobs.batch_predict_channel(spark, medium_root).toPandas()
    key = ["order_number", "channel", "predicted_channel"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


def test_revenue_regressor_explains_half_the_variance(spark, medium_root):
    pdf = jobs.automl_regress_revenue(spark, medium_root).toPandas()
    assert pdf["predicted_revenue"].notna().all()
    y, p = pdf["total_revenue"], pdf["predicted_revenue"]
    r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= 0.5


def test_featurized_orders_have_one_vector_per_line(spark, small_root):
    out = jobs.featurize_orders(spark, small_root)
    n = out.count()
    assert n == typed_lines(spark, small_root).count()
    assert out.where(F.col("features").isNull()).count() == 0


def test_no_row_is_dropped_by_scoring(spark, medium_root):
    lines = typed_lines(spark, medium_root).where(F.col("channel").isNotNull()).count()
    assert jobs.batch_predict_channel(spark, medium_root).count() == lines


@pytest.mark.parametrize("name", ["class_balance_channel", "drop_empty_columns", "infer_feature_types",
                                  "select_features", "fill_missing_dates"])
def test_preparation_matches_reference_sql(spark, medium_root, name):
    from oracle import assert_same_rows
    assert_same_rows(getattr(jobs, name)(spark, medium_root), getattr(jobs, f"{name.upper()}_SQL"), medium_root)


def test_training_lines_are_not_stored_twice(spark, small_root, monkeypatch):
    class Seen(Exception):
        pass

    def search(train, *_):
        assert not train.is_cached
        raise Seen

    monkeypatch.setattr(jobs, "search", search)
    with pytest.raises(Seen):
        jobs.automl_classify_channel(spark, small_root)
