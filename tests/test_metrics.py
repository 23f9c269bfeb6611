import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, udf

from purser.functions.scores import log_loss
from purser.functions.values import round_metric
from purser.operators.metrics import (
    require_non_empty,
    per_class_report,
    validation_report,
    weighted_metrics,
)
from purser.operators.multiclass import multiclass_metrics
from purser.queries import runs
from tests.support import (
    NAN,
    assert_same_rows,
    create_df,
    get_physical_plan,
    write_table,
)

SCORED_SCHEMA = "split_name string, label int, prediction double"


def scored(spark, split_name, labels, predictions):
    return create_df(
        spark,
        SCORED_SCHEMA,
        [
            (split_name, label, prediction)
            for label, prediction in zip(labels, predictions)
        ],
    )


def test_weighted_metrics_skip_invalid_labels_and_predictions(spark):
    df = scored(spark, "a", [0, 0, 0, 1, 1, 9, None, 1], [0, 1, 1, 1, 1, 1, 1, NAN])
    df = df.union(scored(spark, "b", [0, 0, 0, 1], [0, 0, 0, 0])).union(
        scored(spark, "c", [1], [None])
    )
    assert_same_rows(
        weighted_metrics(df, "label", "prediction", ["split_name"]),
        [("a", 5, 0.8, 0.6, 17 / 30), ("b", 4, 0.5625, 0.75, 9 / 14)],
    )


def test_weighted_metrics_match_mllib(spark):
    df = spark.range(200).selectExpr(
        "int(id % 3 = 0) AS label", "double(id % 7 < 3) AS prediction"
    )
    metric_names = ["weightedPrecision", "weightedRecall", "f1"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metric_names
    ]
    assert_same_rows(weighted_metrics(df, "label", "prediction"), [(200, *expected)])


def test_absent_class_is_reported_with_zeros(spark):
    report = per_class_report(scored(spark, "a", [0, 0], [0, 0]), "label", "prediction")
    assert_same_rows(report, [(0, 2, 2, 2, 1.0, 1.0, 1.0), (1, 0, 0, 0, 0.0, 0.0, 0.0)])


def test_round_metric_rounds_half_to_even(spark):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        0.806: 0.81,
        0.814: 0.81,
        0.575: 0.58,
        0.125 + 5e-10: 0.12,
        0.125 + 5e-9: 0.13,
    }
    df = create_df(spark, "score double", [(score,) for score in cases])
    assert dict(df.select("score", round_metric(col("score"))).collect()) == cases


def test_validation_report_includes_only_training_and_testing_splits(spark):
    df = scored(spark, "testing", [0, 1], [0, 0]).union(
        scored(spark, "Training", [1], [1])
    )
    expected = [
        ("precision_testing", 0.25),
        ("recall_testing", 0.5),
        ("f1_testing", 0.33),
    ]
    assert_same_rows(validation_report(df, "label", "prediction"), expected)


def test_log_loss_of_extreme_margins_is_finite(spark):
    df = create_df(
        spark, "label int, margin double", [(1, 0.0), (0, 2000.0), (1, 2000.0)]
    )
    assert_same_rows(
        df.select(log_loss(col("label"), col("margin"))),
        [(np.log(2),), (2000.0,), (0.0,)],
    )


def test_require_non_empty_raises_on_empty_table(spark):
    assert require_non_empty(spark.range(3), "three") == 3
    with pytest.raises(ValueError, match="none holds no rows"):
        require_non_empty(spark.range(0), "none")


def test_bootstrap_standard_error_matches_row_resampling(spark, tmp_path):
    pairs_by_run = {
        "mixed": [(1, 1)] * 30 + [(0, 1)] * 8 + [(1, 0)] * 12 + [(0, 0)] * 40,
        "tiny": [(1, 1), (0, 1), (0, 0)],
        "perfect": [(1, 1), (0, 0), (0, 0)],
        "single": [(1, 0)],
    }
    rows = [
        (run_id, None, "testing", label, float(prediction))
        for run_id, pairs in pairs_by_run.items()
        for label, prediction in pairs
    ]
    ignored_rows = [
        ("mixed", None, "training", 1, 0.0),
        ("odd", None, "testing", 9, NAN),
    ]
    write_table(tmp_path, "run_predictions", rows + ignored_rows)

    def weighted_f1(labels, predictions):
        total = 0
        for cls in (0, 1):
            support = (labels == cls).sum(axis=1)
            n_predicted = (predictions == cls).sum(axis=1)
            total += (
                support
                * 2
                * ((labels == cls) & (predictions == cls)).sum(axis=1)
                / np.maximum(support + n_predicted, 1)
            )
        return total / labels.shape[1]

    report = {
        row.run_id: row for row in runs.bootstrap_f1_error(spark, tmp_path).collect()
    }
    assert (
        report.keys() == pairs_by_run.keys() and report["perfect"].standard_error == 0
    )
    for run_id, pairs in pairs_by_run.items():
        resamples = np.random.default_rng(1).choice(
            np.array(pairs), (20_000, len(pairs))
        )
        assert report[run_id].n_rows == len(pairs)
        expected = weighted_f1(resamples[..., 0], resamples[..., 1]).std()
        assert report[run_id].standard_error == pytest.approx(expected, rel=0.08)


@pytest.mark.parametrize("measure", [weighted_metrics, multiclass_metrics])
def test_metrics_evaluate_prediction_udf_once_per_row(spark, measure):
    predict_udf = udf(lambda i: [0.0, 1.0, None, float("nan")][i % 4], "double")
    scored_df = spark.range(8).select(
        "*", (col("id") % 2).alias("label"), predict_udf("id").alias("prediction")
    )
    metrics = measure(scored_df, "label", "prediction", ["id"])
    assert get_physical_plan(metrics).count("EvalPython") == 1
    assert_same_rows(
        metrics.select("id", "n_rows", "f1_score"), [(i, 1, 1.0) for i in (0, 1, 4, 5)]
    )
