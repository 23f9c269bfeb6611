"""Tests for warm-start boosting of binary and multiclass models."""

import random
from dataclasses import replace

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col

from purser.operators.boosting import TreeSettings
from purser.operators.features import labelled
from purser.operators.model import Node, TreeModel
from purser.operators.multiclass import (
    MulticlassModel,
    fit_multiclass,
    multiclass_metrics,
)
from purser.plans.multiclass import train_multiclass
from purser.plans.runs import load_model
from purser.plans.scoring import score_production
from purser.plans.training import continue_training, train_and_promote
from tests.support import assert_same_rows, create_df, stop_at
from tests.test_training import JOB, ROLES, customers


def test_interrupted_job_resumes_from_original_base_version(spark, registry):
    registry.warehouse.overwrite(customers(spark, noise=0.1), "customers")
    with pytest.raises(LookupError, match="no version in Production"):
        continue_training(registry, "more", JOB, "customers")
    initial = train_and_promote(registry, "first", JOB, "customers").first()
    with stop_at(registry, "training_runs"):
        continue_training(registry, "more", JOB, "customers")
    train_and_promote(
        registry,
        "meanwhile",
        replace(JOB, compare=False, settings=TreeSettings(1, 1)),
        "customers",
    )
    decision, rerun = (
        continue_training(registry, "more", JOB, "customers").first() for _ in range(2)
    )
    assert decision == rerun and (
        initial.version_no,
        decision.version_no,
        decision.outcome,
    ) == (1, 3, "promoted")
    extended = load_model(registry, decision.run_id, ROLES)
    assert list(extended.trees) == [1, 2, 3, 4] and extended.first_trees(
        2
    ) == load_model(registry, initial.run_id, ROLES)


def test_multiclass_metrics_match_mllib(spark):
    rng = random.Random(1)
    rows = [
        (i % 2, float(rng.randrange(5)), float(rng.randrange(1, 7)), rng.randint(1, 3))
        for i in range(300)
    ]
    scored_df = create_df(
        spark,
        "side int, label double, prediction double, n bigint",
        [*rows, (0, None, 1.0, 9)],
    )
    for actual in multiclass_metrics(
        scored_df, "label", "prediction", ["side"], "n"
    ).collect():
        group_df = scored_df.dropna().filter(col("side") == actual.side)
        metrics = ("weightedPrecision", "weightedRecall", "f1")
        expected = [
            MulticlassClassificationEvaluator(metricName=name, weightCol="n").evaluate(
                group_df
            )
            for name in metrics
        ]
        assert actual[2:] == pytest.approx(expected, abs=1e-12)


def test_multiclass_model_is_trained_logged_and_reloaded(spark, registry):
    label_expr = "if(customer IS NULL, 9, if(plan = '', 7, if(complained, 3, int(plan <=> 'basic'))))"
    registry.warehouse.overwrite(
        customers(spark).selectExpr("*", f"{label_expr} AS kind"), "customers"
    )
    roles = replace(ROLES, label="kind")
    run, scored_df = train_multiclass(
        registry, roles, [7, 0, 3, 1], "customers", TreeSettings(2, 3)
    )
    assert (
        scored_df.count() == 400
        and scored_df.filter(
            "kind != predicted_class OR abs(f1_score - 1) > 1e-12"
        ).isEmpty()
    )
    assert [row.metric_value for row in registry["run_metrics"].collect()] == [1.0] * 6
    rescored_df = load_model(registry, run.run_id, roles).classify(
        scored_df.select(roles.key, *roles.inputs)
    )
    assert_same_rows(rescored_df, scored_df.select(*rescored_df.columns))
    with pytest.raises(ValueError, match="also be an input"):
        fit_multiclass(scored_df, replace(ROLES, label="plan"), ["", "basic"])


def test_model_with_string_labels_is_promoted_warm_started_and_scored(spark, registry):
    tier_expr = "if(customer IS NULL, 'unknown', if(plan = '', 'gold', if(complained, 'tin', 'iron')))"
    registry.warehouse.overwrite(
        customers(spark).selectExpr("*", f"{tier_expr} AS tier"), "customers"
    )
    roles = replace(ROLES, label="tier")
    job = replace(
        JOB, roles=roles, classes=("tin", "gold", "iron"), settings=TreeSettings(1, 2)
    )
    initial = train_and_promote(registry, "first", job, "customers").first()
    assert (
        initial.outcome,
        initial.n_training,
        initial.n_testing,
        initial.f1_testing,
    ) == ("first", 300, 100, 1.0)
    assert (
        continue_training(registry, "more", job, "customers").first().outcome
        == "promoted"
    )

    base_model = load_model(registry, initial.run_id)
    extended = score_production(
        registry, "churn", "customers", "tiers", roles=roles
    ).model.per_class
    assert [model.first_trees(1) for model in extended] == base_model.per_class and {
        len(model.trees) for model in extended
    } == {2}
    misclassified_df = registry.warehouse.read("tiers").filter(
        "NOT predictions <=> tier"
    )
    assert_same_rows(misclassified_df.select("tier"), [("unknown",)] * 2)
    with pytest.raises(ValueError, match="cannot be continued"):
        fit_multiclass(misclassified_df, roles, sorted(job.classes), start=base_model)


def test_classify_breaks_ties_by_class_order_and_handles_large_margins(spark):
    class_models = [
        TreeModel({1: {1: Node(leaf_value=margin)}}, {})
        for margin in (-900.0, 900.0, 900.0)
    ]
    assert MulticlassModel(["a", "c", "b"], class_models).classify(
        spark.range(1)
    ).first() == (0, [0.0, 0.5, 0.5], "c")


def test_multiclass_evaluation_scores_distinct_rows_and_weights_by_count(
    spark, registry, monkeypatch
):
    feature_exprs = ["string(id % 2) AS plan", "1D AS months", "true AS complained"]
    df = spark.range(600).selectExpr(
        "id AS customer", *feature_exprs, "id % 2 + id % 7 DIV 6 AS kind"
    )
    registry.warehouse.overwrite(df, "customers")
    classify = MulticlassModel.classify
    input_counts = []
    monkeypatch.setattr(
        MulticlassModel,
        "classify",
        lambda *args: input_counts.append(args[1].count()) or classify(*args),
    )
    _, scored_df = train_multiclass(
        registry,
        replace(ROLES, label="kind"),
        [0, 1, 2],
        "customers",
        TreeSettings(1, 2),
    )
    assert input_counts == [8, 600]
    metrics_df = multiclass_metrics(
        scored_df, "kind", "predicted_class", ["split_name"]
    )
    expected = dict(metrics_df.select("split_name", "f1_score").collect())
    assert dict(
        scored_df.select("split_name", "f1_score").distinct().collect()
    ) == pytest.approx(expected, abs=1e-12)
