"""Tests for model fitting and the training job, using a small churn dataset instead of passenger data."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from purser.operators import boosting
from purser.operators.boosting import (
    LEAF_STEPS,
    TrainingSet,
    TreeSettings,
    fit_classifier,
)
from purser.operators.features import count_cells, labelled
from purser.operators.model import margins
from purser.operators.scoring import score
from purser.operators.search import SearchSpace, propose_trials
from purser.operators.validation import (
    Holdout,
    cross_validate,
    find_early_stopping_point,
)
from purser.plans.release import register_versions
from purser.plans.scoring import load_production, score_production
from purser.plans.training import TrainingJob, train_and_promote, train_per_segment
from purser.plans.tuning import adaptive_search, grid_search
from purser.schemas import Roles
from purser.sources.registry import Registry
from purser.sources.warehouse import Warehouse
from tests.support import NAN, create_df, to_sorted_rows, stop_at, reference_margin

ROLES = Roles(
    "customer",
    "churned",
    categorical=("plan",),
    numeric=("months",),
    binary=("complained",),
)
JOB = TrainingJob(
    "churn", settings=TreeSettings(n_estimators=2, max_depth=3), roles=ROLES
)
SCHEMA = "customer int, plan string, months double, complained boolean, churned int"


def customers(spark, noise=0.0):
    """Generate customers who churn if their plan name is empty, or if they are new and have complained.

    ``noise`` is the probability of flipping a label. Two extra rows have no valid label.
    """
    rng = random.Random(1)
    rows = []
    for customer_id in range(400):
        plan = rng.choice(["basic", "it's ${x}\n", "", None])
        months = rng.choice([1.0, 2.0, 9.0, 9.0, 9.0, 30.0, math.inf, None, NAN])
        complained = rng.choice([True, False, None])
        churned = (plan == "" or (months in (1.0, 2.0) and bool(complained))) != (
            rng.random() < noise
        )
        rows.append((customer_id, plan, months, complained, int(churned)))
    return create_df(
        spark,
        SCHEMA,
        [
            *rows,
            (None, "unlabelled", 1.0, True, None),
            (None, "unlabelled", 1.0, True, 9),
        ],
    )


def test_exported_trees_match_fitted_model(spark):
    df = customers(spark, noise=0.2)
    training_set = TrainingSet(count_cells(labelled(df, ROLES), ROLES), ROLES)
    fitted_model = training_set.boost(TreeSettings(n_estimators=4, max_depth=4))
    exported_model = training_set.export(fitted_model)
    assert "unlabelled" not in exported_model.categories[
        "plan"
    ] and exported_model.fills == {"months": 9.0}

    vectors_df = training_set.preprocessor.vectors(
        df.withColumn("margin", margins([exported_model])[0]), ["margin"]
    )
    for row in fitted_model.transform(vectors_df).collect():
        assert row.margin == pytest.approx(
            math.log(row.probability[1] / row.probability[0]), abs=2 / LEAF_STEPS
        )


def test_holdout_rows_do_not_leak_into_preprocessing(spark):
    train_rows = [
        (None, "basic", 1.0, None, 0, "training"),
        (None, "gold", 1.0, None, 1, "training"),
    ]
    test_rows = [(None, "secret", 50.0, None, 1, "testing")] * 9
    holdout = Holdout(
        create_df(spark, f"{SCHEMA}, split_name string", train_rows + test_rows), ROLES
    )
    preprocessor = holdout.training_side().preprocessor
    assert preprocessor.fills == {"months": 1.0}
    assert to_sorted_rows(preprocessor.vocabulary.select("category")) == [
        ("basic",),
        ("gold",),
    ]
    assert holdout.all_sides().preprocessor.fills == {"months": 50.0}


def create_high_cardinality_cells(spark):
    """Create weighted rows with 1,200 uninformative accounts and a rare plan (<0.1% by weight) that determines the label."""
    return spark.range(1_200).selectExpr(
        "if(id < 3, 'rare', 'common') AS plan",
        "id AS account",
        "int(id < 3) AS churned",
        "if(id < 3, 1L, 50L) AS weight",
    )


def test_large_vocabulary_keeps_all_categories_and_learns_rare_category(spark):
    cells_df = create_high_cardinality_cells(spark)
    roles = Roles("customer", "churned", categorical=("plan", "account"))
    training_set = TrainingSet(cells_df, roles)
    assert training_set.preprocessor.n_slots == 2 + 1_200
    assert (
        score(training_set.fit(TreeSettings(1, 1)), cells_df, roles)
        .filter("predictions != churned")
        .isEmpty()
    )


def test_oversized_vocabulary_raises_error_with_column_name(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_SLOTS", 1_000)
    with pytest.raises(ValueError, match="account has 1200 categories"):
        TrainingSet(
            create_high_cardinality_cells(spark),
            Roles("customer", "churned", categorical=("plan", "account")),
        )


@pytest.mark.parametrize("n_cells", [2_000_000, 20_000_000])
def test_fit_partition_count_scales_to_bound_partition_size(spark, n_cells):
    n_partitions = boosting.compute_fit_partitions(
        spark.range(n_cells), ROLES, n_slots=60
    )
    assert (
        50_000 < n_cells / n_partitions <= 120_000
        and n_partitions % spark.sparkContext.defaultParallelism == 0
    )


def test_fit_without_labels_raises_error(spark):
    with pytest.raises(ValueError, match="no rows with churned 0 or 1"):
        fit_classifier(customers(spark).filter("customer IS NULL"), ROLES)


def test_best_version_is_promoted_and_used_for_scoring_in_new_session(spark, registry):
    warehouse = registry.warehouse
    decisions = []
    for launch_no, noise in enumerate([0.0, 0.4, 0.0]):
        warehouse.overwrite(customers(spark, noise), "customers")
        decisions.append(
            train_and_promote(registry, str(launch_no), JOB, "customers").first()
        )
    assert [
        (row.version_no, row.outcome, row.production_version) for row in decisions
    ] == [
        (1, "first", 1),
        (2, "rejected", 1),
        (3, "promoted", 3),
    ]
    assert (
        decisions[0].n_training,
        decisions[0].n_testing,
        decisions[0].f1_testing,
    ) == (300, 100, 1.0)
    entries_df = registry["registry_entries"].select("kind", "name")
    assert to_sorted_rows(entries_df) == [
        ("experiment", JOB.experiment),
        ("model", "churn"),
    ]

    new_session_registry = Registry(Warehouse(spark.newSession(), warehouse.root))
    assert (
        score_production(
            new_session_registry,
            "churn",
            "customers",
            "churn_risk",
            check=True,
            roles=ROLES,
        ).version_no
        == 3
    )
    predictions_df = warehouse.read("churn_risk")
    assert predictions_df.filter("predictions IN (0, 1)").count() == 402
    assert labelled(predictions_df, ROLES).filter("predictions != churned").isEmpty()


def test_training_job_is_idempotent_after_failure_at_each_step(spark, registry):
    registry.warehouse.overwrite(customers(spark), "customers")
    for table in ("training_runs", "model_versions", "stage_events"):
        with stop_at(registry, table):
            train_and_promote(registry, "launch", JOB, "customers")
    result, rerun_result = (
        train_and_promote(registry, "launch", JOB, "customers").collect()
        for _ in range(2)
    )
    assert result == rerun_result and [row.outcome for row in result] == ["first"]
    assert [
        registry[table].count()
        for table in ("training_runs", "model_versions", "stage_events")
    ] == [1, 1, 1]
    assert load_production(registry, "churn", ROLES).run_id == result[0].run_id


def test_skips_segments_without_both_classes(spark, registry):
    job = replace(JOB, model_name="churn_", compare=False)
    df = customers(spark)
    releases = train_per_segment(
        registry, "launch", df, "plan", ["basic", "", "absent"], job
    ).collect()
    assert [(row.plan, row.model_name, row.outcome) for row in releases] == [
        ("basic", "churn_basic", "forced")
    ]
    assert (
        releases[0].n_training + releases[0].n_testing
        == df.filter(col("plan") == "basic").count()
    )


def test_cross_validation_predictions_are_out_of_fold(spark):
    # Each customer has a unique category, so a model can memorize its training rows but cannot generalize.
    df = create_df(
        spark,
        SCHEMA,
        [(i, f"plan {i}", None, None, int(i < 4)) for i in range(16)] + [(None,) * 5],
    )
    settings = TreeSettings(n_estimators=1, max_depth=5)
    assert (
        score(fit_classifier(df, ROLES, settings), df, ROLES)
        .filter("predictions = 1")
        .count()
        == 4
    )
    predictions_df = cross_validate(df, ROLES, settings, n_folds=2)
    assert to_sorted_rows(predictions_df.groupBy("fold_no", "predictions").count()) == [
        (1, 0.0, 8),
        (2, 0.0, 8),
    ]


def test_loss_curves_match_mean_per_row_log_loss(spark):
    holdout = Holdout.draw(customers(spark, noise=0.2), ROLES)
    model = holdout.training_side().fit(JOB.settings)
    rows = holdout.rows.toArrow().to_pylist()
    for split_name, curve in holdout.loss_curves(model).items():
        for n_trees, loss in enumerate(curve, 1):
            truncated_model, split_rows = model.first_trees(n_trees), [
                row for row in rows if row["split_name"] == split_name
            ]
            likelihoods = [
                1
                / (
                    1
                    + math.exp(
                        reference_margin(truncated_model, row) * (-1) ** row["churned"]
                    )
                )
                for row in split_rows
            ]
            assert loss == pytest.approx(-np.log(likelihoods).mean())


def test_searches_log_every_trial_and_save_only_the_best_model(spark, registry):
    df = customers(spark)
    grid_trials = grid_search(
        registry, df, tree_counts=[2, 1], depths=[3, 1], roles=ROLES, experiment="/grid"
    ).collect()
    assert [
        (row.n_estimators, row.max_depth, row.f1_testing)
        for row in grid_trials
        if row.is_best
    ] == [(1, 3, 1.0)]
    space = SearchSpace(depths=(1, 3), max_trees=2)
    adaptive_trials = adaptive_search(
        registry, df, waves=[2, 1], space=space, roles=ROLES, experiment="/adaptive"
    ).collect()

    runs_df = registry["training_runs"].join(
        registry["run_metrics"].filter("metric_name = 'f1_testing'"), "run_id"
    )
    expected = [("/grid", row.n_estimators, row.max_depth) for row in grid_trials]
    expected += [
        ("/adaptive", row.n_estimators, row.max_depth) for row in adaptive_trials
    ]
    assert len(expected) == 7 and to_sorted_rows(
        runs_df.select("experiment", "params.*")
    ) == sorted(expected)
    assert to_sorted_rows(registry["model_artifacts"].select("run_id")) == [
        (row.run_id,) for row in adaptive_trials if row.is_best
    ]
    assert register_versions(registry, registry["training_runs"]).isEmpty()


def test_early_stopping_patience_counts_from_first_minimum_loss():
    assert find_early_stopping_point([5, 4, 4, 6, 3], patience=2) == (2, 4)
    assert find_early_stopping_point([5, 4, 5, 3, 4], patience=2) == (4, 5)


def test_search_converges_without_duplicate_trials():
    space = SearchSpace()
    rng = np.random.default_rng(0)
    losses = {}
    for _ in range(6):
        for settings in propose_trials(space, losses, 4, rng):
            assert settings not in losses
            losses[settings] = math.dist(space.point_of(settings), (0.8, 0.2))
    loss_history = list(losses.values())
    assert (
        np.mean(loss_history[-8:]) < np.mean(loss_history[:4]) / 2
        and min(loss_history) < 0.1
    )
