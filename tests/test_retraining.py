"""Tests for drift-triggered retraining, using synthetic passenger data."""

import pytest

from purser.operators.boosting import TreeSettings
from purser.plans.features import build_features
from purser.plans.retraining import retrain_on_drift
from purser.plans.training import TrainingJob
from purser.schemas import MAIN_MODEL
from tests.support import (
    timestamp_at,
    make_constant_model,
    create_df,
    create_snapshot_registry,
    stop_at,
)

JOB = TrainingJob(settings=TreeSettings(n_estimators=1, max_depth=1))
CHAMPION_TABLES = {
    "model_versions": [(MAIN_MODEL, 4, "old", "uri", timestamp_at(0))],
    "stage_events": [(MAIN_MODEL, 4, 1, "Production", None, timestamp_at(0))],
    "run_metrics": [("old", "f1_testing", 0.5, timestamp_at(0))],
    "model_artifacts": [make_constant_model("old", 1.0)],
}


@pytest.fixture
def retrain(spark, tmp_path):
    """Return a registry and a function that runs the retraining job with a given drift threshold.

    The initial load has 40 passengers from one port, and the incremental CSV batch adds 20 from another.
    The fare determines the label.
    """
    registry = create_snapshot_registry(spark, tmp_path, CHAMPION_TABLES)
    source_dfs = [
        create_df(
            spark,
            "passenger_tickets",
            [(str(i), None, 50.0 * (i % 2), None, "H") for i in range(40)],
        ),
        create_df(spark, "passenger_demographics", []),
        create_df(spark, "passenger_outcomes", [(str(i), i % 2) for i in range(60)]),
    ]
    ticket_lines = [
        (1, i, "tickets", timestamp_at(1), f"{i},,{50 * (i % 2)},,V,,")
        for i in range(40, 60)
    ]
    lines_df = create_df(spark, "csv_lines", ticket_lines)
    build_features(registry.warehouse, *source_dfs)
    return (
        registry,
        lambda threshold: retrain_on_drift(
            registry, "launch", source_dfs, lines_df, threshold, JOB
        ).first(),
    )


def test_champion_scores_merged_table_when_drift_is_below_threshold(retrain):
    registry, run_job = retrain
    report = run_job(100.0)
    assert report[2:] == (False, None, None, None, None, 4, 0.5, "skipped", 4, 60, 30)
    assert registry["model_versions"].count() == 1


def test_restart_after_merge_preserves_drift_decision_and_registers_one_version(
    retrain,
):
    registry, run_job = retrain
    with stop_at(registry, "model_versions"):
        run_job(5.0)
    report = run_job(5.0)
    assert report.max_psi > 5 and report[2:] == (
        True,
        5,
        45,
        15,
        1.0,
        4,
        0.5,
        "promoted",
        5,
        60,
        60,
    )
    assert registry["model_versions"].count() == 2
