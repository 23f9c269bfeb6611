"""Model registry queries, and jobs that register and promote model versions."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan

from purser.operators import promotion, versions
from purser.operators.versions import VERSION_KEYS
from purser.plans import release
from purser.plans.release import DEFAULT_METRIC
from purser.queries.inputs import (
    scored_versions,
    create_scratch_registry,
    staged_versions,
)
from purser.sources.datasets import Dataset


def register_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register a version for each finished run that has none, and return the new versions."""
    registry = create_scratch_registry(spark, folder)
    return release.register_versions(registry, registry["training_runs"]).drop(
        "created_at"
    )


def current_version_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version with its current stage and latest description."""
    return staged_versions(Dataset(spark, folder)).select(
        *VERSION_KEYS, "run_id", "stage", "description", "n_events"
    )


def resolve_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Production version and run that scoring should load for each model."""
    production_df = versions.resolve_stage(staged_versions(Dataset(spark, folder)))
    return production_df.withColumnRenamed("n_in_stage", "n_in_production")


def version_metrics(
    spark: SparkSession, folder: str, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Return each version's logged value of ``metric`` (one of the six validation metrics) and whether it exists."""
    tables = Dataset(spark, folder)
    return versions.version_metrics(
        tables["model_versions"], tables["run_metrics"], metric
    ).select(
        *VERSION_KEYS,
        "run_id",
        col("score").alias("metric_value"),
        col("score").isNotNull().alias("found")
    )


def decide_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the promotion decision for each model's latest version, if pending, without recording it."""
    promotion_inputs = release.load_promotion_inputs(
        Dataset(spark, folder), DEFAULT_METRIC
    )
    return promotion.decide_promotion(promotion_inputs).select(
        *VERSION_KEYS, *promotion.DECISION_COLUMN_TYPES
    )


def apply_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending promotion decisions and return each version's stage before and after."""
    registry = create_scratch_registry(spark, folder)
    before_df = staged_versions(registry).select(
        *VERSION_KEYS, col("stage").alias("stage_before")
    )
    release.apply_promotion(registry)
    return before_df.join(
        staged_versions(registry).select(
            *VERSION_KEYS, col("stage").alias("stage_after")
        ),
        VERSION_KEYS,
    )


def promotion_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending promotion decisions and return the audit notes stored with their versions."""
    registry = create_scratch_registry(spark, folder)
    release.apply_promotion(registry)
    was_compared = col("outcome").isin("promoted", "rejected").alias("compared")
    return (
        registry["stage_events"]
        .dropna(subset="outcome")
        .select(*VERSION_KEYS, "outcome", was_compared, "description")
    )


def promotion_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Process all pending versions in order and return the decision and final stage of each."""
    registry = create_scratch_registry(spark, folder)
    decisions_df = release.clear_backlog(registry, "backlog")
    return decisions_df.join(staged_versions(registry), VERSION_KEYS).select(
        *VERSION_KEYS, "champion_version", "outcome", col("stage").alias("final_stage")
    )


def release_evaluated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Release each model's latest evaluated run, from its predictions through to a recorded promotion decision."""
    predictions_df = Dataset(spark, folder)["run_predictions"]
    return release.release_evaluated_runs(
        create_scratch_registry(spark, folder), predictions_df, uuid4().hex
    ).select(
        "model_name",
        "run_id",
        "version_no",
        "candidate_score",
        "champion_version",
        "champion_score",
        "outcome",
        "production_version",
    )


def promotion_replay_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the promotion history under each of the three test metrics and return each model's resulting champion."""
    tables = Dataset(spark, folder)
    metric_names = ["precision_testing", "recall_testing", "f1_testing"]
    return promotion.replay_history(
        tables["model_versions"],
        tables["run_metrics"],
        tables["training_runs"],
        metric_names,
    )


def rollback_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous Production version to roll back to for each model in Production."""
    return versions.rollback_targets(scored_versions(Dataset(spark, folder)))


def roll_back_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back each release whose logged score is below its rollback target's, and return the stage events."""
    is_regression = (col("current_score") < col("target_score")) & ~isnan(
        "target_score"
    )
    return release.roll_back(
        create_scratch_registry(spark, folder), is_regression, uuid4().hex
    )


def production_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods each version spent in Production, for auditing past predictions."""
    return versions.production_periods(Dataset(spark, folder)["stage_events"])


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report registry integrity issues that would cause failures or incorrect results in training and scoring."""
    tables = Dataset(spark, folder)
    return versions.audit_registry(
        tables["model_versions"],
        tables["stage_events"],
        tables["run_metrics"],
        tables["training_runs"],
    )
