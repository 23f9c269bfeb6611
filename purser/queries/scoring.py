"""Batch scoring jobs and model diagnostics that apply saved models to the feature rows."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from purser.functions.python_models import load_priority_rule
from purser.operators import diagnostics
from purser.operators.features import count_cells, labelled
from purser.operators.python_models import MajorityEstimator
from purser.operators.scoring import score_with_udf, join_artifacts
from purser.operators.versions import VERSION_KEYS, max_version_where, in_production
from purser.plans import challenges
from purser.plans.features import build_bucketed_features, build_features
from purser.plans.history import ScoringHistory, days_between
from purser.plans.scoring import (
    load_production,
    run_release_check,
    score_all_models,
    score_bucketed,
    score_production,
)
from purser.plans.training import release_python_model
from purser.queries.inputs import (
    create_bucketed_sources,
    loaded_features,
    load_passenger_sources,
    scored_versions,
    create_scratch_registry,
    staged_versions,
)
from purser.schemas import PREDICTIONS_TABLE
from purser.sources.datasets import Dataset

# First and last daily batch dates covered by the prediction log, and the next batch date.
FIRST_DAY = date(2025, 6, 2)
LAST_DAY = date(2025, 6, 30)
NEXT_DAY = date(2025, 7, 1)


def _build_scoring_history(spark: SparkSession, folder: str) -> ScoringHistory:
    history = ScoringHistory(create_scratch_registry(spark, folder))
    history.start_from_log(Dataset(spark, folder)["prediction_log"])
    return history


def score_production_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score with the main model's Production version and return the predictions table."""
    registry = create_scratch_registry(spark, folder)
    build_features(registry.warehouse, *load_passenger_sources(spark, folder))
    score_production(registry)
    return registry.warehouse.read(PREDICTIONS_TABLE)


def score_bucketed_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog's predictions table from bucketed sources without a shuffle, preserving their bucketing."""
    tables = create_bucketed_sources(spark, folder)
    build_bucketed_features(tables)
    score_bucketed(create_scratch_registry(spark, folder), tables)
    return tables.read(PREDICTIONS_TABLE)


def score_release_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run scoring as a release smoke test and return the written row counts. Fail if the result is empty."""
    registry = create_scratch_registry(spark, folder)
    build_features(registry.warehouse, *load_passenger_sources(spark, folder))
    return run_release_check(registry)


def score_daily_append_job(
    spark: SparkSession, folder: str, batch_date: date = NEXT_DAY
) -> DataFrame:
    """Score one daily batch and return the main model's full prediction history."""
    history = _build_scoring_history(spark, folder)
    history.score_day(loaded_features(spark, folder), batch_date)
    return history.read()


def score_unscored_passengers(
    spark: SparkSession, folder: str, batch_date: date = NEXT_DAY
) -> DataFrame:
    """Score passengers with no valid prediction from the main model and return the new predictions."""
    new_predictions_df = _build_scoring_history(spark, folder).score_unscored(
        loaded_features(spark, folder), batch_date
    )
    return new_predictions_df.select("passenger_id", "version_no", "prediction")


def score_missed_days(
    spark: SparkSession, folder: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backfill predictions for missed days, using the version that was in Production at each scheduled run time."""
    return _build_scoring_history(spark, folder).score_missed_days(
        loaded_features(spark, folder), days_between(first, last)
    )


def score_all_production_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature row with every Production model that has a saved artifact."""
    return score_all_models(
        create_scratch_registry(spark, folder), loaded_features(spark, folder)
    )


def score_with_python_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature row with a rule-based model implemented in pandas."""
    return score_with_udf(loaded_features(spark, folder), load_priority_rule)


def score_registered_python_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save and promote a Python model (majority label per sex and passenger class), then return its predictions."""
    registry = create_scratch_registry(spark, folder)
    features_df = build_features(
        registry.warehouse, *load_passenger_sources(spark, folder)
    )
    release_python_model(
        registry, "majority", MajorityEstimator(["sex", "pclass"]).fit(features_df)
    )
    version_no = (
        lit(score_production(registry).version_no).cast("bigint").alias("version_no")
    )
    return registry.warehouse.read(PREDICTIONS_TABLE).select(
        *features_df.columns, version_no, "predictions"
    )


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's contribution to the Production model's margin for every row."""
    model = load_production(Dataset(spark, folder)).model
    return diagnostics.explain_predictions(model, loaded_features(spark, folder))


def _get_champion_challenger_pairs(tables: Dataset) -> DataFrame:
    """Return models whose latest version differs from their Production version, with both versions' artifacts."""
    pairs_df = (
        staged_versions(tables)
        .groupBy("model_name")
        .agg(
            max_version_where(in_production(), "run_id").alias("live"),
            max_version_where(lit(True), "run_id").alias("newest"),
        )
        .selectExpr(
            "model_name",
            "live.version_no AS champion_version",
            "newest.version_no AS candidate_version",
            "live.run_id AS champion_run",
            "newest.run_id AS candidate_run",
        )
        .filter("champion_version != candidate_version")
    )
    for role in ("champion", "candidate"):
        pairs_df = join_artifacts(
            pairs_df, tables["model_artifacts"], role, f"{role}_run"
        ).drop(f"{role}_run")
    return pairs_df


def shadow_score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the predictions of each model's latest and Production versions, with label counts."""
    return diagnostics.compare_classes(
        _get_champion_challenger_pairs(Dataset(spark, folder)),
        loaded_features(spark, folder),
    ).select(
        "model_name",
        "champion_class",
        "candidate_class",
        "champion_version",
        "candidate_version",
        "n_rows",
        "n_labelled",
        "n_survived",
    )


def compare_versions_by_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's latest and Production versions by paired AUC, with the standard error of the difference."""
    report_df = diagnostics.compare_rankings(
        _get_champion_challenger_pairs(Dataset(spark, folder)),
        loaded_features(spark, folder),
    )
    return report_df.select(
        "model_name",
        "candidate_version",
        "champion_version",
        "n_positive",
        "n_negative",
        "candidate_auc",
        "champion_auc",
        "standard_error",
        "would_promote",
    )


def promote_by_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return promotion decisions, requiring candidates to beat the Production AUC by 1.64 standard errors."""
    registry = create_scratch_registry(spark, folder)
    score_cols = ("candidate_score", "champion_score", "standard_error")
    decisions_df = challenges.promote_by_auc(
        registry, loaded_features(spark, folder), uuid4().hex, min_lead=1.64
    )
    return decisions_df.select(
        *VERSION_KEYS, "champion_version", *score_cols, "outcome"
    )


def segment_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Production model's AUC per passenger segment, which is independent of the segment's survival rate."""
    return diagnostics.segment_auc(
        load_production(Dataset(spark, folder)).model, loaded_features(spark, folder)
    )


def rescore_stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved version's F1 on the current labelled rows and the logged score used for its promotion decision."""
    tables = Dataset(spark, folder)
    versions_df = scored_versions(tables).select(
        *VERSION_KEYS, "run_id", "stage", col("score").alias("stored_f1")
    )
    rescored_df = diagnostics.rescore_versions(
        versions_df, tables["model_artifacts"], loaded_features(spark, folder)
    )
    return rescored_df.select(
        *VERSION_KEYS, "stage", "stored_f1", "n_rows", "rescored_f1", "is_best"
    )


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Production model's precision, recall and F1 per passenger segment."""
    return diagnostics.segment_metrics(
        load_production(Dataset(spark, folder)).model, loaded_features(spark, folder)
    )


def staged_tree_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the Production model after each boosting iteration, to check whether fewer trees would suffice."""
    cell_counts = count_cells(labelled(loaded_features(spark, folder)))
    return diagnostics.staged_metrics(
        load_production(Dataset(spark, folder)).model, cell_counts
    )


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Report the Production model's calibration across ten equal-width probability bins."""
    cell_counts = count_cells(labelled(loaded_features(spark, folder)))
    return diagnostics.calibration_report(
        load_production(Dataset(spark, folder)).model, cell_counts
    )


def decision_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Production model's confusion counts and metrics at thresholds around the default of 0.5."""
    cell_counts = count_cells(labelled(loaded_features(spark, folder)))
    return diagnostics.threshold_sweep(
        load_production(Dataset(spark, folder)).model, cell_counts
    )


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Production model's accuracy with one feature permuted at a time."""
    model = load_production(Dataset(spark, folder)).model
    return diagnostics.permutation_importance(model, loaded_features(spark, folder))
