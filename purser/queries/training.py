"""Jobs that train, validate, tune and promote the survival classifier."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from purser.functions.scores import METRIC_COLUMNS
from purser.operators.scoring import score
from purser.operators.validation import (
    Holdout,
    boost_with_early_stopping,
    cross_validate,
    predict_holdout,
)
from purser.plans.end_to_end import train_then_score
from purser.plans.features import build_features
from purser.plans.retraining import retrain_on_drift
from purser.plans.runs import load_model
from purser.plans.training import (
    TrainingJob,
    refit_full,
    train_and_promote,
    train_per_segment,
)
from purser.plans.tuning import adaptive_search, grid_search
from purser.queries.inputs import (
    loaded_features,
    load_passenger_sources,
    create_scratch_registry,
)
from purser.sources.datasets import Dataset, create_small_df
from purser.sources.registry import Registry
from purser.sources.warehouse import Warehouse


def train_and_promote_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register the main model, promote it if it matches or beats the champion, and return the decision."""
    registry = create_scratch_registry(spark, folder)
    build_features(registry.warehouse, *load_passenger_sources(spark, folder))
    return train_and_promote(registry, uuid4().hex).select(
        "model_name",
        "version_no",
        "run_id",
        "n_training",
        "n_testing",
        *METRIC_COLUMNS,
        "champion_version",
        col("champion_score").alias("champion_f1"),
        "outcome",
        "production_version",
    )


def train_then_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build features, train and promote a model without a champion comparison, and score every row with it."""
    scored_df = train_then_score(
        create_scratch_registry(spark, folder),
        uuid4().hex,
        load_passenger_sources(spark, folder),
    )
    return scored_df.select(
        "passenger_id", "survived", "version_no", "outcome", "predictions"
    )


def retrain_on_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming CSV data, retrain if any feature's drift reaches 0.2, and rescore with the Production version."""
    registry = create_scratch_registry(spark, folder)
    source_dfs = load_passenger_sources(spark, folder)
    build_features(registry.warehouse, *source_dfs)
    return retrain_on_drift(
        registry, uuid4().hex, source_dfs, Dataset(spark, folder)["csv_lines"]
    )


def train_model_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Train and promote one model for each of the three passenger classes."""
    job = TrainingJob(model_name="survival_class_", compare=False)
    promoted_df = train_per_segment(
        create_scratch_registry(spark, folder),
        uuid4().hex,
        loaded_features(spark, folder),
        "pclass",
        ["1", "2", "3"],
        job,
    )
    return promoted_df.select(
        "pclass",
        "model_name",
        "version_no",
        "n_training",
        "n_testing",
        "f1_training",
        "f1_testing",
    )


def fit_classifier_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the training split and return its predictions for both the training and test splits."""
    predictions_df = predict_holdout(loaded_features(spark, folder))
    return predictions_df.select(
        "passenger_id", "survived", "split_name", "predictions"
    )


def cross_validate_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold prediction for every labelled row, using 4-fold cross-validation."""
    return cross_validate(loaded_features(spark, folder)).select(
        "passenger_id", "survived", "fold_no", "predictions"
    )


def refit_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row with both the refitted model and a copy reloaded from storage."""
    registry = Registry(Warehouse.scratch(spark))
    features_df = loaded_features(spark, folder)
    run = refit_full(registry, features_df)
    reloaded_model = load_model(registry, run.run_id)
    scored_df = score(
        reloaded_model, score(run.model, features_df), output="reloaded_predictions"
    )
    return scored_df.select(
        "passenger_id", "survived", "predictions", "reloaded_predictions"
    )


def export_model_artifact(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the model and return the tree nodes and imputation values from its saved artifact."""
    registry = Registry(Warehouse.scratch(spark))
    run = refit_full(registry, loaded_features(spark, folder))
    artifact_df = registry["model_artifacts"].filter(col("run_id") == run.run_id)
    return artifact_df.select(inline("nodes"), "age_fill", "fare_fill")


def tune_tree_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holdout F1 for a grid of six tree count and depth combinations, flagging the best."""
    return grid_search(
        Registry(Warehouse.scratch(spark)), loaded_features(spark, folder)
    )


def adaptive_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trials of an adaptive search over depth, learning rate and tree count, flagging the best."""
    return adaptive_search(
        Registry(Warehouse.scratch(spark)), loaded_features(spark, folder)
    )


def boosting_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and test log loss per boosting round, stopping after five rounds with no test improvement."""
    losses = boost_with_early_stopping(Holdout.draw(loaded_features(spark, folder)))
    return create_small_df(
        spark,
        losses,
        "round_no int, training_loss double, testing_loss double, is_best boolean",
    )
