"""Queries that evaluate training runs from their predictions and compare runs by their logged metrics."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from purser.operators import experiments, metrics
from purser.operators.skew import skew_aware_join
from purser.plans.release import log_metrics
from purser.queries.inputs import create_scratch_registry
from purser.sources.datasets import Dataset
from purser.sources.warehouse import COMMIT_COLUMN, commit_id

_RUN_SPLIT_KEYS = ["run_id", "split_name"]


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute support-weighted precision, recall and F1 for each run and split."""
    return metrics.weighted_metrics(
        Dataset(spark, folder)["run_predictions"],
        "survived",
        "prediction",
        _RUN_SPLIT_KEYS,
    )


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class counts and metrics for each run and split."""
    return metrics.per_class_report(
        Dataset(spark, folder)["run_predictions"],
        "survived",
        "prediction",
        _RUN_SPLIT_KEYS,
    )


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return six rounded metrics per run: precision, recall and F1 on the training and test splits."""
    return metrics.validation_report(
        Dataset(spark, folder)["run_predictions"], "survived", "prediction", ["run_id"]
    )


def bootstrap_f1_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's test F1 and its bootstrap sampling error, to assess whether small differences are significant."""
    test_df = Dataset(spark, folder)["run_predictions"].filter(
        col("split_name") == "testing"
    )
    return metrics.bootstrap_f1_error(test_df, "survived", "prediction", ["run_id"])


def log_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Log the validation report and return the latest value of each run metric with its experiment."""
    registry = create_scratch_registry(spark, folder)
    commit_key = uuid4().hex
    log_metrics(registry, validation_report(spark, folder), commit_key)
    metrics_df = registry["run_metrics"].withColumn(
        "is_new", col(COMMIT_COLUMN).eqNullSafe(commit_id(commit_key))
    )
    latest_df = experiments.get_latest_metrics(metrics_df, keep=["is_new"])
    joined_df = skew_aware_join(
        latest_df,
        registry["training_runs"].select("run_id", "experiment"),
        ["run_id"],
        like=metrics_df,
    )
    return joined_df.select(
        "run_id", "metric_name", "experiment", "metric_value", "is_new"
    )


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three finished runs per experiment with their training and test scores."""
    tables = Dataset(spark, folder)
    return experiments.build_leaderboard(tables["training_runs"], tables["run_metrics"])


def parameter_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the logged test F1 of all finished runs by tree count and depth."""
    tables = Dataset(spark, folder)
    return experiments.compare_parameters(
        tables["training_runs"], tables["run_metrics"]
    )
