"""Maintenance and monitoring queries for the prediction log written by the daily scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators import monitoring
from purser.operators.point_in_time import features_as_of
from purser.plans.history import compact_log, upsert_latest_predictions
from purser.queries.inputs import load_passenger_sources
from purser.sources.datasets import Dataset
from purser.sources.warehouse import Warehouse


def _read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder)["prediction_log"]


def compact_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the prediction log without failed attempts or duplicate rows and return it."""
    return compact_log(Warehouse.scratch(spark), _read_prediction_log(spark, folder))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join each deduplicated log row to the passenger's features as of the scoring time."""
    columns = [
        "model_name",
        "version_no",
        "batch_date",
        "scored_at",
        "prediction",
        "passenger_id",
    ]
    deduplicated_df = monitoring.deduplicate_log(
        _read_prediction_log(spark, folder)
    ).select(*columns)
    return features_as_of(
        deduplicated_df,
        "scored_at",
        load_passenger_sources(spark, folder),
        Dataset(spark, folder)["csv_lines"],
    )


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the serving table with the latest predicted class per model and passenger."""
    latest_df = upsert_latest_predictions(
        Warehouse.scratch(spark), _read_prediction_log(spark, folder)
    )
    return latest_df.select(
        "model_name", "passenger_id", "batch_date", "version_no", "prediction", "n_days"
    )


def live_metrics_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's daily production metrics against the ground truth available so far."""
    return monitoring.live_metrics(
        _read_prediction_log(spark, folder),
        Dataset(spark, folder)["passenger_outcomes"],
    )


def prediction_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Count passengers whose predicted class changed between consecutive scoring days, to detect unstable releases."""
    return monitoring.prediction_flips(_read_prediction_log(spark, folder))


def stale_version_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Report logged predictions from versions that were not in Production at scoring time."""
    return monitoring.stale_predictions(
        _read_prediction_log(spark, folder), Dataset(spark, folder)["stage_events"]
    )


def daily_batch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report retries, row counts, skipped days and the positive prediction rate for each daily batch."""
    return monitoring.batch_health(_read_prediction_log(spark, folder))


def approx_passengers_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct passengers scored by each model."""
    return monitoring.approx_passengers_per_week(_read_prediction_log(spark, folder))
