"""Streaming jobs, each run until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from purser.queries.inputs import create_scratch_registry
from purser.sources.datasets import Dataset
from purser.sources.warehouse import Warehouse
from purser.streaming import deliveries, predictions, stages


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw CSV lines as a stream and return the stored typed records."""
    warehouse = Warehouse.scratch(spark)
    deliveries.ingest_lines(
        Dataset(spark, folder).stream("csv_lines"), warehouse
    ).awaitTermination()
    return deliveries.read_ingested_records(warehouse)


def stream_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest feature row for each ingested passenger."""
    warehouse = Warehouse.scratch(spark)
    deliveries.maintain_features(
        Dataset(spark, folder).stream("csv_lines"), warehouse
    ).awaitTermination()
    return deliveries.get_features_table(warehouse).read()


def stream_score_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Score each ingested passenger's latest data with the Production model."""
    registry = create_scratch_registry(spark, folder)
    deliveries.score_arrivals(
        Dataset(spark, folder).stream("csv_lines"), registry
    ).awaitTermination()
    return deliveries.predictions_table(registry.warehouse).read()


def stream_scoring_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, positive and invalid predictions per model and 15-minute window, after deduplication."""
    warehouse = Warehouse.scratch(spark)
    predictions.monitor_scoring_progress(
        Dataset(spark, folder).stream("prediction_log"), warehouse
    ).awaitTermination()
    return predictions.get_progress_table(warehouse).read()


def stream_live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative confusion matrix counts and F1 score for each deployed model version."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    log_stream = dataset.stream("prediction_log")
    outcomes_df = dataset["passenger_outcomes"]
    predictions.monitor_model_quality(
        log_stream, outcomes_df, warehouse
    ).awaitTermination()
    return predictions.get_quality_table(warehouse).read().drop("batch_id")


def stream_production_pointer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's Production version, maintained from the stream of stage events."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    stages.maintain_production_pointer(
        dataset.stream("stage_events"), dataset["model_versions"], warehouse
    ).awaitTermination()
    return stages.get_pointer_table(warehouse).read()
