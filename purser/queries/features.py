"""Queries for CSV ingestion, feature table builds and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from purser.operators import csv_records, features, quality
from purser.plans.features import (
    build_bucketed_features,
    build_features,
    create_features,
    quarantine_lines,
    upsert_features,
)
from purser.queries.inputs import (
    SOURCE_TABLES,
    create_bucketed_sources,
    delivered_features,
    loaded_features,
    load_passenger_sources,
)
from purser.schemas import PASSENGER_ROLES
from purser.sources.datasets import Dataset
from purser.sources.warehouse import Warehouse


def read_typed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid CSV lines into typed rows."""
    return csv_records.parse_records(Dataset(spark, folder)["csv_lines"])


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the CSV lines that match no schema, with their location and rejection reason."""
    return quarantine_lines(
        Warehouse.scratch(spark), Dataset(spark, folder)["csv_lines"]
    )


def csv_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's line counts, header validity and the file it duplicates, if any."""
    return csv_records.build_delivery_report(Dataset(spark, folder)["csv_lines"])


def ticket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the ticket prefix, deck, cabin count and rounded fare for each ticket."""
    return features.ticket_features(Dataset(spark, folder)["passenger_tickets"])


def demographic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the title, secondary name and cleaned age for each demographic row."""
    return features.demographic_features(
        Dataset(spark, folder)["passenger_demographics"]
    )


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from the source tables and return it."""
    return build_features(
        Warehouse.scratch(spark), *load_passenger_sources(spark, folder)
    )


def build_bucketed_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table in a new catalog database, bucketing the sources there to join without a shuffle."""
    return build_bucketed_features(create_bucketed_sources(spark, folder))


def create_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from the delivered CSV files and return it."""
    return create_features(
        Warehouse.scratch(spark), Dataset(spark, folder)["csv_lines"]
    )


def feature_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from the source tables, then upsert new passengers and corrections."""
    warehouse = Warehouse.scratch(spark)
    source_dfs = load_passenger_sources(spark, folder)
    build_features(warehouse, *source_dfs)
    return upsert_features(warehouse, source_dfs, Dataset(spark, folder)["csv_lines"])


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each source table for null, duplicate, orphaned and missing keys relative to the tickets table."""
    return quality.audit_keys(
        dict(zip(SOURCE_TABLES, load_passenger_sources(spark, folder))),
        PASSENGER_ROLES.key,
    )


def join_fanout_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passengers whose duplicate source rows cause join fan-out in the feature table."""
    return quality.join_fanout(*load_passenger_sources(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing values, distinct count and range of every feature column."""
    return quality.profile_columns(loaded_features(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each model input between the source tables and the delivered CSV files."""
    roles = PASSENGER_ROLES
    baseline_df = loaded_features(spark, folder)
    current_df = delivered_features(spark, folder)
    return quality.measure_drift(
        baseline_df, current_df, roles.categorical + roles.binary, roles.numeric
    )


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivered categories that are absent from the labelled rows. Models encode these as all zeros."""
    labelled_df = features.labelled(loaded_features(spark, folder))
    return quality.unseen_categories(
        labelled_df, delivered_features(spark, folder), PASSENGER_ROLES.categorical
    )


def label_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival rate per category for current and candidate categorical inputs."""
    columns = [*PASSENGER_ROLES.categorical, *PASSENGER_ROLES.binary, "ticket_chars"]
    return quality.label_rates(
        features.labelled(loaded_features(spark, folder)),
        columns,
        PASSENGER_ROLES.label,
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of age and fare per passenger class."""
    return quality.approx_quantiles(
        loaded_features(spark, folder), "pclass", ["age", "fare"], [1, 25, 50, 75, 99]
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values that make up at least 1% of a string column, with approximate row counts."""
    columns = [
        "passenger_id",
        "full_name",
        "name_secondary",
        "ticket_chars",
        *PASSENGER_ROLES.categorical,
    ]
    return quality.approx_frequent_values(loaded_features(spark, folder), columns)
