"""Shared query inputs: a folder's source tables, and the feature rows and registry derived from them."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from purser.operators.csv_records import parse_feed_tables
from purser.operators.features import build_feature_rows
from purser.operators.versions import version_metrics, version_stages
from purser.plans.features import store_bucketed_sources
from purser.schemas import PASSENGER_ROLES
from purser.session import get_shuffle_partitions
from purser.sources.catalog import BucketedTables
from purser.sources.datasets import Dataset
from purser.sources.registry import Registry
from purser.sources.scratch import scratch_folder
from purser.sources.warehouse import Warehouse

SOURCE_TABLES = ("passenger_tickets", "passenger_demographics", "passenger_outcomes")


def load_passenger_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the ticket, demographic and outcome source tables."""
    return [Dataset(spark, folder)[table] for table in SOURCE_TABLES]


def create_bucketed_sources(spark: SparkSession, folder: str) -> BucketedTables:
    """Write the three source tables to a new catalog database, bucketed by passenger ID."""
    database = f"purser_{uuid4().hex}"
    n_buckets = get_shuffle_partitions(spark)
    tables = BucketedTables(
        spark, database, PASSENGER_ROLES.key, n_buckets, scratch_folder(spark)
    )
    store_bucketed_sources(tables, load_passenger_sources(spark, folder))
    return tables


def loaded_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build feature rows from the source tables without materializing them, so Spark can prune unused columns."""
    return build_feature_rows(*load_passenger_sources(spark, folder))


def delivered_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build feature rows from all valid lines of the delivered CSV files."""
    return build_feature_rows(*parse_feed_tables(Dataset(spark, folder)["csv_lines"]))


def create_scratch_registry(spark: SparkSession, folder: str) -> Registry:
    """Create a registry that starts from the folder's history and writes to its own scratch warehouse."""
    return Registry(Warehouse.scratch(spark), Dataset(spark, folder))


def staged_versions(tables: Registry | Dataset) -> DataFrame:
    return version_stages(tables["model_versions"], tables["stage_events"])


def scored_versions(tables: Registry | Dataset) -> DataFrame:
    """Return ``staged_versions`` with each version's logged test F1 as ``score``."""
    return version_stages(
        version_metrics(tables["model_versions"], tables["run_metrics"]),
        tables["stage_events"],
    )
