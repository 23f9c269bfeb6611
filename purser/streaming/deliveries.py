"""Streaming pipeline for delivered CSV files: raw landing, typed ingestion, feature updates and scoring."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from purser.operators.csv_records import (
    ParsedLines,
    get_feed_columns,
    get_latest_records,
)
from purser.operators.features import derive_joined_features
from purser.operators.scoring import score
from purser.plans.scoring import load_production
from purser.schemas import (
    DEMOGRAPHICS,
    FEATURE_COLUMNS,
    MAIN_MODEL,
    PASSENGER_FEEDS,
    TICKETS,
    Feed,
)
from purser.sources.csv_files import LINES_SCHEMA, list_files, number_lines
from purser.sources.datasets import create_file_stream_reader, create_small_df
from purser.sources.keyed_table import KeyedTable
from purser.sources.registry import Registry
from purser.sources.warehouse import COMMIT_COLUMN, Warehouse
from purser.streaming.runner import start_stream

LINES_TABLE = "csv_lines"
QUARANTINE_TABLE = "delivered_rejected_lines"
FEATURES_TABLE = "delivered_features"
PREDICTIONS_TABLE = "delivered_predictions"
_KEY_COLUMN = "passenger_id"


def get_typed_table_name(feed: Feed) -> str:
    return f"delivered_{feed.name}"


def land_files(
    warehouse: Warehouse, feed_dirs: Mapping[str, str], every: str | None = None
) -> StreamingQuery:
    """Append the numbered lines of new files in each feed's directory to the table that downstream streams read."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append(number_lines(batch_df), LINES_TABLE, f"batch {batch_id}")

    if not warehouse.exists(LINES_TABLE):
        warehouse.append(
            create_small_df(warehouse.spark, [], LINES_SCHEMA), LINES_TABLE
        )
    files_df = list_files(
        warehouse.spark, feed_dirs, create_file_stream_reader(warehouse.spark)
    )
    return start_stream(files_df, warehouse, LINES_TABLE, process_batch, every)


def ingest_lines(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to their feed's typed table and invalid lines to the quarantine table, exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_lines = ParsedLines(batch_df)
        for feed in PASSENGER_FEEDS:
            records_df = parsed_lines.records(
                feed, keep=("file_id", "line_no", "feed", "landed_at")
            )
            warehouse.append(
                records_df, get_typed_table_name(feed), f"batch {batch_id}"
            )
        warehouse.append(parsed_lines.rejected(), QUARANTINE_TABLE, f"batch {batch_id}")

    return start_stream(lines_df, warehouse, "ingest", process_batch, every)


def read_ingested_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of all typed tables, with nulls in the columns that a record's feed does not have."""
    feed_dfs = [
        warehouse.read(get_typed_table_name(feed)).drop(COMMIT_COLUMN)
        for feed in PASSENGER_FEEDS
    ]
    records_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
    return records_df.select(
        *[column for column in records_df.columns if column != "landed_at"], "landed_at"
    )


def _build_latest_passenger_features(
    lines_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return one row per ticketed passenger, with features from each feed's latest record and ``updated_at``.

    The streaming state stores the raw fields, so feature definitions can change without rebuilding it.
    """
    feed_columns = [
        column for feed in feeds for column in get_feed_columns(feed, _KEY_COLUMN)
    ]
    passengers_df = get_latest_records(lines_df, _KEY_COLUMN, feeds).filter(
        col(TICKETS.name).isNotNull()
    )
    passengers_df = passengers_df.select(
        _KEY_COLUMN,
        *feed_columns,
        greatest(*[col(feed.name)["landed_at"] for feed in feeds]).alias("updated_at"),
        col(DEMOGRAPHICS.name).isNotNull().alias("has_demographics"),
    )
    return derive_joined_features(passengers_df, col("has_demographics"))


def get_features_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, FEATURES_TABLE, [_KEY_COLUMN])


def maintain_features(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each passenger's latest features into the features table."""
    features_df = _build_latest_passenger_features(lines_df, PASSENGER_FEEDS).select(
        *FEATURE_COLUMNS, "updated_at"
    )
    table = get_features_table(warehouse)
    return start_stream(
        features_df,
        warehouse,
        FEATURES_TABLE,
        lambda batch_df, _: table.upsert(batch_df),
        every,
    )


def predictions_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, PREDICTIONS_TABLE, [_KEY_COLUMN])


def score_arrivals(
    lines_df: DataFrame,
    registry: Registry,
    model_name: str = MAIN_MODEL,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each passenger's predicted class into the predictions table, rescoring on every new line.

    The Production version is loaded when the stream starts; restart the stream to pick up a promotion.
    """
    production_version = load_production(registry, model_name)
    table = predictions_table(registry.warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version_no = (
            lit(production_version.version_no).cast("bigint").alias("version_no")
        )
        table.upsert(
            score(production_version.model, batch_df).select(
                _KEY_COLUMN, version_no, "has_demographics", "predictions"
            )
        )

    features_df = _build_latest_passenger_features(lines_df, [TICKETS, DEMOGRAPHICS])
    return start_stream(
        features_df, registry.warehouse, PREDICTIONS_TABLE, process_batch, every
    )
