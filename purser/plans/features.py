"""Jobs that write the feature table."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from purser.operators.csv_records import (
    ParsedLines,
    get_feed_columns,
    get_latest_records,
    get_rejected_lines,
)
from purser.operators.features import (
    demographic_features,
    build_feature_rows,
    ticket_features,
)
from purser.operators.skew import left_join_bucketed, skew_aware_join
from purser.operators.target_encoding import TargetEncoder
from purser.schemas import FEATURE_TABLE, PASSENGER_FEEDS, PASSENGER_ROLES, Feed, Roles
from purser.session import run_concurrently
from purser.sources.catalog import BucketedTables
from purser.sources.csv_files import read_delivered_lines
from purser.sources.scratch import materialize, scratch_scope
from purser.sources.warehouse import Warehouse

_KEY = PASSENGER_ROLES.key


def build_features(
    warehouse: Warehouse,
    tickets: DataFrame,
    demographics: DataFrame,
    outcomes: DataFrame,
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Rebuild the feature table from the sources and return the stored table. Earlier upserts are discarded."""
    warehouse.overwrite(build_feature_rows(tickets, demographics, outcomes), table)
    if warehouse.exists(deliveries_table := _deliveries_table(table)):
        warehouse.overwrite(warehouse.read(deliveries_table).limit(0), deliveries_table)
    return warehouse.read(table)


def quarantine_lines(
    warehouse: Warehouse, lines: DataFrame, table: str = FEATURE_TABLE
) -> DataFrame:
    """Overwrite ``<table>_rejected_lines`` with the input lines that fail to parse, and return that table."""
    quarantine_table = f"{table}_rejected_lines"
    warehouse.overwrite(get_rejected_lines(lines), quarantine_table)
    return warehouse.read(quarantine_table)


def create_features(
    warehouse: Warehouse, lines: DataFrame, table: str = FEATURE_TABLE
) -> DataFrame:
    """Rebuild the feature table from raw input lines and quarantine the malformed ones."""
    with scratch_scope():
        parsed = ParsedLines(lines)
        features, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: build_features(
                    warehouse, *map(parsed.records, PASSENGER_FEEDS), table
                ),
                lambda: warehouse.overwrite(
                    parsed.rejected(), f"{table}_rejected_lines"
                ),
            ],
        )
    return features


def create_features_from_folders(
    warehouse: Warehouse, folders: Mapping[str, str], table: str = FEATURE_TABLE
) -> DataFrame:
    """Run ``create_features`` on CSV files. ``folders`` maps each of the three feeds to a file or folder."""
    return create_features(
        warehouse, read_delivered_lines(warehouse.spark, folders), table
    )


def upsert_features(
    warehouse: Warehouse,
    base_sources: Sequence[DataFrame],
    lines: DataFrame,
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Upsert new deliveries into the feature table and return it with a ``touched`` flag on the affected rows.

    ``base_sources`` are the ticket, demographic and outcome tables the feature table was built from. A passenger's
    latest line in a feed replaces their base rows for that feed. Those lines are stored in ``<table>_deliveries``,
    so each upsert needs only the lines received since the previous one, in any order. Only the affected passengers'
    rows are written, as a revision of each table. Rerun an interrupted upsert to complete it.
    """
    deliveries_table = _deliveries_table(table)
    incoming = materialize(get_latest_records(lines, _KEY))
    affected_keys = incoming.select(_KEY, lit(True).alias("touched"))

    def merge_feed(feed: Feed, source: DataFrame) -> DataFrame:
        has_update = col(feed.name).isNotNull()
        unchanged = skew_aware_join(
            source, latest.filter(~has_update).select(_KEY), [_KEY], "semi"
        )
        return materialize(
            unchanged.unionByName(
                latest.filter(has_update).select(_KEY, *get_feed_columns(feed, _KEY))
            )
        )

    with scratch_scope():
        latest = incoming
        if warehouse.exists(deliveries_table):
            grouped = (
                warehouse.read(deliveries_table)
                .join(affected_keys, _KEY, "semi")
                .unionByName(incoming)
                .groupBy(_KEY)
            )
            latest = materialize(
                grouped.agg(
                    *[F.max(feed.name).alias(feed.name) for feed in PASSENGER_FEEDS]
                )
            )
        warehouse.revise(latest, deliveries_table, _KEY)
        sources = run_concurrently(
            warehouse.spark,
            [partial(merge_feed, *pair) for pair in zip(PASSENGER_FEEDS, base_sources)],
        )
        warehouse.revise(build_feature_rows(*sources), table, _KEY)
    return skew_aware_join(warehouse.read(table), affected_keys, [_KEY]).fillna(
        {"touched": False}
    )


def _deliveries_table(table: str) -> str:
    return f"{table}_deliveries"


def store_bucketed_sources(
    tables: BucketedTables, sources: Sequence[DataFrame]
) -> None:
    """Overwrite the ticket, demographic and outcome tables in the catalog, each named after its feed."""
    writes = [
        partial(tables.overwrite, df, feed.name)
        for feed, df in zip(PASSENGER_FEEDS, sources)
    ]
    run_concurrently(tables.spark, writes)


def bucketed_feature_rows(tables: BucketedTables) -> DataFrame:
    """Build feature rows with a bucketed join of the tables written by ``store_bucketed_sources``."""
    tickets, demographics, outcomes = (
        tables.read(feed.name) for feed in PASSENGER_FEEDS
    )
    return left_join_bucketed(
        ticket_features(tickets),
        [demographic_features(demographics), outcomes],
        tables.key,
    )


def build_bucketed_features(
    tables: BucketedTables, table: str = FEATURE_TABLE
) -> DataFrame:
    """Rebuild the catalog's feature table with the same bucketing as its sources, and return the stored table.

    The sources were already shuffled on write, so each rebuild only shuffles the rows
    with hot keys.
    """
    tables.overwrite_as_placed(bucketed_feature_rows(tables), table)
    return tables.read(table)


def store_target_encodings(
    warehouse: Warehouse,
    features: DataFrame,
    columns: Sequence[str],
    smoothing: float = 10.0,
    table: str = "target_codes",
    roles: Roles = PASSENGER_ROLES,
) -> DataFrame:
    """Overwrite the lookup table for ``apply_target_encodings`` and return ``features`` encoded out of fold."""
    encoder = TargetEncoder(features, columns, roles, smoothing)
    warehouse.overwrite(encoder.codes(), table)
    return encoder.encode_out_of_fold(features)
