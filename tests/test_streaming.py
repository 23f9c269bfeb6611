"""Streaming tests that deliver input in out-of-order chunks, then restart the query to replay a batch."""

from datetime import date
from pathlib import Path
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from purser.queries import streams_sql
from purser.queries.features_sql import REJECTED_LINES
from purser.schemas import PASSENGER_FEEDS
from purser.sources.datasets import Dataset
from purser.sources.registry import Registry
from purser.streaming import deliveries, predictions, stages
from tests.support import (
    NAN,
    assert_matches_sql,
    timestamp_at,
    to_sorted_rows,
    write_table,
)


def delete_last_checkpoint_commit(warehouse):
    """Simulate each stream crashing after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(warehouse.root).glob("_streams/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed_in_pieces(spark, small_tables, warehouse, tmp_path):
    def run_stream(table, start_query):
        rows = pq.read_table(f"{small_tables}/{table}.parquet")
        input_dir = tmp_path / "arriving" / f"{table}.parquet"
        input_dir.mkdir(parents=True)
        for chunk in (1, 0):
            pq.write_table(
                rows.take(list(range(chunk, len(rows), 2))),
                input_dir / f"{chunk}.parquet",
            )
            start_query(
                Dataset(spark, input_dir.parent).stream(table)
            ).awaitTermination()
        delete_last_checkpoint_commit(warehouse)
        start_query(Dataset(spark, input_dir.parent).stream(table)).awaitTermination()

    return run_stream


def test_ingest_lines_matches_sql(feed_in_pieces, warehouse, small_tables):
    feed_in_pieces("csv_lines", lambda lines: deliveries.ingest_lines(lines, warehouse))
    assert_matches_sql(
        deliveries.read_ingested_records(warehouse),
        streams_sql.INGESTED_RECORDS,
        small_tables,
    )
    assert_matches_sql(
        warehouse.read(deliveries.QUARANTINE_TABLE).drop("commit_id"),
        REJECTED_LINES,
        small_tables,
    )


def test_maintain_features_matches_sql(feed_in_pieces, warehouse, small_tables):
    feed_in_pieces(
        "csv_lines", lambda lines: deliveries.maintain_features(lines, warehouse)
    )
    assert_matches_sql(
        deliveries.get_features_table(warehouse).read(),
        streams_sql.CURRENT_FEATURE_ROWS,
        small_tables,
    )


def test_running_streams_pick_up_new_files(warehouse, tmp_path):
    feed_dirs = {feed.name: tmp_path / feed.name for feed in PASSENGER_FEEDS}
    for feed_dir in feed_dirs.values():
        feed_dir.mkdir()
    landing_query = deliveries.land_files(warehouse, feed_dirs, every="1 second")
    features_query = deliveries.maintain_features(
        warehouse.stream(deliveries.LINES_TABLE), warehouse, every="1 second"
    )
    try:
        for feed, line in (("outcomes", "7,1"), ("tickets", "7,,2.5,,,,")):
            (tmp_path / "upload").write_text(f"header\n{line}\n")
            (tmp_path / "upload").rename(feed_dirs[feed] / "delivery.csv")
            landing_query.processAllAvailable()
            features_query.processAllAvailable()
    finally:
        landing_query.stop()
        features_query.stop()
    features_df = deliveries.get_features_table(warehouse).read()
    assert to_sorted_rows(
        features_df.select("passenger_id", "fare_rounded", "name_multiple", "survived")
    ) == [("7", 3.0, None, 1)]


def test_score_arrivals_matches_sql(spark, feed_in_pieces, warehouse, small_tables):
    registry = Registry(warehouse, Dataset(spark, small_tables))
    feed_in_pieces(
        "csv_lines", lambda lines: deliveries.score_arrivals(lines, registry)
    )
    assert_matches_sql(
        deliveries.predictions_table(warehouse).read(),
        streams_sql.ARRIVAL_PREDICTIONS,
        small_tables,
    )


def test_score_arrivals_requires_production_model(spark, registry, small_tables):
    with pytest.raises(LookupError, match="survival_main"):
        deliveries.score_arrivals(
            Dataset(spark, small_tables).stream("csv_lines"), registry
        )


def test_scoring_progress_matches_sql(feed_in_pieces, warehouse, small_tables):
    feed_in_pieces(
        "prediction_log",
        lambda log_df: predictions.monitor_scoring_progress(log_df, warehouse),
    )
    assert_matches_sql(
        predictions.get_progress_table(warehouse).read(),
        streams_sql.SCORING_PROGRESS,
        small_tables,
    )


def test_scoring_progress_deduplicates_arbitrarily_late_rows(
    spark, warehouse, tmp_path
):
    def make_row(prediction, minute):
        return "m", 1, date(2025, 6, 2), 1, None, prediction, timestamp_at(minute)

    write_table(
        tmp_path,
        "prediction_log",
        [
            make_row(NAN, 0),
            make_row(0.0, 14.99),
            make_row(None, 15),
            make_row(1.0, 600_000),
        ],
        "first",
    )
    write_table(
        tmp_path,
        "prediction_log",
        [
            make_row(-NAN, 0),
            make_row(-0.0, 14.99),
            make_row(None, 15),
            make_row(1.0, 0),
        ],
        "second",
    )
    log_df = Dataset(spark, tmp_path).stream("prediction_log", files_per_batch=1)
    predictions.monitor_scoring_progress(log_df, warehouse).awaitTermination()
    expected = [
        ("m", timestamp_at(0), 3, 1, 1),
        ("m", timestamp_at(15), 1, 0, 1),
        ("m", timestamp_at(600_000), 1, 1, 0),
    ]
    assert to_sorted_rows(predictions.get_progress_table(warehouse).read()) == expected


def test_scoring_progress_reads_only_dates_in_current_batch(spark, warehouse, tmp_path):
    def process_batch(name, minute):
        write_table(
            tmp_path,
            "prediction_log",
            [("m", 1, date(2025, 6, 2), 1, name, 1.0, timestamp_at(minute))],
            name,
        )
        predictions.monitor_scoring_progress(
            Dataset(spark, tmp_path).stream("prediction_log"), warehouse
        ).awaitTermination()

    process_batch("monday", 0)
    # Corrupt the first day's file so that any batch that reads it fails.
    (first_day_file,) = Path(warehouse.folder_of("scoring_progress_rows")).rglob(
        "*.parquet"
    )
    first_day_file.write_bytes(b"not Parquet")
    process_batch("tuesday", 24 * 60)
    assert to_sorted_rows(
        predictions.get_progress_table(warehouse).read().select("n_rows")
    ) == [(1,), (1,)]


def test_model_quality_matches_sql(spark, feed_in_pieces, warehouse, small_tables):
    outcomes_df = Dataset(spark, small_tables)["passenger_outcomes"]
    feed_in_pieces(
        "prediction_log",
        lambda log_df: predictions.monitor_model_quality(
            log_df, outcomes_df, warehouse
        ),
    )
    metrics_df = predictions.get_quality_table(warehouse).read().drop("batch_id")
    assert_matches_sql(metrics_df, streams_sql.VERSION_METRICS, small_tables)


def test_production_pointer_matches_sql(spark, feed_in_pieces, warehouse, small_tables):
    versions_df = Dataset(spark, small_tables)["model_versions"]
    feed_in_pieces(
        "stage_events",
        lambda events: stages.maintain_production_pointer(
            events, versions_df, warehouse
        ),
    )
    assert_matches_sql(
        stages.get_pointer_table(warehouse).read(),
        streams_sql.PRODUCTION_POINTERS,
        small_tables,
    )
