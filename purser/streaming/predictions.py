"""Streaming monitors over the prediction log: scoring job progress and live quality per model version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from purser.functions.scores import CONFUSION_CELLS, weighted_scores
from purser.functions.values import is_class
from purser.operators.metrics import compute_confusion_counts
from purser.operators.monitoring import get_consistent_labels
from purser.operators.skew import skew_aware_join
from purser.operators.versions import VERSION_KEYS
from purser.sources.keyed_table import KeyedTable
from purser.sources.scratch import materialize
from purser.sources.warehouse import Warehouse
from purser.streaming.runner import start_stream

_QUARTER_HOUR_SECONDS = 15 * 60
_DAY_SECONDS = 24 * 60 * 60


def get_progress_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "scoring_progress", ["model_name", "window_start"])


def monitor_scoring_progress(
    log_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct row counts per model and 15-minute window in the progress table.

    Duplicates can arrive arbitrarily late, so every row must be retained. That is too large for
    streaming state, and stateful deduplication would also shuffle all duplicates of a row to one task.
    Instead, rows are stored in a table partitioned by day, and each batch reads only its own partitions
    to recompute the affected models and windows. A replayed batch only adds duplicates, leaving counts unchanged.
    """
    table = get_progress_table(warehouse)
    history_table_name = "scoring_progress_rows"
    window_keys = ["model_name", "quarter_hour"]
    prediction = col("prediction")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_rows_df = materialize(batch_df.hint("rebalance", "day"))
        warehouse.add_to_partitions(new_rows_df, history_table_name, "day")
        affected_windows_df = materialize(
            new_rows_df.select("day", *window_keys).distinct()
        )
        affected_days = affected_windows_df.agg(collect_set("day")).first()[0]
        history_df = warehouse.read(history_table_name).filter(
            col("day").isin(affected_days)
        )
        table.upsert(
            skew_aware_join(
                history_df, affected_windows_df.drop("day"), window_keys, "semi"
            )
            .distinct()
            .groupBy(
                "model_name",
                timestamp_seconds(col("quarter_hour") * _QUARTER_HOUR_SECONDS).alias(
                    "window_start"
                ),
            )
            .agg(
                count("*").alias("n_rows"),
                count_if(prediction == 1).alias("n_positive"),
                (count("*") - count_if(is_class(prediction))).alias("n_unusable"),
            )
        )

    epoch_seconds = unix_seconds("scored_at")
    windowed_df = log_df.withColumns(
        {
            "quarter_hour": floor(epoch_seconds / _QUARTER_HOUR_SECONDS),
            "day": floor(epoch_seconds / _DAY_SECONDS),
        }
    )
    return start_stream(windowed_df, warehouse, table.name, process_batch, every)


def get_quality_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "live_quality", VERSION_KEYS)


def monitor_model_quality(
    log_df: DataFrame,
    outcomes_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each version's confusion counts and weighted F1 against known outcomes in the quality table.

    Running totals are stored in the table itself. Each row records the last batch ID it includes, so a
    replayed batch is not counted twice. Outcomes are read once, when the stream starts.
    """
    labels_df = materialize(get_consistent_labels(outcomes_df))
    table = get_quality_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = compute_confusion_counts(
            skew_aware_join(batch_df, labels_df, ["passenger_id"], "inner"),
            "survived",
            "prediction",
            VERSION_KEYS,
        )
        if table.exists():
            previous_df = table.read().select(
                *VERSION_KEYS, "batch_id", struct(*CONFUSION_CELLS).alias("before")
            )
            counts_df = (
                counts_df.join(previous_df, VERSION_KEYS, "left")
                .filter(coalesce(col("batch_id") < batch_id, lit(True)))
                .select(
                    *VERSION_KEYS,
                    *[
                        expr(f"{name} + coalesce(before.{name}, 0) AS {name}")
                        for name in CONFUSION_CELLS
                    ],
                )
            )
        extra_columns = {
            "f1_score": weighted_scores()["f1_score"],
            "batch_id": lit(batch_id).cast("bigint"),
        }
        table.upsert(counts_df.withColumns(extra_columns))

    valid_predictions_df = log_df.filter(is_class(col("prediction"))).select(
        *VERSION_KEYS, "passenger_id", "prediction"
    )
    return start_stream(
        valid_predictions_df, warehouse, table.name, process_batch, every
    )
