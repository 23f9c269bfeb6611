"""Monitoring reports on the prediction log, the largest table.

The log can be heavily skewed by model, day or passenger, so all grouping uses partial aggregation
and joins use ``skew_aware_join``. Window functions run over aggregates, never over raw rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    struct,
    try_divide,
    unix_date,
    weekday,
    xxhash64,
)

from purser.functions.scores import confusion_counts, confusion_total, weighted_scores
from purser.functions.values import is_class
from purser.operators.skew import skew_aware_join
from purser.operators.versions import (
    NO_STAGE,
    PRODUCTION,
    VERSION_KEYS,
    join_event_as_of,
)
from purser.sources.scratch import materialize

MODEL_DAY_KEYS = ["model_name", "batch_date"]
MODEL_PASSENGER_KEYS = ["model_name", "passenger_id"]
_RECENCY_ORDER = ("batch_date", "scored_at", "version_no", "prediction")
_SKETCH_BITS = 14


def _has_valid_prediction() -> Column:
    return is_class(col("prediction"))


def _filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    return log_df.filter(_has_valid_prediction() & col("passenger_id").isNotNull())


def filter_latest_attempts(log_df: DataFrame) -> DataFrame:
    """Keep the rows of the latest attempt for each model and day, including duplicates."""
    latest_attempts_df = materialize(
        log_df.groupBy(*MODEL_DAY_KEYS).agg(F.max("attempt_no").alias("attempt_no"))
    )
    return skew_aware_join(
        log_df, latest_attempts_df, [*MODEL_DAY_KEYS, "attempt_no"], "semi"
    ).select(*log_df.columns)


def deduplicate_log(log_df: DataFrame) -> DataFrame:
    """Remove duplicates and rows left by failed attempts from the log."""
    return filter_latest_attempts(log_df).distinct()


def get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest valid prediction per model and passenger, and the ``days`` that have one.

    Only the latest attempt for each model and day is considered.
    """
    latest_df = (
        _filter_valid_predictions(filter_latest_attempts(log_df))
        .groupBy(*MODEL_PASSENGER_KEYS)
        .agg(
            F.max(struct(*_RECENCY_ORDER)).alias("newest"),
            collect_set("batch_date").alias("days"),
        )
    )
    return latest_df.select(*MODEL_PASSENGER_KEYS, "newest.*", "days")


def merge_latest_predictions(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Merge incoming ``get_latest_predictions`` rows with existing rows for the same keys, in any arrival order."""
    previous_df = existing_df.select(
        *MODEL_PASSENGER_KEYS,
        struct(*_RECENCY_ORDER).alias("stored"),
        col("days").alias("stored_days"),
    )
    return (
        incoming_df.join(previous_df, MODEL_PASSENGER_KEYS, "left")
        .select(
            *MODEL_PASSENGER_KEYS,
            greatest("stored", struct(*_RECENCY_ORDER)).alias("newest"),
            coalesce(array_union("stored_days", "days"), "days").alias("days"),
        )
        .select(*MODEL_PASSENGER_KEYS, "newest.*", "days")
    )


def get_consistent_labels(outcomes_df: DataFrame) -> DataFrame:
    """Return one ``survived`` label per passenger, excluding passengers whose valid outcomes conflict."""
    return (
        outcomes_df.filter(is_class(col("survived")) & col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.min("survived").alias("survived"), F.max("survived").alias("highest"))
        .filter("survived = highest")
        .drop("highest")
    )


def live_metrics(log_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Compute weighted metrics per model and day, comparing deduplicated predictions with known outcomes."""
    counts_df = (
        skew_aware_join(
            deduplicate_log(log_df).filter(_has_valid_prediction()),
            get_consistent_labels(outcomes_df),
            ["passenger_id"],
            like=log_df,
        )
        .groupBy(*MODEL_DAY_KEYS)
        .agg(
            count("*").alias("n_scored"),
            *confusion_counts(col("survived"), col("prediction")),
        )
    )
    metric_cols = [column.alias(name) for name, column in weighted_scores().items()]
    return counts_df.select(
        *MODEL_DAY_KEYS, "n_scored", confusion_total().alias("n_labelled"), *metric_cols
    )


def prediction_flips(log_df: DataFrame) -> DataFrame:
    """Count, per model and day, the passengers whose prediction changed since the model's previous scoring day."""
    valid_df = _filter_valid_predictions(filter_latest_attempts(log_df))
    model_window, passenger_window = (
        Window.partitionBy(*keys).orderBy("batch_date")
        for keys in (["model_name"], MODEL_PASSENGER_KEYS)
    )
    daily_df = (
        valid_df.groupBy(*MODEL_DAY_KEYS)
        .agg(F.max("version_no").alias("version_no"))
        .select(
            *MODEL_DAY_KEYS,
            lag("batch_date").over(model_window).alias("previous_date"),
            (col("version_no") != lag("version_no").over(model_window)).alias(
                "version_changed"
            ),
        )
        .dropna(subset="previous_date")
    )
    # Each passenger is compared with their own previous scoring day. The join keeps only
    # the comparisons where that is also the model's previous scoring day.
    changes_df = (
        valid_df.groupBy(*MODEL_PASSENGER_KEYS, "batch_date")
        .agg(F.max("prediction").alias("prediction"))
        .select(
            *MODEL_DAY_KEYS,
            lag("batch_date").over(passenger_window).alias("previous_date"),
            (col("prediction") - lag("prediction").over(passenger_window)).alias(
                "change"
            ),
        )
        .groupBy(*MODEL_DAY_KEYS, "previous_date")
        .agg(
            count("*").alias("n_compared"),
            count_if(col("change") > 0).alias("n_to_positive"),
            count_if(col("change") < 0).alias("n_to_negative"),
        )
    )
    return daily_df.join(changes_df, [*MODEL_DAY_KEYS, "previous_date"], "left").fillna(
        0
    )


def stale_predictions(log_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Count, per version, day and stage, the logged rows that were scored outside Production.

    The effective event only advances over time, so an attempt whose first and last rows match the same
    event is resolved as a whole. Only the few remaining attempts need an as-of join per timestamp.
    """
    attempt_keys = [*VERSION_KEYS, "batch_date", "attempt_no"]
    time_range_aggs = [
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    ]
    attempts_df = log_df.groupBy(*attempt_keys).agg(
        count("*").alias("n_rows"), *time_range_aggs
    )
    endpoints_df = attempts_df.withColumn(
        "instant", explode(array("first_scored_at", "last_scored_at"))
    )
    event_seq = struct("event.seq")
    attempts_df = materialize(
        join_event_as_of(materialize(endpoints_df), events_df, "instant")
        .groupBy(*attempts_df.columns)
        .agg(
            F.max("event").alias("event"),
            (F.min(event_seq) == F.max(event_seq)).alias("settled"),
        )
    )
    unresolved_df = (
        skew_aware_join(
            log_df,
            attempts_df.filter(~col("settled")).select(*attempt_keys),
            attempt_keys,
            "semi",
        )
        .groupBy(*attempt_keys, "scored_at")
        .agg(count("*").alias("n_rows"), *time_range_aggs)
    )
    return (
        attempts_df.filter("settled")
        .unionByName(
            join_event_as_of(materialize(unresolved_df), events_df, "scored_at"),
            allowMissingColumns=True,
        )
        .withColumn("stage", coalesce("event.stage", lit(NO_STAGE)))
        .filter(col("stage") != PRODUCTION)
        .groupBy(*VERSION_KEYS, "batch_date", "stage")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_scored_at").alias("first_scored_at"),
            F.max("last_scored_at").alias("last_scored_at"),
        )
    )


def batch_health(log_df: DataFrame) -> DataFrame:
    """Report attempts, deduplicated rows, skipped days and positive rate vs. the prior week, per model and day."""
    daily_df = (
        deduplicate_log(log_df)
        .groupBy(*MODEL_DAY_KEYS)
        .agg(
            F.max("attempt_no").alias("n_attempts"),
            count("*").alias("n_rows"),
            count_if(_has_valid_prediction()).alias("n_classes"),
            count_if(col("prediction") == 1).alias("n_positive"),
        )
        .withColumn("day", unix_date("batch_date"))
    )
    model_window = Window.partitionBy("model_name").orderBy("day")
    prior_week_window = model_window.rangeBetween(-7, -1)
    return daily_df.select(
        *MODEL_DAY_KEYS,
        "n_attempts",
        "n_rows",
        "n_classes",
        (col("day") - lag("day").over(model_window) - 1).alias("days_skipped"),
        try_divide("n_positive", "n_classes").alias("positive_rate"),
        try_divide(
            F.sum("n_positive").over(prior_week_window),
            F.sum("n_classes").over(prior_week_window),
        ).alias("prior_rate"),
    )


def approx_passengers_per_week(log_df: DataFrame) -> DataFrame:
    """Estimate the weekly and cumulative distinct passengers scored by each model. Weeks start on Monday.

    HyperLogLog sketches (standard error under 1%) are merged across weeks, so IDs are never shuffled.
    IDs are hashed first because the sketch ignores empty strings.
    """
    cumulative_window = Window.partitionBy("model_name").orderBy("week_start")
    return (
        _filter_valid_predictions(log_df)
        .groupBy(
            "model_name",
            date_sub("batch_date", weekday("batch_date")).alias("week_start"),
        )
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("passenger_id"), _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "model_name",
            "week_start",
            "n_rows",
            hll_sketch_estimate("sketch").alias("approx_passengers"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "approx_passengers_to_date"
            ),
        )
    )
