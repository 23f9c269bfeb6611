"""Point-in-time feature lookup: feature rows as of a past timestamp, excluding later corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, xxhash64

from purser.operators.csv_records import tag_records_by_feed
from purser.operators.features import derive_joined_features
from purser.operators.ordered import (
    max_aggregate,
    over_earlier_rows,
    over_earlier_rows_of_small_groups,
)
from purser.operators.skew import fits_in_one_task, hot_values, skew_aware_join
from purser.schemas import (
    DEMOGRAPHICS,
    FEATURE_COLUMNS,
    PASSENGER_FEEDS,
    PASSENGER_ROLES,
    TICKETS,
    Feed,
)
from purser.sources.scratch import materialize

_KEY = PASSENGER_ROLES.key


def features_as_of(
    events_df: DataFrame,
    timestamp_col: str,
    loaded_dfs: Sequence[DataFrame],
    updates_df: DataFrame,
) -> DataFrame:
    """Left-join events on ``passenger_id`` to the feature table as of each event's ``timestamp_col``.

    The feature table consists of the tickets, demographics and outcomes in ``loaded_dfs``, merged with the updates
    that had landed by then. ``found`` indicates whether a feature row existed, and ``updated_at`` is when its latest
    update landed. Events and updates are unioned into one timeline per passenger to avoid a many-to-many join.
    The timeline is shuffled once and the joins to the loaded rows reuse its partitioning; only hot keys are reshuffled.
    """
    passthrough_cols = [column for column in events_df.columns if column != _KEY]
    landed_at = coalesce(*[col(feed.name)["landed_at"] for feed in PASSENGER_FEEDS])
    tagged_updates_df = tag_records_by_feed(updates_df, _KEY).withColumns(
        {"instant": landed_at, "is_event": lit(False)}
    )
    tagged_events_df = events_df.select(
        _KEY,
        struct(*passthrough_cols).alias("event"),
        col(timestamp_col).alias("instant"),
    )
    tagged_events_df = tagged_events_df.withColumn("is_event", lit(True))
    timeline_df = materialize(
        tagged_updates_df.unionByName(tagged_events_df, allowMissingColumns=True)
    )
    latest_aggs = {
        f"newest_{feed.name}": max_aggregate(col(feed.name)) for feed in PASSENGER_FEEDS
    }
    hot_hashes = (
        []
        if fits_in_one_task(timeline_df)
        else list(hot_values(timeline_df, xxhash64(_KEY)))
    )
    is_hot = xxhash64(_KEY).isin(hot_hashes)
    order_cols = ["instant", "is_event"]
    has_ticket = _has_ticket()

    joined_df = over_earlier_rows_of_small_groups(
        timeline_df.filter(~is_hot), [_KEY], order_cols, **latest_aggs
    ).filter("is_event")
    for feed, source_df in zip(PASSENGER_FEEDS, loaded_dfs):
        join_condition = (col(_KEY) == col("wanted")) & _uses_loaded_rows(feed)
        joined_df = joined_df.join(
            _pack_source(feed, source_df), join_condition, "left"
        ).drop("wanted")
    if hot_hashes:
        hot_events_df = materialize(
            over_earlier_rows(
                timeline_df.filter(is_hot), [_KEY], order_cols, **latest_aggs
            ).filter("is_event")
        )
        joined_df = joined_df.unionByName(
            _join_loaded_rows(
                hot_events_df, [source_df.filter(is_hot) for source_df in loaded_dfs]
            )
        )

    feed_cols = [
        when(
            has_ticket,
            coalesce(
                col(f"newest_{feed.name}")[name], col(f"loaded_{feed.name}")[name]
            ),
        ).alias(name)
        for feed in PASSENGER_FEEDS
        for name in feed.column_names
        if name != _KEY
    ]
    demographics_present = [
        col(f"{prefix}_{DEMOGRAPHICS.name}").isNotNull()
        for prefix in ("newest", "loaded")
    ]
    joined_df = joined_df.select(
        "event",
        _KEY,
        *feed_cols,
        has_ticket.alias("found"),
        when(
            has_ticket, greatest(*[col(name)["landed_at"] for name in latest_aggs])
        ).alias("updated_at"),
        (has_ticket & (demographics_present[0] | demographics_present[1])).alias(
            "has_demographics"
        ),
    )
    features_df = derive_joined_features(joined_df, col("has_demographics"))
    features_df = features_df.withColumn(
        "cabin_multi", when(col("found"), col("cabin_multi"))
    )
    return features_df.select("event.*", *FEATURE_COLUMNS, "found", "updated_at")


def _has_ticket() -> Column:
    return (
        col(f"newest_{TICKETS.name}").isNotNull()
        | col(f"loaded_{TICKETS.name}").isNotNull()
    )


def _uses_loaded_rows(feed: Feed) -> Column:
    """Return whether the feed's loaded rows apply: no update has superseded them and the passenger has a ticket."""
    has_no_update = col(f"newest_{feed.name}").isNull()
    return has_no_update if feed == TICKETS else has_no_update & _has_ticket()


def _pack_source(feed: Feed, source_df: DataFrame) -> DataFrame:
    return source_df.select(
        col(_KEY).alias("wanted"), struct("*").alias(f"loaded_{feed.name}")
    )


def _join_loaded_rows(
    hot_events_df: DataFrame, loaded_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Join the loaded rows to the materialized hot-key events, spreading each hot key across several tasks."""
    joined_df = hot_events_df
    for feed, source_df in zip(PASSENGER_FEEDS, loaded_dfs):
        joined_df = joined_df.withColumn(
            "wanted", when(_uses_loaded_rows(feed), col(_KEY))
        )
        skew_reference_df = hot_events_df.withColumn(
            "wanted", when(col(f"newest_{feed.name}").isNull(), col(_KEY))
        )
        joined_df = skew_aware_join(
            joined_df, _pack_source(feed, source_df), ["wanted"], like=skew_reference_df
        ).drop("wanted")
    return joined_df
