"""Model registry state, derived from model versions and their stage events.

Events may arrive late or be duplicated, and are ordered only by ``seq``. Aggregations are used instead of
window functions wherever possible, so a model with a long history is partially aggregated before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    isnan,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from purser.operators.experiments import filter_finished_runs, pivot_run_metrics
from purser.operators.ordered import max_aggregate, add_row_numbers, over_earlier_rows
from purser.operators.skew import skew_aware_join

NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
VERSION_KEYS = ["model_name", "version_no"]


def in_production() -> Column:
    return col("stage") == PRODUCTION


def version_stages(versions_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return every version with its current ``stage`` and a summary of its events.

    The summary has the latest ``description``, ``n_events``, ``decided`` (whether it has any event)
    and ``live_seq`` (the ``seq`` at which it was last set to Production).
    """
    event_summary_df = events_df.groupBy(*VERSION_KEYS).agg(
        max_by("stage", "seq").alias("stage"),
        max_by("description", when(col("description").isNotNull(), col("seq"))).alias(
            "description"
        ),
        count_distinct("seq").alias("n_events"),
        F.max(when(in_production(), col("seq"))).alias("live_seq"),
    )
    stages_df = versions_df.join(event_summary_df, VERSION_KEYS, "left").withColumn(
        "decided", col("stage").isNotNull()
    )
    return stages_df.fillna({"stage": NO_STAGE, "n_events": 0})


def max_version_where(condition: Column, *columns: str) -> Column:
    """Aggregate to a struct of the highest matching version and its ``columns``, or null if none matches."""
    return F.max(when(condition, struct("version_no", *columns)))


def resolve_stage(stages_df: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Return each model's highest version in a stage (all null if none) and its number of versions in that stage."""
    is_in_stage = col("stage") == stage
    return (
        stages_df.groupBy("model_name")
        .agg(
            max_version_where(is_in_stage, "run_id", "source_uri").alias("found"),
            count_if(is_in_stage).alias("n_in_stage"),
        )
        .select("model_name", "found.*", "n_in_stage")
    )


def version_metrics(
    versions_df: DataFrame, run_metrics_df: DataFrame, metric: str = "f1_testing"
) -> DataFrame:
    """Add ``score``: the latest value of the metric logged by the version's run, or null if it was never logged."""
    return skew_aware_join(
        versions_df,
        pivot_run_metrics(run_metrics_df, [metric]).withColumnRenamed(metric, "score"),
        ["run_id"],
    )


def unregistered_runs(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the finished runs that have a model name but no registered version yet."""
    registered_df = versions_df.select("run_id").distinct()
    return (
        filter_finished_runs(runs_df)
        .filter(col("model_name").isNotNull())
        .join(registered_df, "run_id", "anti")
    )


def assign_next_versions(runs_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Build version rows for the runs, numbered by start time and continuing from each model's highest version."""
    selected_df = runs_df.select("model_name", "started_at", "run_id", "artifact_uri")
    numbered_df = add_row_numbers(
        selected_df, ["model_name"], ["started_at", "run_id"], "place"
    )
    max_versions_df = versions_df.groupBy("model_name").agg(
        F.max("version_no").alias("taken")
    )
    return skew_aware_join(
        numbered_df, max_versions_df, ["model_name"], like=selected_df
    ).select(
        "model_name",
        (coalesce("taken", lit(0)) + col("place")).alias("version_no"),
        "run_id",
        concat("artifact_uri", lit("/model")).alias("source_uri"),
        current_timestamp().alias("created_at"),
    )


def rollback_targets(scored_df: DataFrame) -> DataFrame:
    """For each model in Production, return the most recently promoted archived version and both versions' scores."""
    is_rollback_candidate = (col("stage") == ARCHIVED) & col("live_seq").isNotNull()
    return (
        scored_df.groupBy("model_name")
        .agg(
            max_version_where(in_production(), "score").alias("live"),
            F.max(
                when(
                    is_rollback_candidate,
                    struct("live_seq", "version_no", "run_id", "score"),
                )
            ).alias("target"),
        )
        .filter(col("live").isNotNull())
        .selectExpr(
            "model_name",
            "live.version_no",
            "live.score AS current_score",
            "target.version_no AS target_version",
            "target.run_id AS target_run_id",
            "target.score AS target_score",
        )
    )


def production_periods(events_df: DataFrame) -> DataFrame:
    """Return each continuous period that a version spent in Production, with the event that ended it.

    Events are grouped by the preceding non-Production event (gaps and islands). Each group has zero or
    more consecutive Production events, followed by at most one other event, which ends the period.
    """
    deduplicated_df = events_df.select(
        *VERSION_KEYS, "seq", "stage", "event_at"
    ).distinct()
    grouped_df = over_earlier_rows(
        deduplicated_df,
        VERSION_KEYS,
        ["seq"],
        after=max_aggregate(when(~in_production(), col("seq"))),
    )
    return (
        grouped_df.groupBy(*VERSION_KEYS, "after")
        .agg(
            F.min(when(in_production(), col("seq"))).alias("start_seq"),
            min_by("event_at", "seq").alias("started_at"),
            F.max(when(~in_production(), col("event_at"))).alias("ended_at"),
            F.max(when(~in_production(), col("stage"))).alias("next_stage"),
        )
        .filter(col("start_seq").isNotNull())
        .drop("after")
    )


def join_event_as_of(
    probes_df: DataFrame, events_df: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add ``event``: the ``seq`` and ``stage`` of each probe row's version as of its timestamp, or null.

    Probe rows and events are unioned into one timeline per version, so the cost is linear in both.
    """
    changes_df = events_df.select(
        *VERSION_KEYS,
        col("event_at").alias(timestamp_column),
        struct("seq", "stage").alias("change")
    )
    timeline_df = probes_df.unionByName(changes_df.distinct(), allowMissingColumns=True)
    timeline_df = timeline_df.withColumn("is_probe", col("change").isNull())
    filled_df = over_earlier_rows(
        timeline_df,
        VERSION_KEYS,
        [timestamp_column, "is_probe"],
        event=max_aggregate(col("change")),
    )
    return filled_df.filter("is_probe").select(*probes_df.columns, "event")


def audit_registry(
    versions_df: DataFrame,
    events_df: DataFrame,
    run_metrics_df: DataFrame,
    runs_df: DataFrame,
) -> DataFrame:
    """Return one row per version and integrity issue that could break or mislead training and scoring."""
    stages_df = version_stages(versions_df, events_df)
    production_df = resolve_stage(stages_df).select(
        "model_name", col("version_no").alias("live_version")
    )
    known_runs_df = runs_df.select("run_id", lit(True).alias("known_run"))
    scored_df = version_stages(version_metrics(versions_df, run_metrics_df), events_df)
    enriched_df = skew_aware_join(
        skew_aware_join(scored_df, known_runs_df, ["run_id"], like=versions_df),
        production_df,
        ["model_name"],
        like=versions_df,
    )
    checks = {
        "extra_production": in_production() & (col("version_no") < col("live_version")),
        "unknown_run": col("known_run").isNull(),
        "no_score": col("score").isNull() | isnan("score"),
    }
    findings = array(*[when(condition, name) for name, condition in checks.items()])
    orphans_df = (
        events_df.select(*VERSION_KEYS)
        .distinct()
        .join(versions_df, VERSION_KEYS, "anti")
    )
    return (
        enriched_df.select(*VERSION_KEYS, explode(findings).alias("finding"))
        .dropna(subset="finding")
        .unionByName(orphans_df.withColumn("finding", lit("orphan_events")))
    )
