"""Decide which version of each model is promoted to Production, for any number of models at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    expr,
    format_string,
    isnan,
    lit,
    struct,
    when,
)

from purser.operators.experiments import pivot_run_metrics
from purser.operators.ordered import max_aggregate, over_earlier_rows, sum_aggregate
from purser.operators.skew import skew_aware_join
from purser.operators.versions import (
    ARCHIVED,
    NO_STAGE,
    PRODUCTION,
    VERSION_KEYS,
    max_version_where,
    in_production,
    version_metrics,
    version_stages,
)

PROMOTED_OUTCOMES = ("promoted", "first", "forced")
# Schema of a promotion decision; its stage event stores the same columns.
DECISION_COLUMN_TYPES = {
    "champion_version": "bigint",
    "candidate_score": "double",
    "champion_score": "double",
    "compare_versions": "boolean",
    "outcome": "string",
}


def outcome() -> Column:
    """Apply the promotion rules in order. Scores are compared as stored, and a tie promotes the candidate."""
    candidate_score = col("candidate_score")
    champion_score = col("champion_score")
    return (
        when(candidate_score.isNull(), "undecided")
        .when(~col("compare_versions"), "forced")
        .when(col("champion_version").isNull(), "first")
        .when(champion_score.isNull(), "undecided")
        .when(
            ~isnan(candidate_score)
            & ~isnan(champion_score)
            & (candidate_score >= champion_score),
            "promoted",
        )
        .otherwise("rejected")
    )


def is_promoted() -> Column:
    return col("outcome").isin(*PROMOTED_OUTCOMES)


def describe_decision(metric: str) -> Column:
    """Build a decision's audit note: its outcome, the reason, and both scores if they were compared."""

    def format_comparison(relation: str) -> Column:
        template = f"On {metric} this version scores %.2f, which {relation} the Production version's %.2f."
        return format_string(template, "candidate_score", "champion_score")

    reason = (
        when(col("outcome") == "promoted", format_comparison("is at least"))
        .when(col("outcome") == "rejected", format_comparison("does not reach"))
        .when(
            col("outcome") == "first",
            "No Production version existed, so this one goes live.",
        )
        .when(
            col("outcome") == "forced",
            "No comparison was requested, so this version goes live.",
        )
        .otherwise(f"A stored {metric} to compare is missing.")
    )
    return format_string("Decision: %s. %s", "outcome", reason)


def _with_compare_flags(
    df: DataFrame, runs: DataFrame, versions: DataFrame
) -> DataFrame:
    flags_df = runs.select("run_id", "compare_versions")
    return skew_aware_join(df, flags_df, ["run_id"], like=versions).fillna(
        {"compare_versions": True}
    )


def build_promotion_inputs(
    versions: DataFrame,
    events: DataFrame,
    run_metrics: DataFrame,
    runs: DataFrame,
    metric: str = "f1_testing",
) -> DataFrame:
    """Return every version with its stage, stored ``score`` and its run's ``compare_versions`` flag."""
    return version_stages(
        _with_compare_flags(
            version_metrics(versions, run_metrics, metric), runs, versions
        ),
        events,
    )


def decide_candidates(promotion_inputs: DataFrame, is_candidate: Column) -> DataFrame:
    """Evaluate each model's latest candidate in ``build_promotion_inputs`` output against its Production version."""
    return (
        promotion_inputs.groupBy("model_name")
        .agg(
            max_version_where(
                is_candidate, "run_id", "score", "compare_versions", "decided"
            ).alias("candidate"),
            max_version_where(in_production() & ~is_candidate, "score").alias(
                "champion"
            ),
            F.max("version_no").alias("highest_version"),
        )
        .filter(col("candidate").isNotNull())
        .selectExpr(
            "model_name",
            "candidate.version_no",
            "candidate.run_id",
            "champion.version_no AS champion_version",
            "candidate.score AS candidate_score",
            "champion.score AS champion_score",
            "candidate.compare_versions",
            "candidate.decided AS had_events",
            "candidate.version_no = highest_version AS is_newest",
            "1L AS turn",
        )
        .withColumn("outcome", outcome())
    )


def decide_promotion(promotion_inputs: DataFrame) -> DataFrame:
    """Evaluate each model's latest version for promotion, provided it has no stage events yet."""
    return decide_candidates(promotion_inputs, ~col("decided")).filter("is_newest")


def decide_sequentially(queue_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Evaluate each group's candidates in version order, each against the champion after the earlier decisions.

    ``queue_df`` has ``version_no``, ``score``, ``compare_versions`` and ``is_candidate``. Each group
    has at most one non-candidate row, which is its initial champion.

    The rules look sequential but reduce to two running maxima, so no group has to be processed in a
    single task. A version promoted without a comparison starts a new segment (``era``). Within a segment
    the champion is the version with the best score so far, with ties going to the later version, unless
    the segment started with a null or NaN score, which no candidate can beat.
    """
    order_cols = ["is_candidate", "version_no"]
    score = col("score")
    sort_key = struct(*order_cols)
    starts_segment = ~col("is_candidate") | (
        score.isNotNull() & ~col("compare_versions")
    )
    segmented_df = over_earlier_rows(
        queue_df,
        group_cols,
        order_cols,
        earlier_era=max_aggregate(when(starts_segment, sort_key)),
        has_champion=max_aggregate(when(starts_segment | score.isNotNull(), True)),
        n_earlier=sum_aggregate(col("is_candidate").cast("int")),
    )
    is_comparable = score.isNotNull() & ~isnan(score)
    skips_comparison = starts_segment | (
        score.isNotNull() & col("has_champion").isNull()
    )
    rank_key = struct(
        when(starts_segment, sort_key).otherwise(col("earlier_era")).alias("era"),
        (~is_comparable).alias("unbeatable"),
        score,
        *order_cols,
    )
    with_champion_df = over_earlier_rows(
        segmented_df,
        group_cols,
        order_cols,
        champion=max_aggregate(when(skips_comparison | is_comparable, rank_key)),
    )
    return (
        with_champion_df.filter("is_candidate")
        .selectExpr(
            *group_cols,
            "version_no",
            "champion.version_no AS champion_version",
            "score AS candidate_score",
            "champion.score AS champion_score",
            "compare_versions",
            "coalesce(n_earlier, 0) + 1 AS turn",
        )
        .withColumn("outcome", outcome())
    )


def decide_backlog(promotion_inputs: DataFrame) -> DataFrame:
    """Evaluate all versions without stage events in order, starting from each model's Production version."""
    columns = ["score", "compare_versions"]
    pending_df = promotion_inputs.filter(~col("decided")).select(
        *VERSION_KEYS, *columns, lit(True).alias("is_candidate")
    )
    champions_df = (
        promotion_inputs.filter(in_production())
        .groupBy("model_name")
        .agg(max_version_where(lit(True), *columns).alias("champion"))
        .select("model_name", "champion.*", lit(False).alias("is_candidate"))
    )
    return decide_sequentially(pending_df.unionByName(champions_df), ["model_name"])


def replay_history(
    versions: DataFrame, run_metrics: DataFrame, runs: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Replay each model's promotion history under each metric, returning the final champion and outcome counts."""
    scored_df = skew_aware_join(
        versions, pivot_run_metrics(run_metrics, metrics), ["run_id"]
    )
    queue_df = (
        _with_compare_flags(scored_df, runs, versions)
        .unpivot(
            [*VERSION_KEYS, "compare_versions"], list(metrics), "metric_name", "score"
        )
        .withColumn("is_candidate", lit(True))
    )
    last_promoted = max_version_where(is_promoted(), "candidate_score")
    return (
        decide_sequentially(queue_df, ["model_name", "metric_name"])
        .groupBy("model_name", "metric_name")
        .agg(
            last_promoted["version_no"].alias("champion_version"),
            last_promoted["candidate_score"].alias("champion_score"),
            count_if(is_promoted()).alias("n_won"),
            count_if(col("outcome") == "rejected").alias("n_rejected"),
            count_if(col("outcome") == "undecided").alias("n_undecided"),
        )
    )


def build_decision_events(
    decisions: DataFrame,
    versions: DataFrame,
    events: DataFrame,
    metric: str,
    note: Column | None = None,
) -> DataFrame:
    """Build the stage events that apply the decisions, continuing from each model's last ``seq``.

    A promoted version moves to Production and the previous champion is archived under the same ``seq``.
    A model's first promotion in the batch also archives any other version still in Production. All other
    outcomes are recorded under stage 'None'. If given, ``note`` overrides ``describe_decision``.
    """
    last_seq_df = events.groupBy("model_name").agg(F.max("seq").alias("last_seq"))
    sequenced_df = skew_aware_join(decisions, last_seq_df, ["model_name"]).withColumn(
        "seq", expr("coalesce(last_seq, 0) + turn")
    )
    candidate_events_df = sequenced_df.select(
        *VERSION_KEYS,
        "seq",
        when(is_promoted(), PRODUCTION).otherwise(NO_STAGE).alias("stage"),
        (describe_decision(metric) if note is None else note).alias("description"),
        *DECISION_COLUMN_TYPES,
    )
    promoted_df = sequenced_df.filter(is_promoted())
    superseded_df = promoted_df.select(
        "model_name", col("champion_version").alias("version_no"), "seq"
    ).dropna()
    promotion = struct("seq", "champion_version", "version_no")
    first_promotions_df = promoted_df.groupBy("model_name").agg(
        F.min(promotion).alias("win")
    )
    stale_production_df = (
        skew_aware_join(
            version_stages(versions, events).filter(in_production()),
            first_promotions_df,
            ["model_name"],
            "inner",
            versions,
        )
        .filter("version_no NOT IN (win.champion_version, win.version_no)")
        .select(*VERSION_KEYS, "win.seq")
    )
    archived_df = superseded_df.unionByName(stale_production_df).withColumn(
        "stage", lit(ARCHIVED)
    )
    return candidate_events_df.unionByName(
        archived_df, allowMissingColumns=True
    ).withColumn("event_at", current_timestamp())


def build_rollback_events(
    targets: DataFrame, versions: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the stage events that restore each model's ``target_version`` and archive its other Production versions."""
    next_seq_df = events.groupBy("model_name").agg((F.max("seq") + 1).alias("seq"))
    rollbacks_df = targets.dropna(subset="target_version").join(
        next_seq_df, "model_name"
    )
    rollbacks_df = rollbacks_df.select("model_name", "target_version", "seq")
    is_target = col("version_no") == col("target_version")
    return (
        skew_aware_join(
            version_stages(versions, events),
            rollbacks_df,
            ["model_name"],
            "inner",
            versions,
        )
        .filter(is_target | in_production())
        .select(
            *VERSION_KEYS,
            "seq",
            when(is_target, PRODUCTION).otherwise(ARCHIVED).alias("stage"),
            when(is_target, "Restored by a rollback.")
            .otherwise("Withdrawn by a rollback.")
            .alias("description"),
            # Use typed nulls: a rollback is not a promotion decision, but both write to the same events table.
            *[
                lit(None).cast(data_type).alias(column)
                for column, data_type in DECISION_COLUMN_TYPES.items()
            ],
            current_timestamp().alias("event_at"),
        )
    )
