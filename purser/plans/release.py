"""Jobs that update the registry: logging metrics, registering versions and recording promotion decisions.

Each step is a single atomic append. A step either derives its remaining work from the registry or
commits under the caller's idempotency key, so an interrupted job can be completed by rerunning it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from purser.operators.metrics import validation_report
from purser.operators.promotion import (
    DECISION_COLUMN_TYPES,
    build_promotion_inputs,
    decide_backlog,
    decide_candidates,
    decide_promotion,
    build_decision_events,
    build_rollback_events,
    is_promoted,
)
from purser.operators.versions import (
    VERSION_KEYS,
    assign_next_versions,
    rollback_targets,
    unregistered_runs,
    version_metrics,
    version_stages,
)
from purser.sources.datasets import Dataset
from purser.sources.registry import Registry
from purser.sources.scratch import materialize
from purser.sources.warehouse import COMMIT_COLUMN, commit_id

DEFAULT_METRIC = "f1_testing"


def log_metrics(registry: Registry, report: DataFrame, key: str) -> None:
    """Append a ``validation_report`` to ``run_metrics`` once per key, timestamped after all existing rows."""
    if registry.has_commit("run_metrics", key):
        return
    next_timestamp = expr(
        "greatest(unix_micros(current_timestamp()), max(unix_micros(logged_at)) + 1)"
    )
    logged_at = timestamp_micros(
        lit(registry["run_metrics"].agg(next_timestamp).first()[0])
    ).alias("logged_at")
    registry.append(
        "run_metrics",
        report.select("run_id", "metric_name", "metric_value", logged_at),
        key,
    )


def register_versions(registry: Registry, runs: DataFrame) -> DataFrame:
    """Register each finished, unregistered run as the next version of its model, and return the new versions."""
    versions = registry["model_versions"]
    new_versions = materialize(
        assign_next_versions(unregistered_runs(runs, versions), versions)
    )
    registry.append("model_versions", new_versions)
    return new_versions


def load_promotion_inputs(
    registry: Registry | Dataset, metric: str, versions: DataFrame | None = None
) -> DataFrame:
    """Run ``build_promotion_inputs`` on the given versions, or on all registered versions by default."""
    versions = registry["model_versions"] if versions is None else versions
    return build_promotion_inputs(
        versions,
        registry["stage_events"],
        registry["run_metrics"],
        registry["training_runs"],
        metric,
    )


def _record_decisions(
    registry: Registry, decisions: DataFrame, metric: str, key: str | None = None
) -> None:
    """Write all decisions, with their notes and archive events, in one atomic append to avoid partial updates."""
    events = build_decision_events(
        decisions, registry["model_versions"], registry["stage_events"], metric
    )
    registry.append("stage_events", events, key)


def _is_decided() -> Column:
    return col("outcome") != "undecided"


def apply_promotion(registry: Registry, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Evaluate each model's latest version for promotion if undecided, then record and return the decisions."""
    decisions = materialize(decide_promotion(load_promotion_inputs(registry, metric)))
    _record_decisions(registry, decisions.filter(_is_decided()), metric)
    return decisions


def clear_backlog(
    registry: Registry, key: str, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Evaluate all pending versions sequentially, record the outcomes in that order, and return the decisions.

    A retry must pass the same ``key``, and then returns the first attempt's decisions. Re-evaluating would
    compare the still-undecided versions against a later champion and could promote an older version.
    """
    key = f"backlog/{key}"
    if not registry.has_commit("stage_events", key):
        decisions = materialize(
            decide_backlog(materialize(load_promotion_inputs(registry, metric)))
        )
        report = decisions.select(
            *VERSION_KEYS,
            *DECISION_COLUMN_TYPES,
            lit(commit_id(key)).alias(COMMIT_COLUMN),
        )
        registry.warehouse.replace_partitions(
            report, "backlog_decisions", COMMIT_COLUMN
        )
        _record_decisions(registry, decisions.filter(_is_decided()), metric, key)
    return registry.read_commit("backlog_decisions", key)


def release_versions(
    registry: Registry,
    candidates: DataFrame,
    metric: str = DEFAULT_METRIC,
    force: bool = False,
) -> DataFrame:
    """Evaluate newly registered versions (one per model) for promotion and return the decisions.

    With ``force``, they are promoted even without a logged score.
    Versions decided by an earlier attempt are returned with their recorded decision.
    ``production_version`` is the model's Production version after the decision.
    """
    candidates = candidates.select(*VERSION_KEYS, "run_id")
    columns = [*candidates.columns, *DECISION_COLUMN_TYPES]
    events = registry["stage_events"]
    prior_decisions = None
    if "outcome" in events.columns:
        prior_decisions = (
            events.dropna(subset="outcome")
            .join(candidates, VERSION_KEYS)
            .select(*columns)
        )
        candidates = candidates.join(prior_decisions, VERSION_KEYS, "anti")

    versions = registry["model_versions"].join(
        candidates.select(*VERSION_KEYS, lit(True).alias("is_fresh")),
        VERSION_KEYS,
        "left",
    )
    decisions = decide_candidates(
        load_promotion_inputs(registry, metric, versions), col("is_fresh").isNotNull()
    )
    decisions = materialize(
        decisions.withColumn("outcome", lit("forced")) if force else decisions
    )
    # A version that reuses a deleted version's number inherits its events; only a new event overrides them.
    _record_decisions(
        registry, decisions.filter(_is_decided() | col("had_events")), metric
    )

    report = (
        decisions.select(*columns)
        if prior_decisions is None
        else decisions.select(*columns).unionByName(prior_decisions)
    )
    production_version = when(is_promoted(), col("version_no")).otherwise(
        col("champion_version")
    )
    return report.withColumn("production_version", production_version)


def release_evaluated_runs(
    registry: Registry,
    predictions: DataFrame,
    key: str,
    label: str = "survived",
    metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """Log metrics for each model's latest unregistered run in ``predictions``, register it and decide on promotion.

    A retry must pass the same ``key`` so that it resumes with the runs already registered
    under that key instead of selecting older ones.
    """
    if not registry.has_commit("model_versions", key):
        report = materialize(
            validation_report(predictions, label, "prediction", ["run_id"])
        )
        versions = registry["model_versions"]
        eligible_runs = unregistered_runs(registry["training_runs"], versions).join(
            report.filter(col("metric_name") == metric), "run_id", "semi"
        )
        latest_run = F.max(struct("started_at", "run_id", "artifact_uri")).alias(
            "newest"
        )
        selected_runs = materialize(
            eligible_runs.groupBy("model_name")
            .agg(latest_run)
            .select("model_name", "newest.*")
        )
        # Include a hash of the selected runs in the key, since more runs may finish before a retry.
        runs_hash = selected_runs.agg(bit_xor(xxhash64("run_id"))).first()[0]
        log_metrics(
            registry, report.join(selected_runs, "run_id", "semi"), f"{key}/{runs_hash}"
        )
        registry.append(
            "model_versions", assign_next_versions(selected_runs, versions), key
        )
    return release_versions(
        registry, registry.read_commit("model_versions", key), metric
    )


def roll_back(
    registry: Registry, condition: Column, key: str, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Roll back each model whose ``rollback_targets`` row matches ``condition`` to its earlier version.

    Returns the stage events. A retry must pass the same ``key``, or it would undo the rollback.
    """
    versions = registry["model_versions"]
    events = registry["stage_events"]
    scored_versions = version_stages(
        version_metrics(versions, registry["run_metrics"], metric), events
    )
    registry.append(
        "stage_events",
        build_rollback_events(
            rollback_targets(scored_versions).filter(condition), versions, events
        ),
        key,
    )
    return registry.read_commit("stage_events", key).select(
        *VERSION_KEYS, "seq", "stage"
    )
