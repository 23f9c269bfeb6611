"""Champion/challenger job that decides pending versions by scoring them and their champions on the same rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from purser.operators.challenges import (
    CHALLENGE_METRIC,
    challenge_outcome,
    describe_challenge,
    compute_paired_scores,
)
from purser.operators.diagnostics import compare_rankings
from purser.operators.features import labelled
from purser.operators.model import TreeModel
from purser.operators.promotion import (
    DECISION_COLUMN_TYPES,
    decide_promotion,
    build_decision_events,
)
from purser.operators.ranking import compare_auc
from purser.operators.scoring import Model, map_model_batches, join_artifacts
from purser.operators.versions import VERSION_KEYS
from purser.plans.release import DEFAULT_METRIC, load_promotion_inputs
from purser.plans.runs import load_folder_model
from purser.schemas import PASSENGER_ROLES, Roles
from purser.sources.registry import Registry
from purser.sources.scratch import materialize
from purser.sources.warehouse import COMMIT_COLUMN, commit_id

DECISIONS_TABLE = "auc_decisions"
_MODEL_ROLES = ("candidate", "champion")


def promote_by_auc(
    registry: Registry,
    features_df: DataFrame,
    key: str,
    min_lead: float = 0.0,
    roles: Roles = PASSENGER_ROLES,
) -> DataFrame:
    """Apply ``challenge_outcome`` to each model's latest version, if undecided, then record and return the results.

    The two versions may be of any flavor and need no logged metric. Pass rows that neither was trained on, as
    leakage inflates that version's AUC. The AUC is null for a version without a saved model. It is null for both
    versions if the rows lack a class or if either leaves a row unscored, so no model can select its own test set.
    ``key`` is an idempotency key: a retry must pass the same value, and returns the decisions originally recorded.
    """
    key = f"{CHALLENGE_METRIC}/{key}"
    if not registry.has_commit("stage_events", key):
        pending_df = decide_promotion(
            load_promotion_inputs(registry, DEFAULT_METRIC)
        ).drop("candidate_score", "champion_score")
        pending_df = materialize(pending_df.drop("outcome"))
        auc_df = _compare_pair_aucs(
            materialize(_get_saved_model_pairs(registry, pending_df)),
            features_df,
            roles,
        )
        outcomes_df = pending_df.join(auc_df, "model_name", "left").withColumn(
            "outcome", challenge_outcome(min_lead)
        )
        decisions_df = materialize(
            outcomes_df.withColumn(COMMIT_COLUMN, lit(commit_id(key)))
        )
        report_df = decisions_df.select(
            *VERSION_KEYS,
            *DECISION_COLUMN_TYPES,
            "n_rows",
            "standard_error",
            COMMIT_COLUMN,
        )
        registry.warehouse.replace_partitions(report_df, DECISIONS_TABLE, COMMIT_COLUMN)
        decided_df = decisions_df.filter("outcome != 'undecided'")
        description = describe_challenge(min_lead)
        events_df = build_decision_events(
            decided_df,
            registry["model_versions"],
            registry["stage_events"],
            CHALLENGE_METRIC,
            description,
        )
        registry.append("stage_events", events_df, key)
    return registry.read_commit(DECISIONS_TABLE, key)


def _get_saved_model_pairs(registry: Registry, pending_df: DataFrame) -> DataFrame:
    """Pair each saved ``candidate`` with its ``champion``. If there is none, use the candidate and set ``alone``."""
    trees_df = registry["model_artifacts"].select("run_id", struct("*").alias("trees"))
    artifacts_df = trees_df.unionByName(
        registry["model_folders"].select("run_id", "flavor", "folder"),
        allowMissingColumns=True,
    )
    champion_versions_df = pending_df.select(
        "model_name", col("champion_version").alias("version_no")
    )
    run_dfs = (
        pending_df,
        registry["model_versions"].join(champion_versions_df, VERSION_KEYS),
    )
    candidates_df, champions_df = (
        join_artifacts(
            runs_df.select("model_name", "run_id"), artifacts_df, model_role
        ).drop("run_id")
        for model_role, runs_df in zip(_MODEL_ROLES, run_dfs)
    )
    fallback_columns = {
        "alone": isnull("champion"),
        "champion": coalesce("champion", "candidate"),
    }
    return candidates_df.join(champions_df, "model_name", "left").withColumns(
        fallback_columns
    )


def _compare_pair_aucs(
    pairs_df: DataFrame, features_df: DataFrame, roles: Roles
) -> DataFrame:
    """Return both AUCs and the standard error per model. Tree model pairs share scans; other pairs scan separately."""

    def load_model(artifact: Row) -> Model:
        return (
            TreeModel.from_artifact(artifact.trees, roles)
            if artifact.trees
            else load_folder_model(pairs_df.sparkSession, artifact)
        )

    def score_pair(pair: Row) -> DataFrame:
        scores_df = compute_paired_scores(
            load_model(pair.candidate), load_model(pair.champion), features_df, roles
        )
        return scores_df.withColumn("model_name", lit(pair.model_name))

    def score_batch(batch: Sequence[Row]) -> DataFrame:
        return reduce(DataFrame.union, map(score_pair, batch))

    is_tree_pair = isnotnull("candidate.trees") & isnotnull("champion.trees")
    tree_pairs_df = pairs_df.filter(is_tree_pair).select(
        "model_name",
        *[col(f"{model_role}.trees").alias(model_role) for model_role in _MODEL_ROLES],
    )
    auc_df = compare_rankings(tree_pairs_df, features_df, roles).drop("would_promote")
    other_pairs_df = pairs_df.filter(~is_tree_pair)
    n_rows = col("n_positive") + col("n_negative")
    if not other_pairs_df.isEmpty():
        other_auc_df = compare_auc(
            map_model_batches(other_pairs_df, score_batch),
            roles.label,
            *_MODEL_ROLES,
            ["model_name"],
        )
        auc_df = auc_df.unionByName(
            other_auc_df.filter(n_rows == labelled(features_df, roles).count())
        )
    return auc_df.join(pairs_df.select("model_name", "alone"), "model_name").select(
        "model_name",
        n_rows.alias("n_rows"),
        col("candidate_auc").alias("candidate_score"),
        when(~col("alone"), col("champion_auc")).alias("champion_score"),
        when(~col("alone"), col("standard_error")).alias("standard_error"),
    )
