"""Compare a candidate model version with the production champion by ROC AUC on the same labelled rows.

Logged metrics come from different datasets, are rounded, and depend on a classification threshold. AUC on a
shared dataset avoids these problems, and its standard error shows whether a difference is significant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    format_string,
    lit,
    struct,
    when,
)

from purser.operators.features import labelled
from purser.operators.promotion import describe_decision, outcome
from purser.operators.scoring import Model, rank
from purser.schemas import PASSENGER_ROLES, Roles

CHALLENGE_METRIC = "auc"
_SCORE_COLUMN = "_rank_score"


def compute_paired_scores(
    candidate: Model,
    champion: Model,
    features: DataFrame,
    roles: Roles = PASSENGER_ROLES,
) -> DataFrame:
    """Return each labelled row's label and its ``candidate`` and ``champion`` scores from ``rank``, without a join."""
    candidate_df = rank(candidate, labelled(features, roles), roles, _SCORE_COLUMN)
    # Nest the candidate score in the label column, which models never receive, so it cannot leak into the champion's inputs.
    nested_df = candidate_df.withColumn(
        roles.label, struct(roles.label, col(_SCORE_COLUMN).alias("candidate"))
    ).drop(_SCORE_COLUMN)
    return rank(champion, nested_df, roles, _SCORE_COLUMN).select(
        f"{roles.label}.*", col(_SCORE_COLUMN).alias("champion")
    )


def challenge_outcome(min_z_score: float = 0.0) -> Column:
    """Return the promotion outcome, requiring an AUC gain of at least ``min_z_score`` times the ``standard_error``.

    At 0, a tie is promoted. 1.64 requires a significant improvement at the 5% level, and -1.64 rejects only a
    significant regression at that level. The outcome is 'undecided' if the standard error is needed but null.
    """
    min_gain = min_z_score * col("standard_error") if min_z_score else lit(0.0)
    auc_gain = col("candidate_score") - col("champion_score")
    decision = (
        when(min_gain.isNull(), "undecided")
        .when(auc_gain >= min_gain, "promoted")
        .otherwise("rejected")
    )
    return when(outcome().isin("promoted", "rejected"), decision).otherwise(outcome())


def describe_challenge(min_z_score: float = 0.0) -> Column:
    """Return the audit note for a decision, including both AUCs and the standard error if they were compared."""
    template = (
        "Decision: %s. On the same %d rows this version's AUC is %.4f and the Production version's %.4f. "
        f"The lead had to be at least {min_z_score:g} times its standard error (%s)."
    )
    formatted_error = coalesce(format_number("standard_error", 4), lit("unknown"))
    comparison_note = format_string(
        template,
        "outcome",
        "n_rows",
        "candidate_score",
        "champion_score",
        formatted_error,
    )
    return when(col("outcome").isin("promoted", "rejected"), comparison_note).otherwise(
        describe_decision(CHALLENGE_METRIC)
    )
