"""Holdout evaluation, cross-validation and early stopping for classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, posexplode

from purser.functions.scores import METRIC_NAMES, confusion_counts
from purser.functions.values import round_metric
from purser.operators.boosting import TrainingSet, TreeSettings
from purser.operators.diagnostics import staged_metrics
from purser.operators.features import count_cells, labelled
from purser.operators.metrics import add_weighted_scores
from purser.operators.model import (
    TreeModel,
    margin_at_position,
    margin_to_class,
    margins,
)
from purser.operators.resumable_boosting import Boosting
from purser.operators.scoring import score
from purser.operators.splitting import assign_folds, holdout_split
from purser.schemas import PASSENGER_ROLES, Roles
from purser.session import run_concurrently
from purser.sources.scratch import materialize


def select_labelled_rows(
    features_df: DataFrame, roles: Roles = PASSENGER_ROLES
) -> DataFrame:
    """Select the key, input and label columns of the labelled rows. Every split is computed from these."""
    return labelled(features_df, roles).select(roles.key, *roles.inputs, roles.label)


@dataclass(frozen=True)
class Evaluation:
    """One model's results per split: row counts, and exact and rounded metrics keyed by name."""

    n_rows: dict[str, int]
    scores: dict[str, float]
    statistics: dict[str, float]

    @classmethod
    def of_sides(cls, splits: Sequence[Row]) -> "Evaluation":
        def get_metrics(suffix: str) -> dict[str, float]:
            return {
                f"{name}_{split.split_name}": split[f"{name}_{suffix}"]
                for split in splits
                for name in METRIC_NAMES
            }

        return cls(
            {split.split_name: split.n_rows for split in splits},
            get_metrics("score"),
            get_metrics("rounded"),
        )

    @classmethod
    def of_metrics(cls, metrics_df: DataFrame) -> "Evaluation":
        """Build an evaluation from the weighted scores per ``split_name``."""
        return cls.of_sides(_with_rounded_scores(metrics_df).collect())


def _with_rounded_scores(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumns(
        {f"{name}_rounded": round_metric(col(f"{name}_score")) for name in METRIC_NAMES}
    )


class Holdout:
    """A dataset split by ``split_name`` and aggregated into weighted rows (``cells``) for training and evaluation."""

    def __init__(self, df: DataFrame, roles: Roles = PASSENGER_ROLES):
        self.rows = df
        self.roles = roles
        self.cells = materialize(count_cells(df, roles, by=["split_name"]))

    @classmethod
    def draw(cls, features_df: DataFrame, roles: Roles = PASSENGER_ROLES) -> "Holdout":
        """Hold out a quarter of the labelled rows for testing."""
        return cls(holdout_split(select_labelled_rows(features_df, roles)), roles)

    def cells_of(self, split_name: str) -> DataFrame:
        return self.cells.filter(col("split_name") == split_name)

    def training_side(self) -> TrainingSet:
        return TrainingSet(self.cells_of("training"), self.roles)

    def all_sides(self) -> TrainingSet:
        return TrainingSet(self.cells, self.roles)

    def evaluate(self, models: Sequence[TreeModel]) -> list[Evaluation]:
        """Evaluate all models on every split in a single pass."""
        label = col(self.roles.label)
        counts_df = (
            self.cells.select(
                "split_name",
                label,
                "weight",
                posexplode(margins(models)).alias("position", "margin"),
            )
            .groupBy("position", "split_name")
            .agg(
                *confusion_counts(label, margin_to_class(col("margin")), col("weight"))
            )
        )
        metric_rows = _with_rounded_scores(add_weighted_scores(counts_df)).collect()
        return [
            Evaluation.of_sides([row for row in metric_rows if row.position == i])
            for i in range(len(models))
        ]

    def loss_curves(self, model: TreeModel) -> dict[str, list[float]]:
        """Return the mean log loss after each tree, per split."""
        curves: dict[str, list[float]] = {}
        stages_df = staged_metrics(
            model, self.cells, self.roles, by=["split_name"]
        ).dropna(subset="split_name")
        for stage in sorted(stages_df.collect(), key=lambda stage: stage.tree_no):
            curves.setdefault(stage.split_name, []).append(stage.log_loss)
        return curves


def predict_holdout(
    features_df: DataFrame,
    roles: Roles = PASSENGER_ROLES,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return the labelled rows with their split and the class predicted by a model fitted on the training split."""
    holdout = Holdout.draw(features_df, roles)
    return score(holdout.training_side().fit(settings), holdout.rows, roles)


def cross_validate(
    features_df: DataFrame,
    roles: Roles = PASSENGER_ROLES,
    settings: TreeSettings = TreeSettings(),
    n_folds: int = 4,
) -> DataFrame:
    """Return the labelled rows with their fold and out-of-fold predicted class."""
    folds_df = assign_folds(select_labelled_rows(features_df, roles), n_folds)
    weighted_df = materialize(count_cells(folds_df, roles, by=["fold_no"]))

    def fit_excluding_fold(fold_no: int) -> TreeModel:
        return TrainingSet(weighted_df.filter(col("fold_no") != fold_no), roles).fit(
            settings
        )

    models = run_concurrently(
        folds_df.sparkSession,
        [partial(fit_excluding_fold, fold_no) for fold_no in range(1, n_folds + 1)],
    )
    return folds_df.withColumn(
        "predictions", margin_to_class(margin_at_position(models, col("fold_no") - 1))
    )


def find_early_stopping_point(
    losses: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the round with the lowest loss and the round at which training stops (the last, if not stopped early)."""
    best_round = 1
    for n_trees, loss in enumerate(losses, 1):
        if loss < losses[best_round - 1]:
            best_round = n_trees
        if n_trees - best_round == patience:
            return best_round, n_trees
    return best_round, len(losses)


def boost_with_early_stopping(
    holdout: Holdout,
    settings: TreeSettings = TreeSettings(n_estimators=50),
    patience: int = 5,
) -> list[dict]:
    """Train with early stopping and return the training and testing loss for each round.

    Training stops ``patience`` rounds after the lowest testing loss, or at ``settings.n_estimators``. Trees are
    added one at a time to stored margins, so none is fitted twice or after the last reported round.
    """
    boosting = Boosting(
        holdout.cells_of("training"),
        holdout.roles,
        held_out=holdout.cells_of("testing"),
    )
    losses, best_round, last_round = [], 0, 0
    while last_round < settings.n_estimators and last_round - best_round < patience:
        boosting.add_round(settings)
        losses.append(boosting.losses())
        best_round, last_round = find_early_stopping_point(
            [testing_loss for _, testing_loss in losses], patience
        )
    return [
        {
            "round_no": round_no,
            "training_loss": training_loss,
            "testing_loss": testing_loss,
            "is_best": round_no == best_round,
        }
        for round_no, (training_loss, testing_loss) in enumerate(losses, 1)
    ]
