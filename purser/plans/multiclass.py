"""Job that trains and evaluates a multiclass classifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from purser.functions.scores import METRIC_NAMES
from purser.operators.boosting import TreeSettings
from purser.operators.multiclass import (
    validate_classes,
    fit_multiclass,
    multiclass_metrics,
)
from purser.operators.splitting import holdout_split
from purser.operators.validation import Evaluation, Holdout
from purser.plans.runs import DEFAULT_EXPERIMENT, Run, utc_now, record_runs
from purser.schemas import FEATURE_TABLE, Roles
from purser.sources.registry import Registry


def train_multiclass(
    registry: Registry,
    roles: Roles,
    classes: Sequence,
    table: str = FEATURE_TABLE,
    settings: TreeSettings = TreeSettings(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> tuple[Run, DataFrame]:
    """Train a classifier on the rows whose label is in ``classes``, holding out 25% for testing.

    The six metrics and the model are logged under a new run, and ``load_model`` can reload the model from it.
    Returns the run and the rows with their split, probabilities, predicted class and exact per-split metrics.
    """
    validate_classes(roles, classes)
    started_at = utc_now()
    features = registry.warehouse.read(table)
    labeled_df = features.filter(col(roles.label).isin(list(classes)))
    split_df = holdout_split(
        labeled_df.select(*dict.fromkeys([roles.key, *roles.inputs, roles.label]))
    )
    holdout = Holdout(split_df, roles)
    model = fit_multiclass(
        holdout.cells_of("training"), roles, classes, settings, counted=True
    )
    weighted_predictions = model.classify(holdout.cells)
    metrics = multiclass_metrics(
        weighted_predictions, roles.label, "predicted_class", ["split_name"], "weight"
    )
    evaluation = Evaluation.of_metrics(metrics)
    run = Run(started_at, settings, evaluation.statistics, model)
    record_runs(registry, [run], experiment, roles)

    def get_split_score(metric: str) -> Column:
        scores = {
            split: evaluation.scores[f"{metric}_{split}"] for split in evaluation.n_rows
        }
        return coalesce(
            *[
                when(col("split_name") == split, value)
                for split, value in scores.items()
            ]
        )

    return run, model.classify(split_df).withColumns(
        {f"{metric}_score": get_split_score(metric) for metric in METRIC_NAMES}
    )
