"""Hyperparameter tuning jobs that log every trial as a run."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from purser.operators.boosting import TreeSettings
from purser.operators.model import TreeModel
from purser.operators.search import SearchSpace, propose_trials
from purser.operators.splitting import SEED, assign_folds
from purser.operators.validation import Holdout, select_labelled_rows
from purser.plans.runs import Run, utc_now, record_runs
from purser.schemas import PASSENGER_ROLES, Roles
from purser.session import run_concurrently
from purser.sources.datasets import create_small_df
from purser.sources.registry import Registry

TUNING_EXPERIMENT = "/survival/tuning"


def grid_search(
    registry: Registry,
    features: DataFrame,
    tree_counts: Sequence[int] = (10, 25),
    depths: Sequence[int] = (3, 5, 7),
    roles: Roles = PASSENGER_ROLES,
    experiment: str = TUNING_EXPERIMENT,
) -> DataFrame:
    """Evaluate every combination of tree count and depth on one holdout split. Ties go to the smaller model.

    A model with fewer trees is a prefix of one with more, so each depth is fitted once and then truncated.
    """
    started_at = utc_now()
    holdout = Holdout.draw(features, roles)
    training_set = holdout.training_side()
    fit_tasks = [
        partial(training_set.fit, TreeSettings(max(tree_counts), depth))
        for depth in depths
    ]
    models_by_depth = dict(zip(depths, run_concurrently(registry.spark, fit_tasks)))
    grid = [
        TreeSettings(n_trees, depth)
        for n_trees in sorted(tree_counts)
        for depth in sorted(depths)
    ]
    models = [
        models_by_depth[settings.max_depth].first_trees(settings.n_estimators)
        for settings in grid
    ]
    results = dict(zip(grid, holdout.evaluate(models)))
    runs = [
        Run(started_at, settings, result.statistics)
        for settings, result in results.items()
    ]
    record_runs(registry, runs, experiment, roles)

    best_settings = max(
        grid, key=lambda settings: results[settings].scores["f1_testing"]
    )
    report = [
        {
            **asdict(settings),
            **{f"n_{split}": n_rows for split, n_rows in result.n_rows.items()},
            **result.scores,
            "is_best": settings == best_settings,
        }
        for settings, result in results.items()
    ]
    return create_small_df(
        registry.spark,
        report,
        "n_estimators int, max_depth int, n_training bigint, n_testing bigint, "
        "f1_training double, f1_testing double, is_best boolean",
    )


@dataclass(frozen=True)
class _Trial:
    wave_no: int
    settings: TreeSettings
    model: TreeModel
    loss: float


def adaptive_search(
    registry: Registry,
    features: DataFrame,
    waves: Sequence[int] = (4, 2, 2),
    space: SearchSpace = SearchSpace(),
    roles: Roles = PASSENGER_ROLES,
    experiment: str = TUNING_EXPERIMENT,
) -> DataFrame:
    """Tune depth and learning rate in waves of parallel trials, proposing each wave from all earlier results.

    Trials train on 60% of the rows and are ranked by log loss on a 20% validation split, which also selects
    each trial's tree count. The remaining 20% is not used for model selection, so ``f1_testing`` is unbiased.
    A final model is fitted on all labelled rows with the best settings and saved with the best trial's run.
    """
    started_at = utc_now()
    folds_df = assign_folds(select_labelled_rows(features, roles), 5)
    split_name = (
        when(col("fold_no") == 1, "testing")
        .when(col("fold_no") == 2, "validation")
        .otherwise("training")
    )
    holdout = Holdout(folds_df.withColumn("split_name", split_name), roles)
    training_set = holdout.training_side()

    def run_trial(wave_no: int, settings: TreeSettings) -> _Trial:
        model = training_set.fit(settings)
        loss, n_trees = min(
            (loss, n)
            for n, loss in enumerate(holdout.loss_curves(model)["validation"], 1)
        )
        return _Trial(
            wave_no,
            replace(settings, n_estimators=n_trees),
            model.first_trees(n_trees),
            loss,
        )

    rng = np.random.default_rng(SEED)
    trial_history: dict[TreeSettings, _Trial] = {}
    for wave_no, n_trials in enumerate(waves, 1):
        proposals = propose_trials(
            space,
            {settings: trial.loss for settings, trial in trial_history.items()},
            n_trials,
            rng,
        )
        wave_trials = run_concurrently(
            registry.spark,
            [partial(run_trial, wave_no, settings) for settings in proposals],
        )
        trial_history.update(zip(proposals, wave_trials))

    trials = list(trial_history.values())
    best_trial = min(trials, key=lambda trial: trial.loss)
    results = holdout.evaluate([trial.model for trial in trials])
    final_model = holdout.all_sides().fit(best_trial.settings)
    runs = []
    for trial, result in zip(trials, results):
        metrics = result.statistics | {"loss_validation": trial.loss}
        runs.append(
            Run(
                started_at,
                trial.settings,
                metrics,
                final_model if trial is best_trial else None,
            )
        )
    record_runs(registry, runs, experiment, roles)
    report = [
        {
            "trial_no": trial_no,
            "wave_no": trial.wave_no,
            "run_id": run.run_id,
            **asdict(trial.settings),
            "validation_loss": trial.loss,
            "f1_testing": result.scores["f1_testing"],
            "is_best": trial is best_trial,
        }
        for trial_no, (trial, result, run) in enumerate(zip(trials, results, runs), 1)
    ]
    return create_small_df(
        registry.spark,
        report,
        "trial_no int, wave_no int, run_id string, n_estimators int, max_depth int, learning_rate double, "
        "validation_loss double, f1_testing double, is_best boolean",
    )
