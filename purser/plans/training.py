"""Model training, registration and promotion jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    max_by,
    raise_error,
    substr,
    when,
)

from purser.functions.scores import SPLITS, METRIC_COLUMNS
from purser.functions.values import is_class
from purser.operators.boosting import TrainingSet, TreeSettings, fit_classifier
from purser.operators.experiments import validate_metric_name
from purser.operators.metrics import weighted_metrics
from purser.operators.ml_pipeline import SparkPipeline
from purser.operators.model import TreeModel
from purser.operators.multiclass import (
    MulticlassModel,
    fit_multiclass,
    multiclass_metrics,
)
from purser.operators.python_models import ModelFile
from purser.operators.resumable_boosting import add_trees
from purser.operators.scoring import Model, score
from purser.operators.splitting import SEED, holdout_split
from purser.operators.validation import Evaluation, Holdout
from purser.plans.release import DEFAULT_METRIC, register_versions, release_versions
from purser.plans.runs import DEFAULT_EXPERIMENT, Run, load_model, utc_now, record_runs
from purser.plans.scoring import load_production
from purser.schemas import FEATURE_TABLE, MAIN_MODEL, PASSENGER_ROLES, Roles
from purser.session import run_concurrently
from purser.sources.datasets import create_small_df
from purser.sources.registry import Registry
from purser.sources.scratch import materialize

CONTINUED_TABLE = "continued_versions"
_SPLIT_SIZE_COLUMNS = [f"n_{split}" for split in SPLITS]


class Estimator(Protocol):
    """Interface for estimators that fit on a labelled DataFrame, including MLlib estimators.

    The input contains the label and all feature columns. The key column is included only if ``needs_key`` is true.
    ``fit`` returns a fitted MLlib pipeline, one of this package's models, or any Python model (see ``ModelFile``).
    """

    def fit(self, df: DataFrame, /) -> Any: ...


@dataclass(frozen=True)
class TrainingJob:
    """Training and evaluation config. If ``compare`` is false, the new version is promoted regardless of its score.

    A custom ``estimator`` replaces the built-in preprocessing and tree model, so ``settings`` is ignored. ``classes``
    lists the label values if they are not 0 and 1; they must be numeric when using a custom estimator.
    """

    model_name: str = MAIN_MODEL
    experiment: str = DEFAULT_EXPERIMENT
    metric: str = DEFAULT_METRIC
    compare: bool = True
    settings: TreeSettings = TreeSettings()
    roles: Roles = PASSENGER_ROLES
    estimator: Estimator | None = None
    classes: Sequence = ()

    def __post_init__(self):
        validate_metric_name(self.metric)

    def is_class(self, value: Column) -> Column:
        return value.isin(list(self.classes)) if self.classes else is_class(value)

    def labelled(self, features: DataFrame) -> DataFrame:
        return features.filter(self.is_class(col(self.roles.label)))


def train(
    features: DataFrame,
    job: TrainingJob,
    start: TreeModel | MulticlassModel | None = None,
) -> Run:
    """Evaluate a model on a holdout split and return a run with the model refitted on all labelled rows.

    If ``start`` is given, the built-in tree model is warm-started from it. All estimators use the same split.
    """
    started_at = utc_now()
    fit_tasks = (
        _build_tree_fit_tasks
        if job.estimator is None and not job.classes
        else _build_estimator_fit_tasks
    )(features, job, start)
    evaluation, final_model = run_concurrently(features.sparkSession, fit_tasks)
    metrics = evaluation.statistics | {
        f"n_{split}": float(n_rows) for split, n_rows in evaluation.n_rows.items()
    }
    settings = job.settings if job.estimator is None else None
    return Run(started_at, settings, metrics, final_model, job.model_name, job.compare)


def _build_tree_fit_tasks(
    features: DataFrame, job: TrainingJob, start: TreeModel | None
) -> list[Callable]:
    holdout = Holdout.draw(features, job.roles)

    def fit(train_df: DataFrame) -> TreeModel:
        if start is None:
            return TrainingSet(train_df, job.roles).fit(job.settings)
        return add_trees(start, train_df, job.roles, job.settings)

    return [
        lambda: holdout.evaluate([fit(holdout.cells_of("training"))])[0],
        lambda: fit(holdout.cells),
    ]


def split_for_estimator(
    features: DataFrame, job: TrainingJob, seed: int = SEED
) -> dict[str, DataFrame]:
    """Split the labelled rows into training and test DataFrames, keyed by split name and keeping all columns."""
    hash_columns = [job.roles.key, *job.roles.inputs, job.roles.label]
    split_df = holdout_split(job.labelled(features), seed=seed, drawn_on=hash_columns)
    return {
        split: split_df.filter(col("split_name") == split).drop("split_name")
        for split in SPLITS
    }


def fit_estimator(estimator: Estimator, train_df: DataFrame, roles: Roles) -> Model:
    """Fit the estimator and return the result as a model that the registry can save."""
    fitted = estimator.fit(
        train_df if getattr(estimator, "needs_key", False) else train_df.drop(roles.key)
    )
    if isinstance(fitted, Transformer):
        return SparkPipeline(
            fitted if isinstance(fitted, PipelineModel) else PipelineModel([fitted])
        )
    return (
        fitted
        if isinstance(fitted, Model)
        else ModelFile.of(train_df.sparkSession, fitted)
    )


def _build_estimator_fit_tasks(
    features: DataFrame, job: TrainingJob, start: MulticlassModel | None
) -> list[Callable]:
    roles = job.roles
    prediction = col("predictions")
    if job.estimator is None:
        features = features.select(roles.key, *roles.inputs, roles.label)
    splits = split_for_estimator(features, job)

    def fit(train_df: DataFrame) -> Model:
        if job.estimator is None:
            return fit_multiclass(train_df, roles, job.classes, job.settings, start)
        return fit_estimator(job.estimator, train_df, roles)

    def evaluate() -> Evaluation:
        model = fit(splits["training"])
        metrics_fn = multiclass_metrics if job.classes else weighted_metrics
        train_df, test_df = (
            score(model, splits[split], roles).withColumn("split_name", lit(split))
            for split in SPLITS
        )
        # Fail on invalid predictions: dropping them would let a model choose which rows it is evaluated on.
        invalid_class_error = raise_error(
            f"The model answered neither {' nor '.join(map(str, job.classes or (0, 1)))}"
        )
        validated_prediction = when(job.is_class(prediction), prediction).otherwise(
            invalid_class_error
        )
        scored_df = train_df.union(test_df).withColumn(
            "predictions", validated_prediction
        )
        return Evaluation.of_metrics(
            metrics_fn(scored_df, roles.label, "predictions", ["split_name"])
        )

    return [evaluate, lambda: fit(job.labelled(features))]


def refit_full(
    registry: Registry, features: DataFrame, job: TrainingJob = TrainingJob()
) -> Run:
    """Fit on all labelled rows and save the model under a new run, without evaluating or registering it."""
    started_at = utc_now()
    run = Run(
        started_at,
        job.settings,
        model=fit_classifier(features, job.roles, job.settings),
    )
    record_runs(registry, [run], job.experiment, job.roles)
    return run


def _train_once(
    registry: Registry,
    train_fn: Callable[[], Sequence[Run]],
    job: TrainingJob,
    run_key: str,
) -> DataFrame:
    """Train unless runs are already committed for ``run_key``, then register their versions and return the runs."""
    commit_key = f"{job.model_name}/{run_key}"
    if not registry.has_commit("training_runs", commit_key):
        record_runs(registry, train_fn(), job.experiment, job.roles, commit_key)
    runs_df = registry.read_commit("training_runs", commit_key)
    register_versions(registry, runs_df)
    return runs_df


def _train_once_and_release(
    registry: Registry,
    train_fn: Callable[[], Sequence[Run]],
    job: TrainingJob,
    run_key: str,
) -> DataFrame:
    runs_df = _train_once(registry, train_fn, job, run_key)
    decisions_df = release_versions(
        registry, registry["model_versions"].join(runs_df, "run_id", "semi"), job.metric
    )
    metrics_df = (
        registry["run_metrics"]
        .join(runs_df, "run_id", "semi")
        .groupBy("run_id")
        .pivot("metric_name", [*_SPLIT_SIZE_COLUMNS, *METRIC_COLUMNS])
        .agg(max_by("metric_value", "logged_at"))
        .withColumns(
            {column: col(column).cast("bigint") for column in _SPLIT_SIZE_COLUMNS}
        )
    )
    return decisions_df.join(metrics_df, "run_id")


def train_and_promote(
    registry: Registry,
    run_key: str,
    job: TrainingJob = TrainingJob(),
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Train on the stored feature table, register the model and promote it if it scores at least as well as Production.

    Returns one row with the version, its metrics and the promotion decision. ``run_key`` is an idempotency
    key: all retries of a job run pass the same key, and together produce one version and one decision.
    """
    model_registry = registry.only([job.model_name])
    return _train_once_and_release(
        model_registry,
        lambda: [train(registry.warehouse.read(table), job)],
        job,
        run_key,
    )


def train_candidate(
    registry: Registry,
    run_key: str,
    job: TrainingJob = TrainingJob(),
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Train, register and return a new version like ``train_and_promote``, but leave promotion to a later job."""
    model_registry = registry.only([job.model_name])
    runs_df = _train_once(
        model_registry,
        lambda: [train(registry.warehouse.read(table), job)],
        job,
        run_key,
    )
    return (
        model_registry["model_versions"]
        .join(runs_df, "run_id", "semi")
        .select("model_name", "version_no", "run_id")
    )


def continue_training(
    registry: Registry,
    run_key: str,
    job: TrainingJob = TrainingJob(),
    table: str = FEATURE_TABLE,
) -> DataFrame:
    """Run ``train_and_promote`` with a warm start from the Production version.

    Both the evaluation fit and the final fit add ``job.settings.n_estimators`` trees to that version. It is recorded
    in ``CONTINUED_TABLE`` first, so retries use the same base version even if another has been promoted since. The
    base model may have been trained on some of the current test rows, and this leakage inflates the test metrics.
    """
    model_registry = registry.only([job.model_name])
    commit_key = f"{job.model_name}/{run_key}"
    if job.estimator is not None:
        raise ValueError("Only the built-in trees can be continued; give no estimator")
    if not model_registry.has_commit(CONTINUED_TABLE, commit_key):
        production = load_production(model_registry, job.model_name, job.roles)
        if not isinstance(
            production.model, MulticlassModel if job.classes else TreeModel
        ):
            raise LookupError(
                f"Version {production.version_no} of model {job.model_name!r} has no trees to continue"
            )
        base_version_df = create_small_df(
            model_registry.spark,
            [vars(production)],
            "model_name string, version_no bigint, run_id string",
        )
        model_registry.append(CONTINUED_TABLE, base_version_df, commit_key)

    def train_from_base_model() -> list[Run]:
        base_model = load_model(
            model_registry,
            model_registry.read_commit(CONTINUED_TABLE, commit_key).first().run_id,
            job.roles,
        )
        return [train(registry.warehouse.read(table), job, base_model)]

    return _train_once_and_release(model_registry, train_from_base_model, job, run_key)


def release_python_model(
    registry: Registry, run_key: str, model: Any, job: TrainingJob = TrainingJob()
) -> DataFrame:
    """Save a fitted Python model under a new run, register it and promote it without comparing metrics.

    The model is a callable that maps a pandas DataFrame of features to one number per row, or an object with such
    a ``predict`` method. Returns the promotion decision. Retries with the same ``run_key`` produce one version.
    """
    model_registry = registry.only([job.model_name])
    commit_key = f"{job.model_name}/{run_key}"
    if not model_registry.has_commit("training_runs", commit_key):
        run = Run(
            utc_now(),
            None,
            {},
            ModelFile.of(registry.spark, model),
            job.model_name,
            compare_versions=False,
        )
        record_runs(model_registry, [run], job.experiment, job.roles, commit_key)
    runs_df = model_registry.read_commit("training_runs", commit_key)
    register_versions(model_registry, runs_df)
    return release_versions(
        model_registry,
        model_registry["model_versions"].join(runs_df, "run_id", "semi"),
        job.metric,
        force=True,
    )


def train_per_segment(
    registry: Registry,
    run_key: str,
    features: DataFrame,
    column: str,
    values: Sequence[str],
    job: TrainingJob,
) -> DataFrame:
    """Train and release one model per value of an input column, using only that segment's rows.

    Each model is named ``job.model_name`` followed by the segment value. Segments with a single class are skipped.
    """
    model_names = {value: f"{job.model_name}{value}" for value in values}

    def train_segments() -> list[Run]:
        labelled_df = job.labelled(features).select(
            job.roles.key, *job.roles.inputs, job.roles.label
        )
        segments_df = materialize(labelled_df.filter(col(column).isin(*values)))
        trainable_df = (
            segments_df.groupBy(column)
            .agg(count_distinct(job.roles.label).alias("n_labels"))
            .filter("n_labels > 1")
        )
        fit_tasks = [
            partial(
                train,
                segments_df.filter(col(column) == value),
                replace(job, model_name=model_names[value]),
            )
            for value, _ in sorted(trainable_df.collect())
        ]
        return run_concurrently(registry.spark, fit_tasks)

    decisions_df = _train_once_and_release(
        registry.only(list(model_names.values())), train_segments, job, run_key
    )
    return decisions_df.withColumn(
        column, substr("model_name", lit(len(job.model_name) + 1))
    )
