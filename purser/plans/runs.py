"""Log training runs with their metrics and model artifacts, and load saved models."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from purser.operators.boosting import TreeSettings
from purser.operators.ml_pipeline import SparkPipeline
from purser.operators.model import TreeModel
from purser.operators.multiclass import MulticlassModel
from purser.operators.python_models import ModelFile
from purser.operators.scoring import FolderModel, Model
from purser.operators.target_encoding import EncodedModel
from purser.schemas import PASSENGER_ROLES, TABLE_SCHEMAS, Roles
from purser.session import run_concurrently
from purser.sources.datasets import Dataset, create_small_df
from purser.sources.folders import Folder
from purser.sources.registry import Registry

DEFAULT_EXPERIMENT = "/survival/training"
_FLAVORS = {
    model_cls.flavor: model_cls
    for model_cls in (SparkPipeline, ModelFile, EncodedModel, MulticlassModel)
}


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """A completed training run. A run without a ``model_name`` is a trial and is never registered."""

    started_at: datetime
    settings: TreeSettings | None
    metrics: Mapping[str, float] = field(default_factory=dict)
    model: Model | None = None
    model_name: str | None = None
    compare_versions: bool = True
    run_id: str = field(default_factory=lambda: uuid4().hex)


def save_models(
    registry: Registry, models: Mapping[str, Model], roles: Roles = PASSENGER_ROLES
) -> None:
    """Save each model and its preprocessing by run ID: a tree model as an artifact row, any other as a folder."""
    spark, folder_rows = registry.spark, []
    tree_artifacts = [
        model.to_artifact(spark, run_id, roles)
        for run_id, model in models.items()
        if isinstance(model, TreeModel)
    ]
    for run_id, model in models.items():
        if not isinstance(model, TreeModel):
            folder = Folder(
                spark, f"{registry.warehouse.root}/_models/{uuid4().hex}"
            ).uri()
            model.save(spark, folder)
            folder_rows.append(
                {"run_id": run_id, "flavor": model.flavor, "folder": folder}
            )
    if tree_artifacts:
        registry.append(
            "model_artifacts", reduce(DataFrame.unionByName, tree_artifacts)
        )
    if folder_rows:
        registry.append(
            "model_folders",
            create_small_df(spark, folder_rows, TABLE_SCHEMAS["model_folders"]),
        )


def load_model(
    registry: Registry | Dataset, run_id: str | None, roles: Roles = PASSENGER_ROLES
) -> Model:
    """Load the model saved for a run, regardless of its flavor."""
    matches_run = col("run_id") == run_id
    if artifact_row := registry["model_artifacts"].filter(matches_run).first():
        return TreeModel.from_artifact(artifact_row, roles)
    if isinstance(registry, Registry) and (
        folder_row := registry["model_folders"].filter(matches_run).first()
    ):
        return load_folder_model(registry.spark, folder_row)
    raise LookupError(f"Run {run_id} has no saved model")


def load_folder_model(spark: SparkSession, folder_row: Row) -> FolderModel:
    """Load the model referenced by a ``model_folders`` row."""
    if not Folder(spark, folder_row.folder).exists():
        raise LookupError(
            f"The model of run {folder_row.run_id} is no longer at {folder_row.folder}"
        )
    return _FLAVORS[folder_row.flavor].load(spark, folder_row.folder)


def ensure_registry_entries(
    registry: Registry, experiment: str, model_names: Sequence[str]
) -> None:
    """Create registry entries for the experiment and models if they do not already exist."""
    entries = registry["registry_entries"]
    required = [("experiment", experiment), *[("model", name) for name in model_names]]
    existing = set(
        entries.filter(col("name").isin([name for _, name in required]))
        .select("kind", "name")
        .collect()
    )
    missing = [
        {"kind": kind, "name": name, "created_at": utc_now()}
        for kind, name in required
        if (kind, name) not in existing
    ]
    if missing:
        registry.append(
            "registry_entries",
            create_small_df(registry.spark, missing, TABLE_SCHEMAS["registry_entries"]),
        )


def record_runs(
    registry: Registry,
    runs: Sequence[Run],
    experiment: str = DEFAULT_EXPERIMENT,
    roles: Roles = PASSENGER_ROLES,
    key: str | None = None,
) -> None:
    """Log the runs under an experiment.

    The run rows are written last, so a run only becomes visible once its metrics and model are saved.
    An interrupted attempt leaves only orphaned data that no run references.
    """
    spark, ended_at = registry.spark, utc_now()
    metric_rows = [
        {
            "run_id": run.run_id,
            "metric_name": name,
            "metric_value": value,
            "logged_at": ended_at,
        }
        for run in runs
        for name, value in run.metrics.items()
    ]
    run_concurrently(
        spark,
        [
            lambda: ensure_registry_entries(
                registry, experiment, [run.model_name for run in runs if run.model_name]
            ),
            lambda: registry.append(
                "run_metrics",
                create_small_df(
                    spark, metric_rows, TABLE_SCHEMAS["run_metrics"]
                ).coalesce(1),
            ),
            lambda: save_models(
                registry, {run.run_id: run.model for run in runs if run.model}, roles
            ),
        ],
    )
    run_rows = [
        {
            "run_id": run.run_id,
            "experiment": experiment,
            "model_name": run.model_name,
            "run_status": "FINISHED",
            "started_at": run.started_at,
            "ended_at": ended_at,
            "artifact_uri": f"registry:/runs/{run.run_id}",
            "compare_versions": run.compare_versions,
            "params": run.settings and asdict(run.settings),
            "learning_rate": run.settings and run.settings.learning_rate,
        }
        for run in runs
    ]
    schema = f"{TABLE_SCHEMAS['training_runs']}, learning_rate double"
    registry.append(
        "training_runs", create_small_df(spark, run_rows, schema).coalesce(1), key
    )
