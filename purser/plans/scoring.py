"""Jobs that score the feature table with the registry's Production models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit

from purser.operators.metrics import require_non_empty
from purser.operators.ml_pipeline import SparkPipeline, trees_as_pipeline
from purser.operators.model import TreeModel
from purser.operators.scoring import (
    Model,
    map_model_batches,
    attach_model_columns,
    score,
    score_stored_models,
    join_artifacts,
)
from purser.operators.versions import PRODUCTION, resolve_stage, version_stages
from purser.plans.runs import load_folder_model, load_model
from purser.schemas import (
    FEATURE_TABLE,
    MAIN_MODEL,
    PASSENGER_ROLES,
    PREDICTIONS_TABLE,
    Roles,
)
from purser.sources.catalog import BucketedTables
from purser.sources.datasets import Dataset
from purser.sources.registry import Registry

ALL_PREDICTIONS_TABLE = "all_model_predictions"


@dataclass(frozen=True)
class ProductionModel:
    model_name: str
    version_no: int
    run_id: str
    model: Model


def get_model_records(
    registry: Registry | Dataset, model_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return a model's versions and stage events."""
    matches_model = col("model_name") == model_name
    return registry["model_versions"].filter(matches_model), registry[
        "stage_events"
    ].filter(matches_model)


def load_production(
    registry: Registry | Dataset,
    model_name: str = MAIN_MODEL,
    roles: Roles = PASSENGER_ROLES,
    stage: str = PRODUCTION,
) -> ProductionModel:
    """The model's highest version in Production, or another stage, loaded from its saved artifact."""
    stages = version_stages(*get_model_records(registry, model_name))
    version = resolve_stage(stages, stage).dropna(subset="version_no").first()
    if version is None:
        raise LookupError(f"Model {model_name!r} has no version in {stage}")
    try:
        model = load_model(registry, version.run_id, roles)
    except LookupError as error:
        raise LookupError(
            f"Version {version.version_no} of model {model_name!r} has no saved artifact"
        ) from error
    return ProductionModel(model_name, version.version_no, version.run_id, model)


def score_production(
    registry: Registry,
    model_name: str = MAIN_MODEL,
    feature_table: str = FEATURE_TABLE,
    predictions_table: str = PREDICTIONS_TABLE,
    check: bool = False,
    roles: Roles = PASSENGER_ROLES,
) -> ProductionModel:
    """Overwrite the predictions table with every feature row and its predicted class, and return the model used.

    If there is no model, the existing table is left unchanged. With ``check``, the job reads the table
    back and fails if it is empty.
    """
    warehouse = registry.warehouse
    production = load_production(registry, model_name, roles)
    warehouse.overwrite(
        score(production.model, warehouse.read(feature_table), roles), predictions_table
    )
    if check:
        require_non_empty(warehouse.read(predictions_table), predictions_table)
    return production


def score_bucketed(
    registry: Registry,
    tables: BucketedTables,
    model_name: str = MAIN_MODEL,
    feature_table: str = FEATURE_TABLE,
    predictions_table: str = PREDICTIONS_TABLE,
    roles: Roles = PASSENGER_ROLES,
) -> ProductionModel:
    """Like ``score_production``, but read and write bucketed catalog tables without a shuffle.

    The predictions keep the same bucketing, so a key lookup reads one bucket and joining outcomes needs no shuffle.
    """
    production = load_production(registry, model_name, roles)
    tables.overwrite_as_placed(
        score(production.model, tables.read(feature_table), roles), predictions_table
    )
    return production


def run_release_check(
    registry: Registry,
    model_name: str = MAIN_MODEL,
    feature_table: str = FEATURE_TABLE,
    predictions_table: str = PREDICTIONS_TABLE,
) -> DataFrame:
    """Run ``score_production`` with ``check`` enabled and report the input and output row counts."""
    production = score_production(
        registry, model_name, feature_table, predictions_table, check=True
    )
    return registry.warehouse.read(predictions_table).agg(
        lit(production.model_name).alias("model_name"),
        lit(production.version_no).cast("bigint").alias("version_no"),
        lit(production.run_id).alias("run_id"),
        lit(registry.warehouse.read(feature_table).count())
        .cast("bigint")
        .alias("n_feature_rows"),
        count("*").alias("n_written"),
        *[
            count_if(col("predictions") == value).alias(f"n_predicted_{value}")
            for value in (0, 1)
        ],
    )


def export_pipeline(
    registry: Registry,
    folder: str,
    model_name: str = MAIN_MODEL,
    roles: Roles = PASSENGER_ROLES,
) -> ProductionModel:
    """Export the Production version to a new folder as a ``PipelineModel`` that only requires Spark for scoring."""
    production = load_production(registry, model_name, roles)
    if not isinstance(production.model, TreeModel | SparkPipeline):
        raise TypeError(
            f"Version {production.version_no} of model {model_name!r} is neither trees nor an MLlib pipeline"
        )
    pipeline = (
        SparkPipeline(trees_as_pipeline(production.model))
        if isinstance(production.model, TreeModel)
        else production.model
    )
    pipeline.save(registry.spark, folder)
    return production


def score_versions(
    registry: Registry,
    versions: DataFrame,
    features: DataFrame,
    roles: Roles = PASSENGER_ROLES,
) -> DataFrame:
    """Return each feature row's key and ``prediction`` for every ``versions`` row whose ``run_id`` has a saved model.

    The other ``versions`` columns are passed through. Tree models share scans; every other model needs its own.
    """
    metadata_cols = versions.drop("run_id").columns
    tree_models = join_artifacts(versions, registry["model_artifacts"]).drop("run_id")
    tree_predictions = score_stored_models(features, tree_models, [roles.key], roles)
    folder_models = versions.join(
        registry["model_folders"].select("run_id", "flavor", "folder"), "run_id"
    )

    def score_batch(batch: Sequence[Row]) -> DataFrame:
        scored_dfs = [
            score(load_folder_model(registry.spark, row), features, roles, "prediction")
            for row in batch
        ]
        indexed_dfs = [
            df.select(roles.key, "prediction", lit(i).alias("position"))
            for i, df in enumerate(scored_dfs)
        ]
        return attach_model_columns(
            reduce(DataFrame.union, indexed_dfs), folder_models, batch, metadata_cols
        )

    return (
        tree_predictions
        if folder_models.isEmpty()
        else tree_predictions.unionByName(map_model_batches(folder_models, score_batch))
    )


def score_all_models(
    registry: Registry,
    features: DataFrame,
    table: str = ALL_PREDICTIONS_TABLE,
    roles: Roles = PASSENGER_ROLES,
) -> DataFrame:
    """Overwrite the table with predictions from every Production version that has a saved model."""
    production_versions = resolve_stage(
        version_stages(registry["model_versions"], registry["stage_events"])
    )
    scored = score_versions(
        registry,
        production_versions.select("model_name", "version_no", "run_id"),
        features,
        roles,
    )
    predictions = scored.select(
        "model_name", "version_no", roles.key, col("prediction").alias("predictions")
    )
    registry.warehouse.overwrite(predictions, table)
    return registry.warehouse.read(table)
