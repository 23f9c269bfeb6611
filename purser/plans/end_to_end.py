"""Run the feature, training and scoring jobs in sequence, to smoke-test an installation or deploy a first model."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from purser.plans.features import build_features
from purser.plans.scoring import score_production
from purser.plans.training import TrainingJob, train_and_promote
from purser.schemas import FEATURE_TABLE, PREDICTIONS_TABLE
from purser.sources.registry import Registry


def train_then_score(
    registry: Registry,
    run_key: str,
    source_dfs: Sequence[DataFrame],
    job: TrainingJob = TrainingJob(),
    feature_table: str = FEATURE_TABLE,
    predictions_table: str = PREDICTIONS_TABLE,
) -> DataFrame:
    """Build features from the three sources, train with ``compare=False``, and score with ``check=True``.

    Scoring resolves the new model only through the registry. Returns the predictions table with
    the model version that produced it and that version's promotion outcome.
    """
    build_features(registry.warehouse, *source_dfs, feature_table)
    decision = train_and_promote(
        registry, run_key, replace(job, compare=False), feature_table
    ).first()
    production_version = score_production(
        registry,
        job.model_name,
        feature_table,
        predictions_table,
        check=True,
        roles=job.roles,
    )
    metadata_columns = {
        "version_no": lit(production_version.version_no).cast("bigint"),
        "outcome": lit(decision.outcome),
    }
    return registry.warehouse.read(predictions_table).withColumns(metadata_columns)
