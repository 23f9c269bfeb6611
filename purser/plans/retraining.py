"""Job that ingests new deliveries and rescores, retraining the model only when it detects data drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from purser.operators.csv_records import ParsedLines
from purser.operators.features import build_feature_rows
from purser.operators.quality import measure_drift
from purser.operators.versions import resolve_stage, version_metrics, version_stages
from purser.plans.features import upsert_features
from purser.plans.scoring import score_production
from purser.plans.training import TrainingJob, train_and_promote
from purser.schemas import FEATURE_TABLE, PASSENGER_FEEDS, PREDICTIONS_TABLE
from purser.sources.datasets import create_small_df
from purser.sources.registry import Registry

DRIFT_TABLE = "drift_checks"
_REPORT_SCHEMA = (
    "model_name string, max_psi double, retrained boolean, version_no bigint, n_training bigint, n_testing bigint, "
    "f1_testing double, champion_version bigint, champion_f1 double, outcome string, production_version bigint, "
    "n_written bigint, n_correct bigint"
)


def retrain_on_drift(
    registry: Registry,
    run_key: str,
    base_sources: Sequence[DataFrame],
    lines: DataFrame,
    threshold: float = 0.2,
    job: TrainingJob = TrainingJob(),
    feature_table: str = FEATURE_TABLE,
    predictions_table: str = PREDICTIONS_TABLE,
) -> DataFrame:
    """Upsert the lines, retrain and decide on promotion if any feature's drift reaches the threshold, then rescore.

    Drift is the population stability index (PSI) between the stored and incoming rows. The upsert would mask it, so
    it is recorded under ``run_key`` first and a retry reaches the same decision. Returns a single-row report.
    """
    warehouse = registry.warehouse
    roles = job.roles
    key = f"{job.model_name}/{run_key}"
    if not registry.has_commit(DRIFT_TABLE, key):
        incoming = build_feature_rows(*map(ParsedLines(lines).records, PASSENGER_FEEDS))
        drift = measure_drift(
            warehouse.read(feature_table),
            incoming,
            roles.categorical + roles.binary,
            roles.numeric,
        )
        has_drift = coalesce(
            (F.max("n_new") > 0) & (F.max("psi") >= threshold), lit(False)
        )
        drift_check = drift.agg(
            F.max("psi").alias("max_psi"), has_drift.alias("retrained")
        )
        drift_check = drift_check.withColumn("model_name", lit(job.model_name))
        registry.append(DRIFT_TABLE, drift_check, key)
    report = registry.read_commit(DRIFT_TABLE, key).first().asDict()
    upsert_features(warehouse, base_sources, lines, feature_table)

    if report["retrained"]:
        decision = train_and_promote(registry, run_key, job, feature_table).first()
        report |= decision.asDict() | {"champion_f1": decision.champion_score}
    else:
        model_tables = registry.only([job.model_name])
        scored_versions = version_metrics(
            model_tables["model_versions"], model_tables["run_metrics"], job.metric
        )
        champion = resolve_stage(
            version_stages(model_tables["model_versions"], model_tables["stage_events"])
        ).select("version_no")
        row = scored_versions.join(champion, "version_no").first()
        report |= {
            "outcome": "skipped",
            "champion_version": row and row.version_no,
            "champion_f1": row and row.score,
        }

    production = score_production(
        registry, job.model_name, feature_table, predictions_table, roles=roles
    )
    is_correct = col("predictions") == col(roles.label)
    count_exprs = [
        count("*").alias("n_written"),
        count_if(is_correct).alias("n_correct"),
    ]
    counts = warehouse.read(predictions_table).agg(*count_exprs).first().asDict()
    return create_small_df(
        registry.spark,
        [report | counts | {"production_version": production.version_no}],
        _REPORT_SCHEMA,
    )
