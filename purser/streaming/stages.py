"""Track each model's current Production version from the registry's stream of stage events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from purser.operators.skew import skew_aware_join
from purser.operators.versions import VERSION_KEYS, max_version_where, in_production
from purser.sources.keyed_table import KeyedTable
from purser.sources.warehouse import Warehouse
from purser.streaming.runner import start_stream


def get_pointer_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "production_pointer", ["model_name"])


def maintain_production_pointer(
    events_df: DataFrame,
    versions_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per model into the pointer table, with its Production version (if any) and latest ``seq``.

    The state holds each version's event with the highest ``seq``, so late or duplicate events cannot roll it
    back. Archiving a version can make another one current, so the stage of every version is stored too.
    """
    stages_table = KeyedTable(warehouse, "version_stages", VERSION_KEYS)
    pointer_table = get_pointer_table(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changed_models_df = (
            stages_table.upsert(batch_df).select("model_name").distinct()
        )
        pointer_table.upsert(
            skew_aware_join(
                stages_table.read(), changed_models_df, ["model_name"], "semi"
            )
            .join(versions_df.select(*VERSION_KEYS, "run_id"), VERSION_KEYS)
            .groupBy("model_name")
            .agg(
                max_version_where(in_production(), "run_id").alias("live"),
                F.max("seq").alias("last_seq"),
            )
            .select("model_name", "live.*", "last_seq")
        )

    latest_stages_df = events_df.groupBy(*VERSION_KEYS).agg(
        F.max("seq").alias("seq"), max_by("stage", "seq").alias("stage")
    )
    return start_stream(
        latest_stages_df, warehouse, pointer_table.name, process_batch, every
    )
