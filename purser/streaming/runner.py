"""Start streaming queries that checkpoint their offsets and state in the target warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from purser.sources.scratch import scratch_scope
from purser.sources.warehouse import Warehouse

# Late data is never dropped, so state is never evicted and must be able to outgrow the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, resuming from the named checkpoint.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    '1 minute'. The last batch before a stop is replayed on restart, so ``process_batch`` must be idempotent.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_in_scratch_scope)
    )
    # A query copies the session config at start, so set the defaults temporarily and never override user settings.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
