"""Streaming sinks and an `availableNow` query runner that checkpoints to the output directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import KeyedTable

# No watermark evicts this state, so keep it on disk rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_conf_lock = Lock()


def foreach_batch_sink(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a sink that calls `process_batch` with each micro-batch's new or updated rows and id."""
    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def upsert_sink(aggregate_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a sink that upserts a streaming aggregate. Full values make replays idempotent."""
    return foreach_batch_sink(
        aggregate_df,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id=batch_id),
    )


def quarantine_sink(
    invalid_df: DataFrame, outputs: JobOutputs, name: str
) -> DataStreamWriter:
    """Build a sink that appends invalid rows to an exception log exactly once."""
    return invalid_df.writeStream.format("parquet").option(
        "path", (outputs.exceptions / name).path
    )


def run_available_now(outputs: JobOutputs, **sinks: DataStreamWriter) -> None:
    """Run the named sinks concurrently until all available input has been processed."""
    queries = []
    try:
        with _use_state_store_conf(outputs.spark):
            for name, sink in sinks.items():
                writer = sink.option(
                    "checkpointLocation", (outputs.progress / name).path
                )
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any unset state store configs; a query copies them when it starts."""
    with _conf_lock:
        missing_keys = [
            key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
