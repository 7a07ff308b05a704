"""Helpers for reading a table as a stream and processing it in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunerank.operators.lineage import materialize, scratch_scope
from tunerank.schemas import TABLES
from tunerank.session import derived_session
from tunerank.sources import files
from tunerank.sources.store import Store
from tunerank.sources.tables import table_path

# Approximate limit on the input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

# Late data must not be dropped, so streams keep state for every key. RocksDB holds it on disk instead of the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema. The source is a landing directory or a single file."""
    path = table_path(data_dir, name)
    if not files.is_folder(spark, path):
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = derived_session(spark, ROCKSDB_STATE_SETTINGS).readStream
    return (
        reader.schema(TABLES[name])
        .option("maxBytesPerTrigger", BYTES_PER_BATCH)
        .parquet(path)
    )


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each available micro-batch, checkpointing the stream in ``store``.

    After a failure Spark replays the last batch with the same id, so ``handler`` must be idempotent. Each batch
    is materialized first, so the handler can read it repeatedly without touching the state store.
    The materialized batch and any other scratch data are cleaned up when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            handler(materialize(batch_df, store.spark), batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/checkpoints/{checkpoint_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
