"""Start streaming queries and apply each micro-batch to a store exactly once."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tilth.session import default_settings
from tilth.sources.store import Store

# State is never evicted, so use RocksDB to keep it on executor disk instead of the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # With fallocate, every partition preallocates megabytes of disk regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_stream_writer(
    df: DataFrame, output_path: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer with its checkpoint location under ``output_path``.

    If ``every`` is a trigger interval, such as "5 minutes", the query runs until stopped.
    Otherwise it processes all available data and stops.
    """
    writer = df.writeStream.option(
        "checkpointLocation", posixpath.join(output_path, "_checkpoint")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_store_stream(
    df: DataFrame,
    output_path: str,
    apply_batch: Callable[[Store, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies new and updated rows to the store at ``output_path``.

    Each micro-batch's writes are committed together with its batch ID. If the job stops between
    that commit and Spark's checkpoint commit, Spark replays the batch but it is not reapplied.
    """
    spark = df.sparkSession
    store = Store(spark, output_path)

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        if store.progress is None or batch_id > store.progress:
            apply_batch(store, batch)
            store.commit(batch_id)
        elif batch_id == store.progress:
            # Spark only commits a batch's aggregation state when its rows are consumed.
            batch.write.save(format="noop", mode="append")
        else:
            raise RuntimeError(
                f"the checkpoint in {output_path} is older than the tables beside it"
            )

    with default_settings(spark, STATE_STORE_SETTINGS):
        writer = build_stream_writer(df, output_path, every).outputMode("update")
        return writer.foreachBatch(apply_batch_once).start()
