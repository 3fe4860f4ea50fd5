"""Shared startup logic for streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jsonquay.session import default_settings, get_parallelism

# Unbounded state must be stored on disk and checkpointed incrementally.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available data and terminates, which suits scheduled jobs.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # These settings are fixed on the first run, and every micro-batch saves each partition's state.
    settings = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    with default_settings(
        spark, settings | LARGE_STATE_SETTINGS if large_state else settings
    ):
        return writer.start(checkpointLocation=checkpoint)
