"""Running streams and writing their output so that retries and restarts are harmless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STORE = "spark.sql.streaming.stateStore"
#: Keeps a stream's state in RocksDB files, with a bounded share of it in memory, instead of on the JVM's heap.
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def run_available(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    partitions: int | None = None,
    timeout: int | None = None,
    data_only: bool = False,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start ``writer`` with the ``availableNow`` trigger, wait until it drained, and stop.

    Progress goes to ``checkpoint``; running again on the same folder resumes.
    ``partitions`` sets the shuffle (and state) partitions of a new stream:
    size it for the state and per-batch volume, not for the whole input.  The
    checkpoint keeps the first run's value for every later run.  The run may
    take as long as it needs, unless ``timeout`` (seconds) is given.

    With ``data_only`` there are no batches without input, which otherwise
    advance the watermark after the last rows.  Streams with timers in
    processing time need it: they would go on with empty batches for ever.

    ``state_on_disk`` is for streams whose state grows with their input and
    may outgrow the executors' memory.
    """
    settings = dict(STATE_ON_DISK) if state_on_disk else {}
    if data_only:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    try:
        if timeout is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout):
            raise TimeoutError(f"stream did not drain within {timeout} s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str = "1 second",
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``writer`` with a processing-time trigger and return the running query.

    The caller decides when to stop it (``awaitTermination(timeout)`` or
    ``stop()``); progress is saved in ``checkpoint`` so a later start resumes.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if partitions:
        spark.conf.set(key, str(partitions))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    finally:
        spark.conf.set(key, previous)


def console_writer(df: DataFrame, rows: int = 10, mode: str = "append") -> DataStreamWriter:
    """Preview each micro-batch on the driver's console (``rows`` rows, not truncated)."""
    return df.writeStream.format("console").option("numRows", rows).option("truncate", "false").outputMode(mode)


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own ``batch_id=N`` folder, replacing a retried attempt."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All per-batch outputs under ``folder`` with their ``batch_id`` (empty if none yet)."""
    try:
        return spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id long")
        raise
