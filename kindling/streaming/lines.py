"""Streaming jobs over text lines landing as files.

* ``file_lines``      – the lines of every landed file, with its path.
* ``batch_counts``    – word counts per arrival, forgetting between arrivals.
* ``running_counts``  – running word totals kept in state.
* ``sliding_counts``  – word counts in sliding event-time windows.
* ``windowed_counts`` – line counts in tumbling windows with a watermark,
  emitting closed windows only; ``late_rows`` lists what the watermark dropped.

What arrives at once has the same ``arrival_file``: counts restart and watermarks
advance with every arrival.  A micro-batch takes on many arrivals and keeps them
apart, so that its fixed cost isn't paid for each, and results are the same however
the stream is cut into micro-batches.  A landed Parquet file holds one or more
whole arrivals.
"""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.operators.relational import tokenize
from kindling.streaming.sinks import read_batches, run_available, write_batch
from kindling.streaming.sources import line_files, table_files
from kindling.streaming.upserts import UpsertedTable

# Schema of landed line files written as Parquet.
LINE_SCHEMA = "line_id long, arrival_file string, arrived_at timestamp, event_time timestamp, value string"

# Landed files that one micro-batch takes on.
FILES_PER_BATCH = 20


def file_lines(
    spark: SparkSession, watch: str, sink: str, checkpoint: str, max_files: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Append the lines of files landing below ``watch`` to a Parquet sink; return the sink's content.

    ``arrival_file`` is the file's path relative to ``watch``.  Lines are kept
    verbatim, empty ones included.
    """
    lines = line_files(spark, watch, max_files).select(F.col("file").alias("arrival_file"), "value")
    writer = lines.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(spark, writer, checkpoint, partitions)
    return spark.read.schema("arrival_file string, value string").parquet(sink)


def batch_counts(
    spark: SparkSession, watch: str, sink: str, checkpoint: str, partitions: int | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Word counts within each ``arrival_file``.

    Counts restart with every arrival.  The result of each micro-batch is written
    to its own ``batch_id`` folder, replaced if the batch is retried.
    """
    lines = table_files(spark, watch, LINE_SCHEMA, max_files).select("arrival_file", "value")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = tokenize(batch, "value", "word").groupBy("arrival_file", "word").agg(F.count(F.lit(1)).alias("count"))
        write_batch(counts, sink, batch_id)

    run_available(spark, lines.writeStream.foreachBatch(count_batch), checkpoint, partitions)
    return read_batches(spark, sink, "arrival_file string, word string, count long").drop("batch_id")


def _upsert_stream(
    spark: SparkSession, counts: DataFrame, table: UpsertedTable, checkpoint: str, partitions: int | None
) -> DataFrame:
    """Run a stateful aggregate in update mode; each batch writes the keys it changed."""
    run_available(spark, counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint, partitions)
    return table.read(spark)


def running_counts(
    spark: SparkSession, watch: str, sink: str, checkpoint: str, max_files: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running totals of words over every line streamed so far."""
    lines = table_files(spark, watch, LINE_SCHEMA, max_files).select("value")
    counts = tokenize(lines, "value", "word").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _upsert_stream(spark, counts, UpsertedTable(sink, "word string, count long", ["word"]), checkpoint, partitions)


def _seconds(spark: SparkSession, interval: str) -> int:
    return spark.range(1).select(F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {interval}"))).first()[0]


def sliding_counts(
    spark: SparkSession,
    watch: str,
    sink: str,
    checkpoint: str,
    length: str = "30 seconds",
    slide: str = "10 seconds",
    max_files: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Word counts in epoch-aligned ``[start, end)`` windows of ``length`` every ``slide``.

    The stream counts words in panes: the longest stretches that no window
    cuts.  So each row changes one pane, however many windows it lies in.
    Reading adds up the panes of each window.  Rows without an event time are
    ignored.  No row is dropped for lateness, so panes are kept for good.
    ``length`` and ``slide`` are whole seconds.
    """
    pane = gcd(_seconds(spark, length), _seconds(spark, slide))
    lines = table_files(spark, watch, LINE_SCHEMA, max_files).where(F.col("event_time").isNotNull())
    words = tokenize(lines.select("event_time", "value"), "value", "word")
    counts = words.groupBy(F.window("event_time", f"{pane} seconds").alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    panes = UpsertedTable(sink, "pane timestamp, word string, count long", ["pane", "word"])
    counted = _upsert_stream(spark, counts.select(F.col("w.start").alias("pane"), "word", "count"), panes, checkpoint, partitions)
    windows = counted.groupBy(F.window("pane", length, slide).alias("w"), "word").agg(F.sum("count").alias("count"))
    return windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def windowed_count_stream(
    lines: DataFrame, length: str = "5 minutes", delay: str = "10 minutes", weight: Column | None = None
) -> DataFrame:
    """Line counts in tumbling event-time windows behind a watermark of ``delay``.

    A window is emitted once the watermark passes its end, and its state is
    then dropped; rows arriving for a window that is already closed are
    dropped as too late.  Each row stands for ``weight`` lines, or for one.
    """
    timed = lines.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    total = F.sum(F.lit(1) if weight is None else weight).alias("count")
    return timed.groupBy(F.window("event_time", length).alias("w")).agg(total).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"
    )


def _judge_lines(
    spark: SparkSession,
    watch: str,
    log: str,
    checkpoint: str,
    length: str,
    delay: str,
    partitions: int | None,
    max_files: int,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Stream the landed lines and tell which are too late; each micro-batch goes to ``write(lines, batch_id)``.

    The lines have ``line_id, arrival_file, event_time, window_end, late``; those
    without an event time are left out.  A watermark is the latest event time
    seen minus ``delay``.  It is in force from the second arrival after the one that
    moved it, as in a stream that takes on one arrival at a time.  Each micro-batch
    logs its arrivals by ``arrived_at`` and name, with the latest event time up to
    each, so the next one reads just the last two entries.
    """
    lines = table_files(spark, watch, LINE_SCHEMA, max_files).drop("value")
    schema = "arrival_file string, place int, latest timestamp, judged_by timestamp"
    order = Window.orderBy(F.col("place").asc_nulls_last(), "arrived_at", "arrival_file")

    def logged(batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{log}/batch_id={batch_id}")

    def latest_up_to(offset: int) -> Column:
        return F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, offset))

    def judge(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("arrival_file").agg(F.min("arrived_at").alias("arrived_at"), F.max("event_time").alias("latest"))
        if batch_id:
            before = logged(batch_id - 1).orderBy(F.desc("place")).limit(2).select("place", "latest")
            files = files.unionByName(before, allowMissingColumns=True)
        else:
            files = files.withColumn("place", F.lit(None).cast("int"))
        place = F.row_number().over(order).alias("place")
        files = files.select("arrival_file", place, latest_up_to(0).alias("latest"), latest_up_to(-2).alias("judged_by"))
        write_batch(files, log, batch_id)
        watermark = F.col("judged_by") - F.expr(f"INTERVAL {delay}")
        timed = batch.join(F.broadcast(logged(batch_id).select("arrival_file", "judged_by")), "arrival_file")
        timed = timed.withColumn("window_end", F.window("event_time", length)["end"])
        late = F.coalesce(F.col("window_end") <= watermark, F.lit(False)).alias("late")
        write(timed.select("line_id", "arrival_file", "event_time", "window_end", late), batch_id)

    run_available(spark, lines.writeStream.foreachBatch(judge), checkpoint, partitions)


def windowed_counts(
    spark: SparkSession,
    watch: str,
    sink: str,
    checkpoint: str,
    length: str = "5 minutes",
    delay: str = "10 minutes",
    stop_after_batches: bool = False,
    partitions: int | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append closed windows of a watermarked count to a Parquet sink; watermarks advance with every arrival.

    A first stream leaves out late lines and counts the others of each
    micro-batch by window.  A second one adds these counts up behind the
    watermark, which bounds its state, and writes windows as they close.

    Running again on the same ``checkpoint`` and ``sink`` resumes: windows
    already written are not written again.  With ``stop_after_batches`` the
    run ends right after its last data batch, without the extra batch that
    only advances the watermark, so that a later resume judges lateness
    exactly as an uninterrupted run would.
    """
    kept, schema = f"{checkpoint}/kept", "event_time timestamp, n long"

    def count(lines: DataFrame, batch_id: int) -> None:
        windows = lines.where("not late").groupBy("window_end")
        counted = windows.agg(F.max("event_time").alias("event_time"), F.count(F.lit(1)).alias("n"))
        write_batch(counted.select("event_time", "n"), kept, batch_id)

    # the second stream needs a folder to watch, even if no line has landed
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{kept}/none")
    _judge_lines(
        spark, watch, f"{checkpoint}/event_time_log", f"{checkpoint}/lines", length, delay, partitions, max_files, count
    )
    counts = windowed_count_stream(table_files(spark, kept, schema), length, delay, F.col("n"))
    writer = counts.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(spark, writer, f"{checkpoint}/windows", partitions, data_only=stop_after_batches)
    return spark.read.schema("window_start timestamp, window_end timestamp, count long").parquet(sink)


def late_rows(
    spark: SparkSession,
    watch: str,
    side: str,
    checkpoint: str,
    length: str = "5 minutes",
    delay: str = "10 minutes",
    partitions: int | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rows that ``windowed_counts`` drops as too late, written to a side table.

    Runs beside the count over the same files.
    """
    columns = ["line_id", "arrival_file", "event_time", "window_end"]

    def keep_late(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.where("late").select(*columns), side, batch_id)

    _judge_lines(spark, watch, f"{side}_event_time_log", checkpoint, length, delay, partitions, max_files, keep_late)
    return read_batches(
        spark, side, "line_id long, arrival_file string, event_time timestamp, window_end timestamp"
    ).drop("batch_id")
