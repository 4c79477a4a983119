"""Streaming jobs over the service's workflow event log landing as Parquet files.

* ``ingest_events``      – decoded, de-duplicated events appended to a table.
* ``kind_window_counts`` – events per kind in 5-minute emission windows.
* ``code_assembly``      – each request's extracted code, kept up to date as
  its chunks arrive.
* ``event_latency``      – how long each request's last code chunk took to be
  ingested, from the log and its deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kindling.operators.text import decode_events, extract_code, ordered_concat
from kindling.session import ship_package
from kindling.streaming.sinks import read_batches, run_available, write_batch
from kindling.streaming.sources import table_files
from kindling.streaming.upserts import UpsertedTable

# Declared schema of landed event-log files.
EVENT_SCHEMA = "request_id long, seq long, session_id long, emitted_at timestamp, content string"

DECODED_COLUMNS = ["request_id", "seq", "session_id", "emitted_at", "kind", "subtype", "payload"]


def decoded_stream(
    spark: SparkSession, watch: str, max_files: int | None = None, redelivery_bound: str | None = None
) -> DataFrame:
    """Decoded events of the landed files, each ``(request_id, seq)`` once across all batches.

    Copies of an event may arrive in any later batch.  Without
    ``redelivery_bound`` the de-duplication state keeps every key seen, which
    is exact whatever the delay.  Where the log guarantees that copies and
    late events arrive within a bound (e.g. ``"2 hours"`` of emission time),
    passing it keeps only that window of keys in state
    (``dropDuplicatesWithinWatermark``); events later than the bound are then
    dropped.  Unknown kinds are filtered out before the state is touched.
    """
    events = decode_events(table_files(spark, watch, EVENT_SCHEMA, max_files))
    if redelivery_bound:
        deduped = events.withWatermark("emitted_at", redelivery_bound).dropDuplicatesWithinWatermark(
            ["request_id", "seq"]
        )
    else:
        deduped = events.dropDuplicates(["request_id", "seq"])
    return deduped.select(*DECODED_COLUMNS)


def ingest_events(
    spark: SparkSession, watch: str, sink: str, checkpoint: str, max_files: int | None = None,
    partitions: int | None = None, redelivery_bound: str | None = None,
) -> DataFrame:
    """Append decoded, de-duplicated events to a Parquet table with saved progress.

    Stopping after any batch and running again on the same ``checkpoint``
    neither loses nor repeats an event.  ``redelivery_bound`` bounds the
    de-duplication state (see ``decoded_stream``).
    """
    stream = decoded_stream(spark, watch, max_files, redelivery_bound)
    run_available(
        spark, stream.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, partitions
    )
    return spark.read.schema(
        "request_id long, seq long, session_id long, emitted_at timestamp, kind string, subtype string, payload string"
    ).parquet(sink)


def kind_window_counts(
    spark: SparkSession,
    watch: str,
    sink: str,
    checkpoint: str,
    length: str = "5 minutes",
    max_files: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Events per kind in epoch-aligned emission-time windows, kept up to date.

    Late events still count, so windows stay open; each batch writes the
    windows it changed and the newest version of a window is its total.
    """
    events = decoded_stream(spark, watch, max_files)
    counts = events.groupBy(F.window("emitted_at", length).alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("n_events")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "n_events")
    columns = "window_start timestamp, window_end timestamp, kind string, n_events long"
    table = UpsertedTable(sink, columns, ["window_start", "kind"])
    run_available(spark, counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint, partitions)
    return table.read(spark)


# What a batch brings for a request: its answer so far, or its new chunks alone if earlier ones are only stored.
ASSEMBLY_OUTPUT = "request_id long, stored boolean, response string, seqs array<long>, chunks array<string>"
# The state of a group of requests: the chunks of those being answered, each with its request, the time of
# each such request's last chunk, and the requests whose chunks are only stored.
ASSEMBLY_STATE = (
    "owners array<long>, seqs array<long>, chunks array<string>, active array<long>, seen array<long>, stored array<long>"
)
#: Groups that requests are dealt to.  Each call to Python takes some milliseconds, so it serves a whole group.
#: Saved progress depends on this number.
REQUEST_GROUPS = 4096


def _merge_chunks(silence: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Add new chunks to the state of a group of requests and emit the answers reassembled so far.

    Chunks are kept by ``seq``: a chunk delivered twice is stored once and a
    late chunk lands in its place.  A request without new chunks for
    ``silence`` milliseconds gives up its chunks; a mark that they are stored
    is all that stays.
    """

    def merge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        owners, seqs, texts, active, seen, stored = state.get if state.exists else ([], [], [], [], [], [])
        new: dict[int | None, dict[int, str]] = {}
        if not state.hasTimedOut:
            for batch in batches:
                # requests without an id have a group of their own
                ids = batch["request_id"].tolist() if key[0] is not None else [None] * len(batch)
                for request, seq, text in zip(ids, batch["seq"].astype("int64").tolist(), batch["payload"]):
                    new.setdefault(request, {})[seq] = text
        gone = set(stored)
        last = dict(zip(active, seen)) | {request: now for request in new if request not in gone}
        silent = {request for request, at in last.items() if at + silence <= now and request not in new}
        held: dict[int | None, dict[int, str]] = {request: {} for request in last if request not in silent}
        for request, seq, text in zip(owners, seqs, texts):
            if request in held:
                held[request][seq] = text
        rows = []
        for request, chunks in new.items():
            answer = None
            if request in held:
                held[request] |= chunks
                answer = "".join(text for _, text in sorted(held[request].items()))
            rows.append((request, answer is None, answer, list(chunks), list(chunks.values())))
        kept = [(request, seq, text) for request, chunks in held.items() for seq, text in chunks.items()]
        owners, seqs, texts = map(list, zip(*kept)) if kept else ([], [], [])
        state.update((owners, seqs, texts, list(held), [last[request] for request in held], [*stored, *silent]))
        if held:
            state.setTimeoutDuration(max(1, min(last[request] for request in held) + silence - now))
        if rows:
            yield pd.DataFrame(rows, columns=["request_id", "stored", "response", "seqs", "chunks"])

    return merge


def code_assembly(
    spark: SparkSession, watch: str, sink: str, checkpoint: str, max_files: int | None = None,
    partitions: int | None = None, silence: float = 600.0,
) -> DataFrame:
    """Keep each request's extracted code current while its chunks stream in.

    State merges the chunks of requests that are being answered, a group of requests at a time.
    All chunks are stored in a table too.  After ``silence`` seconds without new
    chunks, a request's state shrinks to a mark.  If a chunk arrives for it
    later, its answer is put together from the table, so the chunk still lands
    in its place.  Every batch upserts the requests it touched.
    """
    ship_package(spark)
    chunks = (
        decode_events(table_files(spark, watch, EVENT_SCHEMA, max_files))
        .where(F.col("kind") == "code")
        .select("request_id", "seq", "payload")
    )
    group = F.when(F.col("request_id").isNotNull(), F.pmod(F.xxhash64("request_id"), F.lit(REQUEST_GROUPS)))
    answers = chunks.withColumn("group", group).groupBy("group").applyInPandasWithState(
        _merge_chunks(int(1000 * silence)), ASSEMBLY_OUTPUT, ASSEMBLY_STATE, "update", GroupStateTimeout.ProcessingTimeTimeout
    )
    table = UpsertedTable(f"{sink}/code", "request_id long, has_block boolean, code string", ["request_id"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            piece = F.explode(F.arrays_zip("seqs", "chunks")).alias("piece")
            pieces = batch.select("request_id", piece).select("request_id", "piece.seqs", "piece.chunks")
            write_batch(pieces.toDF("request_id", "seq", "payload"), f"{sink}/chunks", batch_id)
            current = batch.where("not stored").select("request_id", "response")
            returned = batch.where("stored").select("request_id")
            if not returned.isEmpty():
                stored = read_batches(batch.sparkSession, f"{sink}/chunks", "request_id long, seq long, payload string")
                stored = stored.where(F.col("batch_id") <= batch_id).join(returned, "request_id", "left_semi")
                whole = ordered_concat(stored, ["request_id"], ["seq"], "payload", alias="response", distinct=True)
                current = current.unionByName(whole.select("request_id", "response"))
            code = extract_code(F.col("response"))
            table.write(current.select("request_id", code["has_block"].alias("has_block"), code["code"].alias("code")), batch_id)
        finally:
            batch.unpersist()

    writer = answers.writeStream.outputMode("update").foreachBatch(upsert)
    run_available(spark, writer, checkpoint, partitions, data_only=True, state_on_disk=True)
    return table.read(spark)


# Declared schema of landed delivery files: when each row of the event log was delivered.
DELIVERY_SCHEMA = "request_id long, seq long, delivered_at timestamp"


def _delivered_in_time(chunks: DataFrame, delivered: DataFrame, within: str) -> DataFrame:
    """Chunks with each of their deliveries that comes at most ``within`` after the emission."""
    delivered = delivered.toDF("_request", "_seq", "ingested_at").withWatermark("ingested_at", within)
    same = (F.col("request_id") == F.col("_request")) & (F.col("seq") == F.col("_seq"))
    latest = F.col("emitted_at") + F.expr(f"INTERVAL {within}")
    in_time = (F.col("ingested_at") >= F.col("emitted_at")) & (F.col("ingested_at") <= latest)
    return chunks.withWatermark("emitted_at", within).join(delivered, same & in_time).drop("_request", "_seq")


def _first_deliveries(chunks: DataFrame, delivered: DataFrame) -> DataFrame:
    """Chunks with their first delivery so far, again whenever an earlier one or a copy comes in.

    Both streams are joined by grouping them together: a join would keep every
    copy and every delivery, and for each of them several entries of state.
    """
    nothing = F.lit(None).cast("timestamp")
    sides = chunks.select("*", nothing.alias("ingested_at"), F.lit(True).alias("emitted"), F.lit(False).alias("arrived")).unionByName(
        delivered.select("*", nothing.alias("emitted_at"), F.lit(False).alias("emitted"), F.lit(True).alias("arrived"))
    )
    joined = sides.where("request_id is not null and seq is not null").groupBy("request_id", "seq").agg(
        F.min("emitted_at").alias("emitted_at"), F.min("ingested_at").alias("ingested_at"),
        F.bool_or("emitted").alias("emitted"), F.bool_or("arrived").alias("arrived"),
    )
    return joined.where("emitted and arrived").drop("emitted", "arrived")


def event_latency(
    spark: SparkSession, events: str, deliveries: str, sink: str, checkpoint: str, max_files: int | None = None,
    partitions: int | None = None, delivered_within: str | None = None,
) -> DataFrame:
    """Per request: its last code chunk, when that was emitted and first delivered, and the seconds between.

    Joins the event log with its deliveries, both read as streams from the
    folders ``events`` and ``deliveries``; an event and its delivery may come in
    any batch and order.  The last chunk is the delivered one with the highest
    ``seq``; later deliveries of it change nothing.

    Without ``delivered_within`` both sides wait for each other for good, in
    one row of state per event, however often it is delivered.
    Where every delivery comes within some time (such as ``"2 hours"``) of the
    emission, and files land about in the order of their times, passing it lets
    the join forget rows that can't match any more; later ones are then left out.
    """
    chunks = decode_events(table_files(spark, events, EVENT_SCHEMA, max_files)).where(F.col("kind") == "code")
    chunks = chunks.select("request_id", "seq", "emitted_at")
    delivered = table_files(spark, deliveries, DELIVERY_SCHEMA, max_files).withColumnRenamed("delivered_at", "ingested_at")
    if delivered_within:
        found = _delivered_in_time(chunks, delivered, delivered_within)
    else:
        found = _first_deliveries(chunks, delivered)
    order = [F.col("seq"), -F.unix_micros("ingested_at")]
    table = UpsertedTable(sink, "request_id long, seq long, emitted_at timestamp, ingested_at timestamp", ["request_id"], order)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        last = F.max_by(F.struct("seq", "emitted_at", "ingested_at"), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]))
        table.write(batch.groupBy("request_id").agg(last.alias("last")).select("request_id", "last.*"), batch_id)

    writer = found.writeStream.outputMode("append" if delivered_within else "update").foreachBatch(upsert)
    run_available(spark, writer, checkpoint, partitions, state_on_disk=True)
    micros = F.unix_micros("ingested_at") - F.unix_micros("emitted_at")
    return table.read(spark).withColumn("seconds", micros / 1_000_000)
