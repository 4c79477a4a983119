"""Event-log jobs: decode the service's workflow log and derive code, latency,
prompt sizes and activity from it.

Every event is ``kind:payload`` text.  ``code`` events are chunks of the
model's streamed answer; they are reassembled in ``seq`` order and the code is
cut out of the answer.  The log is delivered at least once: rows with equal
``(request_id, seq)`` are copies of one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.functions.text import code_points, utc_day, utc_hour
from kindling.operators.text import decode_events, extract_code, ordered_concat, parse_name_array
from kindling.operators.udf import syntax_error
from kindling.plans.requests import load_requests, load_selections
from kindling.session import run_folder, ship_package
from kindling.sources.parquet import write_parquet
from kindling.sources.tables import read_table

EVENT_COLUMNS = ["request_id", "seq", "session_id", "emitted_at", "kind", "subtype", "payload"]


def decoded_copies(events: DataFrame) -> DataFrame:
    """Decoded events of the known kinds, copies of an event still included.

    Jobs that take a maximum, a minimum or a distinct set per request are not
    changed by copies, so they read this and skip a de-duplicating shuffle.
    """
    return decode_events(events).select(*EVENT_COLUMNS)


def decoded(events: DataFrame) -> DataFrame:
    """Decoded events, each ``(request_id, seq)`` once.

    Copies are identical rows, so unknown kinds are filtered out first and the
    remaining rows are made distinct with a hash aggregation (partial on the
    map side), which moves only the events that are kept.
    """
    return decoded_copies(events).distinct()


def load_events(spark: SparkSession, root: str) -> DataFrame:
    return decoded(read_table(spark, root, "workflow_events"))


def load_event_copies(spark: SparkSession, root: str) -> DataFrame:
    return decoded_copies(read_table(spark, root, "workflow_events"))


def event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Write the decoded event log: kind, subtype and payload per distinct event."""
    path = f"{run_folder(spark, 'events')}/decoded"
    return write_parquet(load_events(spark, root), path, mode="overwrite")


def responses(events: DataFrame) -> DataFrame:
    """Per request with code events: the answer rebuilt from its chunks in ``seq`` order.

    ``events`` may hold copies of an event: a chunk delivered twice is used
    once, inside the same aggregation that gathers the request's chunks.
    """
    chunks = events.where(F.col("kind") == "code").select("request_id", "seq", "payload")
    return ordered_concat(chunks, ["request_id"], ["seq"], "payload", "", alias="response", distinct=True).select(
        "request_id", F.col("n_parts").alias("n_chunks"), "response"
    )


def code_reassembly(spark: SparkSession, root: str) -> DataFrame:
    """Each request's full streamed answer, its code chunks joined in sequence order."""
    return responses(load_event_copies(spark, root))


def extracted_code(events: DataFrame) -> DataFrame:
    """Per request with code events: ``has_block`` and the cleaned ``code``."""
    code = extract_code(F.col("response"))
    return responses(events).select("request_id", code["has_block"].alias("has_block"), code["code"].alias("code"))


def load_code(spark: SparkSession, root: str) -> DataFrame:
    return extracted_code(load_event_copies(spark, root))


def code_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Write the generated-code table: the final cleaned code of every request."""
    path = f"{run_folder(spark, 'code')}/generated"
    return write_parquet(load_code(spark, root), path, mode="overwrite")


def code_syntax_check(spark: SparkSession, root: str) -> DataFrame:
    """Does the final code of each request compile as Python, and if not, why?"""
    ship_package(spark)
    checked = load_code(spark, root).select("request_id", syntax_error("code").alias("error"))
    return checked.select("request_id", F.col("error").isNull().alias("syntax_ok"), "error")


def generation_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per request with code: seconds from its first decoded event to its last code chunk."""
    events = load_event_copies(spark, root)
    per_request = events.groupBy("request_id").agg(
        F.min("emitted_at").alias("first_at"),
        F.max(F.when(F.col("kind") == "code", F.col("emitted_at"))).alias("last_code_at"),
        F.countDistinct("seq").alias("n_events"),
    )
    seconds = (F.unix_micros("last_code_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    return per_request.where(F.col("last_code_at").isNotNull()).select(
        "request_id", "first_at", "last_code_at", seconds.alias("seconds"), "n_events"
    )


def prompt_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per request: code points of its latest selection prompt and latest generation prompt."""
    prompts = load_event_copies(spark, root).where(F.col("kind") == "prompt")

    def latest(subtype: str):
        # max ignores the nulls of other subtypes; the struct is ordered by seq first
        picked = F.when(F.col("subtype") == subtype, F.struct("seq", code_points("payload").alias("chars")))
        return F.max(picked)["chars"]

    return prompts.groupBy("request_id").agg(
        latest("selection").alias("selection_chars"), latest("generation").alias("generation_chars")
    )


def session_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per session and UTC hour: distinct events and distinct requests, all kinds included.

    Copies are removed by counting distinct ``seq`` per request (partial
    aggregation on the map side); the per-request counts are then summed per
    session and hour.  A dominant session is spread over its many requests in
    the first step and pre-aggregated map-side in the second, so no task holds
    all of its rows.
    """
    events = read_table(spark, root, "workflow_events").select(
        "session_id", utc_hour("emitted_at").alias("hour"), "request_id", "seq"
    )
    per_request = events.groupBy("session_id", "hour", "request_id").agg(F.countDistinct("seq").alias("n"))
    return per_request.groupBy("session_id", "hour").agg(
        F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_requests")
    )


def session_hourly_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: the session with the most events and its share of all events, to size salting."""
    counts = session_event_counts(spark, root)
    top = F.max(F.struct("n_events", "session_id"))
    return counts.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n_events").alias("n_events"), top.alias("_top")
    ).select(
        "hour",
        "n_sessions",
        "n_events",
        F.col("_top.session_id").alias("top_session_id"),
        F.col("_top.n_events").alias("top_events"),
        (F.col("_top.n_events") / F.col("n_events")).alias("top_share"),
    )


def redelivery_delays(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of first delivery: events, those delivered again, and the longest time until then.

    The longest delay is how long a stream must remember events to drop all repeats.
    """
    deliveries = read_table(spark, root, "event_deliveries").groupBy("request_id", "seq")
    events = deliveries.agg(F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last"))
    seconds = (F.unix_micros("last") - F.unix_micros("first")) / 1e6
    again = F.col("last") > F.col("first")
    return events.groupBy(utc_day("first").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(again, 1)).alias("n_redelivered"),
        F.max(F.when(again, seconds)).alias("max_seconds"),
    )


def account_code_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per account and UTC day of submission: requests, requests with code and code size."""
    reqs = load_requests(spark, root).select("request_id", "account", utc_day("submitted_at").alias("day"))
    code = load_code(spark, root)
    joined = reqs.join(code, "request_id", "left")
    return joined.groupBy("account", "day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("code").alias("n_with_code"),
        F.count(F.when(F.col("has_block"), 1)).alias("n_with_block"),
        F.coalesce(F.sum(code_points("code")), F.lit(0)).cast("long").alias("code_chars"),
    )


def selection_log_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per request with replies and a logged selection: does the log match the parsed reply?"""
    replies = read_table(spark, root, "selector_replies").select("request_id").distinct()
    chosen = load_selections(spark, root).join(replies, "request_id", "left_semi")
    logged = (
        load_event_copies(spark, root)
        .where(F.col("kind") == "selection")
        .groupBy("request_id")
        .agg(F.max(F.struct("seq", "payload"))["payload"].alias("payload"))
        .select("request_id", parse_name_array(F.col("payload")).alias("logged"))
    )
    return chosen.join(logged, "request_id").select(
        "request_id", "selected", "logged",
        F.coalesce(F.col("logged") == F.col("selected"), F.lit(False)).alias("agree"),
    )


def approx_code_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of generated code length (code points)."""
    from kindling.operators.sketches import approx_quantiles

    lengths = load_code(spark, root).select(code_points("code").alias("length"))
    return approx_quantiles(lengths, "length", [0.5, 0.9, 0.99])
