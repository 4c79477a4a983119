"""Request-side jobs: deduplicate submissions, parse selector replies, decide
each request's selection and build the two prompts the service sends.

Every request names the catalog it uses.  The model first sees the catalog
listing and replies with a JSON object naming the snippets it wants; the
generation prompt then carries the bodies of those snippets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.functions.text import unicode_strip, utc_day
from kindling.operators.relational import selected_first
from kindling.operators.text import escape_cdata, fill_template, ordered_concat, parse_selection
from kindling.plans.catalog import listings, load_catalog
from kindling.session import run_folder
from kindling.sources.parquet import write_parquet
from kindling.sources.tables import read_table

# Prompt templates with two ``{}`` slots each: the request text, then the
# catalog listing (selection) or the bundled snippet context (generation).
SELECTION_TEMPLATE = "REQUEST:\n{}\nCATALOG:\n{}"
GENERATION_TEMPLATE = "REQUEST:\n{}\nSNIPPETS:\n{}"
CDATA_TEMPLATE = "<request><![CDATA[{}]]></request>\n{}"

REQUEST_COLUMNS = ["session_id", "account", "catalog", "mode", "request_text"]


def first_submissions(requests: DataFrame) -> DataFrame:
    """One row per request id: its earliest submission and the number of submissions.

    A single aggregation: ``min`` over a struct led by ``submitted_at`` picks
    the earliest row (partial aggregation runs before the shuffle).
    """
    earliest = F.min(F.struct("submitted_at", *REQUEST_COLUMNS))
    return requests.groupBy("request_id").agg(
        earliest.alias("_first"), F.count(F.lit(1)).alias("n_submissions")
    ).select(
        "request_id",
        *[F.col(f"_first.{c}").alias(c) for c in REQUEST_COLUMNS],
        F.col("_first.submitted_at").alias("submitted_at"),
        "n_submissions",
    )


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    return first_submissions(read_table(spark, root, "requests"))


def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated request table (first submission per request id)."""
    path = f"{run_folder(spark, 'requests')}/dedup"
    return write_parquet(load_requests(spark, root), path, mode="overwrite")


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per session and UTC day: requests, Java conversions, blank requests and accounts."""
    reqs = load_requests(spark, root)
    blank = F.col("request_text").isNull() | (unicode_strip("request_text") == "")
    return reqs.groupBy("session_id", utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("mode") == "java", 1)).alias("n_java"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.sort_array(F.collect_set("account")).alias("accounts"),
    )


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Selector replies with ``selected`` and ``parse_ok`` (exact repeats not yet removed)."""
    parsed = parse_selection(F.col("reply"))
    return replies.select(
        "request_id", "attempt", "received_at", "reply",
        parsed["selected"].alias("selected"), parsed["parse_ok"].alias("parse_ok"),
    )


def selection_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse every distinct reply; write the parsed table and a quarantine of unparsed replies."""
    folder = run_folder(spark, "selection_parse")
    parsed = parsed_replies(read_table(spark, root, "selector_replies").distinct())
    written = write_parquet(parsed, f"{folder}/parsed", mode="overwrite")
    write_parquet(written.where(~F.col("parse_ok")), f"{folder}/quarantine", mode="overwrite")
    return written.select("request_id", "attempt", "received_at", "selected", "parse_ok")


def final_selections(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """The rows of ``ids`` with their attempts and the selection of their latest reply.

    ``ids`` holds each request id once (typically an aggregate by request id,
    so the join below needs no further shuffle of it).  The latest reply is
    the highest attempt, then the latest ``received_at``; repeated reply rows
    change nothing, so they are not removed first.  Requests without replies
    get ``attempts`` 0, ``[]`` and ``false``; replies of unknown requests are
    ignored.
    """
    parsed = parsed_replies(replies)
    latest = parsed.groupBy("request_id").agg(
        F.countDistinct("attempt").alias("attempts"),
        F.max(F.struct("attempt", "received_at", "parse_ok", "selected")).alias("_last"),
    )
    return ids.join(latest, "request_id", "left").select(
        *ids.columns,
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.col("_last.selected"), F.array().cast("array<string>")).alias("selected"),
        F.coalesce(F.col("_last.parse_ok"), F.lit(False)).alias("parse_ok"),
    )


def load_selections(spark: SparkSession, root: str) -> DataFrame:
    """Request id, catalog and final selection of every first submission."""
    ids = load_requests(spark, root).select("request_id", "catalog")
    return final_selections(ids, read_table(spark, root, "selector_replies"))


def request_selection(spark: SparkSession, root: str) -> DataFrame:
    """Final snippet selection of each request, from its latest reply attempt."""
    ids = read_table(spark, root, "requests").select("request_id").distinct()
    return final_selections(ids, read_table(spark, root, "selector_replies"))


def selection_prompts(spark: SparkSession, root: str, template: str = SELECTION_TEMPLATE) -> DataFrame:
    """Write, per request, the prompt asking the model to pick snippets from its catalog."""
    reqs = load_requests(spark, root).select("request_id", "catalog", "request_text")
    listing = listings(load_catalog(spark, root)).select("catalog", "listing")
    prompts = reqs.join(listing, "catalog", "left").select(
        "request_id", fill_template(template, F.col("request_text"), F.col("listing")).alias("prompt")
    )
    return write_parquet(prompts, f"{run_folder(spark, 'selection_prompts')}/prompts", mode="overwrite")


def contexts(selections: DataFrame, entries: DataFrame, escape: bool = False) -> DataFrame:
    """Per request: the bundled bodies of its selected catalog entries and their count.

    ``selections`` has ``request_id, catalog, selected``, one row per request.
    Selected names are made distinct per request before the join, so unknown
    and repeated names have no effect; each entry appears as
    ``<snippet name="NAME"><![CDATA[`` LF body LF ``]]></snippet>`` in
    catalog order, joined by LF.  Requests with nothing selected get an empty
    context and 0.  With ``escape``, a ``]]>`` in a body doesn't end its section.
    """
    picked = selections.select("request_id", "catalog", F.explode_outer(F.array_distinct("selected")).alias("name"))
    body = escape_cdata(F.col("body")) if escape else F.col("body")
    block = F.concat(F.lit('<snippet name="'), F.col("name"), F.lit('"><![CDATA[\n'), body, F.lit("\n]]></snippet>"))
    blocks = entries.select("catalog", "name", "file_name", "ordinal", block.alias("block"))
    bundled = ordered_concat(
        picked.join(blocks, ["catalog", "name"], "left"),
        ["request_id"], ["file_name", "ordinal"], "block", "\n", alias="context", keep_empty=True,
    )
    return bundled.select("request_id", F.col("n_parts").cast("int").alias("n_snippets"), "context")


def with_entry_counts(selections: DataFrame, entries: DataFrame) -> DataFrame:
    """``selections`` with ``n_snippets``: how many catalog entries their names match.  Reads no bodies.

    Each distinct selected name takes the number of entries with that name, so a
    request carries only what it selected, however large its catalog is.
    """
    sizes = entries.groupBy("catalog", "name").agg(F.count(F.lit(1)).alias("_n"))
    picked = selections.withColumn("name", F.explode_outer(F.array_distinct("selected")))
    matched = picked.join(sizes, ["catalog", "name"], "left").groupBy(*selections.columns)
    return matched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("int").alias("n_snippets"))


def load_contexts(spark: SparkSession, root: str, escape: bool = False) -> DataFrame:
    return contexts(load_selections(spark, root), load_catalog(spark, root), escape)


def generation_context(spark: SparkSession, root: str) -> DataFrame:
    """The snippet block of each request's code-generation prompt: the bodies of its selected entries."""
    return load_contexts(spark, root)


def generation_prompts(
    spark: SparkSession, root: str, template: str = GENERATION_TEMPLATE, escape: bool = False
) -> DataFrame:
    """Write, per request, the code-generation prompt: request text and snippet context.

    Both go in verbatim; with ``escape``, a ``]]>`` in them doesn't end the
    CDATA section that the template or the context puts around them.
    """
    reqs = load_requests(spark, root).select("request_id", "request_text")
    text = escape_cdata(F.col("request_text")) if escape else F.col("request_text")
    prompts = reqs.join(load_contexts(spark, root, escape), "request_id", "left").select(
        "request_id", fill_template(template, text, F.col("context")).alias("prompt")
    )
    return write_parquet(prompts, f"{run_folder(spark, 'generation_prompts')}/prompts", mode="overwrite")


def escaped_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Code-generation prompts whose request text and snippet bodies each stay inside their CDATA section."""
    return generation_prompts(spark, root, CDATA_TEMPLATE, escape=True)


def sidebar_order(spark: SparkSession, root: str) -> DataFrame:
    """Each request's catalog entries, selected ones first, both groups by name, numbered from 1."""
    chosen = load_selections(spark, root).select("request_id", "catalog", "selected")
    entries = load_catalog(spark, root).select("catalog", "name", "file_name", "ordinal")
    rows = chosen.join(entries, "catalog")
    numbered = selected_first(
        rows, F.array_contains("selected", F.col("name")), ["request_id"], ["name", "file_name", "ordinal"]
    )
    return numbered.select("request_id", "position", "is_selected", "name", "file_name", "ordinal")


def selection_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog and entry name: how many distinct requests selected it (0 if none)."""
    picked = load_selections(spark, root).select("catalog", F.explode(F.array_distinct("selected")).alias("name"))
    counts = picked.groupBy("catalog", "name").agg(F.count(F.lit(1)).alias("n_requests"))
    names = load_catalog(spark, root).select("catalog", "name").distinct()
    return names.join(counts, ["catalog", "name"], "left").select(
        "catalog", "name", F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests")
    )


def unknown_selections(spark: SparkSession, root: str) -> DataFrame:
    """Selected names that match no entry of the request's catalog, with how often they were selected."""
    picked = load_selections(spark, root).select("request_id", "catalog", F.explode("selected").alias("name"))
    counted = picked.groupBy("request_id", "catalog", "name").agg(F.count(F.lit(1)).cast("int").alias("n_times"))
    names = load_catalog(spark, root).select("catalog", "name").distinct()
    return counted.join(names, ["catalog", "name"], "left_anti").select("request_id", "name", "n_times")


def reply_parse_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog and UTC day of receipt: replies, parsed replies and null replies."""
    replies = parsed_replies(read_table(spark, root, "selector_replies").distinct())
    reqs = load_requests(spark, root).select("request_id", "catalog")
    return replies.join(reqs, "request_id").groupBy("catalog", utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count(F.when(F.col("parse_ok"), 1)).alias("n_parsed"),
        F.count(F.when(F.col("reply").isNull(), 1)).alias("n_null"),
    )


def reply_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog: requests whose selector was asked again, and whether retrying helped.

    ``n_retried`` counts requests with replies on two or more attempts;
    ``n_first_failed`` those whose first attempt (lowest attempt, latest
    reply) did not parse; ``n_recovered`` those of the latter whose final
    reply (highest attempt, latest reply) parsed.  One aggregation per
    request finds both ends, with partial aggregation before the shuffle.
    """
    reqs = load_requests(spark, root).select("request_id", "catalog")
    replies = parsed_replies(read_table(spark, root, "selector_replies"))
    first = F.min(F.struct("attempt", (-F.unix_micros("received_at")).alias("newest"), "parse_ok"))
    last = F.max(F.struct("attempt", "received_at", "parse_ok", "selected"))
    per_request = replies.groupBy("request_id").agg(
        F.countDistinct("attempt").alias("attempts"),
        first["parse_ok"].alias("first_ok"),
        last["parse_ok"].alias("final_ok"),
    )
    retried = per_request.where(F.col("attempts") >= 2).join(reqs, "request_id")
    return retried.groupBy("catalog").agg(
        F.count(F.lit(1)).alias("n_retried"),
        F.count(F.when(~F.col("first_ok"), 1)).alias("n_first_failed"),
        F.count(F.when(~F.col("first_ok") & F.col("final_ok"), 1)).alias("n_recovered"),
    )
