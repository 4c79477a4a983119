"""The whole service as one batch: from raw tables to one outcome row per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.functions.text import utc_day
from kindling.plans.catalog import load_catalog
from kindling.plans.events import extracted_code, load_event_copies
from kindling.plans.requests import final_selections, first_submissions, with_entry_counts
from kindling.session import run_folder
from kindling.sources.parquet import write_parquet
from kindling.sources.tables import read_table


OUTCOME_COLUMNS = [
    "request_id", "session_id", "catalog", "mode", "selected", "parse_ok", "n_snippets", "has_block", "code",
]


def outcomes(requests: DataFrame, replies: DataFrame, events: DataFrame, entries: DataFrame) -> DataFrame:
    """Join first submission, final selection, snippet count and extracted code per request.

    Every intermediate is keyed by ``request_id``, so the joins share one
    partitioning.  Requests without code events keep null code columns.
    The first submission time is kept as ``submitted_at`` for reports.
    """
    first = first_submissions(requests).select("request_id", "session_id", "catalog", "mode", "submitted_at")
    chosen = with_entry_counts(final_selections(first, replies), entries)
    return chosen.join(extracted_code(events), "request_id", "left").select(*OUTCOME_COLUMNS, "submitted_at")


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Run catalog build, reply parsing, context bundling and code extraction; write the outcomes."""
    result = outcomes(
        read_table(spark, root, "requests"),
        read_table(spark, root, "selector_replies"),
        load_event_copies(spark, root),
        load_catalog(spark, root),
    )
    path = f"{run_folder(spark, 'request_outcomes')}/outcomes"
    return write_parquet(result.select(*OUTCOME_COLUMNS), path, mode="overwrite")


def request_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog and UTC day of first submission: how far requests got through the service.

    Counts requests, those whose selector reply parsed, those that selected at
    least one snippet, those that bundled at least one catalog entry, those
    with generated code and those whose code came in a complete block.
    """
    result = outcomes(
        read_table(spark, root, "requests"),
        read_table(spark, root, "selector_replies"),
        load_event_copies(spark, root),
        load_catalog(spark, root),
    )
    return result.groupBy("catalog", utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("parse_ok"), 1)).alias("n_parsed"),
        F.count(F.when(F.size("selected") > 0, 1)).alias("n_selected"),
        F.count(F.when(F.col("n_snippets") > 0, 1)).alias("n_bundled"),
        F.count("code").alias("n_with_code"),
        F.count(F.when(F.col("has_block"), 1)).alias("n_with_block"),
    )
