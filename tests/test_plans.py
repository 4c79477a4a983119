"""Physical plans: filters reach the Parquet scans, scans read only the
columns a job uses, text jobs stay in the JVM, and PageRank's lineage is cut."""

from __future__ import annotations

import contextlib
import io

import pytest

from kindling.plans import catalog, events, graph, numbers, outcomes, requests, words
from kindling.plans.events import load_code


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsIn", "PythonUDF")


def test_event_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(load_code(spark, sf001))
    assert "StringContains(content,:)" in plan
    assert "ReadSchema: struct<request_id:bigint,seq:bigint,content:string>" in plan


def test_session_counts_do_not_read_event_text(spark, sf001):
    plan = _plan(events.session_event_counts(spark, sf001))
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_null_filter_pushed_for_even_numbers(spark, sf001):
    assert "PushedFilters: [IsNotNull(n)]" in _plan(numbers.even_numbers(spark, sf001))


@pytest.mark.parametrize(
    "job",
    [
        catalog.catalog_listing, requests.generation_context, requests.sidebar_order, requests.reply_parse_rates,
        events.code_reassembly, events.selection_log_agreement, events.account_code_volume, words.top_words,
    ],
    ids=lambda f: f.__name__,
)
def test_text_jobs_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_python_functions_run_in_arrow_batches(spark, sf001):
    plan = _plan(numbers.custom_function_reduce(spark, sf001))
    assert "MapInArrow" in plan and "FlatMapGroupsInArrow" in plan


@pytest.mark.parametrize(
    "job", [requests.generation_context, requests.sidebar_order, outcomes.request_funnel], ids=lambda f: f.__name__
)
def test_requests_are_scanned_once(spark, sf001, job):
    scans = [line for line in _plan(job(spark, sf001)).splitlines() if "FileScan parquet" in line]
    assert sum("submitted_at" in line for line in scans) == 1
    assert not any("request_id" in line and "catalog" in line and "submitted_at" not in line for line in scans)


def test_page_rank_lineage_is_cut(spark, sf001):
    plan = _plan(graph.page_rank(spark, sf001))
    assert plan.count("Join") <= 1
