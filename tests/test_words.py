"""Approximate word and length summaries keep their error bounds, checked
against exact counts computed from the same rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kindling.functions.text import code_points
from kindling.plans import events, words
from kindling.sources.tables import read_table


def _all_words(spark, root):
    values = [r.value for r in read_table(spark, root, "stream_lines").select("value").collect()]
    return values, [w for v in values for w in v.split(" ")]


def _rank_ok(sorted_values, q, value, n):
    lo = sum(1 for v in sorted_values if v < value)
    hi = sum(1 for v in sorted_values if v <= value)
    return value in sorted_values and (lo - 0.01 * n <= q * n <= hi + 0.01 * n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_word_summaries(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    values, pieces = _all_words(spark, root)
    nonempty = [w for w in pieces if w]
    exact = Counter(nonempty)

    stats = words.approx_distinct_words(spark, root).collect()[0]
    assert stats.n_tokens == len(nonempty)
    assert abs(stats.n_words - len(exact)) <= 0.05 * len(exact)

    sizes = sorted(len(v.split(" ")) for v in values)
    for r in words.approx_line_token_quantiles(spark, root).collect():
        assert _rank_ok(sizes, r.q, r.value, len(sizes))

    total = len(nonempty)
    hitters = {r.word: r.approx_count for r in words.heavy_hitter_words(spark, root).collect()}
    for w, c in exact.items():
        if c >= 0.01 * total:
            assert w in hitters
        if c < 0.009 * total:
            assert w not in hitters
    assert all(abs(hitters[w] - exact[w]) <= 0.001 * total for w in hitters)

    top = words.top_words(spark, root).orderBy("position").collect()
    expected = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    assert [(r.word, r["count"]) for r in top] == expected


def test_code_length_quantiles(spark, sf001):
    lengths = sorted(r.n for r in events.load_code(spark, sf001).select(code_points("code").alias("n")).collect())
    for r in events.approx_code_length_quantiles(spark, sf001).collect():
        assert _rank_ok(lengths, r.q, r.value, len(lengths))


def test_token_split_positions(spark, sf001):
    got = words.token_split(spark, sf001)
    assert got.where(F.col("pos") == 0).count() == read_table(spark, sf001, "stream_lines").count()


def test_session_counts_with_a_dominant_session(spark, scratch):
    import datetime as dt

    from collections import defaultdict

    # made-up event log for the test: session 1 holds a third of the rows, with copies
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = []
    for request in range(60):
        session = 1 if request % 3 == 0 else 100 + request
        for seq in range(5):
            emitted = base + dt.timedelta(minutes=7 * request + seq)
            rows.append((request, seq, session, emitted, f"log:{seq}"))
            if seq == 2:
                rows.append((request, seq, session, emitted, f"log:{seq}"))
    spark.createDataFrame(
        rows, "request_id long, seq long, session_id long, emitted_at timestamp, content string"
    ).write.parquet(f"{scratch}/workflow_events.parquet")
    expected_events = defaultdict(set)
    for request, seq, session, emitted, _ in rows:
        expected_events[(session, emitted.replace(minute=0, second=0, tzinfo=None))].add((request, seq))
    got = {
        (r.session_id, r.hour): (r.n_events, r.n_requests)
        for r in events.session_event_counts(spark, scratch).collect()
    }
    assert got == {k: (len(v), len({q for q, _ in v})) for k, v in expected_events.items()}
