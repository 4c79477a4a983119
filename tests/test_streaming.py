"""Stream jobs on small landed files: per-batch and running counts, sliding
windows, the watermark's late-data rule, restarts, redelivered events and
code assembled from chunks split across batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kindling.streaming import events as event_streams
from kindling.streaming import lines as line_streams
from kindling.streaming.sources import socket_lines
from kindling.streaming.upserts import UpsertedTable

UTC = dt.timezone.utc
LINE_ARROW = pa.schema(
    [
        ("line_id", pa.int64()),
        ("arrival_file", pa.string()),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
        ("event_time", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)
EVENT_ARROW = pa.schema(
    [
        ("request_id", pa.int64()),
        ("seq", pa.int64()),
        ("session_id", pa.int64()),
        ("emitted_at", pa.timestamp("us", tz="UTC")),
        ("content", pa.string()),
    ]
)
BASE = 1_700_000_000


def _land(path: str, table: pa.Table, order: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)
    os.utime(path, (BASE + order, BASE + order))


def _land_lines(folder: str, order: int, lines: list[tuple[str, dt.datetime | None]]) -> None:
    name = f"batch-{order:03d}"
    rows = {
        "line_id": [order * 100 + i for i in range(len(lines))],
        "arrival_file": [name] * len(lines),
        "arrived_at": [dt.datetime(2026, 3, 2, tzinfo=UTC)] * len(lines),
        "event_time": [t for _, t in lines],
        "value": [v for v, _ in lines],
    }
    _land(os.path.join(folder, name + ".parquet"), pa.Table.from_pydict(rows, schema=LINE_ARROW), order)


def _at(h, m, s=0):
    return dt.datetime(2026, 3, 2, h, m, s, tzinfo=UTC)


def _naive(t):
    return t.replace(tzinfo=None)


def test_batch_and_running_word_counts(spark, scratch):
    watch = f"{scratch}/in"
    _land_lines(watch, 0, [("a b a", None)])
    _land_lines(watch, 1, [("b  c", None)])
    per_batch = line_streams.batch_counts(spark, watch, f"{scratch}/b", f"{scratch}/bc")
    assert sorted(tuple(r) for r in per_batch.collect()) == [
        ("batch-000", "a", 2), ("batch-000", "b", 1),
        ("batch-001", "", 1), ("batch-001", "b", 1), ("batch-001", "c", 1),
    ]
    running = line_streams.running_counts(spark, watch, f"{scratch}/r", f"{scratch}/rc", max_files=1)
    assert sorted(tuple(r) for r in running.collect()) == [("", 1), ("a", 2), ("b", 2), ("c", 1)]
    _land_lines(watch, 2, [("a", None)])
    running = line_streams.running_counts(spark, watch, f"{scratch}/r", f"{scratch}/rc", max_files=1)
    assert dict(tuple(r) for r in running.collect())["a"] == 3


def test_sliding_windows(spark, scratch):
    watch = f"{scratch}/in"
    _land_lines(watch, 0, [("a", _at(12, 0, 5)), ("a", _at(12, 0, 10)), ("b", _at(12, 0, 35)), ("z", None)])
    got = line_streams.sliding_counts(spark, watch, f"{scratch}/s", f"{scratch}/sc")
    counts = sorted((r.window_start, r.word, r["count"]) for r in got.collect())

    def start(h, m, s):
        return _naive(_at(h, m, s))

    assert counts == [
        (start(11, 59, 40), "a", 1), (start(11, 59, 50), "a", 2), (start(12, 0, 0), "a", 2),
        (start(12, 0, 10), "a", 1), (start(12, 0, 10), "b", 1), (start(12, 0, 20), "b", 1), (start(12, 0, 30), "b", 1),
    ]
    assert all((r.window_end - r.window_start).total_seconds() == 30 for r in got.collect())


LATE_BATCHES = [
    [("x", _at(12, 1)), ("x", _at(12, 2)), ("x", _at(12, 7))],
    [("x", _at(12, 30))],
    [("x", _at(12, 3)), ("x", _at(12, 22))],
    [("x", _at(12, 4)), ("x", _at(12, 23)), ("x", _at(12, 50))],
]
EXPECTED_WINDOWS = [((12, 0), 3), ((12, 5), 1), ((12, 20), 2), ((12, 30), 1)]


def _windows(df):
    return sorted(((r.window_start.hour, r.window_start.minute), r["count"]) for r in df.collect())


def test_watermark_drops_only_rows_behind_the_previous_watermark(spark, scratch):
    watch = f"{scratch}/in"
    for i, batch in enumerate(LATE_BATCHES):
        _land_lines(watch, i, batch)
    counts = line_streams.windowed_counts(spark, watch, f"{scratch}/w", f"{scratch}/wc")
    assert _windows(counts) == EXPECTED_WINDOWS
    late = line_streams.late_rows(spark, watch, f"{scratch}/late", f"{scratch}/lc")
    assert [(_naive(r.event_time), _naive(r.window_end)) for r in late.collect()] == [
        (_naive(_at(12, 4)), _naive(_at(12, 5)))
    ]


@pytest.mark.parametrize("max_files", [1, 3, 100])
def test_lateness_is_judged_file_by_file_however_the_stream_is_cut(spark, scratch, max_files):
    rnd = random.Random(5)
    batches = [[("x", rnd.choice([None, _at(12 + n // 3, rnd.randint(0, 59))])) for _ in range(6)] for n in range(9)]
    batches[4] = [("x", None)]
    for i, batch in enumerate(batches):
        _land_lines(f"{scratch}/in", i, batch)
    step, delay = dt.timedelta(minutes=5), dt.timedelta(minutes=10)
    kept, late, marks = Counter(), [], []
    for batch in batches:
        for at in (t for _, t in batch if t):
            end = at - dt.timedelta(minutes=at.minute % 5) + step
            if len(marks) > 1 and end <= marks[-2]:
                late.append((_naive(at), _naive(end)))
            else:
                kept[_naive(end)] += 1
        marks.append(max([t - delay for _, t in batch if t] + marks[-1:]))
    counts = line_streams.windowed_counts(spark, f"{scratch}/in", f"{scratch}/w", f"{scratch}/wc", max_files=max_files)
    got = {r.window_end: r["count"] for r in counts.collect()}
    assert got == {end: n for end, n in kept.items() if end <= _naive(marks[-1])} and counts.count() == len(got)
    rows = line_streams.late_rows(spark, f"{scratch}/in", f"{scratch}/l", f"{scratch}/lc", max_files=max_files).collect()
    assert late and sorted((_naive(r.event_time), _naive(r.window_end)) for r in rows) == sorted(late)


def test_many_files_share_a_micro_batch(spark, scratch):
    for i in range(5):
        _land_lines(f"{scratch}/in", i, [("a b a", _at(12, i))])
    line_streams.batch_counts(spark, f"{scratch}/in", f"{scratch}/b", f"{scratch}/bc")
    line_streams.late_rows(spark, f"{scratch}/in", f"{scratch}/l", f"{scratch}/lc")
    line_streams.windowed_counts(spark, f"{scratch}/in", f"{scratch}/w", f"{scratch}/wc")
    for progress in ("bc", "lc", "wc/lines", "wc/windows"):
        assert len([f for f in os.listdir(f"{scratch}/{progress}/commits") if f.isdigit()]) <= 2


def test_restart_neither_loses_nor_repeats_windows(spark, scratch):
    watch, sink, ckpt = f"{scratch}/in", f"{scratch}/w", f"{scratch}/wc"
    for i, batch in enumerate(LATE_BATCHES[:2]):
        _land_lines(watch, i, batch)
    first = line_streams.windowed_counts(spark, watch, sink, ckpt, stop_after_batches=True)
    assert _windows(first) == []
    for i, batch in enumerate(LATE_BATCHES[2:], start=2):
        _land_lines(watch, i, batch)
    assert _windows(line_streams.windowed_counts(spark, watch, sink, ckpt)) == EXPECTED_WINDOWS
    assert _windows(line_streams.windowed_counts(spark, watch, sink, ckpt)) == EXPECTED_WINDOWS


def test_file_lines_reads_present_and_new_files(spark, scratch):
    watch = f"{scratch}/in"
    os.makedirs(f"{watch}/incoming/p0")
    with open(f"{watch}/incoming/p0/one.txt", "w", encoding="utf-8") as out:
        out.write("a b\n\n  pad \n")
    got = line_streams.file_lines(spark, watch, f"{scratch}/o", f"{scratch}/oc")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("incoming/p0/one.txt", ""), ("incoming/p0/one.txt", "  pad "), ("incoming/p0/one.txt", "a b"),
    ]
    with open(f"{watch}/incoming/p0/two.txt", "w", encoding="utf-8") as out:
        out.write("a b\n")
    got = line_streams.file_lines(spark, watch, f"{scratch}/o", f"{scratch}/oc")
    assert got.count() == 4 and got.where("arrival_file = 'incoming/p0/two.txt'").count() == 1


def _land_events(folder: str, order: int, rows: list[tuple[int, int, str | None]]) -> None:
    table = pa.Table.from_pydict(
        {
            "request_id": [r for r, _, _ in rows],
            "seq": [s for _, s, _ in rows],
            "session_id": [9] * len(rows),
            "emitted_at": [_at(12, 0, s) for _, s, _ in rows],
            "content": [c for _, _, c in rows],
        },
        schema=EVENT_ARROW,
    )
    _land(os.path.join(folder, f"events-{order:03d}.parquet"), table, order)


def test_event_ingest_and_code_assembly_across_batches(spark, scratch):
    # made-up event log rows for the test: copies, late chunks and unknown kinds
    watch = f"{scratch}/in"
    _land_events(watch, 0, [(1, 0, "log:start"), (1, 2, "code:de>x = 1"), (1, 5, "other:z"), (2, 0, None)])
    _land_events(watch, 1, [(1, 1, "code:<co"), (1, 2, "code:de>x = 1"), (1, 3, "code:</code>")])
    ingested = event_streams.ingest_events(spark, watch, f"{scratch}/e", f"{scratch}/ec", max_files=1)
    assert sorted((r.request_id, r.seq, r.kind) for r in ingested.collect()) == [
        (1, 0, "log"), (1, 1, "code"), (1, 2, "code"), (1, 3, "code"),
    ]
    code = event_streams.code_assembly(spark, watch, f"{scratch}/c", f"{scratch}/cc", max_files=1)
    assert [tuple(r) for r in code.collect()] == [(1, True, "x = 1")]
    _land_events(watch, 2, [(1, 1, "code:<co"), (1, 4, "code:\ny = 2")])
    ingested = event_streams.ingest_events(spark, watch, f"{scratch}/e", f"{scratch}/ec", max_files=1)
    assert ingested.count() == 5
    code = event_streams.code_assembly(spark, watch, f"{scratch}/c", f"{scratch}/cc", max_files=1)
    assert [tuple(r) for r in code.collect()] == [(1, True, "x = 1")]
    counts = event_streams.kind_window_counts(spark, watch, f"{scratch}/k", f"{scratch}/kc", max_files=1)
    assert sorted((r.kind, r.n_events) for r in counts.collect()) == [("code", 4), ("log", 1)]


def test_socket_source_plan_without_a_port(spark):
    lines = socket_lines(spark, "localhost", 9, include_timestamp=True)
    assert lines.isStreaming and lines.columns == ["value", "timestamp"]


def test_processing_time_run_and_console_preview(spark, scratch):
    from kindling.streaming.sinks import console_writer, run_available, start_stream
    from kindling.streaming.sources import table_files

    watch = f"{scratch}/in"
    _land_lines(watch, 0, [("a b", None), ("c", None)])
    lines = table_files(spark, watch, line_streams.LINE_SCHEMA).select("value")
    query = start_stream(
        spark, lines.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ck", every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["a b", "c"]
    finished = run_available(spark, console_writer(lines, rows=5), f"{scratch}/console")
    assert finished.lastProgress["numInputRows"] == 2


def test_bounded_redelivery_state_drops_copies(spark, scratch):
    watch = f"{scratch}/in"
    _land_events(watch, 0, [(1, 0, "log:a"), (1, 1, "code:x")])
    _land_events(watch, 1, [(1, 1, "code:x"), (1, 2, "code:y")])
    ingested = event_streams.ingest_events(
        spark, watch, f"{scratch}/e", f"{scratch}/ec", max_files=1, redelivery_bound="1 hour"
    )
    assert sorted((r.seq, r.payload) for r in ingested.collect()) == [(0, "a"), (1, "x"), (2, "y")]


def test_files_with_old_modification_times_are_read_once(spark, scratch):
    import os

    from kindling.streaming.lines import file_lines

    watched = os.path.join(scratch, "in")
    os.makedirs(watched)

    def land(name: str, time: int) -> None:
        with open(os.path.join(watched, name), "w") as out:
            out.write(name)
        os.utime(os.path.join(watched, name), (time, time))

    def read() -> list[str]:
        lines = file_lines(spark, watched, os.path.join(scratch, "out"), os.path.join(scratch, "progress"))
        return sorted(r.value for r in lines.collect())

    land("new", 1_800_000_000)
    assert read() == ["new"]
    land("oldest", 1)
    land("old", 1_280_000_000)
    assert read() == ["new", "old", "oldest"]
    assert read() == ["new", "old", "oldest"]


def _land_deliveries(folder: str, order: int, rows: list[tuple[int, int, dt.datetime]]) -> None:
    schema = pa.schema([("request_id", pa.int64()), ("seq", pa.int64()), ("delivered_at", pa.timestamp("us", tz="UTC"))])
    columns = dict(zip(schema.names, map(list, zip(*rows))))
    _land(os.path.join(folder, f"deliveries-{order:03d}.parquet"), pa.Table.from_pydict(columns, schema=schema), order)


@pytest.mark.parametrize("events, deliveries, within", [
    ([0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0, 0], None),
    ([4, 3, 2, 1, 0], [0, 1, 2, 3, 4, 5, 6], None),
    ([0, 1, 0, 1, 2], [6, 5, 0, 3, 2, 1, 4], None),
    ([0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0, 0], "3 hours"),
])
def test_latency_is_the_same_however_the_streams_are_cut(spark, scratch, events, deliveries, within):
    # made-up event log rows for the test; the numbers tell in which file each row lands
    log = [(1, 0, "code:a"), (1, 1, "code:b"), (1, 2, "log:done"), (2, 7, "code:x"), (3, 0, "code:never delivered")]
    times = [(1, 1, _at(12, 5)), (1, 0, _at(13, 0)), (1, 1, _at(12, 1)), (1, 2, _at(12, 9)), (2, 7, _at(12, 0, 8)), (9, 0, _at(12, 0)), (1, 1, _at(12, 7))]
    for n in set(events):
        _land_events(f"{scratch}/events", n, [r for r, at in zip(log, events) if at == n])
    for n in set(deliveries):
        _land_deliveries(f"{scratch}/deliveries", n, [r for r, at in zip(times, deliveries) if at == n])
    got = event_streams.event_latency(
        spark, f"{scratch}/events", f"{scratch}/deliveries", f"{scratch}/l", f"{scratch}/lc", max_files=1, partitions=2, delivered_within=within
    )
    assert sorted((r.request_id, r.seq, _naive(r.ingested_at), r.seconds) for r in got.collect()) == [
        (1, 1, _naive(_at(12, 1)), 59.0), (2, 7, _naive(_at(12, 0, 8)), 1.0),
    ]


def test_latency_keeps_one_row_of_state_per_event(spark, scratch):
    # made-up event log rows for the test: every event is logged twice and delivered five times
    log = [(r, s, "code:x") for r in range(4) for s in range(3)]
    for n in range(2):
        _land_events(f"{scratch}/events", n, log)
    for n in range(5):
        _land_deliveries(f"{scratch}/deliveries", n, [(r, s, _at(12, 9 - n)) for r, s, _ in log])
    got = event_streams.event_latency(
        spark, f"{scratch}/events", f"{scratch}/deliveries", f"{scratch}/l", f"{scratch}/lc", max_files=1, partitions=2
    )
    assert sorted((r.request_id, r.seq, _naive(r.ingested_at)) for r in got.collect()) == [(r, 2, _naive(_at(12, 5))) for r in range(4)]
    assert spark.read.format("statestore").load(f"{scratch}/lc").count() == len(log)


def test_requests_share_calls_and_state_and_keep_their_own_chunks(spark, scratch, monkeypatch):
    # made-up event log rows for the test; requests fall silent between the runs, and some come back
    monkeypatch.setattr(event_streams, "REQUEST_GROUPS", 3)
    watch, first = f"{scratch}/in", 2**60 + 1
    expected: dict[int, dict[int, str]] = {}
    for n, (requests, seqs) in enumerate([(range(40), [0, 4]), (range(30, 60), [2]), (range(0, 60, 7), [1, 4]), (range(50, 70), [3])]):
        rows = [(first + r, s, f"code:{r}.{s};") for r in requests for s in seqs]
        for r, s, text in rows:
            expected.setdefault(r, {})[s] = text[5:]
        _land_events(watch, n, rows)
        got = event_streams.code_assembly(spark, watch, f"{scratch}/c", f"{scratch}/cc", max_files=1, partitions=2, silence=0.001 if n % 2 else 600)
        assert {r.request_id: r.code for r in got.collect()} == {r: "".join(c[s] for s in sorted(c)) for r, c in expected.items()}
        time.sleep(0.1)
    assert spark.read.format("statestore").load(f"{scratch}/cc").count() == 3


def test_state_shrinks_when_requests_fall_silent_and_late_chunks_still_land(spark, scratch):
    # made-up event log rows for the test
    watch, sink, ckpt = f"{scratch}/in", f"{scratch}/c", f"{scratch}/cc"

    def run():
        got = event_streams.code_assembly(spark, watch, sink, ckpt, max_files=1, partitions=1, silence=0.001)
        state = spark.read.format("statestore").load(ckpt).select("value.*").collect()
        held = sum(len(part) for r in state for part in r[0]["chunks"] or [])
        return {r.request_id: r.code for r in got.collect()}, held

    _land_events(watch, 0, [(1, 0, "code:<code>" + "x" * 500), (1, 2, "code:z</code>")])
    assert run() == ({1: "x" * 500 + "z"}, 514)
    _land_events(watch, 1, [(2, 0, "code:<code>b</code>")])
    time.sleep(0.1)
    assert run() == ({1: "x" * 500 + "z", 2: "b"}, 14)
    _land_events(watch, 2, [(1, 1, "code:y"), (1, 2, "code:z</code>")])
    _land_events(watch, 3, [(1, 3, "code: and more"), (3, 0, "log:x")])
    assert run()[0] == {1: "x" * 500 + "yz", 2: "b"}


def test_upserted_table_reads_one_row_per_key_whatever_broke_off(spark, scratch):
    table = UpsertedTable(f"{scratch}/t", "k long, v string", ["k"], merge_every=4)
    assert table.read(spark).count() == 0
    for n in range(11):
        table.write(spark.createDataFrame([(n % 3, f"v{n}"), (100 + n, "once")], "k long, v string"), n)
    expected = {0: "v9", 1: "v10", 2: "v8"} | {100 + n: "once" for n in range(11)}
    assert dict(map(tuple, table.read(spark).collect())) == expected
    # three batches after the second snapshot are all that is read beside it
    files = {os.path.dirname(f).rsplit("/", 1)[1] for f in table.read(spark).inputFiles()}
    assert files == {"up_to=7", "batch_id=8", "batch_id=9", "batch_id=10"}
    # a merge that broke off left a folder without its success marker
    table.merge(spark, 10)
    os.rename(f"{scratch}/t/snapshots/up_to=10/_SUCCESS", f"{scratch}/t/snapshots/up_to=10/_unfinished")
    assert dict(map(tuple, table.read(spark).collect())) == expected
    table.write(spark.createDataFrame([(1, "again")], "k long, v string"), 11)
    assert dict(map(tuple, table.read(spark).collect())) == expected | {1: "again"}


@pytest.mark.parametrize("length, slide", [("30 seconds", "10 seconds"), ("25 seconds", "10 seconds"), ("45 seconds", "20 seconds")])
def test_sliding_windows_equal_brute_force(spark, scratch, length, slide):
    rnd = random.Random(length + slide)
    rows = [(rnd.choice(["a", "b a", "a a"]), _at(12, rnd.randint(0, 1), rnd.randint(0, 59))) for _ in range(60)]
    for n in range(3):
        _land_lines(f"{scratch}/in", n, rows[n::3])
    got = line_streams.sliding_counts(spark, f"{scratch}/in", f"{scratch}/s", f"{scratch}/sc", length, slide, max_files=1, partitions=2)
    size, step = int(length.split()[0]), int(slide.split()[0])
    expected = Counter()
    for text, at in rows:
        second = int(at.timestamp())
        for start in range(second // step * step, second - size, -step):
            expected.update((start, word) for word in text.split())
    assert {(int(r.window_start.replace(tzinfo=UTC).timestamp()), r.word): r["count"] for r in got.collect()} == expected
