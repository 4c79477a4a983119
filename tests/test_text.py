"""Text operators: catalog sections, listings, bundles, reply parsing, event
decoding and code extraction, on small hand-made rows and against plain
Python versions of the same rules."""

from __future__ import annotations

import os
from xml.etree import ElementTree

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kindling.operators.text import (
    catalog_lines,
    decode_events,
    extract_code,
    fill_template,
    ordered_concat,
    parse_name_array,
    parse_selection,
    split_sections,
)
from kindling.operators.udf import syntax_error
from kindling.plans.catalog import catalog_entries, listings
from kindling.plans.requests import contexts, with_entry_counts
from kindling.sources.files import read_every_file
from kindling.sources.tables import read_table

FENCE = "```"


def _files(spark, contents):
    rows = [("cat", f"f{i}.py", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "catalog string, file_name string, content string")


def test_split_sections_rules(spark):
    # made-up catalog files for the test, including malformed markers
    contents = [
        "head\n# --- snippet: One, tags: x, y ---\n a = 1\n\n# --- snippet: Two, tags: p / q ---\nb = 2\n",
        "no marker",
        "# --- snippet: E, tags:  ---",
        "# --- snippet: A, tags: b, tags: c ---\nz",
        "x = 1  # --- snippet: Late, tags: t ---\r\nbody\r\nmore\rend",
        "",
    ]
    got = sorted(
        (r.file_name, r.ordinal, r.name, list(r.tags), r.body)
        for r in split_sections(_files(spark, contents)).collect()
    )
    assert got == [
        ("f0.py", 0, "One", ["x", "y"], "a = 1"),
        ("f0.py", 1, "Two", ["p / q"], "b = 2"),
        ("f2.py", 0, "E", [""], ""),
        ("f3.py", 0, "A, tags: b", ["c"], "z"),
        ("f4.py", 0, "Late", ["t"], "body\nmore\nend"),
    ]


def test_catalog_keeps_only_py_files_case_sensitively(spark):
    rows = [
        ("c", "a.py", "# --- snippet: A, tags: t ---\nx"),
        ("c", "b.PY", "# --- snippet: B, tags: t ---\nx"),
        ("c", "_draft.py", "# --- snippet: D, tags: t ---\nx"),
        ("c", "notes.md", "# --- snippet: N, tags: t ---\nx"),
    ]
    files = spark.createDataFrame(rows, "catalog string, file_name string, content string")
    assert sorted(r.name for r in catalog_entries(files).collect()) == ["A", "D"]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(alphabet="abcXYZ é", min_size=1, max_size=6).filter(lambda s: s.strip() == s and "," not in s),
            st.lists(st.text(alphabet="abc /", min_size=1, max_size=4).filter(lambda s: s.strip() == s and s), min_size=1, max_size=3),
            st.text(alphabet="xyz=1 \n", max_size=20).map(str.strip),
        ),
        min_size=1,
        max_size=4,
    )
)
def test_split_sections_round_trips_rendered_sections(spark, sections):
    text = "".join(f"# --- snippet: {n}, tags: {', '.join(t)} ---\n{b}\n" for n, t, b in sections)
    got = [(r.name, list(r.tags), r.body) for r in split_sections(_files(spark, [text])).orderBy("ordinal").collect()]
    assert got == [(n, t, b) for n, t, b in sections]


def _fixture_catalog(spark):
    content = "head\n# --- snippet: One, tags: x, y ---\n a = 1\n\n# --- snippet: Two, tags: p / q ---\nb = 2\n"
    return catalog_entries(_files(spark, [content]))


def test_listing_lines(spark):
    row = listings(_fixture_catalog(spark)).collect()[0]
    assert row.listing == "- One: (Tags: x, y)\n- Two: (Tags: p / q)"
    assert row.n_entries == 2
    assert [r.line for r in catalog_lines(_fixture_catalog(spark)).orderBy("ordinal").collect()][0] == "- One: (Tags: x, y)"


def test_context_bundle_in_catalog_order_ignoring_unknown_and_repeats(spark):
    entries = _fixture_catalog(spark)
    catalog = entries.first().catalog
    selections = spark.createDataFrame(
        [(1, catalog, ["Two", "Missing", "One", "Two"]), (2, catalog, []), (3, "other", ["One"])],
        "request_id long, catalog string, selected array<string>",
    )
    got = {r.request_id: (r.n_snippets, r.context) for r in contexts(selections, entries).collect()}
    counts = {r.request_id: r.n_snippets for r in with_entry_counts(selections, entries).collect()}
    one = '<snippet name="One"><![CDATA[\na = 1\n]]></snippet>'
    two = '<snippet name="Two"><![CDATA[\nb = 2\n]]></snippet>'
    assert got == {1: (2, one + "\n" + two), 2: (0, ""), 3: (0, "")}
    assert counts == {1: 2, 2: 0, 3: 0}


def test_escaped_bodies_stay_in_their_section(spark):
    # a made-up snippet whose text would end its CDATA section
    entries = spark.createDataFrame(
        [("c", "One", "f.py", 0, "a[b[0]]>1")], "catalog string, name string, file_name string, ordinal int, body string"
    )
    selections = spark.createDataFrame([(1, "c", ["One"])], "request_id long, catalog string, selected array<string>")
    plain, escaped = (contexts(selections, entries, escape).first().context for escape in (False, True))
    assert plain == '<snippet name="One"><![CDATA[\na[b[0]]>1\n]]></snippet>'
    assert ElementTree.fromstring(escaped).text == "\na[b[0]]>1\n"


def test_fill_template_is_verbatim_and_single_pass(spark):
    df = spark.createDataFrame([("a{}b", None)], "x string, y string")
    row = df.select(fill_template("[{}|{}]", F.col("x"), F.col("y")).alias("p")).collect()[0]
    assert row.p == "[a{}b|]"


# made-up selector replies for the test, several deliberately malformed
REPLY_CASES = [
    ('{"selected_snippets":["One"]}', ["One"], True),
    (f"{FENCE}json\n" + '{"selected_snippets":["One"]}' + f"\n{FENCE}", ["One"], True),
    (f"Sure:\n{FENCE}json\n" + '{"selected_snippets":["One"]}' + f"\n{FENCE}", [], False),
    ('{"selected_snippets":["One"]} thanks', [], False),
    ("{}", [], True),
    ('["One"]', [], False),
    ('{"selected_snippets":"One"}', [], False),
    ('{"selected_snippets":null}', [], True),
    (None, [], False),
    ("{'selected_snippets':['One']}", [], False),
    ('{"selected_snippets":["a", 1]}', [], False),
    ('{"selected_snippets":["a", null]}', [], False),
    ('  {"selected_snippets":["B","b","B"], "extra": 1}\n', ["B", "b", "B"], True),
    ('{"selected_snippets":["One"]', [], False),
    ('{"selected_snippets":["One"]} thanks }', [], False),
    ('{"selected_snippets":["One"]}}', [], False),
    ('{"selected_snippets":["One"]} {"x":1}', [], False),
    ('{"selected_snippets":["One"]}, {"x":1}', [], False),
    ('{"selected_snippets":["a\\u00e9 \\"b\\""]}', ['a\u00e9 "b"'], True),
    ('{"selected_snippets":[]}', [], True),
    ("", [], False),
]


def test_parse_name_array_is_strict(spark):
    # made-up log payloads for the test
    cases = [
        ('["a", "b"]', ["a", "b"]), (" [] ", []), ('["a"] ["b"]', None), ('["a"] x]', None), ('["a"],["b"]', None),
        ('["a", null]', None), ('"a"', None), (None, None),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    got = {r.i: r.names for r in df.select("i", parse_name_array(F.col("text")).alias("names")).collect()}
    assert [got[i] for i in range(len(cases))] == [names for _, names in cases]


def test_copies_of_chunks_count_once_at_any_number(spark):
    chunks = spark.range(40_000).select(F.lit(1).alias("request_id"), (F.col("id") % 20_000).alias("seq"), F.lit("x").alias("part"))
    row = ordered_concat(chunks, ["request_id"], ["seq"], "part", distinct=True).first()
    assert (row.n_parts, row.text) == (20_000, "x" * 20_000)


def test_parse_selection_cases(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in REPLY_CASES], "reply string")
    got = [(list(r.p.selected), r.p.parse_ok) for r in df.select(parse_selection(F.col("reply")).alias("p")).collect()]
    assert got == [(s, ok) for _, s, ok in REPLY_CASES]


def test_decode_events_fixture(spark):
    # made-up event log rows for the test, with unknown kinds and broken lines
    rows = [
        (1, 0, "log:start"),
        (1, 1, "prompt:selection:a:b"),
        (1, 2, 'selection:["One"]'),
        (1, 3, "code:<co"),
        (1, 4, "code:de>x = 1</code>"),
        (1, 5, "other:z"),
        (1, 6, None),
        (1, 7, "nocolon"),
        (1, 8, "prompt:bare"),
        (1, 9, "Code:x"),
    ]
    events = spark.createDataFrame(rows, "request_id long, seq long, content string")
    got = sorted((r.seq, r.kind, r.subtype, r.payload) for r in decode_events(events).collect())
    assert got == [
        (0, "log", None, "start"),
        (1, "prompt", "selection", "a:b"),
        (2, "selection", None, '["One"]'),
        (3, "code", None, "<co"),
        (4, "code", None, "de>x = 1</code>"),
        (8, "prompt", "bare", None),
    ]
    decoded = decode_events(events).where(F.col("kind") == "code")
    answer = ordered_concat(decoded, ["request_id"], ["seq"], "payload", alias="response").collect()[0].response
    assert answer == "<code>x = 1</code>"


# made-up model answers for the test, with broken and doubled markup
CODE_CASES = [
    ("hi <code>\nx = 1\n</code> bye", True, "x = 1"),
    ("<code>a</code><code>b</code>", True, "a"),
    ("<code></code>", True, ""),
    ("<code>x = 1", False, "<code>x = 1"),
    (f"{FENCE}python\nx = 1\n{FENCE}", False, "x = 1"),
    (f"<code>{FENCE}python\nx = 1\n{FENCE}</code>", True, "x = 1"),
    ("'''python\nx = 1\n'''", False, "x = 1"),
    (f"{FENCE}\nx = 1\n{FENCE}", False, f"{FENCE}\nx = 1"),
    ("s = '''a'''", False, "s = '''a"),
    ("  <code>\n\tz </code>", True, "z"),
]


def test_extract_code_cases(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CODE_CASES], "response string")
    got = [(r.c.has_block, r.c.code) for r in df.select(extract_code(F.col("response")).alias("c")).collect()]
    assert got == [(b, c) for _, b, c in CODE_CASES]


@settings(max_examples=20, deadline=None)
@given(st.text(alphabet="ab<>/ \ncode", max_size=40), st.lists(st.integers(min_value=1, max_value=5), max_size=12), st.randoms())
def test_ordered_concat_ignores_chunk_boundaries_and_row_order(spark, text, cuts, rnd):
    pieces, pos = [], 0
    for c in cuts:
        pieces.append(text[pos:pos + c])
        pos += c
    pieces.append(text[pos:])
    rows = [(7, i, p) for i, p in enumerate(pieces)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "request_id long, seq long, payload string")
    got = ordered_concat(df, ["request_id"], ["seq"], "payload", alias="response").collect()[0]
    assert got.response == text and got.n_parts == len(pieces)


def test_data_dir_layout(data_dir):
    assert os.path.isdir(os.path.join(data_dir, "sf0.01"))


def test_whole_file_scan_and_folder_catalog(spark, scratch):
    from kindling.plans.catalog import scan_catalog_folders
    from kindling.sources.files import read_whole_files

    files = {
        "core/snippets/a.py": "# --- snippet: A, tags: t ---\r\nx = 1\r\n",
        "core/snippets/b.PY": "# --- snippet: B, tags: t ---\nx",
        "core/snippets/_draft.py": "# --- snippet: D, tags: t ---\nx",
        "core/snippets/empty.py": "",
        "ads/snippets/c.py": "head\n# --- snippet: C, tags: u, v ---\nbody",
    }
    for rel, text in files.items():
        path = os.path.join(scratch, "cat", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
    scanned = sorted(tuple(r) for r in read_whole_files(spark, os.path.join(scratch, "cat")).collect())
    assert scanned == [
        ("ads/snippets", "c.py", files["ads/snippets/c.py"]),
        ("core/snippets", "a.py", files["core/snippets/a.py"]),
    ]
    entries = sorted((r.catalog, r.name, list(r.tags), r.body) for r in scan_catalog_folders(spark, os.path.join(scratch, "cat")).collect())
    assert entries == [("ads/snippets", "C", ["u", "v"], "body"), ("core/snippets", "A", ["t"], "x = 1")]


def test_every_file_comes_back_drafts_and_empty_ones_too(spark, scratch):
    files = {"a/_draft.py": "x = 1\r\n", "a/empty.py": "", "a/b/.hidden.py": "é", "top.py": "t", "a/notes.txt": "no", "_c/d e+%41.py": "y"}
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", encoding="utf-8", newline="") as out:
            out.write(content)
    expected = {path: content for path, content in files.items() if path.endswith(".py")}
    for root, size in ((scratch, 1), (f"{scratch}/", 1 << 20), (f"file://{scratch}", 1 << 20)):
        rows = read_every_file(spark, root, task_bytes=size).collect()
        assert len(rows) == len(expected)
        assert {"/".join(filter(None, (r.folder, r.file_name))): r.content for r in rows} == expected
    os.makedirs(f"{scratch}/none")
    assert read_every_file(spark, f"{scratch}/none").count() == 0


def test_whole_files_are_named_alike_under_any_form_of_the_root(spark, scratch):
    from kindling.sources.files import read_whole_files

    folder = os.path.join(scratch, "catalog é", "a b+c")
    os.makedirs(folder)
    with open(os.path.join(folder, "two wörds 100%.py"), "w", encoding="utf-8") as out:
        out.write("x = 1")
    root = os.path.join(scratch, "catalog é")
    for form in (root, root + "/", "file:" + root, "file://" + root):
        assert [tuple(r) for r in read_whole_files(spark, form).collect()] == [("a b+c", "two wörds 100%.py", "x = 1")]


def test_syntax_errors_of_made_up_code(spark):
    good = ["", None, "x = 1\n", "def f():\n    return undefined\n", "'\\d' is 1", "# coding: latin-9\né = 1"]
    bad = ["return 1", "x = (", "x = 1\0", "(" * 5000, "  x\ny", "def f(a, a): pass"]
    codes = spark.createDataFrame([(i, code) for i, code in enumerate(good + bad)], "i int, code string")
    found = {r.i: r.error for r in codes.select("i", syntax_error("code").alias("error")).collect()}
    assert [bool(found[i]) for i in range(len(found))] == [False] * len(good) + [True] * len(bad)
