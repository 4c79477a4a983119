"""De-duplication operators against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import kindling.llm.near_duplicates as near_duplicate_module
from kindling.llm.near_duplicates import chunk_variants, near_duplicates, signatures
from kindling.llm.repeated_bytes import remove_repeated_bytes
from kindling.llm.repeated_passages import chains, repeated_passages, without_passages

DOCS = "text string, doc_id long, component_id string, span int"


def _texts(seed: int) -> dict[int, str | None]:
    """Random texts with exact copies, edited copies, shared passages, odd white space and empty rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(400)]
    texts: dict[int, str | None] = {}
    passage = " ".join(rnd.choices(words, k=60))
    for i in range(60):
        body = rnd.choices(words, k=rnd.choice([2, 5, 9, 80, 200]))
        if i % 4 == 1:
            body = (texts[rnd.choice(list(texts))] or "x").split(" ")
            for _ in range(rnd.randint(0, 3)):
                body[rnd.randrange(len(body))] = rnd.choice(words)
        text = " ".join(body)
        texts[i * 3 + 1] = f"{text} {passage} {text[:30]}" if i % 7 == 3 else text.replace(" ", " \t\n", 2)
    return texts | {1000: None, 1001: "", 1002: "  \n", 1003: "ABC d", 1004: "abc D", 1005: "la " * 90, 1006: "la " * 80}


def _table(spark, texts):
    # the other columns clash with names that the operators use
    return spark.createDataFrame([(text, i, "other", 1) for i, text in texts.items()], DOCS)


def _sets(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, seed):
    texts = _texts(seed)
    sets = {i: _sets(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 85 * either and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = near_duplicates(_table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("cells", [1, 200, 10**6])
def test_buckets_link_alike_however_many_rows_are_compared_at_a_time(monkeypatch, cells):
    monkeypatch.setattr(near_duplicate_module, "CELLS", cells)
    rnd = random.Random(cells)
    sets = []
    for i in range(90):
        base = set(sets[rnd.randrange(i)]) if i % 9 and i % 40 else set(rnd.sample(range(900), 20))
        sets.append(sorted((base - set(rnd.sample(sorted(base), 2))) | set(rnd.sample(range(900), 2))))
    ids = np.arange(90) * 3
    group = {i: i for i in range(90)}
    for _ in range(90):
        for a in range(90):
            for b in range(90):
                if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a], *sets[b]}):
                    group[b] = min(group[a], group[b])
    found, first = near_duplicate_module.linked_in_bucket(ids, [np.array(s, np.uint64) for s in sets], 75)
    assert dict(zip(found.tolist(), first.tolist())) == {3 * i: 3 * g for i, g in group.items() if g != i}
    assert 5 < len(found) < 85


def test_signatures_within_the_distance_share_a_key():
    variants = chunk_variants(64, 12, 15)
    rnd = random.Random(3)
    for _ in range(2000):
        wrong = set(rnd.sample(range(64), 15))
        assert any(not wrong & set(kept.tolist()) for kept in variants)


@pytest.mark.parametrize("many", [0, 1000])
def test_repeated_bytes_equal_brute_force(spark, many):
    texts = _texts(4)
    first: dict[bytes, int] = {}
    expected = {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", gone)]
        expected[i] = (len(raw), spans, bytes(c for c, g in zip(raw, gone) if not g))
    got = remove_repeated_bytes(_table(spark, texts), many=many).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got} == expected
    assert any(spans for _, spans, _ in expected.values())


def test_passages_are_found_with_edits_and_cut_out(spark):
    rnd = random.Random(5)

    def word() -> str:
        return "".join(rnd.choices("abcdefgh", k=6))

    passage = [word() for _ in range(70)]
    edited = [*passage[:20], word(), *passage[21:45], *passage[47:]]
    fill = [" ".join(word() for _ in range(50)) for _ in range(8)]
    texts = {
        5: f"{fill[0]} {' '.join(passage)} {fill[1]}",
        9: f"{fill[2]} {' '.join(edited)} {fill[3]}",
        12: " ".join(passage).upper(),
        20: f"{fill[4]} {' '.join(passage[:12])} {fill[5]}",
        30: None,
        31: "",
    }
    docs = _table(spark, texts)
    found = repeated_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: r.source_id for i, r in rows.items()} == {9: 5, 12: 5}
    assert texts[9].encode()[rows[9].start : rows[9].stop].decode() == " ".join(edited)
    rest = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert rest == texts | {9: f"{fill[2]}  {fill[3]}", 12: ""}
    assert without_passages(docs, found).columns == docs.columns


def test_passages_end_at_words_where_sources_change(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("éßñ", k=9)) for _ in range(400)]
    texts = {1: " ".join(words[:200]), 2: "x " + " ".join(words), 3: "y " + " ".join(words)}
    found = repeated_passages(_table(spark, texts)).collect()
    assert {r.doc_id for r in found} == {2, 3}
    for r in found:
        assert set(texts[r.doc_id].encode()[r.start : r.stop].decode().split()) <= set(words)


@pytest.mark.parametrize("letters", [6, 60])
def test_every_passage_is_found_though_its_sentences_occur_apart_before(spark, letters):
    rnd = random.Random(letters)
    texts = {}

    def some(n: int) -> list[str]:
        return ["".join(rnd.choices("abcdefgh", k=letters)) for _ in range(n)]

    for i in range(0, 240, 4):
        a, b = some(rnd.randint(8, 32)), some(32)
        both = (a + b)[:40]
        texts |= {i: some(9) + a + some(9), i + 1: some(9) + b, i + 2: some(9) + both + some(9), i + 3: some(5) + both + some(5)}
    found = {(r.doc_id, r.source_id): r for r in repeated_passages(_table(spark, {i: " ".join(t) for i, t in texts.items()})).collect()}
    assert set(found) == {(i + 3, i + 2) for i in range(0, 240, 4)}
    assert {r.n_words for r in found.values()} == {40}


@pytest.mark.parametrize("percent", [81, 85, 90])
def test_passages_are_found_down_to_the_least_agreement(spark, percent):
    """Nine in ten passages of 60 random words are found, with words replaced at random places or evenly."""
    rnd = random.Random(percent)

    def words(n: int) -> list[str]:
        return ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 9))) for _ in range(n)]

    texts, edits = {}, 60 * (100 - percent) // 100
    for i in range(100):
        passage = words(60)
        edited = list(passage)
        for at in rnd.sample(range(60), edits) if i % 2 else [(2 * j + 1) * 30 // edits for j in range(edits)]:
            edited[at] = words(1)[0]
        texts[i] = " ".join(words(50) + passage + words(50))
        texts[1000 + i] = " ".join(words(50) + edited + words(50))
    found = {(r.doc_id, r.source_id) for r in repeated_passages(_table(spark, texts)).collect()}
    assert all(doc == source + 1000 for doc, source in found)
    assert len(found) >= 90


def test_edited_passages_are_found_though_their_sentences_occur_apart_before(spark):
    rnd = random.Random(82)

    def words(n: int) -> list[str]:
        return ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 9))) for _ in range(n)]

    texts = {}
    for i in range(100):
        passage = words(60)
        edited = list(passage)
        for at in rnd.sample(range(60), 10):
            edited[at] = words(1)[0]
        for k in range(6):
            texts[10 * i + k] = " ".join(words(40) + passage[10 * k : 10 * k + 10] + words(40))
        texts[10_000 + i] = " ".join(words(50) + passage + words(50))
        texts[20_000 + i] = " ".join(words(50) + edited + words(50))
    found = {(r.doc_id, r.source_id) for r in repeated_passages(_table(spark, texts)).collect()}
    assert all(doc == source + 10_000 for doc, source in found)
    assert len(found) >= 90


def test_chains_keep_the_order_of_both_texts():
    here, there = np.array([0, 10, 20, 500, 510, 30]), np.array([100, 110, 120, 610, 620, 5])
    best = chains(here, there)[0]
    assert best.tolist() == [[0, 100, 21], [500, 610, 11]] or best.tolist() == [[0, 100, 21]]


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_bytes, repeated_passages])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_unrelated_long_texts_share_no_bucket(spark):
    rnd = random.Random(12)
    texts = [(i, " ".join(map(str, rnd.choices(range(10**9), k=100_000)))) for i in range(6)]
    signed = signatures(spark.createDataFrame(texts, "doc_id long, text string"), 5, 64, 12, 15).collect()
    keys = [set(r["keys"]) for r in signed]
    assert not any(a & b for i, a in enumerate(keys) for b in keys[:i])


def test_large_buckets_lose_no_link(spark, monkeypatch):
    words = [f"w{n}" for n in range(120)]
    docs = spark.createDataFrame(
        [(g * 100 + i, " ".join([f"g{g}", *words[g * 20 :], *[f"end{i}x{j}" for j in range(3)]])) for g in range(3) for i in range(12)],
        "doc_id long, text string",
    )

    def groups():
        # one key per document, so two documents share no other
        found = near_duplicates(docs, n_hashes=1, n_chunks=1, max_distance=0)
        return {r.doc_id: r.component_id for r in found.collect()}

    whole = groups()
    assert len(set(whole.values())) < 12
    monkeypatch.setattr("kindling.llm.near_duplicates.BUCKET_SHINGLES", 500)
    assert groups() == whole
