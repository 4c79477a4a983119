"""Language models, tokenizer alignment and the prefix trie against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import kindling.llm.alignment as alignment
from kindling.llm.alignment import PieceTokens, align_tokenizers
from kindling.llm.prefix_trie import gathered_turns, prefix_trie, trie_report
from kindling.llm.tokens import tokenizer_file

ODD_TEXTS = [None, "", " ", "12 + 3!", "é", "a\n\n<|endoftext|> </s> b", "▁x", "日本語 テキスト 𝒜𝒷 😀", "word " * 3000, "x" * 5000]


def _letters(text: str) -> str:
    return " ".join("".join(c.lower()[0] if c.isalpha() else " " for c in text).split(" ")).strip()


def _entropy(text: str, known: list[str]) -> float:
    """Interpolated Kneser-Ney over runs of four characters, from its textbook definition."""

    def spaced(t: str) -> str:
        kept = "".join(c.lower()[0] if c.isalpha() else " " for c in t).lstrip()
        while "  " in kept:
            kept = kept.replace("  ", " ")
        return "   " + kept

    counts = {4: Counter(s[i - 3 : i + 1] for s in map(spaced, known) for i in range(3, len(s)))}
    for n in (3, 2, 1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    off = {}
    for n, c in counts.items():
        once, twice = (sum(v == k for v in c.values()) for k in (1, 2))
        off[n] = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)

    def likely(run: str) -> float:
        if not run:
            return 1 / 65536
        same = {r: c for r, c in counts[len(run)].items() if r[:-1] == run[:-1]}
        if not same:
            return likely(run[1:])
        d, total = off[len(run)], sum(same.values())
        return max(same.get(run, 0) - d, 0) / total + d * len(same) / total * likely(run[1:])

    whole = spaced(text)
    return -sum(math.log(likely(whole[i - 3 : i + 1])) for i in range(3, len(whole))) / (len(whole) - 3)


def _aligned(texts: list[str | None]) -> tuple[list[dict], Counter]:
    """Links, groups and pair counts by comparing every token of one tokenizer with every one of the other."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = PieceTokens(tokenizer_file("piece_bpe_32k.model"))
    spans = []
    for text in texts:
        whole = f" {text}"
        a, b = [], []
        encoded = first.encode(whole, add_special_tokens=False)
        ids_b = second.token_ids(text or "")
        if text and second.decoded(ids_b) == whole.encode():
            # offsets count characters, so bytes come from how many each token adds
            at = 0
            byte_of = {c: i for i, c in _byte_letters().items()}
            for i in encoded.ids:
                size = len(bytes(byte_of[c] for c in first.id_to_token(i)))
                a.append((i, at, at + size))
                at += size
            at = 0
            for i in ids_b.tolist():
                b.append((i, at, at + len(second.pieces[i])))
                at += len(second.pieces[i])
        spans.append((a, b))
    docs_of = Counter()
    linked = []
    for a, b in spans:
        pairs = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        linked.append(pairs)
        docs_of.update(set(pairs))
    best = defaultdict(int)
    for (x, _), n in docs_of.items():
        best[x] = max(best[x], n)
    rows = []
    for (a, b), pairs in zip(spans, linked):
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, low = [], 0
        for cut in cuts:
            inside = [",".join(str(t[0]) for t in side if low < t[2] <= cut) for side in (a, b)]
            groups.append("|".join(inside))
            low = cut
        rows.append({"n_a": len(a), "n_b": len(b), "n_groups": len(cuts), "n_links": len(pairs), "groups": ";".join(groups),
                     "n_best": sum(docs_of[p] == best[p[0]] for p in pairs), "count_sum": sum(docs_of[p] for p in pairs)})
    return rows, docs_of


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


@pytest.mark.parametrize("postings, added", [(2_000_000, 2_000_000), (40, 60)])
def test_alignment_equals_brute_force(spark, monkeypatch, postings, added):
    monkeypatch.setattr(alignment, "SEGMENT_POSTINGS", postings)
    monkeypatch.setattr(alignment, "ADDED_POSTINGS", added)
    rnd = random.Random(11)
    words = ["the", "été", "un", "believ", "able", "  ", "\n", "1234", "Straße", "x" * 9, "日本", "the the the", "<s>", "."]
    texts = [t if t is None else t[:300] for t in ODD_TEXTS] + ["".join(rnd.choices(words, k=rnd.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(t, i, 7) for i, t in enumerate(texts)], "text string, doc_id long, pair int").repartition(3)
    expected, docs_of = _aligned(texts)
    documents, pairs = align_tokenizers(docs)
    got = {r.doc_id: r.asDict() for r in documents.collect()}
    assert len(got) == len(texts)
    for i, row in enumerate(expected):
        digest = hashlib.sha256(row["groups"].encode()).hexdigest() if row["n_a"] else ""
        assert got[i] == row | {"doc_id": i, "groups_sha256": digest}
    assert {(r.a_id, r.b_id): r.n_docs for r in pairs.collect()} == docs_of
    assert sum(r.n_links for r in pairs.collect()) == sum(r["n_links"] for r in expected)


def test_alignment_of_no_documents(spark):
    documents, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"))
    assert documents.count() == 0 == pairs.count()


def _trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(map(str, sorted(i for i in ids if len(chats[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("band", [1, 2, 3, 8])
def test_trie_equals_brute_force(spark, band):
    rnd = random.Random(band)
    said = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "d e  f"), ("u", "serx")]
    chats: dict[int, list] = {5000: [], 9: [], -3: [said[0]] * 14}
    for i in range(20, 90):
        start = chats[rnd.choice(list(chats))]
        chats[i] = start[: rnd.randint(0, len(start))] + rnd.choices(said, k=rnd.choice([0, 1, 2, 5]))
    rows = [(i, [{"role": r, "text": t or None} for r, t in turns], "x") for i, turns in chats.items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, node string")
    got = [tuple(r) for r in trie_report(table, band).collect()]
    assert len(got) == len(set(got)) and set(got) == _trie(chats)


def test_trie_of_turn_rows(spark):
    # made-up turns: out of order, repeated and null
    turns = [(1, 2, "b", "two"), (1, None, None, "zero"), (1, 2, "a", None), (1, 2, "a", None), (2, None, "", "zero")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = gathered_turns(table)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in chats.collect()} == {
        1: [("", "zero"), ("a", ""), ("a", ""), ("b", "two")], 2: [("", "zero")]
    }
    nodes, ends = prefix_trie(chats)
    assert nodes.count() == 5 and ends.count() == 2
    assert trie_report(chats.limit(0)).count() == 0
