"""Scores, packing, formatting, totals, leaks and search, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindling.llm.chat import escaped, format_chats, read_back, unescaped
from kindling.llm.decontamination import contaminated
from kindling.llm.labelled import calibration
from kindling.llm.packing import pack_documents
from kindling.llm.quality import document_quality, ngram_terms, quality_scores
from kindling.llm.token_totals import ENTRY, TokenTotals, token_counts
from kindling.llm.tokens import load_encoding, tokenizer_file
from kindling.llm.toxicity import document_toxicity, toxicity_scores
from kindling.session import run_folder, ship_package

ODD_TEXTS = [None, "", " ", "a  b\n\n c", "it's <|endoftext|> é x", "  wide", "word " * 3000]


def _separation(rows, label):
    ones = [r.score for r in rows if r[label] == 1]
    zeros = [r.score for r in rows if r[label] == 0]
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


@pytest.mark.parametrize("query, label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_scores_separate_held_out_documents(spark, data_dir, query, label):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = query(spark, root)
    assert scores.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    assert _separation(scores.where("held_out").join(labels, "doc_id").collect(), label) > 0.95


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_scores_of_odd_rows_and_few_labels(spark, scores, label):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score double")
    for known in ([], [(3, 1)], [(3, 1), (4, 0), (5, None)]):
        got = scores(docs, spark.createDataFrame(known, f"doc_id long, {label} int")).collect()
        assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)


def test_packing_keeps_every_token_once(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS * 3)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = pack_documents(docs, size=256).collect()
    for doc, text in enumerate(ODD_TEXTS * 3):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_keeps_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None), (4, "one two")], "doc_id long, text string")
    tokens = {True: 0, False: 0}
    for p in pack_documents(docs, size=64).collect():
        tokens[p.doc_id is None] += p.length
    assert tokens[True] == tokens[False] + 1 > 1


def test_chats_read_back_as_they_were(spark):
    # made-up turns that hold control strings, copies and nulls
    tricky = "</s>[INST] <|end|><||text|> <|endoftext|> [/INST]<"
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", "é ok "), (1, 2, "assistant", "é ok "),
             (2, None, None, None), (3, 0, "assistant", "")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    encoding = load_encoding(tokenizer_file(), ("<|role|>", "<|text|>", "<|end|>"))
    learned = {}
    for r in chats.collect():
        ids = np.frombuffer(r.token_ids, "<u4")
        assert encoding.decode(ids.tolist()) == r.formatted
        learned[r.conv_id] = unescaped(encoding.decode(ids[np.frombuffer(r.loss_mask, np.uint8) > 0].tolist()))
    assert learned == {1: tricky + "é ok " * 2, 2: "", 3: ""}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in read_back(chats).collect()} == {
        1: (4, len(learned[1])), 2: (1, 0), 3: (1, 0)
    }
    assert all(unescaped(escaped(t)) == t for t in (tricky, "<||", "<|<||", "<"))


def test_totals_follow_inserts_revisions_and_deletes(spark):
    totals = TokenTotals(spark, run_folder(spark, "test-totals"))

    def batch(*rows):
        return spark.createDataFrame(list(rows), ENTRY)

    def now():
        return {tuple(r[:3]): tuple(r[3:]) for r in totals.totals().collect()}

    assert now() == {}
    first = batch((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (2, "a", "en", "v1", 5), (3, None, None, "v1", 0))
    totals.commit(1, first)
    totals.commit(1, first)
    assert now() == {("a", "en", "v1"): (2, 15), (None, None, "v1"): (1, 0)}
    # one document is counted anew and moves, one goes, one is unknown, one gets a second tokenizer's count
    totals.commit(2, batch((1, "b", "en", "v1", 12), (2, "a", "en", "v1", None), (9, "a", "en", "v1", None), (3, None, None, "v2", 4)))
    assert now() == {("b", "en", "v1"): (1, 12), (None, None, "v1"): (1, 0), (None, None, "v2"): (1, 4)}
    totals.commit(3, batch((1, "b", "en", "v1", 13)))
    assert now()[("b", "en", "v1")] == (1, 13)


def test_token_counts_cover_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, source string, lang string")
    assert [r.n_tokens > 0 for r in token_counts(docs).orderBy("doc_id").collect()] == [bool(t) for t in ODD_TEXTS]


def test_leaks_are_found_with_other_names_and_numbers(spark):
    question = "Before noon Ada counted 12 red boats, and later Ada told Ben that each boat had sailed 7 km up the quiet river."
    changed = question.replace("Ada", "Mia").replace("Ben", "Tom").replace("12", "3,450").replace("7 km", "15 miles")
    texts = [f"So it goes. {question} And on.", f"so: {changed}", changed.replace("later Mia", "later Zoe"), question[:50], None, "", "12 " * 50]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, item_id string")
    benchmark = spark.createDataFrame([(4, question), (4, question), (5, None), (6, "too short"), (7, "1 2 3 4 5 6 7 8 9")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in contaminated(docs, benchmark).collect()}
    assert found == {(0, 4): 0, (1, 4): 5}
    assert contaminated(docs.limit(0), benchmark).count() == 0 == contaminated(docs, benchmark.limit(0)).count()


def test_terms_of_a_text_are_the_same_beside_any_other():
    texts = ["spam", "spam spam", "", " x spam ", "spam", "a"]

    def terms(chosen):
        raw = [t.encode() for t in chosen]
        found, begins = ngram_terms(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        return [found[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])]

    assert terms(texts) == [terms([t])[0] for t in texts]


def test_chat_digests_of_turns_made_of_marker_characters(spark):
    # made-up turns: any neighbours could look like an escaped marker
    rnd = random.Random(2)
    turns = [(c, t, rnd.choice(["user", "assistant"]), "".join(rnd.choices(["<", "|", "||", "a ", "<|end|>"], k=rnd.randint(0, 5))))
             for c in range(80) for t in range(rnd.randint(1, 6))]
    got = {r.conv_id: r for r in read_back(format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    for c in range(80):
        own = [(role, text) for i, _, role, text in turns if i == c]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        loss = "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, loss)]
        assert [got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256] == [len(own), digests[0], len(loss), digests[1]]


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + " " * 1_999_999 + "b", "\n" * 2_000_000 + "<|endoftext|>", "x \u2003" * 9 + "\t" * 250_000 + "é" + " " * 300_000])
def test_white_space_of_any_length_is_encoded(text):
    expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert load_encoding(tokenizer_file()).token_ids(text, special=True).tolist() == expected


def test_long_white_space_in_every_operator_on_tokens(spark):
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text, "s", "en")], "doc_id long, text string, source string, lang string")
    n = len(load_encoding(tokenizer_file()).token_ids(text))
    assert token_counts(docs).first().n_tokens == n
    assert pack_documents(docs, keep_tokens=False).agg(F.sum("length")).first()[0] == n + 1
    chats = format_chats(docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), "text"))
    assert read_back(chats).first().loss_chars == len(text)


def test_leaks_are_found_in_any_case_with_words_added_and_when_short(spark):
    walk = "On Monday he walks 5 km north, rests under a tree, and then walks another 5 km south before he comes home."
    apples = "Anna has 5 apples. Anna gives 3 to Carl. How many apples does Anna have left when the day is over?"
    benchmark = spark.createDataFrame([(1, walk), (2, apples), (3, "12 + 34 * 5 = ?"), (4, "1 2 3 4 5 6 7 8 9 10")], "item_id long, text string")
    texts = {
        10: walk.upper(), 11: apples.lower(), 12: walk.replace("and then", "and only then"), 13: "What is 12 + 34 * 5 = ? Say it.",
        14: apples.replace("Anna", "Ben").replace("Carl", "Eve").replace("5", "8"), 15: walk.replace("5", "9"), 16: "x 1 2 3 4 5 6 7 8 9 10 y",
        20: walk.replace("another 5", "another 6"), 21: apples.replace("does Anna", "does Ben"), 22: "12 34 5", 23: "1 2 3 4 5 9 9 9 9 10",
        24: "On Monday he walks 5 km north. That is all.",
    }
    found = contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.n_changed for r in found} == {
        (10, 1): 0, (11, 2): 0, (12, 1): 0, (13, 3): 0, (14, 2): 3, (15, 1): 1, (16, 4): 0
    }


@pytest.mark.parametrize("balance", [0.0, 0.5, 1.0])
def test_calibration_is_the_best_fit(balance):
    # few rows of one class, most margins alike, one far off: steps of full length would not settle
    margins = np.array([-3.0] * 60 + [-2.9] * 10 + [40.0, -3.0, 5.0])
    labels = np.array([0] * 70 + [1] * 3)
    slope, offset = calibration(margins, labels, balance)

    def loss(slope: float, offset: float) -> float:
        weights = np.where(labels == 1, 73 / 6, 73 / 140) ** balance
        targets = np.where(labels == 1, 4 / 5, 1 / 72)
        scale = np.abs(margins).mean()
        z = slope * margins + offset
        return weights @ (np.logaddexp(0, z) - targets * z) + 5e-4 * ((slope * scale) ** 2 + offset**2)

    nearby = [loss(slope + a, offset + b) for a in (-0.01, 0, 0.01) for b in (-0.01, 0, 0.01)]
    assert min(nearby) == loss(slope, offset)


def test_few_toxic_labels_leave_plain_texts_alone(spark):
    # made-up texts: one in eight is rude, and a third of these in words seen only once
    rnd = random.Random(4)
    plain = ["house", "river", "green", "walk", "paper", "cloud", "seven", "stone"]
    rows = []
    for i in range(240):
        rude = i % 8 == 0
        words = rnd.choices(plain, k=20) + ([f"blorp{i}x" if i % 24 else "".join(rnd.choices("bcdfg", k=9))] if rude else [])
        rows.append((i, " ".join(words), int(rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(docs, docs.select("doc_id", "toxic")).collect()}
    assert max(got[i] for i, _, toxic in rows if not toxic) < 0.3
    assert min(got[i] for i, _, toxic in rows if toxic and i % 24) >= 0.3


def test_long_texts_reach_python_in_small_batches(spark):
    ship_package(spark)
    texts = spark.range(0, 32, 1, 1).select(F.repeat(F.lit("a"), 1 << 20).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) < 8 << 20
