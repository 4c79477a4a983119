"""The corpus pipeline on a small corpus, made up for the test, in which every stage has one thing to catch."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from kindling.llm.tokens import load_encoding, tokenizer_file
from kindling.session import run_folder

WORDS = [a + b + c for a in ("ba", "ke", "mi", "to", "su") for b in ("lan", "rod", "vek", "pim") for c in ("a", "os", "ir", "um")]
RUDE = ["grumblewort", "snotface", "dimwit"]
QUESTION = "A farmer packs twelve crates with apples and sells half of them at the market before noon how many crates are left"


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with the tables, and the texts by id."""
    rnd = random.Random(8)

    def prose(n: int) -> str:
        return " ".join(rnd.choices(WORDS, k=n))

    texts = {i: prose(120) for i in range(80)}
    for i in range(0, 80, 8):
        texts[i] += " " + " ".join(rnd.sample(RUDE, 2))
    texts[101] = texts[1]
    texts[102] = texts[2] + " " + prose(3)
    passage = prose(70)
    texts[103] = f"{prose(100)} {passage} {prose(90)}"
    texts[104] = f"{prose(95)} {passage} {prose(110)}"
    texts[105] = f"{prose(60)} {QUESTION} {prose(60)}"
    texts[106], texts[107] = "", None
    folder = run_folder(spark, "pipeline-test")
    rows = [(i, t, "xx", "made-up", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 8 == 0)) for i in range(80)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, passage


def test_each_stage_catches_its_own(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    toxic = set(range(0, 80, 8))
    dropped = [toxic, {101, 102}, set(), {105}]
    left = set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], dropped):
        docs = stage(spark, docs, folder)
        left -= gone
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns, name
        assert set(rows) == left, name
    cut = rows[104].text
    assert passage not in cut and passage in rows[103].text
    assert cut.split()[:90] == texts[104].split()[:90] and cut.split()[-100:] == texts[104].split()[-100:]
    assert rows[104].n_chars == len(cut)
    assert all(rows[i].text == texts[i] for i in left - {104})


def test_whole_run_packs_what_is_left(spark, corpus):
    folder, texts, _ = corpus
    encoding = load_encoding(tokenizer_file(), ())
    ids = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda p: p.start):
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    assert set(ids) == set(texts) - set(range(0, 80, 8)) - {101, 102, 105}
    assert all(ids[i] == [*encoding.token_ids(texts[i] or "").tolist(), 1] for i in ids if i != 104)


def test_stages_of_no_documents(spark, corpus):
    folder = corpus[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
