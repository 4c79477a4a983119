"""Quality scores from a support vector machine on n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from kindling.llm.grouping import id_texts
from kindling.llm.labelled import calibration, class_counts, judged, sampled_terms, scored, training_texts, unseen_margins
from kindling.llm.textblocks import BYTE_VALUES, span_hashes, word_spans
from kindling.session import ship_package

#: Pairs of bytes, hashed runs of four bytes, and ten levels of how often a word follows itself.
PAIRS, RUNS, LEVELS = 1 << 16, 1 << 17, 10
N_TERMS = PAIRS + RUNS + LEVELS


def ngram_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's byte n-grams and its level of word repetition; none of a text's n-grams enter the next."""
    sizes = np.diff(offsets)
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, BYTE_VALUES)
    same = np.concatenate([[0], np.cumsum(np.append(words[1:] == words[:-1], False))])
    last = np.maximum(firsts[1:] - 1, firsts[:-1])
    repeats = (same[last] - same[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)
    level = PAIRS + RUNS + np.minimum((repeats * LEVELS).astype(np.int32), LEVELS - 1)

    wide = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    pairs = (wide[:-4] << 8) | wide[1:-3]
    runs = ((pairs << 16) | (wide[2:-2] << 8) | wide[3:-1]) * np.uint32(0x9E3779B1) >> np.uint32(15)
    counts = np.stack([np.maximum(sizes - 1, 0), np.maximum(sizes - 3, 0), np.ones(len(sizes), int)], 1)
    begins = np.concatenate([[0], np.cumsum(counts.sum(1))])
    terms = np.empty(begins[-1], np.int32)
    for i, (a, (n, m, _)) in enumerate(zip(offsets[:-1], counts)):
        at = begins[i]
        terms[at : at + n] = pairs[a : a + n]
        terms[at + n : at + n + m] = runs[a : a + m] + PAIRS
        terms[at + n + m] = level[i]
    return terms, begins


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each term is in texts of class 1 than in those of class 0, as a logarithm."""
    texts = counts[:, -1:] + 2 * smoothing
    share = np.log((counts[:, :-1] + smoothing) / texts)
    return share[1] - share[0]


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 0.1, passes: int = 12
) -> np.ndarray:
    """Weights of the linear hinge-loss model over indicators times ``ratios``, both classes weighing the same.

    Each step solves the dual problem for one row's multiplier exactly.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    limits = cost * len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2)[labels], 1))
    values = [ratios[terms] for terms in rows]
    norms = np.array([v @ v for v in values]) + 1e-9
    weights, duals = np.zeros(len(ratios)), np.zeros(len(rows))
    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            slack = 1 - signs[i] * (weights[rows[i]] @ values[i])
            dual = min(max(duals[i] + slack / norms[i], 0.0), limits[i])
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values[i]
                duals[i] = dual
    return weights


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: int | None = None, folds: int = 5, fit_rows: int = 6000) -> DataFrame:
    """Score whole texts from 0 to 1: how likely ``labels.quality`` is 1.

    ``docs`` has ``doc_id, text``; other columns are ignored.  ``labels`` has
    unique ids; rows with a null label are left out, and so is fold
    ``held_out`` if given.  Log-count ratios come from all other labelled texts; the
    linear model is fitted on at most ``fit_rows`` of them.  Scores are calibrated
    with models that didn't see the row in question.  A null text counts as empty; rows with a null
    id get no score.  Without labels of
    both classes every score is that of the class there is, or 0.5.
    """
    ship_package(docs.sparkSession)
    docs = id_texts(docs)
    training = training_texts(docs, labels, "quality", folds, held_out)
    counts = class_counts(training, ngram_terms, N_TERMS)
    ratios = log_count_ratios(counts)
    rows, known = sampled_terms(training, ngram_terms, fit_rows)

    def learned(rows: list[np.ndarray], known: np.ndarray) -> np.ndarray:
        return dual_coordinate_descent(rows, known, ratios) * ratios

    def margin(rows: list[np.ndarray], known: np.ndarray) -> Callable[[np.ndarray], float]:
        weights = learned(rows, known)
        return lambda terms: weights[terms].sum()

    slope, offset = calibration(unseen_margins(margin, rows, known), known)
    weights = learned(rows, known)
    weights = (weights * slope).astype(np.float32)

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        terms, begins = ngram_terms(data, offsets)
        sums = np.full(len(offsets) - 1, offset)
        present = np.zeros(N_TERMS, bool)
        for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
            present[terms[a:b]] = True
            sums[i] += weights[present].sum()
            present[terms[a:b]] = False
        return sums

    return scored(docs, score)


def document_quality(spark, root: str) -> DataFrame:
    """Quality of every document, with fold 0 of 5 held out from learning."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return judged(quality_scores(docs, labels, held_out=0, folds=5), folds=5, held_out=0)
