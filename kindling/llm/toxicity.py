"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a short vector.  The inner product of two
terms' vectors is the weight of their meeting in one text, such as an insult
and the mention of a group, which a sum of single weights can't express.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kindling.llm.grouping import id_texts
from kindling.llm.labelled import calibration, class_counts, judged, sampled_terms, scored, training_texts, unseen_margins
from kindling.llm.textblocks import FOLDED_VALUES, NO_LETTERS, span_hashes, word_spans
from kindling.session import ship_package

N_TERMS = 1 << 18
#: Words count as a whole and by their first bytes, so that unseen forms of a known stem are recognised.
STEMS = (4, 5, 6)


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words (runs of letters, A-Z in lower case) and word stems of each text."""
    starts, ends, firsts = word_spans(data, offsets, NO_LETTERS)
    terms = np.empty((len(starts), 1 + len(STEMS)), np.int32)
    terms[:, 0] = span_hashes(data, starts, ends, FOLDED_VALUES) % N_TERMS
    for i, size in enumerate(STEMS, 1):
        hashes = span_hashes(data, starts, np.minimum(starts + size, ends), FOLDED_VALUES)
        terms[:, i] = (hashes + np.uint64(i)) % N_TERMS
    return terms.ravel(), firsts * (1 + len(STEMS))


def telling_terms(counts: np.ndarray, most: int) -> np.ndarray:
    """A slot from 1 for each of the ``most`` terms that separate the classes best, and 0 for all others.

    Ranked by the signed root of the likelihood ratio, with at least three texts.
    """
    texts = np.maximum(counts[:, -1:], 1)
    seen = counts[:, :-1]
    both = seen.sum(0)
    expected = both * texts / texts.sum()
    gain = 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
    gain[both < 3] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    slots = np.zeros(len(both), np.int32)
    slots[best[gain[best] > 10]] = np.arange(1, (gain[best] > 10).sum() + 1)
    return slots


def slotted(found: np.ndarray, slots: int) -> np.ndarray:
    """Features of a text from its terms' slots: one for a slot's presence, another if it occurs again."""
    present, times = np.unique(found[found > 0], return_counts=True)
    return np.concatenate([present, present[times > 1] + slots])


class FactorizationMachine:
    """A weight and a vector per feature."""

    def __init__(self, slots: int, width: int) -> None:
        self.bias = 0.0
        self.weights = np.zeros(slots)
        self.vectors = np.random.default_rng(3).normal(0, 0.01, (slots, width))

    def margin(self, terms: np.ndarray) -> float:
        vectors = self.vectors[terms]
        total = vectors.sum(0)
        return self.bias + self.weights[terms].sum() + 0.5 * (total @ total - (vectors * vectors).sum())

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, passes: int, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Adaptive gradient steps on the logistic loss, one row at a time, both classes weighing the same."""
        classes = np.maximum(np.bincount(labels, minlength=2), 1)
        importance = len(labels) / (2 * classes)
        sums = [np.full(self.weights.shape, 1e-2), np.full(self.vectors.shape, 1e-2)]
        random = np.random.default_rng(11)
        for _ in range(passes):
            for i in random.permutation(len(rows)):
                terms = rows[i]
                error = importance[labels[i]] * (1 / (1 + np.exp(-np.clip(self.margin(terms), -30, 30))) - labels[i])
                self.bias -= 0.05 * error
                if not len(terms):
                    continue
                vectors = self.vectors[terms]
                slopes = (error + decay * self.weights[terms], error * (vectors.sum(0) - vectors) + decay * vectors)
                for values, total, slope in zip((self.weights, self.vectors), sums, slopes):
                    total[terms] += slope * slope
                    values[terms] -= rate * slope / np.sqrt(total[terms])


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: int | None = None,
    folds: int = 4,
    fit_rows: int = 8000,
    slots: int = 2000,
    width: int = 8,
    passes: int = 12,
) -> DataFrame:
    """Score whole texts from 0 to 1: how likely ``labels.toxic`` is 1.

    ``docs`` has ``doc_id, text``; other columns are ignored.  ``labels`` has
    unique ids; rows with a null label are left out, and so is fold
    ``held_out`` if given.  Counts over all other labelled texts pick the ``slots`` most
    telling terms; the machine is fitted on at most ``fit_rows`` of them.  Scores
    are calibrated with machines that didn't see the row in question.  A null
    text counts as empty; rows with a null id get no score.
    """
    ship_package(docs.sparkSession)
    docs = id_texts(docs)
    training = training_texts(docs, labels, "toxic", folds, held_out)
    counts = class_counts(training, word_terms, N_TERMS)
    slot = telling_terms(counts, slots)
    rows, known = sampled_terms(training, word_terms, fit_rows, lambda terms: slotted(slot[terms], slots))

    def learned(rows: list[np.ndarray], known: np.ndarray) -> FactorizationMachine:
        machine = FactorizationMachine(2 * slots + 1, width)
        machine.fit(rows, known, passes)
        return machine

    margins = unseen_margins(lambda *seen: learned(*seen).margin, rows, known)
    # toxic texts are rare: taken as half of all, they would make texts without any telling term suspect
    slope, offset = calibration(margins, known, balance=0.5)
    machine = learned(rows, known)

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        terms, begins = word_terms(data, offsets)
        found = slot[terms]
        at = np.flatnonzero(found)
        edges = np.searchsorted(at, begins)
        found = found[at]
        features = (slotted(found[a:b], slots) for a, b in zip(edges[:-1], edges[1:]))
        return np.array([slope * machine.margin(f) + offset for f in features])

    return scored(docs, score)


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of every document, with fold 2 of 4 held out from learning."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return judged(toxicity_scores(docs, labels, held_out=2, folds=4), folds=4, held_out=2)
