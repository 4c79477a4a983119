"""What the text classifiers share: training rows, term counts per class, and calibrated scores."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.llm.grouping import sent_if_small
from kindling.llm.textblocks import text_blocks

#: Gives the term numbers of a block of texts, repeats included, and where each text's begin.
Terms = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def fold(id_column: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds - 1`` for each id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int | None) -> DataFrame:
    """``doc_id, text, label`` of all labelled documents outside the held-out fold, if there is one."""
    known = labels.where(F.col(label).isin(0, 1))
    if held_out is not None:
        known = known.where(fold("doc_id", folds) != held_out)
    return docs.join(sent_if_small(known.select("doc_id", F.col(label).cast("int").alias("label"))), "doc_id")


def class_counts(rows: DataFrame, terms: Terms, n_terms: int) -> np.ndarray:
    """In how many texts of class 0 and 1 each term occurs, over all ``rows``; an array of (2, n_terms + 1).

    Tasks add up their own texts first.  The last column counts texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_terms + 1), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, _, data, offsets in text_blocks(batch):
                found, begins = terms(data, offsets)
                for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    counts[labels[first + i], np.append(np.unique(found[a:b]), n_terms)] += 1
        seen = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["term", "n0", "n1"])

    counted = rows.mapInArrow(run, "term long, n0 long, n1 long").groupBy("term").agg(F.sum("n0"), F.sum("n1"))
    term, n0, n1 = (column.to_numpy() for column in counted.toArrow().columns)
    counts = np.zeros((2, n_terms + 1), np.int64)
    counts[:, term] = n0, n1
    return counts


def sampled_terms(
    rows: DataFrame, terms: Terms, most: int, present: Callable[[np.ndarray], np.ndarray] = np.unique
) -> tuple[list[np.ndarray], np.ndarray]:
    """Terms and labels of at most ``most`` rows, half of them of each class if there are enough.

    ``present`` makes a text's features from its terms.  The sample follows the ids' hashes, so it doesn't depend on the partitions.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = rows.select("doc_id", "label")
    chosen = [ids.where(F.col("label") == k).orderBy(*order).limit(most // 2).select("doc_id") for k in (0, 1)]
    sample = rows.join(F.broadcast(chosen[0].unionByName(chosen[1]).distinct()), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch):
                found, begins = terms(data, offsets)
                distinct = [present(found[a:b]).astype("<i4").tobytes() for a, b in zip(begins[:-1], begins[1:])]
                kept = [batch.column(c).slice(first, last - first) for c in ("doc_id", "label")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(distinct, pa.binary())], ["doc_id", "label", "terms"])

    table = sample.mapInArrow(run, "doc_id long, label int, terms binary").toArrow().sort_by("doc_id")
    return [np.frombuffer(t, "<i4") for t in table.column("terms").to_pylist()], table.column("label").to_numpy()


def unseen_margins(
    learn: Callable[[list[np.ndarray], np.ndarray], Callable[[np.ndarray], float]],
    rows: list[np.ndarray],
    labels: np.ndarray,
    parts: int = 3,
) -> np.ndarray:
    """The margin of each row by a model that ``learn`` makes without that row's part.

    Every row can so serve for calibration, which matters where one class has
    few rows.  Each part gets its share of both classes.
    """
    part = np.zeros(len(rows), int)
    for k in (0, 1):
        part[labels == k] = np.arange((labels == k).sum()) % parts
    margins = np.zeros(len(rows))
    for left_out in range(parts):
        known = part != left_out
        margin = learn([r for r, k in zip(rows, known) if k], labels[known])
        margins[~known] = [margin(r) for r, k in zip(rows, known) if not k]
    return margins


def calibration(margins: np.ndarray, labels: np.ndarray, balance: float = 1.0) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities.

    With a ``balance`` of 1 both classes are taken to be as likely beforehand,
    with 0 as likely as in ``labels``.  A logistic fit with Platt's smoothed
    targets; Newton steps are halved until they lower the loss.  Rows of one
    class alone give every text its score.
    """
    ones = labels == 1
    if ones.all() or not ones.any():
        return 0.0, 3.0 * (2 * int(ones.any()) - 1) if len(ones) else 0.0
    targets = np.where(ones, (ones.sum() + 1) / (ones.sum() + 2), 1 / ((~ones).sum() + 2))
    weights = np.where(ones, 0.5 / ones.mean(), 0.5 / (~ones).mean()) ** balance
    scale = np.abs(margins).mean() or 1.0
    x = np.stack([margins / scale, np.ones(len(margins))], 1)

    def loss(fit: np.ndarray) -> float:
        z = x @ fit
        return weights @ (np.logaddexp(0, z) - targets * z) + 5e-4 * fit @ fit

    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -500, 500)))
        slope = x.T @ (weights * (p - targets)) + 1e-3 * fit
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while np.abs(step).max() > 1e-9 and loss(fit - step) > loss(fit):
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        fit = fit - step
    return float(fit[0] / scale), float(fit[1])


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id, score`` of every document; ``score`` gets the bytes and offsets of a block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch):
                values = 1 / (1 + np.exp(-np.clip(score(data, offsets), -500, 500)))
                ids = batch.column("doc_id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(values, pa.float64())], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double")


def judged(scores: DataFrame, folds: int, held_out: int, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted``: 1 from ``threshold`` on."""
    return scores.select(
        "doc_id",
        (fold("doc_id", folds) == held_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
