"""Vectorised text work on Arrow batches: word and shingle hashes, and bounded blocks of documents.

Executors call these helpers inside ``mapInArrow``.  A block holds whole texts,
as one array of UTF-8 bytes plus offsets, and at most ``BLOCK_BYTES`` of them
unless a single text is longer, so that the arrays derived from it stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_SEED = np.random.default_rng(20240229)
#: A random 64-bit value per byte, and one in which A-Z count as a-z.
BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Spans are hashed as polynomials in this factor, which has an inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Bytes that separate words, and bytes that are no letters (all wide characters count as letters).
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
NO_LETTERS = np.ones(256, bool)
NO_LETTERS[65:91] = NO_LETTERS[97:123] = NO_LETTERS[128:] = False


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into ``(first row, end row, bytes, offsets)``; a null text counts as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a random number."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int, factor: int = FACTOR) -> np.ndarray:
    """The first ``count`` powers of the odd factor that hashes are built with, modulo 2**64."""
    steps = np.full(count, factor, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash per span ``[start, end)`` of bytes; spans are sorted, apart and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) - np.repeat(first, lengths)
    terms = values[data[np.repeat(starts, lengths) + inside]] * powers(int(lengths.max()))[inside]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without separators), and the first word of each text.

    Words end at text ends.  The third array has one entry more than there are texts.
    """
    solid = ~separators[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = solid[edges]
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    stops[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the first shingle of each text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    counts = np.diff(firsts)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(n_shingles)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - firsts[:-1], n_shingles)
    left = np.repeat(firsts[1:], n_shingles) - at
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for step, factor in enumerate(powers(size + 1)[1:]):
        total += np.where(step < left, padded[at + step], np.uint64(step)) * factor
    return mix(total), begins


def distinct_per_text(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and where each text's begin."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(begins)))
