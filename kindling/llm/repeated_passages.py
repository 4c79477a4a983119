"""Passages that documents share up to small edits, found by chaining seeds and aligning the chains.

Seeds are hashes of a few words in a row.  The hash alone decides whether a seed
is kept, so edits beside it don't matter.  A seed that occurs in several documents is matched with the first of
them and with the last one before its own, so the matches grow with the text and not with the square of a
passage's copies.  Both may hold the few words as part of another
passage, so every window as long as the shortest passage is matched with its
own first occurrence too.  The matches between two documents that lie in the
same order in both are chained, at a cost for gaps.  Words between and beside
the chained matches are then aligned.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.llm.grouping import bound, bucket_count, id_texts, map_groups, sent_if_small, written
from kindling.llm.textblocks import (
    FOLDED_VALUES,
    INVERSE,
    SPACES,
    mix,
    powers,
    shingle_hashes,
    span_hashes,
    text_blocks,
    word_spans,
)
from kindling.session import ship_package

#: Short enough to stay whole between edits of every fifth word.
SEED_WORDS = 4
#: One seed in so many is kept, chosen by its hash.
THINNING = 3
#: Bytes between the first and the last seed of a chain, without which it is not aligned.
LEAST_SPREAD = 20
#: Ids up to which those of matching documents are sent to every executor (some 64 MB), so that only their texts are shuffled.
SENT_IDS = 4_000_000
#: Bytes beside a chain in which an alignment may go on; more if they hold fewer words than the shortest passage.
MARGIN = 1000
_FLUSH = 500_000

PASSAGE = "doc_id long, source_id long, start long, stop long, source_start long, source_stop long, n_words long"


def _slide(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` over every ``width`` neighbours."""
    total, reach = values, 1
    while 2 * reach <= width:
        total = least(total[:-reach], total[reach:])
        reach *= 2
    rest = width - reach
    return least(total[: len(total) - rest], total[rest:]) if rest else total


def _windows(
    words: np.ndarray, firsts: np.ndarray, seeds: np.ndarray, begins: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the least seed in each run."""
    width = size - SEED_WORDS + 1
    if len(seeds) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    numbered = seeds >> np.uint64(32) << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
    least = (_slide(numbered, width, np.minimum) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[: len(least)]
    word = np.arange(len(least)) - begins[text] + firsts[text]
    inside = word + size <= firsts[text + 1]
    word = word[inside]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)])
    return mix((sums[word + size] - sums[word]) * powers(len(words), INVERSE)[word]), least[inside]


def hashed_words(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The seeds of a block of texts: hash, text number, byte position and number of windows; then the windows' hashes.

    Texts with fewer than ``size`` words have none.
    A window of ``size`` words belongs to the least seed in it, which is the same
    one wherever the window occurs.
    """
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, FOLDED_VALUES)
    seeds, begins = shingle_hashes(words, firsts, SEED_WORDS)
    windows, least = _windows(words, firsts, seeds, begins, size)
    long = np.repeat(np.diff(firsts) >= size, np.diff(begins))
    kept = np.union1d(np.flatnonzero(long & (seeds < np.uint64(2**64 // THINNING))), least)
    text = np.searchsorted(begins, kept, "right") - 1
    word = kept - begins[text] + firsts[text]
    counts = np.bincount(np.searchsorted(kept, least), minlength=len(kept))
    return seeds[kept], text, starts[word] - offsets[text], counts, windows


def to_planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: high bytes are mostly alike and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(packed: list[bytes], kind: str) -> np.ndarray:
    """The numbers of several ``to_planes`` in a row."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(width, -1).T for p in packed]
    return np.concatenate(parts).copy().view(kind).ravel()


class PrefixMaxima:
    """A Fenwick tree: the best (score, index) among positions up to a given one."""

    def __init__(self, size: int) -> None:
        self.best = [(0.0, -1)] * (size + 1)

    def add(self, at: int, entry: tuple[float, int]) -> None:
        at += 1
        while at < len(self.best):
            self.best[at] = max(self.best[at], entry)
            at += at & -at

    def before(self, at: int) -> tuple[float, int]:
        found = self.best[0]
        while at:
            found = max(found, self.best[at])
            at -= at & -at
        return found


def chains(here: np.ndarray, there: np.ndarray, reach: int = 250, gap_cost: float = 0.1, seed_gain: int = 40) -> list[np.ndarray]:
    """Chain matched positions of two texts into rows of blocks ``here, there, length``, in order in both.

    Matches on one diagonal, at most ``reach`` bytes apart, form a block.  A
    link between two blocks costs ``gap_cost`` per byte left out in either
    text, and each block is worth ``seed_gain`` and its length.  A block to
    which no link is worth its cost starts a new chain.
    """
    order = np.lexsort((here, there - here))
    here, there = here[order], there[order]
    new = np.append(True, (np.diff(there - here) != 0) | (np.diff(here) > reach))
    first = np.flatnonzero(new)
    length = here[np.append(first[1:], len(here)) - 1] - here[first] + 1
    blocks = np.stack([here[first], there[first], length], 1)
    blocks = blocks[np.lexsort((blocks[:, 1], blocks[:, 0]))]
    ends = np.unique(blocks[:, 1] + blocks[:, 2]).tolist()
    tree, waiting = PrefixMaxima(len(ends)), []
    score, link = [], []
    for i, (a, b, n) in enumerate(blocks.tolist()):
        while waiting and waiting[0][0] <= a:
            end, j = heapq.heappop(waiting)
            other = int(blocks[j, 1] + blocks[j, 2])
            tree.add(bisect_right(ends, other) - 1, (score[j] + gap_cost * (end + other), j))
        best, j = tree.before(bisect_right(ends, b))
        gain = best - gap_cost * (a + b) if j >= 0 else 0.0
        score.append(n + seed_gain + max(gain, 0.0))
        link.append(j if gain > 0 else -1)
        heapq.heappush(waiting, (a + n, i))
    found, used = [], [False] * len(blocks)
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = link[i]
        if chain:
            found.append(blocks[chain[::-1]])
    return found


def _agreeing(x: np.ndarray, y: np.ndarray, percent: int = 0, drop: int = 12) -> tuple[int, int]:
    """How far two word sequences go on alike from their start, and how many words agree up to there.

    At least ``percent`` of the words up to there agree.
    """
    n = min(len(x), len(y))
    equal = x[:n] == y[:n]
    gains = np.cumsum(np.where(equal, 1, -2))
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(gains, 0)) - gains > drop)
    gains = gains[: lost[0]] if len(lost) else gains
    if not len(gains) or gains.max() <= 0:
        return 0, 0
    agree = np.cumsum(equal[: gains.argmax() + 1])
    enough = np.flatnonzero(equal[: len(agree)] & (100 * agree >= percent * np.arange(1, len(agree) + 1)))
    return (int(enough[-1]) + 1, int(agree[enough[-1]])) if len(enough) else (0, 0)


def aligned(
    x: np.ndarray, y: np.ndarray, blocks: list[tuple[int, int]], percent: int, longest_gap: int = 40
) -> list[tuple[int, int, int, int, int]]:
    """Align two word sequences along a chain: ``x`` range, ``y`` range and agreeing words of each passage.

    From every block the words are compared in both directions.  Passages are
    joined over a gap as long as ``percent`` of all their words agree.
    """
    passages: list[list[int]] = []
    for i, j in blocks:
        last = passages[-1] if passages else [0, 0, 0, 0, 0]
        if passages and i < last[1]:
            continue
        for least in (0, percent):
            ahead, agree = _agreeing(x[i:], y[j:], least)
            back, agree_back = _agreeing(x[last[1] : i][::-1], y[last[3] : j][::-1], least)
            if 100 * (agree + agree_back) >= percent * (ahead + back):
                break
        if not ahead:
            continue
        new = [i - back, i + ahead, j - back, j + ahead, agree + agree_back]
        joined = [last[0], new[1], last[2], new[3], last[4] + new[4]]
        words = max(joined[1] - joined[0], joined[3] - joined[2])
        gap = max(new[0] - last[1], new[2] - last[3])
        if passages and gap <= longest_gap and 100 * joined[4] >= percent * words:
            passages[-1] = joined
        else:
            passages.append(new)
    return [tuple(p) for p in passages if 100 * p[4] >= percent * (p[1] - p[0])]


def _earlier(keys: np.ndarray, ids: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Pairs ``row * len(ids) + source``: rows whose key a row with a smaller id has too, with the first such row.

    ``ids`` are sorted, and so is ``row``, the row of each key.
    """
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    source = np.repeat(row[first], np.diff(np.append(first, len(keys))))
    later = ids[row] > ids[source]
    return np.unique(row[later] * len(ids) + source[later])


def _previous(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pairs ``row * len(ids) + source``: rows whose key a row with a smaller id has too, with the last such id's first row.

    ``ids`` are sorted.
    """
    order = np.argsort(keys, kind="stable")
    keys, held_by = keys[order], ids[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new = new_key | np.append(True, held_by[1:] != held_by[:-1])[: len(keys)]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(keys)))
    later = np.repeat(~new_key[first], size)
    source = np.repeat(order[np.append(0, first[:-1])[: len(first)]], size)
    return order[later] * len(ids) + source[later]


def matched_seeds(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, source_id, here, there, whole``: seeds of documents that also occur in one with a smaller id.

    The documents are the first that holds the seed, the last one before ``doc_id`` and those that ``whole`` is
    about: it tells that a window of ``size`` words around the seed occurs there.
    """
    n_buckets = bucket_count(docs, bytes_each=16 << 20)
    kinds = {"seeds": "<u4", "ids": "<i8", "at": "<u4", "counts": "<u4", "windows": "<u4"}

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_held = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, data, offsets in text_blocks(batch):
                seeds, text, at, counts, windows = hashed_words(data, offsets, size)
                held.append((seeds, ids[first + text], at, counts, windows))
                size_held += len(seeds)
                if size_held > _FLUSH:
                    yield packed(held)
                    held, size_held = [], 0
        if size_held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        seeds, ids, at, counts, windows = (np.concatenate(c) for c in zip(*held))
        bucket = (seeds % np.uint64(n_buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, edges = np.unique(bucket[order], return_index=True)
        owner = np.repeat(bucket, counts)
        window_order = np.argsort(owner, kind="stable")
        window_edges = np.searchsorted(owner[window_order], found)
        columns = [pa.array(found)]
        for name, part in zip(kinds, (seeds >> np.uint64(24), ids, at, counts, windows >> np.uint64(32))):
            at_window = name == "windows"
            part = part[window_order if at_window else order].astype(kinds[name])
            starts = window_edges if at_window else edges
            cut = [to_planes(part[a:b]) for a, b in zip(starts, np.append(starts[1:], len(part)))]
            columns.append(pa.array(cut, pa.binary()))
        return pa.RecordBatch.from_arrays(columns, ["bucket", *kinds])

    def match(group: pa.Table) -> pa.Table:
        seeds, ids, at, counts, windows = (from_planes(group.column(c).to_pylist(), k) for c, k in kinds.items())
        order = np.lexsort((at, ids))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        row = np.repeat(rank, counts)
        by_row = np.argsort(row, kind="stable")
        seeds, ids, at, row, windows = seeds[order], ids[order], at[order].astype(np.int64), row[by_row], windows[by_row]
        whole = _earlier(seeds[row].astype(np.uint64) << np.uint64(32) | windows, ids, row)
        previous = _previous(seeds, ids)
        previous = previous[~np.isin(previous // len(ids), whole // len(ids))]
        pairs = np.union1d(np.union1d(whole, _earlier(seeds, ids, np.arange(len(ids)))), previous)
        later, source = np.divmod(pairs, len(ids))
        columns = {"doc_id": ids[later], "source_id": ids[source], "here": at[later], "there": at[source]}
        return pa.table(columns | {"whole": np.isin(pairs, whole, assume_unique=True)})

    found = docs.mapInArrow(collect, "bucket int, " + ", ".join(f"{name} binary" for name in kinds))
    return map_groups(found, ["bucket"], [], match, "doc_id long, source_id long, here long, there long, whole boolean")


def repeated_passages(
    docs: DataFrame, min_words: int = 40, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages of a document that a document with a smaller id holds too, up to small edits.

    Returns ``doc_id, source_id, start, stop, source_start, source_stop,
    n_words`` per passage: byte ranges in the UTF-8 texts of both documents,
    and the number of agreeing words, of which there are at least ``min_words``.
    They make up at least ``percent`` of the passage.  Passages without edits are
    always found; of those with 80 to 90 % agreement, a few in a hundred are missed, and more where documents between
    the two hold the same phrases.  The first occurrence of a passage is never listed.  Null, empty and short texts
    have no passages.  Ids must be unique; rows with a null id and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = id_texts(docs, id_column, text_column)

    def chain(group: pa.Table) -> pa.Table | None:
        here, there, certain = (group.column(c).to_numpy() for c in ("here", "there", "whole"))
        if np.ptp(here) < LEAST_SPREAD and not certain.any():
            return None
        whole, shift = here[certain], (there - here)[certain]

        def worth_aligning(chain: np.ndarray) -> bool:
            # seeds side by side are a common phrase, unless a whole window around them matches
            spread = chain[-1, 0] + chain[-1, 2] - chain[0, 0]
            return spread > LEAST_SPREAD or any(
                ((shift == b - a) & (a <= whole) & (whole < a + n)).any() for a, b, n in chain.tolist()
            )

        found = [c for c in chains(here, there) if worth_aligning(c)]
        if not found:
            return None
        doc, source = group.column("doc_id")[0].as_py(), group.column("source_id")[0].as_py()
        number = np.repeat(np.arange(len(found)), [len(c) for c in found])
        blocks = np.column_stack([np.concatenate(found), number]).astype("<i8").tobytes()
        return pa.table({"doc_id": [doc], "source_id": [source], "blocks": pa.array([blocks], pa.binary())})

    chained = map_groups(matched_seeds(docs, max(min_words, SEED_WORDS)), ["doc_id", "source_id"], [], chain, "doc_id long, source_id long, blocks binary")
    chained = written(chained)

    def cut(raw: bytes, blocks: np.ndarray, side: int) -> tuple[int, bytes]:
        """The text around all chains and where it begins, without cutting words."""
        begin, end = int(blocks[:, side].min()), int((blocks[:, side] + blocks[:, 2]).max())
        before = after = MARGIN
        while before < begin and len(raw[begin - before : begin].split()) <= min_words:
            before *= 2
        while end + after < len(raw) and len(raw[end : end + after].split()) <= min_words + 1:
            after *= 2
        first, stop = max(0, begin - before), min(len(raw), end + after)
        while first and not SPACES[raw[first - 1]]:
            first += 1
        while stop < len(raw) and not SPACES[raw[stop]]:
            stop -= 1
        return first, raw[first:stop]

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, packed in zip(batch.column("text"), batch.column("blocks").to_pylist()):
                rows.append(cut(text.as_py().encode(), np.frombuffer(packed, "<i8").reshape(-1, 4), 0))
            first, part = zip(*rows) if rows else ((), ())
            columns = [batch.column(c) for c in ("doc_id", "source_id", "blocks")]
            columns += [pa.array(first, pa.int64()), pa.array(part, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source_id", "blocks", "first", "part"])

    def words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(raw, np.uint8)
        starts, ends, _ = word_spans(data, np.array([0, len(data)]))
        return span_hashes(data, starts, ends, FOLDED_VALUES), starts, ends

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(c) for c in ("doc_id", "source_id", "blocks", "first", "part", "text"))):
                doc, source, packed, first, part, text = (value.as_py() for value in row)
                blocks = np.frombuffer(packed, "<i8").reshape(-1, 4)
                other, there = cut(text.encode(), blocks, 1)
                (x, xs, xe), (y, ys, ye) = words(part), words(there)
                at = np.column_stack([np.searchsorted(xs, blocks[:, 0] - first), np.searchsorted(ys, blocks[:, 1] - other)])
                listed = np.zeros(len(x), bool)
                for chained_at in np.split(at, np.flatnonzero(np.diff(blocks[:, 3])) + 1):
                    i = int(chained_at[0, 0])
                    # texts that repeat themselves match in very many places
                    if len(chained_at) == 1 and listed[max(0, i - min_words) : i + min_words].all():
                        continue
                    for a, b, c, d, agree in aligned(x, y, chained_at.tolist(), percent):
                        if agree >= min_words and not listed[a:b].all():
                            listed[a:b] = True
                            spans = (xs[a] + first, xe[b - 1] + first, ys[c] + other, ye[d - 1] + other)
                            rows.append((doc, source, *map(int, spans), agree))
            columns = list(zip(*rows)) or [()] * 7
            names = [field.split()[0] for field in PASSAGE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    matching = chained.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()
    if matching.count() <= SENT_IDS:
        docs = docs.join(F.broadcast(matching), "doc_id", "left_semi")
    parts = chained.join(docs, "doc_id").select("doc_id", "source_id", "blocks", "text")
    parts = parts.mapInArrow(slices, "doc_id long, source_id long, blocks binary, first long, part binary")
    sources = docs.select(F.col("doc_id").alias("source_id"), "text")
    both = parts.join(sources, "source_id").select("doc_id", "source_id", "blocks", "first", "part", "text")
    return both.mapInArrow(align, PASSAGE)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id, text``) with the given byte ranges cut out of the texts; other columns stay."""
    ranges = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_ranges"))
    part = F.substring

    def cut(raw: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))
        return F.aggregate(
            "_ranges",
            start,
            lambda done, r: F.struct(
                F.greatest(done["at"], r["stop"]).alias("at"),
                F.concat(done["kept"], part(raw, _int(done["at"] + 1), _int(F.greatest(r["start"] - done["at"], F.lit(0))))).alias("kept"),
            ),
            lambda done: F.concat(done["kept"], part(raw, _int(done["at"] + 1), F.length(raw))),
        )

    text = F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(bound(F.col("text").cast("binary"), cut).cast("string"))
    return docs.join(sent_if_small(ranges), "doc_id", "left").select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def _int(value: Column) -> Column:
    return value.cast("int")


def document_passages(spark, root: str) -> DataFrame:
    """Every passage of 40 words or more that a document shares with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
