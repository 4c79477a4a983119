"""Removal of long byte strings that an earlier document already holds, by sorting strings that share an anchor.

Every string of ``length`` bytes has an anchor: the least hash among its
``GRAM``-byte substrings.  Equal strings have equal anchors, so only strings
that share an anchor need comparing.  Strings next to each other mostly share
theirs and are handled as one stretch of text.  A stretch whose whole context
occurs in an earlier document is covered as it stands.  The others, around
edits and at the ends of copied passages, are sorted by their first ``length``
bytes: the smallest document in each run of equal strings tells whether there is
an earlier match.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.grouping import bucket_count, id_texts, map_groups, written
from kindling.llm.textblocks import BYTE_VALUES, INVERSE, mix, powers, text_blocks
from kindling.session import ship_package

#: Bytes of the substrings that anchors are chosen from.
GRAM = 20
#: Most strings in a stretch; its start and number of strings share one integer.
STRETCH = 32
#: Buckets from here down hold strings that need no more comparing.
SETTLED = -1
#: In place of an anchor: the stretch is covered; it is compared string by string.
COVERED, SINGLY = -1, -2
_FLUSH = 400_000


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, context hash, text number, start and number of strings of each stretch in a block of texts."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    def at(shift: int) -> np.ndarray:
        return np.ndarray(len(data) - GRAM + 1, "<u8", data, shift, (1,))

    grams = at(0) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams += at(8)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    grams += at(GRAM - 8)
    grams *= np.uint64(0x94D049BB133111EB)
    grams ^= grams >> np.uint64(31)
    window, reach = length - GRAM + 1, 1
    while 2 * reach <= window:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    anchors = np.minimum(grams[:n], grams[window - reach : window - reach + n])

    fresh = np.ones(n, bool)
    fresh[1:] = anchors[1:] != anchors[:-1]
    inner = offsets[1:-1]
    # strings that would reach into the next text belong to none
    for shift in (0, 1 - length):
        edge = inner + shift
        fresh[edge[(edge >= 0) & (edge < n)]] = True
    starts = np.flatnonzero(fresh)
    counts = np.diff(np.append(starts, n))
    pieces = -(-counts // STRETCH)
    if (pieces > 1).any():
        inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, left = np.repeat(starts, pieces) + inside * STRETCH, np.repeat(counts, pieces) - inside * STRETCH
        counts = np.minimum(left, STRETCH)
    text = np.searchsorted(offsets, starts, "right") - 1
    whole = starts + counts - 1 + length <= offsets[text + 1]
    starts, counts, text = starts[whole], counts[whole], text[whole]

    forward = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * forward[:-1])])
    back = powers(len(data) + 1, INVERSE)
    ends = starts + counts - 1 + length
    contexts = mix((sums[ends] - sums[starts]) * back[starts] + counts.astype(np.uint64))
    return anchors[starts], contexts, text, starts - offsets[text], counts


def shared_stretches(docs: DataFrame, length: int, n_buckets: int, many: int) -> DataFrame:
    """Per document with strings that may occur earlier: ``covered`` and ``open`` stretches.

    A stretch is coded as its start times ``STRETCH`` plus its number of strings less one.
    Stretches that a smaller document of the same task also has are settled
    there, so that of a very common one few copies meet in its bucket.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, data, offsets in text_blocks(batch):
                anchors, contexts, text, starts, counts = stretches(data, offsets, length)
                held.append((anchors, contexts, ids[first + text], starts * STRETCH + counts - 1))
                size += len(anchors)
                if size > _FLUSH:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchors, contexts, ids, spans = (np.concatenate(c) for c in zip(*held))
        bucket = (anchors % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(contexts)
        new = np.diff(contexts[order], prepend=~contexts[order[:1]]) != 0
        least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
        settled = order[ids[order] > least[np.cumsum(new) - 1]]
        bucket[settled] = SETTLED - int(ids[0]) % 2**30
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=n_buckets))
        short = (anchors >> np.uint64(32)).astype("<u4")
        base = int(ids.min())
        kind = "<u4" if int(ids.max()) - base < 1 << 32 else "<u8"
        parts = [short[order], contexts[order], (ids[order] - base).astype(kind), spans[order].astype("<u4")]
        cut = [[part[a:b].tobytes() for a, b in zip(edges, np.append(edges[1:], len(order)))] for part in parts]
        if len(settled):
            cut[0][0] = cut[1][0] = b""
        columns = [pa.array(bucket[order][edges].astype(np.int32)), pa.array(np.full(len(edges), base))]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.binary()) for c in cut)], names)

    def decide(group: pa.Table) -> pa.Table | None:
        bucket, parts = group.column("bucket")[0].as_py(), []
        for row in group.to_pylist():
            anchors, spans = (np.frombuffer(row[c], "<u4") for c in ("anchors", "spans"))
            kind = "<u4" if len(row["ids"]) == 4 * len(spans) else "<u8"
            ids = np.frombuffer(row["ids"], kind).astype(np.int64) + row["base"]
            parts.append((anchors, np.frombuffer(row["contexts"], "<u8"), ids, spans))
        anchors, contexts, ids, spans = (np.concatenate(c) for c in zip(*parts))
        if bucket < 0:
            return pa.table({"doc_id": ids, "span": spans.astype(np.int64), "anchor": np.full(len(ids), COVERED)})
        order = np.argsort(anchors, kind="stable")
        _, inverse, times = np.unique(anchors[order], return_inverse=True, return_counts=True)
        order = order[times[inverse] > 1]
        if not len(order):
            return None
        order = order[np.lexsort((ids[order], contexts[order], anchors[order]))]
        anchors, contexts, ids, spans = anchors[order], contexts[order], ids[order], spans[order]
        new_anchor = np.diff(anchors.astype(np.int64), prepend=-1) != 0
        new_context = new_anchor.copy()
        new_context[1:] |= contexts[1:] != contexts[:-1]
        first = ids[np.flatnonzero(new_context)][np.cumsum(new_context) - 1]
        begins, of = np.flatnonzero(new_anchor), np.cumsum(new_anchor) - 1
        several = (np.add.reduceat(new_context.astype(int), begins) > 1) & (
            np.minimum.reduceat(ids, begins) < np.maximum.reduceat(ids, begins)
        )
        covered = ids > first
        kept = covered | several[of]
        keys = anchors.astype(np.int64) * n_buckets + bucket
        keys[np.add.reduceat(~covered, begins, dtype=int)[of] > many] = SINGLY
        keys[covered] = COVERED
        return pa.table({"doc_id": ids[kept], "span": spans[kept].astype(np.int64), "anchor": keys[kept]})

    names = ["bucket", "base", "anchors", "contexts", "ids", "spans"]
    found = docs.mapInArrow(collect, "bucket int, base long, anchors binary, contexts binary, ids binary, spans binary")
    decided = map_groups(found, ["bucket"], [], decide, "doc_id long, span long, anchor long")
    still_open = F.when(F.col("anchor") != COVERED, F.struct("span", "anchor"))
    return decided.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("anchor") == COVERED, F.col("span"))).alias("covered"), F.collect_list(still_open).alias("open")
    )


def earlier_matches(text: np.ndarray, starts: np.ndarray, documents: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts`` also start in a smaller document.

    Strings are sorted by their first ``length`` bytes, and each is compared
    with the smallest document among the equal ones.
    """
    wide = np.concatenate([text, np.zeros(length, np.uint8)])
    keys = [np.ndarray(len(text), ">u8", wide, shift, (1,))[starts] for shift in range(0, length - 7, 8)]
    keys.append(np.ndarray(len(text), ">u8", wide, length - 8, (1,))[starts])
    order = np.lexsort((documents, *keys[::-1]))
    differs = np.zeros(len(order), bool)
    differs[:1] = True
    for key in keys:
        differs[1:] |= np.diff(key[order].astype(np.uint64)) != 0
    run = np.cumsum(differs) - 1
    smallest = np.minimum.reduceat(documents[order], np.flatnonzero(differs)) if len(order) else documents
    matched = np.zeros(len(starts), bool)
    matched[order] = smallest[run] < documents[order]
    return matched


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text", many: int = 1000
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts in a document with a smaller id.

    Returns ``doc_id, n_bytes, removed, kept``: the size of the text in UTF-8,
    the removed ranges ``[start, stop)`` in order, apart from each other, and
    the remaining bytes.  Cuts may fall within a character.  Matches never span
    documents and are judged on the input texts.  A null text counts as empty.
    Ids must be unique; rows with a null id and other columns are ignored.

    Where more than ``many`` different stretches share an anchor, such as the
    surroundings of a very common passage, their strings are dealt to tasks one
    by one.  This doesn't change results.
    """
    ship_package(docs.sparkSession)
    docs = id_texts(docs, id_column, text_column)
    n_buckets = bucket_count(docs)
    shared = written(shared_stretches(docs, length, n_buckets, many))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, single, least = [], [], {}
            for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "open"))):
                raw = text.encode()
                for span in spans:
                    start, count = divmod(span["span"], STRETCH)
                    if span["anchor"] != SINGLY:
                        rows.append((span["anchor"] % n_buckets, doc, span["span"], raw[start : start + count + length]))
                        continue
                    for at in range(start, start + count + 1):
                        string = raw[at : at + length]
                        least[string] = min(doc, least.get(string, doc))
                        single.append((doc, at * STRETCH, string))
            for doc, span, string in single:
                settled = least[string] < doc
                bucket = SETTLED - doc % 2**30 if settled else crc32(string) % n_buckets
                rows.append((bucket, doc, span, b"" if settled else string))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["bucket", "doc_id", "span", "context"],
            )

    def compare(group: pa.Table) -> pa.Table:
        spans = group.column("span").to_numpy()
        if group.column("bucket")[0].as_py() < 0:
            return pa.table({"doc_id": group.column("doc_id"), "start": spans // STRETCH})
        counts = spans % STRETCH + 1
        pieces = group.column("context").to_pylist()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begins = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(spans)), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = group.column("doc_id").to_numpy()
        text = np.frombuffer(b"".join(pieces), np.uint8)
        matched = earlier_matches(text, begins[row] + inside, ids[row], length)
        starts = spans[row[matched]] // STRETCH + inside[matched]
        return pa.table({"doc_id": ids[row[matched]], "start": starts})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, covered, starts in zip(*(batch.column(c) for c in ("text", "covered", "starts"))):
                raw = (text.as_py() or "").encode()
                sizes.append(len(raw))
                spans = np.array(covered.as_py() or [], np.int64)
                single = np.array(starts.as_py() or [], np.int64)
                begin = np.concatenate([spans // STRETCH, single])
                if not len(begin):
                    removed.append([])
                    kept.append(raw)
                    continue
                stop = np.concatenate([spans // STRETCH + spans % STRETCH, single]) + length
                order = np.argsort(begin, kind="stable")
                begin, stop = begin[order], np.maximum.accumulate(stop[order])
                apart = np.append(True, begin[1:] > stop[:-1])
                begin, stop = begin[apart], stop[np.append(np.flatnonzero(apart)[1:] - 1, len(stop) - 1)]
                removed.append([{"start": a, "stop": b} for a, b in zip(begin.tolist(), stop.tolist())])
                edges = zip([0, *stop.tolist()], [*begin.tolist(), len(raw)])
                kept.append(b"".join(raw[a:b] for a, b in edges))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    unsure = docs.join(shared.where(F.size("open") > 0).select("doc_id", "open"), "doc_id")
    strings = unsure.mapInArrow(contexts, "bucket long, doc_id long, span long, context binary")
    single = map_groups(strings, ["bucket"], [], compare, "doc_id long, start long")
    single = single.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    found = docs.join(shared.select("doc_id", "covered"), "doc_id", "left").join(single, "doc_id", "left")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return found.select("doc_id", "text", "covered", "starts").mapInArrow(cut, schema)


def repeated_byte_removal(spark, root: str) -> DataFrame:
    """Per document, what the removal of 50-byte strings of earlier documents takes and leaves."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
