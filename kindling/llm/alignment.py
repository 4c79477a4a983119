"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Two tokens are linked where their bytes
overlap.  An inverted index holds, for every pair of token ids, bitmaps over the
documents: which documents link the pair, and, as binary digits, how many more
links than one each of them has.  Bits set in the first give the number of
documents, and bits set in the others the number of links.  Reading the bitmaps
once more brings each pair's figures back to the documents.

A task numbers the documents it reads, some thousands to a segment.  Within a
segment bitmaps are merged with OR.  Segments hold different documents, so their
counts add up, and no task needs a pair's bitmaps over the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindling.llm.grouping import sent_if_small, written
from kindling.llm.textblocks import text_blocks
from kindling.llm.tokens import TextEncoding, load_encoding, tokenizer_file
from kindling.session import run_folder, ship_package

#: Links of documents to pairs that a segment may hold, and those that are added up at a time.
SEGMENT_POSTINGS, ADDED_POSTINGS = 2_000_000, 2_000_000
#: A bitmap entry: the high half tells which 16 documents, the low half has a bit for each.
_WORD = 16
_NONE = np.zeros(0, np.int64)

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
DOCUMENT = f"number long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups string, groups_sha256 string"
POSTINGS = "pair long, plane int, n_docs long, bitmap binary"


class PieceTokens:
    """A SentencePiece model as a source of token ids, and the bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.pieces = [self._bytes(i) for i in ids]
        self.sizes = np.array([len(p) for p in self.pieces])

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.model.is_control(i) or self.model.is_unknown(i) else piece.replace("▁", " ").encode()

    def token_ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)

    def decoded(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@dataclass
class Cuts:
    """The tokens of two tokenizers over the same bytes: positions of the tokens of each link, and each token's group.

    Every stretch between neighbouring token ends lies in exactly one token of
    each kind, and so is a link.  A group ends where tokens of both kinds end.
    """

    at_a: np.ndarray
    at_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def cuts(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Cuts:
    """Compare tokens by their numbers of bytes, which add up to the same."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    in_a, in_b = np.zeros((2, int(sizes_a.sum()) + 1), bool)
    in_a[ends_a] = in_b[ends_b] = True
    ends, both = np.flatnonzero(in_a | in_b), in_a & in_b
    groups = np.cumsum(both) - both
    return Cuts((np.cumsum(in_a) - in_a)[ends], (np.cumsum(in_b) - in_b)[ends], groups[ends_a], groups[ends_b])


def group_parts(a: np.ndarray, b: np.ndarray, cut: Cuts, n_a: int, n_b: int) -> np.ndarray:
    """Both tokenizers' ids by group, those of the first before those of the second.

    Ids that end their part of a group are raised by ``n_a`` or ``n_b``, and all
    of the second tokenizer by ``2 * n_a``.
    """
    parts = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (cut.group_a, cut.group_b))
    parts[np.arange(len(a)) + np.searchsorted(cut.group_b, cut.group_a)] = a + n_a * last_a
    parts[np.arange(len(b)) + np.searchsorted(cut.group_a, cut.group_b, "right")] = b + n_b * last_b + 2 * n_a
    return parts


def written_parts(n_a: int, n_b: int) -> list[str]:
    """How to write each number of ``group_parts``."""
    return [f"{i}{mark}" for mark, n in ((",", n_a), ("|", n_a), (",", n_b), (";", n_b)) for i in range(n)]


def bitmaps(pairs: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Different pairs, the documents of each, and their bitmaps; ``numbers`` are sorted within sorted pairs."""
    words, bits = numbers // _WORD, np.left_shift(1, numbers % _WORD)
    new_pair = np.append(True, pairs[1:] != pairs[:-1])
    first = np.flatnonzero(new_pair | np.append(True, words[1:] != words[:-1]))
    entries = (words[first] << _WORD | np.bitwise_or.reduceat(bits, first)).astype("<u4")
    starts = np.flatnonzero(new_pair[first])
    counts = np.add.reduceat(np.bitwise_count(entries & 0xFFFF).astype(np.int64), starts)
    offsets = (4 * np.append(starts, len(entries))).astype(np.int32)
    blobs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(entries)])
    return pairs[first][starts], counts, blobs


def set_documents(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and document number of every bit set in bitmaps."""
    parts = blobs.to_pylist()
    entries = np.frombuffer(b"".join(parts), "<u4")
    rows = np.repeat(np.arange(len(parts)), [len(p) // 4 for p in parts])
    entry, bit = np.nonzero(entries[:, None] >> np.arange(_WORD, dtype=np.uint32) & 1)
    return rows[entry], (entries[entry] >> _WORD).astype(np.int64) * _WORD + bit


def _indexed(docs: DataFrame, path_a: str, path_b: str, keep_groups: bool) -> DataFrame:
    """Tokenize ``docs`` once: a row per document, and a row per segment, pair and bitmap."""
    names = [f.split()[0] for f in f"segment long, {DOCUMENT}, {POSTINGS}".split(", ")]

    def aligned(texts: list[str], a: TextEncoding, b: PieceTokens, marks: list[str]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Each text's row after its number and id, and its linked pairs with their number of links."""
        ids = [(a.token_ids(f" {t}"), b.token_ids(t)) if t else (_NONE, _NONE) for t in texts]
        kept = [(x, y) if t and b.decoded(y) == f" {t}".encode() == a.decode_bytes(x.tolist()) else (_NONE, _NONE) for t, (x, y) in zip(texts, ids)]
        all_a, all_b = (np.concatenate([_NONE, *side]).astype(np.int64) for side in zip(*kept))
        cut = cuts(a.sizes[all_a], b.sizes[all_b])
        parts = group_parts(all_a, all_b, cut, len(a.sizes), len(b.sizes)).tolist()
        pairs = all_a[cut.at_a] << 32 | all_b[cut.at_b]
        first_a = first_b = link = 0
        for x, y in kept:
            last_a, last_b = first_a + len(x), first_b + len(y)
            last = int(np.searchsorted(cut.at_a, last_a))
            n_groups = int(cut.group_a[last_a - 1] - cut.group_a[first_a]) + 1 if len(x) else 0
            groups = "".join(map(marks.__getitem__, parts[first_a + first_b : last_a + last_b]))[:-1]
            digest = hashlib.sha256(groups.encode()).hexdigest() if len(x) else ""
            row = (len(x), len(y), n_groups, last - link, groups if keep_groups else None, digest)
            yield row, *np.unique(pairs[link:last], return_counts=True)
            first_a, first_b, link = last_a, last_b, last

    def batch_of(n: int, segment: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        kinds = {"bitmap": pa.binary(), "plane": pa.int32(), "groups": pa.string(), "groups_sha256": pa.string()}
        columns["segment"] = pa.array(np.full(n, segment))
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, kinds.get(c, pa.int64()))) for c in names], names)

    def index(segment: int, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, counts = (np.concatenate(c) for c in zip(*held))
        numbers = np.repeat(np.arange(len(held)), [len(p) for p, _ in held])
        order = np.argsort(pairs, kind="stable")
        pairs, more, numbers = pairs[order], counts[order] - 1, numbers[order]
        # plane 0 holds every document of a pair, the others the binary digits of its further links
        for plane in range(int(more.max(initial=0)).bit_length() + 1 if len(pairs) else 0):
            held_here = slice(None) if not plane else np.flatnonzero(more >> (plane - 1) & 1)
            if len(pairs[held_here]):
                found, n_docs, blobs = bitmaps(pairs[held_here], numbers[held_here])
                columns = {"pair": pa.array(found), "n_docs": pa.array(n_docs), "bitmap": blobs}
                yield batch_of(len(found), segment, columns | {"plane": pa.array(np.full(len(found), plane, np.int32))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_encoding(path_a), PieceTokens(path_b)
        marks = written_parts(len(a.sizes), len(b.sizes))
        segment, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch):
                rows = []
                texts = [data[i:j].tobytes().decode(errors="replace") for i, j in zip(offsets[:-1], offsets[1:])]
                for row, pairs, counts in aligned(texts, a, b, marks):
                    rows.append((len(held), *row))
                    held.append((pairs, counts))
                    size += len(pairs)
                fields = ["number", *COUNTS, "groups", "groups_sha256"]
                kinds = [pa.int64()] * 5 + [pa.string()] * 2
                columns = {f: pa.array(c, k) for f, k, c in zip(fields, kinds, zip(*rows))}
                columns["doc_id"] = batch.column("doc_id").slice(first, last - first)
                yield batch_of(last - first, segment, columns)
                if size > SEGMENT_POSTINGS or len(held) > 1 << 19:
                    yield from index(segment, held)
                    segment, held, size = segment + 1, [], 0
        if held:
            yield from index(segment, held)

    return docs.mapInArrow(run, f"segment long, {DOCUMENT}, {POSTINGS}")


def _returned(postings: DataFrame) -> DataFrame:
    """``segment, number, count_sum, n_best``: what the pairs' figures add up to for each document, in parts."""

    def added(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        segments, numbers, sums, best = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((numbers, segments))
        segments, numbers = segments[order], numbers[order]
        first = np.flatnonzero(np.append(True, (segments[1:] != segments[:-1]) | (numbers[1:] != numbers[:-1])))
        return segments[first], numbers[first], np.add.reduceat(sums[order], first), np.add.reduceat(best[order], first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, numbers = set_documents(part.column("bitmap"))
                segment, plane, count, best = (part.column(c).to_numpy() for c in ("segment", "plane", "count", "best"))
                n_links = np.left_shift(1, np.maximum(plane.astype(np.int64) - 1, 0))
                held.append((segment[rows], numbers, (n_links * count)[rows], (n_links * best)[rows]))
                size += len(rows)
                if size > ADDED_POSTINGS:
                    sums = added(held)
                    held, size = [sums], len(sums[0])
                    if size > ADDED_POSTINGS // 4:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in sums], names)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in added(held)], names)

    names = ["segment", "number", "count_sum", "n_best"]
    return postings.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def align_tokenizers(
    docs: DataFrame,
    first: str | None = None,
    second: str | None = None,
    keep_groups: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level BPE (``first``, a rank file) and a SentencePiece model (``second``).

    Returns two tables.  The first has a row per row of ``docs``: ``doc_id``;
    ``n_a`` and ``n_b``, its tokens; ``n_groups``, the stretches between bytes
    where tokens of both end; ``n_links``, the pairs of tokens whose bytes
    overlap; ``n_best``, the links whose pair no other pair of its first id
    exceeds in documents; ``count_sum``, the documents of its links' pairs added
    up; and its ``groups`` as ``a1,a2|b1;a3|b2,b3`` with their SHA-256.
    ``keep_groups=False`` leaves only the digest.  The second table has
    ``a_id, b_id, n_docs, n_links, best`` per pair of linked ids.

    The SentencePiece model puts a space before each text, so the other
    tokenizer gets one too.  Special tokens' strings are plain text.  A text
    that is null, empty or changed by either tokenizer has no tokens: zeros, and
    an empty digest.  Repeated rows, also with null ids, count as documents of
    their own; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path_a, path_b = first or tokenizer_file(), second or tokenizer_file("piece_bpe_32k.model")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    folder = run_folder(spark, "token-alignment")
    _indexed(texts, path_a, path_b, keep_groups).write.parquet(folder)
    index = spark.read.parquet(folder)

    postings = index.where("pair is not null").select("segment", *[f.split()[0] for f in POSTINGS.split(", ")])
    n_links = F.when(F.col("plane") == 0, F.col("n_docs")).otherwise(F.expr("shiftleft(n_docs, plane - 1)"))
    n_docs = F.sum(F.when(F.col("plane") == 0, F.col("n_docs")))
    pairs = postings.groupBy("pair").agg(n_docs.alias("n_docs"), F.sum(n_links).alias("n_links"))
    a_id = F.shiftright("pair", 32)
    most = F.max("n_docs").over(Window.partitionBy(a_id))
    pairs = written(pairs.withColumn("best", F.col("n_docs") == most))

    figures = pairs.select("pair", F.col("n_docs").alias("count"), F.col("best").cast("long").alias("best"))
    found = postings.select("segment", "pair", "plane", "bitmap").join(sent_if_small(figures), "pair")
    sums = _returned(found).groupBy("segment", "number").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    documents = index.where("number is not null").join(sums, ["segment", "number"], "left")
    groups = ["groups"] if keep_groups else []
    documents = documents.select(
        "doc_id", *COUNTS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], *groups, "groups_sha256"
    )
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    return documents, pairs.select(a_id.alias("a_id"), b_id.alias("b_id"), "n_docs", "n_links", "best")


def document_alignment(spark, root: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document, with a digest of their groups."""
    documents, _ = align_tokenizers(spark.read.parquet(f"{root}/documents.parquet"), keep_groups=False)
    return documents
