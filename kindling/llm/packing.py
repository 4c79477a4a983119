"""Packing tokenized documents into training sequences of a fixed length.

Every task keeps a fixed number of open windows.  A document goes where it fits
best.  When it fits nowhere, its head fills up the fullest window, which is then
emitted.  What is left open at the end of a task is closed up into full windows
and one remainder; the remainders of many tasks are merged in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.grouping import map_groups, written
from kindling.llm.tokens import load_encoding, tokenizer_file
from kindling.session import ship_package

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, open boolean, token_ids binary"
#: Tasks whose remainders are merged together.
MERGED_TASKS = 64
_FLUSH = 2_000_000

Piece = tuple[int, int, int, np.ndarray]  # document, start, its number of tokens, token ids


class Windows:
    """A fixed number of open windows; full ones move to ``done`` as rows of ``PIECE``."""

    def __init__(self, size: int, count: int, first_id: int) -> None:
        self.size, self.next_id = size, first_id
        self.open: list[list[Piece]] = [[] for _ in range(count)]
        self.free = [size] * count
        self.done: list[tuple] = []
        self.held = 0

    def emit(self, pieces: list[Piece], unfinished: bool = False) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.done.append((doc, start, len(ids), total, self.next_id, offset, unfinished, ids.tobytes()))
            offset += len(ids)
        self.held += offset
        self.next_id += 1

    def place(self, doc: int, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids) >= self.size:
            self.emit([(doc, start, total, ids[: self.size])])
            start, ids = start + self.size, ids[self.size :]
        while len(ids):
            fits = [f for f in self.free if f >= len(ids)]
            at = self.free.index(min(fits) if fits else min(self.free))
            head = ids[: self.free[at]]
            self.open[at].append((doc, start, total, head))
            self.free[at] -= len(head)
            start, ids = start + len(head), ids[len(head) :]
            if not self.free[at]:
                self.emit(self.open[at])
                self.open[at], self.free[at] = [], self.size

    def close(self) -> list[Piece]:
        """Move all open pieces into full windows; what remains is shorter than a window."""
        left = [piece for _, pieces in sorted(zip(self.free, self.open), key=lambda w: w[0]) for piece in pieces]
        self.open, self.free = [[]], [self.size]
        for piece in left:
            self.place(*piece)
        return self.open[0]

    def rows(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECE.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.bool_(), pa.binary()]
        columns = zip(*self.done) if self.done else [[]] * len(names)
        self.done, self.held = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(
    docs: DataFrame,
    size: int = 2048,
    open_windows: int = 32,
    end_id: int = 1,
    tokenizer: str | None = None,
    keep_tokens: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and pack them into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``doc_tokens`` (of the whole document,
    with the end id), ``sequence_id``, ``offset`` (in the sequence, without
    gaps), ``ids_crc32`` and, with ``keep_tokens``, ``token_ids`` (unsigned
    32-bit, little-endian).  A null or empty text consists of its end id.
    Repeated rows and rows with a null id are packed each.  Other columns are ignored.

    All sequences are full, except those of the last remainders.  They have
    lengths that are powers of two, so that no sequence needs padding.
    ``tokenizer`` is a rank file that every executor can read.
    """
    ship_package(docs.sparkSession)
    path = tokenizer or tokenizer_file()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        windows = Windows(size, open_windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = np.append(encoding.token_ids(text.as_py(), special=True), end_id).astype("<u4")
                windows.place(doc, 0, len(ids), ids)
                if windows.held > _FLUSH:
                    yield windows.rows()
        windows.emit(windows.close(), unfinished=True)
        yield windows.rows()

    def merge(group: pa.Table) -> pa.Table:
        windows = Windows(size, open_windows, 1 << 62 | group.column("batch")[0].as_py() << 32)
        for row in group.to_pylist():
            ids = np.frombuffer(row["token_ids"], "<u4")
            windows.place(row["doc_id"], row["start"], row["doc_tokens"], ids)
        left, room = windows.close(), size
        while left:
            total = sum(len(piece[3]) for piece in left)
            room = 1 << (total.bit_length() - 1)
            last = Windows(room, 1, windows.next_id)
            for piece in left:
                last.place(*piece)
            windows.done += last.done
            windows.next_id, left = last.next_id, last.open[0]
        return pa.Table.from_batches([windows.rows()])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = texts.mapInArrow(fill, PIECE)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    if not keep_tokens:
        pieces = pieces.withColumn("token_ids", F.when(F.col("open"), F.col("token_ids")))
    pieces = written(pieces)
    batch = F.shiftright("sequence_id", 32) / MERGED_TASKS
    left = pieces.where("open").withColumn("batch", F.floor(batch)).drop("ids_crc32")
    merged = map_groups(left, ["batch"], ["sequence_id", "offset"], merge, PIECE)
    packed = pieces.where("not open").unionByName(merged.withColumn("ids_crc32", F.crc32("token_ids"))).drop("open")
    return packed if keep_tokens else packed.drop("token_ids")


def packed_sequences(spark, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a digest of each piece's token ids."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), keep_tokens=False)
