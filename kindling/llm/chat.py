"""Conversations as token sequences with a mask over what a model learns to say.

A conversation is rendered and encoded once, as a whole.  The spans of the
learned texts and the spans of the tokens are both sorted, so binary search
finds the tokens of each text.  Markers are tokens of their own: no token spans
a marker and a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.tokens import TextEncoding, load_encoding, tokenizer_file
from kindling.session import ship_package

ROLE, TEXT, END = MARKERS = ("<|role|>", "<|text|>", "<|end|>")


def escaped(text: str) -> str:
    """``text`` without any marker or other control string; ``unescaped`` undoes it."""
    return text.replace("<|", "<||")


def unescaped(text: str) -> str:
    return text.replace("<||", "<|")


def rendered(turns: list[dict], learned: str) -> tuple[str, np.ndarray]:
    """The formatted conversation, and the byte spans of the texts with the role ``learned``."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = f"{ROLE}{escaped(turn['role'] or '')}{TEXT}"
        text = escaped(turn["text"] or "")
        start = at + len(head.encode())
        stop = start + len(text.encode())
        if turn["role"] == learned:
            spans.append((start, stop))
        parts += [head, text, END]
        at = stop + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def learned_text(ids: np.ndarray, mask: np.ndarray, encoding: TextEncoding) -> str:
    """The texts under a mask, each unescaped by itself, so that the end of one and the start of the next can't be taken for an escape."""
    edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
    return "".join(unescaped(encoding.decode_bytes(ids[a:b].tolist()).decode()) for a, b in edges)


def format_chats(turns: DataFrame, learned: str = "assistant", tokenizer: str | None = None) -> DataFrame:
    """``conv_id, formatted, token_ids, loss_mask`` for each conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Rows are ordered by turn, nulls first, then role and text; repeated rows are
    kept.  A null role or text counts as empty.  Markers and other control
    strings inside roles and texts are escaped.  ``token_ids`` are unsigned
    32-bit, little-endian; ``loss_mask`` has a byte per token, 1 for the tokens
    of texts with the role ``learned``.  A conversation is one sequence, so one
    task holds it whole.
    """
    ship_package(turns.sparkSession)
    path = tokenizer or tokenizer_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path, MARKERS)
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [])
            for rows in batch.column("turns"):
                text, spans = rendered(rows.as_py(), learned)
                ids = encoding.token_ids(text, special=True)
                ends = np.cumsum(encoding.sizes[ids])
                mask = np.zeros(len(ids), np.uint8)
                first = np.searchsorted(ends, spans[:, 0], "right")
                last = np.searchsorted(ends - encoding.sizes[ids], spans[:, 1], "left")
                for a, b in zip(first, last):
                    mask[a:b] = 1
                for column, value in zip(columns, (text, ids.astype("<u4").tobytes(), mask.tobytes())):
                    column.append(value)
            kinds = (pa.string(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "formatted", "token_ids", "loss_mask"],
            )

    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    chats = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered)
    return chats.mapInArrow(run, "conv_id long, formatted string, token_ids binary, loss_mask binary")


def read_back(chats: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Digests of formatted conversations: their turns, and the text under the loss mask, decoded from tokens."""
    ship_package(chats.sparkSession)
    path = tokenizer or tokenizer_file()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path, MARKERS)
        for batch in batches:
            rows = []
            for conv, text, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "formatted", "token_ids", "loss_mask"))):
                turns = [t.removeprefix(ROLE).split(TEXT) for t in text.as_py().split(END)[:-1]]
                said = "".join(f"{unescaped(part)}\n" for turn in turns for part in turn)
                loss = learned_text(np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(mask.as_py(), np.uint8), encoding)
                rows.append((conv.as_py(), len(turns), digest(said), len(loss), digest(loss), len(text.as_py())))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in schema.split(", ")]
    return chats.mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """All conversations in ``turns``, formatted and read back."""
    return read_back(format_chats(turns))
