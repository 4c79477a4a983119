"""The byte-level BPE tokenizer that the operators count, pack and mask tokens with."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

#: How the vocabulary's texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space runs longer than twice this are encoded on their own: the pattern can't match a million spaces in a row.
LONG_RUN = 100_000
#: White space as the pattern has it; Python also counts four control characters.
_BLANKS = re.compile(r"[^\S\x1c-\x1f]*")


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoding(tiktoken.Encoding):
    """An encoding for texts with white space of any length."""

    def __init__(self, name: str, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        super().__init__(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.ranks, self.blanks = ranks, None
        #: How many bytes each id stands for.
        self.sizes = np.zeros(self.n_vocab, np.int64)
        for token, i in [*ranks.items(), *special.items()]:
            self.sizes[i] = len(token)

    def token_ids(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of a whole text; strings of special tokens become these tokens only if ``special``."""
        allowed = {"allowed_special": "all"} if special else {"disallowed_special": ()}
        parts, done = [], 0
        for start, stop in _long_runs(text):
            # a text's last blank before a word belongs to that word
            if stop < len(text) and not (special and text.startswith(tuple(self.special_tokens_set), stop)):
                stop -= 1
            self.blanks = self.blanks or tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})
            parts += [self.encode_to_numpy(text[done:start], **allowed), self.blanks.encode_to_numpy(text[start:stop])]
            done = stop
        rest = self.encode_to_numpy(text[done:] if done else text, **allowed)
        return np.concatenate([*parts, rest]) if parts else rest


def _long_runs(text: str) -> Iterator[tuple[int, int]]:
    """Where white space of at least twice ``LONG_RUN`` characters begins and ends; some shorter runs too."""
    stop = 0
    for at in range(LONG_RUN, len(text), LONG_RUN):
        if at < stop or _BLANKS.match(text, at, at + LONG_RUN).end() < min(at + LONG_RUN, len(text)):
            continue
        start = at - _BLANKS.match(text[max(stop, at - LONG_RUN) : at][::-1]).end()
        stop = _BLANKS.match(text, at).end()
        yield start, stop


def load_encoding(path: str, markers: tuple[str, ...] = ()) -> TextEncoding:
    """The vocabulary in a rank file; ``<|endoftext|>`` and then ``markers`` have the ids after its last one."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {token: len(ranks) + i for i, token in enumerate(("<|endoftext|>", *markers))}
    return TextEncoding(os.path.basename(path), ranks, special)
