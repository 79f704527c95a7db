"""Subword ids of texts by a public byte-level tokenizer, with a cache of words."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

# How the tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# One blank between two other characters always starts a new token, so what
# stands between such blanks has the same ids in every text.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
OTHER_BLANKS = re.compile(r"\s\s|^\s|\s\Z")
LONGEST_KEPT = 64


class WordIds(dict):
    """Ids of a blank and a word, as little-endian unsigned 32-bit numbers."""

    def __init__(self, encode, keep: int):
        super().__init__()
        self.encode, self.keep = encode, keep

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.keep:
                self.clear()
            self[word] = ids
        return ids


class SubwordIds:
    """Ids of whole texts by the merge ranks in the file ``path``.

    ``keep`` bounds the number of words whose ids stay in memory.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = WordIds(self.encode, keep)

    def __call__(self, text: str) -> np.ndarray:
        first, *rest = BETWEEN_WORDS.split(text) if OTHER_BLANKS.search(text) else text.split(" ")
        return np.frombuffer(array("I", self.encode(first)).tobytes() + b"".join(map(self.words.__getitem__, rest)), "<u4")


@lru_cache(maxsize=1)
def shared_subword_ids(path: str) -> SubwordIds:
    """One instance for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    return SubwordIds(path)
