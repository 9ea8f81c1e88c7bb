"""Encode texts as byte-level BPE tokens, and decode them to the same bytes.

The vocabulary is a local file of ranks (one base64 token and its rank a
line).  Long texts are encoded in parts that end where the split pattern ends
a match whatever follows, so the ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Contractions, words, numbers and marks with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from which on a text is encoded in parts.
LONG_TEXT = 100_000

# No alternative of the pattern goes on from other characters into white space, or from a letter into a digit or back.
_SAFE = re.compile(r"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies stored as text."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class BytePairs:
    """A vocabulary of byte strings by rank, with the pattern that splits texts."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, part: int = LONG_TEXT) -> list[int]:
        """Ids of a whole text, encoded in parts of about ``part`` characters."""
        if len(text) <= part:
            return self.split.encode_ordinary(text)
        ids: list[int] = []
        for piece, is_white in _parts(text, part):
            ids += (self.unsplit if is_white else self.split).encode_ordinary(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, which need not be valid text."""
        return self.split.decode_bytes(ids)


def _parts(text: str, size: int) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that can be encoded apart, and whether each is one match of white space.

    White space is matched as one piece up to its last character, which may
    belong to the next word; a run longer than ``size`` is such a piece by
    itself, as the pattern's look-ahead would exhaust the matcher's stack.
    """
    at = 0
    for run in re.finditer(f"[{_WHITE}]{{{size},}}", text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield from ((part, False) for part in _cut(text[at : run.start()], size))
        yield text[run.start() : end], True
        at = end
    yield from ((part, False) for part in _cut(text[at:], size))


def _cut(text: str, size: int) -> Iterator[str]:
    at = 0
    while at < len(text):
        boundary = _SAFE.search(text, at + size)
        end = boundary.start() if boundary else len(text)
        yield text[at:end]
        at = end


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes, pattern: str) -> BytePairs:
    """A vocabulary kept for the life of a worker."""
    return BytePairs(rank_file, pattern)


def encode_text(spark: SparkSession, text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of whole texts as array<int>; a null text counts as empty.

    Strings that spell special tokens are ordinary text.
    """
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value, pattern)
        for texts in parts:
            ids = [np.asarray(vocabulary.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))

    return encode(text.cast("string"))


def decode_ids(spark: SparkSession, ids: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for, as binary; null ids give none."""
    with open(rank_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(ranks.value, pattern)
        for rows in parts:
            flat, ends = rows.flatten().to_numpy(), np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
            yield pa.array([vocabulary.decode(flat[a:b].tolist()) for a, b in pairwise(ends)], pa.binary())

    return decode(ids)
