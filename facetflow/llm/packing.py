"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized in parallel and cut only where they exceed a whole
sequence.  Which pieces share a sequence depends on their lengths alone, so
the packing is planned on the histogram of lengths (at most one entry per
possible length, whatever the corpus size): a bin is filled greedily with the
longest lengths that fit; then its smallest piece gives way to two unpacked
pieces if those fill the expanded gap more tightly; the finished pattern is
repeated for as long as its lengths last.  Spark then numbers the pieces of
each length and every piece looks up its place in the plan.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.llm.bytepairs import byte_characters
from facetflow.llm.tables import small_batches, stored

#: Words whose ids a Python worker remembers at most.
CACHED_WORDS = 2_000_000
#: Pieces of one length that are numbered in one sort.
NUMBERED_TOGETHER = 1_000_000

_BYTE_CHARACTERS = byte_characters()


class WordIds:
    """Token ids of the words seen lately, within a fixed number of entries.

    When the newer half is full it becomes the older half and the previous
    older half is dropped; a word found in the older half moves back.
    """

    def __init__(self) -> None:
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def unknown(self, words: set[str]) -> set[str]:
        """Those of ``words`` without ids; the others are in the newer half afterwards."""
        absent = words.difference(self.newer)
        for word in [w for w in absent if w in self.older]:
            self.newer[word] = self.older[word]
            absent.discard(word)
        return absent

    def age(self) -> None:
        if len(self.newer) > CACHED_WORDS // 2:
            self.newer, self.older = {}, self.newer


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer, its special tokens and its remembered words, kept for the life of a worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    specials = {token.content: i for i, token in sorted(tokenizer.get_added_tokens_decoder().items())}
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    by_word = bool(specials) and ids("One, two\n THREE") == [i for word in ("one", ",", "two", "three") for i in ids(word)]
    by_word &= ids("\u00fcber") == [token.id for token in tokenizer.model.tokenize("\u00c3\u00bcber")]
    return tokenizer, specials, WordIds() if by_word else None


def encode_texts(texts: list[str], definition: str) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers.

    If the tokenizer lower-cases, drops white space and splits letters from
    punctuation, a text's ids are those of its words in order, so each
    distinct word is encoded once.  Other tokenizers get whole texts.  Texts that spell a special token, or hold
    control characters that Python but not the tokenizer takes for white
    space, are encoded whole.
    """
    tokenizer, specials, known = _tokenizer(definition)

    def whole(text: str) -> bytes:
        return np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    if known is None:
        return [whole(text) for text in texts]
    odd = [any(c in text for c in ("\x1c", "\x1d", "\x1e", "\x1f", *specials)) for text in texts]
    split = [[] if o else text.split() for text, o in zip(texts, odd, strict=True)]
    known.age()
    # Most new words are known ones with a capital letter or closing mark.
    parts = {word: _stem_and_mark(word) for word in known.unknown(set().union(*split))}
    _encode_words(list(known.unknown({part for pair in parts.values() for part in pair if part})), tokenizer, specials, known.newer)
    ids = known.newer
    for word, (stem, mark) in parts.items():
        ids[word] = ids[stem] + ids[mark] if mark else ids[stem]
    return [whole(text) if o else b"".join(map(ids.__getitem__, words)) for text, words, o in zip(texts, split, odd, strict=True)]


def _stem_and_mark(word: str) -> tuple[str, str]:
    """An all-letter word in lower case and the one mark after it, or the word as it is."""
    stem, mark = (word, "") if word[-1].isalpha() else (word[:-1], word[-1])
    if stem.isalpha() and mark in ("", ".", ",", "!", "?", ";", ":") and "\u03a3" not in stem:
        return stem.lower(), mark
    return word, ""


def _encode_words(words: list[str], tokenizer, specials: dict[str, int], known: dict[str, bytes]) -> None:
    """Encode words by the model alone if they are letters in lower case, which no other step changes.

    The others are encoded in few calls, told apart by a special token between them.
    """
    tokenize = tokenizer.model.tokenize
    for word in words:
        if word.isalpha() and word.islower() and is_normalized("NFC", word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            known[word] = array("I", [token.id for token in tokenize(spelled)]).tobytes()
    words = [word for word in words if word not in known]
    separator, separator_id = next(iter(specials.items()))
    for at in range(0, len(words), 2000):
        some = words[at : at + 2000]
        ids = np.asarray(tokenizer.encode(separator.join(some), add_special_tokens=False).ids, dtype="<u4")
        raw, begin = ids.tobytes(), 0
        for word, end in zip(some, [*np.flatnonzero(ids == separator_id).tolist(), len(ids)], strict=True):
            known[word] = raw[4 * begin : 4 * end]
            begin = end + 1


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of at most ``max_tokens``.

    Only documents longer than ``max_tokens`` are cut; a null text counts as
    empty and gives the end token alone.  Returns the id column, piece, start,
    length, ids_crc32 and, with ``keep_ids``, token_ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([end_id], dtype="<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 500):
                batch = whole_batch.slice(at, 500)
                rows: list[tuple[int, int, int, int, int]] = []
                kept: list[np.ndarray] = []
                for row, ids in enumerate(encode_texts([t or "" for t in batch.column(1).to_pylist()], definition.value)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, max_tokens)):
                        part = ids[4 * start : 4 * (start + max_tokens)]
                        rows.append((row, piece, start, len(part) // 4, zlib.crc32(part)))
                        if keep_ids:
                            kept.append(np.frombuffer(part, dtype="<i4"))
                table = np.asarray(rows, dtype=np.int64).reshape(-1, 5)
                columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *(pa.array(table[:, k]) for k in (2, 3, 4))]
                if keep_ids:
                    offsets = np.concatenate([[0], np.cumsum(table[:, 3])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", *["token_ids"] * keep_ids])

    source = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    renamed = source.toDF("id", "text").mapInArrow(cut, schema.replace(f"`{id_col}`", "id", 1))
    return renamed.withColumnRenamed("id", id_col)


def plan_bins(available: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bin patterns, as (repetitions, {length: copies}), that use up ``available`` {length: count}."""
    left = {length: n for length, n in available.items() if n > 0}
    lengths = sorted(left)
    patterns = []
    while lengths:
        taken: Counter[int] = Counter()
        gap = capacity
        at = len(lengths)
        while at := bisect_right(lengths, gap, 0, at):
            length = lengths[at - 1]
            copies = min(left[length], gap // length)
            taken[length] = copies
            gap -= copies * length
            at -= 1
        if gap:
            _replace_smallest(taken, gap, left, lengths)
        times = min(left[length] // copies for length, copies in taken.items())
        patterns.append((times, dict(taken)))
        for length, copies in taken.items():
            left[length] -= times * copies
            if not left[length]:
                lengths.remove(length)
    return patterns


def _replace_smallest(taken: Counter[int], gap: int, left: dict[int, int], lengths: list[int]) -> None:
    """Put two unpacked lengths in place of the bin's smallest if they leave a smaller gap."""
    smallest = min(taken)
    room = gap + smallest
    free = np.asarray([x for x in lengths[: bisect_right(lengths, room)] if left[x] > taken[x]])
    if not len(free):
        return
    partner = np.searchsorted(free, room - free, side="right") - 1
    single = np.asarray([left[int(x)] - taken[int(x)] < 2 for x in free])
    partner = np.where((partner == np.arange(len(free))) & single, partner - 1, partner)
    total = np.where(partner >= 0, free + free[partner], 0)
    best = int(np.argmax(total))
    if total[best] > smallest:
        taken[smallest] -= 1
        taken += Counter()
        taken.update((int(free[best]), int(free[partner[best]])))
        if not taken[smallest]:
            del taken[smallest]


def _placements(patterns: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, copies a bin, first sequence, offset), sorted by length and rank."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, taken in patterns:
        offset = 0
        for length, copies in taken.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += copies * length
        sequence += times
    return np.asarray(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int, order_by: list[str]) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have a column length of 1 to ``capacity``.

    Every sequence is filled without gaps from offset 0.  ``order_by`` names
    columns that tell pieces of one length apart; rows equal in all of them
    are interchangeable.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = _placements(plan_bins(counts, capacity))
    groups = max(counts.values(), default=0) // NUMBERED_TOGETHER + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in order_by]), F.lit(groups)))
    before = grouped.groupBy("length", "_group").count().select(
        "length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before")
    )
    in_group = Window.partitionBy("length", "_group").orderBy(*[F.col(f"`{c}`") for c in order_by])
    ranked = grouped.withColumn("_rank", F.row_number().over(in_group) - 1).join(before, ["length", "_group"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # One number orders (length, rank): lengths fit 20 bits above any rank.
        row = plan[np.searchsorted((plan[:, 0] << 43) + plan[:, 1], (length.to_numpy() << 43) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * row[:, 0]})

    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Tokenize ``docs`` and pack every piece into a sequence of at most ``max_tokens``.

    Returns one row per piece: the id column, piece, start, length, ids_crc32,
    sequence_id and offset (plus token_ids with ``keep_ids``).  A null text
    counts as empty; repeated rows are packed once each; an empty table gives
    an empty result; other columns are ignored.
    """
    with small_batches(docs.sparkSession):
        pieces = stored(tokenize_documents(docs, tokenizer_file, max_tokens, end_id, id_col, text_col, keep_ids), "token_pieces")
    return pack_pieces(pieces, max_tokens, [id_col, "piece", "start", "ids_crc32"])
