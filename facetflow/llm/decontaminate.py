"""Find benchmark passages inside documents by winnowing.

A window is ``window_words`` consecutive words of a benchmark item.  Each run
of overlapping k-grams as long as a window gives up its smallest k-gram hash,
so a window that occurs in a document leaves the same fingerprint at the same
place on both sides.  Documents' fingerprints pass a fixed-size bit filter of
the benchmark's, the few that remain are joined with the benchmark, and each
hit is extended word by word; only exact shared windows count.  An item
shorter than a window is looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import stored

#: Words of a winnowed k-gram.
GRAM_WORDS = 5
#: Bits of the benchmark filter, as a power of two: 2 MB at any benchmark size.
FILTER_BITS = 24
#: Bytes of text hashed at a time.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(10)
_BYTE_HASH = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Digits, lower-case letters and every byte of a non-ASCII character.
_WORD_BYTE = np.asarray([chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 128 for b in range(256)])

FINGERPRINTS = "array<struct<gram: long, whole: boolean, position: int, words: string, before: array<string>, after: array<string>>>"


def hashed_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of the words in lower-cased UTF-8 text."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    letters = _BYTE_HASH[data[inside]] * powers[np.arange(lengths.sum()) - np.repeat(first, lengths)]
    hashes = np.add.reduceat(letters, first)
    return starts, ends, (hashes ^ (hashes >> np.uint64(31))) * _MIX


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * _STEP + words[k : k + n]
    return (total ^ (total >> np.uint64(29))) * _MIX


def winnowed(words: np.ndarray, rows: np.ndarray, window_words: int) -> np.ndarray:
    """Positions of the k-grams that some whole window within one row selects."""
    grams = gram_hashes(words, GRAM_WORDS)
    runs = window_words - GRAM_WORDS + 1
    if len(grams) < runs:
        return np.zeros(0, dtype=np.int64)
    within = np.flatnonzero(rows[: len(words) - window_words + 1] == rows[window_words - 1 :])
    smallest = np.lib.stride_tricks.sliding_window_view(grams, runs).argmin(axis=1)
    return np.unique(within + smallest[within])


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode().lower())
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def fingerprint_texts(texts: list[str | None], window_words: int, wholes: list[int] | None, keep: np.ndarray | None) -> Iterator[tuple[int, list[dict]]]:
    """Word count and fingerprints of each text.

    ``keep`` is a bit filter that fingerprints must pass.  ``wholes`` lists
    the lengths below ``window_words`` at which every run of words is a
    fingerprint; None takes a text that short as one run.
    """
    reach = window_words - GRAM_WORDS
    for chunk in _chunks(texts):
        buffer = b" ".join(chunk)
        begins = np.cumsum([0, *(len(t) + 1 for t in chunk)])
        starts, ends, words = hashed_words(buffer)
        rows = np.searchsorted(begins, starts, side="right") - 1
        firsts = np.searchsorted(rows, np.arange(len(chunk) + 1))
        counts = np.diff(firsts)
        found: list[tuple[int, int, int]] = []  # position, words, hash

        def take(at: np.ndarray, hashes: np.ndarray, size: int, found=found) -> None:
            if keep is not None:
                slot = hashes >> np.uint64(64 - FILTER_BITS)
                passed = (keep[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, hashes = at[passed], hashes[passed]
            found.extend(zip(at.tolist(), [size] * len(at), hashes.view(np.int64).tolist(), strict=True))

        at = winnowed(words, rows, window_words)
        take(at, gram_hashes(words, GRAM_WORDS)[at], 0)
        for size in range(1, window_words) if wholes is None else wholes:
            hashes = gram_hashes(words, size) ^ _MIX
            at = firsts[:-1][counts == size] if wholes is None else np.flatnonzero(rows[: len(hashes)] == rows[size - 1 :])
            take(at, hashes[at], size)
        prints: list[list[dict]] = [[] for _ in chunk]
        text_of = lambda a, b: [buffer[s:e].decode() for s, e in zip(starts[a:b], ends[a:b], strict=True)]
        for position, size, gram in found:
            row = int(rows[position])
            low, high, end = firsts[row], firsts[row + 1], position + (size or GRAM_WORDS)
            around = (text_of(max(low, position - reach), position)[::-1], text_of(end, min(high, end + reach))) if not size else ([], [])
            prints[row].append({"gram": gram, "whole": size > 0, "position": position - int(low), "words": " ".join(text_of(position, end)), "before": around[0], "after": around[1]})
        yield from zip(counts.tolist(), prints, strict=True)


def _fingerprinted(table: DataFrame, id_col: str, text_col: str, window_words: int, wholes: list[int] | None, keep: np.ndarray | None) -> DataFrame:
    """(id, text_key, n_words, fingerprints) of every row; equal texts have equal keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        for batch in batches:
            counts, prints = [], []
            for count, found in fingerprint_texts(batch.column(2).to_pylist(), window_words, wholes, keep):
                counts.append(count)
                prints.append(found)
            kind = kind or pa.list_(
                pa.struct([("gram", pa.int64()), ("whole", pa.bool_()), ("position", pa.int32()), ("words", pa.string()), ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(prints, kind)], ["id", "text_key", "n_words", "fingerprints"])

    text = F.col(f"`{text_col}`").cast("string")
    source = table.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, text_key long, n_words long, fingerprints {FINGERPRINTS}")


def _bit_filter(grams: DataFrame) -> np.ndarray:
    """Bits set for the leading ``FILTER_BITS`` bits of every gram, eight to a byte."""
    slots = grams.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot"))
    cells = slots.groupBy(F.shiftright("slot", 3).alias("cell")).agg(F.expr("bit_or(shiftleft(1, cast(slot & 7 as int)))").alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for part in cells.toLocalIterator():
        bits[part["cell"]] = part["bits"]
    return bits


def _same(a: str, b: str, reach: int) -> Column:
    """How many leading elements two word arrays share."""
    return F.greatest(F.lit(0), F.lit(0), *[F.when((F.size(a) >= n) & (F.size(b) >= n) & (F.slice(a, 1, n) == F.slice(b, 1, n)), n) for n in range(1, reach + 1)])


def _overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int, id_col: str, text_col: str, item_col: str, item_text_col: str) -> tuple[DataFrame, DataFrame]:
    """Every document's (id, text_key, n_words), and (hit_id, hit_key, n_hit, items) of those with hits."""
    items = stored(_fingerprinted(benchmark, item_col, item_text_col, window_words, None, None), "benchmark_fingerprints")
    wanted = items.select(F.col("id").cast("string").alias("item"), "n_words", F.inline("fingerprints"))
    wholes = sorted(r["n_words"] for r in wanted.where("whole").select("n_words").distinct().collect())
    scanned = stored(_fingerprinted(docs, id_col, text_col, window_words, wholes, _bit_filter(wanted)), "document_fingerprints")
    theirs = wanted.select("item", "n_words", "gram", "whole", F.col("words").alias("item_words"), F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    met = scanned.select("id", "text_key", F.inline("fingerprints")).join(theirs, ["gram", "whole"]).where("words = item_words")
    reach = window_words - GRAM_WORDS
    met = met.withColumns({"left": _same("before", "item_before", reach), "right": _same("after", "item_after", reach)})
    hits = met.where(F.col("whole") | (F.col("left") + F.col("right") >= reach)).select(
        "id", "text_key", "item", (F.col("position") - F.col("left")).alias("start"),
        (F.col("position") + F.col("right") + F.when(F.col("whole"), F.col("n_words")).otherwise(GRAM_WORDS)).alias("end"),
    )
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("upto")),
        lambda done, span: F.struct(
            (done["total"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("total"), F.greatest(done["upto"], span["end"]).alias("upto")
        ),
        lambda done: done["total"],
    )
    by_document = hits.groupBy("id", "text_key").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    return scanned.select("id", "text_key", "n_words"), by_document.withColumnsRenamed({"id": "hit_id", "text_key": "hit_key"})


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """How much of every document occurs in ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, A-Z taken as
    lower case.  Returns the id column, n_words, n_hit (words inside an
    occurring window), items (the items' ids as sorted strings) and
    contaminated.  Null texts have no words; an item without id counts its
    hits but is not listed; repeated rows get equal results; other columns are
    ignored.
    """
    scanned, overlap = _overlaps(docs, benchmark, window_words, id_col, text_col, item_col, item_text_col)
    joined = scanned.join(overlap, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows whose text holds a window of ``benchmark``; all columns are kept."""
    _, overlap = _overlaps(docs, benchmark, window_words, id_col, text_col, item_col, item_text_col)
    same = docs[id_col].eqNullSafe(overlap["hit_id"]) & (F.xxhash64(docs[text_col].cast("string")) == overlap["hit_key"])
    return docs.join(overlap, same, "left_anti")
