"""Delete passages that an earlier document already holds, line by line.

A line ends at a line break, and also at a sentence end or before a
capitalized word, so that a passage pasted into the middle of a paragraph
still consists of whole lines.  A block long enough to be deleted consists of
shortest runs of lines that are long enough themselves, and the earliest
document with such a run is the partner of all others; a document has at most
two partners a line, however many copies a run has.  A document loses all such
runs, wherever and however often they stand in it or in the partner.  The rest
is aligned with the partners by patience diff, those named by the rarest runs
first, so that blocks with insertions on the other side go as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import stored

_CAPITAL = "A-ZÀ-ÖØ-ÞΑ-ΩА-Я"
_LINE_END = re.compile(rf"\n\s*|(?<=[.!?])\s+|\s+(?=[{_CAPITAL}][^{_CAPITAL}])")


def split_lines(text: str) -> list[str]:
    """Consecutive parts of ``text``, each with the white space that follows it."""
    ends = [m.end() for m in _LINE_END.finditer(text)]
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)], strict=True) if a < b]


def line_hashes(lines: list[str]) -> list[int]:
    """Signed 64-bit hashes of the lines without surrounding white space."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(line.strip().encode()) for line in lines), dtype=np.uint64, count=len(lines))
    return hashes.view(np.int64).tolist()


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of (a, b), sorted by a, in which b rises."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [b]
        piles[pile : pile + 1] = [k]
    chain = []
    k = piles[-1] if piles else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_aligned(own: Sequence[int], other: Sequence[int]) -> set[int]:
    """Positions of ``own`` that patience diff aligns with an equal line of ``other``."""
    aligned: set[int] = set()
    ranges = [(0, len(own), 0, len(other))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        while a < a_end and b < b_end and own[a] == other[b]:
            aligned.add(a)
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and own[a_end - 1] == other[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.add(a_end)
        if a == a_end or b == b_end:
            continue
        ours, theirs = Counter(own[a:a_end]), Counter(other[b:b_end])
        place = {other[k]: k for k in range(b, b_end) if theirs[other[k]] == 1}
        anchors = _rising([(k, place[own[k]]) for k in range(a, a_end) if ours[own[k]] == 1 and own[k] in place])
        if anchors:
            # Each part up to the next anchor begins with the anchor before it.
            cuts = [(a, b), *anchors, (a_end, b_end)]
            ranges += [(p, q, r, s) for (p, r), (q, s) in zip(cuts, cuts[1:], strict=False) if p < q and r < s]
    return aligned


def without_repeats(text: str, partners: list[list[int]], held: set[int], block_words: int) -> tuple[str, int, int]:
    """``text`` less its ``held`` runs and aligned blocks of ``block_words`` or more; lines and words removed."""
    lines = split_lines(text)
    own = line_hashes(lines)
    runs = block_runs(own, [len(x.split()) for x in lines], block_words)
    aligned = {k for run, start, end in runs if run in held for k in range(start, end)}
    for partner in partners:
        if not {own[k] for k in range(len(own)) if k not in aligned}.isdisjoint(partner):
            aligned |= patience_aligned(own, partner)
    kept: list[str] = []
    block: list[str] = []
    removed_lines = removed_words = 0
    for k, line in enumerate([*lines, ""]):
        if k in aligned:
            block.append(line)
            continue
        words = sum(len(x.split()) for x in block)
        if words >= block_words:
            removed_lines, removed_words = removed_lines + len(block), removed_words + words
        else:
            kept += block
        kept.append(line)
        block = []
    return "".join(kept), removed_lines, removed_words


def _run_ends(words: list[int], least: int) -> list[int]:
    """For each line, the end of the shortest run from it with ``least`` words; short of that, none."""
    ends, end, total = [], 0, 0
    for own in words:
        while total < least and end < len(words):
            total += words[end]
            end += 1
        if total < least:
            break
        ends.append(end)
        total -= own
    return ends


def block_runs(hashes: list[int], words: list[int], block_words: int) -> list[tuple[int, int, int]]:
    """(hash, start, end) of the shortest runs with ``block_words`` words from each line on, and up to each line.

    Together they cover every line of every longer run, and none reaches beyond it.
    """
    count = len(words)
    spans = set(enumerate(_run_ends(words, block_words)))
    spans |= {(count - end, count - start) for start, end in enumerate(_run_ends(words[::-1], block_words))}
    lines = np.asarray(hashes, dtype=np.int64).tobytes()
    return [(xxhash.xxh3_64_intdigest(lines[8 * start : 8 * end]) - (1 << 63), start, end) for start, end in spans]


def anchor_runs(hashes: list[int], words: list[int], block_words: int) -> set[int]:
    """Hashes of the runs by which documents sharing a block of ``block_words`` words find each other.

    Each is long enough to be deleted, so whichever document holds it first is
    a partner that the others can lose it to.
    """
    return {run for run, _, _ in block_runs(hashes, words, block_words)}


def _line_sequences(docs: DataFrame, id_col: str, text_col: str, block_words: int) -> DataFrame:
    """(id, lines, anchors): hashes of each row's lines in order, and of those it is looked up by."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, anchors = [], []
            for text in batch.column(1):
                parts = split_lines(text.as_py())
                lines.append(line_hashes(parts))
                anchors.append(list(anchor_runs(lines[-1], [len(x.split()) for x in parts], block_words)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(pa.int64())) for x in (lines, anchors))], ["id", "lines", "anchors"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null and text is not null")
    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, lines array<long>, anchors array<long>")


def _partners(sequences: DataFrame) -> DataFrame:
    """(id, partners, held): the line sequences to align each document with, rarest link first, and its runs that they hold."""
    held = sequences.select("id", F.explode("anchors").alias("run"))
    shared = held.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("holders")).where("first_id < last_id")
    pairs = held.join(shared, "run").where("id > first_id").groupBy("id", "first_id").agg(F.min("holders").alias("holders"), F.collect_list("run").alias("runs"))
    theirs = sequences.select(F.col("id").alias("first_id"), "lines")
    listed = F.array_sort(F.collect_list(F.struct("holders", "first_id", "lines")))
    held_runs = F.flatten(F.collect_list("runs"))
    return pairs.join(theirs, "first_id").groupBy("id").agg(listed.alias("partners"), held_runs.alias("held")).select("id", F.col("partners.lines").alias("partners"), "held")


def _cleaned(docs: DataFrame, id_col: str, text_col: str, block_words: int) -> DataFrame:
    """(row, cleaned): every input row as a struct, and its text, removed_lines and removed_words."""

    @F.arrow_udf("text string, removed_lines int, removed_words int")
    def clean(texts: pa.Array, partners: pa.Array, held: pa.Array) -> pa.Array:
        done = []
        for text, others, runs in zip(texts, partners, held, strict=True):
            value = text.as_py()
            done.append((value, 0, 0) if value is None or not others.is_valid else without_repeats(value, others.as_py(), set(runs.as_py()), block_words))
        kinds = (("text", pa.string()), ("removed_lines", pa.int32()), ("removed_words", pa.int32()))
        return pa.StructArray.from_arrays([pa.array([row[k] for row in done], kind) for k, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])

    partners = _partners(stored(_line_sequences(docs, id_col, text_col, block_words), "document_lines"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(partners, F.col("row")[id_col] == partners["id"], "left")
    return joined.select("row", clean(F.col("row")[text_col], "partners", "held").alias("cleaned"))


def remove_repeated_lines(docs: DataFrame, block_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every block of lines deleted that an earlier document holds.

    Documents are ordered by id; the earliest keeps its lines, and a full copy
    is left with an empty text.  Blocks of fewer than ``block_words`` words
    stay, since such phrases also recur by chance or by form.  All columns are
    kept.  Null texts and rows without id are returned unchanged; rows that
    repeat an id are not compared with each other.
    """
    cleaned = _cleaned(docs, id_col, text_col, block_words)
    return cleaned.select(*[F.col("cleaned.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_line_report(docs: DataFrame, block_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, removed_lines, removed_words and remaining text of every row of ``docs``."""
    cleaned = _cleaned(docs, id_col, text_col, block_words)
    return cleaned.select(F.col("row")[id_col].alias(id_col), "cleaned.removed_lines", "cleaned.removed_words", "cleaned.text")
