"""Find near-duplicate documents by SimHash and covering hash tables.

A document's 64-bit fingerprint sums up its word shingles; near copies differ
in few bits.  Covering masks find every pair within ``radius`` bits: each bit
position gets a non-zero vector of ``radius + 1`` bits, and each mask keeps
the positions whose vector has an odd product with one non-zero vector.  Any
``radius`` positions are orthogonal to some vector, so its mask hides all of
them and the pair falls into one bucket of that table.

Buckets only select candidates; large ones are never expanded into pairs.
Two fingerprints differ in at most 2r bits exactly if some fingerprint lies
within r bits of both, so candidates meet at these neighbours, of which each
has a fixed number, and connected components follow from those links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import stored
from facetflow.operators.graph import connected_components

BITS = 64


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """Fingerprint of a text's word shingles, repeats included; 0 without words.

    A-Z is lower-cased and words are split at ASCII white space.  A bit is set
    if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and the fingerprint (as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, fingerprint long"
    return source.mapInArrow(hashed, schema).withColumnRenamed("id", id_col)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any given ``radius`` bit positions."""
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [vectors[bit % len(vectors)] for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (of_bit[bit] & v).bit_count() % 2) for v in vectors]


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all of ``distinct.fingerprint`` at most ``max_bits`` apart.

    Every fingerprint within reach of another is linked to it directly or
    through others; no link joins fingerprints further apart.  ``max_bits``
    must be even, so that such pairs meet halfway.
    """
    if max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    tables = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key")) for k, m in enumerate(covering_masks(max_bits))])
    entries = distinct.select("fingerprint", F.inline(tables))
    shared = (
        entries.groupBy("mask", "key")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low != high")
    )
    candidates = entries.join(shared.select("mask", "key"), ["mask", "key"], "left_semi").select("fingerprint").distinct()
    near = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    meeting = candidates.select("fingerprint", F.explode(F.array(*[F.lit(signed(x)) for x in near])).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")
    )
    # At most len(near) fingerprints can meet at one point.
    groups = meeting.groupBy("point").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    links = groups.select(F.array_min("members").alias("src"), F.explode("members").alias("dst"))
    return links.where("src != dst").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns the id column, fingerprint (16 hex digits) and component_id, the
    smallest id in the group that links of at most ``max_bits`` differing bits
    connect.  Texts that are null or have no words share the fingerprint zero
    and so one group.  Repeated rows are returned as often as they occur; an
    empty table gives an empty result; other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "id"), "fingerprints")
    first = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    links = stored(near_fingerprints(first, max_bits), "fingerprint_links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(ends, links)
    linked = groups.join(first, groups.node == first.fingerprint).select("fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    group_of = first.join(linked.join(smallest, "component").select("fingerprint", "group_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return rows.join(group_of, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each near-duplicate group.

    All columns are kept.  Of rows that repeat an id and text one stays.  A row
    without id can't be told from others of its group and stays.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    copies = groups.where(F.col(f"`{id_col}`") != F.col("component_id")).select(F.col(f"`{id_col}`").alias("copy_id"))
    return docs.join(copies, docs[id_col] == copies["copy_id"], "left_anti").dropDuplicates([id_col, text_col])
