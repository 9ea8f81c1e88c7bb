"""Rank documents for text queries by the words they share.

A document's score for a query depends on how often it holds each query word
(tf) and on one number for its length, the normaliser m.  The index therefore
groups documents by equal m into strata and orders a stratum's postings by tf:
what a word adds to a score is computed once for each tf of a stratum, and the
largest tf of each word bounds every score in it.  Strata are visited from the
highest bound down, until no bound reaches the worst document kept so far.

Documents are dealt to tasks by m.  Each task keeps its best documents for each
query, and Spark merges these short lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.llm.arrays import ranges
from facetflow.llm.tables import stored

#: Queries whose words are sent to all workers together.
QUERIES_TOGETHER = 10_000
#: Postings that a task indexes together, but for a larger single document.
POSTINGS_TOGETHER = 2_000_000

# ASCII letters in lower case, digits and all bytes of other characters; the rest separates words.
_FOLDED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_NO_ID = -(2**63)


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_FOLDED).split()


def count_terms(docs: DataFrame, terms: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's length in words, and how often it holds each of ``terms``.

    Returns doc_id, n, terms (the numbers given to the words that occur) and tfs.
    """
    numbers = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, width = numbers.value.get, len(numbers.value) + 1
        for batch in batches:
            lengths, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = split_terms(text)
                lengths.append(len(words))
                ids = np.array([i for i in map(number, words) if i is not None], dtype=np.int64)
                found.append(ids + row * width)
            keys, tfs = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) * width).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (keys % width, tfs)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    source = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("string"))
    return source.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


@dataclass
class Best:
    """The ``top`` highest scores of one query so far, equal ones by ascending id."""

    top: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        """Lower scores can't enter any more."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[enough]]), np.concatenate([self.ids, ids[enough]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]


class Strata:
    """An index of some documents: strata of equal m, with postings by word and falling tf."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, n_terms: int) -> None:
        self.ids = ids
        normalisers, stratum = np.unique(m, return_inverse=True)
        self.count = len(normalisers)
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-tfs, stratum[doc], terms))
        self.doc, terms, tfs = doc[order], terms[order], tfs[order].astype(np.int64)
        at = stratum[self.doc]
        # One impact for each tf that a stratum has.
        pairs, which = np.unique(at * (int(tfs.max(initial=0)) + 1) + tfs, return_inverse=True)
        per_stratum, tf = np.divmod(pairs, int(tfs.max(initial=0)) + 1)
        self.impact = (1_000_000_000 * tf // (1000 * tf + 20 * normalisers[per_stratum]))[which]
        # A list of postings is one word's in one stratum; its first has the largest tf.
        lists = terms.astype(np.int64) * self.count + at
        self.begins = np.flatnonzero(np.diff(lists, prepend=-1))
        self.ends = np.append(self.begins[1:], len(lists))
        self.stratum = at[self.begins]
        self.of_term = np.searchsorted(terms[self.begins], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents that belong to the best for these words."""
        begins, ends = self.of_term[terms], self.of_term[terms + 1]
        lists, weight = ranges(begins, ends), np.repeat(weights, ends - begins)
        bounds = np.zeros(self.count, np.int64)
        np.add.at(bounds, self.stratum[lists], weight * self.impact[self.begins[lists]])
        order = np.argsort(-bounds, kind="stable")
        seen, together = 0, 8
        while seen < len(order) and bounds[order[seen]] >= best.least:
            visited = np.zeros(self.count, bool)
            visited[order[seen : seen + together]] = True
            visited &= bounds >= best.least
            here = visited[self.stratum[lists]]
            chosen = lists[here]
            postings = ranges(self.begins[chosen], self.ends[chosen])
            added = np.repeat(weight[here], self.ends[chosen] - self.begins[chosen]) * self.impact[postings]
            docs, which = np.unique(self.doc[postings], return_inverse=True)
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, which, added)
            best.add(scores, self.ids[docs])
            seen, together = seen + together, 2 * together


def _indexed(batches: Iterator[pa.RecordBatch], n_terms: int, together: int) -> Iterator[Strata]:
    """Indexes of consecutive documents, each of about ``together`` postings."""
    parts: list[tuple[np.ndarray, ...]] = []
    held = 0
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sizes = batch.column(2).value_lengths().to_numpy()
            parts.append((*(batch.column(k).to_numpy() for k in (0, 1)), sizes, *(batch.column(k).flatten().to_numpy() for k in (2, 3))))
            held += int(sizes.sum())
            if held > together:
                yield Strata(*map(np.concatenate, zip(*parts, strict=True)), n_terms)
                parts, held = [], 0
    if held:
        yield Strata(*map(np.concatenate, zip(*parts, strict=True)), n_terms)


def _search_block(docs: DataFrame, queries: list[tuple[int, str | None]], top: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents for a bounded number of queries, as (query, score, doc_id)."""
    words = [dict.fromkeys(split_terms(text)) for _, text in queries]
    terms = {word: k for k, word in enumerate(dict.fromkeys(word for query in words for word in query))}
    counts = stored(count_terms(docs, terms, id_col, text_col), "term_counts")
    n_docs, n_words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = {r["term"]: r["count"] for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()}
    weight = {k: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for k, df in holders.items()}
    wanted = [np.array([k for word in query if weight.get(k := terms[word])], dtype=np.int64) for query in words]
    shared = docs.sparkSession.sparkContext.broadcast([(number, found, np.array([weight[int(k)] for k in found], dtype=np.int64)) for (number, _), found in zip(queries, wanted, strict=True)])

    together = POSTINGS_TOGETHER

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in shared.value]
        for index in _indexed(batches, len(terms), together):
            for (_, found, weights), kept in zip(shared.value, best, strict=True):
                index.search(found, weights, kept)
        for (number, _, _), kept in zip(shared.value, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept.ids), number)), pa.array(kept.scores), pa.array(kept.ids)], ["query", "score", "doc_id"])

    m = (F.lit(50) + F.expr(f"(50L * n * {n_docs}L) div {n_words}L")).alias("m")
    by_length = counts.where(F.size("terms") > 0).select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), m, "terms", "tfs")
    # Ids part strata that hold a large share of all documents.
    return by_length.repartitionByRange("m", F.xxhash64("doc_id")).mapInArrow(search, "query long, score long, doc_id long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents for each row of ``queries``, with scores above 0.

    A word's weight falls with the share of documents that hold it; what it
    adds rises with its occurrences in the document and falls with the
    document's length.  Returns the query's id column, rank (from 1), the
    document's id (an integer) and score; equal scores stand by ascending id,
    a null id first.

    Null texts and texts without words match nothing and don't count as
    documents.  Repeated documents are ranked once each; a repeated query row
    is answered once each.  Other columns are ignored.
    """
    numbered = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(f"`{query_id_col}`").alias("_id"), F.col(f"`{query_text_col}`").cast("string").alias("_text")), "queries")
    blocks = max(1, math.ceil(numbered.count() / QUERIES_TOGETHER))
    found = []
    for block in range(blocks):
        some = [(r["query"], r["_text"]) for r in numbered.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "_text").collect()]
        found.append(_search_block(docs, some, top, id_col, text_col))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    doc_id = F.nullif("doc_id", F.lit(_NO_ID)).alias(id_col)
    return ranked.join(numbered, "query").select(F.col("_id").alias(query_id_col), "rank", doc_id, "score")
