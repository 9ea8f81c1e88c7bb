"""Score texts by how often their words occur in a training corpus.

Word counts cover the whole corpus.  The most frequent words, a fixed number
at most, are sent to all workers and account for nearly all tokens; the rare
ones are looked up by a join, so the scores are exact for any vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import small_batches, stored

#: Words whose counts every worker holds at most.
SHARED_WORDS = 300_000
#: Distinct words that a task counts before it passes them on.
_COUNTED_TOGETHER = 1_000_000


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over every whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        packed = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(split_words(text))
                if len(seen) > _COUNTED_TOGETHER:
                    yield packed()
                    seen.clear()
        yield packed()

    source = texts.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return source.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_shared(counts: DataFrame, most: int = SHARED_WORDS) -> int:
    """The smallest power of two such that at most ``most`` rows have an n as high."""
    sizes = {int(r["power"]): r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()}
    shared, power = 0, max(sizes, default=0) + 1
    while power > 0 and shared + sizes.get(power - 1, 0) <= most:
        power -= 1
        shared += sizes.get(power, 0)
    return 2**power


def word_scores(docs: DataFrame, training: Column, extra: dict[str, Column] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under word frequencies smoothed by one.

    The rows for which ``training`` holds are the corpus.  Every text has one
    more token, its end.  Returns the id column, the ``extra`` columns,
    n_tokens, n_known (tokens that the corpus has), train_tokens and
    base_score.  A null text counts as empty; repeated rows count and are
    scored as often as they occur.
    """
    corpus = docs.where(training)
    with small_batches(docs.sparkSession):
        counts = stored(word_counts(corpus, text_col), "word_counts")
    ends = corpus.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, vocabulary = total + ends, distinct + (ends > 0)
    least = least_shared(counts)
    shared = docs.sparkSession.sparkContext.broadcast({r["word"].encode(): r["n"] for r in counts.where(F.col("n") >= least).toLocalIterator()})

    @F.arrow_udf("n_tokens long, n_known long, log_sum double, rare array<string>")
    def look_up(texts: pa.Array) -> pa.Array:
        count = shared.value.get
        columns: tuple[list, ...] = ([], [], [], [])
        for text in texts.to_pylist():
            words = split_words(text)
            known = [n for n in map(count, words) if n]
            rare = [w.decode() for w in words if w not in shared.value] if len(known) < len(words) else []
            for column, value in zip(columns, (len(words) + 1, len(known) + (ends > 0), math.log10(ends + 1) + sum(map(math.log10, [n + 1 for n in known])), rare), strict=True):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["n_tokens", "n_known", "log_sum", "rare"])

    extra = extra or {}
    looked_up = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(f"`{id_col}`"), *[c.alias(name) for name, c in extra.items()], look_up(F.col(f"`{text_col}`").cast("string")).alias("_found")
    )
    with small_batches(docs.sparkSession):
        rows = stored(looked_up, "word_scores")
    rare = rows.select("_row", F.explode("_found.rare").alias("word")).join(counts.where(F.col("n") < least), "word")
    added = rare.groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_log_sum"))
    each = math.log10(train_tokens + vocabulary + 1)
    return rows.join(added, "_row", "left").select(
        F.col(f"`{id_col}`"), *extra, "_found.n_tokens", (F.col("_found.n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_found.log_sum") + F.coalesce("_log_sum", F.lit(0.0)) - F.col("_found.n_tokens") * each).alias("base_score"),
    )
