"""Filter documents by quality rules, cheapest rejection first.

Rules are SQL conditions that reject a document.  Each rule is timed on a
small sample and its share of rejected documents counted; the rules then form
one CASE expression ordered by rejections per second, so a document meets the
costly rules only if all cheaper ones let it pass.  The order affects the run
time, never the verdict.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import drawn, stored

#: What each rule rejects, over the columns of ``text_measures``.
RULES = {
    "more than one symbol in ten words": "10 * n_symbols > n_words",
    "words too short or too long on average": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "mostly capital letters": r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')",
    "half of the words without a letter": r"2 * size(filter(words, w -> w rlike '\\p{L}')) < n_words",
    "few distinct words": "10 * size(array_distinct(words)) < n_words",
    "half of the lines repeated": "2 * n_dup_lines > size(lines)",
}


#: Steps from a text to its counts; each is computed once and may use those before it.
_STEPS = {
    "words": r"regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0)",
    "runs": "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, k) -> xxhash64(w, words[k + 1], words[k + 2]))",
    # Sorted by run, equal runs are neighbours; most texts repeat none and skip the sort.
    "ordered": "if(size(array_distinct(runs)) = size(runs), array(), sort_array(transform(runs, (r, k) -> struct(r as run, k as at))))",
    "again": "filter(ordered, (r, k) -> get(ordered, k - 1).run <=> r.run or get(ordered, k + 1).run <=> r.run)",
    "lines": r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')",
}
MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": "size(array_distinct(flatten(transform(again, r -> array(r.at, r.at + 1, r.at + 2)))))",
}


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text, which quality rules may refer to.

    Words are separated by ASCII white space.  Returns the id column as id,
    text, words, lines (those with a word) and the counts n_words, word_chars
    (characters in words), n_symbols (any of ``#*$%&|<>``), n_dup_lines (lines
    equal to an earlier one) and n_repeat_words (words in three-word runs that
    occur twice or more).  A null text counts as empty.
    """
    measured = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    for name, step in _STEPS.items():
        measured = measured.withColumn(name, F.expr(step))
    return measured.select("id", "text", "words", "lines", *[F.expr(m).cast("long").alias(name) for name, m in MEASURES.items()])


def order_rules(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """The rules' conditions by rejected rows per second on ``sample``, highest first."""
    rejections = {}
    sample.agg(F.count("text")).collect()  # so that the first rule isn't timed with the first read
    for condition in rules.values():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        rejections[condition] = rejected / (time.perf_counter() - began)
    return sorted(rejections, key=rejections.get, reverse=True)


def judge_quality(
    docs: DataFrame, always: str = "false", rules: Mapping[str, str] = RULES, sample_rows: int = 2000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measure every document and say whether it is kept.

    ``always`` is a condition that rejects before any rule, reported as
    base_failed.  The rules are ordered on about ``sample_rows`` documents.
    Returns the id column, the counts of ``text_measures``,
    base_failed and kept.  A condition that is null rejects nothing; repeated
    rows are judged alike; other columns are ignored.
    """
    measured = text_measures(docs, id_col, text_col)
    verdict = F.when(F.col("base_failed"), False)
    sample = text_measures(drawn(docs.select(id_col, text_col), sample_rows), id_col, text_col)
    for condition in order_rules(stored(sample, "quality_sample"), rules):
        verdict = verdict.when(F.expr(condition), False)
    judged = measured.withColumn("base_failed", F.coalesce(F.expr(always), F.lit(False))).withColumn("kept", verdict.otherwise(True))
    return judged.select(F.col("id").alias(id_col), *MEASURES, "base_failed", "kept")
