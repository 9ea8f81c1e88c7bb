"""Find credentials in documents by format and by how random they look.

Assignments to password-like names, access keys and long hexadecimal strings
are recognized by their format.  Other strings are judged by two character
Markov models, one of random strings and one of ordinary identifiers: a
string whose log-likelihood ratio favours randomness is reported as well.
Both models are trained on labelled samples.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import drawn

#: Formats in reporting order: the pattern and the characters that its last group, or all of it, must have.
FORMATS = {
    "assign": (re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
#: Reported for strings that only the Markov models find.
RANDOM = "random"
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_CHARACTERS = string.ascii_letters + string.digits + "+/_=-."
#: How many observed pairs outweigh the frequencies of single characters.
_PRIOR_PAIRS = 10

Span = tuple[str, int, int]


def formatted_secrets(text: str) -> list[Span]:
    """(kind, start, end) of every match of a format that is long enough."""
    found = []
    for kind, (pattern, characters) in FORMATS.items():
        if (kind == "assign" and ":" not in text and "=" not in text) or (kind == "access" and "AKIA" not in text):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(1) - m.start(1) >= characters]
    return found


def _apart(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Places of strings that overlap none of ``spans``."""
    places = sorted((start, end) for _, start, end in spans)
    starts, reached = [start for start, _ in places], list(accumulate((end for _, end in places), max))
    for m in _STRING.finditer(text):
        begun = bisect_left(starts, m.end())
        if not begun or reached[begun - 1] <= m.start():
            yield m.span()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, random over ordinary, of a character after another."""

    ratios: dict[tuple[str, str], float]

    def score(self, value: str) -> float:
        return sum(map(self.ratios.get, zip(" " + value, value, strict=False), repeat(0.0)))


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(string, is_random) from texts: values found by format, and the strings elsewhere."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings, labels = [], []
            for text in batch.column(0).to_pylist():
                spans = formatted_secrets(text or "")
                values = [FORMATS[kind][0].search(text, start).group(1) for kind, start, _ in spans]
                others = [text[a:b] for a, b in _apart(text or "", spans)]
                strings += values + others
                labels += [True] * len(values) + [False] * len(others)
            yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(labels, pa.bool_())], ["string", "is_random"])

    return docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(collect, "string string, is_random boolean")


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to ``samples`` (string, is_random).

    A pair's chance is drawn to how often its second character occurs at all,
    and that to uniform, so a class without samples is taken as uniform.
    """
    pairs = samples.select("is_random", F.expr("explode(transform(sequence(1, length(string)), k -> substr(concat(' ', string), k, 2)))").alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["count"] for r in pairs.where("length(pair) = 2").groupBy("is_random", "pair").count().collect()}
    first: Counter[tuple[bool, str]] = Counter()
    second: Counter[tuple[bool, str]] = Counter()
    for (label, (a, b)), n in counts.items():
        first[label, a] += n
        second[label, b] += n
    total = {label: sum(n for (own, _), n in second.items() if own == label) for label in (True, False)}

    def chance(label: bool, a: str, b: str) -> float:
        alone = (second[label, b] + 0.5) / (total[label] + 0.5 * len(_CHARACTERS))
        return (counts.get((label, a + b), 0) + _PRIOR_PAIRS * alone) / (first[label, a] + _PRIOR_PAIRS)

    return RandomnessModel({(a, b): math.log(chance(True, a, b) / chance(False, a, b)) for a in " " + _CHARACTERS for b in _CHARACTERS})


def secret_spans(text: Column, model: RandomnessModel, min_ratio: float) -> Column:
    """Array of (kind, start, end), in code points with exclusive ends, ordered by start and kind."""
    order = {kind: k for k, kind in enumerate([*FORMATS, RANDOM])}

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            spans = formatted_secrets(text or "")
            spans += [(RANDOM, start, end) for start, end in _apart(text or "", spans) if model.score(text[start:end]) >= min_ratio]
            found.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(spans, key=lambda s: (s[1], order[s[0]]))])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def find_secrets(
    docs: DataFrame, samples: DataFrame | None = None, sample_rows: int = 5000, min_ratio: float = 15.0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id column and the secrets' spans of every row of ``docs``.

    ``samples`` (string, is_random) trains the models; without it they learn
    from the strings in about ``sample_rows`` documents.  Any string
    of eight characters or more is reported if its log-likelihood ratio
    reaches ``min_ratio``.  Null texts have no spans;
    repeated rows get equal results; other columns are ignored.
    """
    model = train_randomness(labelled_strings(drawn(docs.select(text_col), sample_rows), text_col) if samples is None else samples)
    return docs.select(F.col(f"`{id_col}`"), secret_spans(F.col(f"`{text_col}`").cast("string"), model, min_ratio).alias("spans"))
