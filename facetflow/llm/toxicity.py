"""Score documents for toxicity by matching clauses against a weighted grammar.

Small transducers read a clause word by word: two report insults and threats,
three others know whether a target, a negation or reported speech is near.
They run composed, so every insult or threat comes out with its context, and
each such context has its own weight: "you idiot" is not "she never called him
an idiot".  Insults are given word beginnings plus those that labelled
documents teach; the weights start from given values and are refitted to the
labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"

#: Beginnings of words that insult or threaten, in English, German, French and Spanish.
STEMS = {
    INSULT: ("idiot", "moron", "imbecil", "stupid", "loser", "scum", "worthless", "trottel", "abschaum", "versager", "imbécil", "crétin", "abruti", "estúpid", "cobarde"),
    THREAT: ("kill", "murder", "strangl", "töte", "ermord", "tuerai", "étrangl", "mataré", "matarte"),
}
#: Whole words that make up the context of an insult or a threat.
CONTEXT = {
    TARGET: ("you", "your", "he", "she", "they", "du", "dich", "dir", "ihr", "er", "tu", "toi", "vous", "il", "elle", "tú", "te", "usted", "él", "ella"),
    NEGATION: ("not", "never", "no", "isn't", "aren't", "nicht", "nie", "kein", "keine", "pas", "jamais", "nunca", "jamás"),
    REPORT: ("said", "says", "called", "wrote", "quoted", "sagte", "nannte", "schrieb", "dit", "appelé", "écrit", "dijo", "llamó", "escribió"),
}
#: How many words later each context still counts.
REACH = {TARGET: 4, NEGATION: 3, REPORT: 6}
#: Log-odds that one match adds before refitting, and what its context adds to it.
MATCH_WEIGHT, CONTEXT_WEIGHT, BIAS = 5.0, {TARGET: 1.0, NEGATION: -2.0, REPORT: -2.0}, -3.0

PATTERNS = list(product((INSULT, THREAT), *[(False, True)] * len(REACH)))
_CLAUSE_END = re.compile(r"[.!?;\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@lru_cache(maxsize=None)
def _step(state: tuple[int, ...], tag: str | None) -> tuple[int, ...]:
    """The composed transducers' states after a word: for each context, how far it still reaches."""
    return tuple(reach + 1 if tag == kind else max(0, left - 1) for left, (kind, reach) in zip(state, REACH.items(), strict=True))


def clause_matches(tags: Iterable[str | None]) -> Iterator[tuple[str, bool, bool, bool]]:
    """Every insult and threat of a clause, and whether target, negation and report are near."""
    state = (0,) * len(REACH)
    for tag in tags:
        state = _step(state, tag)
        if tag in STEMS:
            yield tag, *(left > 0 for left in state)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings by kind; the automaton finds them anywhere in a text."""

    stems: dict[str, str]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem in self.stems:
            found.add_word(stem, len(stem))
        found.make_automaton()
        return found

    def tag(self, word: str) -> str | None:
        for kind, words in CONTEXT.items():
            if word in words:
                return kind
        return next((self.stems[word[:n]] for n in range(len(word), 0, -1) if word[:n] in self.stems), None)


def count_matches(text: str, lexicon: Lexicon, automaton: ahocorasick.Automaton) -> list[int]:
    """How often each of ``PATTERNS`` matches in a whole text."""
    text = text.lower()
    counts: Counter[tuple] = Counter()
    read = 0
    for last, length in automaton.iter(text) if lexicon.stems else ():
        start = last - length + 1
        if start < read or (start and text[start - 1].isalpha()):
            continue
        begin = max(read, *(text.rfind(mark, 0, start) + 1 for mark in ".!?;\n"))
        end = _CLAUSE_END.search(text, last)
        read = end.start() if end else len(text)
        counts.update(clause_matches(lexicon.tag(w) for w in _WORD.findall(text, begin, read)))
    return [counts[p] for p in PATTERNS]


def pattern_counts(text: Column, lexicon: Lexicon) -> Column:
    """Array of the number of matches of each pattern."""

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        automaton = lexicon.automaton()
        return pa.array([count_matches(t or "", lexicon, automaton) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return count(text)


def learning_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """(text, toxic) of at most ``rows`` labelled documents of either label.

    Near copies of a document mostly have the same two smallest hashes of
    longer words; one of them is enough to learn from.
    """
    labelled = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic")).where("id is not null").distinct()
    chosen = [labelled.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(rows) for value in (0, 1)]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.lower(F.col(f"`{text_col}`").cast("string")).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")  # at most 2 * rows ids
    smallest = F.expr(r"slice(sort_array(transform(regexp_extract_all(text, '\\p{L}{7,}', 0), w -> xxhash64(w))), 1, 2)")
    return sample.withColumn("copies", F.when(F.size(smallest) == 2, smallest.cast("string")).otherwise(F.col("text"))).dropDuplicates(["copies", "toxic"]).select("text", "toxic")


def _stem_counts(texts: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """(stem, documents): in how many texts each word beginning of 4 to 10 letters occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                stems = {word[:n] for word in set(_WORD.findall(text)) for n in range(4, min(10, len(word)) + 1)}
                seen.update(stems if wanted is None else stems & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["stem", "documents"])

    return texts.select("text").mapInArrow(count, "stem string, documents long").groupBy("stem").agg(F.sum("documents").alias("documents"))


def learn_stems(sample: DataFrame, least_documents: int = 4) -> list[str]:
    """Word beginnings that toxic documents of ``sample`` (text, toxic) have and others lack.

    A stem needs evidence beyond what chance gives the best of all stems.  Of
    stems that begin one another only the most telling one is returned.
    """
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    toxic = {r["stem"]: r["documents"] for r in _stem_counts(sample.where("toxic = 1"), None).where(F.col("documents") >= least_documents).collect()}
    other = {r["stem"]: r["documents"] for r in _stem_counts(sample.where("toxic = 0"), frozenset(toxic)).collect()}
    share = sizes[1] / (sizes[0] + sizes[1])

    def evidence(stem: str) -> float:
        a, b = toxic[stem], other.get(stem, 0)
        return a * np.log(a / (a + b) / share) + (b * np.log(b / (a + b) / (1 - share)) if b else 0.0)

    telling = {s: evidence(s) for s, a in toxic.items() if a / sizes[1] > 100 * other.get(s, 0) / sizes[0]}
    chance = np.log(len(toxic) + 1) + 2
    chosen: list[str] = []
    for stem in sorted((s for s, e in telling.items() if e > chance), key=lambda s: (-telling[s], -len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return chosen


def fit_weights(counts: np.ndarray, toxic: np.ndarray, pull: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Log-odds weights of the patterns, and the bias, drawn to their given values where data are few."""
    given = np.asarray([MATCH_WEIGHT + sum(CONTEXT_WEIGHT[kind] for kind, near in zip(REACH, pattern[1:], strict=True) if near) for pattern in PATTERNS] + [BIAS])
    x = np.column_stack([np.log2(1 + counts), np.ones(len(counts))])
    weights = given.copy()
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - chance) - pull * (weights - given)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + pull * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is toxic; a null text counts as empty."""
        weights = np.asarray(self.weights)

        @F.arrow_udf("double")
        def chance(counts: pa.Array) -> pa.Array:
            table = np.asarray(counts.flatten()).reshape(-1, len(PATTERNS))
            return pa.array(1 / (1 + np.exp(-(np.log2(1 + table) @ weights[:-1] + weights[-1]))))

        return chance(pattern_counts(text, self.lexicon))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 5000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn insults and weights from at most ``sample_rows`` documents of either label.

    ``labels`` has the id column and 0 or 1.  Without usable labels the given
    stems and weights stand.
    """
    sample = learning_sample(docs, labels, sample_rows, id_col, text_col, label_col).cache()
    try:
        given = {stem: kind for kind, stems in STEMS.items() for stem in stems}
        lexicon = Lexicon({**dict.fromkeys(learn_stems(sample), INSULT), **given})
        rows = sample.select(pattern_counts(F.col("text"), lexicon).alias("counts"), "toxic").collect()
    finally:
        sample.unpersist()
    counts = np.asarray([r["counts"] for r in rows], dtype=float).reshape(-1, len(PATTERNS))
    return ToxicityModel(lexicon, tuple(fit_weights(counts, np.asarray([r["toxic"] for r in rows], dtype=float))))


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose score reaches ``reject_from``; all columns are kept."""
    model = train_toxicity(docs, labels, id_col=id_col, text_col=text_col)
    return docs.where(model.score(F.col(f"`{text_col}`").cast("string")) < reject_from)
