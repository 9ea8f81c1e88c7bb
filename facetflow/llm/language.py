"""Identify languages in two steps: the family first, then the language in it.

A text is described by how often its byte pairs and triples occur.  Linear
support vector machines tell each pair of families apart, and within a family
each pair of its languages, so that close relatives are compared only with one
another.  All machines are trained on labelled documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.llm.tables import stored

#: Families of languages by code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "bn", "ur", "mr", "ne", "gu", "pa"),
}
UNKNOWN = "und"
FEATURES = 2048
_CHUNK_BYTES = 1 << 20


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples, without digits, case and marks."""
    counts = np.zeros(FEATURES)
    data = np.frombuffer(b" " + text.lower().encode() + b" ", dtype=np.uint8)
    for at in range(0, len(data), _CHUNK_BYTES):
        part = data[at : at + _CHUNK_BYTES + 2]
        letters = np.where((part >= 128) | ((part >= 97) & (part <= 122)), part, 32).astype(np.uint32)
        pairs = letters[:-1] * 251 + letters[1:]
        triples = pairs[:-1] * 241 + letters[2:]
        for grams in (pairs, triples + 1):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum()))


@dataclass(frozen=True)
class Vote:
    """Pairwise machines over ``names``: (i, j, weights, bias), positive for j."""

    names: tuple[str, ...]
    machines: tuple[tuple[int, int, np.ndarray, float], ...]

    def pick(self, features: np.ndarray) -> tuple[str, float]:
        """The name with most won comparisons, margins breaking ties, and its chance."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        wins, margins = np.zeros(len(self.names)), np.zeros(len(self.names))
        for i, j, weights, bias in self.machines:
            margin = float(weights @ features + bias)
            wins[j if margin > 0 else i] += 1
            margins[[i, j]] += (-margin, margin)
        best = int(np.lexsort((margins, wins))[-1])
        against = min(abs(float(w @ features + b)) if (best in (i, j)) else np.inf for i, j, w, b in self.machines)
        return self.names[best], 1 / (1 + np.exp(-min(2 * against, 30.0)))


@dataclass(frozen=True)
class LanguageModel:
    families: Vote
    languages: Mapping[str, Vote]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and certainty; ``und`` and 0 for a text without a letter."""
        if not text or not self.families.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        features = text_features(text)
        family, family_chance = self.families.pick(features)
        language, chance = self.languages[family].pick(features)
        return language, family_chance * chance


def _family(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language.lower().split("-")[0] in members), language)


def _machines(examples: DataFrame, label: str, names: list[str]) -> Vote:
    """One linear support vector machine for each pair of ``names`` in the column ``label``."""
    machines = []
    for i, j in combinations(range(len(names)), 2):
        pair = examples.where(F.col(label).isin(names[i], names[j])).select("features", (F.col(label) == names[j]).cast("double").alias("label"))
        fitted = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        machines.append((i, j, fitted.coefficients.toArray(), float(fitted.intercept)))
    return Vote(tuple(names), tuple(machines))


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return describe(text)


def train_language_model(labelled: DataFrame, sample_rows: int = 1000, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from about ``sample_rows`` documents of each language in ``labelled``.

    The sample is drawn by the ids' hashes.  Rows without text or language
    teach nothing; without any others every text is ``und``.
    """
    usable = labelled.select(F.xxhash64(f"`{id_col}`").alias("pick"), F.col(f"`{lang_col}`").alias("language"), F.col(f"`{text_col}`").alias("text"))
    sizes = {r["language"]: r["count"] for r in usable.where("language is not null").groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel(Vote((), ()), {})
    share = F.create_map(*[F.lit(x) for language, n in sizes.items() for x in (language, sample_rows / n)])[F.col("language")]
    drawn = usable.where(F.pmod("pick", F.lit(1 << 20)) < share * (1 << 20)).where(r"text rlike '\\p{L}'")
    sample = stored(drawn.select("language", "text"), "language_sample")
    members: dict[str, list[str]] = defaultdict(list)
    for row in sample.select("language").distinct().orderBy("language").collect():
        members[_family(row["language"])].append(row["language"])
    if not members:
        return LanguageModel(Vote((), ()), {})
    family = F.create_map(*[F.lit(x) for name, own in members.items() for language in own for x in (language, name)])[F.col("language")]
    examples = sample.select("language", family.alias("family"), array_to_vector(_features(F.col("text"))).alias("features")).cache()
    try:
        return LanguageModel(_machines(examples, "family", sorted(members)), {name: _machines(examples, "language", own) for name, own in members.items()})
    finally:
        examples.unpersist()


def identify_languages(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score (0 to 1) for a text column, of any length."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.identify(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return identify(text)
