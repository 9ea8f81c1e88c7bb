import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from facetflow.llm import contexttree, wordscores
from facetflow.llm.contexttree import byte_runs
from facetflow.llm.shipping import ship_package
from tests.llm.rows import documents, odd_documents, prose

TEXTS = [b"banana", b"", b"bandana and", "né".encode()]


def plain_runs(texts, depth):
    padded = [b"\xff" * depth + t + b"\xff" for t in texts]
    return [int.from_bytes(p[k - depth : k + 1], "big") for p in padded for k in range(depth, len(p))]


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_runs_of_bytes(depth):
    runs, begins = byte_runs(TEXTS, depth)
    assert runs.tolist() == plain_runs(TEXTS, depth)
    assert begins.tolist() == [0, 7, 8, 20]


def plain_chance(counts, context, bits):
    """Mixture for a one bit after ``bits``, by recursion over contexts from the definition."""

    def node(c):
        n = [0, 0]
        for (before, byte), times in counts.items():
            if before.endswith(c) and byte[: len(bits)] == bits:
                n[int(byte[len(bits)])] += times
        return n

    def estimate(n):
        return math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.log(math.pi) - math.lgamma(sum(n) + 1)

    def explained(c):
        own = estimate(node(c))
        if len(c) == len(context):
            return own, own
        deeper = sum(explained(d)[0] for d in {b[len(b) - len(c) - 1 :] for b, _ in counts if b.endswith(c)} if sum(node(d)))
        return math.log(0.5) + np.logaddexp(own, deeper), own + math.log(0.5)

    chance, left = 0.0, 1.0
    for depth in range(len(context) + 1):
        c = context[len(context) - depth :]
        n = node(c)
        if not sum(n):
            return last if depth else 0.5
        one = (n[1] + 0.5) / (sum(n) + 1)
        last = chance + left * one
        total, own = explained(c)
        weight = math.exp(own - total)
        chance, left = chance + left * weight * one, left * (1 - weight)
    return last


def chances(spark, runs, counts, asked, depth):
    """Log10 chances of the runs ``asked``, learned from ``runs`` with their counts."""
    rows = [(r, n, n) for r, n in zip(runs, counts, strict=True)] + [(r, 1, 0) for r in asked]
    table = spark.createDataFrame(rows, "run long, n long, learned long").groupBy("run").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
    found = {r["run"]: r["chance"] for r in contexttree.run_chances(table, depth).collect()}
    return [found[r] for r in asked]


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_tree_follows_the_definition(spark, depth):
    ship_package(spark)
    plain = Counter()
    runs = Counter(plain_runs(TEXTS, depth))
    for run, n in runs.items():
        data = run.to_bytes(depth + 1, "big")
        plain[data[:-1], f"{data[-1]:08b}"] += n
    asked = [(context[-depth:], byte) for context in (b"bban", b"\xff" * 4, b"nazn", b"zzzz") for byte in b"adz"]
    expected = []
    for context, byte in asked:
        bits = f"{byte:08b}"
        ones = [plain_chance(plain, context, bits[:k]) for k in range(8)]
        expected.append(sum(math.log10(p if b == "1" else 1 - p) for p, b in zip(ones, bits, strict=True)))
    found = chances(spark, runs.keys(), runs.values(), [int.from_bytes(c + bytes([b]), "big") for c, b in asked], depth)
    assert found == pytest.approx(expected, abs=1e-5)


def test_chances_after_a_context_sum_to_one(spark):
    ship_package(spark)
    runs, counts = np.unique(byte_runs([prose(1, 500).encode()], 3)[0], return_counts=True)
    after = [int.from_bytes(b"ban" + bytes([b]), "big") for b in range(256)]
    assert sum(10**c for c in chances(spark, runs.tolist(), counts.tolist(), after, 3)) == pytest.approx(1, abs=1e-9)


def test_branches_stay_whole(monkeypatch):
    monkeypatch.setattr(contexttree, "_WEIGHTED_TOGETHER", 10)
    branch = np.sort(np.random.default_rng(1).integers(0, 9, 200)).tolist() + [9] * 70
    batches = [pa.RecordBatch.from_pydict({"run": [(b << 8) + 5 for b in branch[k : k + 7]], "n": branch[k : k + 7]}) for k in range(0, len(branch), 7)]
    parts = [n.tolist() for _, n in contexttree._branches(iter(batches), 1)]
    assert sum(parts, []) == branch and len(parts) > 3
    assert all(a[-1] < b[0] for a, b in pairwise(parts))


def tree_scores(docs, training, depth=4):
    model = contexttree.train_context_tree(docs, training, depth)
    scored = model.complete(docs.select("doc_id", model.usual_part(F.col("text")).alias("score")), "score")
    return {r["doc_id"]: r["score"] for r in scored.collect()}


def test_model_predicts_held_out_text(spark):
    ship_package(spark)
    ordinary = prose(99, 100)
    scores = tree_scores(documents(spark, [prose(k, 100) for k in range(60)] + [ordinary, ordinary[::-1]]), F.col("doc_id") < 60)
    assert scores[60] > scores[61]
    assert -scores[60] / len(ordinary) * math.log2(10) < 2.5


def test_random_text_leaves_scores_of_ordinary_text(spark, monkeypatch):
    """However many runs there are, and whether they are shared or joined, contexts keep their length."""
    ship_package(spark)
    texts = [prose(k, 60) for k in range(30)] + ["", None]
    alone = tree_scores(documents(spark, texts), F.col("doc_id") % 5 > 0)
    noise = random.Random(5)
    made_up = ["".join(noise.choices("0123456789+/=-_#%&", k=20_000)) for _ in range(10)]
    monkeypatch.setattr(contexttree, "SHARED_RUNS", 50)
    more = tree_scores(documents(spark, texts + made_up), (F.col("doc_id") % 5 > 0) & (F.col("doc_id") < 32))
    assert {k: more[k] for k in alone} == pytest.approx(alone, rel=1e-6)
    learned = tree_scores(documents(spark, texts + made_up), F.col("doc_id") % 5 > 0)
    assert {k: learned[k] for k in range(30)} == pytest.approx({k: alone[k] for k in range(30)}, rel=0.05)


def test_word_scores_equal_plain_counts(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(wordscores, "SHARED_WORDS", 20)  # most words go through the join
    docs = documents(spark, [prose(k, 50) for k in range(30)] + ["", None, "New words, NEW"]).unionByName(odd_documents(spark).where("doc_id > 0"))
    training = F.coalesce(F.col("doc_id"), F.lit(0)) % 3 != 0
    tokens = [(r["doc_id"], r["text"], [*(r["text"] or "").encode().lower().split(), None]) for r in docs.collect()]
    counts = Counter(w for i, _, words in tokens if i % 3 for w in words)
    total = sum(counts.values())
    expected = sorted((i, len(words), sum(counts[w] > 0 for w in words), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 6)) for i, _, words in tokens)
    found = wordscores.word_scores(docs, training).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected


def test_byte_and_word_scores_share_workers(spark, monkeypatch):
    """Each step that evaluates Python functions keeps workers of its own, with tables of their own."""
    ship_package(spark)
    docs, store, steps = documents(spark, [prose(k, 20) for k in range(5)]), wordscores.stored, {}
    model = contexttree.train_context_tree(docs, F.lit(True), 2)

    def noted(df, purpose, **options):
        steps[purpose] = df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        return store(df, purpose, **options)

    monkeypatch.setattr(wordscores, "stored", noted)
    wordscores.word_scores(docs, F.lit(True), extra={"score": model.usual_part(F.col("text"))})
    assert steps["word_scores"] == 1


def test_no_documents(spark):
    ship_package(spark)
    docs = documents(spark, ["x"])
    assert tree_scores(docs.where("false"), F.lit(True)) == {}
    assert wordscores.word_scores(docs.where("false"), F.lit(True)).count() == 0
    (row,) = wordscores.word_scores(docs, F.lit(False)).collect()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0.0)
    assert tree_scores(docs, F.lit(False)) == {0: pytest.approx(-16 * math.log10(2))}
