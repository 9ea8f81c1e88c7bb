import math
import re
from collections import Counter

import pytest

from facetflow.llm import lexical
from facetflow.llm.shipping import ship_package
from tests.llm.rows import documents, odd_documents, prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, queries, top):
    """Every document scored for every query, one by one."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs if terms_of(text)]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(word for _, c in counts for word in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms_of(text)) if w in c)
            scored += [(-score, -(2**63) if doc_id is None else doc_id)] if score > 0 else []
        rows += [(item, rank, None if doc_id == -(2**63) else doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return rows


def answers(found):
    return sorted(map(tuple, found.collect()), key=lambda r: (str(r[0]), r[1]))


@pytest.mark.parametrize("together", [300, 2_000_000])
def test_equals_scoring_every_document(spark, monkeypatch, together):
    monkeypatch.setattr(lexical, "POSTINGS_TOGETHER", together)
    ship_package(spark)
    texts = [prose(k, 5 + k * 7 % 90) for k in range(150)] + [prose(3, 40)] * 30 + ["", None, "Été été café-BAR 3x3"]
    docs = documents(spark, texts)
    queries = [(1, prose(3, 12)), (2, "Café été"), (3, "bake bake ba"), (4, None), (5, "unheard"), (6, prose(40, 200))]
    found = lexical.rank_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), top=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert answers(found) == ranked(list(enumerate(texts)), queries, 20)


def test_odd_rows_and_repeated_queries(spark):
    docs = odd_documents(spark)
    queries = [("a", prose(2, 10)), ("a", prose(2, 10)), (None, "white")]
    found = answers(lexical.rank_documents(docs, spark.createDataFrame(queries, "item_id string, text string"), top=3))
    expected = ranked([(r["doc_id"], r["text"]) for r in docs.collect()], queries, 3)
    assert found == sorted(expected, key=lambda r: (str(r[0]), r[1]))


def test_more_queries_than_are_sent_together(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES_TOGETHER", 2)
    texts = [prose(k, 30) for k in range(20)]
    queries = [(k, prose(k, 5)) for k in range(5)]
    found = lexical.rank_documents(documents(spark, texts), spark.createDataFrame(queries, "item_id long, text string"), top=4)
    assert answers(found) == ranked(list(enumerate(texts)), queries, 4)


def test_empty_tables(spark):
    docs, queries = documents(spark, ["ba ke"]), spark.createDataFrame([(1, "ba")], "item_id long, text string")
    assert lexical.rank_documents(docs.where("false"), queries).count() == 0
    assert lexical.rank_documents(docs, queries.where("false")).count() == 0
