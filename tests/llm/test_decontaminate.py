import re
from random import Random

from facetflow.llm import decontaminate
from facetflow.llm.shipping import ship_package
from tests.llm.rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower().decode())


def plain_overlap(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        wanted = words_of(item)
        n = min(window, len(wanted))
        runs = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
        for k in range(len(words) - n + 1 if n else 0):
            if tuple(words[k : k + n]) in runs:
                hit.update(range(k, k + n))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force(spark):
    ship_package(spark)
    rng = Random(8)
    items = [(k, prose(100 + k, 30)) for k in range(8)] + [(8, "short item here"), (9, "Word"), (10, ""), (11, None), (None, prose(200, 20)), (12, prose(100, 30))]
    texts = [None, "", "word", "a short ITEM here, and Word!"]
    for k in range(40):
        item = words_of(rng.choice(items[:8])[1])
        start, length = rng.randint(0, 15), rng.randint(8, 15)
        texts.append(prose(k, rng.randint(0, 30)) + " " + ", ".join(item[start : start + length]) + "\n" + prose(50 + k, rng.randint(0, 30)))
    texts.append(prose(200, 20))
    benchmark = spark.createDataFrame([(i, t, "other") for i, t in items], "item_id long, text string, gram string")
    docs = documents(spark, texts)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.benchmark_overlap(docs, benchmark).collect()}
    assert found == {k: plain_overlap(t, items, 10) for k, t in enumerate(texts)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, (_, n, _) in found.items() if not n}


def test_odd_rows_and_empty_tables(spark):
    ship_package(spark)
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, prose(2, 80))], "item_id long, text string")
    found = decontaminate.benchmark_overlap(docs, benchmark).collect()
    assert len(found) == docs.count()
    assert sorted(r["doc_id"] for r in found if r["contaminated"]) == [5, 5, 6]
    assert not decontaminate.benchmark_overlap(docs, benchmark.where("false")).where("contaminated").count()
    assert decontaminate.benchmark_overlap(docs.where("false"), benchmark).count() == 0
