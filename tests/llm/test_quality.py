import re
from collections import Counter

from facetflow.llm import quality
from tests.llm.rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    texts = ["a b c a b c", "a a a a", "x\ny\nx\n\n \n \nx ", "#1 <b> $5|", "é\xa0ü \U0001f600", prose(1, 300) + " " + prose(1, 50)]
    docs = documents(spark, texts).unionByName(odd_documents(spark))
    rows = quality.text_measures(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[m] for m in quality.MEASURES) == plain_measures(row["text"])


def test_verdicts_do_not_depend_on_the_order(spark):
    texts = [prose(1, 80), prose(2, 80).upper(), " | ".join(prose(3, 80).split()), "1 2 3 4 " * 20, "same line\n" * 30, "one two", None]
    docs = documents(spark, texts)
    orders = [quality.RULES, dict(reversed(quality.RULES.items()))]
    results = [{r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judge_quality(docs, "n_words < 5", rules).collect()} for rules in orders]
    assert results[0] == results[1]
    assert results[0] == {0: (False, True), 1: (False, False), 2: (False, False), 3: (False, False), 4: (False, False), 5: (True, False), 6: (True, False)}


def test_rules_that_reject_most_per_second_come_first(spark):
    measured = quality.text_measures(documents(spark, [prose(k, 60) for k in range(20)]))
    rules = {"none": "n_words < 0", "all": "n_words > 0"}
    assert quality.order_rules(measured, rules) == ["n_words > 0", "n_words < 0"]


def test_runs_without_python(spark):
    plan = quality.judge_quality(documents(spark, ["a b"]))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_no_documents(spark):
    assert quality.judge_quality(documents(spark, ["x"]).where("false")).count() == 0
