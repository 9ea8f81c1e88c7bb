from random import Random

from facetflow.llm import toxicity
from facetflow.llm.shipping import ship_package
from facetflow.llm.toxicity import BIAS, PATTERNS, Lexicon, count_matches
from tests.llm.rows import documents, odd_documents, prose

LEXICON = Lexicon({"idiot": "insult", "kill": "threat"})


def matches(text):
    counts = count_matches(text, LEXICON, LEXICON.automaton())
    return {pattern: n for pattern, n in zip(PATTERNS, counts, strict=True) if n}


def test_context_of_a_match():
    # kind, target, negation and report near it
    assert matches("You idiot.") == {("insult", True, False, False): 1}
    assert matches("They never called him an idiot.") == {("insult", False, False, True): 1}
    assert matches("He is not an idiot") == {("insult", True, True, False): 1}
    assert matches("Not now. Idiots! I will kill you") == {("insult", False, False, False): 1, ("threat", False, False, False): 1}
    assert matches("nonidiot, skilled") == {}
    assert matches("idiot idiot") == {("insult", False, False, False): 2}


def test_given_weights_stand_without_labels(spark):
    ship_package(spark)
    docs = documents(spark, ["You idiot!", "She said he is not an idiot", prose(1, 50), None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert abs(model.weights[-1] - BIAS) < 1e-6
    scores = [r["score"] for r in docs.orderBy("doc_id").select(model.score(docs.text).alias("score")).collect()]
    assert scores[0] > 0.7 > scores[1] > scores[2] == scores[3]


def test_learned_words_find_held_out_documents(spark):
    ship_package(spark)
    rng = Random(4)

    def text(k, toxic):
        words = prose(1000 + k, 60).split()
        if toxic:  # an invented insult with varying endings
            words[rng.randrange(60)] = "zorgl" + rng.choice(["", "en", "um", "ix"])
        return " ".join(words)

    texts = [text(k, k % 5 == 0) for k in range(300)]
    texts += [texts[1]] * 60  # many labelled copies must not teach their own words
    docs = documents(spark, texts)
    toxic = lambda k: int(k % 5 == 0 if k < 300 else 1)
    labels = spark.createDataFrame([(k, toxic(k), "t") for k in range(len(texts)) if k % 3], "doc_id long, toxic int, text string")
    model = toxicity.train_toxicity(docs, labels)
    assert "zorgl" in model.lexicon.stems
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", model.score(docs.text).alias("score")).collect()}
    held_out = [k for k in range(2, 300) if k % 3 == 0]
    assert all((scores[k] >= 0.7) == (k % 5 == 0) for k in held_out)


def test_odd_rows(spark):
    ship_package(spark)
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(2, None), (None, 1), (4, 0), (99, 1)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert toxicity.drop_toxic(docs.where("false"), labels).count() == 0
