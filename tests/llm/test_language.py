from random import Random

from pyspark.sql import functions as F

from facetflow.llm import language
from facetflow.llm.shipping import ship_package
from tests.llm.rows import odd_documents

SYLLABLES = {"en": ("th", "ing", "er", "on", "wh"), "de": ("sch", "ein", "ung", "ö", "pf"), "fr": ("eau", "é", "que", "oi", "ç"), "es": ("ción", "ñ", "ado", "ue", "rr")}


def text(lang, seed, words=30):
    rng = Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy(spark):
    ship_package(spark)
    rows = [(k, text(lang, k), lang if k % 7 else None) for k in range(400) for lang in [list(SYLLABLES)[k % 4]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 5 != 0"), sample_rows=50)
    assert set(model.languages) == {"germanic", "romance"}
    found = docs.where("doc_id % 5 = 0").select("doc_id", language.identify_languages(F.col("text"), model).alias("f")).collect()
    right = sum(r["f"]["lang_pred"] == list(SYLLABLES)[r["doc_id"] % 4] for r in found)
    assert right >= 0.95 * len(found) and all(0 <= r["f"]["score"] <= 1 for r in found)


def test_texts_without_letters_and_without_training(spark):
    ship_package(spark)
    docs = odd_documents(spark)
    untrained = language.train_language_model(docs.where("false"))
    one = language.train_language_model(docs)
    for model, expected in ((untrained, {"und"}), (one, {"und", "en"})):
        rows = docs.select("doc_id", language.identify_languages(F.col("text"), model).alias("f")).collect()
        assert {r["f"]["lang_pred"] for r in rows} == expected
        assert all(r["f"]["lang_pred"] == "und" for r in rows if r["doc_id"] in (1, 2, 3))


def test_long_texts_are_read_to_the_end():
    assert (language.text_features("a b " * 700_000 + "xyz" * 500_000) != language.text_features("a b " * 700_000)).any()
