from pyspark.sql import functions as F

import corpus_pipeline
from facetflow.llm.tables import stored
from tests.llm.rows import odd_documents, prose


def test_each_stage_takes_effect(spark, tmp_path):
    passage = prose(70, 60).rstrip(".") + "."
    texts = [prose(1, 100) + " " + passage, prose(2, 90) + " " + passage, prose(1, 100) + " " + passage, "You idiot, you stupid moron!", prose(3, 50) + " " + prose(90, 20), prose(4, 80)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(90, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(90, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "test_stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"]: r for r in docs.collect()}
    assert set(left["toxicity"]) == {0, 1, 2, 4, 5}
    assert left["line_dedup"][1]["text"].strip() == prose(2, 90) and left["line_dedup"][2]["text"] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in left["line_dedup"].values())
    assert set(left["near_dedup"]) == {0, 1, 2, 4, 5}
    assert set(left["decontamination"]) == {0, 1, 2, 5}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2, 5}


def test_stages_bear_odd_rows(spark, tmp_path):
    docs = odd_documents(spark).withColumn("n_chars", F.length("text"))
    spark.createDataFrame([(5, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for start in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            start = stored(stage(spark, start, str(tmp_path)), "test_stage")
            start.count()

