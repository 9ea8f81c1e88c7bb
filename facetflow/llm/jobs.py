"""One runnable job per operator, over a folder of source tables.

Every job takes (spark, source_dir) and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm import alignment, bytepairs, contexttree, decontaminate, language, lexical, linededup, neardup, packing, quality, secrets, toxicity, urlfilter
from facetflow.llm.tables import fold, read_table, stored
from facetflow.llm.wordscores import word_scores


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens placed in gapless training sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, source_dir, "documents"), tokenizer)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return neardup.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item."""
    docs, items = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    found = decontaminate.benchmark_overlap(docs, items, window_words=10)
    listed = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    return linededup.repeated_line_report(read_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it."""
    too_short_or_repetitive = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    return quality.judge_quality(read_table(spark, source_dir, "documents"), always=too_short_or_repetitive)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every crawled page's address is allowed, and by which site rule."""
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    return urlfilter.judge_urls(read_table(spark, source_dir, "pages"), rules)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of credentials in every document, with a digest of those found by format."""
    found = secrets.find_secrets(read_table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    by_format = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *map(count, secrets.FORMATS), F.sha2(listed(by_format), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance of being toxic; a third of the labels is held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from four of five folds of the documents."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the byte model.

    Both learn from six of seven folds of the documents.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    tree = contexttree.train_context_tree(docs, ~held_out)
    scores = word_scores(docs, ~held_out, extra={"held_out": held_out, "score": tree.usual_part(F.col("text"))})
    return tree.complete(scores, "score").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    # Stored in between: tasks that encode and decode at once would keep twice as many Python workers.
    ids = stored(read_table(spark, source_dir, "documents").select("doc_id", bytepairs.encode_text(spark, F.col("text"), ranks).alias("ids")), "token_ids")
    decoded = ids.withColumn("decoded", bytepairs.decode_ids(spark, F.col("ids"), ranks))
    digest = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item, by shared words."""
    return lexical.rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), top=50)


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    # Small row groups: lists of tokens take much more memory than their files show.
    aligned = stored(alignment.align_tokens(read_table(spark, source_dir, "documents"), *files), "aligned_tokens", **{"parquet.block.size": str(8 << 20)})
    return alignment.link_support(aligned, alignment.count_links(aligned))
