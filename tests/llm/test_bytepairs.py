import base64
import os
import random

import pytest
import regex
from pyspark.sql import functions as F

from facetflow.llm import bytepairs
from facetflow.llm.shipping import ship_package
from tests.llm.rows import odd_documents, prose


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file):
    with open(rank_file, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    with open(rank_file, "rb") as file:
        return bytepairs.BytePairs(file.read())


def merged(text, ranks):
    """Join the lowest-ranked neighbours of every match until none is known."""
    ids = []
    for piece in regex.findall(bytepairs.SPLIT_PATTERN, text):
        parts = [bytes([b]) for b in piece.encode()]
        while len(parts) > 1:
            rank, at = min((ranks.get(parts[k] + parts[k + 1], 1 << 40), k) for k in range(len(parts) - 1))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        ids += [ranks[p] for p in parts]
    return ids


def test_ids_equal_plain_merging_and_bytes_come_back(spark, rank_file, ranks):
    ship_package(spark)
    docs = odd_documents(spark).where("doc_id is null or doc_id <> 4")
    ids = bytepairs.encode_text(spark, F.col("text"), rank_file)
    rows = docs.withColumn("ids", ids).withColumn("bytes", bytepairs.decode_ids(spark, F.col("ids"), rank_file)).collect()
    assert len(rows) == 8
    for row in rows:
        assert row["ids"] == merged(row["text"] or "", ranks)
        assert bytes(row["bytes"]) == (row["text"] or "").encode()


@pytest.mark.parametrize("seed", range(6))
def test_parts_of_long_texts_give_the_ids_of_the_whole(vocabulary, seed):
    rng = random.Random(seed)
    pieces = ("word", " ", "  ", "\n", " \n ", "'s", "'ll", "123", "é", "字", "\x1c", "\x85", "　", "!?", "<|endoftext|>", " " * 60, "x" * 70, "\t" * 45 + "y")
    text = "".join(rng.choices(pieces, k=3000))
    whole = vocabulary.split.encode_ordinary(text)
    for part in (1, 7, 40, 1000):
        assert vocabulary.encode(text, part) == whole


@pytest.mark.parametrize("text", [" " * 2_000_000, " \n" * 1_000_000 + "end", "a" * 2_000_000, prose(8, 50_000) + "\t" * 1_500_000])
def test_very_long_runs(vocabulary, text):
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_no_documents(spark, rank_file):
    docs = odd_documents(spark).where("false")
    assert docs.select(bytepairs.encode_text(spark, F.col("text"), rank_file)).count() == 0
