import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from facetflow.llm import packing
from facetflow.llm.shipping import ship_package
from facetflow.llm.tables import stored
from tests.llm.rows import documents, odd_documents, prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_sequences(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_every_token_is_placed_once(spark, tokenizer_file):
    ship_package(spark)
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, tokenizer_file, max_tokens=512).collect()
    check_sequences(rows, 512)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc in docs.collect():
        ids = whole_ids(tokenizer, doc["text"])
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = np.asarray(ids[start : start + 512], dtype="<u4")
            expected.append((doc["doc_id"] or -1, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r["doc_id"] or -1, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(expected)


def test_kept_ids_give_back_the_document(spark, tokenizer_file):
    text = prose(4, 300)
    rows = packing.pack_documents(documents(spark, [text]), tokenizer_file, max_tokens=100, keep_ids=True).orderBy("piece").collect()
    assert [i for r in rows for i in r["token_ids"]] == whole_ids(Tokenizer.from_file(tokenizer_file), text)


def test_texts_reach_the_workers_in_small_batches(spark, tokenizer_file, monkeypatch):
    ship_package(spark)
    setting, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)

    def noted(df, purpose):
        seen.append(int(spark.conf.get(setting)))
        return stored(df, purpose)

    monkeypatch.setattr(packing, "stored", noted)
    assert packing.pack_documents(documents(spark, [prose(5, 30)]), tokenizer_file).count() == 1
    assert seen and max(seen) <= 1000
    assert spark.conf.get(setting) == before


def test_no_documents(spark, tokenizer_file):
    assert packing.pack_documents(documents(spark, ["x"]).where("false"), tokenizer_file).count() == 0


@pytest.mark.parametrize(
    "text",
    ["It's we'll THE'RE", "a<|endoftext|>b", "x\x1cy z", "Σίσυφος ΟΔΟΣ", "éa e ́", "don't, stop... 3,14 (ok)!", "İstanbul, ǅ.", "\u00fcber \u00e9l\u00e8ve \u017fo \u00aa \u01c6 \u00df\u0131 \u4f60\u597da \u1e9e e\u0301t\u00e9", "tab\tand wide​space", ""],
)
def test_word_by_word_encoding_equals_whole_texts(tokenizer_file, text):
    with open(tokenizer_file, encoding="utf-8") as file:
        (ids,) = packing.encode_texts([text], file.read())
    assert np.frombuffer(ids, dtype="<u4").tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_other_tokenizers_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        (ids,) = packing.encode_texts(["Hello  there, World"], file.read())
    assert np.frombuffer(ids, dtype="<u4").tolist() == Tokenizer.from_file(path).encode("Hello  there, World").ids


def test_two_smaller_pieces_replace_the_smallest():
    # 60 + 30 leaves 10; replacing 30 by 25 and 15 fills the bin.
    patterns = packing.plan_bins({60: 1, 30: 1, 25: 1, 15: 1}, 100)
    assert patterns[0] == (1, {60: 1, 25: 1, 15: 1})


def test_plan_uses_every_piece_and_few_bins():
    rng = np.random.default_rng(5)
    lengths, counts = np.unique(rng.integers(1, 1000, 5000), return_counts=True)
    available = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    used, bins = dict.fromkeys(available, 0), 0
    for times, taken in packing.plan_bins(available, 1000):
        assert sum(length * n for length, n in taken.items()) <= 1000
        bins += times
        for length, n in taken.items():
            used[length] += times * n
    assert used == available
    assert bins <= 1.01 * sum(length * n for length, n in available.items()) / 1000 + 1
