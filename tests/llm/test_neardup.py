from itertools import combinations
from random import Random

import pytest
import xxhash

from facetflow.llm import neardup
from facetflow.llm.shipping import ship_package
from tests.llm.rows import documents, odd_documents, prose


def plain_simhash(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if text else []
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("text", [None, "", "One", "one Two", "A b c d a b c É", prose(1, 200)])
def test_fingerprint_equals_plain_count(text):
    assert neardup.simhash(text, 3) == plain_simhash(text, 3)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_hides_any_positions(radius):
    masks = neardup.covering_masks(radius)
    assert all(any(all(not m >> b & 1 for b in bits) for m in masks) for bits in combinations(range(0, 64, 1 if radius < 3 else 3), radius))


def test_links_connect_what_lies_within_two_bits(spark):
    rng = Random(3)
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    values = sorted(values)
    rows = spark.createDataFrame([(neardup.signed(v),) for v in values], "fingerprint long")
    links = {frozenset((r["src"], r["dst"])) for r in neardup.near_fingerprints(rows, 2).collect()}

    def groups(edges):
        label = {neardup.signed(v): neardup.signed(v) for v in values}
        for _ in values:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    near = [(neardup.signed(a), neardup.signed(b)) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2]
    assert groups([tuple(x) for x in links]) == groups(near)


def test_groups_of_odd_rows(spark):
    ship_package(spark)
    docs = odd_documents(spark)
    found = neardup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    group = {(r["doc_id"]): r["component_id"] for r in found}
    assert group[1] == group[2] == group[3] == 1  # no words
    assert group[5] == group[6] == 5
    assert {r["fingerprint"] for r in found if r["doc_id"] in (1, 2, 3)} == {"0" * 16}
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 7]


def test_no_documents(spark):
    assert neardup.near_duplicates(documents(spark, ["x"]).where("false")).count() == 0
