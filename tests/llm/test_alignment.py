import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from facetflow.llm import alignment
from facetflow.llm.shipping import ship_package
from tests.llm.rows import documents, odd_documents, prose

ODD_TEXTS = ["", " ", "a ", "  a  b\n c  ", "x" * 300, "\U0001f600\U0001f600 é́ 你好", "<s> <|endoftext|> <0x41> ▁ </s>", "tab\t end\n", "\x00\x1c odd\x85 　white", "don't\n\n\nstop 12345"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def pair(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return alignment.TokenizerPair(a.read(), b.read())


def plain_groups(pair, text):
    """Encode the whole text at once and cut it at common ends, token by token."""
    if not text:
        return []
    a, b = pair.a.encode(f" {text}", add_special_tokens=False).ids, pair.b.encode(text)
    spell = lambda ids, table: b"".join(table[i] for i in ids)
    if not spell(a, pair.a_bytes) == spell(b, pair.b_bytes) == f" {text}".encode():
        return []
    found, group, at = [], ([], []), [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = int(at[1] < at[0])
        ids, table = ((a, pair.a_bytes), (b, pair.b_bytes))[side]
        group[side].append(ids.pop())
        at[side] += len(table[group[side][-1]])
        if at[0] == at[1]:
            found.append(group)
            group = ([], [])
    return found


def dealt(row):
    a, b = iter(row["a_ids"]), iter(row["b_ids"])
    return [([next(a) for _ in range(m)], [next(b) for _ in range(n)]) for m, n in zip(row["a_sizes"], row["b_sizes"], strict=True)]


@pytest.mark.parametrize("range_chars", [7, 65_536])
def test_groups_equal_those_of_whole_texts(spark, files, pair, range_chars):
    ship_package(spark)
    texts = [*ODD_TEXTS, prose(1, 50), prose(2, 120), None]
    rows = alignment.align_tokens(documents(spark, texts), *files, range_chars=range_chars).collect()
    assert {r["doc_id"]: dealt(r) for r in rows} == {k: plain_groups(pair, t) for k, t in enumerate(texts)}


@pytest.mark.parametrize("seed", range(5))
def test_fragments_can_be_joined_in_any_order(pair, seed):
    rng = random.Random(seed)
    text = " ".join([prose(seed, 30), *rng.choices(ODD_TEXTS, k=4)])
    cuts = sorted(rng.sample(range(1, len(text)), 12))
    fragments = [pair.fragment(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
    while len(fragments) > 1:
        at = rng.randrange(len(fragments) - 1)
        fragments[at : at + 2] = [reduce(pair.join, fragments[at : at + 2])]
    groups = pair.close(fragments[0]) or alignment.NO_GROUPS
    assert dealt({name: values.tolist() for name, values in zip(groups._fields, groups, strict=True)}) == plain_groups(pair, text)


def test_words_of_a_large_vocabulary_are_encoded_once(pair, monkeypatch):
    encoded, ids = Counter(), pair._ids
    monkeypatch.setattr(pair, "_ids", lambda text: encoded.update(text.split(" ")) or ids(text))
    texts = [[f"w{k}" for k in range(at, at + 100_000)] for at in range(0, 300_000, 100_000)]
    pair.forget()
    for words in texts * 2:
        pair.encode([words])
    pair.forget()
    assert (len(encoded), encoded.total()) == (300_000, 300_000)


@pytest.mark.parametrize("shared", [0, 1_000_000])
def test_support_equals_plain_counts(spark, files, pair, monkeypatch, shared):
    monkeypatch.setattr(alignment, "SHARED_LINKS", shared)
    docs = odd_documents(spark).where("doc_id is null or doc_id <> 4").union(documents(spark, [*ODD_TEXTS, prose(5, 90)], 100))
    aligned = alignment.align_tokens(docs, *files)
    found = alignment.link_support(aligned, alignment.count_links(aligned)).collect()
    texts = [(r["doc_id"], plain_groups(pair, r["text"])) for r in docs.collect()]
    linked = [[(a, b) for x, y in groups for a in x for b in y] for _, groups in texts]
    count = Counter(link for some in linked for link in set(some))
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    expected = []
    for (doc_id, groups), some in zip(texts, linked, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected.append((
            doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(some), sum(count[k] == most[k[0]] for k in some), sum(count[k] for k in some),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_lists_of_tokens_reach_workers_in_small_batches(spark, files, monkeypatch):
    name, sizes = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    aligned = alignment.align_tokens(documents(spark, ["one two", "three"]), *files)
    before, store = spark.conf.get(name), alignment.stored

    def noted(df, purpose, **options):
        sizes.setdefault(purpose, int(spark.conf.get(name)))
        return store(df, purpose, **options)

    monkeypatch.setattr(alignment, "stored", noted)
    alignment.link_support(aligned, alignment.count_links(aligned))
    assert sizes == {"link_counts": 1000, "link_support": 1000}
    assert spark.conf.get(name) == before


def test_a_huge_group_of_few_ids_needs_little_room():
    ids = np.zeros(200_000, np.int32)
    sizes = np.array([200_000], np.int32)
    text, pairs, times = alignment.links(alignment.Groups(ids, ids, sizes, sizes), np.array([1]))
    assert (text.tolist(), pairs.tolist(), times.tolist()) == ([0], [0], [200_000**2])


def test_no_documents(spark, files):
    aligned = alignment.align_tokens(documents(spark, ["x"]).where("false"), *files)
    assert alignment.link_support(aligned, alignment.count_links(aligned)).count() == 0
