"""Align the tokens that two tokenizers give the same text.

Both tokenizers end a token before a space that follows another character, so
a text is encoded word by word and a word's ids are remembered.  Where tokens
of both end at the same byte, they close a group.

A very long document is cut into ranges that different tasks encode.  A range
need not begin or end with a word, so it gives a fragment: an open head (its
first, partial word), closed groups, and an open tail.  Joining two fragments
closes the word between them; this is associative, so fragments are joined in
a tree, several at each step, until one is left for each document.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.arrays import lists, ranges, slices
from facetflow.llm.bytepairs import byte_characters
from facetflow.llm.tables import small_batches, stored
from facetflow.llm.wordscores import least_shared

#: Characters of a document that one task encodes at a time.
RANGE_CHARS = 65_536
#: Fragments that are joined in one step.
JOINED_TOGETHER = 8
#: Words whose ids a Python worker remembers at most.
REMEMBERED_WORDS = 650_000
#: Links whose counts every worker holds at most.
SHARED_LINKS = 1_000_000
#: Tokens that a worker links in one step, but for a longer single document.
_TOKENS_TOGETHER = 250_000

#: Links of a group beyond which they are counted by distinct ids.
_MANY_LINKS = 10_000

_WORD_END = re.compile(r"(?<=\S) (?=[\s\S])")
_SECOND_SPACE = re.compile(r" (?<=\s\s)")
_GROUPS = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class Groups(NamedTuple):
    """Tokens of both tokenizers, and how many of each every group has."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


class Fragment(NamedTuple):
    """A range of a text: a partial word, closed groups, a partial word.

    Without a word's end there is only a head, and the tail is None.  Groups
    are None if a tokenizer does not give back the bytes of a word.
    """

    head: str
    groups: Groups | None
    tail: str | None


def split_words(text: str) -> list[str]:
    """Words of a text, without the space before each; other white space stays."""
    plain = text and text[0] != " " and text[-1] != " " and not _SECOND_SPACE.search(text)
    return text.split(" ") if plain else _WORD_END.split(text)


NO_GROUPS = Groups(*(np.zeros(0, np.int32) for _ in range(4)))


class TokenizerPair:
    """Tokenizer A, byte-level BPE, and tokenizer B, BPE over pieces that start with a space."""

    def __init__(self, a_definition: str, b_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_definition), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        of_char = {character: byte for byte, character in byte_characters().items()}
        self.a_bytes = [bytes(map(of_char.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("\u2581", " ").encode()
        self.b_bytes = [piece(i) for i in range(self.b.get_piece_size())]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.forget()

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids of a space and ``text``, or None if those don't spell it."""
        (a,), b, spelled = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False), self.b.encode(text), f" {text}".encode()
        if b"".join(map(self.a_bytes.__getitem__, a.ids)) != spelled or b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            return None
        return np.asarray(a.ids, dtype=np.int32), np.asarray(b, dtype=np.int32)

    def forget(self) -> None:
        """Free the memory of remembered words."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        #: Where each word's ids begin and end, for either tokenizer; they end before they begin if they don't spell it.
        self.places = np.zeros((2, 2, 0), np.int32)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded together where they stay apart."""
        parts, used = [[ids] for ids in self.ids], [len(ids) for ids in self.ids]
        places = np.zeros((2, 2, len(words)), np.int32)
        places[:, 1] = -1

        def learned(some: list[int]) -> bool:
            spelled = [words[k] for k in some]
            if not (found := self._ids(" ".join(spelled))):
                return False
            ends = np.cumsum([len(w.encode()) + 1 for w in spelled])
            for side, (ids, lengths) in enumerate(zip(found, (self.a_lengths, self.b_lengths), strict=True)):
                cuts = used[side] + np.searchsorted(np.cumsum(lengths[ids]), ends) + 1
                places[side][:, some] = [used[side], *cuts[:-1]], cuts
                parts[side].append(ids)
                used[side] += len(ids)
            return True

        together = [k for k, w in enumerate(words) if not w[-1].isspace()]
        apart = [k for k, w in enumerate(words) if w[-1].isspace()]
        for at in range(0, len(together), 1000):
            if not learned(some := together[at : at + 1000]):
                apart += some
        for k in apart:
            learned([k])
        self.ids, self.places = [np.concatenate(p) for p in parts], np.concatenate([self.places, places], axis=2)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Encode texts, each given as its words.

        Returns which texts both tokenizers give back, and for either tokenizer
        the ids of those, one text after the other, and every text's number of ids.
        """
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        before = len(self.numbers)
        # A new word gets the next number as it is looked up.
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        if new := len(self.numbers) - before:
            self._learn(list(islice(reversed(self.numbers), new))[::-1])
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        places = self.places[:, :, words]
        spelled = np.ones(len(texts), bool)
        spelled[text[places[0, 1] < places[0, 0]]] = False
        text, places = text[spelled[text]], places[:, :, spelled[text]]
        ids = [known[ranges(begins, ends)] for known, (begins, ends) in zip(self.ids, places, strict=True)]
        return spelled, ids, [np.bincount(text, ends - begins, len(texts)).astype(np.int64) for begins, ends in places]

    def group(self, a_ids: np.ndarray, b_ids: np.ndarray) -> Groups:
        """Cut tokens that spell the same bytes wherever both tokenizers end one."""
        a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        at = np.searchsorted(b_ends, a_ends)
        common = b_ends[at] == a_ends
        return Groups(a_ids, b_ids, *(np.diff(cuts + 1, prepend=0).astype(np.int32) for cuts in (np.flatnonzero(common), at[common])))

    def align(self, words: list[str]) -> Groups | None:
        (spelled,), ids, _ = self.encode([words])
        return self.group(*ids) if spelled else None

    def fragment(self, text: str) -> Fragment:
        """The fragment of any range of a text."""
        head, *words = split_words(text)
        return Fragment(head, self.align(words[:-1]), words[-1]) if words else Fragment(head, NO_GROUPS, None)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two adjacent ranges."""
        if left.tail is None:
            return Fragment(left.head + right.head, right.groups, right.tail)
        if right.tail is None:
            return Fragment(left.head, left.groups, left.tail + right.head)
        return Fragment(left.head, _chained(left.groups, self.align(split_words(left.tail + right.head)), right.groups), right.tail)

    def close(self, whole: Fragment) -> Groups | None:
        """The groups of a whole text."""
        ends = [self.align(split_words(part)) if part is not None else NO_GROUPS for part in (whole.head, whole.tail)]
        return _chained(ends[0], whole.groups, ends[1])


def _chained(*parts: Groups | None) -> Groups | None:
    return None if any(p is None for p in parts) else Groups(*map(np.concatenate, zip(*parts, strict=True)))


@lru_cache(maxsize=2)
def _pair(a_definition: str, b_model: bytes) -> TokenizerPair:
    """A pair and the words it has seen, kept for the life of a worker."""
    return TokenizerPair(a_definition, b_model)


def _group_columns(found: list[Groups | None]) -> list[pa.Array]:
    groups = [g or NO_GROUPS for g in found]
    return [lists(np.concatenate([NO_GROUPS[k], *(g[k] for g in groups)]), np.array([len(g[k]) for g in groups], dtype=np.int64)) for k in range(4)]


def _fragment_batch(row: list, index: list, fragments: list[Fragment]) -> pa.RecordBatch:
    text = lambda values: pa.array(values, pa.string())
    columns = [pa.array(row, pa.int64()), pa.array(index, pa.int64()), text([f.head for f in fragments]), text([f.tail for f in fragments]), pa.array([f.groups is not None for f in fragments]), *_group_columns([f.groups for f in fragments])]
    return pa.RecordBatch.from_arrays(columns, ["_row", "_index", "head", "tail", "spelled", *Groups._fields])


def _fragments(table: pa.Table | pa.RecordBatch) -> list[Fragment]:
    numbers = [[np.asarray(x.values, dtype=np.int32) for x in table[name]] for name in Groups._fields]
    groups = [Groups(*g) for g in zip(*numbers, strict=True)]
    return [Fragment(h, g if s else None, t) for h, t, s, g in zip(*(table[c].to_pylist() for c in ("head", "tail", "spelled")), groups, strict=True)]


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text", range_chars: int = RANGE_CHARS) -> DataFrame:
    """Tokens of every whole text by two tokenizers, in groups that cover the same bytes.

    Both encode a space and the text: A (``a_file``, a byte-level definition)
    and B (``b_file``, a piece model that adds the space itself).  Returns the
    id column, a_ids, b_ids, and a_sizes and b_sizes, which say how many tokens
    of each every group has.  Strings that spell special tokens are ordinary
    text.

    Null and empty texts, and texts whose bytes a tokenizer does not give back,
    have no tokens.  Repeated rows are aligned once each; other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*models.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                some = batch.slice(at, 250)
                _, ids, counts = pair.encode([split_words(t) if t else [] for t in some.column(1).to_pylist()])
                groups = pair.group(*ids)
                n_groups = np.diff(np.searchsorted(np.cumsum(groups.a_sizes), np.cumsum(counts[0]), side="right"), prepend=0)
                columns = [lists(values, sizes) for values, sizes in zip(groups, (*counts, n_groups, n_groups), strict=True)]
                yield pa.RecordBatch.from_arrays([some.column(0), *columns], ["id", *Groups._fields])
        pair.forget()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py()
                for index, at in enumerate(range(0, len(text), range_chars)):
                    yield pa.RecordBatch.from_pydict({"_row": pa.array([row.as_py()], pa.int64()), "_index": pa.array([index], pa.int64()), "text": [text[at : at + range_chars]]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*models.value)
        for batch in batches:
            for k in range(batch.num_rows):
                row, index, text = (column[k].as_py() for column in batch.columns)
                yield _fragment_batch([row], [index], [pair.fragment(text)])

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("_index")
        joined = reduce(_pair(*models.value).join, _fragments(table))
        return pa.Table.from_batches([_fragment_batch([table["_row"][0].as_py()], [table["_index"][0].as_py() // JOINED_TOGETHER], [joined])])

    def close(table: pa.Table) -> pa.Table:
        # The last join also closes: a step of its own would keep both tokenizers in twice as many workers.
        pair = _pair(*models.value)
        groups = pair.close(reduce(pair.join, _fragments(table.sort_by("_index"))))
        return pa.Table.from_arrays([table["_row"].slice(0, 1), *_group_columns([groups])], ["_row", *Groups._fields])

    is_long = F.char_length("text") > range_chars
    short = texts.where(~is_long).mapInArrow(whole, f"id {id_type}, {_GROUPS}")
    long = stored(texts.where(is_long).withColumn("_row", F.monotonically_increasing_id()), "long_texts")
    longest = long.agg(F.max(F.char_length("text"))).first()[0] or 0
    fragment = f"_row long, _index long, head string, tail string, spelled boolean, {_GROUPS}"
    fragments = long.select("_row", "text").mapInArrow(cut, "_row long, _index long, text string").repartition("_row", "_index").mapInArrow(encode, fragment)
    left = -(-longest // range_chars)
    while left > JOINED_TOGETHER:
        fragments = fragments.groupBy("_row", F.floor(F.col("_index") / JOINED_TOGETHER)).applyInArrow(join, fragment)
        left = -(-left // JOINED_TOGETHER)
    closed = fragments.groupBy("_row").applyInArrow(close, f"_row long, {_GROUPS}")
    found = short.unionAll(long.select("_row", "id").join(closed, "_row").select("id", *Groups._fields)) if longest else short
    return found.withColumnRenamed("id", id_col)


def links(groups: Groups, n_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of an A and a B token that share a group, for several texts.

    ``n_groups`` has the number of groups of each text.  Returns text, pair (A's
    id in the upper 32 bits) and times, once for each pair of a text.
    """
    text = np.repeat(np.arange(len(n_groups)), n_groups)
    a_size, b_size = (sizes.astype(np.int64) for sizes in groups[2:])
    a_begin, b_begin = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size
    size = a_size * b_size
    usual = np.flatnonzero(size <= _MANY_LINKS)
    group = np.repeat(usual, size[usual])
    nth = ranges(np.zeros(len(usual), np.int64), size[usual])
    a, b = np.divmod(nth, b_size[group])
    # Texts of a batch and ids fit 20 and 22 bits.
    keys, times = np.unique((text[group] << 44) + (groups.a_ids[a + a_begin[group]].astype(np.int64) << 22) + groups.b_ids[b + b_begin[group]], return_counts=True)
    if len(usual) < len(size):
        # A run of one letter can make huge groups, of few different ids.
        found = [(keys, times)]
        for g in np.flatnonzero(size > _MANY_LINKS):
            (a, a_times), (b, b_times) = (np.unique(ids[at : at + n].astype(np.int64), return_counts=True) for ids, at, n in ((groups.a_ids, a_begin[g], a_size[g]), (groups.b_ids, b_begin[g], b_size[g])))
            found.append((np.add.outer((text[g] << 44) + (a << 22), b).ravel(), np.multiply.outer(a_times, b_times).ravel()))
        all_keys, all_times = map(np.concatenate, zip(*found, strict=True))
        keys, which = np.unique(all_keys, return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, which, all_times)
    return keys >> 44, ((keys >> 22 & 0x3FFFFF) << 32) + (keys & 0x3FFFFF), times


def _linked(batch: pa.RecordBatch) -> tuple[Groups, np.ndarray]:
    """Flat groups and their numbers per row, from columns named as the fields."""
    columns = [batch[name] for name in Groups._fields]
    return Groups(*(c.flatten().to_numpy() for c in columns)), columns[2].value_lengths().to_numpy()


def count_links(aligned: DataFrame) -> DataFrame:
    """For every linked pair of ids, how many texts link it: pair, n, and whether n is the most of its A id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _pair.cache_clear()  # a worker that has aligned texts still holds both tokenizers
        for batch in slices(batches, 0, _TOKENS_TOGETHER):
            _, pairs, _ = links(*_linked(batch))
            distinct, texts = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(texts)], ["pair", "n"])

    with small_batches(aligned.sparkSession):
        counts = stored(aligned.select(*Groups._fields).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "link_counts")
    a_id = F.shiftright("pair", 32).alias("a_id")
    most = counts.groupBy(a_id).agg(F.max("n").alias("most"))
    return stored(counts.withColumn("a_id", a_id).join(most, "a_id").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best")), "link_counts")


def link_support(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How well the corpus supports each text's links.

    ``counts`` comes from ``count_links``.  Returns the id column, n_a, n_b,
    n_groups, n_links, n_best (links whose count is the highest of their A
    token), count_sum (their counts' sum) and groups_sha256, a digest of the
    groups as text; texts without tokens have zeros and ''.
    """
    least = least_shared(counts, SHARED_LINKS)
    usual = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([usual[c].to_numpy() for c in ("pair", "n", "is_best")])
    id_type = aligned.schema[id_col].dataType.simpleString()
    totals = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _pair.cache_clear()
        known, n, is_best = shared.value
        for batch in slices(batches, 1, _TOKENS_TOGETHER):
            groups, n_groups = _linked(batch)
            text, pairs, times = links(groups, n_groups)
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            at, rare = at[found], ~found
            total = lambda where, values: np.bincount(where, weights=values, minlength=batch.num_rows).astype(np.int64)
            sums = [total(text, times), total(text[found], times[found] * is_best[at]), total(text[found], times[found] * n[at])]
            sizes = [batch[name].value_lengths().to_numpy().astype(np.int64) for name in Groups._fields[:3]]
            rest = np.bincount(text[rare], minlength=batch.num_rows)
            columns = [batch.column(0), *map(pa.array, (*sizes, *sums)), pa.array(_digests(groups, n_groups), pa.string()), lists(pairs[rare], rest), lists(times[rare], rest)]
            yield pa.RecordBatch.from_arrays(columns, ["id", *totals, "groups_sha256", "pairs", "times"])

    schema = f"id {id_type}, {', '.join(f'{t} long' for t in totals)}, groups_sha256 string, pairs array<long>, times array<long>"
    source = aligned.select(F.col(f"`{id_col}`").alias("id"), *Groups._fields)
    with small_batches(aligned.sparkSession):
        rows = stored(source.mapInArrow(look_up, schema).withColumn("_row", F.monotonically_increasing_id()), "link_support")
    rare = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", "link.pairs", "link.times")
    added = rare.join(counts.where(F.col("n") < least), rare["pairs"] == counts["pair"]).groupBy("_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum")
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return rows.join(added, "_row", "left").select(F.col("id").alias(id_col), *totals[:4], plus("n_best", "_best"), plus("count_sum", "_sum"), "groups_sha256")


@lru_cache(maxsize=1)
def _written_ids(count: int) -> np.ndarray:
    """Every id below ``count`` as text with the mark after it (``,``, ``|`` or ``;``), filled up with zeros."""
    written = [f"{i}{mark}" for i in range(count) for mark in ",|;"]
    return np.array(written, dtype="S").view(np.uint8).reshape(len(written), -1)


def _digests(groups: Groups, n_groups: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    a_ends, b_ends = (np.cumsum(sizes, dtype=np.int64) for sizes in groups[2:])
    # Where each token stands when both kinds are written group by group, and the mark after it.
    code = np.zeros(len(groups.a_ids) + len(groups.b_ids), np.int64)
    code[np.arange(len(groups.a_ids)) + np.repeat(b_ends - groups.b_sizes, groups.a_sizes)] = 3 * groups.a_ids.astype(np.int64)
    code[np.arange(len(groups.b_ids)) + np.repeat(a_ends, groups.b_sizes)] = 3 * groups.b_ids.astype(np.int64)
    code[a_ends + b_ends - groups.b_sizes - 1] += 1
    code[a_ends + b_ends - 1] += 2
    characters = _written_ids(1 << int(code.max(initial=0) // 3 + 1).bit_length())[code]
    used = characters != 0
    text, ends = memoryview(characters[used]), np.concatenate([[0], np.cumsum(used.sum(1))])
    ends = ends[np.concatenate([[0], a_ends + b_ends])[np.concatenate([[0], np.cumsum(n_groups)])]].tolist()
    return [hashlib.sha256(text[begin : end - 1]).hexdigest() if end > begin else "" for begin, end in pairwise(ends)]
