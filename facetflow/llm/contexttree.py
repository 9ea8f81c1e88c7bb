"""A byte language model by context-tree weighting.

A byte is predicted bit by bit, most significant first.  Every bit position
after every beginning of the byte has its own tree over the preceding bytes;
each node estimates the next bit by its counts (Krichevsky-Trofimov) and is
mixed with the deeper nodes by how well either explains the corpus.

The trees are weighted where their counts lie.  Contexts that share their last
bytes form a branch, and a branch is small whatever the corpus: tasks weight
whole branches from the leaves up, the few nodes above them are weighted
together, and the mixture then goes down the branches again.  The result is
the chance of every run of bytes.  Frequent runs are sent to all workers and
account for nearly all bytes; the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.llm.arrays import lists
from facetflow.llm.tables import small_batches, stored
from facetflow.llm.wordscores import least_shared

#: Runs whose chances every worker holds at most.
SHARED_RUNS = 1_000_000
#: Stands before and after every text; it never occurs in UTF-8.
EDGE = b"\xff"
_CHUNK_BYTES = 1 << 19
#: Distinct runs that a task counts before it passes them on, and runs that it weights in one step.
_COUNTED_TOGETHER, _WEIGHTED_TOGETHER = 2_000_000, 250_000
_HALF = np.log(0.5)


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode().lower())
        size += len(chunk[-1])
        if size > _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def byte_runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, and each text's end, with the ``depth`` bytes before it; and where each text begins.

    A run is one number whose lowest byte is the last of the run.
    """
    gap = EDGE * depth
    data = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8)
    runs = np.zeros(len(data) - depth, dtype=np.uint64)
    for k in range(depth + 1):
        runs = (runs << np.uint64(8)) | data[k : len(data) - depth + k]
    lengths = np.asarray([len(t) for t in texts]) + 1
    # Between two texts only the first edge is predicted: it ends the former.
    keep = np.ones(len(runs), dtype=bool)
    begins = np.cumsum(lengths + depth - 1) - (lengths + depth - 1)
    for k in range(depth - 1):
        keep[(begins + lengths + k)[begins + lengths + k < len(runs)]] = False
    return runs[keep], np.cumsum(lengths) - lengths


def _sum_by_key(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ np.uint64(1)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def count_runs(texts: DataFrame, training: Column, depth: int, text_col: str = "text") -> DataFrame:
    """(run, n, learned) for every run of ``depth + 1`` bytes in every whole text, A-Z in lower case.

    ``learned`` counts only the rows for which ``training`` holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list] = {True: [], False: []}

        def packed(learned: bool) -> pa.RecordBatch:
            keys, counts = found[learned][0]
            found[learned] = []
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts), pa.array(counts * learned)], ["run", "n", "learned"])

        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for learned, parts in found.items():
                for chunk in _chunks([text for text, own in rows if own == learned]):
                    parts.append(np.unique(byte_runs(chunk, depth)[0], return_counts=True))
                    if sum(len(keys) for keys, _ in parts[1:]) > max(_COUNTED_TOGETHER // 2, len(parts[0][0])):
                        parts[:] = [_sum_by_key(parts)]
            for learned in found:
                if found[learned] and len(found[learned][0][0]) > _COUNTED_TOGETHER:
                    found[learned] = [_sum_by_key(found[learned])]
                    yield packed(learned)
        for learned in found:
            if found[learned]:
                found[learned] = [_sum_by_key(found[learned])]
                yield packed(learned)

    source = texts.select(F.col(f"`{text_col}`").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("learned"))
    return source.mapInArrow(count, "run long, n long, learned long").groupBy("run").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved to arguments where three terms are exact enough."""
    y = x + 5
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))


def _context(depth: int) -> np.uint64:
    """Keeps ``depth`` preceding bytes and the byte below them."""
    return np.uint64((1 << 8 * (depth + 1)) - 1)


def _beginnings(runs: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Each run with its last byte cut to ``bit`` leading bits, and the bit that follows them."""
    last = runs & np.uint64(255)
    start = (last >> np.uint64(8 - bit)) | np.uint64(1 << bit)
    return (runs & ~np.uint64(255)) | start, ((last >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)


class Level(NamedTuple):
    """Nodes with equally long contexts; ``node`` leads there from each row or node below."""

    keys: np.ndarray
    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    explained: np.ndarray
    weight: np.ndarray


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, explained: np.ndarray | None, lengths: range) -> list[Level]:
    """Weight nodes from long contexts to short ones.

    ``explained`` is the log-probability that deeper nodes give their bits;
    None if there are none.
    """
    tree = []
    for length in lengths:
        keys, node = np.unique(keys & _context(length), return_inverse=True)
        zeros, ones = np.bincount(node, zeros, len(keys)), np.bincount(node, ones, len(keys))
        own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)
        if explained is None:
            explained, weight = own, np.ones(len(keys))
        else:
            explained = np.logaddexp(own, np.bincount(node, explained, len(keys))) + _HALF
            weight = np.exp(own + _HALF - explained)
        tree.append(Level(keys, node, zeros, ones, explained, weight))
    return tree


class Mixture(NamedTuple):
    """The chance of a one bit if the path ends here, what shorter contexts add to it, and the weight left."""

    chance: np.ndarray
    mixed: np.ndarray
    left: np.ndarray


def mix(tree: list[Level], above: Mixture) -> Mixture:
    """Follow the paths down from ``above``, which has a row for each top node, to the rows below ``tree``.

    Where the corpus goes no deeper, the last node it reached stands for all below.
    """
    for level in reversed(tree):
        seen = level.zeros + level.ones
        one = (level.ones + 0.5) / (seen + 1)
        chance = np.where(seen > 0, above.mixed + above.left * one, above.chance)
        here = Mixture(chance, above.mixed + above.left * level.weight * one, above.left * (1 - level.weight))
        above = Mixture(*(values[level.node] for values in here))
    return above


def _branches(batches: Iterator[pa.RecordBatch], shared: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of whole branches; rows come sorted by the last ``shared`` bytes of their context."""
    kept: list[pa.RecordBatch] = []
    rows, enough = 0, _WEIGHTED_TOGETHER
    for batch in batches:
        kept.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(kept).combine_chunks()
            branch = table["run"].to_numpy().view(np.uint64) >> np.uint64(8) & _context(shared - 1)
            begin = int(np.searchsorted(branch, branch[-1]))
            if begin:
                yield tuple(table.slice(0, begin)[name].to_numpy() for name in table.column_names)
            kept, rows = table.slice(begin).to_batches(), table.num_rows - begin
            enough = max(_WEIGHTED_TOGETHER, 2 * rows)
    if rows:
        table = pa.Table.from_batches(kept)
        yield tuple(table[name].to_numpy() for name in table.column_names)


def run_chances(counts: DataFrame, depth: int) -> DataFrame:
    """(run, n, chance): log10 chance of the last byte of every run of ``counts`` after the others.

    ``counts`` has run, n and learned, as ``count_runs`` returns them; a run may
    have been learned no times.  A branch has at most three free bytes, so 2**24 runs.
    """
    shared = max(1, depth - 2)
    branch = F.shiftrightunsigned("run", 8).bitwiseAND(F.lit((1 << 8 * shared) - 1))
    sorted_runs = counts.select("run", "n", "learned").repartition(branch).sortWithinPartitions(branch)

    def trees(runs: np.ndarray, learned: np.ndarray) -> Iterator[tuple[np.ndarray, list[Level]]]:
        for bit in range(8):
            keys, ones = _beginnings(runs, bit)
            yield ones, weigh(keys, np.where(ones, 0, learned), np.where(ones, learned, 0), None, range(depth, shared - 1, -1))

    def sum_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, _, learned in _branches(batches, shared):
            for _, tree in trees(runs.view(np.uint64), learned):
                keys, node = np.unique(tree[-1].keys & _context(shared - 1), return_inverse=True)
                sums = [pa.array(np.bincount(node, values, len(keys))) for values in (tree[-1].zeros, tree[-1].ones, tree[-1].explained)]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *sums], ["node", "zeros", "ones", "explained"])

    sums = sorted_runs.mapInArrow(sum_branches, "node long, zeros double, ones double, explained double").groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "explained")))
    node, *values = (column.to_numpy() for column in sums.orderBy("node").toArrow().columns)
    top = weigh(node.view(np.uint64), *values, range(shared - 1, -1, -1))
    roots = len(top[-1].keys)
    above = counts.sparkSession.sparkContext.broadcast((node.view(np.uint64), mix(top, Mixture(np.full(roots, 0.5), np.zeros(roots), np.ones(roots)))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, mixtures = above.value
        for runs, n, learned in _branches(batches, shared):
            total = np.zeros(len(runs))
            for ones, tree in trees(runs.view(np.uint64), learned):
                at = np.searchsorted(nodes, tree[-1].keys & _context(shared - 1))
                chance = mix(tree, Mixture(*(values[at] for values in mixtures))).chance
                total += np.log10(np.where(ones, chance, 1 - chance))
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n), pa.array(total)], ["run", "n", "chance"])

    return sorted_runs.mapInArrow(score, "run long, n long, chance double")


class _Usual:
    """Chances of frequent runs, in a table addressed by their hash."""

    def __init__(self, runs: np.ndarray, chances: np.ndarray) -> None:
        self.runs, self.chances = runs, chances
        self.shift = np.uint64(64 - max(8, len(runs).bit_length() + 1))
        self.keys = np.zeros(1 << (64 - int(self.shift)), dtype=np.uint64)
        self.values = np.zeros(len(self.keys), dtype=np.float32)
        slots = self._slots(runs)
        self.keys[slots], self.values[slots] = runs, chances

    def _slots(self, runs: np.ndarray) -> np.ndarray:
        return ((runs * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def look_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each run, zero where it is unknown, and which ones are unknown."""
        slots = self._slots(runs)
        chances = self.values[slots].astype(float)
        missed = np.flatnonzero(self.keys[slots] != runs)
        chances[missed] = 0
        if len(self.runs) and len(missed):
            # Another run may hold the slot.
            at = np.minimum(np.searchsorted(self.runs, runs[missed]), len(self.runs) - 1)
            known = self.runs[at] == runs[missed]
            chances[missed[known]] = self.chances[at[known]]
            missed = missed[~known]
        return chances, missed


class TextScores:
    """Log10 probabilities of texts whose runs are all in ``chances`` (run, n, chance)."""

    def __init__(self, chances: DataFrame, depth: int) -> None:
        self.depth, self.chances, self.least = depth, chances, least_shared(chances, SHARED_RUNS)
        usual = chances.where(F.col("n") >= self.least).select("run", "chance").toArrow()
        runs, values = usual["run"].to_numpy().view(np.uint64), usual["chance"].to_numpy().astype(np.float32)
        order = np.argsort(runs)
        self.usual = chances.sparkSession.sparkContext.broadcast((runs[order], values[order]))

    def usual_part(self, text: Column) -> Column:
        """The frequent runs' part of a whole text's score, and its other runs."""
        shared, depth = self.usual, self.depth
        table: list[_Usual] = []  # filled once by each task

        # Not over an iterator: Spark would evaluate that apart from other functions, in workers of its own.
        @F.arrow_udf("total double, rare array<long>")
        def score(texts: pa.Array) -> pa.Array:
            if not table:
                table.append(_Usual(*shared.value))
            totals, rare, sizes = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for chunk in _chunks(texts.to_pylist()):
                runs, begins = byte_runs(chunk, depth)
                chances, missed = table[0].look_up(runs)
                totals.append(np.add.reduceat(chances, begins))
                rare.append(runs[missed].view(np.int64))
                sizes.append(np.diff(np.searchsorted(missed, [*begins, len(runs)])))
            return pa.StructArray.from_arrays([pa.array(np.concatenate(totals)), lists(np.concatenate(rare), np.concatenate(sizes))], ["total", "rare"])

        return score(text)

    def complete(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the column ``name``, made by ``usual_part``, turned into whole scores."""
        rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "tree_scores")
        rare = rows.select("_row", F.explode(f"{name}.rare").alias("run")).join(self.chances.where(F.col("n") < self.least).select("run", "chance"), "run")
        added = rare.groupBy("_row").agg(F.sum("chance").alias("_added"))
        return rows.join(added, "_row", "left").withColumn(name, F.col(f"{name}.total") + F.coalesce("_added", F.lit(0.0))).drop("_row", "_added")


def train_context_tree(docs: DataFrame, training: Column, depth: int = 5, text_col: str = "text") -> TextScores:
    """Learn from the rows of ``docs`` for which ``training`` holds, to score all of them.

    ``depth`` bytes of context are used whatever the size of the corpus, and
    every text counts whole.  A null text counts as empty; repeated rows count
    as often as they occur.
    """
    with small_batches(docs.sparkSession):
        counts = stored(count_runs(docs, training, depth, text_col), "byte_runs")
    return TextScores(stored(run_chances(counts, depth), "run_chances"), depth)
