"""Boosted regression trees on binned features.

A tree grows level by level. For each level, every block of rows adds up its
gradients per node, feature and bin, and only these sums are put together; their
size doesn't depend on the number of rows. Each split looks at its node alone,
so the splits of a whole level can be found first, and the best of them are then
kept up to the leaf limit. The error on the validation rows is carried along, so
a fit ends by itself once it stops to improve.

Tables of many rows keep their blocks on the executors, and each sum is a Spark
job. A table that fits one block is fitted in the task that holds it, with the
same sums and the same trees, and without a job per level.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from heapq import heappop, heappush
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.sources.store import shared_root

BINS = 64
#: Rows that one task may hold.
BLOCK_ROWS = 50_000
#: Rounds between checkpoints of the blocks.
LINEAGE = 20


@dataclass(frozen=True)
class BoostPreset:
    """Settings of one boosted model. ``l1`` and ``l2`` are the penalties of leaf values."""

    name: str
    max_depth: int = 6
    max_leaves: int = 64
    row_share: float = 1.0  # of the rows, drawn anew for each tree
    column_share: float = 0.8  # of the features, drawn anew for each tree
    l1: float = 0.1
    l2: float = 0.1
    rate: float = 0.05
    least_rows: int = 10  # in a leaf
    seed: int = 42


class Tree(NamedTuple):
    """Nodes of a tree. Values up to ``cut`` of an inner node's ``feature`` go to ``left``, others to the node after it."""

    feature: np.ndarray  # -1 in leaves
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` falls into."""
        rows, at = np.arange(len(x)), np.zeros(len(x), np.int64)
        while True:
            feature = self.feature[at]
            inner = feature >= 0
            if not inner.any():
                return at
            at = np.where(inner, self.left[at] + (x[rows, np.maximum(feature, 0)] > self.cut[at]), at)


@dataclass
class Boosted:
    """A fitted model: its trees, where its predictions start, and its validation error after each round."""

    start: float
    trees: list[Tree]
    errors: list[float]

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for tree in self.trees:
            out += tree.value[tree.leaves(x)]
        return out


@dataclass
class Block:
    """Some rows: binned features, label, a key to draw them by, whether they validate, and the prediction so far."""

    bins: np.ndarray
    label: np.ndarray
    key: np.ndarray
    valid: np.ndarray
    predicted: np.ndarray

    def sums(self, tree: Tree, nodes: list[int], columns: np.ndarray, seed: int, share: float) -> np.ndarray:
        """Rows and their gradients per node, feature and bin, over the training rows drawn for this tree."""
        slot = np.full(len(tree.feature), -1)
        slot[nodes] = np.arange(len(nodes))
        at = slot[tree.leaves(self.bins)]
        rows = np.flatnonzero((at >= 0) & ~self.valid & (draws(self.key, seed) < share))
        cells = ((at[rows, None] * len(columns) + np.arange(len(columns))) * BINS + self.bins[rows[:, None], columns]).ravel()
        gradients = np.repeat(self.predicted[rows] - self.label[rows], len(columns))
        shape = (len(nodes), len(columns), BINS)
        size = len(nodes) * len(columns) * BINS
        return np.stack([np.bincount(cells, minlength=size).reshape(shape), np.bincount(cells, gradients, size).reshape(shape)])

    def with_tree(self, tree: Tree) -> Block:
        return replace(self, predicted=self.predicted + tree.value[tree.leaves(self.bins)])

    def error(self) -> float:
        """Summed relative errors of the validation rows; an actual value below 1 counts as 1."""
        label = self.label[self.valid]
        return float(np.sum(np.abs(label - self.predicted[self.valid]) / np.maximum(np.abs(label), 1)))


def draws(key: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each row, which depends on its key and the seed alone."""
    mixed = (key ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD1342543DE82EF95)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x2545F4914F6CDD1D) / 2.0**64


class Rows(Protocol):
    """The rows of a fit, wherever they are."""

    def sums(self, *args) -> np.ndarray: ...

    def add(self, tree: Tree) -> float:
        """Adds a tree to the predictions; returns the summed validation errors."""


class HeldRows:
    """Rows in this process."""

    def __init__(self, block: Block):
        self.block = block

    def sums(self, *args) -> np.ndarray:
        return self.block.sums(*args)

    def add(self, tree: Tree) -> float:
        self.block = self.block.with_tree(tree)
        return self.block.error()


class SpreadRows:
    """Rows in blocks on the executors."""

    def __init__(self, blocks: RDD):
        self.blocks, self.rounds = blocks.persist(StorageLevel.MEMORY_AND_DISK), 0

    def sums(self, *args) -> np.ndarray:
        return self.blocks.map(lambda block: block.sums(*args)).treeReduce(np.add)

    def add(self, tree: Tree) -> float:
        before = self.blocks
        self.blocks = before.map(lambda block: block.with_tree(tree)).persist(StorageLevel.MEMORY_AND_DISK)
        self.rounds += 1
        if self.rounds % LINEAGE == 0:
            self.blocks.checkpoint()
        error = self.blocks.map(Block.error).sum()
        before.unpersist()
        return error


def grow(rows: Rows, width: int, preset: BoostPreset, number: int) -> Tree:
    """The next tree. Its cuts are bins."""
    seed = preset.seed * 100_003 + number
    columns = np.sort(np.random.default_rng(seed).choice(width, max(1, round(width * preset.column_share)), replace=False))

    def shrunk(gradient):
        return np.sign(gradient) * np.maximum(np.abs(gradient) - preset.l1, 0)

    def score(gradient, count):
        return shrunk(gradient) ** 2 / np.maximum(count + preset.l2, 1e-12)

    feature, cut, left, value, gain = [-1], [0], [0], [0.0], [0.0]
    level = [0]
    for _ in range(preset.max_depth):
        tree = Tree(np.array(feature), np.array(cut), np.array(left), np.array(value))
        counts, gradients = np.cumsum(rows.sums(tree, level, columns, seed, preset.row_share), axis=-1)
        count, gradient = counts[..., -1:], gradients[..., -1:]
        gains = score(gradients, counts) + score(gradient - gradients, count - counts) - score(gradient, count)
        gains[(counts < preset.least_rows) | (count - counts < preset.least_rows)] = 0
        if level == [0]:
            value[0] = -float(shrunk(gradient[0, 0, 0]) / max(count[0, 0, 0] + preset.l2, 1e-12)) * preset.rate
        below = []
        for k, node in enumerate(level):
            column, at = np.unravel_index(np.argmax(gains[k]), gains[k].shape)
            if gains[k, column, at] <= 1e-9 * abs(score(gradient[k, column, 0], count[k, column, 0])):
                continue
            feature[node], cut[node], left[node], gain[node] = int(columns[column]), int(at), len(feature), float(gains[k, column, at])
            n, g = counts[k, column, at], gradients[k, column, at]
            for part, total in ((n, g), (count[k, column, 0] - n, gradient[k, column, 0] - g)):
                if part >= 2 * preset.least_rows:
                    below.append(len(feature))
                feature.append(-1)
                cut.append(0)
                left.append(0)
                gain.append(0.0)
                value.append(-float(shrunk(total) / (part + preset.l2)) * preset.rate)
        level = below
        if not level:
            break

    # The splits of most gain stay, each after the one above it.
    kept, waiting = set(), [(-gain[0], 0)] if feature[0] >= 0 else []
    while waiting and len(kept) + 1 < preset.max_leaves:
        _, node = heappop(waiting)
        kept.add(node)
        for child in (left[node], left[node] + 1):
            if feature[child] >= 0:
                heappush(waiting, (-gain[child], child))
    return Tree(np.array([f if k in kept else -1 for k, f in enumerate(feature)]), np.array(cut), np.array(left), np.array(value))


def boost(rows: Rows, width: int, preset: BoostPreset, max_rounds: int, patience: int | None) -> Iterator[tuple[Tree, float]]:
    """Trees and summed validation errors, until ``patience`` rounds bring no gain or ``max_rounds`` are done."""
    best, best_round = float("inf"), 0
    for number in range(max_rounds):
        tree = grow(rows, width, preset, number)
        error = rows.add(tree)
        yield tree, error
        if error < best:
            best, best_round = error, number
        elif patience is not None and number - best_round >= patience:
            return


TREES = "feature array<int>, cut array<int>, left array<int>, value array<double>, error double"


def _block(batch: pa.RecordBatch, edges: list[np.ndarray], start: float) -> Block:
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    bins = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], axis=1).astype(np.uint8)
    key = batch.column("key").to_numpy().view(np.uint64)
    return Block(bins, batch.column("label").to_numpy(), key, batch.column("valid").to_numpy(zero_copy_only=False), np.full(len(batch), start))


def _fit_here(batches: Iterator[pa.RecordBatch], edges, start, preset, max_rounds, patience) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    fitted = boost(HeldRows(_block(table.to_batches()[0], edges, start)), len(edges), preset, max_rounds, patience)
    rows = [{"feature": t.feature, "cut": t.cut, "left": t.left, "value": t.value, "error": e} for t, e in fitted]
    ints = pa.list_(pa.int32())
    schema = pa.schema([("feature", ints), ("cut", ints), ("left", ints), ("value", pa.list_(pa.float64())), ("error", pa.float64())])
    yield pa.RecordBatch.from_pylist(rows, schema)


def fit_boosted(
    data: DataFrame,
    features: list[str],
    label: str,
    preset: BoostPreset,
    max_rounds: int,
    patience: int | None = None,
    valid: Column | None = None,
    block_rows: int = BLOCK_ROWS,
) -> Boosted:
    """Fits one model to the rows of ``data`` that aren't ``valid``.

    With ``patience``, training ends after that many rounds without gain on the
    valid rows, and the model keeps the trees up to its best round; else it has
    ``max_rounds`` trees. Missing features count as 0.
    """
    shared_root(data.sparkSession)
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    is_valid = F.coalesce(valid, F.lit(False)) if valid is not None else F.lit(False)
    rows = data.select(F.array(*x).alias("x"), F.col(label).cast("double").alias("label"), is_valid.alias("valid"), F.xxhash64(*x, label).alias("key"))
    trained = rows.where("not valid")
    cuts = [k / BINS for k in range(1, BINS)]
    found = trained.agg(
        F.avg("label").alias("start"),
        F.count("*").alias("n"),
        F.array(*[F.percentile_approx(F.col("x")[k], cuts) for k in range(len(features))]).alias("edges"),
    ).first()
    n_valid = rows.where("valid").count()
    if not found["n"]:
        return Boosted(0.0, [], [])
    edges = [np.unique(e) for e in found["edges"]]
    if found["n"] + n_valid <= block_rows:
        fit = partial(_fit_here, edges=edges, start=found["start"], preset=preset, max_rounds=max_rounds, patience=patience)
        done = rows.coalesce(1).mapInArrow(fit, TREES).collect()
        fitted = [(Tree(*(np.array(r[c]) for c in Tree._fields)), r["error"]) for r in done]
    else:
        batches = rows.mapInArrow(partial(_packed, edges=edges, start=found["start"]), "block binary")
        fitted = list(boost(SpreadRows(batches.rdd.map(_unpacked)), len(edges), preset, max_rounds, patience))
    errors = [e / max(n_valid, 1) for _, e in fitted]
    rounds = int(np.argmin(errors)) + 1 if patience is not None else len(fitted)
    # A bin ends at its edge; the last one is never cut.
    upper = np.array([np.append(e, [np.inf] * (BINS - len(e))) for e in edges])
    trees = [t._replace(cut=upper[np.maximum(t.feature, 0), t.cut]) for t, _ in fitted[:rounds]]
    return Boosted(found["start"], trees, errors)


def _packed(batches: Iterator[pa.RecordBatch], edges, start) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_block(batch, edges, start))], pa.binary())], names=["block"])


def _unpacked(row) -> Block:
    return pickle.loads(row["block"])
