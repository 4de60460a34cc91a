"""Boosted regression trees with few Spark jobs.

A tree needs totals over all rows once per level: for every node, column and bin, the
number of rows and the sum of what is left to explain. With hundreds of trees, the jobs
that add them up cost more than their work. A table small enough for one task is
therefore fitted within one job. The rows of a larger one are kept as arrays, one block
for each task, and every level is one job that returns nothing but totals, whose size
doesn't depend on the rows. Both choose splits in the same way.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from capsight.config import Settings

#: Bins of a column, and the quantiles they are chosen from.
BINS = 32
QUANTILES = 256

#: Rows of a block at most, and the trees after which blocks are kept with new estimates.
BLOCK_ROWS = 1_000_000
KEPT_TREES = 15

_TREE = "tree int, feature array<int>, cut array<int>, gain array<double>, value array<double>"


@dataclass
class BoostedTrees:
    """Complete trees as arrays with a row for each tree. Node i has its children at
    2i+1 and 2i+2; rows whose bin of column ``feature`` is above ``cut`` go to the
    second. A node that isn't split sends all rows to the first."""
    edges: list               # upper ends of the bins of each column
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray          # squared error that each split takes away
    value: np.ndarray         # what each leaf adds to the estimate

    def importances(self) -> np.ndarray:
        """Each column's share of the squared error taken away by all splits."""
        gains = np.bincount(self.feature.ravel(), self.gain.ravel(), minlength=len(self.edges))
        return gains / (gains.sum() or 1.0)

    def estimates(self, columns: list) -> np.ndarray:
        bins = _binned(columns, self.edges)
        total = np.zeros(bins.shape[1])
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            total += value[_descend(bins, feature, cut) - len(cut)]
        return total

    def predicted(self, table: DataFrame, cols: list, name: str = "prediction") -> DataFrame:
        """``table`` with the estimate from its columns ``cols``, those of the fit."""
        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in cols]
                yield batch.append_column(name, pa.array(self.estimates(columns)))
        return table.mapInArrow(predict, StructType([*table.schema, StructField(name, DoubleType())]))


def _binned(columns: list, edges: list) -> np.ndarray:
    """The bin of every value, a row for each column; missing values are in the last."""
    return np.stack([np.searchsorted(e, c) for e, c in zip(edges, columns)]).astype(np.uint8)


def _descend(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the splits of a tree's first levels."""
    rows, node, start = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.int64), feature * bins.shape[1]
    for _ in range(len(cut).bit_length()):
        node = 2 * node + 1 + (bins.take(start[node] + rows) > cut[node])
    return node


def bin_edges(rows: DataFrame, cols: list) -> list:
    """For each column the places between neighbouring bins: between all its values if
    they are few, else between quantiles."""
    found = rows.approxQuantile(cols, [i / QUANTILES for i in range(QUANTILES + 1)], 0.25 / QUANTILES)
    edges = []
    for quantiles in found:
        values = np.unique(quantiles)
        if len(values) > BINS:
            step = QUANTILES // BINS
            values = np.unique(quantiles[step // 2::step])
        edges.append((values[:-1] + values[1:]) / 2.0)
    return edges


def _totals(bins: np.ndarray, node: np.ndarray, goal: np.ndarray, nodes: int) -> np.ndarray:
    """Rows and sum of ``goal`` for every node, column and bin."""
    found = np.empty((2, len(bins), nodes * BINS))
    for j, column in enumerate(bins):
        at = node * BINS + column
        found[0, j] = np.bincount(at, minlength=nodes * BINS)
        found[1, j] = np.bincount(at, goal, minlength=nodes * BINS)
    return found.reshape(2, len(bins), nodes, BINS).transpose(2, 0, 1, 3)


def _best_splits(totals: np.ndarray, least: int) -> tuple:
    """Column, bin and gain of each node's best split, and the mean of both sides."""
    below = totals.cumsum(axis=3)
    (rows, goal), (all_rows, all_goal) = (np.moveaxis(t, 1, 0) for t in (below[..., :-1], below[..., -1:]))
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = all_goal ** 2 / all_rows
        gain = goal ** 2 / rows + (all_goal - goal) ** 2 / (all_rows - rows) - whole
    gain[~((rows >= least) & (all_rows - rows >= least) & (gain > 1e-9 * whole))] = 0.0
    nodes, flat = np.arange(len(totals)), gain.reshape(len(totals), -1)
    feature, cut = np.divmod(flat.argmax(axis=1), BINS - 1)
    best = flat.max(axis=1)
    cut[best == 0.0] = BINS
    first = below[nodes, :, feature, np.minimum(cut, BINS - 1)]
    sides = np.stack([first, below[nodes, :, feature, -1] - first], axis=1)
    means = np.where(sides[..., 0] > 0, sides[..., 1] / np.maximum(sides[..., 0], 1.0), 0.0)
    return feature, cut, best, means


@dataclass
class _Block:
    """Rows of one task, with the estimate of the first ``trees`` trees."""
    number: int
    bins: np.ndarray
    label: np.ndarray
    estimate: np.ndarray
    trees: int = 0

    def after(self, trees: list) -> _Block:
        """The block with the estimate of all ``trees``."""
        estimate = self.estimate.copy()
        for feature, cut, _, value in trees[self.trees:]:
            estimate += value[_descend(self.bins, feature, cut) - len(cut)]
        return replace(self, estimate=estimate, trees=len(trees))

    def totals(self, feature: np.ndarray, cut: np.ndarray, settings: Settings) -> np.ndarray:
        """Totals of the next level's nodes, given the splits above it. Only first
        children are added up: the second have the rest of their parents."""
        node = _descend(self.bins, feature, cut) - len(cut)
        drawn = np.random.default_rng([settings.seed, self.trees, self.number]).random(len(node))
        some = np.flatnonzero((drawn < settings.subsample) & (node % 2 == 0))
        # The first tree estimates the label itself, each other one what is left.
        goal = 2.0 * (self.label - self.estimate) if self.trees else self.label
        return _totals(self.bins[:, some], node[some] // 2, goal[some], (len(cut) + 2) // 2)


def _boosted(totals_of: Callable, settings: Settings) -> list:
    """All trees as (feature, cut, gain, value). ``totals_of`` has the totals of all rows
    for the trees before and the splits of the present one."""
    trees: list = []
    for tree in range(settings.trees):
        feature, cut, gain, totals = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), None
        for level in range(settings.depth):
            first = totals_of(trees, feature, cut)
            totals = first if totals is None else np.stack(
                [first, totals - first], axis=1).reshape(2 ** level, *first.shape[1:])
            *split, means = _best_splits(totals, settings.min_leaf)
            feature, cut, gain = (np.concatenate(x) for x in zip((feature, cut, gain), split))
        trees.append((feature, cut, gain, means.ravel() * (settings.learning_rate / 2.0 if tree else 1.0)))
    return trees


def _block(number: int, batches: Iterator[pa.RecordBatch], edges: list) -> _Block:
    parts, labels = [np.empty((len(edges), 0), np.uint8)], [np.empty(0)]
    for batch in batches:
        *columns, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        parts.append(_binned(columns, edges))
        labels.append(label)
    label = np.concatenate(labels)
    return _Block(number, np.concatenate(parts, axis=1), label, np.zeros(len(label)))


def _fit_in_one_task(rows: DataFrame, edges: list, settings: Settings) -> list:
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _block(0, batches, edges)

        def totals_of(trees: list, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
            nonlocal block
            block = block if len(trees) == block.trees else block.after(trees)
            return block.totals(feature, cut, settings)
        trees = _boosted(totals_of, settings)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("tree", "feature", "cut", "gain", "value"), (i, *t))) for i, t in enumerate(trees)],
            pa.schema([("tree", pa.int32()), ("feature", pa.list_(pa.int32())), ("cut", pa.list_(pa.int32())),
                       ("gain", pa.list_(pa.float64())), ("value", pa.list_(pa.float64()))]))
    found = rows.coalesce(1).mapInArrow(fit, _TREE).collect()
    return [tuple(np.array(x) for x in t[1:]) for t in sorted(found)]


def _fit_in_blocks(rows: DataFrame, edges: list, settings: Settings, blocks: int) -> list:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _block(TaskContext.get().partitionId(), batches, edges)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])
    base = (rows.repartition(blocks).mapInArrow(pack, "block binary").rdd
            .map(lambda r: pickle.loads(r.block)).persist(StorageLevel.MEMORY_AND_DISK))
    held, kept = base, 0

    def totals_of(trees: list, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        nonlocal held, kept
        if len(trees) == kept + KEPT_TREES:
            done, kept = held, len(trees)
            held = base.map(lambda b, trees=[*trees]: b.after(trees)).persist(StorageLevel.MEMORY_AND_DISK)
            held.count()
            if done is not base:
                done.unpersist()
        late = [None] * kept + trees[kept:]
        return sum(held.map(lambda b: b.after(late).totals(feature, cut, settings)).collect())
    try:
        return _boosted(totals_of, settings)
    finally:
        held.unpersist()
        base.unpersist()


def fit_trees(rows: DataFrame, cols: list, label: str, count: int, settings: Settings) -> BoostedTrees:
    """Trees that estimate ``label`` from ``cols``, for squared error, fitted to the
    ``count`` rows of a table."""
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(label).cast("double").alias("label"))
    edges, blocks = bin_edges(rows, cols), math.ceil(count / settings.rows_per_fit_partition)
    if blocks <= 1:
        trees = _fit_in_one_task(rows, edges, settings)
    else:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        trees = _fit_in_blocks(rows, edges, settings, max(min(blocks, cores), math.ceil(count / BLOCK_ROWS)))
    return BoostedTrees(edges, *(np.stack(x) for x in zip(*trees)))
