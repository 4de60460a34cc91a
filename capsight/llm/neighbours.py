"""Approximate nearest neighbours by multiprobe locality-sensitive hashing.

Vectors are scaled to length 1 and hashed by projections on random normal
directions, cut into steps of one width (a 2-stable hash). A query looks into
its own bucket of each table and into the buckets next to it, in the order in
which they are estimated to hold near vectors. Candidates are ranked by the
exact cosine of the original vectors. Without hash functions there is one
bucket, and the search is exhaustive.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from capsight.functions.columns import cut_lineage

#: Vectors that one task compares queries with, at most about.
BLOCK = 100_000
#: Cosines that agree to so many decimals are equal but for rounding.
DECIMALS = 12


def probe_order(functions: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of steps to neighbouring buckets, likeliest first. Step r of a query
    goes over its r-th nearest bucket border; a set holds no two steps of one
    function. Costs are the expected squared distances to the borders."""
    m = functions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else
            1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
            for j in range(1, 2 * m + 1)]
    out: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))] if m else []
    while heap and len(out) < probes:
        total, steps = heapq.heappop(heap)
        if len({min(s, 2 * m - 1 - s) for s in steps}) == len(steps):
            out.append(steps)
        last = steps[-1] + 1
        if last < 2 * m:
            heapq.heappush(heap, (total - cost[last - 1] + cost[last], (*steps[:-1], last)))
            heapq.heappush(heap, (total + cost[last], (*steps, last)))
    return out


class Table:
    """One hash table's functions, the same in every task."""

    def __init__(self, number: int, dimensions: int, functions: int, width: float):
        rng = np.random.default_rng([number, dimensions, functions])
        self.directions = rng.normal(size=(dimensions, functions))
        self.shift = rng.uniform(0, 1, functions)
        self.factors = rng.integers(1, 2**62, functions) | 1
        self.width = width

    def place(self, unit: np.ndarray) -> np.ndarray:
        return unit @ self.directions / self.width + self.shift

    def keys(self, unit: np.ndarray) -> np.ndarray:
        return (np.floor(self.place(unit)).astype(np.int64) * self.factors).sum(axis=1)

    def probes(self, unit: np.ndarray, order: list[tuple[int, ...]]) -> np.ndarray:
        """Bucket keys of each query, likeliest first."""
        place = self.place(unit)
        whole = np.floor(place)
        below, n = place - whole, place.shape[1]
        near = np.argsort(np.concatenate([below, 1 - below], axis=1), axis=1)
        own = (whole.astype(np.int64) * self.factors).sum(axis=1)
        move = np.concatenate([-self.factors, self.factors])
        return np.stack([own + move[near[:, list(steps)]].sum(axis=1) if steps else own
                         for steps in order], axis=1) if n else own[:, None]


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1))[:, None]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero, holds only finite numbers,
    and has the length that most rows have."""
    x = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    x = x.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
                & F.exists("embedding", lambda v: v != 0))
    usual = x.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return x.where(F.size("embedding") == (usual.n if usual else 0))


def _search(distinct: DataFrame, asked: DataFrame, k: int, blocks: int, tables: int,
            functions: int, width: float, probes: int) -> DataFrame:
    order, parts = probe_order(functions, probes), blocks if functions else 1
    made: dict[int, list[Table]] = {}

    def tables_of(n: int) -> list[Table]:
        return made.setdefault(n, [Table(t, n, functions, width) for t in range(tables)])

    def store(batches):
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            for t, table in enumerate(tables_of(x.shape[1]) if len(x) else ()):
                keys = table.keys(_unit(x))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), t)), pa.array(keys % parts), pa.array(keys),
                     batch.column("ids"), batch.column("embedding")], ["t", "part", "key", "ids", "embedding"])

    def ask(batches):
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            for t, table in enumerate(tables_of(x.shape[1]) if len(x) else ()):
                keys = table.probes(_unit(x), order)
                row = np.repeat(np.arange(len(x)), keys.shape[1])
                pairs = np.unique(np.stack([row, keys.ravel() % parts]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(pairs.shape[1], t)), pa.array(pairs[1]),
                     batch.column("query_id").take(pa.array(pairs[0])),
                     batch.column("embedding").take(pa.array(pairs[0]))], ["t", "part", "query_id", "embedding"])

    def rank(stored: pa.Table, asking: pa.Table) -> pa.Table:
        """The best k + 1 distinct vectors of each query among its buckets."""
        names = {"query_id": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()}
        if not len(stored) or not len(asking):
            return pa.table({c: pa.array([], t) for c, t in names.items()})
        x, q = _unit(_matrix(stored.column("embedding"))), _unit(_matrix(asking.column("embedding")))
        keys = stored.column("key").to_numpy()
        first = np.array([i[0] for i in stored.column("ids").to_pylist()])
        by = np.lexsort((first, keys))
        x, keys = x[by], keys[by]
        wanted = tables_of(x.shape[1])[stored.column("t")[0].as_py()].probes(q, order)
        best: list[tuple] = [(np.empty(0), np.empty(0, np.int64))] * len(q)
        bucket, starts = np.unique(keys, return_index=True)
        for key, a, b in zip(bucket, starts, np.append(starts[1:], len(keys))):
            rows = np.flatnonzero((wanted == key).any(axis=1))
            for lo in range(a, b, 20_000):
                score = q[rows] @ x[lo:min(b, lo + 20_000)].T
                for i, s in zip(rows.tolist(), score):
                    at = np.arange(len(s))
                    if len(s) > k + 1:
                        at = np.flatnonzero(s >= np.partition(s, -k - 1)[-k - 1] - 10.0 ** -DECIMALS)
                    s, at = np.append(best[i][0], s[at]), np.append(best[i][1], at + lo)
                    keep = np.lexsort((first[by[at]], -s.round(DECIMALS)))[:k + 1]
                    best[i] = s[keep], at[keep]
        count = [len(s) for s, _ in best]
        return pa.table({
            "query_id": asking.column("query_id").take(pa.array(np.repeat(np.arange(len(q)), count))),
            "ids": stored.column("ids").take(pa.array(by[np.concatenate([a for _, a in best])])),
            "score": np.clip(np.concatenate([s for s, _ in best]), -1.0, 1.0)})

    left = distinct.mapInArrow(store, "t long, part long, key long, ids array<long>, embedding array<double>")
    right = asked.mapInArrow(ask, "t long, part long, query_id long, embedding array<double>")
    # One bucket may hold any share of the vectors, so each part is cut further
    # and its queries go to every piece.
    pieces = max(1, blocks // 8) if functions else blocks
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long")))
    left = left.withColumn("piece", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(pieces)))
    return left.groupBy("t", "part", "piece").cogroup(
        right.withColumn("piece", every).groupBy("t", "part", "piece")).applyInArrow(
        rank, "query_id long, ids array<long>, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.round("score", DECIMALS).desc(), "vec_id")
    each = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    return each.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: Column, k: int = 5, tables: int = 12, functions: int = 8,
            width: float = 2.0, probes: int = 100) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that satisfies ``queries``,
    the ``k`` other rows of largest cosine that the probes find, ties to the
    smaller id. Cosines that differ by rounding only are ties.

    ``vectors`` has ``vec_id`` and ``embedding``. Null, zero and non-finite
    vectors take no part, nor do vectors of another length than most rows have:
    they have no cosine with those. A query for which the probes find fewer than ``k``
    rows is compared with all rows. Equal vectors are compared once, whatever
    their number. With ``functions=0`` every query is.
    """
    good = usable_vectors(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = cut_lineage(good.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
                           .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    asked = cut_lineage(good.where(queries).select(F.col("vec_id").alias("query_id"), "embedding"))
    blocks = 1 + distinct.count() // BLOCK * 8
    found = cut_lineage(_best(_search(distinct, asked, k, blocks, tables, functions, width, probes), k))
    if functions:
        few = asked.join(found.groupBy("query_id").count().where(F.col("count") >= k), "query_id", "left_anti")
        found = found.join(few, "query_id", "left_anti").union(
            _best(_search(distinct, few, k, blocks, 1, 0, width, 1), k))
    return found
