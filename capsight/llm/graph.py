"""Connected components of an edge table.

Edges are contracted where they lie first: each task keeps only a spanning forest
of the edges it reads. What is left goes to one task if it is small enough, and
through rounds of alternating star contraction otherwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.functions.columns import cut_lineage

#: Edges that one task holds at a time.
EDGES = 1_000_000


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from every node to the smallest one of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while len(one):
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
        one, other = root[one], root[other]
        apart = one != other
        one, other = one[apart], other[apart]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contracted(edges: DataFrame, most: int) -> DataFrame:
    """Fewer edges (``a``, ``b``) that connect the same nodes within each task."""
    def contract(batches):
        held: list[pa.RecordBatch] = []

        def stars():
            a, b = (np.concatenate([h.column(c).to_numpy() for h in held]) for c in (0, 1))
            return pa.RecordBatch.from_arrays([*map(pa.array, spanning_stars(a, b))], ["a", "b"])
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= most:
                held = [stars()]
                if len(held[0]) > most // 2:
                    yield held.pop()
        if held:
            yield stars()
    return edges.mapInArrow(contract, "a long, b long")


def _pull(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour of u, u itself included.

    The minimum is pre-aggregated before its shuffle and joined back, so a
    node with very many edges is split by the skew handling of the join.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return edges.join(least, "u")


def components(edges: DataFrame, most: int = EDGES) -> DataFrame:
    """(node, component) of every node of ``edges`` (columns ``a``, ``b``,
    long). ``component`` is the smallest node reachable; an edge from a node to
    itself or a null end adds nothing. If more than ``most`` edges are left after
    each task has contracted its own, rounds over all tasks follow; they grow with
    the logarithm of the longest chain, and each ends in a checkpoint that survives
    lost executors.
    """
    proper = edges.select("a", "b").where("a is not null and b is not null and a != b")
    now = cut_lineage(_contracted(proper, most))
    if now.count() <= most:
        now = cut_lineage(_contracted(now.coalesce(1), 2 * most)).toDF("u", "v")
    else:
        now = _contracted_by_rounds(now.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(now.select("v", "v").distinct()))


def _contracted_by_rounds(now: DataFrame) -> DataFrame:
    before = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        wide = _pull(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _pull(wide)
        now = cut_lineage(near.select(F.col("v").alias("u"), F.col("m").alias("v"))
                          .union(near.select("u", F.col("m").alias("v")))
                          .where("u != v").distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before:
            return now
        before = state
