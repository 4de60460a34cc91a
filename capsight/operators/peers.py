"""Exact k-nearest peers and the peer ceiling.

Peers are found in the space of five standardised outlet features. The raw
features are small integers, so many outlets share one feature vector; the
search runs over distinct vectors and each vector keeps only its k + 1
smallest outlet ids (a per-vector top-k that Spark trims before the
shuffle, so a vector shared by a third of all outlets costs no more). Its result is
one list of k + 1 outlets for each vector, which its outlets share: each leaves
itself out. What is known of the peers travels in the list, so that no outlet is
looked up again by its peers.

The space is cut into blocks of about as many outlets each. A vector is first
compared with its own block. The k + 1 nearest outlets found there bound how far
the true ones can be, so it is then compared only with the blocks that lie within
that distance, and the nearest of all these are exact. The work grows with the number of
outlets, however far apart or dense they are. Only the cutting planes are chosen
from a sample, which decides how even the blocks are and not what is found.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import BROADCAST_MAX_ROWS, cut_lineage, sized_side

# Distances equal to 9 decimals are ties; candidates reach this far past
# the radius that resolves a query.
TIE_EPS = 1e-8

#: Outlets of a block, about, and the most rows that the planes are chosen from.
BLOCK_ROWS = 1000
PLANE_ROWS = 50_000

PEER_FEATURES = ("type_code", "size_code", "cooler_count",
                 "poi_restaurant_count", "poi_school_count")

_PEER = "struct<tie: bigint, peer_id: bigint, distance: double, best: double>"


def _planes(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of ``depth`` levels that halves the sample again and again across its
    widest side: the axis and the place of each cut, children of i at 2i+1 and 2i+2."""
    axis, cut = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
    parts = {0: sample}
    for node in range(len(axis)):
        rows = parts.pop(node)
        if len(rows) and (width := np.ptp(rows, axis=0)).max() > 0:
            axis[node] = width.argmax()
            values = np.sort(rows[:, axis[node]])
            middle = values[(len(values) - 1) // 2]
            cut[node] = middle if middle < values[-1] else values[np.searchsorted(values, middle) - 1]
        over = rows[:, axis[node]] > cut[node]
        parts[2 * node + 1], parts[2 * node + 2] = rows[~over], rows[over]
    return axis, cut


def _floats(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of arrays of ``width`` numbers as a matrix."""
    whole = column if isinstance(column, pa.Array) else column.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _dealt(axis: np.ndarray, cut: np.ndarray, width: int) -> Callable:
    """Adds to each row the block that its place ``z`` lies in."""
    def deal(batches):
        for batch in batches:
            z, node = _floats(batch.column("z"), width), np.zeros(len(batch), int)
            while len(node) and node[0] < len(axis):
                node = 2 * node + 1 + (z[np.arange(len(z)), axis[node]] > cut[node])
            yield batch.append_column("block", pa.array((node - len(axis)).astype(np.int32)))
    return deal


def _nearest(queries: np.ndarray, reach: np.ndarray, table: pa.Table, need: int
             ) -> tuple[pa.Array, np.ndarray]:
    """For each query the ``need`` nearest outlets of a table within its reach, and
    how far the last of them is (infinite if there are fewer)."""
    table = table.sort_by("outlet_id")
    z = _floats(table.column("z"), queries.shape[1])
    ends, far, found, ties, away = [np.zeros(1, int)], [], [], [], []
    for low in range(0, len(queries), 128):
        some = queries[low:low + 128]
        apart = np.sqrt(sum((some[:, j, None] - z[None, :, j]) ** 2 for j in range(z.shape[1])))
        last = (np.partition(apart, need - 1, axis=1)[:, need - 1] if len(z) >= need
                else np.full(len(some), np.inf))
        row, at = np.nonzero(apart <= np.minimum(last + TIE_EPS, reach[low:low + 128])[:, None])
        distance = apart[row, at]
        tie = np.rint(distance * 1e9).astype(np.int64)
        order = np.lexsort((at, tie, row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < need]
        far.append(last)
        found.append(at[order])
        ties.append(tie[order])
        away.append(distance[order])
        ends.append(ends[-1][-1] + np.cumsum(np.bincount(row[order], minlength=len(some))))
    at = np.concatenate(found)
    peers = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(ties)), table.column("outlet_id").combine_chunks().take(pa.array(at)),
         pa.array(np.concatenate(away)), table.column("best").combine_chunks().take(pa.array(at))],
        ["tie", "peer_id", "distance", "best"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), peers), np.concatenate(far)


def peer_lists(features: DataFrame, settings: Settings = DEFAULTS, cols=PEER_FEATURES) -> DataFrame:
    """For each distinct vector of ``cols``, its ``nearest``: the ``settings.peers``
    + 1 nearest outlets, those of the vector itself included, as (peer_id, distance,
    best), where best is their ``max_monthly_volume`` if ``features`` has it. Nearest
    first, ties by smaller id, distances equal to 9 decimals counting as ties."""
    spark, cols, width = features.sparkSession, list(cols), len(cols)
    best = F.col("max_monthly_volume") if "max_monthly_volume" in features.columns else F.lit(None)
    base = features.select("outlet_id", *[F.col(c).cast("long").alias(c) for c in cols],
                           best.cast("double").alias("best"))
    stats = base.agg(F.count(F.lit(1)).alias("n"),
                     *[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    vector = ", ".join(f"{c} bigint" for c in cols)
    if not stats["n"]:
        return spark.createDataFrame(
            [], f"{vector}, nearest array<struct<peer_id: bigint, distance: double, best: double>>")
    need = min(settings.peers + 1, stats["n"])
    z = F.array(*[(F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"]) if stats[f"s_{c}"] else F.lit(0.0)
                  for c in cols])

    # The need smallest ids of every vector; the first stands for the vector.
    place = F.row_number().over(Window.partitionBy(*cols).orderBy("outlet_id"))
    members = cut_lineage(base.withColumn("place", place).where(F.col("place") <= need).withColumn("z", z))
    rows = members.count()
    sample = members.sample(min(1.0, PLANE_ROWS / rows), seed=settings.seed).select("z").toArrow()
    axis, cut = _planes(_floats(sample.column("z"), width), max(0, math.ceil(math.log2(rows / BLOCK_ROWS))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = cut_lineage(members.mapInArrow(
        _dealt(axis, cut, width), f"outlet_id bigint, {vector}, best double, place int, z array<double>, block int")
        .repartition(parts, "block"))
    edges = blocks.groupBy("block").agg(*[f(F.col("z")[j]) for f in (F.min, F.max) for j in range(width)]).collect()
    number = np.array([r[0] for r in edges], np.int32)
    low, high = np.hsplit(np.array([r[1:] for r in edges], float), 2)

    def within(table: pa.Table) -> pa.Table:
        """Each vector's nearest outlets of its own block, and the other blocks that
        may hold nearer ones."""
        asked = table.filter(pc.equal(table.column("place"), 1))
        if not len(asked):
            return pa.table({**{c: pa.array([], pa.int64()) for c in cols}, "z": pa.array([], pa.list_(pa.float64())),
                             "reach": pa.array([], pa.float64()), "others": pa.array([], pa.list_(pa.int32())),
                             "nearest": pa.array([], pa.list_(pa.struct(peer)))})
        places, own = _floats(asked.column("z"), width), table.column("block")[0].as_py()
        nearest, far = _nearest(places, np.full(len(places), np.inf), table, need)
        reach, others, ends = far + TIE_EPS, [], [0]
        for place, most in zip(places, reach):
            gap = np.maximum(np.maximum(low - place, place - high), 0.0)
            others.append(number[((gap ** 2).sum(axis=1) <= most ** 2) & (number != own)])
            ends.append(ends[-1] + len(others[-1]))
        return pa.table({**{c: asked.column(c) for c in cols}, "z": asked.column("z"), "reach": reach,
                         "others": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(others))),
                         "nearest": nearest})

    def beyond(asked: pa.Table, table: pa.Table) -> pa.Table:
        """What one block adds to the nearest outlets of vectors of other blocks."""
        if not len(asked):
            return pa.table({**{c: pa.array([], pa.int64()) for c in cols},
                             "nearest": pa.array([], pa.list_(pa.struct(peer)))})
        nearest, _ = _nearest(_floats(asked.column("z"), width), asked.column("reach").to_numpy(), table, need)
        return pa.table({**{c: asked.column(c) for c in cols}, "nearest": nearest})

    peer = [("tie", pa.int64()), ("peer_id", pa.int64()), ("distance", pa.float64()), ("best", pa.float64())]
    first = cut_lineage(blocks.groupBy("block").applyInArrow(
        within, f"{vector}, z array<double>, reach double, others array<int>, nearest array<{_PEER}>"))
    asked = first.select(*cols, "z", "reach", F.explode("others").alias("block")).repartition(parts, "block")
    more = asked.groupBy("block").cogroup(blocks.repartition(parts, "block").groupBy("block")).applyInArrow(
        beyond, f"{vector}, nearest array<{_PEER}>")
    ranked = F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, need)
    return cut_lineage(first.select(*cols, "nearest").unionByName(more).groupBy(*cols).agg(ranked.alias("nearest"))
                       .withColumn("nearest", F.transform("nearest", lambda p: F.struct(
                           p["peer_id"].alias("peer_id"), p["distance"].alias("distance"), p["best"].alias("best")))))


def _with_peers(features: DataFrame, lists: DataFrame, settings: Settings) -> DataFrame:
    """(outlet_id, peers): the list of each outlet's vector without the outlet.

    One vector may be shared by a large share of all outlets, so the lists are
    broadcast when their size allows."""
    cols = [c for c in lists.columns if c != "nearest"]
    own = features.select("outlet_id", *[F.col(c).cast("long").alias(c) for c in cols])
    others = F.filter("nearest", lambda p: p["peer_id"] != F.col("outlet_id"))
    few = sized_side(lists, BROADCAST_MAX_ROWS // (settings.peers + 1))
    return own.join(few, cols).select("outlet_id", F.slice(others, 1, settings.peers).alias("peers"))


def knn_peers(features: DataFrame, lists: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """(outlet_id, peer_rank, peer_id, distance) for the ``settings.peers`` nearest
    other outlets, from the lists of :func:`peer_lists`."""
    return (_with_peers(features, lists, settings).select("outlet_id", F.posexplode("peers").alias("at", "peer"))
            .select("outlet_id", (F.col("at") + 1).alias("peer_rank"), "peer.peer_id", "peer.distance"))


def peer_ceiling(features: DataFrame, lists: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per outlet: the interpolated percentile of its peers' best months and a cap
    of a multiple of it; both are null for an outlet without peers."""
    values = F.array_sort(F.filter(F.transform("peers", lambda p: p["best"]), lambda v: v.isNotNull()))
    at = settings.peer_quantile * (F.size("best") - 1)
    low, high = (F.get("best", f(at).cast("int")) for f in (F.floor, F.ceil))
    between = F.when(F.ceil(at) == F.floor(at), low).otherwise(
        (F.ceil(at) - at) * low + (at - F.floor(at)) * high)
    ceilings = (_with_peers(features, lists, settings).select("outlet_id", values.alias("best"))
                .select("outlet_id", between.alias("peer_p90")))
    return (features.select("outlet_id").join(ceilings, "outlet_id", "left")
            .withColumn("peer_cap", F.lit(settings.peer_cap_factor) * F.col("peer_p90")))
