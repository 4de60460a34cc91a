"""Prefix tree of conversations, with totals of every subtree.

Conversations that begin with the same turns share a path from the root, so the
tree shows what a cache of shared prefixes would save, and where conversations
part.

A prefix is named by 128 bits that every turn in it changes by its place, role and
text; equal names stand for equal prefixes. Subtree totals follow the recursion of
van Emde Boas trees. The tree is cut at half its depth into an upper tree and the
lower trees that hang off its lowest nodes, each of these is cut at half depth
again, and so on down to single nodes. On the way back, each level takes the
totals of all its lower trees at once and grafts them onto the ancestors in the
upper trees above. So the number of steps grows with the logarithm of the longest
conversation, however many turns or copies there are.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.columns import cut_lineage

#: Ids that differ in so many last bits only are joined to one piece of text
#: before they meet the others of their node.
PIECE_BITS = 12
_TOTALS = ("n_leaves", "saved")


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from the empty prefix at depth 0:
    its ``name``, the name of its ``parent``, the code points of its last text
    (``chars``), and whether the conversation goes on after it (``more``)."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    start = conversations.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"),
                                 F.lit(0).cast("long").alias("b"), F.lit(0).alias("chars")).distinct()
    placed = (turns.where("conv_id is not null")
              .select("conv_id", "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("text"),
                      F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).alias("chars"))
              .select("conv_id", F.row_number().over(order).alias("depth"), "text", "b", "chars")
              .select("conv_id", "depth", F.xxhash64("depth", "text").alias("a"),
                      F.xxhash64("depth", "b").alias("b"), "chars"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    whole = so_far.rowsBetween(Window.unboundedPreceding, 0)
    return (start.where("conv_id is not null").unionByName(placed)
            .withColumn("name", F.struct(F.bit_xor("a").over(whole).alias("a"), F.bit_xor("b").over(whole).alias("b")))
            .select("conv_id", "depth", "name", F.lag("name").over(so_far).alias("parent"), "chars",
                    F.lead("depth").over(so_far).isNotNull().alias("more")))


def _in_lower_half(depth: Column, level: int) -> Column:
    """Whether a node lies in the lower half of its tree of ``2 ** (level + 1)``
    depths."""
    return depth.bitwiseAND(F.lit(1 << level)) != 0


def _tops(nodes: DataFrame, level: int) -> DataFrame:
    """Totals of the nodes that are the tops of lower trees at one level."""
    return nodes.where(_in_lower_half(F.col("depth"), level)
                       & (F.col("depth").bitwiseAND(F.lit((1 << level) - 1)) == 0)).select("parent", *_TOTALS)


def _cuts(prefixes: DataFrame, levels: int) -> DataFrame:
    """(level, cut, name, parent, depth): for each level, the lowest nodes of the
    upper trees that have lower trees below them (``cut``), each with its
    ancestors in that upper tree, itself included."""
    steps = []
    for level in range(levels):
        block = Window.partitionBy("conv_id", F.shiftright("depth", level))
        last = F.max(F.struct("depth", "name", "more")).over(block)
        prefixes = prefixes.withColumn(f"_last{level}", last)
        last = F.col(f"_last{level}")
        cut = (~_in_lower_half(F.col("depth"), level) & last["more"]
               & (last["depth"].bitwiseAND(F.lit((1 << level) - 1)) == (1 << level) - 1))
        steps.append(F.when(cut, F.struct(F.lit(level).alias("level"), last["name"].alias("cut"))))
    return (prefixes.select(F.explode(F.array_compact(F.array(*steps))).alias("at"), "name", "parent", "depth")
            .select("at.level", "at.cut", "name", "parent", "depth").distinct())


def _joined_ids(prefixes: DataFrame) -> DataFrame:
    """(name, ends_sha256): a hash of the ids of the conversations that end at each
    node, in numeric order, comma-joined. Ids are joined to pieces first, so that
    a node where very many end is neither sorted nor held by one task."""
    pieces = (prefixes.where("not more")
              .groupBy("name", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        name, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != name:
                    if name:
                        done.append((*name, running.hexdigest()))
                    name, running = (a, b), hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("abh", d)) for d in done], _DIGEST)
        if name:
            yield pa.RecordBatch.from_pylist([dict(zip("abh", (*name, running.hexdigest())))], _DIGEST)
    return (pieces.repartition("name").sortWithinPartitions("name", "piece").select("name.a", "name.b", "ids")
            .mapInArrow(digest, "a long, b long, h string")
            .select(F.struct("a", "b").alias("name"), F.col("h").alias("ends_sha256")))


_DIGEST = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("h", pa.string())])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the prefix tree: its smallest ``conv_id``,
    ``depth``, ``parent_conv_id`` (null at the root), ``n_convs`` that begin with
    it, ``n_children``, ``n_leaves`` of its subtree, ``saved_tokens`` (over its
    subtree, the code points that all but one conversation need not repeat) and
    ``ends_sha256``.

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of
    ``turn``, null first; equal ones by role and text, and repeated rows are
    repeated turns. A null role or text is an empty one, and turns without conv_id
    are left out. ``conversations`` may list conversations without turns, which
    end at the root. Without any conversation there is no node.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id") if conversations is None else \
        conversations.select("conv_id").union(turns.select("conv_id"))
    prefixes = cut_lineage(conversation_prefixes(turns, ids))
    nodes = cut_lineage(
        prefixes.groupBy("name", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"),
            F.first("chars").alias("chars"), F.max("more").alias("inner"))
        .select("name", "depth", "conv_id", "n_convs", "parent", (~F.col("inner")).cast("long").alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    levels = max(1, (nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    cuts = cut_lineage(_cuts(prefixes, levels))
    sums = [F.sum(c).alias(c) for c in _TOTALS]
    grafted: list[DataFrame] = []
    for level in range(levels):
        below = reduce(DataFrame.unionByName, [_tops(g, level) for g in (nodes, *grafted)])
        below = below.groupBy(F.col("parent").alias("cut")).agg(*sums)
        grafted.append(cut_lineage(cuts.where(F.col("level") == level).join(below, "cut")
                                   .groupBy("name", "parent", "depth").agg(*sums)))
    parts = [g.select("name", F.lit(0).alias("child"), *_TOTALS) for g in (nodes, *grafted)]
    parts.append(nodes.where("parent is not null").select(
        F.col("parent").alias("name"), F.lit(1).alias("child"), *(F.lit(0).cast("long").alias(c) for c in _TOTALS)))
    totals = reduce(DataFrame.unionByName, parts).groupBy("name").agg(F.sum("child").alias("n_children"), *sums)
    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*_TOTALS).join(totals, "name").join(_joined_ids(prefixes), "name", "left")
            .join(above, "parent", "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
