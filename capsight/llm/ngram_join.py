"""Word n-gram Jaccard join by T-occurrence search.

Texts whose shingle sets overlap enough are linked, and every document gets
the smallest id it can reach. The work is cut down in exact steps:

1. Equal shingle sets count as one set.
2. Shingles meet in hash buckets, which count the sets that hold each. A set
   can only have a partner if enough of its shingles are held by others too.
3. Of the remaining sets, two partners must share one of their rarest shingles
   (prefix filter), so the components over those hold every partner pair.
4. Inside a component, inverted lists are searched with DivideSkip: short lists
   are merged, long ones probed by binary search, and the sets that occur in at
   least T lists are checked against the similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.functions.columns import cut_lineage
from capsight.llm.arrays import (SPACED_WORDS, distinct_pairs, mix, shingles, split_words,
                                 text_slices)
from capsight.llm.exchange import bucket_count, pack, packed_schema, unpack
from capsight.llm.graph import components

#: Sets of one component that one task searches; a larger component is cut
#: into pieces that are searched side by side.
PIECE = 2000
#: Weight of a binary probe against a merge step, for choosing the long lists.
PROBE_COST = 0.0085


def _sets(column, n: int):
    """Per slice of texts: first row, distinct (text, shingle) pairs, set
    sizes and set fingerprints (0 for an empty set)."""
    for row, data, offsets in text_slices(column):
        text, value = distinct_pairs(*shingles(split_words(data, offsets, SPACED_WORDS), n))
        size = np.bincount(text, minlength=len(offsets) - 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value), dtype=np.uint64)])
        ends = np.cumsum(size)
        print_ = mix(total[ends] - total[ends - size] + size.astype(np.uint64))
        yield row, text, value, size, np.where(size > 0, print_, np.uint64(0)).view(np.int64)


def shingle_sets(docs: DataFrame, n: int = 4) -> DataFrame:
    """(doc_id, n_shingles, set_id) of each document; equal sets have equal
    ids. A null or wordless text has no shingles and a null set id."""
    def scan(batches):
        for batch in batches:
            for row, _, _, size, ids in _sets(batch.column("text"), n):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(size)), pa.array(size.astype(np.int64)),
                     pa.array(ids, mask=size == 0)], ["doc_id", "n_shingles", "set_id"])
    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, set_id long")


def _shared(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Sets that may have a partner: (set_id, size, tokens, live), tokens being
    the shingles that other sets hold too, rarest first, and live how many of
    them lie in the prefix."""
    buckets = bucket_count(docs.sparkSession)

    def send(batches):
        for batch in batches:
            seen, parts = set(), []
            for _, text, value, size, ids in _sets(batch.column("text"), n):
                fresh = np.zeros(len(ids), bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= np.array([i not in seen for i in ids.tolist()], bool)
                seen.update(ids.tolist())
                use = fresh[text]
                text = text[use]
                parts.append((value[use], ids[text], size[text].astype(np.int32)))
            if parts:
                value, ids, size = map(np.concatenate, zip(*parts))
                yield pack(value, buckets, shingle=value, set_id=ids, size=size)

    def meet(table: pa.Table) -> pa.Table:
        value = unpack(table, "shingle", np.uint64)
        order = np.argsort(value)
        value = value[order]
        same = value[1:] == value[:-1]
        twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        order, value = order[twice], value[twice]
        ids = unpack(table, "set_id", np.int64)[order]
        size = unpack(table, "size", np.int32)[order]
        order = np.lexsort((ids, value))
        value, ids, size = value[order], ids[order], size[order]
        keep = np.ones(len(ids), bool)
        keep[1:] = (ids[1:] != ids[:-1]) | (value[1:] != value[:-1])
        value, ids, size = value[keep], ids[keep], size[keep]
        _, at, held = np.unique(value, return_inverse=True, return_counts=True)
        held = held[at].astype(np.int32)
        use = held > 1
        return pa.Table.from_batches([pack(ids[use].view(np.uint64), buckets, shingle=value[use],
                                           set_id=ids[use], size=size[use], held=held[use])])

    def choose(table: pa.Table) -> pa.Table:
        ids = unpack(table, "set_id", np.int64)
        value = unpack(table, "shingle", np.int64)
        order = np.lexsort((value, unpack(table, "held", np.int32), ids))
        ids, value = ids[order], value[order]
        size = unpack(table, "size", np.int32)[order].astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)])
        count, size = np.diff(starts, append=len(ids)), size[starts]
        least = -(-size * percent // 100)
        good = count >= least
        ends = np.concatenate([[0], np.cumsum(count[good])]).astype(np.int32)
        return pa.Table.from_arrays(
            [pa.array(ids[starts][good]), pa.array(size[good]),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(value[np.repeat(good, count)])),
             pa.array((count - least + 1)[good].astype(np.int32))], ["set_id", "size", "tokens", "live"])

    columns = ("shingle", "set_id", "size")
    met = (docs.select("text").mapInArrow(send, packed_schema(*columns))
           .groupBy("bucket").applyInArrow(meet, packed_schema(*columns, "held")))
    return met.groupBy("bucket").applyInArrow(
        choose, "set_id long, size long, tokens array<long>, live int")


def occurrence_links(sizes: np.ndarray, tokens: list[np.ndarray], held: np.ndarray,
                     asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets that share enough tokens: a spanning forest, so that
    sets known to be connected are not linked again.

    Sets with ``held`` are put in the inverted lists, those with ``asks``
    search them. ``sizes`` are full set sizes; ``tokens`` hold at least all
    members that a set has in common with any other.
    """
    inverted: dict[int, list[int]] = {}
    for i in np.flatnonzero(held).tolist():
        for t in tokens[i].tolist():
            inverted.setdefault(t, []).append(i)
    lists = {t: np.array(x, np.int64) for t, x in inverted.items() if len(x) > 1 or not asks[x[0]]}
    label, links = np.arange(len(sizes)), []
    for i in np.flatnonzero(asks).tolist():
        own = sorted((lists[t] for t in tokens[i].tolist() if t in lists), key=len)
        least = -(-int(sizes[i]) * percent // 100)
        if len(own) < least:
            continue
        long = min(int(least / (PROBE_COST * np.log2(len(own[-1]) + 1) + 1)), least - 1)
        short = own[:len(own) - long]
        found, count = np.unique(np.concatenate(short), return_counts=True)
        keep = (count >= least - long) & (label[found] != label[i])
        found, count = found[keep], count[keep]
        for x in own[len(own) - long:]:
            if not len(found):
                break
            at = np.searchsorted(x, found)
            count = count + (x[np.minimum(at, len(x) - 1)] == found)
        union = sizes[found] + sizes[i] - count
        for j in found[100 * count >= percent * union].tolist():
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def _search(records: DataFrame, percent: int) -> DataFrame:
    """(a, b) links found in each piece of each component."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        lists = table.column("tokens").combine_chunks()
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        links = occurrence_links(
            table.column("size").to_numpy(), [flat[a:b] for a, b in zip(ends[:-1], ends[1:])],
            table.column("held").to_numpy(), table.column("asks").to_numpy(), percent)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return records.groupBy("block", "piece").applyInArrow(run, "a long, b long")


def set_links(docs: DataFrame, n: int = 4, percent: int = 85, piece: int = PIECE) -> DataFrame:
    """(a, b) links that connect all similar shingle sets of ``docs``."""
    sets = cut_lineage(_shared(docs, n, percent))
    prefix = sets.select("set_id", F.explode(F.slice("tokens", 1, F.col("live"))).alias("token"))
    heads = prefix.groupBy("token").agg(F.min("set_id").alias("head"), F.count("*").alias("k"))
    near = prefix.join(heads.where("k > 1"), "token").select(
        F.col("set_id").alias("a"), F.col("head").alias("b")).where("a != b").distinct()
    blocks = cut_lineage(components(near).select(F.col("node").alias("set_id"),
                                                 F.col("component").alias("block")))
    pieces = blocks.groupBy("block").agg(F.ceil(F.count("*") / piece).alias("pieces"))
    records = sets.join(blocks, "set_id").join(pieces, "block").withColumn(
        "piece", F.pmod(F.xxhash64("set_id"), F.col("pieces")))
    yes, no = F.lit(True), F.lit(False)
    links = cut_lineage(_search(records.withColumns({"held": yes, "asks": yes}), percent))
    large = records.where("pieces > 1")
    if pieces.where("pieces > 1").isEmpty():
        return links
    # First one set of each part found so far, then every set outside the
    # largest part, asks all pieces: any link left has one end outside it.
    for heads_only in (True, False):
        parts = components(links).withColumnRenamed("node", "set_id")
        known = large.join(parts, "set_id", "left").withColumn(
            "part", F.coalesce("component", "set_id")).drop("component")
        if heads_only:
            asking = known.where("part = set_id")
        else:
            sizes = known.groupBy("block", "part").count()
            most = sizes.groupBy("block").agg(F.max_by("part", F.struct("count", "part")).alias("most"))
            asking = known.join(most, "block").where("part != most").drop("most")
        spread = asking.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                 F.col("pieces") - 1)))
        both = (large.withColumns({"held": yes, "asks": no}).drop("pieces")
                .unionByName(spread.drop("part", "pieces").withColumns({"held": no, "asks": yes})))
        links = cut_lineage(links.union(_search(both, percent)))
    return links


def similar_documents(docs: DataFrame, n: int = 4, percent: int = 85,
                      piece: int = PIECE) -> DataFrame:
    """Group documents whose word ``n``-gram sets are similar.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Two documents link when ``100 * shared >= percent * union``.
    Returns (doc_id, n_shingles, component_id), the last being the smallest
    doc_id reachable through links. Documents of fewer than ``n`` words have
    one shingle of all words; null, empty and wordless texts link with nothing.
    """
    own = cut_lineage(shingle_sets(docs, n))
    joined = components(set_links(docs, n, percent, piece))
    first = own.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    part = first.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    least = part.groupBy("component").agg(F.min("first").alias("component_id"))
    named = part.join(least, "component").select("set_id", "component_id")
    return own.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
