"""A positional inverted index of training texts, and phrase search in it.

The index is a Parquet table of segments. A segment covers some whole
documents and holds, for each word hash, the sorted positions where the word
stands. A search starts from a phrase's rarest word in the segment, moves that
word's positions back by its place in the phrase, and keeps those where every
other word's list has the position that its own place asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from capsight.llm.arrays import PLAIN_WORDS, split_words, text_slices

#: Words in a segment, about; a longer document has a segment to itself.
SEGMENT_WORDS = 2_000_000
#: Query words that are sent to the tasks at once; more are searched in blocks.
QUERY_WORDS = 2_000_000
_PARTS = {"doc_ids": np.int64, "firsts": np.int32, "terms": np.uint64, "ends": np.int32,
          "places": np.int32}


def _segment(ids: list, counts: list, hashes: list) -> pa.RecordBatch:
    """Positions run through the segment, with one left free after each text,
    so that no phrase spans two texts."""
    count = np.concatenate(counts)
    firsts = np.concatenate([[0], np.cumsum(count + 1)]).astype(np.int32)
    value = np.concatenate(hashes)
    place = np.arange(len(value)) + np.repeat(np.arange(len(count)), count)
    order = np.argsort(value, kind="stable")
    terms, starts = np.unique(value[order], return_index=True)
    parts = {"doc_ids": np.concatenate(ids), "firsts": firsts, "terms": terms,
             "ends": np.append(starts, len(value)), "places": place[order]}
    return pa.RecordBatch.from_arrays(
        [pa.array([parts[k].astype(t).tobytes()], pa.binary()) for k, t in _PARTS.items()], list(_PARTS))


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) to ``path`` and return it.
    Words are runs of ASCII letters and digits and all characters beyond
    ASCII, in lower case; null and wordless texts are listed with no words."""
    def scan(batches: Iterator[pa.RecordBatch]):
        ids, counts, hashes, held = [], [], [], 0
        for batch in batches:
            own = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, PLAIN_WORDS)
                if held and held + len(words.hashes) > SEGMENT_WORDS:
                    yield _segment(ids, counts, hashes)
                    ids, counts, hashes, held = [], [], [], 0
                ids.append(own[row:row + len(offsets) - 1])
                counts.append(np.diff(words.bounds))
                hashes.append(words.hashes)
                held += len(words.hashes)
        if ids:
            yield _segment(ids, counts, hashes)
    docs.select("doc_id", "text").mapInArrow(scan, ", ".join(f"{k} binary" for k in _PARTS)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """(doc_id, n_words) of every document in the index."""
    def read(batches):
        for batch in batches:
            for ids, firsts in zip(batch.column("doc_ids").to_pylist(), batch.column("firsts").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(ids, np.int64)),
                     pa.array(np.diff(np.frombuffer(firsts, np.int32)).astype(np.int64) - 1)],
                    ["doc_id", "n_words"])
    return index.select("doc_ids", "firsts").mapInArrow(read, "doc_id long, n_words long")


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` words, or all words if there are fewer."""
    return np.lib.stride_tricks.sliding_window_view(words, min(length, len(words)))


def _find(segment: dict, vocabulary: np.ndarray, phrases: dict, within: int | None):
    """(phrase number, first position) of every match in a segment."""
    terms, ends, places = segment["terms"], segment["ends"], segment["places"]
    at = np.minimum(np.searchsorted(terms, vocabulary), max(len(terms) - 1, 0))
    count = np.where(terms[at] == vocabulary, np.diff(ends)[at], 0) if len(terms) else 0 * at
    for words, numbers in phrases.values():
        often = count[words]
        for i in np.flatnonzero(often.min(axis=1) > 0).tolist():
            order = np.argsort(often[i], kind="stable")
            lists = [places[ends[t]:ends[t + 1]] for t in at[words[i][order]]]
            found = lists[0] if within is not None else lists[0] - order[0]
            for place, x in zip(order[1:].tolist(), lists[1:]):
                if not len(found):
                    break
                if within is None:
                    k = np.searchsorted(x, found + place)
                    found = found[x[np.minimum(k, len(x) - 1)] == found + place]
                else:
                    k = np.searchsorted(x, found - within)
                    found = found[(k < len(x)) & (x[np.minimum(k, len(x) - 1)] <= found + within)]
            if len(found):
                yield numbers[i], found


def find_phrases(index: DataFrame, items: DataFrame, length: int = 10,
                 within: int | None = None) -> DataFrame:
    """Where the indexed documents hold passages of ``items`` (item_id, text).

    A passage is a run of ``length`` words of an item, or a whole item of fewer
    words. Returns (item_id, doc_id, first_word, n_words), words counted from 0,
    one row per match, runs of overlapping matches of an item joined. With
    ``within``, the words of a passage may stand in any order, each at most that
    many words from the rarest one, and a row marks that word. Items without
    words match nothing. The items are sent to the tasks in blocks of bounded
    size, so there may be any number of them.
    """
    spark = index.sparkSession
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // (2 * QUERY_WORDS) + 1
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        ids, runs = part["item_id"].to_numpy(), []
        for _, data, offsets in text_slices(pa.array(part["text"], pa.string())):
            words = split_words(data, offsets, PLAIN_WORDS)
            runs += np.split(words.hashes, words.bounds[1:-1])
        vocabulary = np.unique(np.concatenate(runs)) if runs else np.empty(0, np.uint64)
        grouped: dict[int, list] = {}
        for item, run in enumerate(runs):
            if len(run):
                found = np.unique(_windows(np.searchsorted(vocabulary, run), length), axis=0)
                grouped.setdefault(found.shape[1], []).append((found, np.full(len(found), item)))
        phrases = {n: tuple(map(np.concatenate, zip(*x))) for n, x in grouped.items()}
        query = spark.sparkContext.broadcast((ids, vocabulary, phrases, {
            item: min(length, len(run)) for item, run in enumerate(runs)}))

        def search(batches):
            ids, vocabulary, phrases, size = query.value
            for batch in batches:
                for row in batch.to_pylist():
                    segment = {k: np.frombuffer(row[k], t) for k, t in _PARTS.items()}
                    hits = list(_find(segment, vocabulary, phrases, within))
                    if not hits:
                        continue
                    item = np.repeat([i for i, _ in hits], [len(x) for _, x in hits])
                    place = np.concatenate([x for _, x in hits]).astype(np.int64)
                    order = np.lexsort((place, item))
                    item, place = item[order], place[order]
                    n = np.array([size[i] for i in item.tolist()]) if within is None else np.ones(len(item), int)
                    doc = np.searchsorted(segment["firsts"], place, "right") - 1
                    new = np.ones(len(item), bool)
                    new[1:] = ((item[1:] != item[:-1]) | (doc[1:] != doc[:-1])
                               | (place[1:] > place[:-1] + n[:-1]))
                    first = np.flatnonzero(new)
                    last = np.append(first[1:], len(item)) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[item[first]]), pa.array(segment["doc_ids"][doc[first]]),
                         pa.array(place[first] - segment["firsts"][doc[first]]),
                         pa.array(place[last] + n[last] - place[first])],
                        ["item_id", "doc_id", "first_word", "n_words"])
        kind = items.schema["item_id"].dataType.simpleString()
        found = index.mapInArrow(search, f"item_id {kind}, doc_id long, first_word long, n_words long")
        out = found if out is None else out.union(found)
    return out


def contamination(docs: DataFrame, items: DataFrame, path: str, length: int = 10) -> DataFrame:
    """How much of each document stands in passages of ``items``.

    Indexes ``docs`` at ``path``, then returns per document (doc_id, n_words,
    n_hit, items): its words, those inside any passage, and the sorted ids (as
    strings) of the items that have one. Clean documents have 0 and an empty list.
    """
    index = build_index(docs, path)
    spans = find_phrases(index, items, length).withColumn("end", F.col("first_word") + F.col("n_words"))
    before = Window.partitionBy("doc_id").orderBy("first_word", "end", "item_id").rowsBetween(
        Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest(
        F.col("first_word"), F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = spans.withColumn("new", new).groupBy("doc_id").agg(
        F.sum("new").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return indexed_documents(index).join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
