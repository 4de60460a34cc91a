"""Scores texts by how usual their word sequences are in the whole corpus.

The score is the stupid-backoff estimate. A word after ``order - 1`` others
scores the share of the whole sequence among all uses of the words before it. A
sequence seen less than ``MIN_USES`` times is cut by its first word, and the
score multiplied by ``BACKOFF``; a word alone scores its share of all words.

Every word and sequence of the corpus is counted, under a 64-bit hash. The texts
are dealt into parts. A part asks for each of its distinct sequences once, with
its own count, so frequent ones cost no more than others. The counts are summed
by hash range and returned in the order in which the part asked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.arrays import _STEP, PLAIN_WORDS, mix, split_words, text_slices
from capsight.llm.exchange import bucket_count

BACKOFF = 0.4
MIN_USES = 2


def _sequences(column: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The row of each word, its place in the text, and for each length up to
    ``order`` the hashes of the sequences that end at the words with enough
    others before them."""
    words, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, data, offsets in text_slices(column):
        found = split_words(data, offsets, PLAIN_WORDS)
        words.append(found.hashes)
        sizes.append(np.diff(found.bounds))
    word, size = np.concatenate(words), np.concatenate(sizes)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    ends, out = word, [word]
    for n in range(1, order):
        ends = np.concatenate([ends[:1], mix(ends[:-1] * _STEP + word[1:])])
        out.append(ends[place >= n])
    return row, place, out


def _to_bytes(values: np.ndarray) -> bytes:
    """Small 64-bit values, compressed: all first bytes stand before
    all second ones, and the number of bytes before everything."""
    data = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _from_bytes(data: bytes) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _steps(rising: np.ndarray) -> np.ndarray:
    """The first value and the differences, which ``np.cumsum`` undoes."""
    return np.diff(rising, prepend=rising.dtype.type(0))


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """(doc_id, n_words, log_score, perplexity) of every whole text under the
    counts of all of ``docs``. ``log_score`` sums natural logarithms over
    the words; ``perplexity`` is the inverse geometric mean of the word scores.
    A text without words, or null, has 0 words, log_score 0 and no perplexity."""
    buckets = bucket_count(docs.sparkSession)
    # By content, so that a part that is computed again has the same texts.
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int").alias("part"),
                        "doc_id", "text")
    limits = np.array([2**64 * i // buckets for i in range(1, buckets)], np.uint64)

    def ask(table: pa.Table) -> pa.Table:
        row, _, found = _sequences(table.column("text"), order)
        hashes, uses = np.unique(np.concatenate(found), return_counts=True)
        cuts = np.searchsorted(hashes, limits)
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()] * buckets, pa.int32()),
            "bucket": pa.array(range(buckets), pa.int32()),
            "n_words": pa.array([len(row)] * buckets, pa.int64()),
            "hashes": pa.array((_to_bytes(_steps(h)) for h in np.split(hashes, cuts)), pa.binary()),
            "uses": pa.array(map(_to_bytes, np.split(uses, cuts)), pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(_from_bytes(x)) for x in table.column("hashes").to_pylist()]
        uses = np.concatenate([_from_bytes(x) for x in table.column("uses").to_pylist()])
        _, which = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(which, uses).astype(np.int64)[which]
        return pa.table({
            "part": table.column("part"), "bucket": table.column("bucket"),
            "n_words": pa.array([sum(table.column("n_words").to_pylist())] * len(table), pa.int64()),
            "uses": pa.array(map(_to_bytes, np.split(total, np.cumsum([len(p) for p in parts])[:-1])), pa.binary())})

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        row, place, found = _sequences(table.column("text"), order)
        _, which = np.unique(np.concatenate(found), return_inverse=True)
        uses = np.concatenate([_from_bytes(x) for x in counts.sort_by("bucket").column("uses").to_pylist()])[which]
        uses = np.split(uses, np.cumsum([len(f) for f in found])[:-1])
        result = np.log(uses[0] / max(1, counts.column("n_words")[0].as_py()))
        before = uses[0]
        for n in range(1, order):
            at = np.flatnonzero(place >= n)
            # The words before a sequence end one word earlier.
            share = np.log(uses[n] / before[at - 1])
            result[at] = np.where(uses[n] >= MIN_USES, share, result[at] + np.log(BACKOFF))
            before = np.zeros(len(row), np.int64)
            before[at] = uses[n]
        return pa.table({"doc_id": table.column("doc_id"),
                         "n_words": np.bincount(row, minlength=len(table)),
                         "log_score": np.bincount(row, result, minlength=len(table))})

    counted = texts.groupBy("part").applyInArrow(
        ask, "part int, bucket int, n_words long, hashes binary, uses binary").groupBy("bucket").applyInArrow(
        count, "part int, bucket int, n_words long, uses binary")
    return texts.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(
        score, "doc_id long, n_words long, log_score double").withColumn(
        "perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
