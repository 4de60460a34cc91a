"""Packs tokenised documents into training sequences of one length.

Each document goes where the sum over residual gaps g of (open sequences with
gap g) squared becomes smallest. Keeping those counts even leaves a sequence
with a fitting gap for most later documents.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capsight.functions.columns import cut_lineage
from capsight.llm.arrays import SPACED_WORDS, WHITE, split_words, text_slices

#: Pieces that one task packs together, about.
GROUP = 20_000
#: Words a task remembers the ids of; beyond, it forgets all and starts anew.
REMEMBERED = 3_000_000
_EXACT = np.arange(256, dtype=np.uint8)
_EXACT[0] = 255
_EXACT[list(WHITE)] = 0
_MARK = "\x01"
#: New words that are tokenised at once; the tokenizer's results are bulky.
_AT_ONCE = 5_000


class WordIds:
    """Token ids of texts, each distinct word being tokenised once.

    Valid for tokenizers that drop white space, ignore case and never join
    words across white space.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.start = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per word); a lone mark between words shows where they end."""
        joined = [f" {_MARK} ".join(words[i:i + 200]) + f" {_MARK}" for i in range(0, len(words), 200)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(
            joined, add_special_tokens=False)])
        cuts = np.flatnonzero(ids == self.mark)
        if len(cuts) != len(words):  # some word holds the mark itself
            each = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
            return np.array([i for x in each for i in x], np.uint32), np.array([len(x) for x in each])
        return np.delete(ids, cuts), np.diff(cuts, prepend=-1) - 1

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, ends of each text's ids)."""
        raw = data.tobytes()
        # Special tokens are matched in their exact case.
        words = split_words(data, offsets, _EXACT if b"<|" in raw else SPACED_WORDS)
        value, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(value) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, value)
        new = np.ones(len(value), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != value
        if new.any():
            inside = np.flatnonzero(SPACED_WORDS[data])
            begin = inside[words.starts[first[new]]].tolist()
            length = words.lengths[first[new]].tolist()
            texts = [raw[b:b + n].decode() for b, n in zip(begin, length)]
            ids, count = map(np.concatenate, zip(*(
                self._encode(texts[i:i + _AT_ONCE]) for i in range(0, len(texts), _AT_ONCE))))
            start = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, ids])
            self.known, self.start, self.count = (
                np.insert(old, at[new], x) for old, x in
                ((self.known, value[new]), (self.start, start), (self.count, count)))
            at = np.searchsorted(self.known, value)
        start, count = self.start[at][which], self.count[at][which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(start - total[:-1], count) + np.arange(total[-1])]
        return ids, total[words.bounds[1:]]


_LOADED: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of the tokenised documents.

    ``tokenizer`` is a file every executor can read. A document is its ids and
    ``end_id``; one of more than ``length`` is cut into pieces of that length,
    the last one shorter. A null or empty text is ``end_id`` alone.
    """
    def scan(batches):
        if tokenizer not in _LOADED:  # once for each Python worker
            # Other tasks use the remaining cores, so the tokenizer starts no threads.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _LOADED[tokenizer] = WordIds(tokenizer)
        # Arrow may still hold what earlier tasks of this worker have freed.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            own = batch.column("doc_id")
            for row, data, offsets in text_slices(batch.column("text"), 2 << 20):
                ids, ends = _LOADED[tokenizer].texts(data, offsets)
                ids = np.insert(ids, ends, np.uint32(end_id)).astype("<u4")
                size = np.diff(ends, prepend=0) + 1
                count = -(-size // length)
                doc = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * length
                took = np.minimum(size[doc] - start, length)
                begin = ((np.cumsum(size) - size)[doc] + start) * 4
                view = memoryview(ids.tobytes())
                crc = [zlib.crc32(view[b:b + 4 * n]) for b, n in zip(begin.tolist(), took.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [own.take(pa.array(row + doc)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(took), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each size, larger ones placed first.

    ``open_[g]`` sequences have gap g. Using one of gap g for size s changes the
    sum of squares by 2 * (open_[g - s] - open_[g] + 1), without the terms of a
    gap of 0, since a full sequence is closed. Ties go to the smallest gap.
    """
    open_ = np.zeros(capacity + 1, np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    used: list[int] = []
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        s = int(sizes[i])
        change = 2 * (open_[:capacity + 1 - s] - open_[s:]) + 2
        change[0] = 1 - 2 * open_[s]
        change[open_[s:] == 0] = np.iinfo(np.int64).max
        rest = int(np.argmin(change))
        if open_[rest + s]:
            at = stacks[rest + s].pop()
            open_[rest + s] -= 1
        else:
            at, rest = len(used), capacity - s
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += s
        if rest:
            open_[rest] += 1
            stacks[rest].append(at)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to
    ``capacity``. Rows are dealt at random into groups of about ``group``, each
    packed by one task, so at most a few sequences of each group stay open."""
    groups = max(1, round(pieces.count() / group))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
        first = table.column("part")[0].as_py() << 32
        return table.drop_columns("part").append_column(
            "sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents and pack their pieces into sequences."""
    return pack_pieces(cut_lineage(token_pieces(docs, tokenizer, length, end_id)), length)
