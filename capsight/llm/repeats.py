"""Removes passages that repeat an earlier document, byte for byte.

A position of a text repeats if the ``length`` bytes from there also start
somewhere in a document of smaller id. This is read off a longest-previous-factor
array: among suffixes in sorted order, the longest match of a suffix in earlier
documents is with the nearest one before it, or after it, that is of a smaller
document. The factor only has to reach ``length``, so suffixes are cut there.

One suffix order of a corpus does not fit anywhere, so it is cut into parts that
can't share a match. Every window of ``length`` bytes is filed under the smallest
hash among the short byte runs in it (its anchor); equal windows have equal
anchors. Anchors of one document only are dropped first. The windows of the others
travel as pieces of text, and each part is sorted by itself. Of equal pieces in one
batch of texts only those of the first document travel: the others repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from capsight.llm.arrays import _LETTER, _STEP, mix, text_slices
from capsight.llm.exchange import bucket_count, pack, packed_schema, shrink, unshrink

#: Bytes hashed for an anchor.
ANCHOR = 16
#: Bytes of pieces handled at once.
BLOCK = 1 << 22


def _slide(x: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every run of ``width`` values, by doubling."""
    size = 1
    while 2 * size <= width:
        x, size = join(x[:-size], x[size:]), 2 * size
    return join(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """(text, first window, last window, anchor) of each run of windows with one
    anchor. Windows start at bytes of ``data`` and never leave their text."""
    if len(data) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    value, size = _LETTER[data], 1
    while size < ANCHOR:
        value, size = value[:-size] * (_STEP + np.uint64(2 * size)) + value[size:], 2 * size
    low = _slide(mix(value), length - ANCHOR + 1, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    cuts = offsets[1:-1][offsets[1:-1] < len(low)]
    first = np.union1d(first, cuts)
    last = np.append(first[1:], len(low)) - 1
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(last, offsets[text + 1] - length)
    good = last >= first
    return text[good], first[good], last[good], low[first[good]]


def _blocks(size: np.ndarray, kind: np.ndarray) -> Iterator[slice]:
    """Consecutive pieces of about ``BLOCK`` bytes together. Neighbours of one kind
    stay together."""
    total = np.concatenate([[0], np.cumsum(size)])
    cuts = np.append(np.flatnonzero(kind[1:] != kind[:-1]) + 1, len(kind))
    at = 0
    while at < len(size):
        end = min(len(size), max(at + 1, int(np.searchsorted(total, total[at] + BLOCK))))
        end = int(cuts[np.searchsorted(cuts, end)])
        yield slice(at, end)
        at = end


def _ragged(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of all given ranges, one after the other."""
    parts = [np.empty(0, np.uint8)]
    for some in _blocks(size, np.arange(len(size))):
        total = np.cumsum(size[some]) - size[some]
        parts.append(data[np.repeat(start[some] - total, size[some]) + np.arange(int(size[some].sum()))])
    return np.concatenate(parts)


def first_copies(data: np.ndarray, size: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each piece of ``data``, the equal piece of the smallest document."""
    raw, ends = data.tobytes(), np.cumsum(size)
    text = [raw[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]
    first: dict[bytes, int] = {}
    copy = np.empty(len(text), np.int64)
    for i in np.argsort(doc, kind="stable").tolist():
        copy[i] = first.setdefault(text[i], i)
    return copy


def previous_smaller(doc: np.ndarray, match: np.ndarray) -> np.ndarray:
    """For suffixes in sorted order, the nearest one before each that is of a smaller
    document and matches it, or -1. ``match`` tells whether a suffix matches the
    one just before it; suffixes match if all neighbours between them do."""
    found = np.where(match, np.arange(len(doc)) - 1, -1)
    left = np.flatnonzero(match)
    while len(left := left[(found[left] >= 0) & (doc[found[left]] >= doc[left])]):
        # Nothing between a suffix and the one it points to is smaller.
        found[left] = found[found[left]]
    return found


def repeated_windows(data: np.ndarray, start: np.ndarray, size: np.ndarray, doc: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, offset) of each window in pieces of text that also starts in a
    piece of a smaller document. Pieces come in the order of their documents."""
    count = size - length + 1
    piece = np.repeat(np.arange(len(size)), count)
    offset = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    if not len(piece):
        return piece, offset
    suffix = np.lib.stride_tricks.sliding_window_view(data, length)[start[piece] + offset]
    suffix = np.ascontiguousarray(suffix).view(f"V{length}").ravel()
    order = np.argsort(suffix, kind="stable")
    suffix, own = suffix[order], doc[piece[order]]
    match = np.concatenate([[False], suffix[1:] == suffix[:-1]])
    before = previous_smaller(own, match)
    after = previous_smaller(own[::-1], np.concatenate([[False], match[:0:-1]]))[::-1]
    later = order[(before >= 0) | (after >= 0)]
    return piece[later], offset[later]


def repeated_ranges(data: np.ndarray, size: np.ndarray, anchor: np.ndarray, doc: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of ranges in pieces of text that repeat a piece of the
    same anchor and a smaller document."""
    copy = first_copies(data, size, doc)
    # A copy of a piece in an earlier document repeats as a whole.
    whole = np.flatnonzero(doc[copy] < doc)
    own = np.flatnonzero(copy == np.arange(len(copy)))
    _, kind, kinds = np.unique(anchor[own], return_inverse=True, return_counts=True)
    own = own[kinds[kind] > 1]
    own = own[np.argsort(doc[own], kind="stable")]
    found, offset = repeated_windows(data, (np.cumsum(size) - size)[own], size[own], doc[own], length)
    order = np.argsort(own[found], kind="stable")
    found, offset = own[found][order], offset[order]
    # More copies of a piece in its own document repeat where it does.
    again = np.flatnonzero((copy != np.arange(len(copy))) & (doc[copy] == doc))
    begin = np.searchsorted(found, copy[again])
    count = np.searchsorted(found, copy[again], "right") - begin
    same = offset[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(int(count.sum()))]
    first = np.concatenate([np.zeros(len(whole), np.int64), offset, same])
    return (np.concatenate([whole, found, np.repeat(again, count)]), first,
            first + np.concatenate([size[whole], np.full(len(offset) + len(same), length)]))


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, start and end in one number) of ranges, joined where they meet.
    A range that starts later than another of its document doesn't end earlier."""
    order = np.lexsort((end, start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])[:len(doc)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return doc[first], start[first] | (end[last] << 32)


def _per_document(packed: DataFrame, column: str, kind: str) -> DataFrame:
    """(doc_id, column): a document's entries from all buckets as one array."""
    def gather(table: pa.Table) -> pa.Table:
        doc, value = unshrink(table, "doc_id", np.int64), unshrink(table, column, kind)
        order = np.argsort(doc, kind="stable")
        ids, first = np.unique(doc[order], return_index=True)
        ends = (np.append(first, len(doc)) * value.itemsize).astype(np.int32)
        return pa.table({"doc_id": ids, column: pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(value[order])])})
    return packed.groupBy("bucket").applyInArrow(gather, f"doc_id long, {column} binary")


def repeated_spans(texts: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, spans) of the documents that repeat earlier ones; ``spans`` packs
    pairs of 32-bit byte positions, start and end, which may overlap."""
    buckets = bucket_count(texts.sparkSession)

    def anchors(batches):
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = []
            for row, data, offsets in text_slices(batch.column("text")):
                text, _, _, anchor = anchor_runs(data, offsets, length)
                parts.append((anchor, ids[row + text]))
            if parts:
                anchor, doc = map(np.concatenate, zip(*parts))
                order = np.argsort(anchor)
                yield shrink(pack(anchor[order], buckets, anchor=anchor[order], doc_id=doc[order]),
                             anchor=np.uint64, doc_id=np.int64)

    def shared(table: pa.Table) -> pa.Table:
        anchor, doc = unshrink(table, "anchor", np.uint64), unshrink(table, "doc_id", np.int64)
        order = np.argsort(anchor)
        anchor, doc = anchor[order], doc[order]
        runs = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(anchor)])
        size = np.diff(runs, append=len(anchor))
        several = np.minimum.reduceat(doc, runs) < np.maximum.reduceat(doc, runs) if len(runs) else runs > 0
        use = np.repeat(several, size)
        anchor, doc = anchor[use], doc[use]
        # In ascending order of anchors, which take less room as differences.
        return pa.Table.from_batches([shrink(pack(doc.view(np.uint64), buckets, doc_id=doc, anchor=anchor),
                                             anchor=np.uint64, doc_id=np.int64)])

    def pieces(batches):
        for batch in batches:
            batch = batch.filter(pc.and_(batch.column("anchor").is_valid(), batch.column("doc_id").is_valid()))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            wanted = batch.column("anchor").to_pylist()
            parts = []
            for row, data, offsets in text_slices(batch.column("text")):
                text, first, last, anchor = anchor_runs(data, offsets, length)
                mine = [np.frombuffer(x or b"", np.uint64) for x in wanted[row:row + len(offsets) - 1]]
                # An anchor that another text of the slice shares is shared too.
                use = np.isin(anchor, np.concatenate(mine)) if mine else np.zeros(0, bool)
                text, first, size = text[use], first[use], (last - first)[use] + length
                parts.append((anchor[use], ids[row + text], first - offsets[text], size, _ragged(data, first, size)))
            if not parts:
                continue
            anchor, doc, start, size, text = map(np.concatenate, zip(*parts))
            # By anchor: equal pieces have equal ones, and similar pieces take less room together.
            order = np.lexsort((anchor, anchor % np.uint64(buckets)))
            text = _ragged(text, (np.cumsum(size) - size)[order], size[order])
            anchor, doc, start, size = anchor[order], doc[order], start[order], size[order]
            begin, repeats = np.cumsum(size) - size, np.zeros(len(size), bool)
            for some in _blocks(size, anchor):
                first = begin[some.start]
                copy = first_copies(text[first:first + size[some].sum()], size[some], doc[some])
                repeats[some] = doc[some][copy] < doc[some]
            own, spans = _spans(doc[repeats], start[repeats], (start + size)[repeats])
            yield shrink(pack(own.view(np.uint64), buckets, span_doc=own, spans=spans), names,
                         span_doc=np.int64, spans=np.int64)
            text = text[np.repeat(~repeats, size)]
            anchor, doc, start, size = anchor[~repeats], doc[~repeats], start[~repeats], size[~repeats]
            out = pack(anchor, buckets, anchor=anchor, doc_id=doc, start=start.astype(np.int32),
                       size=size.astype(np.int32))
            cuts = np.searchsorted(anchor % np.uint64(buckets), out.column("bucket").to_numpy().astype(np.uint64))
            ends = np.append(np.concatenate([[0], np.cumsum(size)])[cuts], len(text)).astype(np.int32)
            out = out.append_column("bytes", pa.Array.from_buffers(
                pa.binary(), len(out), [None, pa.py_buffer(ends), pa.py_buffer(text)]))
            yield shrink(out, names, anchor=np.uint64, doc_id=np.int64, start=np.int32, size=np.int32, bytes=np.uint8)

    def match(table: pa.Table) -> pa.Table:
        data, anchor = unshrink(table, "bytes", np.uint8), unshrink(table, "anchor", np.uint64)
        size = unshrink(table, "size", np.int32).astype(np.int64)
        order, begin = np.argsort(anchor, kind="stable"), np.cumsum(size) - size
        doc, start = unshrink(table, "doc_id", np.int64), unshrink(table, "start", np.int32).astype(np.int64)
        found = [(unshrink(table, "span_doc", np.int64), unshrink(table, "spans", np.int64))]
        for some in _blocks(size[order], anchor[order]):
            use = order[some]
            piece, first, last = repeated_ranges(_ragged(data, begin[use], size[use]), size[use], anchor[use],
                                                 doc[use], length)
            place = start[use][piece]
            found.append(_spans(doc[use][piece], place + first, place + last))
        own, spans = map(np.concatenate, zip(*found))
        return pa.Table.from_batches([shrink(pack(own.view(np.uint64), buckets, doc_id=own, spans=spans),
                                             doc_id=np.int64, spans=np.int64)])

    names = ("anchor", "doc_id", "start", "size", "bytes", "span_doc", "spans")
    known = texts.mapInArrow(anchors, packed_schema("anchor", "doc_id")).groupBy("bucket").applyInArrow(
        shared, packed_schema("anchor", "doc_id"))
    marked = texts.join(_per_document(known, "anchor", np.uint64).hint("shuffle_hash"), "doc_id", "left")
    # No filter before this step: it would reach the texts, and their exchange
    # could not be reused for the join that removes the spans.
    found = marked.mapInArrow(pieces, packed_schema(*names)).groupBy(
        "bucket").applyInArrow(match, packed_schema("doc_id", "spans"))
    return _per_document(found, "spans", np.int64)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: (doc_id, n_bytes, kept, removed). ``kept`` has the bytes left
    after every byte is removed that lies in a run of ``length`` bytes which also
    starts in a document of smaller id; ``removed`` lists the removed ranges
    (start, end), which neither touch nor overlap. What repeats is judged on the
    given texts, so the first document that has a passage keeps it. A null text is
    empty; texts of fewer than ``length`` bytes and those without an id stay whole.
    Rows with the same id must have the same text, and are cut alike."""
    texts = docs.select("doc_id", "text")

    def cut(batches):
        for batch in batches:
            kept, removed, total = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw, at, parts, gone = (text or "").encode(), 0, [], []
                for span in sorted((s & 0xFFFFFFFF, s >> 32) for s in np.frombuffer(spans or b"", np.int64).tolist()):
                    if gone and span[0] <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], span[1])
                    else:
                        gone.append({"start": span[0], "end": span[1]})
                for g in gone:
                    parts.append(raw[at:g["start"]])
                    at = g["end"]
                kept.append(b"".join(parts) + raw[at:] if parts else raw)
                removed.append(gone)
                total.append(len(raw))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                ["doc_id", "n_bytes", "kept", "removed"])

    return texts.join(repeated_spans(texts, length).hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start int, end int>>")
