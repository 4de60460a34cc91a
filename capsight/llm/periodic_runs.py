"""Finds stretches of a text that repeat the same words over and over.

A run is a stretch of words of smallest period q (words q apart are equal) that
holds at least four periods and six words and that no neighbouring word extends.
For each q, places 2q apart are asked how far the text reads like itself q words
later, forwards and backwards. That grid meets every run, and over all q it has no
more than about n log n places. Texts where some place agrees with the one q words
on for two words are prepared for such questions; the others have no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capsight.llm.arrays import WHITE, Words, split_words, text_slices
from capsight.llm.common_extensions import CommonExtensions

PERIODS = 4
LEAST = 6
#: Words are runs of anything but ASCII white space, in their own case.
_AS_WRITTEN = np.arange(256, dtype=np.uint8)
_AS_WRITTEN[0] = 255
_AS_WRITTEN[list(WHITE)] = 0
_GRID = 1 << 20


def _grid(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) that agree for two words, so many at a time that memory
    follows the length of the text."""
    n, value, text = len(words.hashes), words.hashes, words.text
    longest, q = int(np.diff(words.bounds).max(initial=0)) // PERIODS, 1
    while q <= longest:
        periods = np.arange(q, min(longest, 2 * q if n // q > _GRID else max(q, q * _GRID // n)) + 1)
        counts = np.maximum(0, -(-(n - 1 - periods) // (2 * periods)))
        period = np.repeat(periods, counts)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * 2 * period
        alike = np.flatnonzero(value[place] == value[place + period])
        place, period = place[alike], period[alike]
        alike = (value[place + 1] == value[place + period + 1]) & (text[place] == text[place + period + 1])
        yield place[alike], period[alike]
        q = int(periods[-1]) + 1


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and then period. Starts count
    from the first word of the first text."""
    found = list(_grid(words))
    place, period = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
    if not len(place):
        return place, place, place
    asked = np.zeros(len(words.bounds), bool)
    asked[words.text[place]] = True
    mine = np.flatnonzero(asked[words.text])
    value, moved = words.hashes[mine], np.cumsum(asked[words.text]) - 1
    one, other = moved[place], moved[place + period]
    ends = words.bounds[words.text[place] + 1]
    ahead = np.minimum(CommonExtensions(value).lengths(one, other), ends - place - period)
    long = np.flatnonzero(ahead > period)
    place, period, ahead = place[long], period[long], ahead[long]
    # The text read backwards, from the word before each place.
    begins = words.bounds[words.text[place]]
    behind = np.zeros(len(place), np.int64)
    inner = np.flatnonzero(place > begins)
    back = CommonExtensions(value[::-1].copy())
    behind[inner] = np.minimum(back.lengths(len(value) - one[long][inner], len(value) - other[long][inner]),
                               (place - begins)[inner])
    start, length = place - behind, ahead + behind + period
    keep = length >= np.maximum(LEAST, PERIODS * period)
    start, length, period = start[keep], length[keep], period[keep]
    # A multiple of a period covers the same stretch; the smallest one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    keep = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[:len(start)]
    start, length, period = start[keep], length[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _kept_text(data: np.ndarray, words: Words, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the texts made of the kept words and single blanks."""
    begins = np.flatnonzero(_AS_WRITTEN[data])[words.starts] if len(words.starts) else words.starts
    kept = np.flatnonzero(~dropped)
    followed = np.append(words.text[kept][1:] == words.text[kept][:-1], False)[:len(kept)]
    change = np.zeros(len(data) + 2, np.int64)
    np.add.at(change, begins[kept], 1)
    np.add.at(change, begins[kept] + words.lengths[kept] + followed, -1)
    mask = np.cumsum(change)[:len(data)] > 0
    sizes = np.bincount(words.text[kept], words.lengths[kept] + followed, len(words.bounds) - 1)
    text = np.where(_AS_WRITTEN[data] == 0, np.uint8(32), data)[mask]
    return text, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row.

    ``runs`` lists (start, length, period) in words from 0, by start and then
    period. ``collapsed`` is the text without the words that any run repeats: of a
    run only its first period stays, with one blank between words. Null and empty
    texts have no runs and an empty collapsed text. Repeated rows stay, and a text
    is read whole, however long; each is looked at by itself."""
    def find(batches):
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets, _AS_WRITTEN)
                start, length, period = find_runs(words)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                text, ends = _kept_text(data, words, np.cumsum(change)[:-1] > 0)
                first = np.searchsorted(start, words.bounds).astype(np.int32)
                which = words.text[start]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.bounds[which]), pa.array(length), pa.array(period)],
                    ["start", "length", "period"])
                collapsed = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(ends) - 1), pa.ListArray.from_arrays(first, runs),
                     collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])
    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
