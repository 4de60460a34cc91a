"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts arrive as Arrow columns and are handled as byte arrays, a small slice at
a time, so a task's memory does not depend on the batch size.
Words and shingles are 64-bit hashes; equal hashes stand for equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20240229))
_LETTER = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text handled at once: few enough for the arrays to stay in cache.
SLICE = 1 << 18


def _fold_table(separators: bytes) -> np.ndarray:
    """Byte map: separators to 0, A-Z to a-z, every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # a byte that UTF-8 text never has
    table[list(separators)] = 0
    return table


WHITE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATED = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                    *range(0x7B, 0x80)])
#: Words are runs of anything but ASCII white space.
SPACED_WORDS = _fold_table(WHITE)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
PLAIN_WORDS = _fold_table(PUNCTUATED)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(column: pa.Array | pa.ChunkedArray,
                limit: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive whole texts of about ``limit`` bytes together.

    Yields (row of the first text, bytes, offsets into the bytes). A longer
    text comes alone; a null text is empty.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, ends, data = chunk.buffers()
        ends = np.frombuffer(ends, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
            yield row + i, data[ends[i]:ends[j]], ends[i:j + 1] - ends[i]
            i = j
        row += len(chunk)


@dataclass
class Words:
    """The words of some texts: their hashes, the text each belongs to, the
    first word of each text (with the total at the end), and letter data from
    which prefixes are hashed."""

    hashes: np.ndarray
    text: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    running: np.ndarray

    def prefixes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(word numbers, hashes) of the first ``n`` bytes of longer words."""
        which = np.flatnonzero(self.lengths > n)
        at = self.starts[which]
        before = np.where(at > 0, self.running[at - 1], np.uint64(0))
        return which, mix(self.running[at + n - 1] - before)


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Split texts into words under a fold table and hash each word."""
    letters = table[data]
    inside = letters != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(first[at])
    lengths = np.diff(starts, append=len(at))
    value = _LETTER[letters[at]]
    if len(starts):
        value *= _powers(int(lengths.max()))[np.arange(len(at)) - np.repeat(starts, lengths)]
    running = np.cumsum(value, dtype=np.uint64)
    ends = running[starts + lengths - 1] if len(starts) else running
    hashes = mix(np.diff(ends, prepend=np.uint64(0)))
    text = np.searchsorted(offsets, at[starts], "right") - 1
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    return Words(hashes, text, bounds, starts, lengths, running)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``n`` words; a text of fewer words has
    one shingle of all its words, a text without words none."""
    count = np.diff(words.bounds)
    total = len(words.hashes)
    full = np.arange(max(0, total - n + 1))
    full = full[words.text[full] == words.text[full + n - 1]] if len(full) else full
    out = np.full(len(full), np.uint64(n))
    for k in range(n):
        out = mix(out * _STEP + words.hashes[full + k])
    short = np.flatnonzero((count > 0) & (count < n))
    tail = count[short].astype(np.uint64)
    for k in range(n - 1):
        more = count[short] > k
        at = words.bounds[short[more]] + k
        tail[more] = mix(tail[more] * _STEP + words.hashes[at])
    return (np.concatenate([words.text[full], short]), np.concatenate([out, tail]))


def distinct_pairs(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, value) rows ordered by text, then value."""
    order = np.lexsort((value, text)) if len(text) else np.empty(0, np.int64)
    text, value = text[order], value[order]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[keep], value[keep]
