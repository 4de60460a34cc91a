"""Hashed n-gram indicators of whole texts, for linear text classifiers.

A text's features are the distinct n-grams of its words, the first bytes of
its words (so that inflected forms share a feature), and n-grams of word
shapes, where letters and digits are reduced to their kind and punctuation
stays. An immediate repetition of a word is a feature of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from capsight.llm.arrays import PLAIN_WORDS, WHITE, mix, split_words, text_slices

BITS = 20
PREFIXES = (4, 5, 6, 7, 8)

_KIND = np.arange(256, dtype=np.uint8)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 48, 65, 97, 97
_KIND[list(WHITE)] = 0
_AS_IS = np.arange(256, dtype=np.uint8)


def _grams(hashes: np.ndarray, text: np.ndarray, n: int, seed: int):
    at = np.arange(max(0, len(hashes) - n + 1))
    at = at[text[at] == text[at + n - 1]] if len(at) else at
    out = np.full(len(at), np.uint64(seed * 8 + n))
    for k in range(n):
        out = mix(out + hashes[at + k])
    return text[at], out


def _shapes(data: np.ndarray, offsets: np.ndarray):
    """Words of the shape text, in which runs of one kind are a single byte."""
    kind = _KIND[data]
    keep = np.ones(len(kind), bool)
    keep[1:] = (kind[1:] != kind[:-1]) | ~np.isin(kind[1:], (48, 65, 97))
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    moved = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return split_words(kind[keep], moved, _AS_IS)


def text_features(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: (first row, ends of each text's features, feature
    numbers below ``2 ** BITS``, distinct within a text). Feature 0 is constant:
    every text has it, and a null or empty text has no other."""
    for row, data, offsets in text_slices(column):
        words = split_words(data, offsets, PLAIN_WORDS)
        parts = [_grams(words.hashes, words.text, n, 1) for n in (1, 2)]
        for n in PREFIXES:
            which, value = words.prefixes(n)
            parts.append((words.text[which], value + np.uint64(n)))
        same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1])
                              & (words.text[1:] == words.text[:-1]))
        parts.append((words.text[same], np.full(len(same), np.uint64(7))))
        shapes = _shapes(data, offsets)
        parts += [_grams(shapes.hashes, shapes.text, n, 2) for n in (1, 2, 3)]
        key = np.concatenate([np.arange(len(offsets) - 1) << BITS] + [
            (text.astype(np.int64) << BITS) | (value >> np.uint64(64 - BITS)).astype(np.int64)
            for text, value in parts])
        key.sort()
        key = key[np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]]
        ends = np.searchsorted(key, np.arange(1, len(offsets)) << BITS)
        yield row, ends, (key & ((1 << BITS) - 1)).astype(np.int32)


def text_sums(ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of each text's values; 0 for a text without any."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return np.diff(total[ends], prepend=0.0)
