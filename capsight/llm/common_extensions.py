"""Longest common extensions: how far two places of a word sequence read alike.

Only suffixes that begin at a difference cover are sorted. Of any ``PERIOD``
places in a row the cover holds a few, chosen so that two places always reach
covered ones after the same number of steps, fewer than ``PERIOD``. A question
compares words until then, and a range-minimum table over the sorted suffixes
answers the rest in whole blocks of ``PERIOD`` words.
"""

from __future__ import annotations

import numpy as np

from capsight.llm.arrays import mix

PERIOD = 31
#: Every remainder modulo 31 is a difference of two of these.
COVER = np.array([1, 5, 11, 24, 25, 27])

_COVERED = np.isin(np.arange(PERIOD), COVER)
#: Steps after which places of two given remainders are both covered.
_STEPS = np.array([[next(s for s in range(PERIOD) if _COVERED[(a + s) % PERIOD] and _COVERED[(b + s) % PERIOD])
                    for b in range(PERIOD)] for a in range(PERIOD)])


class CommonExtensions:
    """Answers many questions about one array of word hashes, none of them 0."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(2 * PERIOD, words.dtype)])
        blocks = len(words) // PERIOD + 1
        places = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        places = places[places < len(words)]
        name = np.zeros(len(places), np.uint64)
        for k in range(PERIOD):
            name = mix(name * np.uint64(3) + self.words[places + k].astype(np.uint64))
        # Names of 1, 2, 4, ... blocks from each covered place; a place's next
        # block begins len(COVER) covered places further on.
        names = [np.unique(name, return_inverse=True)[1]]
        while len(names[-1]) and names[-1].max() + 1 < len(places) and len(COVER) << (len(names) - 1) < len(places):
            now, ahead = names[-1], len(COVER) << (len(names) - 1)
            after = np.concatenate([now[ahead:] + 1, np.zeros(ahead, now.dtype)])
            names.append(np.unique(now * (len(places) + 1) + after, return_inverse=True)[1])
        order = np.argsort(names[-1], kind="stable")
        self.rank = np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))
        self.least = [self._shared_blocks(order, names)]
        while 2 << (len(self.least) - 1) <= len(self.least[0]):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _shared_blocks(order: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        """Equal blocks at the start of each sorted suffix and the one before it."""
        one, other = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(one), np.int64)
        for level in range(len(names) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(one, other) < len(order))
            same = inside[names[level][one[inside]] == names[level][other[inside]]]
            shared[same] += 1 << level
            one[same] += len(COVER) << level
            other[same] += len(COVER) << level
        return shared

    def _compare(self, one: np.ndarray, other: np.ndarray, length: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Extend ``length`` by up to ``most`` words; returns who got all of them."""
        going = np.arange(len(one))
        for k in range(int(most.max(initial=0))):
            going = going[k < most[going]]
            at = length[going]
            going = going[self.words[one[going] + at] == self.words[other[going] + at]]
            length[going] += 1
        return length

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal words from ``one[i]`` and ``other[i]`` on, two different places."""
        steps = _STEPS[one % PERIOD, other % PERIOD]
        length = self._compare(one, other, np.zeros(len(one), np.int64), steps)
        far = np.flatnonzero((length == steps) & (np.maximum(one, other) + steps < len(self.words) - 2 * PERIOD))
        ranks = np.sort([self.rank[self._number(p[far] + steps[far])] for p in (one, other)], axis=0)
        level = np.frexp(np.maximum(ranks[1] - ranks[0], 1).astype(np.float64))[1] - 1
        shared = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            mine = level == k
            table = self.least[k]
            shared[mine] = np.minimum(table[ranks[0][mine]], table[ranks[1][mine] - (1 << k)])
        length[far] += shared * PERIOD
        tail = np.zeros(len(one), np.int64)
        tail[far] = PERIOD
        return self._compare(one, other, length, tail)

    @staticmethod
    def _number(place: np.ndarray) -> np.ndarray:
        """Which covered place it is, from 0."""
        return place // PERIOD * len(COVER) + np.searchsorted(COVER, place % PERIOD)
