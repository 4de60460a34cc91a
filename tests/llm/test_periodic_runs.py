"""Periodic runs against a search of every place and period."""

from __future__ import annotations

import random

import numpy as np

from capsight.llm.common_extensions import CommonExtensions
from capsight.llm.periodic_runs import periodic_runs
from corpus_rows import ODD_TEXTS, SPACED, documents


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                runs.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, "a " * 6, "a " * 5, "A a " * 9, "x\x00y " * 7, "one two\n" * 4, "é " * 40]
    for _ in range(300):
        words = [rng.choice("ab") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 50))]
            words += unit * rng.randrange(2, 9) + unit[:rng.randrange(len(unit))] + [rng.choice("abc")]
        texts.append(rng.choice([" ", "  ", "\t\n"]).join(words))
    texts.append(" ".join(f"w{i % 1777}" for i in range(20_000)))
    found = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, row = SPACED.findall(text or ""), found[i * 3 + 1]
        runs = brute_force(words) if len(words) < 5_000 else [(0, 20_000, 1777)]
        assert [tuple(r) for r in row.runs] == runs, text
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)


def test_no_documents(spark):
    assert periodic_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_common_extensions():
    rng = np.random.default_rng(6)
    for size, letters in ((2, 1), (40, 1), (500, 1), (500, 2), (700, 200)):
        words = rng.integers(1, letters + 1, size).astype(np.uint64)
        words[size // 2:] = words[:size - size // 2]
        one, other = rng.integers(0, size, (2, 2000))
        one, other = one[one != other], other[one != other]
        for a, b, length in zip(one, other, CommonExtensions(words).lengths(one, other)):
            rest = min(size - a, size - b)
            differ = np.flatnonzero(words[a:a + rest] != words[b:b + rest])
            assert length == (differ[0] if len(differ) else rest)
