"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, bucket int, set_id string"
ASCII_LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "One", "one", "Ünï cödé ÉÈ", "a\x00b a\x00b", "x" * 3000, "!!! ???",
             "same same same same same same", "no break space"]


def words(text: str | None, pattern=PLAIN) -> list[str]:
    return pattern.findall((text or "").translate(ASCII_LOWER))


def texts(count: int = 120, seed: int = 3, vocabulary: int = 60) -> list[str | None]:
    """Random texts, some edited copies and exact copies of them, odd ones."""
    rng = random.Random(seed)
    out: list[str | None] = [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(1, 90)))
                             for _ in range(count // 2)]
    while len(out) < count:
        old = rng.choice(out[:count // 2]).split()
        for _ in range(rng.randrange(3)):
            old[rng.randrange(len(old))] = f"w{rng.randrange(vocabulary)}"
        out.append(" ".join(old))
    return out + ODD_TEXTS


def documents(spark, rows: list[str | None]):
    """A documents table with columns whose names operators use inside."""
    return spark.createDataFrame([(i * 3 + 1, t, i, "x") for i, t in enumerate(rows)], SCHEMA).repartition(3)
