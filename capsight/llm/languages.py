"""Names the language of texts by hyperdimensional profiles.

Every letter has a random vector of ``DIMENSIONS`` signs. Three letters in a row
are bound into one vector: the first letter's vector is rotated twice, the second
one's once, and all three are multiplied. The sum of a text's bound vectors is
its profile, and a language's prototype is the sum of its texts' unit profiles.
A text gets the language whose prototype has the largest cosine with its profile,
once the mean of all texts is taken off both sides, as it is common to all
languages.

Letters are compared in lower case. Anything else separates words and counts as
one blank, as do both ends of a text, so that a profile shows how words begin and
end and even a text of one letter has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.functions.columns import bounded_side
from capsight.llm.arrays import mix, text_slices

DIMENSIONS = 1024
#: Texts of each language that its prototype is learned from, about; of more, a
#: share chosen by a hash of doc_id takes part.
SAMPLE = 5_000
#: The language of texts that are null or hold no letter.
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case letter of each code point; 0 for anything but letters."""
    table = np.zeros(0x110000, np.int32)
    for code in range(len(table)):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and ``offsets`` counted in code points."""
    first = (data & 0xC0) != 0x80
    at = np.flatnonzero(first)
    b = [np.concatenate([data, np.zeros(3, np.uint8)])[at + k].astype(np.int32) & (0x3F if k else 0xFF)
         for k in range(4)]
    codes = b[0].copy()
    for least, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        wide = np.flatnonzero(b[0] >= least)
        value = b[0][wide] & bits
        for k in range(1, more + 1):
            value = value << 6 | b[k][wide]
        codes[wide] = value
    return codes, np.concatenate([[0], np.cumsum(first)])[offsets]


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random signs of each letter: the same in every task and session."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64)[:, None] + np.uint64(1)) + words)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def profiles(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: their unit profiles, and whether each has a letter."""
    for _, data, offsets in text_slices(column):
        codes, offsets = code_points(data, offsets)
        ends = np.concatenate([offsets[:-1], offsets[1:]])
        letter = np.insert(_letters()[np.minimum(codes, 0x10FFFF)], ends, 0)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 2)
        keep = (letter > 0) | np.concatenate([[True], (letter[:-1] > 0) | (text[1:] != text[:-1])])[:len(letter)]
        letter, text = letter[keep], text[keep]
        known, place = np.unique(letter, return_inverse=True)
        n = len(known)
        key = (place[:-2] * n + place[1:-1]) * n + place[2:]
        inside = text[2:] == text[:-2]
        grams, column_of = np.unique(key[inside], return_inverse=True)
        counts = np.bincount(text[2:][inside] * len(grams) + column_of,
                             minlength=(len(offsets) - 1) * len(grams)).reshape(len(offsets) - 1, -1)
        signs = letter_vectors(known)
        bound = (np.roll(signs, 2, 1)[grams // (n * n)] * np.roll(signs, 1, 1)[grams // n % n]
                 * signs[grams % n]) if n else np.zeros((0, DIMENSIONS), np.float32)
        total = counts.astype(np.float32) @ bound
        size = np.linalg.norm(total, axis=1, keepdims=True)
        yield (total / np.where(size > 0, size, 1),
               np.bincount(text[letter > 0], minlength=len(offsets) - 1) > 0)


@dataclass
class LanguageModel:
    """Languages in alphabetical order, their centred unit prototypes, and the
    mean profile."""

    names: list[str]
    prototypes: np.ndarray
    mean: np.ndarray

    def cosines(self, found: np.ndarray) -> np.ndarray:
        centred = found - self.mean
        size = np.linalg.norm(centred, axis=1, keepdims=True)
        return centred / np.where(size > 0, size, 1) @ self.prototypes.T


def learn_languages(docs: DataFrame, training: Column, sample: int = SAMPLE) -> LanguageModel:
    """Learn a prototype for each language in column ``lang`` of the rows that
    satisfy ``training``. Rows without a language, and texts without a letter,
    teach nothing."""
    rows = docs.where(training & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    share = F.lit(float(sample)) / F.col("rows_of_lang")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20)) < share
    chosen = rows.join(bounded_side(rows.groupBy("lang").agg(F.count("*").alias("rows_of_lang"))), "lang") \
        .where(drawn).select("lang", "text")

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, row = np.array(batch.column("lang").to_pylist(), object), 0
            for found, _ in profiles(batch.column("text")):
                part = langs[row:row + len(found)]
                row += len(found)
                for lang in set(part):
                    mine = found[part == lang]
                    one = np.append(mine.sum(0, dtype=np.float64), np.abs(mine).any(1).sum())
                    sums[lang] = sums.get(lang, 0) + one
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         ["lang", "total"])

    sums = (chosen.mapInArrow(bundle, "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("total"))
            .orderBy("lang").collect())
    total = np.array([[x.value for x in r.total] for r in sums]).reshape(len(sums), DIMENSIONS + 1)
    taught = total[:, -1] > 0
    means = total[taught, :-1] / total[taught, -1:]
    mean = means.mean(0) if len(means) > 1 else np.zeros(DIMENSIONS)
    size = np.linalg.norm(means - mean, axis=1, keepdims=True)
    return LanguageModel([r.lang for r, ok in zip(sums, taught) if ok],
                         ((means - mean) / np.where(size > 0, size, 1)).astype(np.float32), mean.astype(np.float32))


def name_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, in the order of ``docs``.

    ``score`` is the cosine with the prototype, at least 0. Null texts, texts
    without a letter, and all texts if no language was learned, are
    ``UNKNOWN`` with score 0. Texts that fit two languages equally well get the
    first in alphabetical order. Repeated rows stay; whole texts count, however
    long."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches):
        model = shared.value
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            best, score = [], []
            for found, lettered in profiles(batch.column("text")):
                cosine = np.concatenate([model.cosines(found), np.zeros((len(found), 1))], 1)
                top = np.where(lettered & (len(model.names) > 0), cosine[:, :max(1, len(model.names))].argmax(1),
                               len(model.names))
                best.append(names[top])
                score.append(np.clip(cosine[np.arange(len(top)), top], 0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([[], *best]).tolist(), pa.string()),
                 pa.array(np.concatenate([[], *score]), pa.float64())], ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(name, "doc_id long, lang_pred string, score double")
