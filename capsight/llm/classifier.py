"""Fits a linear text classifier on labelled documents and scores a corpus.

The fit sees a bounded sample of the labelled documents and runs in one task;
scoring covers every document, in parallel, without moving texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.features import BITS, text_features, text_sums

#: Labelled documents that a model is fitted on, about; of more, a
#: hash-chosen share takes part.
SAMPLE = 10_000


@dataclass
class Example:
    """A labelled text: feature numbers, label, and the features of the same
    text with its group names swapped, if it has any."""

    features: np.ndarray
    label: bool
    twin: np.ndarray | None


@dataclass
class LinearModel:
    """Feature weights, and the line that turns a margin into a log-odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -35, 35)))


def calibrated(weights: np.ndarray, examples: list[Example]) -> LinearModel:
    """Turn margins into probabilities by logistic regression on ``examples``,
    with smoothed targets so that separable classes stay finite. Without examples,
    every text scores one half."""
    margin = np.array([weights[e.features].sum() for e in examples], np.float64)
    label = np.array([e.label for e in examples], bool)
    good, bad = int(label.sum()), int((~label).sum())
    target = np.where(label, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = (margin.std() if len(margin) else 0.0) or 1.0
    x = np.stack([margin / spread, np.ones(len(margin))])
    line = np.array([0.0, np.log((good + 1) / (bad + 1))])
    if good and bad:
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(line @ x, -35, 35)))
            slope = x @ (p - target) + 1e-3 * line
            step = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), slope)
            line = line - np.clip(step, -3, 3)
    return LinearModel(weights.astype(np.float32), float(line[0] / spread), float(line[1]))


def fit_weights(examples: list[Example],
                fit: Callable[[list[Example]], np.ndarray]) -> LinearModel:
    """Fit on four fifths of the examples and calibrate on the rest. With one
    class only, or none, every text scores the smoothed share of that class."""
    held, used = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    if len({e.label for e in used}) < 2:
        return calibrated(np.zeros(1 << BITS), examples)
    return calibrated(fit(used), held if len({e.label for e in held}) == 2 else examples)


def fit_model(docs: DataFrame, labels: DataFrame, label: str, training: Column,
              fit: Callable[[list[Example]], np.ndarray],
              swap: Callable[[str], str] | None = None, sample: int = SAMPLE) -> LinearModel:
    """Fit on the documents whose ``labels`` row has a value in ``label`` and
    satisfies ``training``. About ``sample`` of them take part, chosen by a hash
    of doc_id."""
    chosen = labels.where(training & F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col(label) > 0).alias("label"))
    share = min(1.0, sample / max(1, chosen.count()))
    if share < 1:
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def read(batches):
        for batch in batches:
            texts = batch.column("text")
            found = [np.split(f, ends[:-1]) for _, ends, f in text_features(texts)]
            found = [x for part in found for x in part]
            twins = [None] * len(found)
            if swap:
                both = [(i, swap(t)) for i, t in enumerate(texts.to_pylist()) if t]
                both = [(i, t) for i, t in both if t is not None]
                new = [x for _, ends, f in text_features(pa.array([t for _, t in both], pa.string()))
                       for x in np.split(f, ends[:-1])]
                for (i, _), x in zip(both, new):
                    twins[i] = x
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([x.tobytes() for x in found], pa.binary()),
                 pa.array([None if x is None else x.tobytes() for x in twins], pa.binary())],
                ["doc_id", "label", "features", "twin"])

    def learn(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["doc_id"] * 0x9E3779B1 % (1 << 32))
        model = fit_weights([Example(np.frombuffer(r["features"], np.int32), r["label"],
                                     None if r["twin"] is None else np.frombuffer(r["twin"], np.int32))
                             for r in rows], fit)
        return pa.table({"weights": [model.weights.tobytes()], "slope": [model.slope],
                         "shift": [model.shift]})

    # The sample is bounded, so its ids may be broadcast and one task may fit.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(read, "doc_id long, label boolean, features binary, twin binary")
            .groupBy().applyInArrow(learn, "weights binary, slope double, shift double").collect())
    if not rows:
        return calibrated(np.zeros(1 << BITS), [])
    return LinearModel(np.frombuffer(rows[0].weights, np.float32), rows[0].slope, rows[0].shift)


def score_texts(docs: DataFrame, model: LinearModel) -> DataFrame:
    """(doc_id, score): the probability of label 1 for every whole text. Null
    and empty texts score by the constant feature alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            out = [model.scores(text_sums(ends, model.weights[f]))
                   for _, ends, f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(out) if out else np.empty(0))],
                ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_accepted(docs: DataFrame, model: LinearModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or
    more. Texts are scored where they lie, without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accepted(texts: pa.Array) -> pa.Array:
        model = shared.value
        out = [model.scores(text_sums(ends, model.weights[f])) >= least
               for _, ends, f in text_features(texts)]
        return pa.array(np.concatenate(out) if out else np.empty(0, bool))
    return docs.where(F.arrow_udf(accepted, "boolean")(F.col("text")))
