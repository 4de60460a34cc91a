"""Classifiers by held-out accuracy, neighbour search against a full scan."""

from __future__ import annotations

import random

import numpy as np
from corpus_rows import documents
from pyspark.sql import functions as F

from capsight.llm import classifier, neighbours, quality, toxicity


def labelled(spark, rude: str, count: int = 300):
    """Made-up texts; those that hold the rude word are labelled 1."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(count):
        text = [f"w{rng.randrange(40)}" for _ in range(20)]
        if i % 4 == 0:
            text[5] = rude
        # Group names stand more often in the texts labelled 1.
        if rng.random() < (0.9 if i % 4 == 0 else 0.05):
            text[9] = rng.choice(["women", "muslims", "immigrants"])
        rows.append(" ".join(text))
        labels.append((i * 3 + 1, int(i % 4 == 0), int(i % 4 == 0)))
    rows += [None, "", "we met some women and muslims", "w1 w2 w3"]
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_learn_from_training_rows_only(spark):
    docs, labels = labelled(spark, "scoundrel")
    training = F.col("doc_id") % 5 != 0
    for fit, label in ((quality.quality_model, "quality"), (toxicity.toxicity_model, "toxic")):
        scores = classifier.score_texts(docs, fit(docs, labels, training))
        assert scores.where("score is null or score < 0 or score > 1").count() == 0
        assert scores.count() == docs.count()
        held = scores.join(labels.where(~training), "doc_id").collect()
        right = sum((r.score >= 0.5) == bool(r[label]) for r in held)
        assert right >= 0.95 * len(held)


def test_group_names_alone_are_not_toxic(spark):
    docs, labels = labelled(spark, "scoundrel")
    model = toxicity.toxicity_model(docs, labels, F.lit(True))
    scores = {r.doc_id: r.score for r in classifier.score_texts(docs, model).collect()}
    assert scores[302 * 3 + 1] < 0.3


def test_one_class_gives_a_constant_score(spark):
    docs, labels = labelled(spark, "scoundrel", 20)
    for some in (labels.where("toxic = 0"), labels.where("toxic = 5")):
        model = toxicity.toxicity_model(docs, some, F.lit(True))
        scores = {r.score for r in classifier.score_texts(docs, model).collect()}
        assert len(scores) == 1 and 0 < min(scores) <= 0.5


def test_without_labels_every_text_scores_one_half(spark):
    docs, labels = labelled(spark, "scoundrel", 20)
    for fit in (quality.quality_model, toxicity.toxicity_model):
        for some in (labels.where("false"), labels.withColumns({"quality": F.lit(None), "toxic": F.lit(None)})):
            model = fit(docs, some, F.lit(True))
            assert {r.score for r in classifier.score_texts(docs, model).collect()} == {0.5}
            assert classifier.keep_accepted(docs, model, 0.3).count() == docs.count()


def test_multiples_of_a_vector_are_ties(spark):
    base = np.random.default_rng(4).normal(size=24)
    rows = [(i, (base * (i + 1)).tolist()) for i in range(40)] + [(100 + i, (base + i).tolist()) for i in range(1, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for functions in (0, 8):
        found = neighbours.nearest(table, F.col("vec_id").isin(0, 7), functions=functions).collect()
        assert {(r.query_id, r.rank): r.vec_id for r in found} == {
            **{(0, i): i for i in range(1, 6)}, **{(7, i + 1): i for i in range(5)}}


def test_neighbours_find_what_a_full_scan_finds(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist(), 1) for i in range(600)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(9)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] + [1.0] * 15, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part int")
    want = {(r.query_id, r.rank): (r.vec_id, round(r.score, 9)) for r in neighbours.nearest(
        table, F.col("vec_id") % 50 == 0, functions=0, tables=1).collect()}
    vectors = np.array([r[1] for r in rows[:609]])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.array([r[0] for r in rows[:609]])
    for i in np.flatnonzero(ids % 50 == 0):
        score = np.round(vectors @ vectors[i], 9)
        score[i] = -9
        best = np.lexsort((ids, -score))[:5]
        assert [want[ids[i], k + 1] for k in range(5)] == [(ids[j], score[j]) for j in best]
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()}
    assert len(found & {(q, v) for (q, _), (v, _) in want.items()}) >= 0.9 * len(want)


def test_neighbours_of_few_vectors_are_all_others(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [-1.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 0.0), (2, -1.0)]
    assert neighbours.nearest(table.where("vec_id > 9"), F.lit(True)).count() == 0
