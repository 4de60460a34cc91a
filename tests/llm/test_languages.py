"""Language profiles: held-out accuracy, and texts that say little."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from capsight.llm import jobs, languages
from corpus_rows import ODD_TEXTS


def test_held_out_texts_get_their_language(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = jobs.text_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_missing_languages(spark):
    # Made-up sentences; a few letters, other scripts and no text at all.
    taught = [("the cat and the dog went with them to the house", "en"), ("der Hund und die Katze sind nicht im Haus", "de"),
              ("1 2 3", "xx"), (None, "yy"), ("ignored", None)]
    docs = spark.createDataFrame([(i, t, lang, 0.0) for i, (t, lang) in enumerate(taught)],
                                 "doc_id long, text string, lang string, score double")
    model = languages.learn_languages(docs, F.lit(True))
    assert model.names == ["de", "en"]
    texts = [*ODD_TEXTS, "the", "a", "Ω", "語 語", "the house of them " * 50_000, "Der Hund"]
    rows = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    found = languages.name_languages(rows, model).collect()
    assert len(found) == len(texts)
    named = {t: r.lang_pred for t, r in zip(texts, found)}
    assert [t for t in texts if named[t] == "und"] == [t for t in texts if not any(map(str.isalpha, t or ""))]
    assert named[texts[-2]] == "en" and named["Der Hund"] == "de"


def test_without_known_languages_all_are_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs, F.lit(True))
    assert [tuple(r) for r in languages.name_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert languages.name_languages(docs.limit(0), model).count() == 0


def test_profile_does_not_depend_on_the_other_texts():
    texts = ["one two three", "zwei drei", None, "ça va? 語"]
    together = next(languages.profiles(pa.array(texts)))[0]
    for text, profile in zip(texts, together):
        assert abs(next(languages.profiles(pa.array([text], pa.string())))[0][0] - profile).max() < 1e-6
