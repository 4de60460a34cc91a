"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm import (classifier, language_model, languages, licenses, neighbours, ngram_join, packing,
                          periodic_runs, phrase_index, pseudonyms, quality, repeats, toxicity)
from capsight.session import run_folder

log = logging.getLogger(__name__)
_KEY = "spark.capsight.pseudonym.key"

#: A score from which a text counts as label 1.
ACCEPTED = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with at least 85 % of their 4-word shingles in common."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in 10-word passages of the benchmark."""
    found = phrase_index.contamination(_table(spark, folder, "documents"),
                                       _table(spark, folder, "benchmark"),
                                       run_folder(spark, "phrase-index"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def _id_remainder(n: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs, held = _table(spark, folder, "documents"), _id_remainder(5) == 0
    model = quality.quality_model(docs, _table(spark, folder, "labels"), ~held)
    return _predicted(classifier.score_texts(docs, model), held)


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    docs, held = _table(spark, folder, "documents"), _id_remainder(4) == 2
    model = toxicity.toxicity_model(docs, _table(spark, folder, "labels"), ~held)
    return _predicted(classifier.score_texts(docs, model), held)


def _predicted(scored: DataFrame, held: Column) -> DataFrame:
    return scored.select("doc_id", held.alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def tokenizer_file() -> str:
    """The tokenizer in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as tokens, packed into sequences of 4096."""
    return packing.packed_documents(_table(spark, folder, "documents"), tokenizer_file())


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms. The key is
    read from the setting ``spark.capsight.pseudonym.key``."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session. Without one in the settings, a random key is
    made and kept for the session only, so nobody can undo its pseudonyms."""
    if not spark.conf.get(_KEY, None):
        log.warning("%s is not set; pseudonyms of this session can't be linked with others or undone", _KEY)
        spark.conf.set(_KEY, secrets.token_hex(32))
    return spark.conf.get(_KEY)


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or has the notice of."""
    found = licenses.scan_licences(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
                        F.array_join("named", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document under the counts of up to three words in a row."""
    return language_model.score_texts(_table(spark, folder, "documents"), order=3)


def first_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one."""
    kept = repeats.without_repeats(_table(spark, folder, "documents"))
    width = F.transform("removed", lambda r: (r["end"] - r["start"]).cast("long"))
    return kept.select("doc_id", "n_bytes",
                       F.aggregate(width, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the known ones is held out."""
    docs, held = _table(spark, folder, "documents"), _id_remainder(4) == 2
    named = languages.name_languages(docs, languages.learn_languages(docs, ~held))
    return named.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the one that repeats
    most often (the first of equals), and digests of all runs and of the text
    without repetitions."""
    found = periodic_runs.periodic_runs(docs).withColumn("most", F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length")))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"),
        F.col("most.length").alias("length"), (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
