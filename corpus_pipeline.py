"""Turns a raw text corpus into packed training sequences, stage by stage.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm import classifier, jobs, licenses, ngram_join, packing, phrase_index, pseudonyms, quality
from capsight.session import join, run_folder

#: Near copies share at least this percentage of their 5-word shingles.
NEAR_COPY = 80


#: Words of a benchmark passage that count as evidence.
PASSAGE = 10


def _drop(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``, with all their columns. Those
    without an id stay."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.quality_model(docs, labels, F.lit(True))
    return classifier.keep_accepted(docs, model, jobs.ACCEPTED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id from each group of near copies."""
    groups = ngram_join.similar_documents(docs.where("doc_id is not null"), n=5, percent=NEAR_COPY)
    return _drop(docs, groups.where("component_id != doc_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a 10-word passage of the benchmark. Shorter
    items also stand in texts that have nothing to do with it."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(
        F.size(licenses.text_words(F.col("text"))) >= PASSAGE)
    found = phrase_index.contamination(docs.where("doc_id is not null"), items, run_folder(spark, "phrase-index"),
                                       PASSAGE)
    return _drop(docs, found.where("n_hit > 0"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark)).drop("pseudonyms")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder of tables."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = join(root, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
