"""Continuous quarantine of arriving sale lines.

Files of sale lines arriving in a folder are read as a stream with the
declared schema; each micro-batch is tagged by the same ordered rules as
the batch quarantine and appended to a clean and a rejected sink. Each
batch writes into its own ``batch_id=N`` folder with overwrite, so when a
restarted query replays the last unfinished batch from its checkpoint, the
replay replaces that batch's files instead of adding them again: a restart
neither loses nor doubles a line. Nothing is dropped as late, because the
rules do not look at time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.schemas import SOURCES
from capsight.session import join, path_exists
from capsight.sources.tables import nan_to_null
from capsight.operators.quality import tag_failures


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(SOURCES["transaction_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return nan_to_null(reader.parquet(folder))


def start_quarantine(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the streaming quarantine; returns the StreamingQuery."""
    tagged = tag_failures(line_stream(spark, folder, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("failure_reason").isNull()).drop("failure_reason")
         .write.mode("overwrite").parquet(join(sink, "clean", f"batch_id={batch_id}")))
        (batch.where(F.col("failure_reason").isNotNull())
         .write.mode("overwrite").partitionBy("failure_reason")
         .parquet(join(sink, "rejected", f"batch_id={batch_id}")))
        batch.unpersist()

    writer = (tagged.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """All lines written so far, clean ones with a null reason."""
    cols = [f.name for f in SOURCES["transaction_lines"].fields]
    parts = []
    clean_dir = join(sink, "clean")
    rej_dir = join(sink, "rejected")
    if path_exists(spark, clean_dir):
        parts.append(spark.read.schema(SOURCES["transaction_lines"]).parquet(clean_dir)
                     .select(*cols, F.lit(None).cast("string").alias("failure_reason")))
    if path_exists(spark, rej_dir):
        schema = T.StructType(list(SOURCES["transaction_lines"].fields)) \
            .add("batch_id", "long").add("failure_reason", "string")
        rej = spark.read.schema(schema).parquet(rej_dir)
        parts.append(rej.select(*cols, "failure_reason"))
    if not parts:
        return spark.createDataFrame([], SOURCES["transaction_lines"]).withColumn(
            "failure_reason", F.lit(None).cast("string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
