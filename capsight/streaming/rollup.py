"""Outlet-month totals kept current while sale lines arrive.

The stream aggregates lines by (outlet_id, year, month) with no watermark,
so a line recorded months after its sale month still updates that month;
nothing is dropped as late. The state lives in the query's checkpoint, so
a restart resumes from it. In update mode every micro-batch emits the new
totals of the months it touched; those rows are upserted into the
outlet-month table: each batch lands in its own ``batch_id=N`` folder
(overwritten on replay, so a replay never doubles), and the current table
keeps, per key, the row of the latest batch.

Every ``merge_every`` batches the current table is written out as a whole under
``_merged``, so reading it takes the newest such copy and the few batches after
it, however long the stream has run. Copies and batches that a newer copy covers
are no longer read; they stay until their owner removes them. A table belongs to
one checkpoint: batch numbers of another would not fit its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.operators.series import monthly_rollup
from capsight.session import entries, join, path_exists
from capsight.streaming.quarantine import line_stream

KEY = ["outlet_id", "year", "month"]
#: Folder of the merged copies. Readers of the batches skip names that start with "_".
MERGED = "_merged"
TOTALS_SCHEMA = ("outlet_id bigint, year int, month int, monthly_vol double, "
                 "monthly_bill double, monthly_tx bigint, batch_id long")


def start_rollup(spark: SparkSession, folder: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 merge_every: int = 50):
    """Starts the streaming outlet-month rollup; returns the StreamingQuery."""
    totals = monthly_rollup(line_stream(spark, folder, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join(table, f"batch_id={batch_id}"))
        if (batch_id + 1) % merge_every == 0:
            # From the copy before this one, also when a replay writes it again.
            current_totals(batch.sparkSession, table, before=batch_id).write.mode("overwrite").parquet(
                join(table, MERGED, str(batch_id)))

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def newest_copy(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The last batch of the newest whole copy of the table, of those that end
    earlier than ``before`` if given. A copy whose writing was cut short doesn't count."""
    folder = join(table, MERGED)
    for last in sorted((int(n) for n in entries(spark, folder) if n.isdigit()), reverse=True):
        if (before is None or last < before) and path_exists(spark, join(folder, str(last), "_SUCCESS")):
            return last
    return None


def current_totals(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The upserted outlet-month table: per key, the row of the latest batch.
    ``before`` leaves out merged copies from that batch on."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], TOTALS_SCHEMA).drop("batch_id")
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(table)
    last = newest_copy(spark, table, before)
    if last is not None:
        copy = spark.read.schema(rows.drop("batch_id").schema).parquet(join(table, MERGED, str(last)))
        rows = rows.where(F.col("batch_id") > last).unionByName(copy.withColumn("batch_id", F.lit(last).cast("long")))
    latest = rows.groupBy(*KEY).agg(
        F.max_by(F.struct("monthly_vol", "monthly_bill", "monthly_tx"), "batch_id").alias("_r"))
    return latest.select(*KEY, "_r.monthly_vol", "_r.monthly_bill", "_r.monthly_tx")
