"""Compares the sale lines with the tables that were written from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.operators.quality import NEGATIVE_VOLUME, NULL_MANDATORY

#: What becomes of a sale line.
OUTCOMES = (NULL_MANDATORY, NEGATIVE_VOLUME, "in_master", "unregistered_outlet")


def _per_outlet(lines: DataFrame, *keys: str) -> DataFrame:
    volume = F.nanvl("volume_liters", F.lit(None).cast("double"))
    return lines.groupBy("outlet_id", *keys).agg(F.count("*").alias("lines"), F.sum(volume).alias("volume"))


def _with_register(per_outlet: DataFrame, outlets: DataFrame) -> DataFrame:
    """Whether each outlet is among ``outlets``, as the outcome of its clean lines."""
    ids = outlets.select("outlet_id", F.lit("in_master").alias("found")).distinct()
    return per_outlet.join(ids, "outlet_id", "left").withColumn("found", F.coalesce("found", F.lit(OUTCOMES[3])))


def layer_reconciliation(tagged: DataFrame, register: DataFrame, clean: DataFrame, rejected: DataFrame,
                         master: DataFrame) -> DataFrame:
    """Lines and litres by outcome, in the source (``tagged`` lines and outlet
    ``register``) and in the written clean, rejected and master tables. Lines are
    summed for each outlet before they meet the register."""
    source = (_with_register(_per_outlet(tagged, "failure_reason"), register)
              .groupBy(F.coalesce("failure_reason", "found").alias("outcome"))
              .agg(F.sum("lines").alias("lines"), F.sum("volume").alias("volume")))
    sums = [F.sum("lines").alias("stored_lines"), F.sum("volume").alias("stored_volume")]
    stored = _per_outlet(rejected, "failure_reason").groupBy(F.col("failure_reason").alias("outcome")).agg(*sums)
    stored = stored.unionByName(master.agg(F.sum("transaction_count").cast("long").alias("stored_lines"),
                                           F.sum("total_historic_volume").alias("stored_volume"))
                                .withColumn("outcome", F.lit("in_master")))
    stored = stored.unionByName(_with_register(_per_outlet(clean), master).where(F.col("found") == OUTCOMES[3])
                                .groupBy(F.col("found").alias("outcome")).agg(*sums))
    rows = tagged.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return rows.join(source, "outcome", "left").join(stored, "outcome", "left").na.fill(0).select(
        "outcome", "lines", "volume", "stored_lines", "stored_volume")


def differing(row) -> bool:
    """Whether the figures of one outcome differ by more than rounding."""
    return (row.lines != row.stored_lines
            or abs(row.volume - row.stored_volume) > 1e-9 * max(1.0, abs(row.volume), abs(row.stored_volume)))
