"""Quarantine of sale lines and the quality metrics of a cleaning run.

Every line keeps its place in the output with a ``failure_reason``: null
means clean. Rules run in order and the first failure wins, so the split
into clean and rejected rows never loses or doubles a line (no set
difference is used, which would collapse legitimately repeated lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MANDATORY = "null_mandatory_fields"
NEGATIVE_VOLUME = "negative_volume"
MANDATORY = ("outlet_id", "volume_liters")


def null_check(col_names=MANDATORY):
    """Condition: any mandatory column is null (NaN counts as null)."""
    cond = None
    for c in col_names:
        miss = F.col(c).isNull()
        if c == "volume_liters":
            miss = miss | F.isnan(F.col(c))
        cond = miss if cond is None else (cond | miss)
    return cond


def range_check(col_name: str = "volume_liters", minimum: float = 0.0):
    """Condition: value strictly below the minimum; zero is valid, no upper bound."""
    return F.col(col_name) < F.lit(minimum)


def tag_failures(lines: DataFrame, minimum: float = 0.0) -> DataFrame:
    """All lines with the first failed rule as ``failure_reason`` (null = clean)."""
    reason = (F.when(null_check(), F.lit(NULL_MANDATORY))
              .when(range_check("volume_liters", minimum), F.lit(NEGATIVE_VOLUME)))
    return lines.withColumn("failure_reason", reason)


def clean_lines(lines: DataFrame, minimum: float = 0.0) -> DataFrame:
    """Lines that pass every rule, without the reason column."""
    return (tag_failures(lines, minimum)
            .where(F.col("failure_reason").isNull())
            .drop("failure_reason"))


def split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without reason, rejected rows with reason)."""
    clean = tagged.where(F.col("failure_reason").isNull()).drop("failure_reason")
    rejected = tagged.where(F.col("failure_reason").isNotNull())
    return clean, rejected


def failure_counts() -> list[Column]:
    """Aggregates over tagged lines: raw, clean and failed line counts."""
    reason = F.col("failure_reason")
    return [F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(reason.isNull()).alias("clean_rows"),
            F.count_if(reason == NULL_MANDATORY).alias("null_failures"),
            F.count_if(reason == NEGATIVE_VOLUME).alias("negative_failures")]


def dq_metrics(tagged: DataFrame) -> DataFrame:
    """One row: raw, clean and failed line counts and the clean ratio."""
    return with_clean_ratio(tagged.agg(*failure_counts()))


def with_clean_ratio(counts: DataFrame) -> DataFrame:
    """The row of failure counts with the clean ratio, 0 without lines."""
    return counts.select(
        "raw_rows", "clean_rows",
        F.coalesce(F.try_divide(F.col("clean_rows").cast("double"), F.col("raw_rows")),
                   F.lit(0.0)).alias("clean_ratio"),
        "null_failures", "negative_failures")
