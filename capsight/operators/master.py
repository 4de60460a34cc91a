"""The gold outlet master table.

One row per registered outlet: its current registration, totals over its
clean sale lines and its nearby POI counts, with missing numbers filled
with 0 and missing text with 'Unknown'. Lines are aggregated per outlet
before the join, so the join sees one row per outlet on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.config import DEFAULTS, Settings
from capsight.operators.outlets import current_registrations
from capsight.operators.spatial import poi_count_columns


def impute_by_type(df: DataFrame) -> DataFrame:
    """Null numbers become 0 and null strings 'Unknown'; other types stay."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.na.fill(0, numeric).na.fill("Unknown", text)


def gold_master(master: DataFrame, totals: DataFrame, poi_counts: DataFrame,
                settings: Settings = DEFAULTS) -> DataFrame:
    """``totals`` is the per-outlet output of :func:`outlet_totals`."""
    current = current_registrations(master)
    counts = poi_counts.select("outlet_id", *poi_count_columns(settings))
    joined = (current.join(totals, "outlet_id", "left")
              .join(counts, "outlet_id", "left"))
    return impute_by_type(joined)


def duplicate_ids(df: DataFrame, key: str = "outlet_id") -> DataFrame:
    """Keys that occur more than once, with their counts (empty when unique)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))
