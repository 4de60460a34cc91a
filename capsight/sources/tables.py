"""Reading source tables and layer tables.

Source tables are read with their declared types; columns the declaration
does not know pass through unchanged. NaN in a floating column is turned
into null on read, because every rule downstream treats NaN as missing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.schemas import SOURCES
from capsight.session import join, path_exists

log = logging.getLogger(__name__)


def source_path(root: str, name: str) -> str:
    return join(root, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType))
                           for c in floats})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their types, in declared order, extras after."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extras)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw source table with declared types and NaN as null."""
    df = spark.read.parquet(source_path(root, name))
    return nan_to_null(conform(df, SOURCES[name]))


def read_source_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like :func:`read_source`, but an absent table gives None and a warning."""
    path = source_path(root, name)
    if not path_exists(spark, path):
        log.warning("source table %s is absent at %s; skipped", name, path)
        return None
    return read_source(spark, root, name)


def read_layer(spark: SparkSession, root: str, layer: str, name: str,
               optional: bool = False) -> DataFrame | None:
    """A table of a storage layer (bronze, silver, gold); a missing one raises
    unless it is optional."""
    path = join(root, layer, name)
    if not path_exists(spark, path):
        if optional:
            log.warning("optional table %s/%s is absent; skipped", layer, name)
            return None
        raise FileNotFoundError(f"required table {layer}/{name} is missing at {path}")
    return spark.read.parquet(path)


def write_layer(df: DataFrame, root: str, layer: str, name: str,
                partition_by: list[str] | None = None) -> str:
    """Overwrite one layer table. Overwrite replaces partial output of an
    interrupted run; readers only trust folders with a success marker."""
    path = join(root, layer, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
