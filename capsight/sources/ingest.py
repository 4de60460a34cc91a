"""Landing raw tables in the bronze layer.

Each source is read with its declared types (NaN becomes null), written as
Parquet and counted in the same pass with ``DataFrame.observe``, so landing
a table reads it once. A missing source is skipped with a warning. Writes
overwrite, so a rerun after a stop replaces any partial output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.schemas import SOURCE_NAMES, SOURCES
from capsight.session import join, path_exists
from capsight.sources.tables import conform, nan_to_null, read_source_optional

log = logging.getLogger(__name__)

# Fields of CSV exports that stand for a missing value, quoted or not.
CSV_NULLS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
             "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def land_table(df: DataFrame, path: str) -> int:
    """Write one table as Parquet (overwrite) and return its row count."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def bronze_ingest(spark: SparkSession, source_dir: str, bronze_dir: str,
                  names=SOURCE_NAMES) -> DataFrame:
    """Lands every present source table; returns (table_name, row_count)."""
    counts = []
    for name in names:
        df = read_source_optional(spark, source_dir, name)
        if df is None:
            continue
        counts.append((name, land_table(df, join(bronze_dir, name))))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_csv_text(spark: SparkSession, src: str) -> DataFrame:
    """A headed CSV export, a file or a folder of files, with every field as text.

    Quotes are doubled inside quoted fields, and those may hold commas and line
    breaks, which stay as they are. A record with too many or too few fields is an
    error. The header tells whether lines end in a line feed alone; left to guess,
    the reader may take a break inside a field for the end of lines. Each file is
    read by one task, so a large export should come in several files."""
    first = spark.read.option("lineSep", "\n").text(src).first()
    ending = "\r\n" if first and first.value.endswith("\r") else "\n"
    return (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("lineSep", ending).option("mode", "FAILFAST").option("maxCharsPerColumn", "-1").csv(src))


def csv_table(spark: SparkSession, src: str, name: str) -> DataFrame:
    """A headed CSV export with the declared types of table ``name``.

    The usual signs for a missing value become null. Other text stays as it is
    written, blanks included. Whole numbers may have a decimal point (``12.0``). A
    field that doesn't fit its type is an error."""
    schema, raw = SOURCES[name], read_csv_text(spark, src)
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    known = raw.select(*[F.when(~F.col(c).isin(*CSV_NULLS), F.col(c)).alias(c) for c in raw.columns])
    whole = [f.name for f in schema.fields if isinstance(f.dataType, T.IntegralType) and f.name in raw.columns]
    return nan_to_null(conform(known.withColumns({c: F.regexp_replace(c, r"\.0*\s*$", "") for c in whole}), schema))


def column_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count, null_count, distinct_values) of every
    column. 0 and -0 are one value.

    All columns are counted together: rows are reduced to distinct values of each
    column before they are shuffled, and each table is read once."""
    names, values = [], None
    for table, df in tables.items():
        fields = []
        for f in df.schema.fields:
            value = F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            fields.append(F.struct(F.lit(len(names)).alias("at"), value.cast("string").alias("value")))
            names.append((len(names), table, f.name))
        part = df.select(F.explode(F.array(*fields)).alias("c")).select("c.at", "c.value")
        values = part if values is None else values.unionByName(part)
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        names, "at int, table_name string, column_name string")
    rows = F.col("rows")
    counted = (values.groupBy("at", "value").agg(F.count("*").alias("rows")).groupBy("at").agg(
        F.sum(rows).alias("row_count"), F.sum(F.when(F.col("value").isNull(), rows)).alias("null_count"),
        F.count("value").alias("distinct_values")))
    return listed.join(counted, "at", "left").na.fill(0).drop("at")


def csv_landing(spark: SparkSession, csv_dir: str, bronze_dir: str) -> DataFrame:
    """Lands every ``NAME.csv`` of a folder, and counts what arrived in each column
    of the landed tables. A missing export is skipped with a warning. Map elements
    have nested tags and come as JSON instead."""
    landed = {}
    for name in SOURCE_NAMES:
        src, dst = join(csv_dir, f"{name}.csv"), join(bronze_dir, name)
        if name == "poi_elements":
            continue
        if not path_exists(spark, src):
            log.warning("no CSV export of %s at %s; skipped", name, src)
            continue
        land_table(csv_table(spark, src, name), dst)
        landed[name] = spark.read.schema(SOURCES[name]).parquet(dst)
    if not landed:
        raise FileNotFoundError(f"no CSV export in {csv_dir}")
    return column_counts(landed)
