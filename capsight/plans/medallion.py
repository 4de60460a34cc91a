"""The layered refresh: raw tables to bronze, silver, gold, grid and forecast.

Each layer reads the layer before it from storage, as a separate team or
schedule would. A table counts as done only when its folder carries the
success marker that Spark's committer writes last, so a run stopped half
way leaves no table that looks finished. On a rerun over the same root the
finished steps are skipped and everything from the first unfinished step
on is rebuilt (overwrite replaces any partial output); once a step reruns,
every later step reruns too, so no layer is built from stale inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.operators import master as master_ops
from capsight.operators import model as model_ops
from capsight.operators import quality, series
from capsight.plans.demand import DemandPlan
from capsight.schemas import SOURCE_NAMES
from capsight.session import join, path_exists
from capsight.sources.export import export_predictions
from capsight.sources.ingest import land_table
from capsight.sources.tables import read_source_optional

log = logging.getLogger(__name__)


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, join(path, "_SUCCESS"))


def _rows(spark: SparkSession, path: str) -> int:
    """Rows of a written table, from the file footers. The schema is given, as a
    partitioned table without rows has no file to infer it from."""
    return spark.read.schema("counted int").parquet(path).count()


class _Run:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.dirty = False
        self.rows: list[tuple] = []

    def step(self, layer: str, name: str, build: Callable[[str], int | None]) -> str:
        path = join(self.root, layer, name)
        if not self.dirty and _done(self.spark, path):
            self.rows.append((layer, name, path, "skipped",
                              None if name.endswith(".csv") else _rows(self.spark, path)))
            return path
        self.dirty = True
        rows = build(path)
        self.rows.append((layer, name, path, "built", rows))
        return path


def _write(df: DataFrame, path: str, partition_by=None) -> int:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return _rows(df.sparkSession, path)


def medallion_refresh(spark: SparkSession, source_dir: str, root: str,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Runs (or resumes) the whole flow under ``root``; returns one row per
    table: layer, table, path, status ('built' or 'skipped') and rows."""
    run = _Run(spark, root)
    bronze = join(root, "bronze")

    # bronze: declared types, NaN as null, absent sources skipped
    for name in SOURCE_NAMES:
        df = read_source_optional(spark, source_dir, name)
        if df is None:
            continue
        run.step("bronze", f"{name}.parquet", lambda p, df=df: land_table(df, p))

    plan = DemandPlan(spark, bronze, settings)

    # silver: clean lines, rejects by reason (always replaced), metrics log
    tagged = quality.tag_failures(plan.lines, settings.min_volume)
    clean, rejected = quality.split(tagged)
    silver_clean = run.step("silver", "transactions_clean", lambda p: _write(clean, p))
    run.step("silver", "transactions_rejected",
             lambda p: _write(rejected, p, ["failure_reason"]))

    def metrics(p: str) -> int:
        row = quality.dq_metrics(tagged).withColumn("run_at", F.current_timestamp())
        row.write.mode("append").parquet(p)
        return 1
    run.step("silver", "dq_run_log", metrics)

    # gold: points of interest, spatial features, master (from silver lines)
    # Every later step reads the written tables instead of building them again.
    def written(table: str, layer: str, name: str) -> None:
        df = getattr(plan, table)
        path = run.step(layer, name, lambda p: _write(df, p))
        plan.use(table, spark.read.schema(df.schema).parquet(path))
    written("pois", "gold", "points_of_interest")
    written("poi_counts", "gold", "spatial_features")
    clean_lines = spark.read.parquet(silver_clean)
    gold = master_ops.gold_master(plan.master_raw, series.outlet_totals(clean_lines, settings),
                                  plan.poi_counts, settings)

    def master_step(p: str) -> int:
        rows = _write(gold, p)
        if dups := master_ops.duplicate_ids(spark.read.parquet(p)).count():
            log.warning("gold master has %d duplicate outlet ids", dups)
        return rows
    gold_path = run.step("gold", "master_training_data", master_step)
    plan.use("gold", spark.read.parquet(gold_path))

    # grid: cell table and outlet grid features, each at its own path
    run.step("gold", "grid_cells", lambda p: _write(
        plan.fields.join(plan.laplacian, ["lat_bin", "lon_bin"], "left")
        .join(plan.pressure, ["lat_bin", "lon_bin"], "left"), p))
    grid_path = run.step("gold", "outlet_grid_features",
                         lambda p: _write(plan.grid_features, p))

    # forecast: predictions table, CSV export and the fit report
    plan.use("grid_features", spark.read.parquet(grid_path))
    pred = run.step("gold", "predictions", lambda p: _write(plan.forecast, p))
    run.step("gold", "predictions.csv",
             lambda p: (export_predictions(spark.read.parquet(pred), p), None)[1])
    run.step("gold", "fit_report", lambda p: _write(model_ops.fit_report(plan.fit), p))

    return spark.createDataFrame(
        run.rows, "layer string, table_name string, path string, status string, rows bigint")
