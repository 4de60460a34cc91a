"""Reruns within one session: changed sources, resumed refreshes, run logs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from capsight.operators.clusters import spatial_clusters
from capsight.operators.profile import describe_numeric
from capsight.plans import jobs, medallion
from capsight.session import content_stamp


@pytest.fixture
def own_tables(spark, sf0001, tmp_path):
    """A copy of the source tables that a test may change."""
    for name in ("transaction_lines", "outlet_master", "outlet_coordinates", "distributor_seasonality",
                 "holiday_list", "poi_elements"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    return tmp_path


def test_changed_lines_change_the_results(spark, sf0001, own_tables):
    def total(frame, column):
        return frame.agg(F.sum(column)).first()[0]
    folder, lines = str(own_tables), spark.read.parquet(os.path.join(sf0001, "transaction_lines.parquet"))
    before = [total(jobs.outlet_master_table(spark, folder), "total_historic_volume"),
              total(jobs.modelling_table(spark, folder), "max_monthly_volume")]
    stamp = content_stamp(spark, folder)
    lines.withColumn("volume_liters", F.col("volume_liters") * 10).write.mode("overwrite").parquet(
        str(own_tables / "transaction_lines.parquet"))
    after = [total(jobs.outlet_master_table(spark, folder), "total_historic_volume"),
             total(jobs.modelling_table(spark, folder), "max_monthly_volume")]
    assert after == pytest.approx([10 * x for x in before], rel=1e-6)
    assert content_stamp(spark, folder) != stamp


def test_cleaning_runs_add_to_one_log(spark, sf0001):
    jobs.cleaning_metrics(spark, sf0001)
    first = spark.read.parquet(jobs.run_log(spark)).count()
    jobs.cleaning_metrics(spark, sf0001)
    assert spark.read.parquet(jobs.run_log(spark)).count() == first + 1


def test_quarantine_returns_what_it_wrote_and_logs_its_counts(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "transaction_lines.parquet"))
    before = spark.read.parquet(jobs.run_log(spark)).count() if os.path.isdir(
        jobs.run_log(spark).removeprefix("file:")) else 0
    found = jobs.quarantine_lines(spark, sf0001)
    assert not any("transaction_lines" in f for f in found.inputFiles())
    assert found.count() == lines.count()
    log = spark.read.parquet(jobs.run_log(spark))
    last = log.orderBy(F.desc("run_at")).first()
    assert log.count() == before + 1
    assert last.raw_rows == lines.count()
    assert last.clean_rows == found.where("failure_reason is null").count()
    assert last.clean_ratio == last.clean_rows / last.raw_rows


def test_partitioned_table_without_rows_is_counted(spark, tmp_path):
    none = spark.createDataFrame([], "outlet_id long, failure_reason string")
    path = str(tmp_path / "rejected")
    assert medallion._write(none, path, ["failure_reason"]) == 0
    run = medallion._Run(spark, str(tmp_path))
    assert run.step("", "rejected", lambda p: 1 / 0) and run.rows[0][3:] == ("skipped", 0)


def test_unsettled_clusters_are_an_error(spark):
    points = spark.range(400).select(F.col("id").alias("outlet_id"), (F.rand(1) * 4 + 6).alias("latitude"),
                                     (F.rand(2) * 2 + 79).alias("longitude"))
    with pytest.raises(RuntimeError, match="still change"):
        spatial_clusters(points, max_rounds=1)


def test_column_without_values_is_described(spark):
    table = spark.createDataFrame([(1, None), (2, None)], "a int, b double")
    rows = {r.column_name: r for r in describe_numeric({"t": table}).collect()}
    assert (rows["b"].n, rows["b"].mean, rows["b"].p50, rows["a"].n) == (0, None, None, 2)
