"""Outlet-month totals kept by the stream, with merged copies of the table."""

from __future__ import annotations

import datetime
import os

from capsight.operators.series import monthly_rollup
from capsight.schemas import SOURCES
from capsight.streaming import rollup


def _rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()))


def _arrive(spark, folder: str, wave: int) -> None:
    when = datetime.datetime(2024, 1, 1 + wave)
    lines = [(i % 4, 2023, 1 + (i + wave) % 3, "d1", float(i + wave), 2.0, when) for i in range(12)]
    spark.createDataFrame(lines, SOURCES["transaction_lines"]).coalesce(1).write.mode("append").parquet(folder)


def test_merged_copies_bound_what_is_read(spark, tmp_path):
    lines, table, checkpoint = (str(tmp_path / n) for n in ("lines", "table", "checkpoint"))

    def run() -> None:
        rollup.start_rollup(spark, lines, table, checkpoint, max_files_per_trigger=1,
                            merge_every=2).awaitTermination()

    for wave in range(3):
        _arrive(spark, lines, wave)
    run()
    assert rollup.newest_copy(spark, table) == 1
    for wave in range(3, 5):
        _arrive(spark, lines, wave)
    run()
    want = _rows(monthly_rollup(spark.read.parquet(lines)))
    assert _rows(rollup.current_totals(spark, table)) == want
    assert rollup.newest_copy(spark, table) == 3
    # Batches that a copy covers are not read again: unreadable ones do no harm.
    for name in os.listdir(os.path.join(table, "batch_id=0")):
        if name.endswith(".parquet"):
            (tmp_path / "table" / "batch_id=0" / name).write_bytes(b"not a table")
    assert _rows(rollup.current_totals(spark, table)) == want

    # A copy that was not finished is passed over; the one before it serves.
    os.remove(os.path.join(table, "_merged", "3", "_SUCCESS"))
    assert rollup.newest_copy(spark, table) == 1
    assert _rows(rollup.current_totals(spark, table)) == want


def test_totals_of_a_table_without_batches_are_empty(spark, tmp_path):
    assert rollup.current_totals(spark, str(tmp_path / "none")).count() == 0
    assert rollup.newest_copy(spark, str(tmp_path / "none")) is None
