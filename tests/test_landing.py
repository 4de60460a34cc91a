"""Landing of CSV exports and stored map extracts. All rows are made up for the tests."""

from __future__ import annotations

import csv
import json

import pytest

from capsight.plans import jobs
from capsight.sources.ingest import CSV_NULLS, csv_table


def counts(found) -> dict:
    return {(r.table_name, r.column_name): tuple(r)[2:] for r in found.collect()}


def test_csv_export_lands_with_declared_types(spark, tmp_path):
    (tmp_path / "outlet_coordinates.csv").write_text(
        " Outlet_ID ,latitude,Longitude\r\n12.0,6.9,-0.0\r\n13,NaN,0\r\n20,,N/A\r\n12.0,6.9,-0.0\r\n", newline="")
    landed = csv_table(spark, str(tmp_path / "outlet_coordinates.csv"), "outlet_coordinates")
    assert dict(landed.dtypes) == {"outlet_id": "bigint", "latitude": "double", "longitude": "double"}
    assert sorted(map(tuple, landed.collect()), key=str) == [
        (12, 6.9, 0.0), (12, 6.9, 0.0), (13, None, 0.0), (20, None, None)]
    assert counts(jobs.land_csv(spark, str(tmp_path))) == {
        ("outlet_coordinates", "outlet_id"): (4, 0, 3), ("outlet_coordinates", "latitude"): (4, 2, 1),
        ("outlet_coordinates", "longitude"): (4, 1, 1)}
    assert jobs.written_table(spark, str(tmp_path), "bronze", "outlet_coordinates").count() == 4


# Made-up names: quotes, commas, tabs, line breaks of all kinds, other scripts.
NAMES = ['say "hi"', '"', '""', '","', "a,b", "tab\there", " padded ", "two\nlines", "two\r\nlines", "one\rtwo", "\n",
         "back\\slash", '\\"', "\u0d9a\u0da9\u0dba", "na", "Nan", " NA ", "NULL ", "#", "'", ";", "x" * 40_000, "\u00a0", "last\\"]


def test_text_comes_back_as_it_was_written(spark, tmp_path):
    texts = [*NAMES, *CSV_NULLS]
    with open(tmp_path / "outlet_master.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["outlet_id", "outlet_name", "outlet_type", "outlet_size", "cooler_count", "registered_on"])
        for i, text in enumerate(texts * 2):
            writer.writerow([i % len(texts), text, "Kiosk", text, "3.0", "2024-02-29"])
    rows = csv_table(spark, str(tmp_path / "outlet_master.csv"), "outlet_master").collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.outlet_id]
        assert r.outlet_name == r.outlet_size == (None if text in CSV_NULLS else text)
        assert (r.cooler_count, str(r.registered_on)) == (3, "2024-02-29")


def test_broken_records_and_missing_exports_are_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.land_csv(spark, str(tmp_path))
    (tmp_path / "outlet_coordinates.csv").write_text("outlet_id,latitude,longitude\n1,2\n")
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        csv_table(spark, str(tmp_path / "outlet_coordinates.csv"), "outlet_coordinates").collect()


def test_points_come_from_stored_extracts(spark, tmp_path):
    place = {"type": "node", "id": 1, "lat": 6.9, "lon": 79.9, "tags": {"name": "A", "amenity": "restaurant"}}
    (tmp_path / "a.json").write_text(json.dumps({"elements": [
        place, {"type": "node", "id": 2, "lat": 6.9, "lon": 79.9}]}))
    (tmp_path / "b.json").write_text(json.dumps({"elements": [place]}))
    (tmp_path / "c.json").write_text(json.dumps({"remark": "timed out"}))
    found = jobs.points_from_extracts(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, "restaurant", 6.9, 79.9)]
