"""Restated sales, arrivals, past estimates and remote places. All rows that are
not read from the tables are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from capsight.config import DEFAULTS
from capsight.operators import history, nearest, reconcile, restatement
from capsight.operators.grid import hidden_demand_map
from capsight.plans.backtest import backtest_summary, forecast_backtest
from capsight.plans import jobs
from capsight.schemas import SOURCES, SOURCE_NAMES
from capsight.sources.tables import read_source


def lines(spark, *rows):
    """Sale lines from (outlet, year, month, distributor, litres, bill, recorded)."""
    return spark.createDataFrame([(*r[:6], datetime.fromisoformat(r[6])) for r in rows], SOURCES["transaction_lines"])


def by_key(df, n):
    return {tuple(r)[:n]: tuple(r)[n:] for r in df.collect()}


def test_posting_every_line_twice_restates_nothing(spark, odd):
    once = read_source(spark, odd, "transaction_lines")
    first = by_key(restatement.restated_months(restatement.postings(once)), 3)
    second = by_key(restatement.restated_months(restatement.postings(once.union(once))), 3)
    assert first.keys() == second.keys()
    for key, (booked, restated, repeated, slipped) in first.items():
        assert second[key][0] == pytest.approx(2 * booked)
        assert second[key][1] == pytest.approx(restated) and second[key][3] == slipped
        if not repeated and not slipped:
            assert booked == restated


def test_slips_and_repeats_are_set_aside_with_their_reason(spark):
    rows = [(1, 2024, 1, "d", 10.0, 20.0, "2024-01-05"), (1, 2024, 1, "d", 10.0, 20.0, "2024-01-05"),
            (1, 2024, 1, None, 5000.0, 10.0, "2024-01-06"), (1, 2024, 1, None, 5000.0, 10.0, "2024-01-06"),
            (1, 2024, 2, "d", None, None, "2024-02-01"), (2, 2024, 1, "d", -4.0, -8.0, "2024-01-09"),
            (2, 2024, 1, "d", 7.0, 14.0, "2024-01-09"), (None, 2024, 1, "d", 7.0, 14.0, "2024-01-09")]
    posted = restatement.postings(lines(spark, *rows))
    assert by_key(restatement.restated_months(posted), 3) == {
        (1, 2024, 1): (10020.0, 15.0, 2, 1), (1, 2024, 2): (0.0, 0.0, 0, 0), (2, 2024, 1): (3.0, 3.0, 0, 0)}
    aside = sorted((r.reason, r.volume_liters, r.litres, r.repeats) for r in restatement.set_aside(posted).collect())
    assert aside == [("booked_in_millilitres", 5000.0, 5.0, 1), ("repeated_lines", 10.0, 10.0, 1),
                     ("repeated_lines", 5000.0, 5.0, 1)]
    unpriced = restatement.postings(lines(spark, (1, 2024, 1, "d", 3.0, None, "2024-01-05")))
    assert by_key(restatement.restated_months(unpriced), 3) == {(1, 2024, 1): (3.0, 3.0, 0, 0)}


def test_supply_plan_splits_estimates_by_deliveries(spark):
    posted = restatement.postings(lines(
        spark, (1, 2024, 1, "a", 30.0, 30.0, "2024-01-05"), (1, 2024, 2, "b", 10.0, 10.0, "2024-02-05"),
        (9, 2024, 2, "b", 50.0, 50.0, "2024-02-05"), (2, 2024, 1, None, 5.0, 5.0, "2024-01-05"),
        (2, 2024, 1, "c", -5.0, -5.0, "2024-01-05")))
    forecast = spark.createDataFrame([(1, 80.0), (2, 7.0), (3, 1.0)], "outlet_id long, maximum_monthly_liters double")
    found = by_key(restatement.distributor_supply_plan(restatement.deliveries(posted), forecast), 1)
    assert found == {("a",): (1, 60.0, 30.0, 2.0), ("b",): (1, 20.0, 60.0, 20 / 60), ("Unknown",): (2, 8.0, 5.0, 1.6)}


def test_shares_of_arrived_lines_grow_to_one(spark, odd):
    table = read_source(spark, odd, "transaction_lines")
    found = history.month_completeness(table).orderBy("year", "month", "delay").collect()
    assert sum(r.lines for r in found) == table.count()
    for now, after in zip(found, [*found[1:], None]):
        same = after is not None and after[:2] == now[:2]
        assert now.complete_share < after.complete_share if same else now.complete_share == 1
    early = lines(spark, (1, 2024, 3, "d", 1.0, 1.0, "2024-04-01"), (1, 2024, 3, "d", 1.0, 1.0, "2024-01-31"))
    assert sorted(r.delay for r in history.month_completeness(early).collect()) == [0, 1]


def test_repeated_holidays_change_nothing(spark, odd):
    clean, days = read_source(spark, odd, "transaction_lines").dropna(), read_source(spark, odd, "holiday_list")
    once = by_key(history.holiday_month_factor(clean.where("volume_liters >= 0"), days), 1)
    assert once == by_key(history.holiday_month_factor(clean.where("volume_liters >= 0"), days.union(days)), 1)
    assert all(share is None or 0 <= share <= 1 for _, share, _ in once.values())
    none = by_key(history.holiday_month_factor(
        lines(spark, (1, 2024, 1, "d", 0.0, 0.0, "2024-01-05")), days.limit(0)), 1)
    assert none == {(1,): (0.0, None, None)}


def test_later_registrations_leave_the_past_alone(spark):
    sold = lines(spark, *[(1, 2024, m, "d", 1.0, 1.0, "2024-12-31") for m in (1, 2, 3, 4)])
    register = [(1, "x", "Kiosk", "Small", 0, date(2024, 2, 20)), (1, "x", "Kiosk", "Large", 0, date(2024, 3, 1)),
                (1, "x", "Kiosk", "Medium", 0, date(2024, 3, 31))]
    more = [*register, (1, "x", "Hotel", None, 0, date(2024, 4, 30)), (1, "x", "Hotel", None, 0, date(2024, 4, 30))]
    found = [by_key(history.segment_sales_history(sold, spark.createDataFrame(r, SOURCES["outlet_master"])), 4)
             for r in (register, more)]
    assert sorted(k[1:] for k in found[0]) == [(1, "Kiosk", "Small"), (2, "Kiosk", "Small"), (3, "Kiosk", "Medium"),
                                               (4, "Kiosk", "Medium")]
    assert sorted(k[1:] for k in found[1])[3:] == [(4, "Hotel", "Unknown")]


def test_nearest_distance_equals_brute_force(spark):
    rng = random.Random(8)
    towns = [(rng.uniform(3e5, 7e5), rng.uniform(6.5e5, 1.1e6)) for _ in range(5)]
    targets = [(x + rng.gauss(0, 800), y + rng.gauss(0, 800)) for x, y in towns for _ in range(300)]
    targets += [targets[0]] * 50 + [(targets[1][0] + i / 10, targets[1][1]) for i in range(30)]
    places = [(rng.uniform(2e5, 8e5), rng.uniform(5e5, 1.2e6)) for _ in range(200)]
    places += [(x + rng.gauss(0, 900), y + rng.gauss(0, 900)) for x, y in towns for _ in range(100)]
    places += [targets[3], (-3e5, 4e6), (1.6e6, 10.0)]
    found = by_key(nearest.nearest_distance(
        spark.createDataFrame([(i, *p) for i, p in enumerate(places)] + [(-1, None, 1.0)], "id long, x double, y double"),
        spark.createDataFrame([*targets, (None, None)], "x double, y double")), 1)
    assert len(found) == len(places)
    for i, place in enumerate(places):
        assert found[i,][0] == pytest.approx(min(math.dist(place, t) for t in targets), abs=1e-6)


def test_places_without_any_outlet_are_unserved(spark):
    pois = spark.createDataFrame([(1, "cafe", 7.005, 80.005), (2, "cafe", 7.005, 80.004), (3, "cafe", 7.0, 81.95)],
                                 "element_id long, poi_type string, lat double, lon double")
    none = spark.createDataFrame([], "outlet_id long, latitude double, longitude double")
    assert [tuple(r)[2:] for r in nearest.unserved_places(pois, none).collect()] == [(2, 2, None)]
    one = spark.createDataFrame([(1, 7.005, 80.005)], none.schema)
    assert nearest.unserved_places(pois, one).count() == 0


def test_lines_recorded_later_change_no_past_estimate(spark, sf0001, tmp_path):
    """The estimate for January 2025, with and without lines that came later."""
    few = replace(DEFAULTS, trees=3, subsample=1.0)
    source = read_source(spark, sf0001, "transaction_lines")
    late = history.known_before(source, 2025, 1).limit(200).withColumns({
        "volume_liters": F.lit(1e7), "recorded_at": F.lit("2025-01-01 00:00:00").cast("timestamp")})
    for name in SOURCE_NAMES:
        table = source.union(late) if name == "transaction_lines" else read_source(spark, sf0001, name)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    before = by_key(forecast_backtest(spark, sf0001, 2025, 1, few), 1)
    after = by_key(forecast_backtest(spark, str(tmp_path), 2025, 1, few), 1)
    assert before.keys() == after.keys() and before
    for key, (capped, known, actual, estimate) in before.items():
        assert after[key][:3] == (capped, pytest.approx(known), pytest.approx(actual))
        assert after[key][3] == pytest.approx(estimate)
        assert estimate >= known - 0.006
    summary = backtest_summary(spark.createDataFrame(
        [(1, True, 1.0, 5.0, 3.0), (2, True, 1.0, 1.0, 2.0), (3, False, 1.0, 1.0, 1.0)],
        "outlet_id long, is_censored boolean, known_max double, actual_volume double, estimate double"))
    assert by_key(summary, 1) == {(True,): (2, 1.5, 0.5), (False,): (1, 0.0, 0.0)}


def test_hidden_demand_of_cells(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    found = hidden_demand_map(
        table([(1, 0, 0), (2, 0, 0), (3, 5, 5)], "outlet_id long, lat_bin int, lon_bin int"),
        table([(1, 10.0), (2, 0.0), (3, -4.0)], "outlet_id long, avg_monthly_volume double"),
        table([(1, True), (2, False), (3, False)], "outlet_id long, is_censored boolean"),
        table([(1, 15.0), (2, 1.0), (3, 1.0)], "outlet_id long, maximum_monthly_liters double"))
    assert by_key(found, 2) == {(0, 0): (2, 1, 10.0, 16.0, 6.0, math.log(11), math.log(17)),
                                (5, 5): (1, 0, -4.0, 1.0, 5.0, None, math.log(2))}


def test_lost_and_doubled_lines_show(spark, odd):
    found = jobs.reconciled_layers(spark, odd).collect()
    assert not any(map(reconcile.differing, found)) and len(found) == 4
    clean, master = (jobs.written_table(spark, odd, *t) for t in (
        ("silver", "transactions_clean"), ("gold", "master_training_data")))
    plan = jobs._plan(spark, odd)
    _, rejected = jobs.quality.split(plan.tagged)
    worse = reconcile.layer_reconciliation(
        plan.tagged, plan.master_raw, clean, rejected.where("failure_reason = 'negative_volume'").union(
            rejected.where("failure_reason = 'negative_volume'")), master.where("transaction_count < 5"))
    assert all(map(reconcile.differing, worse.collect()))


def test_a_table_is_found_by_later_jobs_and_replaced(spark, odd):
    path = os.path.join(jobs.layer_root(spark, odd), "silver", "transactions_rejected")
    spark.range(3).withColumn("failure_reason", F.lit("left by a stopped run")).write.mode("overwrite") \
        .partitionBy("failure_reason").parquet(path)
    jobs.quarantine_lines(spark, odd)
    reasons = {r.failure_reason for r in spark.read.parquet(path).select("failure_reason").distinct().collect()}
    assert reasons == {"null_mandatory_fields", "negative_volume"}
