"""Operators checked against brute force on small inputs built here, and
the worked examples that define them."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.geo import utm_xy
from capsight.functions.stats import exact_percentiles
from capsight.operators import features, grid, peers, series, spatial


@pytest.mark.parametrize("most", [100_000, 30])
def test_exact_percentiles_match_numpy_on_large_and_hot_groups(spark, most):
    rng = random.Random(7)
    rows = []
    # One hot group with most of the rows, repeated values and a long tail.
    rows += [("hot", float(rng.choice([1, 2, 2, 3, 10, 10, 10]) + rng.random() * (i % 3)))
             for i in range(6000)]
    rows += [("mid", float(rng.gauss(50, 20))) for _ in range(900)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.9, 0.95, 0.99, 1.0]
    # A small sketch accuracy forces the bracketed path on the large groups, and a
    # low limit makes brackets narrower in several passes.
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", qs, accuracy=40, most=most).collect()}
    assert "nulls" not in out
    for g in ("hot", "mid", "one", "two"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert out[g]["n"] == len(values)
        for i, q in enumerate(qs):
            assert math.isclose(out[g][f"p{i}"], float(np.percentile(values, q * 100)),
                                rel_tol=1e-12, abs_tol=1e-12), (g, q)


def test_exact_percentiles_without_keys(spark):
    values = [float(x) for x in range(1, 21)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    r = exact_percentiles(df, [], "v", [0.9]).first()
    assert math.isclose(r["p0"], 18.1)


PEER_COLUMNS = ("outlet_id bigint, type_code int, size_code int, cooler_count int, "
                "poi_restaurant_count bigint, poi_school_count bigint")


def test_peer_ceiling_example(spark):
    feats = spark.createDataFrame([(i, 1, 1, i, 0, 0, float(i)) for i in range(1, 22)],
                                  f"{PEER_COLUMNS}, max_monthly_volume double")
    found = {r.outlet_id: r for r in peers.peer_ceiling(feats, peers.peer_lists(feats)).collect()}
    assert math.isclose(found[21].peer_p90, 18.1) and math.isclose(found[21].peer_cap, 54.3)
    alone = feats.where("outlet_id = 1")
    none = peers.peer_ceiling(alone, peers.peer_lists(alone)).first()
    assert none.peer_p90 is None and none.peer_cap is None
    nobody = feats.where("false")
    assert peers.peer_ceiling(nobody, peers.peer_lists(nobody)).count() == 0


def test_peer_ceiling_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 3), 1, rng.choice([0, 0, 0, 1, 5]), 0, 0, rng.choice([None, 0.0, rng.random() * 99]))
            for i in range(250)]
    feats = spark.createDataFrame(rows, f"{PEER_COLUMNS}, max_monthly_volume double")
    best, settings = {r[0]: r[6] for r in rows}, Settings(peers=7)
    found = {r.outlet_id: r.peer_p90 for r in peers.peer_ceiling(feats, peers.peer_lists(feats, settings),
                                                                 settings).collect()}
    for outlet, near in _brute_peers([r[:6] for r in rows], 7).items():
        values = [best[p] for p in near if best[p] is not None]
        assert found[outlet] == (pytest.approx(float(np.percentile(values, 90))) if values else None)


def _brute_peers(rows, k):
    ids = [r[0] for r in rows]
    x = np.array([r[1:] for r in rows], dtype=float)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    out = {}
    for i, oid in enumerate(ids):
        d = np.sqrt(((z - z[i]) ** 2).sum(axis=1))
        cand = sorted((round(float(d[j]), 9), ids[j]) for j in range(len(ids)) if ids[j] != oid)
        out[oid] = [p for _, p in cand[:k]]
    return out


@pytest.mark.parametrize("n,k", [(300, 20), (12, 20), (40, 5)])
def test_knn_peers_match_brute_force(spark, n, k):
    rng = random.Random(n)
    rows = [(1000 + i, rng.randint(0, 6), rng.randint(0, 3), rng.randint(0, 12),
             rng.choice([0, 0, 0, 1, 2]), rng.choice([0, 0, 1])) for i in range(n)]
    # A vector shared by many outlets, as a hot group would be.
    rows += [(5000 + i, 2, 1, 1, 0, 0) for i in range(60)]
    df, settings = spark.createDataFrame(rows, PEER_COLUMNS), Settings(peers=k)
    got = {}
    for r in peers.knn_peers(df, peers.peer_lists(df, settings), settings).collect():
        got.setdefault(r["outlet_id"], []).append((r["peer_rank"], r["peer_id"]))
    want = _brute_peers(rows, k)
    assert set(got) == set(want)
    for oid, lst in got.items():
        assert [p for _, p in sorted(lst)] == want[oid], oid


def test_knn_peers_with_constant_features(spark):
    df = spark.createDataFrame([(i, 1, 1, 1, 0, 0) for i in range(5)], PEER_COLUMNS)
    got = peers.knn_peers(df, peers.peer_lists(df)).collect()
    assert len(got) == 5 * 4
    assert all(r["distance"] == 0.0 for r in got)


def _monthly(spark, series_by_outlet):
    rows = []
    for oid, values in series_by_outlet.items():
        for i, v in enumerate(values):
            rows.append((oid, 2023 + i // 12, i % 12 + 1, float(v), 0.0, 1))
    return spark.createDataFrame(rows, "outlet_id bigint, year int, month int, monthly_vol double, "
                                       "monthly_bill double, monthly_tx bigint")


def test_flatline_examples(spark):
    # A step after a negative month is steady (signed denominator), so an
    # all-negative series is flagged; one negative month alone is not enough.
    m = _monthly(spark, {1: [100, 104, 108, 112], 2: [100, 100, 200, 200, 200],
                         3: [0, 0, 0, 0], 4: [-5, -50, -900, -3], 5: [10, 10, 10],
                         6: [-5, 50, 900, 3]})
    got = {r[0]: r[1] for r in series.flatline_flag(m).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 1, 5: 0, 6: 0}


def test_round_number_examples(spark):
    m = _monthly(spark, {1: [10, 20, 7], 2: [10, 20, 30, 7, 9], 3: [10, 20], 4: [0, -10, 10]})
    got = {r[0]: r[1] for r in series.round_number_flag(m).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0}


def test_month_factor_examples(spark):
    # January first in each series.
    m = _monthly(spark, {1: [300, 100, 200], 2: [1000, 10, 10], 3: [10, -10], 4: [0, 0],
                         5: [-10, 10]})
    got = {r[0]: r[1] for r in series.month_seasonality(m).collect()}
    assert got == {1: 1.5, 2: 2.0, 3: 2.0, 4: 1.0, 5: 0.5}


def test_censoring_threshold_examples(spark):
    rows = [(1, 0.2, 1, 0, 1, 2, 100.0), (2, 0.4, 0, 0, 0, 2, 100.0), (3, 0.0, 0, 0, 0, 0, 0.0)]
    df = spark.createDataFrame(rows, "outlet_id bigint, volume_cv double, flatline_flag int, "
                                     "round_number_flag int, censoring_signal int, size_code int, "
                                     "max_monthly_volume double")
    got = {r["outlet_id"]: r for r in features.censoring_threshold(df).collect()}
    assert math.isclose(got[1]["constraint_score"], 0.77) and math.isclose(got[1]["censoring_threshold"], 105.0)
    assert math.isclose(got[2]["constraint_score"], 0.34) and math.isclose(got[2]["censoring_threshold"], 130.0)
    assert math.isclose(got[3]["constraint_score"], 0.30) and got[3]["censoring_threshold"] is None
    assert got[3]["is_censored"] is False


def test_grid_bins_are_closed_above(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 1.5, 2.0)], "x double")
    got = [r[0] for r in df.select(grid.bin_index(F.col("x"), 0.0, 1.0)).collect()]
    assert got == [0, 0, 1, 1]


def test_footprint_sizes(spark):
    interior = spark.createDataFrame([(1, 200, 120)], "outlet_id bigint, lat_bin int, lon_bin int")
    corner = spark.createDataFrame([(1, 0, 0)], "outlet_id bigint, lat_bin int, lon_bin int")
    assert grid.grid_footprint(interior).count() == 61
    assert grid.grid_footprint(corner).count() == 21


def test_laplacian_examples(spark):
    schema = "lat_bin int, lon_bin int, cell_demand_a double, cell_density_b double"
    small = Settings(outlet_box=DEFAULTS.outlet_box.__class__(0.0, 3.0, 0.0, 3.0), cell_deg=1.0)
    centre = {(r[0], r[1]): r[2] for r in grid.grid_laplacian(
        spark.createDataFrame([(1, 1, 1.0, 1.0)], schema), small).collect()}
    assert centre == {(1, 1): -4.0, (0, 1): 1.0, (2, 1): 1.0, (1, 0): 1.0, (1, 2): 1.0}
    corner = {(r[0], r[1]): r[2] for r in grid.grid_laplacian(
        spark.createDataFrame([(0, 0, 1.0, 1.0)], schema), small).collect()}
    assert corner == {(0, 0): -2.0, (1, 0): 1.0, (0, 1): 1.0}


def test_demand_pressure_matches_brute_force(spark):
    rng = random.Random(3)
    cells = {(rng.randint(0, 12), rng.randint(0, 8)): rng.random() for _ in range(15)}
    cells[(0, 0)] = 1.0
    small = Settings(outlet_box=DEFAULTS.outlet_box.__class__(0.0, 13.0, 0.0, 9.0), cell_deg=1.0)
    fields = spark.createDataFrame([(i, j, a, 0.0) for (i, j), a in cells.items()],
                                   "lat_bin int, lon_bin int, cell_demand_a double, cell_density_b double")
    got = {(r[0], r[1]): (r[2], r[3]) for r in grid.demand_pressure(fields, small).collect()}
    want = {}
    for i in range(13):
        for j in range(9):
            num = den = 0.0
            near = False
            for di in range(-5, 6):
                for dj in range(-5, 6):
                    d = abs(di) + abs(dj)
                    if d > 5 or not (0 <= i + di < 13 and 0 <= j + dj < 9):
                        continue
                    w = 6 - d
                    a = cells.get((i + di, j + dj), 0.0)
                    near = near or (i + di, j + dj) in cells
                    num += w * a
                    den += w
            if near:
                want[(i, j)] = (num / den, num / den - cells.get((i, j), 0.0))
    assert set(got) == set(want)
    for key, (p, c) in want.items():
        assert math.isclose(got[key][0], p, abs_tol=1e-12)
        assert math.isclose(got[key][1], c, abs_tol=1e-12)


def test_radius_join_matches_brute_force(spark):
    rng = random.Random(11)
    left = [(i, rng.uniform(0, 5000), rng.uniform(0, 5000)) for i in range(200)]
    right = [(100 + i, rng.uniform(0, 5000), rng.uniform(0, 5000)) for i in range(200)]
    right.append((999, None, None))
    ldf = spark.createDataFrame(left, "lid bigint, x double, y double")
    rdf = spark.createDataFrame(right, "rid bigint, x double, y double")
    got = {(r["lid"], r["rid"]) for r in spatial.radius_join(ldf, rdf, 1000.0).collect()}
    want = {(a, b) for a, ax, ay in left for b, bx, by in right
            if bx is not None and math.hypot(ax - bx, ay - by) <= 1000.0}
    assert got == want


def test_utm_projection_known_points(spark):
    # On the central meridian at the equator: false easting, zero northing.
    # 7 N 80 E, and the same point a degree east of the meridian mirrored west.
    df = spark.createDataFrame([(0.0, 81.0), (7.0, 80.0), (7.0, 82.0), (0.0, 95.0)],
                               "lat double, lon double")
    x, y = utm_xy(F.col("lat"), F.col("lon"))
    got = df.select(x.alias("x"), y.alias("y")).collect()
    assert math.isclose(got[0]["x"], 500000.0, abs_tol=1e-6) and abs(got[0]["y"]) < 1e-6
    assert math.isclose(got[1]["x"] + got[2]["x"], 1000000.0, abs_tol=1e-6)
    assert math.isclose(got[1]["y"], got[2]["y"], abs_tol=1e-6)
    # A degree of longitude at 7 N is about 110.5 km on the ground.
    assert 110000 < got[2]["x"] - 500000.0 < 111000
    # More than ten degrees from the meridian: no projection.
    assert got[3]["x"] is None and got[3]["y"] is None


def _odd_lines(spark):
    # Sale lines made up for the test: repeated lines, a hot outlet, null and
    # NaN volumes, negative and zero volumes, missing outlets and distributors.
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        oid = 1 if i % 3 == 0 else rng.randint(2, 40)
        vol = rng.choice([10.0, 20.5, 0.0, -3.0, None, float("nan"), rng.random() * 100])
        bill = rng.choice([None, 5.0, rng.random() * 500])
        dist = rng.choice(["D1", "D2", "D10", None])
        rows.append((oid, 2023 + i % 2, 1 + i % 12, dist, vol, bill))
    rows += [(None, 2023, 1, "D1", 50.0, 1.0), (7, 2023, 3, "D2", 12.0, 2.0),
             (7, 2023, 3, "D2", 12.0, 2.0)]
    return spark.createDataFrame(
        rows, "outlet_id bigint, year int, month int, distributor_id string, "
              "volume_liters double, total_bill_value double")


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key])
                   .collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def _close(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert (math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, rel=1e-9, abs=1e-9)
            else:
                assert x == y


def test_line_summary_gives_the_per_line_aggregates(spark):
    lines = _odd_lines(spark)
    summary = series.line_summary(lines)
    _close(_rows(series.rollup_months(summary), ["outlet_id", "year", "month"]),
           _rows(series.monthly_rollup(lines), ["outlet_id", "year", "month"]))
    _close(_rows(series.totals_from_summary(summary), ["outlet_id"]),
           _rows(series.outlet_totals(lines), ["outlet_id"]))
    assert (_rows(series.primary_from_summary(summary), ["outlet_id"])
            == _rows(series.primary_distributor(lines), ["outlet_id"]))


def test_bounded_side_joins_the_same_either_side_of_its_limit(spark):
    from capsight.functions.columns import bounded_side
    members = spark.createDataFrame([(i, "hot" if i % 3 else f"g{i % 7}") for i in range(2000)],
                                    "id bigint, g string")
    groups = members.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    small = members.join(bounded_side(groups), "g")
    large = members.join(bounded_side(groups, max_rows=1), "g")
    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(small) and not hinted(large)
    assert _rows(small, ["id"]) == _rows(large, ["id"])
    assert small.count() == 2000


def test_line_summary_scan_reads_only_what_it_needs(spark, sf0001):
    from capsight.plans.demand import DemandPlan
    plan = DemandPlan(spark, sf0001)
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        series.line_summary(plan.lines).explain("formatted")
    physical = out.getvalue()
    assert ("ReadSchema: struct<outlet_id:bigint,year:int,month:int,distributor_id:string,"
            "volume_liters:double,total_bill_value:double>") in physical
    assert "IsNotNull(outlet_id)" in physical
    # Partial aggregation runs before the shuffle.
    assert "partial_sum" in physical


def test_label_codes_rank_labels_across_ranges(spark):
    names = [f"{i % 700:x}" for i in range(2000)] + ["É", "z", "Z", "", " ", None, "語"]
    codes = features.label_codes(spark.createDataFrame([(n,) for n in names], "label string"), "label", "code")
    ranked = sorted(set(names), key=lambda n: (n is not None, (n or "").encode()))
    assert {r.label: r.code for r in codes.collect()} == {n: i for i, n in enumerate(ranked)}
    assert features.label_codes(spark.createDataFrame([], "label string"), "label", "code").count() == 0
