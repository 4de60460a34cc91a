"""Laws of the results that depend on fitted models: the forecast bounds,
the fit report, feature importances, clusters and the diagnostics built on
them. Values follow the fits, so the tests check what must hold for any fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from capsight.operators.model import BASE_FEATURES, GRID_FEATURES
from capsight.plans import jobs
from capsight.plans.demand import DemandPlan


@pytest.fixture(scope="module", params=["sf001", "odd"])
def plan(spark, request):
    return DemandPlan(spark, request.getfixturevalue(request.param)), request.getfixturevalue(
        request.param)


def test_forecast_bounds(plan):
    p, _ = plan
    est = p.forecast.join(p.features.select("outlet_id", "max_monthly_volume"), "outlet_id") \
        .join(p.ceiling, "outlet_id", "left").collect()
    assert len(est) == p.features.count()
    for r in est:
        e, y = r["maximum_monthly_liters"], r["max_monthly_volume"]
        assert e is not None and e >= 0
        # The estimate is rounded to cents after bounding.
        assert e >= y - 0.005
        if y == 0:
            assert e >= 1.0
        elif r["peer_cap"] is not None:
            assert e <= max(r["peer_cap"], y) + 0.005


def test_regression_never_null_or_negative(plan):
    p, _ = plan
    rows = p.regression.collect()
    assert len(rows) == p.features.count()
    assert all(r["regression_estimate"] is not None and r["regression_estimate"] >= 0
               for r in rows)


def test_fit_report(spark, plan):
    p, folder = plan
    report = jobs.regression_fit(spark, folder).collect()
    assert len(report) == 1
    expected = p.censor.where("censoring_threshold IS NULL").count()
    assert report[0]["training_rows"] == expected
    assert report[0]["r2"] <= 1.0


def test_feature_importance(spark, plan):
    _, folder = plan
    rows = jobs.regression_drivers(spark, folder).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == 6
    imps = [r["importance"] for r in rows]
    assert imps == sorted(imps, reverse=True)
    assert all(0 <= v <= 1 for v in imps)
    assert {r["feature"] for r in rows} <= set(BASE_FEATURES + GRID_FEATURES)


def test_clusters_are_kmeans_fixed_points(plan):
    p, _ = plan
    rows = p.clusters.join(p.valid, "outlet_id").collect()
    assert len(rows) == p.valid.count()
    cents = {}
    for r in rows:
        cents[r["spatial_cluster"]] = (r["centroid_lat"], r["centroid_lon"])
    assert sorted(cents) == list(range(len(cents)))
    ordered = [cents[i] for i in sorted(cents)]
    assert ordered == sorted(ordered)
    pts = np.array([(r["latitude"], r["longitude"]) for r in rows])
    labels = np.array([r["spatial_cluster"] for r in rows])
    for c, (clat, clon) in cents.items():
        mean = pts[labels == c].mean(axis=0)
        assert math.isclose(mean[0], clat, abs_tol=1e-9) and math.isclose(mean[1], clon, abs_tol=1e-9)
    centre = np.array(ordered)
    d = ((pts[:, None, :] - centre[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_cluster_profile(spark, plan):
    p, folder = plan
    rows = jobs.clusters_by_volume(spark, folder).collect()
    assert sum(r["outlets"] for r in rows) == p.valid.count()
    keys = [(r["median_volume"], r["spatial_cluster"]) for r in rows]
    assert keys == sorted(keys)


def test_summary_by_size_uplift_from_rounded_means(spark, plan):
    _, folder = plan
    for r in jobs.forecast_by_size(spark, folder).collect():
        if r["observed_mean"] == 0:
            assert r["uplift_pct"] is None
        else:
            pct = (r["estimated_mean"] - r["observed_mean"]) / r["observed_mean"] * 100
            assert math.isclose(r["uplift_pct"], round(pct, 1), abs_tol=0.05 + 1e-9)


def test_uplift_diagnostics(spark, plan):
    p, folder = plan
    rows = jobs.forecast_uplift(spark, folder).collect()
    assert len(rows) == p.features.count()
    ratios = [r["uplift_ratio"] for r in rows]
    assert len({r["median_uplift"] for r in rows}) == 1
    assert math.isclose(rows[0]["median_uplift"], float(np.median(ratios)), rel_tol=1e-9)
    assert all(0 <= r["uplift_clipped"] <= 5 for r in rows)


def test_uplift_histogram_counts_every_outlet(spark, plan):
    _, folder = plan
    hist = jobs.uplift_histogram(spark, folder).collect()
    ratios = [r["uplift_clipped"] for r in jobs.forecast_uplift(spark, folder).collect()]
    ratios = [v for v in ratios if v is not None]
    assert [r["bin"] for r in hist] == list(range(1, 101))
    assert sum(r["outlets"] for r in hist) == len(ratios)
    for a, b in zip(hist, hist[1:]):
        assert a["upper"] == pytest.approx(b["lower"])
    assert hist[0]["lower"] == pytest.approx(min(ratios))
    assert hist[-1]["upper"] == pytest.approx(max(ratios))
    assert all(0.0 <= v <= 5.0 for v in ratios)
    # Brute force: each value lands in the bin its offset from the low edge names.
    lo, width = hist[0]["lower"], hist[0]["upper"] - hist[0]["lower"]
    expected = [0] * 100
    for v in ratios:
        expected[min(int(math.floor((v - lo) / width)) + 1, 100) - 1] += 1
    assert [r["outlets"] for r in hist] == expected


def test_estimate_stats_fixed_rows(spark, plan):
    p, folder = plan
    stats = {r["measure"]: r for r in jobs.forecast_stats(spark, folder).collect()}
    assert stats["estimate"]["min_value"] >= 0
    for measure, df, col in (("frontier", p.uplift, "frontier_uplift"),
                             ("peer", p.ceiling, "peer_p90")):
        v = np.array([r[0] for r in df.select(col).collect() if r[0] is not None])
        row = stats[measure]
        assert math.isclose(row["mean_value"], v.mean(), rel_tol=1e-9)
        assert math.isclose(row["median_value"], float(np.median(v)), rel_tol=1e-9)
        assert math.isclose(row["std_pop"], v.std(), rel_tol=1e-7, abs_tol=1e-9)


def test_export_checks_pass(spark, plan):
    _, folder = plan
    checks = {r["check"]: r for r in jobs.export_forecast(spark, folder).collect()}
    assert set(checks) == {"row_count", "null_estimates", "negative_estimates", "distinct_ids"}
    assert all(r["passed"] for r in checks.values())
