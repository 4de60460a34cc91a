"""Box statistics and map layers, compared with values computed in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from capsight.plans import jobs
from capsight.plans.demand import DemandPlan


@pytest.mark.parametrize("job, by, source", [
    (jobs.volume_by_size, "outlet_size", "categories"),
    (jobs.volume_by_cluster, "spatial_cluster", "clusters")])
def test_volume_boxes(spark, sf0001, job, by, source):
    plan = DemandPlan(spark, sf0001)
    groups: dict = {}
    for row in getattr(plan, source).join(plan.gold, "outlet_id").select(
            getattr(plan, source)[by].alias("by"), "total_historic_volume").collect():
        if row[0] is not None and row[1] is not None:
            groups.setdefault(row[0], []).append(row[1])
    found = {r[by]: r for r in job(spark, sf0001).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        assert found[key].n == len(values)
        assert [found[key][c] for c in ("q1", "median", "q3")] == pytest.approx(
            np.percentile(values, [25, 50, 75]).tolist())


def test_map_layers(spark, sf0001, monkeypatch):
    plan = DemandPlan(spark, sf0001)
    average = {r[0]: r[1] for r in plan.features.select("outlet_id", "avg_monthly_volume").collect()}
    rows = jobs.observed_map(spark, sf0001).collect()
    assert len(rows) == plan.valid.count()
    for r in rows:
        assert r.log_observed == pytest.approx(math.log1p(average[r.outlet_id]))
    # An estimate made up for the test, in place of a model fit.
    monkeypatch.setattr(DemandPlan, "forecast", property(lambda self: self.master_raw.select(
        "outlet_id", F.lit(99.0).alias("maximum_monthly_liters")).distinct()))
    assert {round(r.log_estimated, 6) for r in jobs.forecast_map(spark, sf0001).collect()} == {
        round(math.log(100), 6)}
