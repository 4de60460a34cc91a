"""Searches and counts over outlets whose work must not grow faster than the tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from capsight.config import Settings
from capsight.operators import clusters, peers, spatial
from tests.test_operators import PEER_COLUMNS, _brute_peers


def _jobs(spark, name, run) -> int:
    """How many Spark jobs ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    run()
    spark.sparkContext.setJobGroup("", "")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_peers_of_far_outlets_take_no_further_rounds(spark):
    near = spark.createDataFrame([(i, i % 4, i % 3, i % 12, i % 7, i % 5) for i in range(400)], PEER_COLUMNS)
    far = near.unionByName(spark.createDataFrame([(1000, 1, 1, 1, 90_000, 80_000)], PEER_COLUMNS))
    few, more = (_jobs(spark, f"peers {i}", lambda: peers.peer_lists(df)) for i, df in enumerate((near, far)))
    assert more <= few + 5


def test_peers_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_ROWS", 15)
    rng = random.Random(4)
    rows = [(i, rng.randint(0, 3), rng.randint(0, 3), rng.choice([0, 0, 1, 9]), int(rng.expovariate(0.05)),
             int(rng.expovariate(0.1))) for i in range(500)]
    df, settings = spark.createDataFrame(rows, PEER_COLUMNS), Settings(peers=6)
    found = {}
    for r in peers.knn_peers(df, peers.peer_lists(df, settings), settings).orderBy("outlet_id", "peer_rank").collect():
        found.setdefault(r.outlet_id, []).append(r.peer_id)
    assert found == _brute_peers(rows, 6)


def test_places_near_outlets_are_counted_as_listed(spark, monkeypatch):
    monkeypatch.setattr(spatial, "_AT_ONCE", 500)
    monkeypatch.setattr(spatial, "_TYPES", 3)
    rng = np.random.default_rng(6)
    spots = lambda n: zip((7.5 + rng.normal(0, 0.02, n)).tolist(), (80.5 + rng.normal(0, 0.02, n)).tolist())
    # Some outlets have several locations, whose circles overlap.
    coords = spark.createDataFrame([(i % 250, *at) for i, at in enumerate(spots(300))] + [(900, None, 80.5)],
                                   "outlet_id bigint, latitude double, longitude double")
    pois = spark.createDataFrame([(i, f"type {i % 7}", *at) for i, at in enumerate(spots(800))],
                                 "element_id bigint, poi_type string, lat double, lon double")
    listed = spatial.outlet_poi_pairs(coords, pois).groupBy("outlet_id", "poi_type").count()
    counted = spatial.nearby_types(coords, pois).groupBy("outlet_id", "poi_type").agg(F.sum("places"))
    assert sorted(counted.collect()) == sorted(listed.collect()) and listed.count() > 500


def test_cluster_fits_share_their_rounds(spark):
    points = spark.range(3000).select(F.col("id").alias("outlet_id"), (F.rand(1) * 4 + 6).alias("latitude"),
                                      (F.rand(2) * 2 + 79).alias("longitude")).localCheckpoint()
    # Five fits that each went their own rounds would take about 200 jobs.
    assert _jobs(spark, "clusters", lambda: clusters.spatial_clusters(points, Settings(restarts=5))) < 120
