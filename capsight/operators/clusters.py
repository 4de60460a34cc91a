"""Geographic clusters of outlets by k-means on latitude and longitude."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import cut_lineage
from capsight.functions.stats import exact_percentiles


def _packed(batches):
    """The coordinates of many points in one row each."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column(c).to_numpy(zero_copy_only=False).tobytes()], pa.binary())
             for c in ("latitude", "longitude")], ["latitude", "longitude"])


def _sums(centres: np.ndarray) -> Callable:
    """For each fit and each of its ``centres``: how many points are nearest to it,
    their latitudes, longitudes and squared distances, all summed over a partition."""
    def add(batches):
        total = np.zeros((*centres.shape[:2], 4))
        for batch in batches:
            for row in range(len(batch)):
                lat, lon = (np.frombuffer(batch.column(c)[row].as_buffer()) for c in ("latitude", "longitude"))
                for fit, sums in zip(centres, total):
                    apart = (lat - fit[:, :1]) ** 2 + (lon - fit[:, 1:]) ** 2
                    nearest = apart.argmin(axis=0)
                    for at, values in enumerate((None, lat, lon, apart.min(axis=0))):
                        sums[:, at] += np.bincount(nearest, values, len(fit))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])
    return add


def _settled(points: DataFrame, centres: np.ndarray, max_rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The centres of every fit once no point changes its cluster, and the fits' costs.

    All fits move on together, so a round is one pass over the points. Partitions are
    summed in the same order each time: centres whose members stay are the same
    to the last bit."""
    packed = cut_lineage(points.select("latitude", "longitude").mapInArrow(
        _packed, "latitude binary, longitude binary")).persist()
    centres, costs, moving = centres.copy(), np.zeros(len(centres)), np.arange(len(centres))
    for _ in range(max_rounds):
        parts = packed.mapInArrow(_sums(centres[moving]), "sums binary").collect()
        sums = sum(np.frombuffer(p.sums).reshape(len(moving), -1, 4) for p in parts)
        count = sums[:, :, :1]
        means = np.where(count > 0, sums[:, :, 1:3] / np.maximum(count, 1), centres[moving])
        changed = (means != centres[moving]).any(axis=(1, 2))
        centres[moving], costs[moving] = means, sums[:, :, 3].sum(axis=1)
        moving = moving[changed]
        if not len(moving):
            packed.unpersist()
            return centres, costs
    raise RuntimeError(f"outlet clusters still change after {max_rounds} rounds")


def spatial_clusters(valid: DataFrame, settings: Settings = DEFAULTS,
                     max_rounds: int = 10_000) -> DataFrame:
    """Best of ``restarts`` k-means fits (lowest within-cluster squared
    distance); clusters numbered by centroid latitude, then longitude.

    Each fit runs until no outlet changes its cluster, so each centroid is the
    mean of its members; one that ``max_rounds`` rounds do not settle raises an
    error. The centroid columns are those member means.
    """
    points = cut_lineage(
        VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features")
        .transform(valid.select("outlet_id", "latitude", "longitude"))).persist()
    # With fewer distinct points than clusters, the centres left over are nowhere.
    starts = np.full((settings.restarts, settings.clusters, 2), np.inf)

    def begin(i: int) -> None:
        found = KMeans(k=settings.clusters, seed=settings.seed + i, maxIter=1, tol=0.0,
                       featuresCol="features").fit(points).clusterCenters()
        starts[i, :len(found)] = found

    # The starts are many short jobs that wait for nothing of each other.
    with ThreadPoolExecutor(settings.restarts) as pool:
        list(pool.map(begin, range(settings.restarts)))
    centres, costs = _settled(points, starts, max_rounds)
    points.unpersist()
    best = sorted((float(lat), float(lon)) for lat, lon in centres[costs.argmin()] if np.isfinite(lat))
    apart = F.array(*[(F.col("latitude") - lat) ** 2 + (F.col("longitude") - lon) ** 2 for lat, lon in best])
    assigned = points.select("outlet_id", "latitude", "longitude", apart.alias("apart")).select(
        "outlet_id", "latitude", "longitude",
        (F.array_position("apart", F.array_min("apart")) - 1).cast("int").alias("spatial_cluster"))
    means = assigned.groupBy("spatial_cluster").agg(
        F.avg("latitude").alias("centroid_lat"), F.avg("longitude").alias("centroid_lon"))
    # One row per cluster: k rows at most, so broadcasting it is bounded.
    return assigned.join(F.broadcast(means), "spatial_cluster").select(
        "outlet_id", "spatial_cluster", "centroid_lat", "centroid_lon")


def cluster_profile(clusters: DataFrame, master: DataFrame) -> DataFrame:
    """Outlets and median historic volume per cluster, by median ascending."""
    j = clusters.select("outlet_id", "spatial_cluster").join(
        master.select("outlet_id", "total_historic_volume"), "outlet_id", "left")
    med = exact_percentiles(j, ["spatial_cluster"], "total_historic_volume", [0.5],
                            names=["median_volume"])
    counts = j.groupBy("spatial_cluster").agg(F.count(F.lit(1)).alias("outlets"))
    return (counts.join(med.drop("n"), "spatial_cluster", "left")
            .select("spatial_cluster", "outlets", "median_volume")
            .orderBy("median_volume", "spatial_cluster"))
