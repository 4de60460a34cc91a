"""Outlet-to-POI proximity in projected metres.

Catalyst has no spatial index, and a bare distance predicate would plan as
a nested loop. Both sides are therefore keyed by square buckets of the
search radius: a POI is copied into the 3 x 3 buckets around its own, the
outlets keep their one bucket, and an equi-join on the bucket key followed
by an exact distance filter returns every pair within the radius and no
other. Dense towns make hot buckets; adaptive execution splits skewed join
partitions.

The pairs grow with the product of outlets and POIs in a town. Steps that only need
to know how many POIs are near an outlet therefore count them without listing
them: the circle is cut into strips, whose inner part is counted from running totals,
and only POIs near its edge are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.geo import utm_xy

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

#: Strips on each side of a circle's centre, and the side of a counting area in radii.
STRIPS = 16
AREA = 4
#: Metres by which rounding may move a place; so close to a circle, places are compared.
_SLACK = 1e-5
#: Places compared one by one at once, types counted at once, and outlets at once.
_AT_ONCE, _TYPES, _OUTLETS = 2_000_000, 32, 1024


def project(df: DataFrame, lat: str, lon: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Adds metric ``x``, ``y`` (null far outside the zone or when missing)."""
    x, y = utm_xy(F.col(lat), F.col(lon), settings.utm_zone, settings.max_lon_offset_deg)
    return df.withColumns({"x": x, "y": y})


def radius_join(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """All (left, right) row pairs with Euclidean distance <= radius.

    Both inputs carry projected ``x``, ``y``; rows without them match nothing.
    Returns the left columns, the right columns (``x``/``y`` dropped) and
    ``distance_m``.
    """
    r = float(radius)
    lb = (left.where(F.col("x").isNotNull() & F.col("y").isNotNull())
          .withColumnRenamed("x", "_lx").withColumnRenamed("y", "_ly")
          .withColumn("_bx", F.floor(F.col("_lx") / r))
          .withColumn("_by", F.floor(F.col("_ly") / r)))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in _NEIGHBOURS])
    rb = (right.where(F.col("x").isNotNull() & F.col("y").isNotNull())
          .withColumnRenamed("x", "_rx").withColumnRenamed("y", "_ry")
          .withColumn("_o", F.explode(offsets))
          .withColumn("_bx", F.floor(F.col("_rx") / r) + F.col("_o.dx"))
          .withColumn("_by", F.floor(F.col("_ry") / r) + F.col("_o.dy"))
          .drop("_o"))
    dist = F.sqrt((F.col("_lx") - F.col("_rx")) ** 2 + (F.col("_ly") - F.col("_ry")) ** 2)
    return (lb.join(rb, ["_bx", "_by"])
            .withColumn("distance_m", dist)
            .where(F.col("distance_m") <= F.lit(r))
            .drop("_bx", "_by", "_lx", "_ly", "_rx", "_ry"))


def outlet_poi_pairs(coords: DataFrame, pois: DataFrame,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct (outlet, POI) pairs within the radius of any of the outlet's
    raw (unrepaired) coordinate rows, with the smallest distance."""
    outlets = project(coords.select("outlet_id", "latitude", "longitude"),
                      "latitude", "longitude", settings).select("outlet_id", "x", "y")
    places = project(pois.select("element_id", "poi_type", "lat", "lon"),
                     "lat", "lon", settings).select("element_id", "poi_type", "x", "y")
    pairs = radius_join(outlets, places, settings.radius_m)
    return (pairs.groupBy("outlet_id", "element_id")
            .agg(F.first("poi_type").alias("poi_type"), F.min("distance_m").alias("distance_m")))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, one range after another, and the row of each."""
    sizes = (ends - starts).ravel()
    before = np.cumsum(sizes) - sizes
    return (np.repeat(starts.ravel() - before, sizes) + np.arange(sizes.sum()),
            np.repeat(np.arange(len(starts)), (ends - starts).sum(axis=1)))


def _counted(r: float) -> Callable:
    """Counts the places of each type within ``r`` of each outlet of one area that are
    not within ``r`` of the outlet's earlier locations."""
    side, steps = r / STRIPS, np.arange(-STRIPS - 1, STRIPS + 2)

    def count(outlets: pa.Table, places: pa.Table) -> pa.Table:
        found = [pa.table({"outlet_id": pa.array([], pa.int64()), "poi_type": pa.array([], pa.string()),
                           "places": pa.array([], pa.int64())})]
        if not len(outlets) or not len(places):
            return found[0]
        kinds = places.column("poi_type").combine_chunks().dictionary_encode()
        ox, oy, px, py = (t.column(c).to_numpy() for t in (outlets, places) for c in ("x", "y"))
        left, low = min(ox.min(), px.min()) - 2 * r, min(oy.min(), py.min()) - 2 * r
        ox, oy, px, py = ox - left, oy - low, px - left, py - low
        # Places in order of their strip, then from left to right.
        wide = max(ox.max(), px.max()) + 2 * r
        key = np.floor(py / side) * wide + px
        order = np.argsort(key)
        key, px, py = key[order], px[order], py[order]
        kind = kinds.indices.to_numpy()[order]
        earlier = [[(x["x"] - left, x["y"] - low) for x in e] for e in outlets.column("earlier").to_pylist()]
        several = np.array([len(e) for e in earlier])
        for first in range(0, len(kinds.dictionary), _TYPES):
            n = min(_TYPES, len(kinds.dictionary) - first)
            total = np.zeros((len(key) + 1, n), np.int64)
            np.cumsum(kind[:, None] == np.arange(first, first + n), axis=0, out=total[1:])
            for at in range(0, len(ox), _OUTLETS):
                x, y = ox[at:at + _OUTLETS, None], oy[at:at + _OUTLETS, None]
                strip = np.floor(y / side) + steps
                near = np.maximum(np.maximum(strip * side - y, y - (strip + 1) * side), 0.0)
                far = np.maximum(np.abs(strip * side - y), np.abs((strip + 1) * side - y))
                outer = np.sqrt(np.maximum(r * r - near ** 2, 0.0)) + _SLACK
                inner = np.sqrt(np.maximum(r * r - far ** 2, 0.0)) - _SLACK
                a, d = (np.searchsorted(key, strip * wide + x + s * outer, "left" if s < 0 else "right") for s in (-1, 1))
                b, c = (np.searchsorted(key, strip * wide + x + s * inner, "left" if s < 0 else "right") for s in (-1, 1))
                compared = (inner <= 0) | (several[at:at + _OUTLETS, None] > 0)
                b, c = np.where(compared, d, b), np.where(compared, d, c)
                counts = (total[c] - total[b]).sum(axis=1)
                # The places near the edge, for so many outlets at once as memory allows.
                starts, ends = np.hstack([a, c]), np.hstack([b, d])
                piece = np.cumsum((ends - starts).sum(axis=1)) // _AT_ONCE
                for rows in np.split(np.arange(len(x)), np.flatnonzero(np.diff(piece)) + 1):
                    place, row = _ranges(starts[rows], ends[rows])
                    row = rows[row]
                    keep = ((kind[place] >= first) & (kind[place] < first + n)
                            & (np.sqrt((x[row, 0] - px[place]) ** 2 + (y[row, 0] - py[place]) ** 2) <= r))
                    place, row = place[keep], row[keep]
                    for i in np.flatnonzero(several[at + rows]) + rows[0]:
                        mine = np.flatnonzero(row == i)
                        seen = np.zeros(len(mine), bool)
                        for ex, ey in earlier[at + i]:
                            seen |= np.sqrt((ex - px[place[mine]]) ** 2 + (ey - py[place[mine]]) ** 2) <= r
                        place, row = np.delete(place, mine[seen]), np.delete(row, mine[seen])
                    counts += np.bincount(row * n + kind[place] - first, minlength=counts.size).reshape(counts.shape)
                row, j = np.nonzero(counts)
                found.append(pa.table({
                    "outlet_id": outlets.column("outlet_id").take(pa.array(at + row)),
                    "poi_type": kinds.dictionary.take(pa.array(first + j)), "places": counts[row, j]}))
        return pa.concat_tables(found)
    return count


def nearby_types(coords: DataFrame, pois: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """(outlet_id, poi_type, places): how many POIs of each type lie within the radius
    of any of the outlet's raw locations, as many as :func:`outlet_poi_pairs` lists. An
    outlet may have a row for each of its locations; their sum is its count."""
    r = float(settings.radius_m)
    size, parts = AREA * r, int(coords.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = Window.partitionBy("outlet_id").orderBy("x", "y").rowsBetween(Window.unboundedPreceding, -1)
    outlets = (project(coords, "latitude", "longitude", settings).select("outlet_id", "x", "y").dropna().distinct()
               .withColumn("earlier", F.collect_list(F.struct("x", "y")).over(before))
               .withColumns({"ax": F.floor(F.col("x") / size), "ay": F.floor(F.col("y") / size)}))
    places = project(pois, "lat", "lon", settings).select("poi_type", "x", "y").dropna(subset=["x", "y"])
    for c in ("x", "y"):
        places = places.withColumn(f"a{c}", F.explode(F.sequence(
            F.floor((F.col(c) - r - _SLACK) / size), F.floor((F.col(c) + r + _SLACK) / size))))
    return (outlets.repartition(parts, "ax", "ay").groupBy("ax", "ay")
            .cogroup(places.repartition(parts, "ax", "ay").groupBy("ax", "ay"))
            .applyInArrow(_counted(r), "outlet_id bigint, poi_type string, places bigint"))


def poi_count_columns(settings: Settings = DEFAULTS) -> list[str]:
    return [f"poi_{t}_count" for t in settings.main_poi_types] + ["poi_total_count"]


def outlet_poi_counts(nearby: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per outlet with a match: counts of each main POI type and of
    all POIs, from :func:`nearby_types`. The main types are always present as columns."""
    aggs = [F.sum(F.when(F.col("poi_type") == F.lit(name), F.col("places")).otherwise(0)).alias(f"poi_{name}_count")
            for name in settings.main_poi_types]
    return nearby.groupBy("outlet_id").agg(*aggs, F.sum("places").alias("poi_total_count"))


def outlet_utm_coordinates(valid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Projected metres of validly located outlets."""
    return project(valid, "latitude", "longitude", settings).select("outlet_id", "x", "y")
