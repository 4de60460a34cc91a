"""Distance to the nearest of many points, however far it is.

A fixed search radius finds nothing for remote places, and a growing one meets
whole towns at once. So the targets are kept as a pyramid of square cells, each
with the smallest box around its points. All places start at the few top cells and
step down: of the cells below, those whose box may hold the nearest target stay,
which are those nearer than the farthest corner of some other box. The cells that
remain per place stay few at every step, both in crowded towns and far from any
target, and no pair of a place and a target is looked at before the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import bounded_side, cut_lineage
from capsight.operators.grid import bin_index
from capsight.operators.spatial import project

#: Side of the smallest cells in metres; each level's cells are 2 ** BITS as wide.
FINEST = 2.0
BITS = 3
LEVELS = 6
#: Squared distances this close, relative to their size, may be equal.
_SLACK = 1 + 1e-9


def _beyond(at: str, low: str, high: str) -> Column:
    """Distance along one axis from a place to the nearer edge of a box."""
    return F.greatest(F.col(low) - F.col(at), F.col(at) - F.col(high), F.lit(0.0))


def _across(at: str, low: str, high: str) -> Column:
    """Distance along one axis from a place to the farther edge of a box."""
    return F.greatest(F.abs(F.col(at) - F.col(low)), F.abs(F.col(high) - F.col(at)))


def nearest_distance(places: DataFrame, targets: DataFrame) -> DataFrame:
    """(id, distance_m): for each row of ``places`` (distinct ``id``; metric ``x``,
    ``y``) the distance to the nearest row of ``targets`` (``x``, ``y``).

    Rows without coordinates take no part. Without any target there is no row."""
    spots = targets.select(F.col("x").alias("tx"), F.col("y").alias("ty")).dropna().distinct()
    spots = cut_lineage(spots.withColumns({"cx": F.floor(F.col("tx") / FINEST), "cy": F.floor(F.col("ty") / FINEST)}))
    near = places.select("id", "x", "y").dropna().withColumns({"px": F.lit(0), "py": F.lit(0)})
    for level in range(LEVELS, -1, -1):
        shift, top = BITS * level, level == LEVELS
        # The cells of the top level have one common parent.
        parents = [F.lit(0) if top else F.shiftright(c, BITS) for c in ("cx", "cy")]
        cells = (spots.groupBy(F.shiftright("cx", shift).alias("cx"), F.shiftright("cy", shift).alias("cy"))
                 .agg(F.min("tx").alias("x0"), F.max("tx").alias("x1"), F.min("ty").alias("y0"), F.max("ty").alias("y1"))
                 .withColumns({"px": parents[0], "py": parents[1]}))
        least = _beyond("x", "x0", "x1") ** 2 + _beyond("y", "y0", "y1") ** 2
        most = _across("x", "x0", "x1") ** 2 + _across("y", "y0", "y1") ** 2
        near = (near.join(bounded_side(cells), ["px", "py"])
                .select("id", "x", "y", F.col("cx").alias("px"), F.col("cy").alias("py"), least.alias("least"),
                        F.min(most).over(Window.partitionBy("id")).alias("reach"))
                .where(F.col("least") <= F.col("reach") * _SLACK).drop("least", "reach"))
    distance = F.sqrt((F.col("x") - F.col("tx")) ** 2 + (F.col("y") - F.col("ty")) ** 2)
    return (near.join(spots.withColumnsRenamed({"cx": "px", "cy": "py"}), ["px", "py"])
            .groupBy("id").agg(F.min(distance).alias("distance_m")))


def unserved_places(pois: DataFrame, valid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Grid cells with points of interest that no outlet serves within the radius,
    and the distance from the nearest of those to any outlet, however far."""
    box = settings.outlet_box
    places = project(pois.where(F.col("lon") <= box.lon_max), "lat", "lon", settings).select(
        F.col("element_id").alias("id"), "x", "y",
        bin_index(F.col("lat"), box.lat_min, settings.cell_deg).alias("lat_bin"),
        bin_index(F.col("lon"), box.lon_min, settings.cell_deg).alias("lon_bin"))
    outlets = project(valid, "latitude", "longitude", settings)
    away = F.col("distance_m")
    unserved = away.isNull() | (away > settings.radius_m)
    return (places.join(nearest_distance(places, outlets), "id", "left").groupBy("lat_bin", "lon_bin")
            .agg(F.count("*").alias("places"), F.count_if(unserved).alias("unserved_places"),
                 F.min(F.when(unserved, away)).alias("nearest_outlet_m"))
            .where("unserved_places > 0"))
