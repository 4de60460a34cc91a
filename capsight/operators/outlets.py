"""Outlet register and location clean-up.

The register may hold several registrations of one outlet; the latest
``registered_on`` is current. Locations may be swapped, at (0, 0), outside
the service box or missing; each outlet gets one repaired location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, SIZE_ALIASES, TYPE_ALIASES, Settings
from capsight.functions.columns import replace_exact, strip_ws
from capsight.functions.geo import in_box, repaired


def current_registrations(master: DataFrame) -> DataFrame:
    """One row per outlet_id: its registration with the latest registered_on.

    Rows equal in outlet_id and registered_on are copies, so any of them is
    the current one. ``max_by`` aggregates map-side, so a repeated outlet
    never gathers all its rows in one place.
    """
    others = [c for c in master.columns if c != "outlet_id"]
    latest = master.groupBy("outlet_id").agg(
        F.max_by(F.struct(*others), F.col("registered_on")).alias("_r"))
    return latest.select("outlet_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def outlet_ids(master: DataFrame) -> DataFrame:
    return master.select("outlet_id").distinct()


def normalize_categories(df: DataFrame) -> DataFrame:
    """Strip white space from type and size, then fix known misspellings
    by exact whole-value match. Case and inner spaces are kept."""
    return df.withColumns({
        "outlet_type": replace_exact(strip_ws(F.col("outlet_type")), TYPE_ALIASES),
        "outlet_size": replace_exact(strip_ws(F.col("outlet_size")), SIZE_ALIASES),
    })


def outlet_categories_clean(master: DataFrame) -> DataFrame:
    return normalize_categories(
        current_registrations(master).select("outlet_id", "outlet_type", "outlet_size"))


def repaired_rows(coords: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every coordinate row with its repaired pair, swap flag and box test."""
    lat, lon, swap = repaired(F.col("latitude"), F.col("longitude"))
    return coords.select(
        "outlet_id", lat.alias("latitude"), lon.alias("longitude"),
        swap.alias("swapped")).withColumn(
        "in_box", in_box(F.col("latitude"), F.col("longitude"), settings.outlet_box))


def best_in_box(coords: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per outlet, its in-box repaired pair with the smallest latitude, then
    longitude; outlets without one are absent."""
    rows = repaired_rows(coords, settings).where("in_box")
    best = rows.groupBy("outlet_id").agg(
        F.min(F.struct("latitude", "longitude", "swapped")).alias("_b"))
    return best.select("outlet_id", F.col("_b.latitude").alias("latitude"),
                       F.col("_b.longitude").alias("longitude"),
                       F.col("_b.swapped").alias("swapped"))


def coordinate_repair(master: DataFrame, coords: DataFrame,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """One usable location per registered outlet; the default point where
    no repaired pair lies in the box."""
    lat0, lon0 = settings.default_point
    best = best_in_box(coords, settings)
    joined = outlet_ids(master).join(best, "outlet_id", "left")
    has = F.col("latitude").isNotNull()
    return joined.select(
        "outlet_id",
        F.when(has, F.col("latitude")).otherwise(F.lit(float(lat0))).alias("latitude"),
        F.when(has, F.col("longitude")).otherwise(F.lit(float(lon0))).alias("longitude"),
        F.when(~has, F.lit("imputed")).when(F.col("swapped"), F.lit("swapped"))
         .otherwise(F.lit("ok")).alias("gps_status"))


def coordinate_valid_box(master: DataFrame, coords: DataFrame,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """Registered outlets whose repaired location lies in the box."""
    best = best_in_box(coords, settings)
    return (best.join(outlet_ids(master), "outlet_id", "left_semi")
            .select("outlet_id", "latitude", "longitude"))


def gps_audit(coords: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Counts of all, swapped, outside and valid coordinate rows."""
    rows = repaired_rows(coords, settings)
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("swapped").alias("swapped_rows"),
        F.count_if(~F.col("in_box")).alias("outside_rows"),
        F.count_if("in_box").alias("valid_rows"))
