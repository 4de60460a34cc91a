"""Group frontier and the frontier uplift.

The frontier of an outlet size x type group is a high percentile of its
outlets' best months; a small group borrows the percentile of its whole
size. Groups are few and large, so the percentiles use the exact banded
method, which never holds a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import bounded_side
from capsight.functions.stats import exact_percentiles


def group_frontier(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per (outlet_size, outlet_type): group_rows, frontier, fell_back,
    and the group's largest cooler count (used by the uplift)."""
    q = settings.frontier_quantile
    groups = features.groupBy("outlet_size", "outlet_type").agg(
        F.count(F.lit(1)).alias("group_rows"),
        F.max("cooler_count").alias("max_coolers"))
    own = exact_percentiles(features, ["outlet_size", "outlet_type"], "max_monthly_volume",
                            [q], names=["_own"]).drop("n")
    by_size = exact_percentiles(features, ["outlet_size"], "max_monthly_volume",
                                [q], names=["_size"]).drop("n")
    small = F.col("group_rows") < settings.frontier_min_rows
    return (groups.join(own, ["outlet_size", "outlet_type"], "left")
            .join(by_size, "outlet_size", "left")
            .select("outlet_size", "outlet_type", "group_rows",
                    F.when(small, F.col("_size")).otherwise(F.col("_own")).alias("frontier"),
                    small.alias("fell_back"), "max_coolers"))


def frontier_uplift(features: DataFrame, censor: DataFrame, frontier: DataFrame,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Moves each outlet's best month part of the way to its group frontier:
    half of the gap times a weight of constraint score and relative coolers."""
    y = F.col("max_monthly_volume")
    c = F.col("cooler_count") / (F.col("max_coolers") + F.lit(settings.eps))
    w = F.lit(0.6) * F.col("constraint_score") + F.lit(0.4) * c
    moved = y + (F.col("frontier") - y) * w * F.lit(0.5)
    return (features.select("outlet_id", "outlet_size", "outlet_type", "cooler_count",
                            "max_monthly_volume")
            .join(censor.select("outlet_id", "constraint_score"), "outlet_id")
            .join(bounded_side(frontier.select("outlet_size", "outlet_type", "frontier",
                                               "max_coolers")),
                  ["outlet_size", "outlet_type"], "left")
            .select("outlet_id", "frontier", F.greatest(moved, y).alias("frontier_uplift")))
