"""The exploratory profile behind the report charts, as one long table.

Every view of the report (volume and log-volume histograms, outlet sizes
and types, coolers, nearby POI types, the monthly trend and the
correlations of the master's measures) becomes rows of
``(view, label, position, value)``: ``label`` names the bar, bin or pair,
``position`` orders the rows inside a view and ``value`` is the height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.functions.columns import cut_lineage
from capsight.operators import profile, series
from capsight.plans.demand import DemandPlan

#: Numeric columns of the outlet master that are correlated.
MEASURES = ["cooler_count", "total_historic_volume", "avg_transaction_size",
            "transaction_count", "poi_restaurant_count", "poi_school_count",
            "poi_hospital_count", "poi_cafe_count", "poi_supermarket_count",
            "poi_bus_station_count"]


def _hist_view(values: DataFrame, col: str, bins: int, view: str) -> DataFrame:
    h = profile.histogram(values, col, bins, label="count")
    return h.select(F.lit(view).alias("view"),
                    F.format_string("[%.4f, %.4f)", "lower", "upper").alias("label"),
                    F.col("bin").alias("position"), F.col("count").cast("double").alias("value"))


def eda_profile(plan: DemandPlan) -> DataFrame:
    # Many views read the master, so it is joined once.
    gold = cut_lineage(plan.gold)
    views = [
        _hist_view(gold, "total_historic_volume", 80, "volume_histogram"),
        _hist_view(gold.select(F.log1p("total_historic_volume").alias("v")), "v", 80,
                   "log_volume_histogram"),
        _hist_view(gold.select(F.least(F.greatest(F.col("cooler_count"), F.lit(0)), F.lit(20))
                               .alias("v")), "v", 20, "cooler_histogram"),
        _hist_view(gold.where(F.col("transaction_count") > 0)
                   .select(F.log1p("transaction_count").alias("v")), "v", 60,
                   "log_transaction_count_histogram"),
        _hist_view(gold.where(F.col("avg_transaction_size") > 0)
                   .select(F.log1p("avg_transaction_size").alias("v")), "v", 60,
                   "log_transaction_size_histogram"),
    ]
    cats = profile.category_counts(plan.categories)
    views.append(cats.select(F.concat(F.lit("count_by_"), F.col("attribute")).alias("view"),
                             F.col("value").alias("label"), F.col("rank").alias("position"),
                             F.col("outlets").cast("double").alias("value")))
    top = profile.top_poi_categories(plan.nearby, plan.master_raw, 12)
    views.append(top.select(F.lit("top_poi_categories").alias("view"),
                            F.col("poi_type").alias("label"), F.col("rank").alias("position"),
                            F.col("mean_count").alias("value")))
    trend = series.monthly_trend(plan.lines)
    views.append(trend.select(F.lit("monthly_volume").alias("view"), F.col("period").alias("label"),
                              F.lit(0).alias("position"), F.col("total_volume").alias("value")))
    views.append(trend.select(F.lit("monthly_active_outlets").alias("view"),
                              F.col("period").alias("label"), F.lit(0).alias("position"),
                              F.col("active_outlets").cast("double").alias("value")))
    corr = profile.correlation_matrix(gold, MEASURES)
    views.append(corr.select(F.lit("correlation").alias("view"),
                             F.concat_ws("|", "col_a", "col_b").alias("label"),
                             F.lit(0).alias("position"), F.col("corr").alias("value")))
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    return out.withColumn("position", F.col("position").cast("int"))
