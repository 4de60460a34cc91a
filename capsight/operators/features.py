"""The per-outlet modelling table and the censoring score.

All inputs are reduced to one row per outlet before they meet, so every
join here is outlet-to-outlet on ``outlet_id``; the joins share one hash
partitioning and the sale lines are never joined row by row.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, SIZE_CODES, Settings
from capsight.functions.columns import bounded_side, cut_lineage
from capsight.operators.outlets import (coordinate_repair, current_registrations,
                                        normalize_categories)
from capsight.operators.series import distributor_season_factor

FEATURE_COLUMNS = [
    "outlet_id", "outlet_type", "outlet_size", "cooler_count", "latitude", "longitude",
    "avg_monthly_volume", "max_monthly_volume", "min_monthly_volume", "std_monthly_volume",
    "avg_monthly_bill", "avg_monthly_tx", "n_active_months", "volume_cv",
    "flatline_flag", "round_number_flag", "censoring_signal", "month_factor",
    "primary_distributor", "dist_factor",
    "poi_restaurant_count", "poi_school_count", "poi_hospital_count", "poi_cafe_count",
    "poi_supermarket_count", "poi_bus_station_count",
    "type_code", "size_code", "distributor_code"]


def size_code(col) -> F.Column:
    """Ordinal size code; any other size is 0."""
    expr = None
    for name, code in SIZE_CODES.items():
        expr = F.when(col == name, F.lit(code)) if expr is None else expr.when(col == name, F.lit(code))
    return expr.otherwise(F.lit(0)).cast("int")


def label_codes(labels: DataFrame, col: str, code_col: str) -> DataFrame:
    """A category dictionary: each distinct value of ``col`` in ``labels``
    with its zero-based rank in code-point order.

    The distinct labels are dealt out by ranges and stored with the number of their
    range, so a lost range comes back with the same labels. A label's code is its
    place in its range plus the sizes of the ranges before, of which there are no
    more than shuffle partitions. The dictionary is broadcast when its size allows
    (see :func:`bounded_side`)."""
    distinct = labels.select(col).distinct()
    dealt = cut_lineage(distinct.repartitionByRange(col).withColumn("_range", F.spark_partition_id()))
    sizes = dict(dealt.groupBy("_range").count().collect())
    before = list(accumulate((sizes.get(r, 0) for r in range(max(sizes, default=0))), initial=0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    codes = dealt.select(col, (place + F.get(F.array(*map(F.lit, before)), F.col("_range"))).cast("int").alias(code_col))
    return bounded_side(codes)


def feature_matrix(master: DataFrame, coords: DataFrame, series: DataFrame,
                   primary: DataFrame, seasonality: DataFrame, poi_counts: DataFrame,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """One row per registered outlet. ``series`` is the per-outlet output of
    :func:`outlet_series_features` and ``primary`` that of
    :func:`primary_distributor`; both are one row per outlet, so the sale
    lines are aggregated before they get here."""
    current = current_registrations(master)
    cats = normalize_categories(current.select("outlet_id", "outlet_type", "outlet_size",
                                               "cooler_count"))
    loc = coordinate_repair(master, coords, settings).select("outlet_id", "latitude", "longitude")
    factors = distributor_season_factor(seasonality, settings).withColumnRenamed(
        "distributor_id", "primary_distributor")
    counts = poi_counts.select("outlet_id", *[f"poi_{t}_count" for t in settings.main_poi_types])

    df = (cats.join(loc, "outlet_id", "left")
          .join(series, "outlet_id", "left")
          .join(primary, "outlet_id", "left")
          .join(counts, "outlet_id", "left")
          .join(bounded_side(factors), "primary_distributor", "left"))
    df = df.withColumns({
        "outlet_type": F.coalesce(F.col("outlet_type"), F.lit("Unknown")),
        "outlet_size": F.coalesce(F.col("outlet_size"), F.lit("Unknown")),
        "primary_distributor": F.coalesce(F.col("primary_distributor"), F.lit("Unknown")),
        "month_factor": F.coalesce(F.col("month_factor"), F.lit(1.0)),
        "dist_factor": F.coalesce(F.col("dist_factor"), F.lit(1.0)),
    })
    numeric = ["cooler_count", "avg_monthly_volume", "max_monthly_volume", "min_monthly_volume",
               "std_monthly_volume", "avg_monthly_bill", "avg_monthly_tx", "n_active_months",
               "volume_cv", "flatline_flag", "round_number_flag", "censoring_signal",
               *[f"poi_{t}_count" for t in settings.main_poi_types]]
    df = df.na.fill(0, numeric)
    df = df.withColumn("size_code", size_code(F.col("outlet_size")))
    # The labels of both dictionaries come from the registrations and the
    # primary distributors alone, the two small tables they are read from.
    labels = cats.join(primary, "outlet_id", "left").select(
        F.coalesce(F.col("outlet_type"), F.lit("Unknown")).alias("outlet_type"),
        F.coalesce(F.col("primary_distributor"), F.lit("Unknown")).alias("primary_distributor"))
    df = (df.join(label_codes(labels, "outlet_type", "type_code"), "outlet_type", "left")
          .join(label_codes(labels, "primary_distributor", "distributor_code"),
                "primary_distributor", "left"))
    return df.select(*FEATURE_COLUMNS)


def constraint_score(settings: Settings = DEFAULTS) -> F.Column:
    """How capped an outlet looks, in [0, 1]; terms added in a fixed order."""
    cv = F.least(F.greatest(F.col("volume_cv"), F.lit(0.0)), F.lit(2.0))
    raw = ((F.lit(1.0) - cv / F.lit(2.0)) * F.lit(0.3)
           + F.col("flatline_flag") * F.lit(0.25)
           + F.col("round_number_flag") * F.lit(0.15)
           + F.col("censoring_signal") * F.lit(0.15)
           + (F.col("size_code") / F.lit(3.0)) * F.lit(0.15))
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


def censoring_threshold(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score and the volume above which demand is assumed hidden (null when
    the outlet does not look capped). The first matching tier wins."""
    y = F.col("max_monthly_volume")
    scored = features.withColumn("constraint_score", constraint_score(settings))
    s = F.col("constraint_score")
    threshold = (F.when((s > 0.7) & (F.col("censoring_signal") == 1), y * F.lit(1.05))
                 .when(s > 0.5, y * F.lit(1.15))
                 .when(s > 0.3, y * F.lit(1.30)))
    return scored.select("outlet_id", "constraint_score",
                         threshold.isNotNull().alias("is_censored"),
                         threshold.alias("censoring_threshold"))


def censoring_summary(features: DataFrame, censor: DataFrame) -> DataFrame:
    s = F.col("constraint_score")
    j = features.select("outlet_id", "flatline_flag", "round_number_flag", "censoring_signal") \
        .join(censor, "outlet_id")
    return j.agg(
        F.count_if(F.col("flatline_flag") == 1).alias("flatline_outlets"),
        F.count_if(F.col("round_number_flag") == 1).alias("round_number_outlets"),
        F.count_if(F.col("censoring_signal") == 1).alias("signal_outlets"),
        F.count_if((s > 0.7) & (F.col("censoring_signal") == 1)).alias("hard_censored"),
        F.count_if((s > 0.3) & (s <= 0.7)).alias("soft_censored"),
        F.count_if(F.col("is_censored")).alias("censored"),
        F.count_if(~F.col("is_censored")).alias("uncensored"),
        F.count(F.lit(1)).alias("total_outlets"))
