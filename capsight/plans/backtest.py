"""Tests the estimate on a past month.

The estimate is made from the sale lines that were on record when the month began,
so late lines and later months can't help it, and is then compared with what the
outlets really bought."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.operators.history import known_before
from capsight.operators.series import monthly_rollup
from capsight.plans.demand import DemandPlan


def forecast_backtest(spark: SparkSession, source_dir: str, year: int, month: int,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """One row for each registered outlet that bought something both before the
    month, as far as known then, and in it."""
    plan = DemandPlan(spark, source_dir, replace(settings, target_month=month))
    lines = plan.lines
    plan.use("lines", known_before(lines, year, month))
    known = plan.monthly.groupBy("outlet_id").agg(F.max("monthly_vol").alias("known_max"))
    actual = monthly_rollup(lines.where((F.col("year") == year) & (F.col("month") == month))).select(
        "outlet_id", F.col("monthly_vol").alias("actual_volume"))
    return (plan.forecast.join(known, "outlet_id").join(actual, "outlet_id")
            .join(plan.censor.select("outlet_id", "is_censored"), "outlet_id")
            .select("outlet_id", "is_censored", "known_max", "actual_volume",
                    F.col("maximum_monthly_liters").alias("estimate")))


def backtest_summary(tested: DataFrame) -> DataFrame:
    """Error of the estimates for capped and for uncapped outlets, and the share of
    outlets that bought more than was estimated to be possible."""
    miss = F.col("actual_volume") - F.col("estimate")
    return tested.groupBy("is_censored").agg(
        F.count("*").alias("outlets"), F.avg(F.abs(miss)).alias("mean_absolute_error"),
        F.avg((miss > 0).cast("double")).alias("share_above_estimate"))
