"""Monthly sales series and the signals read from them.

Sale lines are rolled up to outlet-months first (partial aggregation runs
before the shuffle, so a depot holding a large share of all lines costs no
more than any outlet). Everything per outlet then works on at most one row
per month. The flat-series window and the per-outlet statistics share one
partitioning by outlet, so the outlet-month table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, SEASON_SCORES, Settings
from capsight.operators.quality import clean_lines


def line_summary(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per (outlet_id, year, month, distributor_id) over the lines
    that name an outlet: the partial sums that the outlet-month rollup, the
    primary distributor and the clean-line totals are all built from.

    A run that needs all three reads the sale lines once, through this
    table; every later step works on a table bounded by outlets x months x
    distributors per outlet. A line is clean when its volume is present and
    not below the minimum (the quarantine rules for lines with an outlet).
    """
    vol = F.col("volume_liters")
    clean = vol.isNotNull() & ~F.isnan(vol) & (vol >= F.lit(settings.min_volume))
    return (lines.where(F.col("outlet_id").isNotNull())
            .groupBy("outlet_id", "year", "month", "distributor_id")
            .agg(F.sum(vol).alias("vol_sum"),
                 F.sum("total_bill_value").alias("bill_sum"),
                 F.count(vol).alias("vol_lines"),
                 F.count(F.lit(1)).alias("all_lines"),
                 F.sum(F.when(clean, vol)).alias("clean_vol_sum"),
                 F.count_if(clean).alias("clean_lines")))


def rollup_months(summary: DataFrame) -> DataFrame:
    """The outlet-month rollup from a line summary (same rows as
    :func:`monthly_rollup` over the lines)."""
    return (summary.groupBy("outlet_id", "year", "month")
            .agg(F.coalesce(F.sum("vol_sum"), F.lit(0.0)).alias("monthly_vol"),
                 F.coalesce(F.sum("bill_sum"), F.lit(0.0)).alias("monthly_bill"),
                 F.sum("vol_lines").alias("monthly_tx")))


def monthly_rollup(lines: DataFrame) -> DataFrame:
    """One row per (outlet_id, year, month) over all lines with an outlet.

    Negative, zero and repeated lines take part; a sum of only nulls is 0;
    monthly_tx counts lines with a volume.
    """
    return (lines.where(F.col("outlet_id").isNotNull())
            .groupBy("outlet_id", "year", "month")
            .agg(F.coalesce(F.sum("volume_liters"), F.lit(0.0)).alias("monthly_vol"),
                 F.coalesce(F.sum("total_bill_value"), F.lit(0.0)).alias("monthly_bill"),
                 F.count("volume_liters").alias("monthly_tx")))


def outlet_totals(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum, mean and count of clean line volumes per outlet."""
    return (clean_lines(lines, settings.min_volume)
            .groupBy("outlet_id")
            .agg(F.sum("volume_liters").alias("total_historic_volume"),
                 F.avg("volume_liters").alias("avg_transaction_size"),
                 F.count(F.lit(1)).alias("transaction_count")))


def totals_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`outlet_totals` from a line summary; outlets without a clean
    line are absent, as they are from the clean lines."""
    n = F.col("transaction_count")
    return (summary.groupBy("outlet_id")
            .agg(F.sum("clean_vol_sum").alias("total_historic_volume"),
                 F.sum("clean_lines").alias("transaction_count"))
            .where(n > 0)
            .select("outlet_id", "total_historic_volume",
                    (F.col("total_historic_volume") / n).alias("avg_transaction_size"),
                    "transaction_count"))


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Total volume and distinct active outlets per 'YYYY-MM', in time order."""
    return (lines.groupBy("year", "month")
            .agg(F.coalesce(F.sum("volume_liters"), F.lit(0.0)).alias("total_volume"),
                 F.count_distinct("outlet_id").alias("active_outlets"))
            .select(F.format_string("%04d-%02d", "year", "month").alias("period"),
                    "total_volume", "active_outlets")
            .orderBy("period"))


def _steady_runs(monthly: DataFrame, settings: Settings) -> DataFrame:
    """Marks months that end a run of ``flat_months`` observed months whose
    steps are all steady (relative change under the tolerance)."""
    order = Window.partitionBy("outlet_id").orderBy("year", "month")
    prev = F.lag("monthly_vol").over(order)
    ratio = F.try_divide(F.abs(F.col("monthly_vol") - prev), prev + F.lit(settings.eps))
    steady = F.coalesce((ratio < F.lit(settings.flat_tolerance)).cast("int"), F.lit(0))
    steps = settings.flat_months - 1
    run = F.sum("_steady").over(order.rowsBetween(-(steps - 1), Window.currentRow))
    return (monthly.withColumn("_steady", steady)
            .withColumn("_flat_end", (run >= F.lit(steps)).cast("int")))


def outlet_series_features(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per outlet: series statistics, both capped-sales flags, their OR and
    the target-month seasonal factor, in one pass over the outlet-months."""
    v = F.col("monthly_vol")
    m = settings.target_month
    marked = _steady_runs(monthly, settings)
    agg = marked.groupBy("outlet_id").agg(
        F.avg(v).alias("avg_monthly_volume"),
        F.max(v).alias("max_monthly_volume"),
        F.min(v).alias("min_monthly_volume"),
        F.stddev_samp(v).alias("std_monthly_volume"),
        F.avg("monthly_bill").alias("avg_monthly_bill"),
        F.avg("monthly_tx").alias("avg_monthly_tx"),
        F.count(F.lit(1)).alias("n_active_months"),
        F.max("_flat_end").alias("flatline_flag"),
        F.count_if((v > 0) & (F.round(v, 6) % 10 == 0)).alias("_round_months"),
        F.avg(F.when(F.col("month") == m, v)).alias("_t"),
    )
    t, a = F.col("_t"), F.col("avg_monthly_volume")
    month_factor = (F.when(t.isNull(), F.lit(1.0))
                    .when(a == 0, F.when(t > 0, F.lit(2.0)).when(t < 0, F.lit(0.5))
                          .otherwise(F.lit(1.0)))
                    .otherwise(F.least(F.greatest(t / a, F.lit(0.5)), F.lit(2.0))))
    months = F.col("n_active_months")
    round_flag = ((months >= settings.round_min_months)
                  & (F.col("_round_months") / months > F.lit(settings.round_share))).cast("int")
    return agg.select(
        "outlet_id", "avg_monthly_volume", "max_monthly_volume", "min_monthly_volume",
        "std_monthly_volume", "avg_monthly_bill", "avg_monthly_tx", "n_active_months",
        (F.col("std_monthly_volume") / (a + F.lit(settings.eps))).alias("volume_cv"),
        F.col("flatline_flag").cast("int").alias("flatline_flag"),
        round_flag.alias("round_number_flag"),
        F.greatest(F.col("flatline_flag").cast("int"), round_flag).alias("censoring_signal"),
        month_factor.alias("month_factor"))


SERIES_STATS = ["outlet_id", "avg_monthly_volume", "max_monthly_volume", "min_monthly_volume",
                "std_monthly_volume", "avg_monthly_bill", "avg_monthly_tx",
                "n_active_months", "volume_cv"]


def outlet_series_stats(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return outlet_series_features(monthly, settings).select(*SERIES_STATS)


def flatline_flag(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return outlet_series_features(monthly, settings).select("outlet_id", "flatline_flag")


def round_number_flag(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return outlet_series_features(monthly, settings).select("outlet_id", "round_number_flag")


def censoring_signal(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return outlet_series_features(monthly, settings).select(
        "outlet_id", "flatline_flag", "round_number_flag", "censoring_signal")


def month_seasonality(monthly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return outlet_series_features(monthly, settings).select("outlet_id", "month_factor")


def primary_distributor(lines: DataFrame) -> DataFrame:
    """Per outlet, the distributor with the most lines; a tie goes to the
    smallest id in code-point order; null when every line lacks one."""
    counts = (lines.where(F.col("outlet_id").isNotNull())
              .groupBy("outlet_id", "distributor_id").agg(F.count(F.lit(1)).alias("_c")))
    return _most_lines(counts)


def primary_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`primary_distributor` from a line summary."""
    counts = summary.groupBy("outlet_id", "distributor_id").agg(F.sum("all_lines").alias("_c"))
    return _most_lines(counts)


def _most_lines(counts: DataFrame) -> DataFrame:
    """Per outlet, the distributor of the largest ``_c``, smallest id first."""
    best = counts.groupBy("outlet_id").agg(
        F.min(F.when(F.col("distributor_id").isNotNull(),
                     F.struct((-F.col("_c")).alias("nc"), F.col("distributor_id").alias("d"))))
        .alias("_b"))
    return best.select("outlet_id", F.col("_b.d").alias("primary_distributor"))


def season_score(label) -> F.Column:
    expr = None
    for name, score in SEASON_SCORES.items():
        expr = (F.when(label == name, F.lit(score)) if expr is None
                else expr.when(label == name, F.lit(score)))
    return expr.otherwise(F.lit(1.0))


def distributor_season_factor(seasonality: DataFrame,
                              settings: Settings = DEFAULTS) -> DataFrame:
    """Mean label score per distributor over its target-month rows, all years,
    revisions included."""
    return (seasonality.where(F.col("month") == settings.target_month)
            .groupBy("distributor_id")
            .agg(F.avg(season_score(F.col("seasonality_index"))).alias("dist_factor")))
