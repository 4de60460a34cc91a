"""Sale volumes without double postings and unit slips, and what rests on them.

A line that equals another in every column is the same posting entered twice. A
posting priced below a hundredth of the typical price per litre was booked in
millilitres. Both inflate an outlet's best month, from which every estimate starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import SEASON_SCORES
from capsight.functions.columns import attach_scalars, bounded_side, cut_lineage
from capsight.functions.stats import exact_percentiles
from capsight.operators.series import season_score

POSTING = ("outlet_id", "year", "month", "distributor_id", "volume_liters", "total_bill_value", "recorded_at")

#: A price below this share of the typical one means a volume in millilitres.
SLIP_SHARE = 0.01
MILLILITRES = 1000.0


def postings(lines: DataFrame) -> DataFrame:
    """One row for each distinct line that names an outlet, with the number of
    lines that repeat it (``repeats``) and the volume in litres (``litres``).

    Equal lines are merged before they are shuffled, so a line posted very often
    costs no more than any other. The rows are checkpointed: the typical price has
    to be known before the first of them can be corrected."""
    once = cut_lineage(lines.where("outlet_id is not null").groupBy(*POSTING)
                       .agg((F.count("*") - 1).alias("repeats")))
    price = F.when((F.col("volume_liters") > 0) & (F.col("total_bill_value") > 0),
                   F.col("total_bill_value") / F.col("volume_liters"))
    priced = once.withColumn("price", price)
    typical = exact_percentiles(priced, [], "price", [0.5], ["typical_price"]).select("typical_price")
    # Without any price there is no typical one, and nothing to correct.
    typical = typical.agg(F.max("typical_price").alias("typical_price"))
    slipped = F.coalesce(F.col("price") < F.col("typical_price") * SLIP_SHARE, F.lit(False))
    return attach_scalars(priced, typical).select(
        *POSTING, "repeats", slipped.alias("slipped"),
        F.when(slipped, F.col("volume_liters") / MILLILITRES).otherwise(F.col("volume_liters")).alias("litres"))


def restated_months(posted: DataFrame) -> DataFrame:
    """Booked and restated volume of each outlet-month, with the number of repeated
    lines left out and of postings corrected."""
    booked = F.col("volume_liters") * (F.col("repeats") + 1)
    return posted.groupBy("outlet_id", "year", "month").agg(
        F.coalesce(F.sum(booked), F.lit(0.0)).alias("booked_volume"),
        F.coalesce(F.sum("litres"), F.lit(0.0)).alias("restated_volume"),
        F.sum("repeats").alias("repeated_lines"), F.count_if("slipped").alias("slipped_postings"))


def set_aside(posted: DataFrame) -> DataFrame:
    """The postings that were repeated or corrected, once for each reason."""
    reasons = F.array_compact(F.array(F.when(F.col("repeats") > 0, F.lit("repeated_lines")),
                                      F.when(F.col("slipped"), F.lit("booked_in_millilitres"))))
    return posted.where("repeats > 0 or slipped").withColumn("reason", F.explode(reasons)).drop("slipped")


def deliveries(posted: DataFrame) -> DataFrame:
    """Postings that brought an outlet something, with their corrected volume."""
    return posted.where("litres > 0").select("outlet_id", "year", "month", "distributor_id", "litres")


def season_label_effect(delivered: DataFrame, seasonality: DataFrame) -> DataFrame:
    """How far distributors' deliveries rise and fall with the labels of their
    season calendar.

    A distributor's lift in a month is its share of that month's volume over its
    share of all volume. ``observed_factor`` is the mean lift of a label's calendar
    entries, beside the ``fixed_factor`` that the estimate gives the label."""
    by_month = cut_lineage(delivered.groupBy("distributor_id", "year", "month").agg(F.sum("litres").alias("litres")))
    months = by_month.groupBy("year", "month").agg(F.sum("litres").alias("of_month"))
    distributors = by_month.where("distributor_id is not null").groupBy("distributor_id").agg(
        F.sum("litres").alias("of_distributor"))
    label = F.when(F.col("seasonality_index").isin(*SEASON_SCORES), F.col("seasonality_index")).otherwise("other")
    entries = (seasonality.join(bounded_side(months), ["year", "month"])
               .join(bounded_side(distributors), "distributor_id")
               .join(by_month, ["distributor_id", "year", "month"], "left"))
    lift = (F.coalesce("litres", F.lit(0.0)) / F.col("of_month")) / (F.col("of_distributor") / F.col("of_all"))
    return (attach_scalars(entries, by_month.agg(F.sum("litres").alias("of_all")))
            .groupBy(label.alias("label")).agg(F.count("*").alias("entries"), F.avg(lift).alias("observed_factor"))
            .select("label", "entries", season_score(F.col("label")).alias("fixed_factor"), "observed_factor"))


def distributor_supply_plan(delivered: DataFrame, forecast: DataFrame) -> DataFrame:
    """What each distributor would have to deliver in the target month, beside the
    most it has delivered in one month.

    An outlet's estimate is split between its distributors in proportion to what
    each has delivered to it; one without deliveries goes to 'Unknown', as do
    deliveries that name no distributor."""
    named = delivered.withColumn("distributor_id", F.coalesce("distributor_id", F.lit("Unknown")))
    pairs = named.groupBy("outlet_id", "distributor_id").agg(F.sum("litres").alias("litres"))
    share = F.col("litres") / F.sum("litres").over(Window.partitionBy("outlet_id"))
    planned = (forecast.select("outlet_id", "maximum_monthly_liters")
               .join(pairs.withColumn("share", share), "outlet_id", "left")
               .groupBy(F.coalesce("distributor_id", F.lit("Unknown")).alias("distributor_id"))
               .agg(F.count("*").alias("outlets"),
                    F.sum(F.col("maximum_monthly_liters") * F.coalesce("share", F.lit(1.0))).alias("planned_volume")))
    best = (named.groupBy("distributor_id", "year", "month").agg(F.sum("litres").alias("litres"))
            .groupBy("distributor_id").agg(F.max("litres").alias("best_month_volume")))
    return (planned.join(best, "distributor_id", "full").na.fill(0).select(
        "distributor_id", "outlets", "planned_volume", "best_month_volume",
        (F.col("planned_volume") / F.nullif("best_month_volume", F.lit(0.0))).alias("load_ratio")))
