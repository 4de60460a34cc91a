"""Sales over time: late lines, holidays, interruptions and past segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.columns import attach_scalars, bounded_side
from capsight.operators.outlets import normalize_categories
from capsight.operators.series import monthly_rollup


def month_number(year: Column | str, month: Column | str) -> Column:
    """Calendar months counted from year 0, so that they can be subtracted."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return (year * 12 + month - 1).cast("int")


def month_completeness(lines: DataFrame) -> DataFrame:
    """How each month's lines arrive: for every delay in months, the lines and
    their volume, and the share of the month's lines that had arrived by then.

    A line recorded before its sale month counts as on time. The lines are reduced
    to one row for each month and delay before the running share is taken."""
    late = month_number(F.year("recorded_at"), F.month("recorded_at")) - month_number("year", "month")
    counted = lines.groupBy("year", "month", F.greatest(late, F.lit(0)).alias("delay")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("volume_liters"), F.lit(0.0)).alias("volume"))
    of_month = Window.partitionBy("year", "month")
    so_far = F.sum("lines").over(of_month.orderBy("delay"))
    return counted.select("*", so_far.alias("lines_so_far"),
                          (so_far / F.sum("lines").over(of_month)).alias("complete_share"))


def known_before(lines: DataFrame, year: int, month: int) -> DataFrame:
    """The lines that were on record when a month began: of earlier months, and
    recorded before its first instant."""
    begin = F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp")
    return lines.where((month_number("year", "month") < month_number(F.lit(year), F.lit(month)))
                       & (F.col("recorded_at") < begin))


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Number of days with a public holiday in each month that has one. Several
    holidays of one date, and repeated rows, are one day."""
    return (holidays.select("holiday_date").where("holiday_date is not null").distinct()
            .groupBy(F.year("holiday_date").alias("year"), F.month("holiday_date").alias("month"))
            .agg(F.count("*").alias("days")))


def holiday_month_factor(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """Share of each outlet's volume that falls in months with a public holiday,
    and the mean number of holiday days in the month of a litre sold."""
    months = clean.groupBy("outlet_id", "year", "month").agg(F.sum("volume_liters").alias("litres"))
    days, litres, total = F.coalesce("days", F.lit(0)), F.col("litres"), F.nullif("total_volume", F.lit(0.0))
    return (months.join(bounded_side(holiday_days(holidays)), ["year", "month"], "left")
            .groupBy("outlet_id").agg(F.sum(litres).alias("total_volume"),
                                      F.sum(F.when(days > 0, litres).otherwise(0.0)).alias("_in"),
                                      F.sum(litres * days).alias("_days"))
            .select("outlet_id", "total_volume",
                    F.when(total.isNotNull(), F.least(F.col("_in") / total, F.lit(1.0))).alias("holiday_month_factor"),
                    (F.col("_days") / total).alias("mean_holiday_days")))


def sales_interruptions(lines: DataFrame) -> DataFrame:
    """Every unbroken run of months in which an outlet bought nothing after its
    first sale, with the volumes of the selling months around it. A run that lasts
    to the latest month of the table has not ``resumed``."""
    at = month_number("year", "month")
    months = (lines.where("outlet_id is not null").groupBy("outlet_id", "year", "month")
              .agg(F.coalesce(F.sum("volume_liters"), F.lit(0.0)).alias("volume"),
                   F.max(F.coalesce(F.col("volume_liters") > 0, F.lit(False))).alias("sells"))
              .withColumn("at", at))
    order = Window.partitionBy("outlet_id").orderBy("at")
    selling = months.where("sells").select("outlet_id", "at", F.col("volume").alias("volume_before"),
                                           F.lead("at").over(order).alias("next"),
                                           F.lead("volume").over(order).alias("volume_after"))
    latest = lines.where("outlet_id is not null").agg(F.max(at).alias("last"))
    first, resumed = F.col("at") + 1, F.col("next").isNotNull()
    gap = F.coalesce(F.col("next") - 1, "last") - F.col("at")
    return attach_scalars(selling, latest).where(gap > 0).select(
        "outlet_id", F.floor(first / 12).cast("int").alias("year"), (first % 12 + 1).cast("int").alias("month"),
        gap.cast("int").alias("gap_months"), resumed.alias("resumed"), "volume_before", "volume_after")


def registrations_in_force(master: DataFrame) -> DataFrame:
    """(outlet_id, outlet_type, outlet_size, begin, end): the months, the last one
    excluded, in which each registration was the current one. The latest of a
    month holds for the whole month, and the first one also before it."""
    once = normalize_categories(master.select("outlet_id", "registered_on", "outlet_type", "outlet_size")
                                .dropDuplicates(["outlet_id", "registered_on"]))
    order = Window.partitionBy("outlet_id").orderBy("registered_on")
    at = month_number(F.year("registered_on"), F.month("registered_on"))
    return (once.select("outlet_id", "outlet_type", "outlet_size",
                        F.when(F.lag("registered_on").over(order).isNotNull(), at).alias("begin"),
                        F.lead(at).over(order).alias("end")))


def segment_sales_history(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Monthly volume and outlets by the type and size that were registered at the
    time. Outlets missing from the register, and missing labels, are 'Unknown'."""
    months = monthly_rollup(lines).withColumn("at", month_number("year", "month"))
    held = registrations_in_force(master).withColumnRenamed("outlet_id", "registered")
    begun = F.col("begin").isNull() | (F.col("begin") <= F.col("at"))
    ongoing = F.col("end").isNull() | (F.col("at") < F.col("end"))
    return (months.join(held, (F.col("outlet_id") == F.col("registered")) & begun & ongoing, "left")
            .groupBy("year", "month", *(F.coalesce(c, F.lit("Unknown")).alias(c)
                                        for c in ("outlet_type", "outlet_size")))
            .agg(F.count("*").alias("outlets"), F.sum("monthly_vol").alias("volume")))
