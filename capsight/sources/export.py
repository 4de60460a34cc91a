"""Exporting the forecast and checking it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_predictions(forecast: DataFrame, path: str, single_file: bool = False) -> str:
    """Headed CSV of outlet_id and estimate. Written in parallel by default;
    one file only on request (that funnels the table through one task)."""
    out = forecast.select("outlet_id", "maximum_monthly_liters")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", "true").csv(path)
    return path


def validate_output(written: DataFrame, expected_rows: DataFrame) -> DataFrame:
    """Output checks with pass or fail: row count against the expected count
    (a one-row, one-column DataFrame), null and negative estimates, distinct
    ids against the row count."""
    est = F.col("maximum_monthly_liters")
    agg = written.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(est.isNull()).alias("nulls"),
                      F.count_if(est < 0).alias("negatives"),
                      F.count_distinct("outlet_id").alias("ids"))
    exp = expected_rows.select(F.col(expected_rows.columns[0]).alias("expected"))
    j = agg.join(F.broadcast(exp.withColumn("_one", F.lit(1))),
                 F.lit(1) == F.col("_one"))
    def check(name, value, passed):
        return F.struct(F.lit(name).alias("check"), F.col(value).cast("long").alias("value"),
                        passed.alias("passed"))

    checks = F.array(
        check("row_count", "rows", F.col("rows") == F.col("expected")),
        check("null_estimates", "nulls", F.col("nulls") == 0),
        check("negative_estimates", "negatives", F.col("negatives") == 0),
        check("distinct_ids", "ids", F.col("ids") == F.col("rows")))
    return j.select(F.explode(checks).alias("c")).select(
        F.col("c.check").alias("check"), F.col("c.value").cast("long").alias("value"),
        F.col("c.passed").alias("passed"))
