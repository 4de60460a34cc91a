"""Profiling and report tables.

Each chart or printed summary of the exploratory report is backed by one
of these tables. Wide tables are turned long with ``unpivot`` so that one
aggregation (or one exact-percentile pass) covers every column at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.config import DEFAULTS, SIZE_ORDER, Settings
from capsight.functions.columns import attach_scalars, bounded_side, round_half_even
from capsight.functions.stats import exact_percentiles

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def _unpivot(df: DataFrame, cols, name: str = "column_name", value: str = "value",
             cast: str | None = None) -> DataFrame:
    sel = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in cols]
    return df.select(*sel).unpivot([], list(cols), name, value)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, SQL type, table rows and nulls."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                       for i, f in enumerate(fields)])
        info = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(i + 1).alias("position"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"_n{i}").alias("null_count"))
                         for i, f in enumerate(fields)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                F.explode(info).alias("c"))
                     .select("table_name", "c.column_name", "c.position", "c.data_type",
                             "row_count", "c.null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def describe_numeric(tables: dict[str, DataFrame], columns: dict | None = None) -> DataFrame:
    """n, mean, sample deviation, min, quartiles and max per numeric column; a
    column without values has n = 0 and nulls."""
    longs = []
    for name, df in tables.items():
        cols = (columns or {}).get(name) or numeric_columns(df)
        longs.append(_unpivot(df, cols, cast="double").withColumn("table_name", F.lit(name)))
    data = longs[0]
    for p in longs[1:]:
        data = data.unionByName(p)
    keys = ["table_name", "column_name"]
    moments = data.groupBy(*keys).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_percentiles(data, keys, "value", [0.25, 0.5, 0.75],
                              names=["p25", "p50", "p75"]).drop("n")
    return (moments.join(quart, keys, "left")
            .select(*keys, "n", "mean", "stddev", "min", "p25", "p50", "p75", "max"))


def box_stats(values: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the furthest values inside them, and
    the count of values beyond the whiskers, per group."""
    data = values.select(by, value).where(F.col(by).isNotNull() & F.col(value).isNotNull())
    q = exact_percentiles(data, [by], value, [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    v = F.col(value)
    j = data.join(bounded_side(q.withColumns({"_lo": lo, "_hi": hi})), by)
    w = j.groupBy(by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return (q.join(w, by).select(by, "n", "q1", "median", "q3", "whisker_low",
                                 "whisker_high", "outliers"))


def histogram(values: DataFrame, value: str, bins: int, label: str = "outlets") -> DataFrame:
    """Equal-width bins over [min, max] (widened by 0.5 each side when
    constant); the last bin holds the maximum; empty bins are listed."""
    v = F.col(value)
    data = values.select(v.cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = data.agg(F.min("v").alias("_mn"), F.max("v").alias("_mx"))
    rng = rng.select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    idx = F.least(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins)).cast("int")
    counts = (attach_scalars(data, rng).select(idx.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias(label)))
    edges = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_w")
    return (edges.join(counts, "bin", "left")
            .select("bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce(F.col(label), F.lit(0)).cast("long").alias(label))
            .orderBy("bin"))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair, long form; null when a
    column is constant. One aggregation computes all pairs."""
    cols = list(cols)
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    one = d.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            corr = F.try_divide(F.col(f"c{lo}_{hi}"), F.col(f"s{i}") * F.col(f"s{j}"))
            corr = F.when((F.col(f"s{i}") > 0) & (F.col(f"s{j}") > 0),
                          F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)))
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  corr.alias("corr")))
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def top_poi_categories(nearby: DataFrame, outlets: DataFrame, k: int = 12) -> DataFrame:
    """POI types by how many are near an outlet, over all outlets and for each registered
    one, top k, ties by type. ``nearby`` has the counts by outlet and type."""
    n = outlets.select("outlet_id").distinct().agg(F.count(F.lit(1)).alias("_n"))
    per_type = nearby.groupBy("poi_type").agg(F.sum("places").alias("_c"))
    ranked = attach_scalars(per_type, n).select(
        "poi_type", (F.col("_c") / F.col("_n")).alias("mean_count"))
    top = ranked.orderBy(F.col("mean_count").desc(), F.col("poi_type")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("mean_count").desc(), F.col("poi_type")))
        .cast("int").alias("rank"), "poi_type", "mean_count")


def category_counts(cats: DataFrame) -> DataFrame:
    """Outlets per cleaned type (by count) and per known size (in size order)."""
    types = (cats.where(F.col("outlet_type").isNotNull())
             .groupBy("outlet_type").agg(F.count(F.lit(1)).alias("outlets")))
    types = types.select(
        F.lit("outlet_type").alias("attribute"), F.col("outlet_type").alias("value"), "outlets",
        F.row_number().over(Window.orderBy(F.col("outlets").desc(), F.col("outlet_type")))
        .cast("int").alias("rank"))
    order = F.array(*[F.lit(s) for s in SIZE_ORDER])
    sizes = cats.where(F.col("outlet_size").isin(*SIZE_ORDER)).groupBy("outlet_size") \
        .agg(F.count(F.lit(1)).alias("outlets"))
    all_sizes = cats.sparkSession.range(1).select(
        F.posexplode(order).alias("_p", "value"))
    sizes = (all_sizes.join(sizes, all_sizes["value"] == sizes["outlet_size"], "left")
             .select(F.lit("outlet_size").alias("attribute"), "value",
                     F.coalesce(F.col("outlets"), F.lit(0)).cast("long").alias("outlets"),
                     (F.col("_p") + 1).cast("int").alias("rank")))
    return types.unionByName(sizes)


def low_cardinality_profile(tables: dict[str, DataFrame], below: int = 30,
                            k: int = 10) -> DataFrame:
    """For string columns with fewer than ``below`` distinct non-null values:
    the distinct count and the top-k values by frequency, ties by value."""
    longs = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if cols:
            longs.append(_unpivot(df, cols).withColumn("table_name", F.lit(name)))
    data = longs[0]
    for p in longs[1:]:
        data = data.unionByName(p)
    keys = ["table_name", "column_name"]
    freq = (data.where(F.col("value").isNotNull())
            .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("frequency")))
    distinct = freq.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_values")) \
        .where(F.col("distinct_values") < below)
    small = freq.join(distinct, keys)
    w = Window.partitionBy(*keys).orderBy(F.col("frequency").desc(), F.col("value"))
    return (small.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*keys, "distinct_values", "rank", "value", "frequency"))


def table_preview(master: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest outlet_id (newest registration first)."""
    cols = master.columns
    top = master.orderBy(F.col("outlet_id").asc(), F.col("registered_on").desc()).limit(n)
    w = Window.orderBy(F.col("outlet_id").asc(), F.col("registered_on").desc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), *cols)


def map_layer(valid: DataFrame, master: DataFrame, value: str = "total_historic_volume",
              name: str = "log_volume") -> DataFrame:
    return (valid.join(master.select("outlet_id", value), "outlet_id", "left")
            .select("outlet_id", "latitude", "longitude", F.log1p(F.col(value)).alias(name)))


def estimate_stats(named: dict[str, DataFrame]) -> DataFrame:
    """Mean, median, min, max and population deviation of each measure;
    ``named`` maps a measure name to a one-column DataFrame of its values."""
    longs = [df.select(F.lit(m).alias("measure"), F.col(df.columns[0]).cast("double").alias("v"))
             for m, df in named.items()]
    data = longs[0]
    for p in longs[1:]:
        data = data.unionByName(p)
    mom = data.groupBy("measure").agg(F.avg("v").alias("mean_value"), F.min("v").alias("min_value"),
                                      F.max("v").alias("max_value"), F.stddev_pop("v").alias("std_pop"))
    med = exact_percentiles(data, ["measure"], "v", [0.5], names=["median_value"]).drop("n")
    return mom.join(med, "measure", "left").select(
        "measure", "mean_value", "median_value", "min_value", "max_value", "std_pop")


def uplift_diagnostics(forecast: DataFrame, features: DataFrame, censor: DataFrame,
                       settings: Settings = DEFAULTS) -> DataFrame:
    ratio = F.col("maximum_monthly_liters") / (F.col("avg_monthly_volume") + F.lit(settings.eps))
    rows = (forecast.join(features.select("outlet_id", "avg_monthly_volume"), "outlet_id", "left")
            .join(censor.select("outlet_id", "constraint_score"), "outlet_id", "left")
            .select("outlet_id", ratio.alias("uplift_ratio"), "constraint_score"))
    med = exact_percentiles(rows, [], "uplift_ratio", [0.5], names=["median_uplift"]).drop("n")
    return attach_scalars(rows, med).select(
        "outlet_id", "uplift_ratio",
        F.least(F.greatest(F.col("uplift_ratio"), F.lit(0.0)), F.lit(5.0)).alias("uplift_clipped"),
        "constraint_score", "median_uplift")


def summary_by_size(forecast: DataFrame, features: DataFrame) -> DataFrame:
    """Observed and estimated means by size; uplift from the rounded means."""
    j = features.select("outlet_id", "outlet_size", "max_monthly_volume").join(
        forecast, "outlet_id")
    means = j.groupBy("outlet_size").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.avg("max_monthly_volume").alias("_obs"),
        F.avg("maximum_monthly_liters").alias("_est"))
    med = exact_percentiles(j, ["outlet_size"], "maximum_monthly_liters", [0.5],
                            names=["_med"]).drop("n")
    obs = round_half_even(F.col("_obs"), 1)
    est = round_half_even(F.col("_est"), 1)
    out = means.join(med, "outlet_size", "left").select(
        "outlet_size", "outlets", obs.alias("observed_mean"), est.alias("estimated_mean"),
        round_half_even(F.col("_med"), 1).alias("estimated_median"))
    pct = F.when(F.col("observed_mean") == 0, F.lit(None)).otherwise(
        (F.col("estimated_mean") - F.col("observed_mean")) / F.col("observed_mean") * F.lit(100.0))
    return out.withColumn("uplift_pct", round_half_even(pct, 1))
