"""Exact, linearly interpolated percentiles that scale with group size.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one hash map, which does not survive a group of a billion rows. Here a
first pass brackets each wanted rank with ``percentile_approx`` (whose rank
error is at most n / accuracy). While a bracket may still hold more than a fixed
number of rows, another pass counts the rows below it and takes finer brackets
inside it. The last pass keeps only the distinct values inside the small brackets,
and a running sum over them finds the values at the exact ranks. Map-side partial
aggregation collapses the rows before any shuffle, so a hot group costs the
same as any other. If a bracket ever missed its rank the query fails loudly
instead of returning a wrong value.

The interpolation is the usual one: at position p = q * (n - 1) between
ranks floor(p) and ceil(p), the result is
(ceil(p) - p) * v[floor(p)] + (p - floor(p)) * v[ceil(p)].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.columns import sized_side, cut_lineage


def _narrowed(data: DataFrame, bounds: DataFrame, grouped: list[str], qs: list[float], accuracy: int,
              most: int) -> DataFrame:
    """``bounds`` with finer brackets where one may hold over ``most`` rows."""
    steps, margin = max(8, min(1000, accuracy // 4)), 4.0 / accuracy
    v, aggregates = F.col("_v"), [F.first(c).alias(c) for c in ("n", "_lo", "_hi", "_open")]
    for j in range(len(qs)):
        inside = (v > F.col("_lo")[j]) & (v < F.col("_hi")[j])
        aggregates += [
            F.count_if(v <= F.col("_lo")[j]).alias(f"_below{j}"), F.count_if(inside).alias(f"_inside{j}"),
            F.percentile_approx(F.when(inside, v), [i / steps for i in range(steps + 1)], accuracy).alias(f"_grid{j}")]
    counted = data.join(sized_side(bounds), grouped).groupBy(*grouped).agg(*aggregates)
    low, high, width = [], [], []
    for j, q in enumerate(qs):
        inside, grid, at = F.col(f"_inside{j}"), F.col(f"_grid{j}"), q * (F.col("n") - 1) - F.col(f"_below{j}")
        a = F.floor(((F.floor(at) / inside) - margin) * steps).cast("int")
        b = F.ceil(((F.ceil(at) / inside) + margin) * steps).cast("int")
        wide = inside > most
        low.append(F.coalesce(F.when(wide & (a >= 0), F.get(grid, a)), F.col("_lo")[j]))
        high.append(F.coalesce(F.when(wide & (b <= steps), F.get(grid, b)), F.col("_hi")[j]))
        share = (F.least(b, F.lit(steps)) - F.greatest(a, F.lit(0))) / steps + 2.0 / accuracy
        width.append(F.when(wide, inside * F.least(share, F.lit(1.0))).otherwise(0.0))
    return counted.select(*grouped, "n", F.array(*low).alias("_lo"), F.array(*high).alias("_hi"),
                          F.array_max(F.array(*width)).alias("_open"))


def exact_percentiles(df: DataFrame, keys, value: str, qs, names=None,
                      accuracy: int = 10000, most: int = 100_000) -> DataFrame:
    """Per group of ``keys`` (all rows when empty): the exact percentiles
    ``qs`` of ``value`` over its non-null values, plus ``n``, the count.

    Groups without non-null values give no row. About ``most`` distinct values of a
    group and percentile are sorted together, however large the group is.
    """
    keys = list(keys)
    qs = [float(q) for q in qs]
    names = list(names or [f"p{i}" for i in range(len(qs))])
    grouped = keys or ["_all"]
    data = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    if not keys:
        data = data.withColumn("_all", F.lit(0))
    data = data.where(F.col("_v").isNotNull())

    margin = 4.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(q - margin, 0.0), min(q + margin, 1.0)]
    bounds = data.groupBy(*grouped).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", probes, accuracy).alias("_pa"))

    # A group of at most ``accuracy`` rows is its own band (bounded by
    # ``accuracy`` values); larger groups use the bracket, whose margin of
    # 4n/accuracy ranks covers both the sketch error (n/accuracy) and the
    # one-rank offset between the sketch's rank and the interpolation position.
    small, found = F.col("n") <= F.lit(accuracy), range(len(qs))
    bounds = cut_lineage(bounds.select(
        *grouped, "n",
        F.array(*[F.when(small, F.lit(float("-inf"))).otherwise(F.col("_pa")[2 * j]) for j in found]).alias("_lo"),
        F.array(*[F.when(small, F.lit(float("inf"))).otherwise(F.col("_pa")[2 * j + 1]) for j in found]).alias("_hi"),
        F.when(small, F.lit(0.0)).otherwise(F.col("n") * (2 * margin + 2.0 / accuracy)).alias("_open")))
    while (bounds.agg(F.max("_open")).first()[0] or 0) > most:
        bounds = cut_lineage(_narrowed(data, bounds, grouped, qs, accuracy, most))
    lo, hi = ([F.col(c)[j] for j in found] for c in ("_lo", "_hi"))
    tags = F.array(*[
        F.struct(
            F.lit(j).alias("q"),
            F.when(F.col("_v") < lo[j], F.lit(True))
             .when(F.col("_v") <= hi[j], F.lit(False)).alias("below"))
        for j in range(len(qs))])
    tagged = (data.join(sized_side(bounds), grouped)
              .select(*grouped, "n", "_v", F.explode(tags).alias("_t"))
              .where(F.col("_t.below").isNotNull())
              .select(*grouped, "n", F.col("_t.q").alias("_q"),
                      F.col("_t.below").alias("_below"),
                      F.when(~F.col("_t.below"), F.col("_v")).alias("_bv")))
    band = tagged.groupBy(*grouped, "n", "_q", "_below", "_bv").agg(
        F.count(F.lit(1)).alias("_c"))

    w = (Window.partitionBy(*grouped, "_q")
         .orderBy(F.col("_below").desc(), F.col("_bv").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    band = band.withColumn("_cum", F.sum("_c").over(w))

    q_of = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_q") + 1)
    pos = q_of * (F.col("n") - 1)
    k_lo = F.floor(pos)
    k_hi = F.ceil(pos)
    in_band = ~F.col("_below")
    per_q = band.groupBy(*grouped, "n", "_q").agg(
        F.first(pos).alias("_pos"),
        F.first(k_lo).alias("_klo"),
        F.first(k_hi).alias("_khi"),
        F.coalesce(F.max(F.when(F.col("_below"), F.col("_c"))), F.lit(0)).alias("_cbelow"),
        F.max("_cum").alias("_total"),
        F.min(F.when(in_band & (F.col("_cum") > k_lo), F.col("_bv"))).alias("_vlo"),
        F.min(F.when(in_band & (F.col("_cum") > k_hi), F.col("_bv"))).alias("_vhi"))
    ok = (F.col("_cbelow") <= F.col("_klo")) & (F.col("_total") > F.col("_khi"))
    interp = F.when(F.col("_khi") == F.col("_klo"), F.col("_vlo")).otherwise(
        (F.col("_khi") - F.col("_pos")) * F.col("_vlo")
        + (F.col("_pos") - F.col("_klo")) * F.col("_vhi"))
    per_q = per_q.withColumn(
        "_res", F.when(ok, interp).otherwise(
            F.raise_error(F.lit("percentile bracket missed its rank"))))
    out = per_q.groupBy(*grouped, "n").agg(
        *[F.max(F.when(F.col("_q") == j, F.col("_res"))).alias(names[j])
          for j in range(len(qs))])
    if not keys:
        out = out.drop("_all")
    return out
