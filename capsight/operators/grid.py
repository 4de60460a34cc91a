"""Demand grid over the service box, kept sparse.

The box is cut into square cells of ``cell_deg`` degrees (400 x 240 at
0.01 degree). Only occupied cells and the cells near them get rows; an
absent cell is 0. Neighbourhood operations (contrast, coverage, pressure)
are written as an explode of fixed offsets followed by one group-by on the
target cell, so the cost follows the occupied cells, not the grid area,
and no grid is ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import attach_scalars
from capsight.functions.stats import exact_percentiles


def grid_shape(settings: Settings = DEFAULTS) -> tuple[int, int]:
    box = settings.outlet_box
    rows = int(round((box.lat_max - box.lat_min) / settings.cell_deg))
    cols = int(round((box.lon_max - box.lon_min) / settings.cell_deg))
    return rows, cols


def bin_index(value, origin: float, cell: float):
    """Zero-based cell index; cells are closed on their upper side and the
    lowest edge belongs to cell 0."""
    return F.greatest(
        F.ceil(F.round((value - F.lit(origin)) / F.lit(cell), 9)) - 1, F.lit(0)).cast("int")


def outlet_grid_cells(valid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    box = settings.outlet_box
    return valid.select(
        "outlet_id",
        bin_index(F.col("latitude"), box.lat_min, settings.cell_deg).alias("lat_bin"),
        bin_index(F.col("longitude"), box.lon_min, settings.cell_deg).alias("lon_bin"))


def _scaled(col: str, max_col: str):
    m = F.col(max_col)
    return F.col(col) / F.when(m > 0, m).otherwise(F.lit(1.0))


def cell_fields(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Per occupied cell: outlets, total volume, and demand A, density B and
    intensity, each divided by its maximum over cells (1 if not positive)."""
    per_cell = (cells.join(master.select("outlet_id", "total_historic_volume"), "outlet_id", "left")
                .groupBy("lat_bin", "lon_bin")
                .agg(F.count(F.lit(1)).alias("outlets"),
                     F.coalesce(F.sum("total_historic_volume"), F.lit(0.0)).alias("total_volume"))
                .withColumn("_ratio", F.col("total_volume") / F.col("outlets")))
    maxima = per_cell.agg(F.max("total_volume").alias("_mv"),
                          F.max("outlets").cast("double").alias("_mo"),
                          F.max("_ratio").alias("_mr"))
    return (attach_scalars(per_cell, maxima)
            .select("lat_bin", "lon_bin", "outlets", "total_volume",
                    _scaled("total_volume", "_mv").alias("cell_demand_a"),
                    _scaled("outlets", "_mo").alias("cell_density_b"),
                    _scaled("_ratio", "_mr").alias("cell_intensity")))


def _in_grid(i, j, shape):
    rows, cols = shape
    return (i >= 0) & (i < rows) & (j >= 0) & (j < cols)


def grid_laplacian(fields: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum over in-grid 4-neighbours of (neighbour - centre) for A and B.

    Each occupied cell sends its value to each in-grid neighbour and minus
    its value times its in-grid neighbour count to itself."""
    shape = grid_shape(settings)
    i, j = F.col("lat_bin"), F.col("lon_bin")
    degree = sum((_in_grid(i + di, j + dj, shape)).cast("int")
                 for di, dj in ((1, 0), (-1, 0), (0, 1), (0, -1)))
    sends = F.array(
        F.struct(F.lit(0).alias("di"), F.lit(0).alias("dj"), (-degree).cast("double").alias("k")),
        *[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"), F.lit(1.0).alias("k"))
          for di, dj in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    out = (fields.select("lat_bin", "lon_bin", "cell_demand_a", "cell_density_b",
                         F.explode(sends).alias("_s"))
           .select((i + F.col("_s.di")).alias("ti"), (j + F.col("_s.dj")).alias("tj"),
                   (F.col("_s.k") * F.col("cell_demand_a")).alias("a"),
                   (F.col("_s.k") * F.col("cell_density_b")).alias("b"))
           .where(_in_grid(F.col("ti"), F.col("tj"), shape)))
    return (out.groupBy(F.col("ti").alias("lat_bin"), F.col("tj").alias("lon_bin"))
            .agg(F.sum("a").alias("laplacian_a"), F.sum("b").alias("laplacian_b")))


def _diamond(radius: int):
    return [(di, dj) for di in range(-radius, radius + 1) for dj in range(-radius, radius + 1)
            if abs(di) + abs(dj) <= radius]


def grid_footprint(cells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Cells within Manhattan distance ``pressure_radius`` of an occupied cell."""
    shape = grid_shape(settings)
    offs = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                     for di, dj in _diamond(settings.pressure_radius)])
    occupied = cells.select("lat_bin", "lon_bin").distinct()
    spread = (occupied.select("lat_bin", "lon_bin", F.explode(offs).alias("_o"))
              .select((F.col("lat_bin") + F.col("_o.di")).alias("lat_bin"),
                      (F.col("lon_bin") + F.col("_o.dj")).alias("lon_bin")))
    return spread.where(_in_grid(F.col("lat_bin"), F.col("lon_bin"), shape)).distinct()


def demand_pressure(fields: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distance-weighted mean of demand A over the in-grid cells within
    Manhattan distance r (weight r + 1 - d, the cell itself included, empty
    cells 0), and its change from the cell's own A.

    The numerator is pushed from occupied cells to their targets; the
    weight total depends only on a cell's position against the grid edge
    and is a per-row expression."""
    shape = grid_shape(settings)
    r = settings.pressure_radius
    offsets = [(di, dj, r + 1 - abs(di) - abs(dj)) for di, dj in _diamond(r)]
    offs = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"),
                              F.lit(float(w)).alias("w")) for di, dj, w in offsets])
    pushed = (fields.select("lat_bin", "lon_bin", "cell_demand_a", F.explode(offs).alias("_o"))
              .select((F.col("lat_bin") + F.col("_o.di")).alias("lat_bin"),
                      (F.col("lon_bin") + F.col("_o.dj")).alias("lon_bin"),
                      (F.col("_o.w") * F.col("cell_demand_a")).alias("wa"))
              .where(_in_grid(F.col("lat_bin"), F.col("lon_bin"), shape))
              .groupBy("lat_bin", "lon_bin").agg(F.sum("wa").alias("_num")))
    i, j = F.col("lat_bin"), F.col("lon_bin")
    weight_total = F.aggregate(
        offs, F.lit(0.0),
        lambda acc, o: acc + F.when(_in_grid(i + o["di"], j + o["dj"], shape), o["w"])
        .otherwise(F.lit(0.0)))
    own = fields.select("lat_bin", "lon_bin", "cell_demand_a")
    return (pushed.join(own, ["lat_bin", "lon_bin"], "left")
            .select("lat_bin", "lon_bin",
                    (F.col("_num") / weight_total).alias("demand_pressure"),
                    F.coalesce(F.col("cell_demand_a"), F.lit(0.0)).alias("_own"))
            .select("lat_bin", "lon_bin", "demand_pressure",
                    (F.col("demand_pressure") - F.col("_own")).alias("pressure_change")))


def cell_stats(cells: DataFrame, master: DataFrame) -> DataFrame:
    """Per occupied cell: outlets, total and mean volume, mean coolers and
    mean line size, over the master's already-filled values."""
    m = master.select("outlet_id", "total_historic_volume", "cooler_count",
                      "avg_transaction_size")
    return (cells.join(m, "outlet_id", "left")
            .groupBy("lat_bin", "lon_bin")
            .agg(F.count(F.lit(1)).alias("outlets"),
                 F.sum("total_historic_volume").alias("total_volume"),
                 F.avg("total_historic_volume").alias("mean_volume"),
                 F.avg("cooler_count").alias("mean_coolers"),
                 F.avg("avg_transaction_size").alias("mean_transaction_size")))


def grid_summary(fields: DataFrame, laplacian: DataFrame,
                 settings: Settings = DEFAULTS) -> DataFrame:
    """Grid size, cells with demand, largest cell, and the 99th percentile of
    non-zero absolute demand contrast (0.05 when there is none)."""
    rows, cols = grid_shape(settings)
    head = fields.agg(F.count_if(F.col("total_volume") > 0).alias("demand_cells"),
                      F.max("total_volume").alias("max_cell_volume"),
                      F.max("outlets").alias("max_cell_outlets"))
    nonzero = laplacian.select(F.abs("laplacian_a").alias("v")).where(F.col("v") != 0)
    p99 = exact_percentiles(nonzero, [], "v", [0.99], names=["_p99"]).select("_p99")
    joined = (head.withColumn("_one", F.lit(1))
              .join(p99.withColumn("_one", F.lit(1)), "_one", "left"))
    return joined.select(
        F.lit(rows).alias("grid_rows"), F.lit(cols).alias("grid_cols"),
        "demand_cells", "max_cell_volume", "max_cell_outlets",
        F.coalesce(F.col("_p99"), F.lit(0.05)).alias("laplacian_p99"))


def outlet_grid_features(valid: DataFrame, cells: DataFrame, fields: DataFrame,
                         laplacian: DataFrame, pressure: DataFrame) -> DataFrame:
    """Each validly located outlet with its cell's fields, contrast and pressure."""
    f = fields.select("lat_bin", "lon_bin", "cell_demand_a", "cell_density_b", "cell_intensity")
    lap = laplacian.select("lat_bin", "lon_bin", "laplacian_a")
    pr = pressure.select("lat_bin", "lon_bin", "demand_pressure")
    cell_table = f.join(lap, ["lat_bin", "lon_bin"], "left").join(pr, ["lat_bin", "lon_bin"], "left")
    return (valid.join(cells, "outlet_id")
            .join(cell_table, ["lat_bin", "lon_bin"], "left")
            .select("outlet_id", "latitude", "longitude", "lat_bin", "lon_bin",
                    "cell_demand_a", "cell_density_b", "cell_intensity",
                    F.coalesce(F.col("laplacian_a"), F.lit(0.0)).alias("laplacian_a"),
                    F.coalesce(F.col("demand_pressure"), F.lit(0.0)).alias("demand_pressure")))


def hidden_demand_map(cells: DataFrame, features: DataFrame, censor: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per occupied cell: its outlets and how many look capped, the observed and
    estimated monthly volume, what lies between them, and both as logarithms for a
    map (null where the volume is -1 or less)."""
    rows = (cells.join(features.select("outlet_id", "avg_monthly_volume"), "outlet_id")
            .join(censor.select("outlet_id", "is_censored"), "outlet_id")
            .join(forecast.select("outlet_id", "maximum_monthly_liters"), "outlet_id"))
    summed = rows.groupBy("lat_bin", "lon_bin").agg(
        F.count("*").alias("outlets"), F.count_if("is_censored").alias("capped_outlets"),
        F.sum("avg_monthly_volume").alias("observed_volume"),
        F.sum("maximum_monthly_liters").alias("estimated_volume"))
    return summed.select("*", (F.col("estimated_volume") - F.col("observed_volume")).alias("hidden_volume"),
                         F.when(F.col("observed_volume") > -1, F.log1p("observed_volume")).alias("log_observed"),
                         F.when(F.col("estimated_volume") > -1, F.log1p("estimated_volume")).alias("log_estimated"))
