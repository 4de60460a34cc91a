"""Boosted-tree regression on uncapped outlets and the blended forecast.

The regression learns an outlet's best month from its attributes on the
outlets that do not look capped, and predicts it for all of them. The
forecast blends that prediction with the group frontier uplift and the peer
ceiling, scales it by the seasonal factors and bounds it by the peer cap
and the observed best month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import round_half_even
from capsight.operators.boosting import BoostedTrees, fit_trees

BASE_FEATURES = ["cooler_count", "n_active_months", "volume_cv", "type_code", "size_code",
                 "distributor_code", "latitude", "longitude",
                 "poi_restaurant_count", "poi_school_count", "poi_hospital_count",
                 "poi_cafe_count", "poi_supermarket_count", "poi_bus_station_count"]
GRID_FEATURES = ["demand_pressure", "cell_demand_a", "cell_density_b", "cell_intensity"]
TARGET = "max_monthly_volume"


@dataclass
class FittedRegression:
    model: BoostedTrees
    features: list
    table: DataFrame          # modelling rows with features, target and threshold
    training_rows: int


def model_table(features: DataFrame, censor: DataFrame,
                grid: DataFrame | None = None) -> tuple[DataFrame, list]:
    """Feature rows with the censoring threshold, plus the grid features
    (0 for outlets without a cell) when a grid table is given."""
    cols = list(BASE_FEATURES)
    table = features.join(censor.select("outlet_id", "censoring_threshold"), "outlet_id")
    if grid is not None:
        g = grid.select("outlet_id", *GRID_FEATURES)
        table = table.join(g, "outlet_id", "left").na.fill(0.0, GRID_FEATURES)
        cols += GRID_FEATURES
    casts = {c: F.col(c).cast("double") for c in cols}
    return table.withColumns(casts), cols


def fit_regression(table: DataFrame, cols: list, settings: Settings = DEFAULTS
                   ) -> FittedRegression:
    """Fits boosted trees to the best month of uncensored outlets."""
    train = table.where(F.col("censoring_threshold").isNull())
    n = train.count()
    if n == 0:
        raise ValueError("no uncensored outlet to train the regression on: every outlet "
                         "looks capped, so there is no uncapped target to learn from")
    return FittedRegression(fit_trees(train, cols, TARGET, n, settings), cols, table, n)


def predict(fit: FittedRegression) -> DataFrame:
    """outlet_id, the raw prediction and regression_estimate (floored at 0)."""
    inputs = fit.table.select("outlet_id", TARGET, "censoring_threshold", *fit.features)
    scored = fit.model.predicted(inputs, fit.features)
    return scored.select("outlet_id", TARGET, "censoring_threshold",
                         F.col("prediction").alias("raw_prediction"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("regression_estimate"))


def fit_report(fit: FittedRegression) -> DataFrame:
    """Training rows and the in-sample coefficient of determination."""
    scored = predict(fit).where(F.col("censoring_threshold").isNull())
    y, p = F.col(TARGET), F.col("raw_prediction")
    sums = scored.agg(F.count(F.lit(1)).alias("training_rows"),
                      F.sum((y - p) * (y - p)).alias("_ss_res"), F.var_pop(y).alias("_var"))
    ss_tot = F.col("_var") * F.col("training_rows")
    return sums.select("training_rows",
                       (F.lit(1.0) - F.try_divide(F.col("_ss_res"), ss_tot)).alias("r2"))


def feature_importance(fit: FittedRegression, spark, top: int = 6) -> DataFrame:
    """The ``top`` features by share of impurity reduction, ties by name."""
    imp = fit.model.importances().tolist()
    rows = sorted(zip(fit.features, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def blend_estimate(features: DataFrame, regression: DataFrame, uplift: DataFrame,
                   ceiling: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The bounded January estimate per outlet, rounded half to even to cents.

    r = weighted blend x month factor x distributor factor; an outlet with no
    sales gets max(r, 1); otherwise max(min(r, peer cap), best month), so the
    observed floor wins over the cap."""
    wr, wf, wp = settings.weights
    y = F.col("max_monthly_volume")
    j = (features.select("outlet_id", "max_monthly_volume", "month_factor", "dist_factor")
         .join(regression.select("outlet_id", "regression_estimate"), "outlet_id", "left")
         .join(uplift.select("outlet_id", "frontier_uplift"), "outlet_id", "left")
         .join(ceiling.select("outlet_id", "peer_p90", "peer_cap"), "outlet_id", "left"))
    r = ((F.lit(wr) * F.col("regression_estimate") + F.lit(wf) * F.col("frontier_uplift")
          + F.lit(wp) * F.col("peer_p90")) * F.col("month_factor") * F.col("dist_factor"))
    est = F.when(y == 0, F.greatest(r, F.lit(1.0))).otherwise(
        F.greatest(F.least(r, F.col("peer_cap")), y))
    return j.select("outlet_id", round_half_even(est, 2).alias("maximum_monthly_liters"))
