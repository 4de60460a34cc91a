"""Ready-to-run jobs: one function per result table, each taking a Spark
session and the folder that holds the six source tables.

These are what a scheduler or a notebook calls. Each builds a
:class:`DemandPlan` over the folder and returns the result DataFrame
lazily; jobs whose result is a write (landing, quarantine, export, the
layered refresh) write and return what they wrote. Their tables lie in the bronze,
silver and gold folders below :func:`layer_root`, which depends on the source files
alone: later jobs find them there with :func:`written_table`, and a rerun replaces
them, also what a stopped run left.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import cut_lineage
from capsight.operators import (clusters, features, grid, history, model, outlets, profile, quality,
                                reconcile, restatement, series, spatial)
from capsight.operators.master import duplicate_ids
from capsight.operators.model import fit_report
from capsight.operators.nearest import unserved_places
from capsight.plans.backtest import backtest_summary, forecast_backtest
from capsight.plans.demand import DemandPlan
from capsight.plans.medallion import medallion_refresh
from capsight.plans.report import MEASURES, eda_profile
from capsight.session import content_stamp, join, shared_root
from capsight.sources.export import export_predictions, validate_output
from capsight.sources.ingest import bronze_ingest, csv_landing
from capsight.sources.poi import poi_extract, read_poi_json
from capsight.sources.tables import read_layer, write_layer
from capsight.streaming import quarantine as squarantine
from capsight.streaming import rollup as srollup

log = logging.getLogger(__name__)


def _plan(spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS) -> DemandPlan:
    return DemandPlan(spark, source_dir, settings)


def layer_root(spark: SparkSession, source: str) -> str:
    """The folder of the tables written from one source folder, for as long as its
    files stay the same."""
    return join(shared_root(spark), f"layers-{content_stamp(spark, source)}")


def written_table(spark: SparkSession, source: str, layer: str, name: str) -> DataFrame:
    """A table that an earlier job wrote from the same source files."""
    return read_layer(spark, layer_root(spark, source), layer, name)


# landing and cleaning ----------------------------------------------------

def land_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lands the six sources as bronze Parquet; (table_name, row_count)."""
    return bronze_ingest(spark, source_dir, join(layer_root(spark, source_dir), "bronze"))


def land_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Lands headed CSV exports as bronze Parquet. Returns a row for each column of
    each landed table: its rows, nulls and distinct values."""
    return csv_landing(spark, csv_dir, join(layer_root(spark, csv_dir), "bronze"))


def quarantine_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale line with its failure reason. Writes the silver clean
    table, the rejects by reason and the metrics row of the run.

    The source is read once for each of the two tables. The metrics are counted
    while the clean table is written, and the result reads what was written."""
    tagged, root, counted = _plan(spark, source_dir).tagged, layer_root(spark, source_dir), Observation()
    clean, _ = quality.split(tagged.observe(counted, *quality.failure_counts()))
    _, rejected = quality.split(tagged)
    kept = write_layer(clean, root, "silver", "transactions_clean")
    failed = write_layer(rejected, root, "silver", "transactions_rejected", ["failure_reason"])
    counts = spark.createDataFrame(
        [counted.get], "raw_rows long, clean_rows long, null_failures long, negative_failures long")
    quality.with_clean_ratio(counts).withColumn("run_at", F.current_timestamp()) \
        .write.mode("append").parquet(run_log(spark))
    return (spark.read.schema(clean.schema).parquet(kept)
            .withColumn("failure_reason", F.lit(None).cast("string"))
            .unionByName(spark.read.schema(tagged.schema).parquet(failed)))


def cleaning_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of quality metrics; appended to a run log table as well."""
    m = cut_lineage(quality.dq_metrics(_plan(spark, source_dir).tagged))
    m.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(run_log(spark))
    return m


def run_log(spark: SparkSession) -> str:
    """The table to which every cleaning run adds its row of metrics."""
    return join(shared_root(spark), "dq_run_log")


def _stored(spark: SparkSession, source: str, df: DataFrame, name: str, layer: str = "gold") -> DataFrame:
    """Write a table for later jobs to read, and return the written rows."""
    return spark.read.schema(df.schema).parquet(write_layer(df, layer_root(spark, source), layer, name))


def points_of_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the points-of-interest table."""
    return _stored(spark, source_dir, _plan(spark, source_dir).pois, "points_of_interest")


def points_from_extracts(spark: SparkSession, extracts: str) -> DataFrame:
    """The same table from stored JSON map extracts, one document a file."""
    return _stored(spark, extracts, poi_extract(read_poi_json(spark, extracts)), "points_of_interest")


def poi_counts_near_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the spatial features table."""
    return _stored(spark, source_dir, _plan(spark, source_dir).poi_counts, "spatial_features")


def outlet_master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the outlet master; duplicate ids are logged."""
    gold = _stored(spark, source_dir, _plan(spark, source_dir).gold, "master_training_data")
    if twice := duplicate_ids(gold).count():
        log.warning("the outlet master has %d duplicate outlet ids", twice)
    return gold


def grid_features_of_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the cell table and the outlet table, and returns the latter."""
    plan = _plan(spark, source_dir)
    _stored(spark, source_dir, plan.fields, "grid_cells")
    return _stored(spark, source_dir, plan.grid_features, "outlet_grid_features")


def reconciled_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the clean, rejected and master tables, and compares them with the sale
    lines: no line or litre may be lost or doubled. Differences are logged."""
    plan = _plan(spark, source_dir)
    quarantine_lines(spark, source_dir)
    outlet_master_table(spark, source_dir)
    clean, master = (written_table(spark, source_dir, *t) for t in (
        ("silver", "transactions_clean"), ("gold", "master_training_data")))
    rejected = spark.read.schema(plan.tagged.schema).parquet(
        join(layer_root(spark, source_dir), "silver", "transactions_rejected"))
    found = cut_lineage(reconcile.layer_reconciliation(plan.tagged, plan.master_raw, clean, rejected, master))
    for row in filter(reconcile.differing, found.collect()):
        log.warning("written tables differ from the sale lines: %s", row.asDict())
    return found


# sales over time -------------------------------------------------------------

def restated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlet-month volumes without double postings and unit slips. What was left
    out or corrected is written to a table of its own, with the reason."""
    posted = restatement.postings(_plan(spark, source_dir).lines)
    _stored(spark, source_dir, restatement.set_aside(posted), "postings_set_aside", "silver")
    return restatement.restated_months(posted)


def late_line_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.month_completeness(_plan(spark, source_dir).lines)


def holiday_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return history.holiday_month_factor(quality.clean_lines(plan.lines), plan.source("holiday_list"))


def interrupted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.sales_interruptions(_plan(spark, source_dir).lines)


def sales_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return history.segment_sales_history(plan.lines, plan.master_raw)


def season_labels_tested(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return restatement.season_label_effect(
        restatement.deliveries(restatement.postings(plan.lines)), plan.seasonality)


# forecast ------------------------------------------------------------------

def january_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the predictions and the fit report, and returns the former."""
    plan = _plan(spark, source_dir)
    _stored(spark, source_dir, fit_report(plan.fit), "fit_report")
    return _stored(spark, source_dir, plan.forecast, "predictions")


def export_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the forecast as headed CSV and returns the output checks."""
    plan = _plan(spark, source_dir)
    path = export_predictions(plan.forecast, join(layer_root(spark, source_dir), "gold", "predictions.csv"))
    written = spark.read.option("header", "true").schema(
        "outlet_id bigint, maximum_monthly_liters double").csv(path)
    expected = plan.master_raw.select("outlet_id").distinct().agg(F.count(F.lit(1)))
    return validate_output(written, expected)


def tested_forecast(spark: SparkSession, source_dir: str, year: int = 2025, month: int = 1) -> DataFrame:
    """The estimate for a past month beside what was really sold. A summary for
    capped and uncapped outlets is written to a table of its own."""
    tested = _stored(spark, source_dir, forecast_backtest(spark, source_dir, year, month), "forecast_backtest")
    _stored(spark, source_dir, backtest_summary(tested), "forecast_backtest_summary")
    return tested


def supply_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Litres each distributor would have to deliver if all estimates came true."""
    plan = _plan(spark, source_dir)
    delivered = restatement.deliveries(restatement.postings(plan.lines))
    return restatement.distributor_supply_plan(delivered, plan.forecast)


def layered_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes all layers. The folder depends on the source files alone, so a
    stopped run is resumed and changed sources start a new one."""
    return medallion_refresh(spark, source_dir, join(
        shared_root(spark), f"medallion-{content_stamp(spark, source_dir)}"))


def exploratory_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return eda_profile(_plan(spark, source_dir))


# streaming -----------------------------------------------------------------

def streaming_quarantine(spark: SparkSession, arrivals_dir: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantines every sale-line file that has arrived in ``arrivals_dir``
    (resuming from the checkpoint under ``root``), then returns everything
    the clean and rejected sinks hold."""
    q = squarantine.start_quarantine(
        spark, arrivals_dir, join(root, "sink"), join(root, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return squarantine.read_quarantine(spark, join(root, "sink"))


def streaming_rollup(spark: SparkSession, arrivals_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Rolls every sale-line file that has arrived in ``arrivals_dir`` into
    the outlet-month table under ``root`` (resuming from its checkpoint),
    then returns the current outlet-month totals."""
    q = srollup.start_rollup(
        spark, arrivals_dir, join(root, "table"), join(root, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return srollup.current_totals(spark, join(root, "table"))


# cleaning details ----------------------------------------------------------

def repaired_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).repaired


def valid_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).valid


def coordinate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlets.gps_audit(_plan(spark, source_dir).coords)


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).categories


# The three jobs below produce one per-outlet aggregate each, so they take a
# single aggregation over the lines; a plan that needs all three (the master,
# the feature matrix) builds them from one shared line summary instead.

def clean_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.outlet_totals(_plan(spark, source_dir).lines)


def outlet_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_rollup(_plan(spark, source_dir).lines)


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_trend(_plan(spark, source_dir).lines)


def series_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).series_features.select(*series.SERIES_STATS)


def flat_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).series_features.select("outlet_id", "flatline_flag")


def round_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).series_features.select("outlet_id", "round_number_flag")


def capped_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).series_features.select(
        "outlet_id", "flatline_flag", "round_number_flag", "censoring_signal")


def target_month_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).series_features.select("outlet_id", "month_factor")


def main_distributor(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.primary_distributor(_plan(spark, source_dir).lines)


def distributor_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.distributor_season_factor(_plan(spark, source_dir).seasonality)


def modelling_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the feature table that the model reads."""
    return _stored(spark, source_dir, _plan(spark, source_dir).features, "feature_matrix")


def capped_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).censor


def capped_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return features.censoring_summary(plan.features, plan.censor)


def nearest_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).peers


def peer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).ceiling


def size_type_frontier(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).frontier.drop("max_coolers")


def frontier_move(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).uplift


def regression_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).regression


def regression_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fit_report(_plan(spark, source_dir).fit)


def regression_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.feature_importance(_plan(spark, source_dir).fit, spark)


def forecast_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return profile.estimate_stats({
        "estimate": plan.forecast.select("maximum_monthly_liters"),
        "regression": plan.regression.select("regression_estimate"),
        "frontier": plan.uplift.select("frontier_uplift"),
        "peer": plan.ceiling.select("peer_p90"),
    })


def forecast_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return profile.uplift_diagnostics(plan.forecast, plan.features, plan.censor)


def uplift_histogram(spark: SparkSession, source_dir: str, bins: int = 100) -> DataFrame:
    """Equal-width histogram of the uplift ratio clipped to [0, 5], all bins
    listed: how far estimates move above the average month, outlet by outlet."""
    plan = _plan(spark, source_dir)
    ratios = profile.uplift_diagnostics(plan.forecast, plan.features, plan.censor)
    return profile.histogram(ratios, "uplift_clipped", bins)


def forecast_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return profile.summary_by_size(plan.forecast, plan.features)


# spatial and grid ----------------------------------------------------------

def projected_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.outlet_utm_coordinates(_plan(spark, source_dir).valid)


def poi_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).pairs


def grid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).cells


def grid_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).fields


def grid_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).laplacian


def grid_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).footprint


def grid_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).pressure


def grid_cell_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return grid.cell_stats(plan.cells, plan.gold)


def hidden_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed and estimated monthly volume of each grid cell, and the gap."""
    plan = _plan(spark, source_dir)
    return grid.hidden_demand_map(plan.cells, plan.features, plan.censor, plan.forecast)


def unserved_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid cells with points of interest that no outlet serves."""
    plan = _plan(spark, source_dir)
    return unserved_places(plan.pois, plan.valid, plan.settings)


def grid_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return grid.grid_summary(plan.fields, plan.laplacian)


def outlet_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).clusters


def clusters_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return clusters.cluster_profile(plan.clusters, plan.gold)


# profiling -----------------------------------------------------------------

def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_profile(_plan(spark, source_dir).sources())


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return profile.describe_numeric({"transaction_lines": plan.lines,
                                     "outlet_master": plan.master_raw,
                                     "outlet_coordinates": plan.coords})


def pressure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the demand pressure
    and of its change from each cell's own demand, over the covered cells:
    how strongly demand spreads into the coverage area around the outlets."""
    pressure = _plan(spark, source_dir).pressure
    return profile.describe_numeric(
        {"demand_pressure": pressure.select("demand_pressure", "pressure_change")})


def volume_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    values = (plan.gold.select("outlet_id", "total_historic_volume")
              .join(plan.categories.select("outlet_id", "outlet_type"), "outlet_id"))
    return profile.box_stats(values, "outlet_type", "total_historic_volume")


def volume_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box statistics of the historic volume for each outlet size."""
    plan = _plan(spark, source_dir)
    values = (plan.gold.select("outlet_id", "total_historic_volume")
              .join(plan.categories.select("outlet_id", "outlet_size"), "outlet_id"))
    return profile.box_stats(values, "outlet_size", "total_historic_volume")


def volume_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box statistics of the historic volume for each spatial cluster."""
    plan = _plan(spark, source_dir)
    values = (plan.gold.select("outlet_id", "total_historic_volume")
              .join(plan.clusters.select("outlet_id", "spatial_cluster"), "outlet_id"))
    return profile.box_stats(values, "spatial_cluster", "total_historic_volume")


def volume_histogram(spark: SparkSession, source_dir: str, bins: int = 80) -> DataFrame:
    return profile.histogram(_plan(spark, source_dir).gold, "total_historic_volume", bins)


def master_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.correlation_matrix(_plan(spark, source_dir).gold, MEASURES)


def common_poi_types(spark: SparkSession, source_dir: str, k: int = 12) -> DataFrame:
    plan = _plan(spark, source_dir)
    return profile.top_poi_categories(plan.nearby, plan.master_raw, k)


def outlet_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.category_counts(_plan(spark, source_dir).categories)


def text_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.low_cardinality_profile(_plan(spark, source_dir).sources())


def outlet_map(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return profile.map_layer(plan.valid, plan.gold)


def observed_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlets on the map with the logarithm of their average month."""
    plan = _plan(spark, source_dir)
    return profile.map_layer(plan.valid, plan.features, "avg_monthly_volume", "log_observed")


def forecast_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlets on the map with the logarithm of their estimated month."""
    plan = _plan(spark, source_dir)
    return profile.map_layer(plan.valid, plan.forecast, "maximum_monthly_liters", "log_estimated")


def master_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return profile.table_preview(_plan(spark, source_dir).master_raw, n)

