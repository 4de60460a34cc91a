"""The outlet-demand plan: every derived table of one source folder.

A :class:`DemandPlan` reads the six source tables once and builds each
derived DataFrame on first use, so a caller asking for the forecast and its
diagnostics shares one feature matrix, one peer search and one model fit.
Tables that many later steps read (the feature matrix, the peer table) are
checkpointed to the shared checkpoint folder, which cuts their lineage and
lets a lost executor be recovered from files instead of a recomputation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from capsight.config import DEFAULTS, Settings
from capsight.functions.columns import cut_lineage
from capsight.operators import (clusters, features, frontier, grid, master, model, outlets,
                                peers, quality, series, spatial)
from capsight.schemas import SOURCE_NAMES
from capsight.session import content_stamp, shared_root
from capsight.sources.poi import poi_extract
from capsight.sources.tables import read_source


class DemandPlan:
    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
                 use_grid: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings
        self.use_grid = use_grid
        self.pinned = False
        shared_root(spark)

    def use(self, name: str, df: DataFrame) -> "DemandPlan":
        """Pins a derived table to a given DataFrame, e.g. one read back from
        storage, so later steps build on it instead of recomputing it."""
        self.__dict__[name] = df
        self.pinned = True
        return self

    # sources -------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.source("transaction_lines")

    @cached_property
    def master_raw(self) -> DataFrame:
        return self.source("outlet_master")

    @cached_property
    def coords(self) -> DataFrame:
        return self.source("outlet_coordinates")

    @cached_property
    def seasonality(self) -> DataFrame:
        return self.source("distributor_seasonality")

    @cached_property
    def elements(self) -> DataFrame:
        return self.source("poi_elements")

    def sources(self) -> dict[str, DataFrame]:
        return {name: self.source(name) for name in SOURCE_NAMES}

    # cleaning ------------------------------------------------------------
    @cached_property
    def tagged(self) -> DataFrame:
        return quality.tag_failures(self.lines, self.settings.min_volume)

    @cached_property
    def line_sums(self) -> DataFrame:
        """The one pass over the sale lines that every per-outlet aggregate
        of the plan reads, checkpointed by the first step that needs it. It is
        not left in storage, where a later plan over changed lines would find
        it."""
        return cut_lineage(series.line_summary(self.lines, self.settings))

    @cached_property
    def monthly(self) -> DataFrame:
        return series.rollup_months(self.line_sums)

    @cached_property
    def totals(self) -> DataFrame:
        return series.totals_from_summary(self.line_sums)

    @cached_property
    def primary(self) -> DataFrame:
        return series.primary_from_summary(self.line_sums)

    @cached_property
    def series_features(self) -> DataFrame:
        return series.outlet_series_features(self.monthly, self.settings)

    @cached_property
    def categories(self) -> DataFrame:
        return outlets.outlet_categories_clean(self.master_raw)

    @cached_property
    def repaired(self) -> DataFrame:
        return outlets.coordinate_repair(self.master_raw, self.coords, self.settings)

    @cached_property
    def valid(self) -> DataFrame:
        return cut_lineage(outlets.coordinate_valid_box(self.master_raw, self.coords, self.settings))

    # spatial -------------------------------------------------------------
    @cached_property
    def pois(self) -> DataFrame:
        return poi_extract(self.elements, self.settings)

    @cached_property
    def pairs(self) -> DataFrame:
        return spatial.outlet_poi_pairs(self.coords, self.pois, self.settings)

    @cached_property
    def nearby(self) -> DataFrame:
        return cut_lineage(spatial.nearby_types(self.coords, self.pois, self.settings))

    @cached_property
    def poi_counts(self) -> DataFrame:
        return spatial.outlet_poi_counts(self.nearby, self.settings)

    @cached_property
    def gold(self) -> DataFrame:
        return master.gold_master(self.master_raw, self.totals, self.poi_counts, self.settings)

    # grid ----------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        return grid.outlet_grid_cells(self.valid, self.settings)

    @cached_property
    def fields(self) -> DataFrame:
        return cut_lineage(grid.cell_fields(self.cells, self.gold))

    @cached_property
    def laplacian(self) -> DataFrame:
        return grid.grid_laplacian(self.fields, self.settings)

    @cached_property
    def footprint(self) -> DataFrame:
        return grid.grid_footprint(self.cells, self.settings)

    @cached_property
    def pressure(self) -> DataFrame:
        return grid.demand_pressure(self.fields, self.settings)

    @cached_property
    def grid_features(self) -> DataFrame:
        return grid.outlet_grid_features(self.valid, self.cells, self.fields, self.laplacian,
                                         self.pressure)

    @cached_property
    def clusters(self) -> DataFrame:
        return clusters.spatial_clusters(self.valid, self.settings)

    # model inputs --------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        fm = features.feature_matrix(self.master_raw, self.coords, self.series_features,
                                     self.primary, self.seasonality, self.poi_counts,
                                     self.settings)
        return cut_lineage(fm)

    @cached_property
    def censor(self) -> DataFrame:
        return features.censoring_threshold(self.features, self.settings)

    @cached_property
    def peer_lists(self) -> DataFrame:
        return peers.peer_lists(self.features, self.settings)

    @cached_property
    def peers(self) -> DataFrame:
        return peers.knn_peers(self.features, self.peer_lists, self.settings)

    @cached_property
    def ceiling(self) -> DataFrame:
        return peers.peer_ceiling(self.features, self.peer_lists, self.settings)

    @cached_property
    def frontier(self) -> DataFrame:
        return frontier.group_frontier(self.features, self.settings)

    @cached_property
    def uplift(self) -> DataFrame:
        return frontier.frontier_uplift(self.features, self.censor, self.frontier, self.settings)

    # model ---------------------------------------------------------------
    @cached_property
    def fit(self) -> model.FittedRegression:
        # A plan with pinned tables isn't told by its source files, so its fit is
        # its own.
        key = (self.spark.sparkContext.applicationId, content_stamp(self.spark, self.source_dir),
               self.settings, self.use_grid)
        if not self.pinned and key in _FITS:
            return _FITS[key]
        table, cols = model.model_table(self.features, self.censor,
                                        self.grid_features if self.use_grid else None)
        fit = model.fit_regression(cut_lineage(table), cols, self.settings)
        if not self.pinned:
            _FITS.clear()
            _FITS[key] = fit
        return fit

    @cached_property
    def regression(self) -> DataFrame:
        return model.predict(self.fit).select("outlet_id", "regression_estimate")

    @cached_property
    def forecast(self) -> DataFrame:
        est = model.blend_estimate(self.features, self.regression, self.uplift, self.ceiling,
                                   self.settings)
        return cut_lineage(est)


# The last fitted model, shared by the queries that read the same source files.
_FITS: dict = {}
