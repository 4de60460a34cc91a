"""Each query that has reference SQL returns the same rows as the SQL, on
the regular tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from capsight.oracles import oracle_queries
from capsight.plans import jobs
from result_rows import assert_same_rows, duckdb_result

JOBS = {
    "silver_quarantine": jobs.quarantine_lines,
    "dq_metrics": jobs.cleaning_metrics,
    "monthly_rollup": jobs.outlet_months,
    "monthly_trend": jobs.sales_trend,
    "outlet_totals": jobs.clean_totals,
    "outlet_categories_clean": jobs.clean_categories,
    "coordinate_repair": jobs.repaired_coordinates,
    "coordinate_valid_box": jobs.valid_coordinates,
    "gps_audit": jobs.coordinate_audit,
    "poi_extract": jobs.points_of_interest,
    "outlet_utm_coordinates": jobs.projected_outlets,
    "outlet_poi_pairs": jobs.poi_pairs,
    "outlet_poi_counts": jobs.poi_counts_near_outlets,
    "gold_master": jobs.outlet_master_table,
    "primary_distributor": jobs.main_distributor,
    "distributor_season_factor": jobs.distributor_factor,
    "outlet_series_stats": jobs.series_stats,
    "flatline_flag": jobs.flat_series,
    "round_number_flag": jobs.round_numbers,
    "censoring_signal": jobs.capped_signal,
    "month_seasonality": jobs.target_month_factor,
    "feature_matrix": jobs.modelling_table,
    "censoring_threshold": jobs.capped_threshold,
    "censoring_summary": jobs.capped_summary,
    "outlet_grid_cells": jobs.grid_cells,
    "cell_fields": jobs.grid_fields,
    "grid_laplacian": jobs.grid_contrast,
    "grid_footprint": jobs.grid_coverage,
    "demand_pressure": jobs.grid_pressure,
    "cell_stats": jobs.grid_cell_stats,
    "grid_summary": jobs.grid_overview,
    "outlet_grid_features": jobs.grid_features_of_outlets,
    "group_frontier": jobs.size_type_frontier,
    "frontier_uplift": jobs.frontier_move,
    "knn_peers": jobs.nearest_peers,
    "peer_ceiling": jobs.peer_benchmark,
    "category_counts": jobs.outlet_category_counts,
    "table_preview": jobs.master_preview,
    "top_poi_categories": jobs.common_poi_types,
    "map_layer": jobs.outlet_map,
    "volume_histogram": jobs.volume_histogram,
    "box_stats": jobs.volume_by_type,
    "describe_numeric": jobs.numeric_summary,
    "pressure_stats": jobs.pressure_summary,
    "correlation_matrix": jobs.master_correlations,
    "low_cardinality_profile": jobs.text_column_profile,
    "table_profile": jobs.source_profile,
    "bronze_ingest": jobs.land_bronze,
    "sales_restatement": jobs.restated_sales,
    "month_completeness": jobs.late_line_shares,
    "holiday_month_factor": jobs.holiday_shares,
    "sales_interruptions": jobs.interrupted_sales,
    "segment_sales_history": jobs.sales_by_segment,
    "season_label_effect": jobs.season_labels_tested,
    "unserved_places": jobs.unserved_cells,
    "layer_reconciliation": jobs.reconciled_layers,
}

# The SQL projects by a different series than the library; both agree to
# well under a millimetre inside the zone.
ABS_TOLERANCE = {"outlet_utm_coordinates": 1e-3, "outlet_poi_pairs": 1e-3}

ORDERED = {"monthly_trend"}

SQL = oracle_queries()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = JOBS[name](spark, path)
    cols, expected = duckdb_result(path, SQL[name])
    assert_same_rows(df.collect(), df.columns, expected, cols, ordered=name in ORDERED,
                     abs_=ABS_TOLERANCE.get(name, 1e-6))
