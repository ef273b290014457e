"""Queries whose result SQL can state return exactly what their SQL returns,
on the smallest tables and on the copy with nulls, repeated rows and
repeated keys."""

import os

import pytest

from conftest import assert_same_rows, duckdb_rows
from panelcast.operators import explore as ex
from panelcast.operators import forecasts as fc
from panelcast.operators import panel as pnl
from panelcast.plans import backtest, dashboard, explore, ingest

CASES = {
    "load_store_weeks": (ingest.load_store_weeks, pnl.LOAD_STORE_WEEKS_SQL),
    "merge_store_weeks": (ingest.merge_store_weeks, pnl.LOAD_STORE_WEEKS_SQL),
    "reconcile_feed_batches": (ingest.reconcile_feed_batches, pnl.RECONCILE_FEED_BATCHES_SQL),
    "duplicate_keys": (ingest.duplicate_keys, pnl.DUPLICATE_KEYS_SQL),
    "quarantine_store_weeks": (ingest.quarantine_store_weeks, pnl.FAULTY_ROWS_SQL),
    "gap_check": (ingest.gap_check, ex.GAP_CHECK_SQL),
    "panel_shape": (explore.panel_shape, ex.PANEL_SHAPE_SQL),
    "missing_counts": (explore.missing_counts, ex.MISSING_COUNTS_SQL),
    "numeric_ranges": (explore.numeric_ranges, ex.NUMERIC_RANGES_SQL),
    "distinct_counts": (explore.distinct_counts, ex.DISTINCT_COUNTS_SQL),
    "numeric_summary": (explore.numeric_summary, ex.NUMERIC_SUMMARY_SQL),
    "value_counts": (explore.value_counts, ex.VALUE_COUNTS_SQL),
    "distinct_keys": (explore.distinct_keys, ex.DISTINCT_KEYS_SQL),
    "total_sales_by_date": (explore.total_sales_by_date, ex.TOTAL_SALES_BY_DATE_SQL),
    "holiday_sales_by_date": (explore.holiday_sales_by_date, ex.HOLIDAY_SALES_BY_DATE_SQL),
    "holiday_summary": (explore.holiday_summary, ex.HOLIDAY_SUMMARY_SQL),
    "store_summary": (explore.store_summary, ex.STORE_SUMMARY_SQL),
    "store_sales_by_date": (explore.store_sales_by_date, ex.STORE_SALES_BY_DATE_SQL),
    "holiday_year_crosstab": (explore.holiday_year_crosstab, ex.HOLIDAY_YEAR_CROSSTAB_SQL),
    "unpivot_metrics": (explore.unpivot_metrics, ex.UNPIVOT_METRICS_SQL),
    "top_stores": (explore.top_stores, ex.TOP_STORES_SQL),
    "sort_panel": (explore.sort_panel, ex.SORT_PANEL_SQL),
    "split_by_rows": (backtest.split_by_rows, ex.SPLIT_BY_ROWS_SQL),
    "split_by_days": (backtest.split_by_days, ex.SPLIT_BY_DAYS_SQL),
    "join_actuals": (dashboard.join_actuals, fc.JOIN_ACTUALS_SQL),
    "wape": (dashboard.wape, fc.WAPE_SQL),
    "mse": (dashboard.mse, fc.MSE_SQL),
    "forecast_accuracy_by_horizon": (dashboard.forecast_accuracy_by_horizon,
                                     fc.FORECAST_ACCURACY_BY_HORIZON_SQL),
    "forecast_band": (dashboard.forecast_band, fc.FORECAST_BAND_SQL),
    "forecast_intervals": (dashboard.forecast_intervals, fc.FORECAST_INTERVALS_SQL),
    "forecast_grid": (dashboard.forecast_grid, fc.FORECAST_GRID_SQL),
    "performance_grid": (dashboard.performance_grid, fc.PERFORMANCE_GRID_SQL),
    "stack_results": (dashboard.stack_results, fc.STACK_RESULTS_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_root, name, sf):
    sf_dir = os.path.join(data_root, sf)
    job, sql = CASES[name]
    cols, rows = duckdb_rows(sf_dir, sql)
    assert_same_rows(job(spark, sf_dir), cols, rows)
