"""Forecast accuracy and dashboard jobs over the forecast, run and weight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import forecasts as fc
from panelcast.operators import design as dm
from panelcast.plans.ingest import clean_panel, feature_table
from panelcast.session import scratch_path, stored
from panelcast.sources import tables


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.join_actuals(tables.read_table(spark, data_dir, "model_forecasts"),
                           clean_panel(spark, data_dir))


def join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir)


def wape(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.wape(_joined(spark, data_dir))


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.mse(_joined(spark, data_dir))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.accuracy_by_horizon(_joined(spark, data_dir))


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_band(_joined(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """80% prediction intervals of every forecast, from errors known when it was issued.

    The intervals and the share of them that held, per run and horizon, are
    written below ``out_dir`` (a new folder).
    """
    out_dir = out_dir or scratch_path(spark, "intervals")
    rows = fc.forecast_intervals(stored(_joined(spark, data_dir), "actuals"),
                                 tables.read_table(spark, data_dir, "model_forecasts"), _runs(spark, data_dir))
    rows.write.parquet(f"{out_dir}/intervals")
    written = spark.read.parquet(f"{out_dir}/intervals")
    fc.interval_coverage(written).write.parquet(f"{out_dir}/coverage")
    return written


def _runs(spark, data_dir):
    return tables.read_table(spark, data_dir, "model_runs")


def _weights(spark, data_dir):
    return tables.read_table(spark, data_dir, "feature_weights")


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_panel(spark, data_dir)
    joined = fc.join_actuals(tables.read_table(spark, data_dir, "model_forecasts"), panel)
    return fc.forecast_grid(joined, _runs(spark, data_dir), panel)


def forecast_overlay(spark: SparkSession, data_dir: str, store: int = 1, run_id: int = 1006,
                     horizon: int = 12) -> DataFrame:
    panel = clean_panel(spark, data_dir)
    joined = fc.join_actuals(tables.read_table(spark, data_dir, "model_forecasts"), panel)
    grid = fc.forecast_grid(joined, _runs(spark, data_dir), panel)
    return fc.forecast_overlay(panel, grid, store, run_id, horizon)


def performance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.performance_grid(_joined(spark, data_dir), _runs(spark, data_dir))


def performance_slice(spark: SparkSession, data_dir: str, store: int = 1, horizon: int = 4,
                      models=fc.MODEL_LABELS) -> DataFrame:
    return fc.performance_slice(performance_grid(spark, data_dir), store, horizon, models)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.model_summary(performance_grid(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.best_model(performance_grid(spark, data_dir))


def sparsest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.sparsest_model(performance_grid(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.top_features(_weights(spark, data_dir), _runs(spark, data_dir))


def combine_importance(spark: SparkSession, data_dir: str, lasso_run: int = 1003,
                       gbm_run: int = 1004) -> DataFrame:
    return fc.combine_importance(_weights(spark, data_dir), lasso_run, gbm_run)


def arimax_importance(spark: SparkSession, data_dir: str, run_id: int = 1009) -> DataFrame:
    return fc.arimax_importance(_weights(spark, data_dir), run_id)


def feature_selection_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.feature_selection_consensus(_weights(spark, data_dir), _runs(spark, data_dir))


def stack_results(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_panel(spark, data_dir)
    joined = fc.join_actuals(tables.read_table(spark, data_dir, "model_forecasts"), panel)
    return fc.stack_results(panel, joined, _runs(spark, data_dir))


def lasso_predict(spark: SparkSession, data_dir: str, run_id: int = 1003) -> DataFrame:
    wide = dm.design_wide(feature_table(spark, data_dir), "full")
    return fc.lasso_predict(wide, _weights(spark, data_dir), run_id, dm.feature_names("full"))


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the six dashboard tables and publish them atomically.

    The tables form a new version that goes live once all are written, so
    readers see all old or all new tables.
    """
    out_dir = out_dir or scratch_path(spark, "dashboard")
    panel = clean_panel(spark, data_dir).checkpoint(eager=True)
    joined = fc.join_actuals(tables.read_table(spark, data_dir, "model_forecasts"), panel)
    joined = joined.checkpoint(eager=True)
    runs, weights = _runs(spark, data_dir), _weights(spark, data_dir)
    perf = fc.performance_grid(joined, runs).checkpoint(eager=True)
    built = {
        "performance_grid": perf,
        "forecast_grid": fc.forecast_grid(joined, runs, panel),
        "model_summary": fc.model_summary(perf),
        "best_model": fc.best_model(perf),
        "sparsest_model": fc.sparsest_model(perf),
        "combine_importance": fc.combine_importance(weights),
    }
    from panelcast.plans.publish import publish_tables
    counts = publish_tables(spark, out_dir, built)
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")
