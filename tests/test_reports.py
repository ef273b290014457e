"""Dashboard reports on small tables built here, with ties, missing scores and repeated rows."""

import datetime as dt

import pytest

from panelcast.operators import forecasts as fc

PERF = "store long, run_id long, model string, horizon int, value double, n_features int, train_time double"
RUNS = [(1, " lasso", 3, 10.0), (2, "GBM", 70, 20.0), (3, "ARIMAX", None, 30.0)]
WEIGHTS = [(1, None, "(Intercept)", 9.0), (1, None, "lag1", -2.0), (1, None, "lag1", -2.0), (1, None, "cpi", 0.0),
           (1, None, "ma4", 0.5), (2, None, "lag1", 30.0), (2, None, "cpi", 10.0), (2, None, "ma8", None),
           (3, 1, "cpi", 1.0), (3, 2, "cpi", -3.0), (3, 2, "temperature", 0.5)]


@pytest.fixture(scope="module")
def perf(spark):
    return spark.createDataFrame([
        (1, 1, "Lasso", 1, 0.1, 3, 10.0), (1, 1, "Lasso", 4, 0.3, 3, 10.0), (1, 2, "GBM", 1, 0.2, 70, 20.0),
        (1, 3, "ARIMA", 1, None, 0, 5.0), (2, 1, "Lasso", 1, None, None, 10.0), (2, 2, "GBM", 1, 0.25, 70, 20.0)], PERF)


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(RUNS, "run_id long, model string, n_features int, train_seconds double")


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(WEIGHTS, "run_id long, store long, feature string, weight double")


def test_best_model_takes_the_first_name_of_a_tie(perf):
    assert {r.store: r.model for r in fc.best_model(perf).collect()} == {1: "GBM", 2: "GBM"}


def test_sparsest_model_ignores_models_without_features(perf):
    assert {r.store: (r.model, r.avg_features) for r in fc.sparsest_model(perf).collect()} == {
        1: ("Lasso", 3.0), 2: ("GBM", 70.0)}


def test_summary_and_slice_are_in_percent(perf):
    rows = [(r.store, r.model, r.wape_pct) for r in fc.model_summary(perf).collect()]
    assert rows == [(1, "GBM", 20.0), (1, "Lasso", 20.0), (2, "GBM", 25.0), (1, "ARIMA", None), (2, "Lasso", None)]
    got = fc.performance_slice(perf, 1, 1, ["lasso ", "ARIMA"]).collect()
    assert {(r.model, r.wape_pct) for r in got} == {("Lasso", 10.0), ("ARIMA", None)}


def test_top_features_rank_by_each_model_s_own_score(weights, runs):
    got = {(r.run_id, r.rank): (r.feature, r.score) for r in fc.top_features(weights, runs).collect()}
    assert got == {(1, 1): ("lag1", 2.0), (1, 2): ("ma4", 0.5), (1, 3): ("cpi", 0.0), (2, 1): ("lag1", 30.0),
                   (2, 2): ("cpi", 10.0), (3, 1): ("cpi", 2.0), (3, 2): ("temperature", 0.5)}


def test_combined_importance_rescales_gains_only(weights):
    got = {(r.model, r.feature): (r.coefficient, r.importance) for r in fc.combine_importance(weights, 1, 2).collect()}
    assert got == {("Lasso", "lag1"): (-2.0, None), ("Lasso", "cpi"): (0.0, None), ("Lasso", "ma4"): (0.5, None),
                   ("GBM", "lag1"): (None, 0.75), ("GBM", "cpi"): (None, 0.25), ("GBM", "ma8"): (None, None)}


def test_consensus_counts_runs_that_select_a_feature(weights, runs):
    got = {r.feature: (r.n_selected, r.n_models, r.selected_runs)
           for r in fc.feature_selection_consensus(weights, runs).collect()}
    assert got == {"cpi": (2, 2, [2, 3]), "lag1": (2, 2, [1, 2]), "ma4": (1, 1, [1]), "temperature": (1, 1, [3])}


def test_stored_coefficients_score_rows(spark, weights):
    design = spark.createDataFrame([(1, dt.date(2012, 1, 6), 1.0, 5.0, 4.0)],
                                   "store long, date date, lag1 double, cpi double, ma4 double")
    assert fc.lasso_predict(design, weights, 1).first().yhat == 9.0 - 2.0 + 2.0


def test_overlay_keeps_the_whole_history(spark):
    first, second = dt.date(2012, 1, 6), dt.date(2012, 1, 13)
    panel = spark.createDataFrame([(1, first, 10.0), (1, second, 20.0), (2, second, 5.0)],
                                  "store long, date date, weekly_sales double")
    grid = spark.createDataFrame([(1, 6, second, 12, 21.0, 19.0, 22.0), (1, 6, second, 4, 0.0, 0.0, 0.0),
                                  (1, 7, second, 12, 0.0, 0.0, 0.0)],
                                 "store long, run_id long, target_date date, display_horizon int, pred double, "
                                 "lower double, upper double")
    got = {tuple(r) for r in fc.forecast_overlay(panel, grid, 1, 6, 12).collect()}
    assert got == {(1, first, 10.0, None, None, None), (1, second, 20.0, 21.0, 19.0, 22.0)}
