"""Small cases with results worked out by hand or by plain NumPy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators import backtest as bt
from panelcast.operators import design, features
from panelcast.plans import backtest as backtest_jobs
from panelcast.plans import lasso as lasso_jobs


def test_calendar_and_seasonal_features(spark):
    days = spark.createDataFrame([(dt.date(2010, 1, 1),), (dt.date(2010, 9, 30),), (dt.date(2012, 10, 1),),
                                  (dt.date(2012, 12, 31),)], "date date")
    got = features.fourier_terms(features.calendar_features(days)).orderBy("date").collect()
    # The first of January 2010 lies in ISO week 53 of 2009, which counts as week 52.
    assert [(r.year, r.month, r.week, r.is_q4) for r in got] == [
        (2010, 1, 53, False), (2010, 9, 39, False), (2012, 10, 40, True), (2012, 12, 1, True)]
    assert (got[0].sin1, got[0].cos1) == pytest.approx((0, 1), abs=1e-12)
    assert (got[1].sin1, got[1].cos1, got[1].sin2, got[1].cos2) == pytest.approx((-1, 0, 0, -1), abs=1e-12)
    assert (got[3].sin2, got[3].cos2) == pytest.approx((math.sin(math.pi / 13), math.cos(math.pi / 13)))


def test_first_four_fifths_of_dates_train(spark):
    # Eleven dates, so eight train; the second store only has the last ones.
    rows = [(1, dt.date(2020, 1, d)) for d in range(1, 12)] + [(2, dt.date(2020, 1, d)) for d in range(8, 12)]
    got = bt.split_by_dates(spark.createDataFrame(rows, "store int, date date")).where("role = 'train'")
    assert sorted((r.store, r.date.day) for r in got.collect()) == [(1, d) for d in range(1, 9)] + [(2, 8)]


def test_design_matrices(spark):
    raw = spark.createDataFrame(
        [(1, dt.date(1970, 1, 3), "Holiday", 50.0, 3.0, 200.0, 7.0), (2, dt.date(1970, 1, 3), "Non-Holiday", 51.0, 3.1, 201.0, 7.1),
         (3, dt.date(1970, 1, 3), "Holiday", None, 3.0, 200.0, 7.0)],
        "store int, date date, holiday_flag string, temperature double, fuel_price double, cpi double, unemployment double")
    got = {(r.store, r.feature): r.value for r in design.design_matrix(raw, "raw").collect()}
    assert got == {(1, "holiday_flag"): 1, (1, "temperature"): 50, (1, "fuel_price"): 3, (1, "cpi"): 200, (1, "unemployment"): 7,
                   (2, "holiday_flag"): 0, (2, "temperature"): 51, (2, "fuel_price"): 3.1, (2, "cpi"): 201, (2, "unemployment"): 7.1}
    full = raw.withColumns({c: F.lit(2.0) for c in design.NUMBERS if c not in raw.columns}).withColumn("is_q4", F.lit(True))
    trees = {(r.store, r.feature): r.value for r in design.design_matrix(full, "gbt").collect()}
    assert len(trees) == 2 * (22 + 2 + 2 + 2) and (trees[1, "(Intercept)"], trees[1, "date"]) == (1, 2)
    assert [trees[s, f"store{level}"] for s in (1, 2) for level in (2, 3)] == [0, 0, 1, 0]
    assert (trees[1, "is_q4TRUE"], trees[2, "holiday_flagHoliday"], trees[2, "lag8"]) == (1, 0, 2)


def test_regressors_that_vary_over_training_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = design.design_wide(backtest_jobs.folds_with_final(spark, data_dir), "arimax", ("fold", "store", "role")).toPandas()
    want = {(fold, store, name) for (fold, store), part in rows[rows["role"] == "train"].groupby(["fold", "store"])
            for name in design.feature_names("arimax") if part[name].nunique() > 1}
    got = backtest_jobs.varying_regressors(spark, data_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_sliding_folds_match_a_worked_calendar():
    plan = bt.calendar_plan(dt.date(2011, 1, 31), dt.date(2012, 5, 31), initial_months=6, sliding=True)
    assert [(f.fold, f.start, f.cut, f.end) for f in plan] == [
        (1, dt.date(2011, 8, 29), dt.date(2012, 2, 29), dt.date(2012, 5, 31)),
        (2, dt.date(2011, 5, 30), dt.date(2011, 11, 30), dt.date(2012, 2, 29)),
        (3, dt.date(2011, 2, 28), dt.date(2011, 8, 31), dt.date(2011, 11, 30))]
    assert [f.start for f in bt.calendar_plan(dt.date(2011, 1, 31), dt.date(2012, 5, 31))] == [None]
    assert bt.calendar_plan(dt.date(2012, 1, 1), dt.date(2012, 5, 31)) == []


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(6)
    days = [dt.date(2010, 1, 1) + dt.timedelta(weeks=i) for i in range(110)]
    x = rng.normal(size=(220, 3))
    y = x @ [1.0, 0.0, -0.5] + rng.normal(size=220)
    rows = [(i % 2, days[i // 2], *map(float, x[i]), float(y[i])) for i in range(220)]
    return spark.createDataFrame(rows, "store int, date date, a double, b double, c double, weekly_sales double").repartition(4)


def test_holdout_scores_follow_from_the_saved_coefficients(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    got = lasso_jobs.lasso_raw_holdout(spark, data_dir, str(tmp_path / "raw")).first()
    coefs = {r.feature: r.coef for r in spark.read.parquet(str(tmp_path / "raw" / "coefficients")).collect()}
    _, test, names = lasso_jobs.raw_study_rows(spark, data_dir)
    rows = test.toPandas()
    errors = rows["weekly_sales"] - coefs["(Intercept)"] - rows[names] @ [coefs[n] for n in names]
    assert (got.n_test, got.n_features) == (len(rows), sum(coefs[n] != 0 for n in names))
    assert got.test_mse_scaled == pytest.approx(np.mean(errors ** 2))
    study = lasso_jobs.lasso_window_study(spark, data_dir, str(tmp_path / "study")).where("plan = 'growing'").collect()
    assert {r.best_lambda for r in study} == {got.best_lambda}
    assert [r.test_mse_scaled for r in study] == pytest.approx([got.test_mse_scaled] * 5)
    assert {r.feature: r.coef for r in study} == pytest.approx({n: coefs[n] for n in names})
