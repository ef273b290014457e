"""Latest-forecast selection and WAPE on forecast rows built here, including
redeliveries, equal issue times, NaN and missing forecasts."""

import datetime as dt
import math

from panelcast.operators import forecasts as fc

T0 = dt.datetime(2012, 1, 1, 9, 0)
T1 = dt.datetime(2012, 1, 8, 9, 0)
D = dt.date(2012, 3, 2)


def _forecasts(spark):
    rows = [
        (1, 1, D, 1, 100.0, T0),          # superseded by the later issue
        (1, 1, D, 1, 120.0, T1),
        (1, 2, D, 1, 50.0, T1),           # equal issue times: the larger forecast wins
        (1, 2, D, 1, 70.0, T1),
        (1, 3, D, 1, float("nan"), T1),   # NaN counts as missing and loses the tie
        (1, 3, D, 1, 30.0, T1),
        (1, 4, D, 1, None, T1),           # only a missing forecast
    ]
    return spark.createDataFrame(rows, "run_id long, store long, target_date date, horizon int, "
                                       "yhat double, issued_at timestamp")


def test_latest_forecast_per_key(spark):
    got = {r["store"]: r["yhat"] for r in fc.latest_forecasts(_forecasts(spark)).collect()}
    assert got == {1: 120.0, 2: 70.0, 3: 30.0, 4: None}


def test_wape_pools_stores_and_counts_missing(spark):
    panel = spark.createDataFrame([(s, D, a) for s, a in ((1, 100.0), (2, 80.0), (3, 40.0), (4, 10.0))],
                                  "store long, date date, weekly_sales double")
    joined = fc.join_actuals(_forecasts(spark), panel)
    r = fc.wape(joined).first()
    num, den = abs(100 - 120) + abs(80 - 70) + abs(40 - 30), 100 + 80 + 40 + 10
    assert (r["n_rows"], r["n_missing"]) == (4, 1)
    # Strict WAPE is undefined with a forecast missing; the lenient one counts
    # the missing forecast's actual in the denominator only.
    assert r["wape"] is None
    assert math.isclose(r["wape_skip"], num / den, rel_tol=1e-12)
    m = fc.mse(joined).first()
    assert m["n"] == 3 and math.isclose(m["mse"], (20 ** 2 + 10 ** 2 + 10 ** 2) / 3, rel_tol=1e-12)


def test_intervals_rest_on_errors_known_at_the_first_issue(spark):
    week = [dt.date(2012, 1, 6) + dt.timedelta(days=7 * i) for i in range(12)]
    old, new = dt.datetime(2012, 1, 1), dt.datetime(2012, 3, 9, 23, 30)
    forecasts = spark.createDataFrame(
        [(1, 1, d, 1, 100.0, old) for d in week] + [(2, 1, week[11], 1, 200.0, new), (3, 1, week[11], 1, 200.0, new)],
        "run_id long, store long, target_date date, horizon int, yhat double, issued_at timestamp")
    runs = spark.createDataFrame([(1, "Lasso ", "full"), (2, "LASSO", "full"), (3, "Lasso", "raw")],
                                 "run_id long, model string, feature_set string")

    def intervals(sales):
        panel = spark.createDataFrame([(1, d, s) for d, s in zip(week, sales)],
                                      "store long, date date, weekly_sales double")
        return fc.forecast_intervals(fc.join_actuals(forecasts, panel), forecasts, runs)

    got = intervals([100.0 + i for i in range(12)])
    rows = {r["run_id"]: r for r in got.filter("run_id > 1").collect()}
    # Nine weeks lie before 9 March; positions 1 and 9 of their ratios are 1.00 and 1.08.
    assert rows[2]["n_errors"] == 9 and not rows[2]["covered"]
    assert math.isclose(rows[2]["lower"], 200.0) and math.isclose(rows[2]["upper"], 216.0)
    assert rows[3]["n_errors"] == 0 and rows[3]["lower"] is None and rows[3]["covered"] is None
    later = {r["run_id"]: r for r in intervals([100.0 + i for i in range(9)] + [1.0, 2.0, 210.0]).collect()}
    assert (later[2]["lower"], later[2]["upper"], later[2]["covered"]) == (rows[2]["lower"], rows[2]["upper"], True)
    assert [tuple(r) for r in fc.interval_coverage(got).collect()] == [(2, 1, 1, 0.0)]
