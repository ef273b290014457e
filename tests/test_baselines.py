"""Small hand-computed cases of the seasonal baseline, late-data audit and coming weeks."""

import datetime as dt

import pytest

from panelcast.operators import features as feats
from panelcast.operators import panel as pnl
from panelcast.plans import arima, ingest
from panelcast.sources.tables import MODEL_FORECASTS_SCHEMA, MODEL_RUNS_SCHEMA, STORE_WEEKS_SCHEMA

START = dt.date(2010, 1, 1)


def week(i):
    return START + dt.timedelta(weeks=i)


def feed(spark, rows):
    """Made-up feed rows from (store, week number, sales, batch, time of load)."""
    return spark.createDataFrame(
        [(s, week(i).strftime("%d-%m-%Y"), y, 0, 50.0, 3.0, 200.0, 7.0, b, at, "f.csv") for s, i, y, b, at in rows],
        STORE_WEEKS_SCHEMA)


def test_seasonal_baseline_never_uses_a_test_week(spark, tmp_path):
    # Feature rows start at week 8; of their 300 dates the last 60 are test dates,
    # so the last eight weeks must look back two seasons.
    at = dt.datetime(2020, 1, 1)
    feed(spark, [(1, i, 100.0 + i, 1, at) for i in range(308) if i != 200]
         + [(1, 200, None, 1, at)]).write.parquet(str(tmp_path / "store_weeks.parquet"))
    f = ingest.feature_table(spark, str(tmp_path))
    dates = sorted(r["date"] for r in f.select("date").collect())
    test = dates[int(0.8 * len(dates)):]
    got = arima.seasonal_naive_holdout(spark, str(tmp_path), str(tmp_path / "out")).first()
    scored = {r["date"]: r["yhat"] for r in spark.read.parquet(str(tmp_path / "out/scored")).collect()}
    want = {}
    for d in test:
        source = d - dt.timedelta(days=364)
        while source >= test[0]:
            source -= dt.timedelta(days=364)
        i = (source - START).days // 7
        want[d] = None if i == 200 else 100.0 + i
    want = {d: y for d, y in want.items() if d != week(200)}
    assert scored == want
    assert (got["n_test"], got["n_missing"]) == (len(want), sum(y is None for y in want.values()))


def test_late_and_restated_lags_are_reported(spark):
    def day_after(i):
        return dt.datetime.combine(week(i), dt.time()) + dt.timedelta(days=1)

    rows = [(1, i, 100.0 + i, 1, day_after(i)) for i in range(12)]
    rows.append((1, 9, 500.0, 2, day_after(10)))   # restated after week 10 has come
    raw = feed(spark, rows)
    typed = pnl.typed_rows(raw).filter("date is not null")
    got = {r["date"]: r for r in feats.audit_late_data(feats.checked_history(pnl.clean_panel(raw)), typed).collect()}
    assert {d: r["leaks"] for d, r in got.items()} == {week(8): False, week(9): False, week(10): True, week(11): False}
    assert (got[week(10)]["lag1"], got[week(10)]["lag1_known"]) == (500.0, 109.0)
    assert (got[week(11)]["lag2"], got[week(11)]["lag2_known"]) == (500.0, 500.0)


def test_coming_weeks_scale_with_sales_and_continue_even_series(spark, tmp_path):
    at = dt.datetime(2020, 1, 1)
    wave = [100.0 + 7.0 * ((i * 5) % 11) for i in range(60)]
    rows = [(1, i, y, 1, at) for i, y in enumerate(wave)] + [(2, i, 10 * y, 1, at) for i, y in enumerate(wave)]
    rows += [(3, 4, 42.0, 1, at)] + [(4, i, 5.0, 1, at) for i in range(20)]
    feed(spark, rows).write.parquet(str(tmp_path / "store_weeks.parquet"))
    spark.createDataFrame([(7, "ARIMA", "sales", None, 1.0, at, "")], MODEL_RUNS_SCHEMA).write.parquet(
        str(tmp_path / "model_runs.parquet"))
    spark.createDataFrame([(9, 1, START, 1, 1.0, at)], MODEL_FORECASTS_SCHEMA).write.parquet(
        str(tmp_path / "model_forecasts.parquet"))
    got = arima.forecast_next_weeks(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    yhat = {(r["store"], r["horizon"]): r["yhat"] for r in got}
    assert len(yhat) == len(got) == 4 * 12
    for h in range(1, 13):
        assert yhat[2, h] == pytest.approx(10 * yhat[1, h], rel=1e-3)
        assert (yhat[3, h], yhat[4, h]) == (42.0, 5.0)
    assert {r["target_date"] for r in got if r["store"] == 3} == {week(4 + h) for h in range(1, 13)}
    assert [r["run_id"] for r in spark.read.parquet(str(tmp_path / "out/model_runs")).collect()] == [10]
