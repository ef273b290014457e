"""Expanding folds and per-store scaling against direct computations."""

import datetime as dt
import math

import pytest

from panelcast.operators import backtest as bt


def _train(spark, n_dates=23, stores=(1, 2, 5)):
    start = dt.date(2010, 2, 5)
    rows = [(s, start + dt.timedelta(days=7 * i), 100.0 * s + i * (s % 3 + 1), float(i))
            for s in stores for i in range(n_dates)]
    # Store 5 has a constant column and a missing value.
    rows = [(s, d, y if not (s == 5 and d == start) else None, 3.0 if s == 5 else x)
            for s, d, y, x in rows]
    return spark.createDataFrame(rows, "store int, date date, weekly_sales double, lag1 double")


@pytest.mark.parametrize("n_dates,k", [(23, 5), (40, 3), (10, 5)])
def test_expanding_folds_match_the_rule(spark, n_dates, k):
    train = _train(spark, n_dates)
    folded = bt.expanding_folds(train, k)
    got = {}
    for r in folded.select("fold", "role", "date").distinct().collect():
        got.setdefault((r["fold"], r["role"]), set()).add(r["date"])
    dates = sorted(r["date"] for r in train.select("date").distinct().collect())
    L = math.ceil(n_dates / (2 * k))
    for i in range(1, k + 1):
        end = n_dates - (k - i + 1) * L
        assert got[(i, "train")] == set(dates[:end])
        assert got[(i, "valid")] == set(dates[end:end + L])
    # Every store appears on every date a fold uses.
    per = folded.groupBy("fold", "role", "date").count().select("count").distinct().collect()
    assert [r[0] for r in per] == [3]


def test_too_few_dates_is_refused(spark):
    with pytest.raises(ValueError):
        bt.expanding_folds(_train(spark, 4), 5)


def test_scaler_round_trip_and_statistics(spark):
    train = _train(spark)
    cols = ["weekly_sales", "lag1"]
    stats = bt.scaler_fit(train, cols)
    pdf = train.toPandas()
    for r in stats.collect():
        g = pdf[pdf.store == r["store"]]
        assert math.isclose(r["weekly_sales_mean"], g.weekly_sales.mean())
        assert math.isclose(r["weekly_sales_sd"], g.weekly_sales.std(ddof=1))
    scaled = bt.scaler_transform(train, stats, cols)
    back = bt.scaler_inverse(scaled, stats, out="restored").join(
        train.select("store", "date", "weekly_sales").withColumnRenamed("weekly_sales", "orig"),
        ["store", "date"])
    for r in back.collect():
        if r["orig"] is None:
            assert r["restored"] is None
        else:
            assert math.isclose(r["restored"], r["orig"], rel_tol=1e-12)


def test_constant_column_scales_to_null_or_zero(spark):
    train = _train(spark)
    stats = bt.scaler_fit(train, ["lag1"])
    plain = bt.scaler_transform(train, stats, ["lag1"]).filter("store = 5").collect()
    zeroed = bt.scaler_transform(train, stats, ["lag1"], zero_for_constant=True).filter("store = 5").collect()
    assert all(r["lag1"] is None for r in plain)
    assert all(r["lag1"] == 0.0 for r in zeroed)


def test_unseen_store_scales_to_null(spark):
    train = _train(spark)
    stats = bt.scaler_fit(train.filter("store != 2"), ["weekly_sales"])
    got = bt.scaler_transform(train, stats, ["weekly_sales"]).filter("store = 2").collect()
    assert got and all(r["weekly_sales"] is None for r in got)


def test_calendar_folds_count_back_from_the_last_date(spark):
    first = dt.date(2010, 4, 2)
    weeks = [first + dt.timedelta(days=7 * i) for i in range(108)]  # to 2012-04-20
    train = spark.createDataFrame([(1, d) for d in weeks], "store int, date date")
    got = {r["fold"]: r for r in bt.fold_ranges(bt.calendar_folds(train)).collect()}
    cuts = [dt.date(2012, 4, 20), dt.date(2012, 1, 20), dt.date(2011, 10, 20), dt.date(2011, 7, 20), dt.date(2011, 4, 20)]
    assert sorted(got) == [1, 2, 3, 4]
    for k, (end, cut) in enumerate(zip(cuts, cuts[1:]), 1):
        before, after = [d for d in weeks if d <= cut], [d for d in weeks if cut < d <= end]
        assert tuple(got[k]) == (k, first, before[-1], after[0], after[-1])
    assert bt.calendar_folds(train.filter("date < '2011-03-01'")).count() == 0


def test_each_fold_is_scaled_by_its_own_training_rows(spark):
    folded = bt.expanding_folds(_train(spark), 2)
    got = bt.scale_folds(folded, ["weekly_sales"], raw_target=True).toPandas()
    pdf = folded.toPandas()
    for (fold, store), rows in pdf.groupby(["fold", "store"]):
        train = rows[rows.role == "train"].weekly_sales
        mine = got[(got.fold == fold) & (got.store == store)].set_index("date").weekly_sales
        for r in rows.itertuples():
            want = (r.weekly_sales - train.mean()) / train.std(ddof=1) if r.role == "train" else r.weekly_sales
            assert math.isclose(mine[r.date], want, abs_tol=1e-9) or (math.isnan(want) and math.isnan(mine[r.date]))
