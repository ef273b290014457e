"""History features against a row-by-row pandas computation on a small
panel built here, including a missing sale, an unknown holiday flag and
stores of different lengths."""

import datetime as dt
import math

import pandas as pd

from panelcast.operators import features as feats


def _panel(spark):
    rows = []
    start = dt.date(2011, 1, 7)
    for store, n in ((1, 14), (2, 11), (3, 3)):
        for i in range(n):
            sales = None if (store == 1 and i == 6) else 1000.0 * store + 37.0 * i + (i % 3) * 11.5
            flag = "Holiday" if i % 5 == 0 else ("Non-Holiday" if i != 4 else None)
            rows.append((store, start + dt.timedelta(days=7 * i), sales, flag,
                         40.0 + i, 2.5 + 0.01 * i, 210.0 + i, 7.0 + 0.1 * store))
    cols = "store int, date date, weekly_sales double, holiday_flag string, temperature double, " \
           "fuel_price double, cpi double, unemployment double"
    return spark.createDataFrame(rows, cols), pd.DataFrame(rows, columns=feats.REQUIRED_COLUMNS)


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf.sort_values(["store", "date"]).groupby("store"):
        y = list(g["weekly_sales"])
        for i, r in enumerate(g.itertuples(index=False)):
            def lag(k):
                return y[i - k] if i >= k and y[i - k] is not None and not math.isnan(y[i - k]) else None

            prev = [v for v in y[:i]]
            known = [v for v in prev if v is not None and not math.isnan(v)]

            def ma(k):
                w = prev[-k:] if i >= k else []
                ok = len(w) == k and all(v is not None and not math.isnan(v) for v in w)
                return sum(w) / k if ok else None

            complete = i > 0 and len(known) == len(prev)
            mean = sum(known) / len(known) if complete else None
            sd = math.sqrt(sum((v - mean) ** 2 for v in known) / len(known)) if complete else None
            out.append(dict(store=r.store, date=r.date, lag1=lag(1), lag2=lag(2), lag4=lag(4),
                            lag8=lag(8), ma4=ma(4), ma8=ma(8), store_mean_to_prev=mean,
                            store_sd_to_prev=sd))
    return pd.DataFrame(out)


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_history_features_match_row_by_row(spark):
    sdf, pdf = _panel(spark)
    got = feats.history_features(sdf).toPandas().sort_values(["store", "date"]).reset_index(drop=True)
    want = _expected(pdf).sort_values(["store", "date"]).reset_index(drop=True)
    assert len(got) == len(want) == len(pdf)
    for c in ["lag1", "lag2", "lag4", "lag8", "ma4", "ma8", "store_mean_to_prev", "store_sd_to_prev"]:
        for a, b in zip(got[c], want[c]):
            assert _same(a, b), (c, a, b)


def test_holiday_number_and_interactions(spark):
    sdf, _ = _panel(spark)
    got = feats.history_features(sdf).select("holiday_flag", "is_holiday_num", "lag1",
                                             "inter_holiday_lag1").collect()
    for r in got:
        want = {"Holiday": 1, "Non-Holiday": 0}.get(r["holiday_flag"])
        assert r["is_holiday_num"] == want
        if want is None or r["lag1"] is None:
            assert r["inter_holiday_lag1"] is None
        else:
            assert math.isclose(r["inter_holiday_lag1"], want * r["lag1"])


def test_built_table_drops_warmup_and_passes_audit(spark):
    sdf, _ = _panel(spark)
    built = feats.build_features(sdf)
    assert built.columns == feats.FEATURE_COLUMNS
    assert built.filter("lag8 is null or ma8 is null or store_mean_to_prev is null").count() == 0
    # Store 3 has only three weeks: no row survives the warm-up.
    assert built.filter("store = 3").count() == 0
    audit = feats.audit_leakage(feats.history_features(sdf, with_lag3=True)).first()
    assert audit["passed"] and audit["n_checked"] > 0


def test_very_large_sales_pass_the_leakage_audit(spark):
    sales = [2903689.75, 3.07188252e8, 2996112.47, 3038982.54, 3108636.24]
    rows = [(1, dt.date(2012, 6, 15) + dt.timedelta(weeks=k), v, "Non-Holiday", None, None, None, None)
            for k, v in enumerate(sales)]
    panel = spark.createDataFrame(rows, "store long, date date, weekly_sales double, holiday_flag string, "
                                        "temperature double, fuel_price double, cpi double, unemployment double")
    audit = feats.audit_leakage(feats.history_features(panel, with_lag3=True)).first()
    assert audit.asDict() == {"n_checked": 1, "n_failed": 0, "passed": True}


def test_repeated_key_is_refused(spark):
    sdf, _ = _panel(spark)
    try:
        feats.build_features(sdf.unionByName(sdf.limit(1)))
    except ValueError as e:
        assert "repeats" in str(e)
    else:
        raise AssertionError("a repeated (store, date) key was accepted")


def test_gap_check_flags_missing_week(spark):
    sdf, _ = _panel(spark)
    holed = sdf.filter("not (store = 2 and date = date'2011-02-04')")
    got = {r["store"]: r["has_gap"] for r in feats.gap_check(holed).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_warmup_audit_sees_early_history(spark):
    panel, _ = _panel(spark)
    history = feats.history_features(panel, with_lag3=True)
    got = {r["store"]: (r["n_checked"], r["has_early_history"]) for r in feats.audit_warmup(history, n=1).collect()}
    assert got == {1: (1, False), 2: (1, False), 3: (1, False)}
    assert {r["store"]: r["n_checked"] for r in feats.audit_warmup(history).collect()} == {1: 10, 2: 10, 3: 3}
    head = feats.head_per_store(history, 2).select("store", "date").collect()
    assert sorted(map(tuple, head)) == [(s, dt.date(2011, 1, 7) + dt.timedelta(days=7 * i)) for s in (1, 2, 3) for i in (0, 1)]
