"""Exploration summaries without a SQL statement, against pandas and NumPy
computations over the same clean panel (small tables and the odd copy)."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions import ranking
from panelcast.operators import explore as ex
from panelcast.plans import explore as plans
from panelcast.plans import ingest
from panelcast.sources.tables import STORE_WEEKS_SCHEMA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def panels(request, spark, data_root):
    panel = ingest.clean_panel(spark, os.path.join(data_root, request.param)).cache()
    yield panel, panel.toPandas()
    panel.unpersist()


def test_correlation_matrix_is_pairwise_pearson(panels):
    panel, pdf = panels
    got = {(r["var1"], r["var2"]): r for r in ex.correlation_matrix(panel).collect()}
    assert len(got) == len(ex.MEASURES) ** 2
    for a in ex.MEASURES:
        for b in ex.MEASURES:
            x, y = pdf[a].astype(float), pdf[b].astype(float)
            keep = x.notna() & y.notna()
            r = got[(a, b)]
            assert r["n_pairs"] == int(keep.sum())
            want = np.corrcoef(x[keep], y[keep])[0, 1] if keep.sum() >= 2 else None
            if want is None or not np.isfinite(want):
                assert r["r"] is None or not np.isfinite(want)
            else:
                assert math.isclose(r["r"], want, rel_tol=1e-9, abs_tol=1e-9)


def test_linear_trends_are_least_squares_lines(panels):
    panel, pdf = panels
    for r in ex.linear_trends(panel).collect():
        both = pdf[["weekly_sales", r["covariate"]]].astype(float).dropna()
        assert r["n"] == len(both)
        slope, intercept = np.polyfit(both[r["covariate"]], both["weekly_sales"], 1)
        assert math.isclose(r["slope"], slope, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r["intercept"], intercept, rel_tol=1e-7, abs_tol=1e-6)


def test_zscores_use_the_store_sample_sd(panels):
    panel, pdf = panels
    got = ex.zscore_by_store(panel).toPandas().set_index(["store", "date"]).sort_index()
    for c in ex.MEASURES:
        g = pdf.groupby("store")[c]
        sd = g.transform(lambda s: s.astype(float).std(ddof=1))
        want = ((pdf[c].astype(float) - g.transform(lambda s: s.astype(float).mean())) / sd)
        # A store whose values are all equal has sd 0 exactly, whatever round-off
        # the two-pass formula above leaves.
        constant = g.transform(lambda s: s.max() == s.min()).astype(bool)
        want = want.where((sd != 0) & ~constant)
        want.index = pdf.set_index(["store", "date"]).index
        want = want.sort_index()
        np.testing.assert_allclose(got[f"{c}_z"].to_numpy(dtype=float), want.to_numpy(dtype=float),
                                   rtol=1e-9, atol=1e-9, equal_nan=True)


def test_histograms_count_every_known_value(panels):
    panel, pdf = panels
    h = ex.histograms(panel).toPandas()
    for c in ex.MEASURES:
        vals = pdf[c].astype(float).dropna()
        part = h[h.metric == c]
        assert part.n.sum() == len(vals)
        assert part.bin.between(0, 29).all()
        if len(vals):
            assert math.isclose(part.bin_center.min(), vals.min(), rel_tol=1e-12, abs_tol=1e-12)


def test_profile_and_shape_cover_every_row(panels):
    panel, pdf = panels
    shape = ex.panel_shape(panel).first()
    assert shape[0] == len(pdf)
    assert ex.profile_columns(panel).count() > 0


def test_first_and_last_bins_are_centred_on_the_range(spark):
    values = [0.0, 0.49, 0.51, 14.0, 28.6, 29.0, None]
    panel = spark.createDataFrame([(1, dt.date(2012, 1, 6), v) for v in values], "store int, date date, weekly_sales double")
    got = {r["bin"]: (r["bin_center"], r["n"]) for r in ex.histograms(panel, ["weekly_sales"]).collect()}
    assert got == {0: (0.0, 2), 1: (1.0, 1), 14: (14.0, 1), 29: (29.0, 2)}


def test_store_history_is_cut_by_the_whole_panel(spark):
    week = [dt.date(2012, 1, 6) + dt.timedelta(days=7 * i) for i in range(12)]
    panel = spark.createDataFrame([(1, d, 1.0) for d in week[:10]] + [(2, week[11], 1.0)],
                                  "store int, date date, weekly_sales double")
    got = {r["date"]: r["data_set"] for r in ex.store_history(panel, 1, "2012-01-13", "2012-03-02", days=28).collect()}
    assert got == {d: "Train" if d <= week[7] else "Test" for d in week[1:9]}


def test_approximate_quantiles_are_close(spark):
    panel = spark.range(4000).selectExpr("int(id % 2) store", "double(id) weekly_sales")
    for r in ex.approx_sales_quantiles(panel).collect():
        assert r["n"] == 2000 and [r[f"p{p:02d}"] for p in (5, 25, 50, 75, 95)] == pytest.approx(
            [200, 1000, 2000, 3000, 3800], abs=4)


def test_exploration_reads_a_stored_panel(spark, tmp_path, monkeypatch):
    """Files of a columnar table, so that a summary scans only its own columns."""
    loaded = dt.datetime(2010, 3, 1)
    spark.createDataFrame([(1, "05-02-2010", 10.0, 0, None, None, None, None, 1, loaded, "made-up")],
                          STORE_WEEKS_SCHEMA).write.parquet(str(tmp_path / "store_weeks.parquet"))
    files = []

    def summary(panel):
        files.extend(panel.inputFiles())
        return panel.select("store")

    monkeypatch.setattr(plans, "EXPLORATION_TABLES", {"stores": summary})
    rows = plans.explore_panel(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.table_name, r.n_rows) for r in rows] == [("stores", 1)]
    assert files and all(f.endswith(".parquet") for f in files)


def test_a_frequent_value_is_sorted_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SORTED_ROWS", 250)
    rows = spark.range(1000).selectExpr("if(id < 10, id, 50D) value", "id")
    placed = ranking.with_global_position(rows, ["value"])
    assert placed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 600
    got = placed.orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001)) and [r.value for r in got[:11]] == [*range(10), 50.0]
    assert ranking.exact_quantiles(rows, [], "value", {"low": 0.005, "mid": 0.5}).first()[1:] == pytest.approx((4.995, 50.0))
