"""Forecast accuracy and dashboard reports over delivered forecasts.

Forecasts are redelivered and superseded, so every report starts from
:func:`latest_forecasts`, one row per (run_id, store, target_date, horizon)
chosen by a single aggregation with map-side combining.  Error sums are taken
in exact decimal arithmetic, so a WAPE does not depend on how partitions were
combined.  The run registry is a fixed, ten-row table, so joining it is a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.ranking import with_global_position
from panelcast.session import stored
from panelcast.sources.tables import nan_to_null

MODEL_LABELS = ["Lasso", "GBM", "ARIMA", "ARIMAX"]
DISPLAY_HORIZONS = [1, 4, 8, 12]
# Wide enough for forecasts finer than a cent.
AMOUNT = T.DecimalType(18, 4)
FORECAST_KEY = ["run_id", "store", "target_date", "horizon"]


def model_label(c: Column) -> Column:
    """Registry label trimmed and matched ignoring case to the four model names."""
    norm = F.lower(F.trim(c))
    out = F.lit(None).cast("string")
    for lab in reversed(MODEL_LABELS):
        out = F.when(norm == lab.lower(), F.lit(lab)).otherwise(out)
    return out


def registered_runs(runs: DataFrame) -> DataFrame:
    return F.broadcast(runs.select("run_id", model_label(F.col("model")).alias("model"),
                                   "n_features", F.col("train_seconds").alias("train_time")))


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Latest issue of every forecast key; equal issue times go to the larger yhat, nulls last."""
    y = nan_to_null("yhat")
    best = F.max(F.struct(F.col("issued_at"), y.isNotNull().alias("has"), y.alias("yhat")))
    return (forecasts.groupBy(*FORECAST_KEY).agg(best.alias("w"))
            .select(*FORECAST_KEY, F.col("w.yhat").alias("yhat")))


def join_actuals(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Latest forecasts with the actual sales of their (store, target_date), if any."""
    actual = panel.select("store", F.col("date").alias("target_date"), "weekly_sales")
    return (latest_forecasts(forecasts).join(actual, ["store", "target_date"], "left")
            .select(*FORECAST_KEY, "yhat", "weekly_sales"))


def _abs_err() -> Column:
    return F.abs(F.col("weekly_sales").cast(AMOUNT) - F.col("yhat").cast(AMOUNT))


def _abs_act() -> Column:
    return F.abs(F.col("weekly_sales").cast(AMOUNT))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def error_aggregates(prefix: str = "", cond: Column | None = None) -> list[Column]:
    """n_rows, n_missing and exact error sums over rows with an actual (and ``cond``)."""
    base = F.col("weekly_sales").isNotNull()
    if cond is not None:
        base = base & cond
    has = base & F.col("yhat").isNotNull()
    return [
        F.count_if(base).alias(f"{prefix}n_rows"),
        F.count_if(base & F.col("yhat").isNull()).alias(f"{prefix}n_missing"),
        F.sum(F.when(has, _abs_err())).alias(f"{prefix}num"),
        F.sum(F.when(base, _abs_act())).alias(f"{prefix}den"),
        F.sum(F.when(has, _abs_act())).alias(f"{prefix}den_has"),
        F.count_if(has).alias(f"{prefix}n_has"),
    ]


def strict_wape(prefix: str = "") -> Column:
    p = prefix
    return F.when((F.col(f"{p}n_missing") == 0) & (F.col(f"{p}den") != 0),
                  _ratio(F.col(f"{p}num"), F.col(f"{p}den")))


def wape(joined: DataFrame, by=("run_id",)) -> DataFrame:
    """Pooled WAPE per group, strict and lenient, with the missing-forecast count."""
    return wape_of_sums(joined.filter(F.col("weekly_sales").isNotNull()).groupBy(*by).agg(*error_aggregates()), by)


def wape_of_sums(sums: DataFrame, by=("run_id",)) -> DataFrame:
    """WAPE from the counts and sums of :func:`error_aggregates`."""
    return sums.select(*by, "n_rows", "n_missing", strict_wape().alias("wape"),
                       F.when(F.col("den") != 0, _ratio(F.coalesce(F.col("num"), F.lit(0)), F.col("den")))
                       .alias("wape_skip"))


def weekly_error_sums(joined: DataFrame) -> DataFrame:
    """The parts of each run's WAPE that its target dates contribute; they add up over dates.

    A date without an actual contributes zeros, so that it can take the place
    of an earlier contribution.
    """
    return (joined.groupBy("run_id", "target_date").agg(*error_aggregates())
            .select("run_id", "target_date", "n_rows", "n_missing", "num", "den"))


def wape_of_weeks(weeks: DataFrame) -> DataFrame:
    """WAPE per run from its weekly error sums."""
    sums = weeks.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_missing", "num", "den")])
    return wape_of_sums(sums.where("n_rows > 0"))


def mse(joined: DataFrame, by=("run_id",)) -> DataFrame:
    both = joined.filter(F.col("weekly_sales").isNotNull() & F.col("yhat").isNotNull())
    d = F.col("weekly_sales").cast(AMOUNT) - F.col("yhat").cast(AMOUNT)
    return (both.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(d * d).alias("sse"))
            .select(*by, "n", _ratio(F.col("sse"), F.col("n")).alias("mse")))


def accuracy_by_horizon(joined: DataFrame) -> DataFrame:
    g = (joined.filter(F.col("weekly_sales").isNotNull())
         .groupBy("run_id", "horizon").agg(*error_aggregates()))
    return g.select("run_id", "horizon", "n_rows", "n_missing", strict_wape().alias("wape"),
                    F.when(F.col("n_has") > 0, _ratio(F.col("num"), F.col("n_has"))).alias("mae"))


def forecast_band(joined: DataFrame) -> DataFrame:
    """0.95 * min and 1.05 * max of actual and forecast; null when either is missing."""
    ok = F.col("weekly_sales").isNotNull() & F.col("yhat").isNotNull()
    return joined.select(
        *FORECAST_KEY, "weekly_sales", "yhat",
        F.when(ok, F.lit(0.95) * F.least("weekly_sales", "yhat")).alias("lower"),
        F.when(ok, F.lit(1.05) * F.greatest("weekly_sales", "yhat")).alias("upper"))


def known_error_range(joined: DataFrame, forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """The middle 80% of the error ratios known when each run was issued.

    A ratio is actual / forecast.  For a run and horizon they come from other
    runs of the same model and feature set, and only from weeks before the day
    (UTC) of the run's first issue, so later actuals never change a range.
    Returns ``run_id``, ``horizon``, ``n_errors`` and the ratios ``low`` and
    ``high`` at positions ceil(n/10) and ceil(9n/10) of the sorted ratios.

    The ratios are sorted once over the cluster, as one run and horizon can
    have more of them than a task holds.
    """
    issued = forecasts.groupBy("run_id").agg(F.min("issued_at").alias("at"))
    kind = F.lower(F.regexp_replace("model", r"^\s+|\s+$", "")).alias("kind")
    registry = stored(runs.join(issued, "run_id").select(
        "run_id", kind, "feature_set",
        F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86400).cast("int")).alias("first_day")), "runs")
    ratios = (joined.filter(F.col("yhat") > 0)
              .select("run_id", "horizon", "target_date", (F.col("weekly_sales") / F.col("yhat")).alias("ratio"))
              .filter(F.abs("ratio") < float("inf")))
    source = registry.select("run_id", "kind", "feature_set")
    later = registry.withColumnRenamed("run_id", "for_run")
    errors = (ratios.join(source.join(later, ["kind", "feature_set"]).filter("run_id != for_run"), "run_id")
              .filter("target_date < first_day").select(F.col("for_run").alias("run_id"), "horizon", "ratio"))
    placed = with_global_position(errors, ["run_id", "horizon", "ratio"])
    groups = stored(placed.groupBy("run_id", "horizon").agg(F.count(F.lit(1)).alias("n_errors"),
                                                            F.min("position").alias("first")), "error-groups")
    rank = F.col("position") - F.col("first") + 1
    low, high = (rank == F.ceil(F.col("n_errors") * k / 10) for k in (1, 9))
    return (placed.join(groups, ["run_id", "horizon"]).filter(low | high)
            .groupBy("run_id", "horizon", "n_errors")
            .agg(F.min(F.when(low, F.col("ratio"))).alias("low"), F.min(F.when(high, F.col("ratio"))).alias("high")))


def forecast_intervals(joined: DataFrame, forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """80% prediction intervals of registered runs' forecasts, and whether they held.

    A forecast that is missing or not above 0, or that no known errors stand
    behind, has no interval.
    """
    rows = joined.join(runs.select("run_id"), "run_id", "left_semi")
    bound = F.when(F.col("yhat") > 0, F.col("yhat"))
    return (rows.join(known_error_range(rows, forecasts, runs), ["run_id", "horizon"], "left")
            .select(*FORECAST_KEY, "yhat", "weekly_sales",
                    F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
                    (bound * F.col("low")).alias("lower"), (bound * F.col("high")).alias("upper"))
            .withColumn("covered", F.col("weekly_sales").between(F.col("lower"), F.col("upper"))))


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Share of actual sales inside their interval, per run and horizon."""
    return (intervals.filter(F.col("covered").isNotNull()).groupBy("run_id", "horizon")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("covered").cast("int")).alias("share_covered")))


def forecast_grid(joined: DataFrame, runs: DataFrame, panel: DataFrame) -> DataFrame:
    """Band rows of registered runs for each display horizon H in 1, 4, 8, 12 with horizon <= H."""
    band = forecast_band(joined).join(registered_runs(runs).select("run_id", "model"), "run_id")
    hol = panel.select("store", F.col("date").alias("target_date"),
                       F.when(F.col("holiday_flag") == "Holiday", True)
                        .when(F.col("holiday_flag") == "Non-Holiday", False).alias("is_holiday"))
    hs = F.filter(F.array(*[F.lit(h) for h in DISPLAY_HORIZONS]), lambda h: F.col("horizon") <= h)
    return (band.join(hol, ["store", "target_date"], "left")
            .withColumn("display_horizon", F.explode(hs))
            .select("run_id", "model", "store", "target_date", "display_horizon", "weekly_sales",
                    "is_holiday", F.col("yhat").alias("pred"), "lower", "upper"))


def forecast_overlay(panel: DataFrame, grid: DataFrame, store: int, run_id: int,
                     horizon: int) -> DataFrame:
    hist = panel.filter(F.col("store") == store).select("store", "date", "weekly_sales")
    g = (grid.filter((F.col("store") == store) & (F.col("run_id") == run_id)
                     & (F.col("display_horizon") == horizon))
         .select(F.col("target_date").alias("date"), "pred", "lower", "upper"))
    return hist.join(g, "date", "left").select("store", "date", "weekly_sales", "pred", "lower", "upper")


def performance_grid(joined: DataFrame, runs: DataFrame) -> DataFrame:
    """Strict WAPE per (store, registered run, display horizon) in one aggregation."""
    reg = registered_runs(runs)
    rows = joined.join(reg.select("run_id"), "run_id", "left_semi")
    aggs = []
    for h in DISPLAY_HORIZONS:
        aggs += error_aggregates(f"h{h}_", F.col("horizon") <= h)
    g = rows.groupBy("store", "run_id").agg(*aggs)
    per_h = F.array(*[F.struct(F.lit(h).alias("horizon"),
                               F.when(F.col(f"h{h}_n_rows") > 0, strict_wape(f"h{h}_")).alias("value"))
                      for h in DISPLAY_HORIZONS])
    return (g.select("store", "run_id", F.explode(per_h).alias("x"))
            .join(reg, "run_id")
            .select("store", "run_id", "model", F.col("x.horizon").alias("horizon"),
                    F.lit("WAPE").alias("metric"), F.col("x.value").alias("value"),
                    "n_features", "train_time"))


def performance_slice(perf: DataFrame, store: int, horizon: int, models=MODEL_LABELS) -> DataFrame:
    wanted = [m.strip().lower() for m in models]
    return (perf.filter((F.col("store") == store) & (F.col("horizon") == horizon)
                        & F.lower(F.col("model")).isin(wanted))
            .select("store", "run_id", "model", "horizon", (F.col("value") * 100).alias("wape_pct")))


def model_summary(perf: DataFrame) -> DataFrame:
    g = perf.groupBy("store", "model").agg(
        F.bround(F.avg("value") * 100, 1).alias("wape_pct"),
        F.bround(F.avg("n_features"), 1).alias("n_features"),
        F.bround(F.avg("train_time"), 2).alias("train_time"))
    return g.orderBy(F.col("wape_pct").asc_nulls_last(), "store", "model")


def _pick_per_store(df: DataFrame, score: str) -> DataFrame:
    w = Window.partitionBy("store").orderBy(F.col(score), F.col("model"))
    return df.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def best_model(perf: DataFrame) -> DataFrame:
    g = (perf.groupBy("store", "model").agg(F.avg("value").alias("mean_wape"))
         .filter(F.col("mean_wape").isNotNull()))
    return _pick_per_store(g, "mean_wape").select("store", "model", "mean_wape")


def sparsest_model(perf: DataFrame) -> DataFrame:
    g = (perf.groupBy("store", "model").agg(F.avg("n_features").alias("avg_features"))
         .filter(F.col("avg_features") > 0))
    return _pick_per_store(g, "avg_features").select("store", "model", "avg_features")


def clean_weights(weights: DataFrame) -> DataFrame:
    """Feature weights with exact copies counted once."""
    return weights.distinct()


def arimax_importance(weights: DataFrame, run_id: int = 1009) -> DataFrame:
    rows = (clean_weights(weights)
            .filter((F.col("run_id") == run_id) & F.col("store").isNotNull() & F.col("weight").isNotNull()))
    return (rows.groupBy("feature")
            .agg(F.avg(F.abs("weight")).alias("mean_abs_beta"),
                 F.countDistinct("store").alias("n_stores"))
            .orderBy(F.col("mean_abs_beta").desc(), "feature"))


def top_features(weights: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's top features: |coefficient| for Lasso, gain for GBM, mean |beta| for ARIMAX."""
    w = clean_weights(weights).filter(F.col("weight").isNotNull()).join(
        registered_runs(runs).select("run_id", "model"), "run_id")
    lasso = (w.filter((F.col("model") == "Lasso") & F.col("store").isNull()
                      & (F.col("feature") != "(Intercept)"))
             .select("run_id", "model", "feature", F.abs("weight").alias("score"),
                     F.col("weight").alias("coefficient")))
    gbm = (w.filter((F.col("model") == "GBM") & F.col("store").isNull())
           .select("run_id", "model", "feature", F.col("weight").alias("score"),
                   F.lit(None).cast("double").alias("coefficient")))
    arimax = (w.filter((F.col("model") == "ARIMAX") & F.col("store").isNotNull())
              .groupBy("run_id", "model", "feature").agg(F.avg(F.abs("weight")).alias("score"))
              .withColumn("coefficient", F.lit(None).cast("double")))
    allr = lasso.unionByName(gbm).unionByName(arimax)
    k = F.when(F.col("model") == "ARIMAX", 15).otherwise(10)
    rk = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("score").desc(), "feature"))
    return (allr.withColumn("rank", rk.cast("int")).filter(F.col("rank") <= k)
            .select("run_id", "model", "feature", "score", "coefficient", "rank"))


def combine_importance(weights: DataFrame, lasso_run: int = 1003, gbm_run: int = 1004) -> DataFrame:
    w = clean_weights(weights).filter(F.col("store").isNull())
    lasso = (w.filter((F.col("run_id") == lasso_run) & (F.col("feature") != "(Intercept)"))
             .select(F.lit("Lasso").alias("model"), "feature", F.col("weight").alias("coefficient"),
                     F.lit(None).cast("double").alias("importance")))
    g = w.filter(F.col("run_id") == gbm_run)
    total = F.sum("weight").over(Window.partitionBy("run_id"))
    gbm = g.select(F.lit("GBM").alias("model"), "feature", F.lit(None).cast("double").alias("coefficient"),
                   F.try_divide(F.col("weight"), total).alias("importance"))
    return lasso.unionByName(gbm)


def feature_selection_consensus(weights: DataFrame, runs: DataFrame) -> DataFrame:
    reg = registered_runs(runs).select("run_id", "model")
    w = clean_weights(weights).join(reg, "run_id")
    lasso = (w.filter((F.col("model") == "Lasso") & F.col("weight").isNotNull() & (F.col("weight") != 0)
                      & (F.col("feature") != "(Intercept)"))
             .select("run_id", "model", "feature"))
    top = (top_features(weights, runs).filter(F.col("model").isin("GBM", "ARIMAX"))
           .select("run_id", "model", "feature"))
    sel = lasso.unionByName(top).distinct()
    return (sel.groupBy("feature")
            .agg(F.countDistinct("run_id").alias("n_selected"),
                 F.countDistinct("model").alias("n_models"),
                 F.array_sort(F.collect_set("run_id")).alias("selected_runs"))
            .orderBy(F.col("n_selected").desc(), "feature"))


def stack_results(panel: DataFrame, joined: DataFrame, runs: DataFrame) -> DataFrame:
    actual = panel.select("store", "date", F.lit("actual").alias("series"),
                          F.lit(None).cast("bigint").alias("run_id"),
                          F.col("weekly_sales").alias("value"))
    fc = (joined.join(registered_runs(runs).select("run_id", "model"), "run_id")
          .select("store", F.col("target_date").alias("date"), F.col("model").alias("series"),
                  "run_id", "horizon", F.col("yhat").alias("value")))
    return (actual.unionByName(fc, allowMissingColumns=True)
            .select("store", "date", "series", "run_id", "horizon", "value"))


def lasso_predict(design_wide: DataFrame, weights: DataFrame, run_id: int = 1003,
                  names: list[str] | None = None) -> DataFrame:
    """Intercept plus weighted sum of a run's stored coefficients.

    The coefficients of one pooled run are one per feature of a preset, so they
    are read to the driver and scoring is a single projection over the rows,
    with no join or shuffle.
    """
    coefs = (clean_weights(weights).filter((F.col("run_id") == run_id) & F.col("store").isNull())
             .select("feature", F.coalesce("weight", F.lit(0.0)).alias("weight")).distinct())
    clash = coefs.groupBy("feature").count().filter(F.col("count") > 1)
    if not clash.isEmpty():
        raise ValueError(f"run {run_id} has features with two different weights")
    table = {r["feature"]: r["weight"] for r in coefs.collect()}
    cols = names or [c for c in design_wide.columns if c not in ("store", "date")]
    yhat = F.lit(float(table.get("(Intercept)", 0.0)))
    for c in cols:
        if c in table:
            yhat = yhat + F.lit(float(table[c])) * F.col(f"`{c}`")
    return design_wide.select("store", "date", yhat.alias("yhat"))


# DuckDB statements of the reports over views named after the tables, used by
# the tests to check the Spark plans.
def _over_actuals(select: str) -> str:
    from panelcast.operators.panel import CLEAN_PANEL_SQL
    return "WITH " + CLEAN_PANEL_SQL + """,
f AS (SELECT run_id, store, target_date, horizon, issued_at,
             CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat FROM model_forecasts),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, store, target_date, horizon
                                                  ORDER BY issued_at DESC, yhat IS NULL, yhat DESC) AS rn
                     FROM f) WHERE rn = 1),
j AS (SELECT r.run_id, r.store, r.target_date, r.horizon, r.yhat, p.weekly_sales
      FROM r LEFT JOIN p ON p.store = r.store AND p.date = r.target_date),
runs AS (SELECT run_id, CASE lower(trim(model)) WHEN 'lasso' THEN 'Lasso' WHEN 'gbm' THEN 'GBM'
                 WHEN 'arima' THEN 'ARIMA' WHEN 'arimax' THEN 'ARIMAX' END AS model,
                n_features, train_seconds AS train_time FROM model_runs)
""" + select


_ERR = """count(*) AS n_rows, count(*) FILTER (WHERE yhat IS NULL) AS n_missing,
       sum(abs(CAST(weekly_sales AS DECIMAL(18,2)) - CAST(yhat AS DECIMAL(18,2)))) AS num,
       sum(abs(CAST(weekly_sales AS DECIMAL(18,2)))) AS den,
       count(yhat) AS n_has"""

JOIN_ACTUALS_SQL = _over_actuals("SELECT * FROM j")

WAPE_SQL = _over_actuals(f"""
SELECT run_id, n_rows, n_missing,
       CASE WHEN n_missing = 0 AND den <> 0 THEN CAST(num AS DOUBLE) / CAST(den AS DOUBLE) END AS wape,
       CASE WHEN den <> 0 THEN CAST(coalesce(num, 0) AS DOUBLE) / CAST(den AS DOUBLE) END AS wape_skip
FROM (SELECT run_id, {_ERR} FROM j WHERE weekly_sales IS NOT NULL GROUP BY run_id)""")

MSE_SQL = _over_actuals("""
SELECT run_id, count(*) AS n,
       CAST(sum((CAST(weekly_sales AS DECIMAL(18,2)) - CAST(yhat AS DECIMAL(18,2)))
                * (CAST(weekly_sales AS DECIMAL(18,2)) - CAST(yhat AS DECIMAL(18,2)))) AS DOUBLE) / count(*) AS mse
FROM j WHERE weekly_sales IS NOT NULL AND yhat IS NOT NULL GROUP BY run_id""")

FORECAST_ACCURACY_BY_HORIZON_SQL = _over_actuals(f"""
SELECT run_id, horizon, n_rows, n_missing,
       CASE WHEN n_missing = 0 AND den <> 0 THEN CAST(num AS DOUBLE) / CAST(den AS DOUBLE) END AS wape,
       CASE WHEN n_has > 0 THEN CAST(num AS DOUBLE) / CAST(n_has AS DOUBLE) END AS mae
FROM (SELECT run_id, horizon, {_ERR} FROM j WHERE weekly_sales IS NOT NULL GROUP BY run_id, horizon)""")

_BAND = """SELECT run_id, store, target_date, horizon, weekly_sales, yhat,
       CASE WHEN weekly_sales IS NOT NULL AND yhat IS NOT NULL THEN 0.95::DOUBLE * least(weekly_sales, yhat) END AS lower,
       CASE WHEN weekly_sales IS NOT NULL AND yhat IS NOT NULL THEN 1.05::DOUBLE * greatest(weekly_sales, yhat) END AS upper
FROM j"""

FORECAST_BAND_SQL = _over_actuals(_BAND)

FORECAST_INTERVALS_SQL = _over_actuals(r""", reg AS (
SELECT run_id, lower(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS kind, feature_set,
       (SELECT CAST(min(issued_at) AT TIME ZONE 'UTC' AS DATE) FROM model_forecasts f WHERE f.run_id = m.run_id) AS first_day
FROM model_runs m),
known AS (SELECT r.run_id, j.horizon, list_sort(list(j.weekly_sales / j.yhat)) AS c
          FROM reg r JOIN reg o ON o.kind = r.kind AND o.feature_set = r.feature_set AND o.run_id <> r.run_id
          JOIN j ON j.run_id = o.run_id AND j.target_date < r.first_day
          WHERE j.yhat > 0 AND isfinite(j.weekly_sales / j.yhat) GROUP BY ALL),
b AS (SELECT j.*, coalesce(len(c), 0) AS n_errors,
             CASE WHEN yhat > 0 THEN yhat * c[(len(c) + 9) // 10] END AS lower,
             CASE WHEN yhat > 0 THEN yhat * c[(9 * len(c) + 9) // 10] END AS upper
      FROM j JOIN reg USING (run_id) LEFT JOIN known USING (run_id, horizon))
SELECT run_id, store, target_date, horizon, yhat, weekly_sales, n_errors, lower, upper,
       weekly_sales BETWEEN lower AND upper AS covered FROM b""")

FORECAST_GRID_SQL = _over_actuals(f""", b AS ({_BAND}), h AS (SELECT unnest([1, 4, 8, 12]) AS display_horizon)
SELECT b.run_id, runs.model, b.store, b.target_date, h.display_horizon, b.weekly_sales,
       CASE p.holiday_flag WHEN 'Holiday' THEN true WHEN 'Non-Holiday' THEN false END AS is_holiday,
       b.yhat AS pred, b.lower, b.upper
FROM b JOIN runs ON b.run_id = runs.run_id JOIN h ON b.horizon <= h.display_horizon
LEFT JOIN p ON p.store = b.store AND p.date = b.target_date""")

PERFORMANCE_GRID_SQL = _over_actuals(f""", h AS (SELECT unnest([1, 4, 8, 12]) AS horizon),
pairs AS (SELECT DISTINCT store, run_id FROM j WHERE run_id IN (SELECT run_id FROM runs)),
e AS (SELECT pairs.store, pairs.run_id, h.horizon,
             count(j.run_id) AS n_rows, count(j.run_id) FILTER (WHERE j.yhat IS NULL) AS n_missing,
             sum(abs(CAST(j.weekly_sales AS DECIMAL(18,2)) - CAST(j.yhat AS DECIMAL(18,2)))) AS num,
             sum(abs(CAST(j.weekly_sales AS DECIMAL(18,2)))) AS den
      FROM pairs CROSS JOIN h
      LEFT JOIN j ON j.store = pairs.store AND j.run_id = pairs.run_id AND j.horizon <= h.horizon
                     AND j.weekly_sales IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT e.store, e.run_id, runs.model, CAST(e.horizon AS INTEGER) AS horizon, 'WAPE' AS metric,
       CASE WHEN n_rows > 0 AND n_missing = 0 AND den <> 0 THEN CAST(num AS DOUBLE) / CAST(den AS DOUBLE) END AS value,
       runs.n_features, runs.train_time
FROM e JOIN runs ON e.run_id = runs.run_id""")

STACK_RESULTS_SQL = _over_actuals("""
SELECT store, date, 'actual' AS series, CAST(NULL AS BIGINT) AS run_id, CAST(NULL AS INTEGER) AS horizon,
       weekly_sales AS value FROM p
UNION ALL
SELECT j.store, j.target_date, runs.model, j.run_id, j.horizon, j.yhat FROM j JOIN runs ON j.run_id = runs.run_id""")
