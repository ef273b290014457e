"""Leakage-safe history features on the clean panel, and their audits.

All history features are computed over one window specification, partitioned
by store and ordered by date, so Catalyst plans a single exchange, a single
sort and one Window operator for the lags, rolling and expanding statistics.
The clean panel has at most one row per (store, week) over a fixed span, so a
store's series is bounded and fits in one task even for the busiest store.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import stored
from panelcast.sources.tables import FEATURE_COLUMNS

REQUIRED_COLUMNS = ["store", "date", "weekly_sales", "holiday_flag", "temperature",
                    "fuel_price", "cpi", "unemployment"]
LAGS = (1, 2, 4, 8)


def series_window(key: str = "store", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """ISO week, month, calendar year and the fourth-quarter flag."""
    d = F.col(date)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "is_q4": F.month(d) >= 10,
    })


def fourier_terms(df: DataFrame, week: str = "week", period: int = 52, order: int = 2) -> DataFrame:
    """sin/cos of 2*pi*k*w/period with w = min(week, period); ISO week 53 acts as 52."""
    w = F.least(F.col(week), F.lit(period)).cast("double")
    cols = {}
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k / period) * w
        cols[f"sin{k}"] = F.sin(angle)
        cols[f"cos{k}"] = F.cos(angle)
    return df.withColumns(cols)


def rolling_mean_prev(y: Column, k: int, w) -> Column:
    """Mean of the previous k values; null unless all k exist and are non-null."""
    f = w.rowsBetween(-k, -1)
    return F.when(F.count(y).over(f) == k, F.avg(y).over(f))


def expanding_prev(y: Column, w):
    """Mean and population sd of all earlier values.

    Null on the first row, and from the first missing value on: one missing
    sale makes every later expanding statistic unknown.
    """
    f = w.rowsBetween(Window.unboundedPreceding, -1)
    complete = F.count(y).over(f) == F.count(F.lit(1)).over(f)
    n = F.count(F.lit(1)).over(f)
    mean = F.when(complete & (n > 0), F.avg(y).over(f))
    sd = F.when(complete & (n > 0), F.stddev_pop(y).over(f))
    return mean, sd


def history_features(panel: DataFrame, with_lag3: bool = False) -> DataFrame:
    """Untrimmed feature rows: calendar, lags, rolling and expanding means, Fourier
    terms and interactions.  ``with_lag3`` adds the audit-only lag3."""
    w = series_window()
    y = F.col("weekly_sales")
    lags = list(LAGS) + ([3] if with_lag3 else [])
    mean_prev, sd_prev = expanding_prev(y, w)
    df = calendar_features(panel)
    df = df.withColumns({f"lag{k}": F.lag(y, k).over(w) for k in sorted(lags)})
    df = df.withColumns({
        "ma4": rolling_mean_prev(y, 4, w),
        "ma8": rolling_mean_prev(y, 8, w),
        "store_mean_to_prev": mean_prev,
        "store_sd_to_prev": sd_prev,
    })
    df = fourier_terms(df)
    hol = (F.when(F.col("holiday_flag") == "Holiday", 1)
           .when(F.col("holiday_flag") == "Non-Holiday", 0).cast("int"))
    df = df.withColumn("is_holiday_num", hol)
    return df.withColumns({
        "inter_holiday_lag1": F.col("is_holiday_num") * F.col("lag1"),
        "inter_temp_holiday": F.col("temperature") * F.col("is_holiday_num"),
        "inter_cpi_unemp": F.col("cpi") * F.col("unemployment"),
    })


def trim_history(df: DataFrame) -> DataFrame:
    """Keep rows whose lag8, ma8 and expanding mean exist (drops the warm-up)."""
    return df.dropna(subset=["lag8", "ma8", "store_mean_to_prev"])


def model_columns(df: DataFrame) -> DataFrame:
    return df.select(*FEATURE_COLUMNS)


def audit_warmup(pretrim: DataFrame, n: int = 10) -> DataFrame:
    """Per store: is any history feature set in the first n rows?"""
    w = series_window()
    cols = ["lag1", "lag2", "lag3", "lag4", "ma4", "ma8"]
    any_set = F.lit(False)
    for c in cols:
        any_set = any_set | F.col(c).isNotNull()
    return (pretrim.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= n)
            .groupBy("store")
            .agg(F.count(F.lit(1)).alias("n_checked"),
                 F.bool_or(any_set).alias("has_early_history")))


def audit_leakage(pretrim: DataFrame, tol: float = 1e-8) -> DataFrame:
    """ma4 against the mean of lag1..lag4 wherever all four exist; one row.

    The lags are added from the oldest on, as the window adds them, so that sales
    of any size leave no difference by rounding.
    """
    lags = [F.col(f"lag{k}") for k in (1, 2, 3, 4)]
    checked = lags[0].isNotNull()
    for c in lags[1:]:
        checked = checked & c.isNotNull()
    expect = (lags[3] + lags[2] + lags[1] + lags[0]) / 4.0
    failed = F.col("ma4").isNull() | (F.abs(F.col("ma4") - expect) >= tol)
    return (pretrim.filter(checked)
            .agg(F.count(F.lit(1)).alias("n_checked"),
                 F.count_if(failed).alias("n_failed"))
            .withColumn("passed", F.col("n_failed") == 0))


def audit_late_data(history: DataFrame, typed: DataFrame) -> DataFrame:
    """The lagged sales of every feature row beside what was known when its week came.

    ``history`` holds the untrimmed feature rows and ``typed`` the dated feed rows.
    Known is what the panel would hold from rows loaded before the feature row's
    date.  A week serves as a lag of at most four later rows, so each feed row is
    aggregated under those four dates, and the results move on with the same
    window that made the lags.
    """
    w = series_window()
    values = F.struct("weekly_sales", "holiday_code", "temperature", "fuel_price", "cpi", "unemployment")
    loads = (typed.groupBy("store", "date", "loaded_at", "batch_id")
             .agg(F.min(values).alias("low"), F.max(values).alias("high"))
             # Rows of one load that disagree decide nothing, but hide what came before.
             .withColumn("sales", F.when(F.col("low").eqNullSafe(F.col("high")), F.col("high.weekly_sales"))))
    users = history.select("store", "date", *[F.lead("date", k).over(w).alias(f"user{k}") for k in LAGS])
    load = F.struct("loaded_at", "batch_id", "sales")
    known = (loads.join(users, ["store", "date"]).groupBy("store", "date")
             .agg(*[F.max(F.when(F.col("loaded_at") < F.col(f"user{k}").cast("timestamp"), load))["sales"]
                    .alias(f"known{k}") for k in LAGS]))
    rows = history.join(known, ["store", "date"], "left").withColumns(
        {f"lag{k}_known": F.lag(f"known{k}", k).over(w) for k in LAGS})
    leaks = reduce(or_, [~F.col(f"lag{k}").eqNullSafe(F.col(f"lag{k}_known")) for k in LAGS])
    return trim_history(rows).select("store", "date", *[c for k in LAGS for c in (f"lag{k}", f"lag{k}_known")],
                                     leaks.alias("leaks"))


def gap_check(panel: DataFrame, days: int = 7) -> DataFrame:
    """Per store: any step other than ``days`` days, first and last date, row count."""
    w = series_window()
    step = F.datediff(F.col("date"), F.lag("date").over(w))
    return (panel.select("store", "date", step.alias("step"))
            .groupBy("store")
            .agg(F.coalesce(F.bool_or(F.col("step") != days), F.lit(False)).alias("has_gap"),
                 F.min("date").alias("min_date"),
                 F.max("date").alias("max_date"),
                 F.count(F.lit(1)).alias("n_weeks")))


def checked_history(panel: DataFrame, tol: float = 1e-8) -> DataFrame:
    """Untrimmed feature rows of the panel, stored once and then audited.

    The panel is evaluated a single time; the audits, and whatever the caller
    derives, read the stored rows.  Raises when a (store, date) key repeats or
    the leakage audit fails.
    """
    require_columns(panel)
    history = stored(history_features(panel.select(*REQUIRED_COLUMNS), with_lag3=True), "history")
    if not history.groupBy("store", "date").count().filter(F.col("count") > 1).isEmpty():
        raise ValueError("(store, date) repeats in the panel; features not built")
    audit = audit_leakage(history, tol).first()
    if not audit["passed"]:
        raise ValueError(f"leakage audit failed on {audit['n_failed']} rows")
    return history


def build_features(panel: DataFrame) -> DataFrame:
    """The 28-column feature table F from the clean panel, after its key and leakage checks."""
    return model_columns(trim_history(checked_history(panel)))


def head_per_store(features: DataFrame, n: int = 3) -> DataFrame:
    """Each store's first n feature rows by date."""
    w = series_window()
    return (features.withColumn("row_in_store", F.row_number().over(w))
            .filter(F.col("row_in_store") <= n)
            .select("store", "date", "row_in_store", "weekly_sales", "lag1", "lag8", "ma8",
                    "store_mean_to_prev"))
