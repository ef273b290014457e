"""LASSO jobs: penalty grid, fits, path, cross-validation and holdouts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.lasso_solver import lambda_grid, solve_path
from panelcast.operators import backtest as bt
from panelcast.operators import design as dm
from panelcast.operators import explore as ex
from panelcast.operators import lasso as ls
from panelcast.plans.ingest import clean_panel, feature_table
from panelcast.session import scratch_path, stored


# Engineered predictors by kind, for measuring what each kind adds.
FEATURE_GROUPS = {
    "covariates": ["holiday_flagHoliday", "temperature", "fuel_price", "cpi", "unemployment"],
    "calendar": ["year", "month", "week", "is_q4TRUE", "is_q4FALSE"],
    "history": ["lag1", "lag2", "lag4", "lag8", "ma4", "ma8", "store_mean_to_prev", "store_sd_to_prev"],
    "seasonal": ["sin1", "cos1", "sin2", "cos2"],
    "interactions": ["inter_holiday_lag1", "inter_temp_holiday", "inter_cpi_unemp"],
}


@dataclass
class Prepared:
    train: DataFrame          # scaled, complete design rows of the training dates
    test: DataFrame           # the same of the test dates; ``actual`` holds the sales as delivered
    stats: DataFrame          # per-store scaler of the training rows
    raw_train: DataFrame      # unscaled training rows of F
    features: list[str]


def prepare(f: DataFrame, preset: str, frac: float = 0.8, stats: DataFrame | None = None) -> Prepared:
    """Split F by dates, scale with training statistics (constant columns as 0),
    and build complete design rows of ``preset`` with scaled weekly_sales as y.

    ``stats`` is the scaler of a saved model; without it one is fitted.
    """
    split = bt.split_by_dates(f, frac)
    raw_train = split.filter(F.col("role") == "train").drop("role")
    if stats is None:
        stats = stored(bt.scaler_fit(raw_train), "scaler")
    scaled = bt.scaler_transform(split.withColumn("actual", F.col("weekly_sales")), stats,
                                 zero_for_constant=True)
    features = dm.feature_names(preset)
    wide = dm.design_wide(scaled.withColumn("y", F.col("weekly_sales")), preset,
                          keep=("store", "date", "role", "actual", "y"))
    wide = wide.dropna(subset=["y"]).withColumnRenamed("y", "weekly_sales")
    wide = stored(wide, "design")
    return Prepared(wide.filter(F.col("role") == "train"), wide.filter(F.col("role") == "test"),
                    stats, raw_train, features)


def _cv_rows(prep: Prepared, preset: str):
    """Calendar folds on the training rows, each rescaled with its own training stats."""
    folds = bt.calendar_folds(prep.raw_train)
    scaled = bt.scale_folds(folds, zero_for_constant=True)
    wide = dm.design_wide(scaled.withColumn("y", F.col("weekly_sales")), preset,
                          keep=("fold", "store", "date", "role", "y"))
    return wide.dropna(subset=["y"]).withColumnRenamed("y", "weekly_sales")


def grid_for(prep: Prepared):
    return lambda_grid(ls.fit_moments(prep.train, prep.features))


@dataclass
class Tuned:
    lam: float
    b0: float
    b: np.ndarray
    cv: list                  # (lambda_index, fold, lambda, mse)
    best: int                 # the lambda_index chosen


def tune(train: dict, folds: dict) -> Tuned:
    """Choose the penalty on the folds and fit it, from the sums of their rows alone."""
    m = ls.to_moments(train)
    lams = lambda_grid(m)
    cv, best = ls.validation_errors(folds, lams)
    lam = float(lams[best - 1])
    return Tuned(lam, *ls.solve(m, lam), cv, best)


def lasso_lambda_grid(spark: SparkSession, data_dir: str, preset: str = "full") -> DataFrame:
    prep = prepare(feature_table(spark, data_dir), preset)
    lams = grid_for(prep)
    return spark.createDataFrame([(k + 1, float(v)) for k, v in enumerate(lams)],
                                 "lambda_index int, lambda double")


def lasso_fit(spark: SparkSession, data_dir: str, lam: float = 0.01, preset: str = "full",
              out_dir: str | None = None) -> DataFrame:
    """Coefficients at one penalty, saved with their scaler below ``out_dir`` (a new folder)."""
    prep = prepare(feature_table(spark, data_dir), preset)
    b0, b = ls.fit(prep.train, prep.features, lam)
    coefs = ls.coef_table(spark, prep.features, b0, b)
    save_lasso(coefs, prep.stats, out_dir or scratch_path(spark, "lasso-fit"))
    return coefs


def save_lasso(coefs: DataFrame, stats: DataFrame, out_dir: str) -> None:
    """Coefficients and the scaler they were fitted with, as Parquet tables."""
    coefs.coalesce(1).write.parquet(f"{out_dir}/coefficients")
    stats.write.parquet(f"{out_dir}/scaler")


def lasso_cv(spark: SparkSession, data_dir: str, preset: str = "full") -> DataFrame:
    prep = prepare(feature_table(spark, data_dir), preset)
    lams = grid_for(prep)
    rows, best = ls.cross_validate(_cv_rows(prep, preset), prep.features, lams)
    return ls.cv_table(spark, rows, best)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path of the raw preset on unscaled training rows, y = weekly_sales."""
    split = bt.split_by_dates(feature_table(spark, data_dir))
    train = split.filter(F.col("role") == "train")
    feats = dm.feature_names("raw")
    wide = dm.design_wide(train.withColumn("y", F.col("weekly_sales")), "raw", keep=("store", "date", "y"))
    wide = wide.dropna(subset=["y"]).withColumnRenamed("y", "weekly_sales")
    lams, b0, b = ls.path(wide, feats)
    return ls.path_table(spark, feats, lams, b0, b)


def lasso_path_norms(spark: SparkSession, data_dir: str, include_intercept: bool = True) -> DataFrame:
    return ls.path_norms(lasso_path(spark, data_dir), include_intercept)


def lasso_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of every engineered feature at every penalty, and where it first enters.

    The two fourth-quarter dummies are opposites, so only the difference of
    their coefficients is determined; they are reported as one feature.
    """
    prep = prepare(feature_table(spark, data_dir), "full")
    m = ls.fit_moments(prep.train, prep.features)
    lams = lambda_grid(m)
    _, b = solve_path(m, lams)
    _, best = ls.validation_errors(ls.fold_sums(_cv_rows(prep, "full"), prep.features), lams)
    coefs = dict(zip(prep.features, b.T))
    coefs["is_q4"] = coefs.pop("is_q4TRUE") - coefs.pop("is_q4FALSE")
    rows = []
    for name, path in coefs.items():
        entry = next((k + 1 for k, v in enumerate(path) if v != 0.0), None)
        rows += [(k + 1, float(lams[k]), name, float(v), bool(v != 0.0), entry, k + 1 == best)
                 for k, v in enumerate(path)]
    return spark.createDataFrame(rows, "lambda_index int, lambda double, feature string, coef double, "
                                       "selected boolean, entry_index int, is_best boolean")


def to_sales(scored: DataFrame, stats: DataFrame) -> DataFrame:
    """``yhat_scaled`` as ``yhat`` in sales units beside the delivered sales."""
    back = bt.scaler_inverse(scored, stats, col="yhat_scaled", out="yhat", zero_for_constant=True)
    return back.withColumn("weekly_sales", F.col("actual"))


def holdout_metrics(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    d = F.col("weekly_sales") - F.col("yhat")
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_test"),
                                   F.avg(d * d).alias("test_mse"),
                                   F.try_divide(F.sum(F.abs(d)), F.sum(F.abs("weekly_sales"))).alias("test_wape"))


def lasso_holdout(spark: SparkSession, f: DataFrame, preset: str, label: str,
                  out_dir: str | None = None) -> DataFrame:
    """Tune, refit and score the test dates; scored rows, coefficients, scaler and
    cross-validation table are written below ``out_dir`` (a new folder)."""
    out_dir = out_dir or scratch_path(spark, label)
    prep = prepare(f, preset)
    fit = tune(ls.row_sums(prep.train, prep.features), ls.fold_sums(_cv_rows(prep, preset), prep.features))
    save_lasso(ls.coef_table(spark, prep.features, fit.b0, fit.b), prep.stats, out_dir)
    ls.cv_table(spark, fit.cv, fit.best).write.parquet(f"{out_dir}/cv")
    scored = to_sales(ls.predict(prep.test, prep.features, fit.b0, fit.b, out="yhat_scaled"), prep.stats)
    scored.select("store", "date", "weekly_sales", "yhat").write.parquet(f"{out_dir}/scored")
    m = holdout_metrics(spark.read.parquet(f"{out_dir}/scored"))
    return m.select(F.lit(label).alias("model"), F.lit(fit.lam).alias("best_lambda"),
                    F.lit(int(np.count_nonzero(fit.b))).alias("n_features"), "n_test", "test_mse", "test_wape")


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the full LASSO, and of the same without each group of features.

    Every run is tuned on its own.  Leaving predictors out only drops rows and
    columns of the summed products, so the data is read once for all runs.
    """
    prep = prepare(feature_table(spark, data_dir), "full")
    train = ls.row_sums(prep.train, prep.features)
    folds = ls.fold_sums(_cv_rows(prep, "full"), prep.features)
    scored, runs = prep.test, []
    for left_out, group in {"none": [], **FEATURE_GROUPS}.items():
        keep = [i for i, name in enumerate(prep.features) if name not in group]
        fit = tune(ls.restrict(train, keep), {k: ls.restrict(s, keep) for k, s in folds.items()})
        scored = ls.predict(scored, [prep.features[i] for i in keep], fit.b0, fit.b, out=f"without_{left_out}")
        runs.append((left_out, fit.lam, int(np.count_nonzero(fit.b))))
    names = [F.struct(F.lit(run[0]).alias("left_out"), F.col(f"without_{run[0]}").alias("yhat_scaled"))
             for run in runs]
    long = scored.select("store", "date", "actual", F.inline(F.array(*names)))
    errors = holdout_metrics(to_sales(long, prep.stats), ("left_out",))
    settings = spark.createDataFrame(runs, "left_out string, best_lambda double, n_features int")
    return settings.join(errors, "left_out", "left")


def lasso_full_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return lasso_holdout(spark, feature_table(spark, data_dir), "full", "lasso_full", out_dir)


def lasso_baseline_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return lasso_holdout(spark, feature_table(spark, data_dir), "baseline", "lasso_baseline", out_dir)


def raw_study_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training and test rows of the first study, and its predictors.

    Values are z-scored over all dates, and the rows are split in date order.
    """
    panel = clean_panel(spark, data_dir)
    z = ex.zscore_by_store(panel)
    zp = (panel.select("store", "date", "holiday_flag").join(z, ["store", "date"])
          .select("store", "date", "holiday_flag",
                  *[F.col(f"{c}_z").alias(c) for c in ex.MEASURES]))
    wide = dm.design_wide(bt.split_by_rows(zp).withColumn("y", F.col("weekly_sales")), "raw",
                          keep=("store", "date", "role", "y"))
    wide = stored(wide.dropna(subset=["y"]).withColumnRenamed("y", "weekly_sales"), "raw-study")
    return (wide.filter(F.col("role") == "train").drop("role"), wide.filter(F.col("role") == "test"),
            dm.feature_names("raw"))


def _plans(train: DataFrame) -> dict[str, list[bt.CalendarFold]]:
    """Folds that train on all earlier dates, and folds that train on the last six months."""
    first, last = train.agg(F.min("date"), F.max("date")).first()
    if last is None:
        raise ValueError("no complete training rows")
    return {"growing": bt.calendar_plan(first, last),
            "sliding": bt.calendar_plan(first, last, initial_months=6, sliding=True)}


def lasso_raw_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first study: in-sample z-scores, a row-order split, calendar CV on raw predictors."""
    train, test, feats = raw_study_rows(spark, data_dir)
    folds = ls.calendar_sums(train, feats, _plans(train))["growing"]
    fit = tune(ls.row_sums(train, feats), folds)
    out_dir = out_dir or scratch_path(spark, "lasso-raw")
    ls.coef_table(spark, feats, fit.b0, fit.b).write.parquet(f"{out_dir}/coefficients")
    (ls.predict(test, feats, fit.b0, fit.b).select("store", "date", "weekly_sales", "yhat")
     .write.parquet(f"{out_dir}/scored"))
    d = F.col("weekly_sales") - F.col("yhat")
    m = spark.read.parquet(f"{out_dir}/scored").agg(F.count(F.lit(1)).alias("n_test"),
                                           F.avg(d * d).alias("test_mse_scaled"))
    return m.select(F.lit("lasso_raw").alias("model"), F.lit(fit.lam).alias("best_lambda"),
                    F.lit(int(np.count_nonzero(fit.b))).alias("n_features"), "n_test", "test_mse_scaled")


def lasso_window_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether old weeks help: the first study tuned on growing and on sliding training windows.

    One row per plan and predictor.  The dates of every fold are written below
    ``out_dir`` (a new folder).
    """
    train, test, feats = raw_study_rows(spark, data_dir)
    plans = _plans(train)
    every = [(name, f.fold, f.start, f.cut, f.end) for name, folds in plans.items() for f in folds]
    dates = spark.createDataFrame(every, "plan string, fold int, start date, cut date, end date")
    ranges = train.select("date").distinct().join(
        F.broadcast(dates), (F.col("date") <= F.col("end")) & (F.col("start").isNull() | (F.col("date") > F.col("start"))))
    role = F.when(F.col("date") <= F.col("cut"), "train").otherwise("valid").alias("role")
    ranges.select("plan", "fold", "date", role).write.parquet(f"{out_dir or scratch_path(spark, 'windows')}/fold_dates")

    whole, sums = ls.row_sums(train, feats), ls.calendar_sums(train, feats, plans)
    rows, errors = [], []
    for name, folds in plans.items():
        fit = tune(whole, sums[name])
        scores = [mse for k, _, _, mse in fit.cv if k == fit.best]
        test = ls.predict(test, feats, fit.b0, fit.b, out=name)
        errors.append(F.avg(F.pow(F.col("weekly_sales") - F.col(name), 2)).alias(name))
        rows += [(name, f, len(folds), fit.lam, float(np.mean(scores)), float(v)) for f, v in zip(feats, fit.b)]
    found = test.agg(*errors).first()
    return spark.createDataFrame([(*r, found[r[0]]) for r in rows], "plan string, feature string, n_folds int, "
                                 "best_lambda double, cv_mse double, coef double, test_mse_scaled double")
