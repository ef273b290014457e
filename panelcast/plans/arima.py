"""Per-store ARIMA / ARIMAX jobs: fits, forecasts, backtests and coefficients."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import arima as ar
from panelcast.operators import backtest as bt
from panelcast.operators import design as dm
from panelcast.operators.features import checked_history, trim_history
from panelcast.plans.ingest import clean_panel, feature_table
from panelcast.session import scratch_path, stored
from panelcast.sources import tables

SEASON_DAYS = 364
ORDER = ["p", "d", "q", "seasonal_d"]


def fold_rows(f: DataFrame, xreg: bool, k: int = 5, final_only: bool = False, folds_only: bool = False):
    """Scaled rows of the expanding folds (1..k) and the final split (fold 0),
    plus the per-fold scaler and the raw actuals of all held-out rows.

    With ``xreg`` the rows carry the arimax regressors, and rows that lack one
    are left out; without it only sales matter."""
    split = bt.split_by_dates(f)
    parts = []
    if not final_only:
        parts.append(bt.expanding_folds(split.filter(F.col("role") == "train").drop("role"), k))
    if not folds_only:
        final = split.withColumn("fold", F.lit(0)).withColumn(
            "role", F.when(F.col("role") == "test", "valid").otherwise(F.col("role")))
        parts.append(final)
    folded = parts[0]
    for p in parts[1:]:
        folded = folded.unionByName(p.select(*folded.columns))
    folded = folded.checkpoint(eager=True)
    stats = bt.fold_stats(folded).checkpoint(eager=True)
    scaled = bt.scaler_transform(folded, stats, by=("fold", "store"), zero_for_constant=True)
    actual = (folded.filter(F.col("role") == "valid")
              .select("fold", "store", "date", F.col("weekly_sales").alias("actual")))
    if not xreg:
        return scaled.select("fold", "store", "date", "role", "weekly_sales"), stats, actual
    wide = dm.design_wide(scaled.withColumn("y", F.col("weekly_sales")), "arimax",
                          keep=("fold", "store", "date", "role", "y"))
    wide = wide.withColumnRenamed("y", "weekly_sales")
    return wide, stats, actual


def score(forecasts: DataFrame, stats: DataFrame, actual: DataFrame) -> DataFrame:
    """Every held-out row with its forecast in sales units; ``yhat`` is null where there is none."""
    back = bt.scaler_inverse(forecasts, stats, col="yhat_scaled", by=("fold", "store"), out="yhat",
                             zero_for_constant=True)
    return (actual.join(back, ["fold", "store", "date"], "left")
            .select("fold", "store", "date", F.col("actual").alias("weekly_sales"), "yhat",
                    F.coalesce("status", F.lit("no forecast")).alias("status")))


def backtest(f: DataFrame, xreg: bool, exhaustive: bool = False, **folds: bool) -> tuple[DataFrame, DataFrame]:
    """The models of every fold, and its held-out rows with forecasts that know none of their sales."""
    rows, stats, actual = fold_rows(f, xreg, **folds)
    names = dm.feature_names("arimax") if xreg else []
    train = F.col("role") == "train"
    models = stored(ar.fit_models(rows.where(train), names, exhaustive), "arima-models")
    ahead = rows.where(~train).withColumn("weekly_sales", F.lit(None).cast("double"))
    return models, score(ar.forecast(models, ahead, names), stats, actual)


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen orders and fit per store on the final split's scaled training sales."""
    models, _ = backtest(feature_table(spark, data_dir), xreg=False, final_only=True)
    return models.select("store", *ORDER, "aicc", "n_train", "status")


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with the forecast of its store's model."""
    _, scored = backtest(feature_table(spark, data_dir), xreg=False, final_only=True)
    return scored.drop("fold")


def arima_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled WAPE per expanding fold with the exhaustive order search."""
    _, scored = backtest(feature_table(spark, data_dir), xreg=False, exhaustive=True, folds_only=True)
    return ar.pooled_wape(scored).orderBy("fold")


def holdout_row(scored: DataFrame, label: str) -> DataFrame:
    d = F.col("weekly_sales") - F.col("yhat")
    return scored.filter(F.col("weekly_sales").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("yhat").isNull()).alias("n_missing"),
        F.try_divide(F.sum(F.abs(d)), F.sum(F.when(F.col("yhat").isNotNull(), F.abs("weekly_sales"))))
        .alias("test_wape"),
        F.avg(d * d).alias("test_mse")).select(F.lit(label).alias("model"), "*")


def arima_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blind forecasts of the whole test window from each store's training series."""
    _, scored = backtest(feature_table(spark, data_dir), xreg=False, final_only=True)
    out_dir = out_dir or scratch_path(spark, "arima")
    scored.write.parquet(f"{out_dir}/scored")
    return holdout_row(spark.read.parquet(f"{out_dir}/scored"), "arima")


def arima_weekly_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every test week from the latest sales, with the models fitted before the first of them.

    Orders and coefficients stay as fitted; only the state of a model moves on.
    ``yhat_blind`` knows no test sales, ``yhat`` those of the weeks before its own.
    Below ``out_dir`` (a new folder) go the fitted ``models``, the ``updated`` ones
    that have seen all test sales, and the test ``wape`` of both forecasts.
    """
    out_dir = out_dir or scratch_path(spark, "arima-weekly")
    rows, stats, actual = fold_rows(feature_table(spark, data_dir), xreg=False, final_only=True)
    train = F.col("role") == "train"
    ar.fit_models(rows.where(train)).write.parquet(f"{out_dir}/models")
    models, test = spark.read.parquet(f"{out_dir}/models"), rows.where(~train)
    ar.update_models(models, test).write.parquet(f"{out_dir}/updated")
    blind = test.withColumn("weekly_sales", F.lit(None).cast("double"))
    parts = [score(ar.forecast(models, weeks), stats, actual).withColumn("kind", F.lit(kind))
             for kind, weeks in (("yhat_blind", blind), ("yhat", test))]
    scored = stored(parts[0].unionByName(parts[1]), "weekly-forecasts")
    ar.pooled_wape(scored, by=("kind",)).write.parquet(f"{out_dir}/wape")
    return (scored.where("yhat is not null").groupBy("store", "date").agg(
        F.first("weekly_sales").alias("weekly_sales"),
        *[F.max(F.when(F.col("kind") == k, F.col("yhat"))).alias(k) for k in ("yhat_blind", "yhat")]))


def arimax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with a forecast that knows its regressors."""
    _, scored = backtest(feature_table(spark, data_dir), xreg=True, final_only=True)
    return scored.drop("fold")


def arimax_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled WAPE of the regression models per expanding fold."""
    _, scored = backtest(feature_table(spark, data_dir), xreg=True, folds_only=True)
    return ar.pooled_wape(scored).orderBy("fold")


def arimax_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test WAPE using the actual test-period regressors; coefficients from the same fit."""
    models, scored = backtest(feature_table(spark, data_dir), xreg=True, final_only=True)
    out_dir = out_dir or scratch_path(spark, "arimax")
    scored.write.parquet(f"{out_dir}/scored")
    ar.coefficients(models).drop("fold").write.parquet(f"{out_dir}/coefficients")
    return holdout_row(spark.read.parquet(f"{out_dir}/scored"), "arimax")


def arimax_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """(store, feature, beta) of stores with 40+ training rows whose regression fit succeeded."""
    rows, _, _ = fold_rows(feature_table(spark, data_dir), xreg=True, final_only=True)
    return ar.coefficients(ar.fit_models(rows.where("role = 'train'"), dm.feature_names("arimax"))).drop("fold")


def importance_from_coefficients(coefs: DataFrame) -> DataFrame:
    return (coefs.groupBy("feature").agg(F.avg(F.abs("beta")).alias("mean_abs_beta"),
                                         F.countDistinct("store").alias("n_stores"))
            .orderBy(F.col("mean_abs_beta").desc(), "feature"))


def seasonal_naive_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Last year's sales of the same week as the forecast of every test week.

    A week more than a year into the test window takes its forecast from two
    years before, and so on, so no test week serves as one.  The scored rows are
    written below ``out_dir`` (a new folder).
    """
    out_dir = out_dir or scratch_path(spark, "seasonal-naive")
    history = checked_history(clean_panel(spark, data_dir))
    test = bt.split_by_dates(trim_history(history)).filter(F.col("role") == "test")
    first = F.lit(test.agg(F.min("date")).first()[0]).cast("date")
    years = F.floor(F.datediff("date", first) / SEASON_DAYS).cast("int") + 1
    rows = (test.filter(F.col("weekly_sales").isNotNull())
            .select("store", "date", "weekly_sales", F.date_sub("date", years * SEASON_DAYS).alias("source")))
    known = history.select("store", F.col("date").alias("source"), F.col("weekly_sales").alias("yhat"))
    (rows.join(known, ["store", "source"], "left").select("store", "date", "weekly_sales", "yhat")
     .write.parquet(f"{out_dir}/scored"))
    return holdout_row(spark.read.parquet(f"{out_dir}/scored"), "seasonal_naive")


def arima_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders chosen per store in every backtest fold (1 to 5) and in the final fit (fold 0)."""
    f = feature_table(spark, data_dir)
    parts = []
    for final in (False, True):
        rows, _, _ = fold_rows(f, xreg=False, final_only=final, folds_only=not final)
        train = F.col("role") == "train"
        series = (rows.groupBy("fold", "store").agg(F.count_if(train).alias("n_train"), F.count_if(~train).alias("n"))
                  .filter("n_train > 0 and n > 0").drop("n"))
        orders = ar.fit_models(rows.where(train), exhaustive=not final).select("fold", "store", *ORDER)
        parts.append(series.join(orders, ["fold", "store"], "left"))
    fits = stored(parts[0].unionByName(parts[1]), "orders")
    last = fits.filter("fold = 0 and p is not null").select("store", F.struct(*ORDER).alias("final"))
    same = F.when(F.col("p").isNotNull() & F.col("final").isNotNull(), F.struct(*ORDER) == F.col("final"))
    return fits.join(last, "store", "left").select("store", "fold", "n_train", *ORDER, same.alias("same_as_final"))


def forecast_next_weeks(spark: SparkSession, data_dir: str, weeks: int = 12, out_dir: str | None = None) -> DataFrame:
    """Forecast the next weeks of every store from all its sales.

    The forecasts and the run's entry are written below ``out_dir`` (a new folder)
    in the form of the tables ``model_forecasts`` and ``model_runs``.  A series too
    short or too even for a model is continued at its mean.
    """
    out_dir = out_dir or scratch_path(spark, "next-weeks")
    started = time.monotonic()
    sales = stored(clean_panel(spark, data_dir).filter(F.col("weekly_sales").isNotNull())
                   .select("store", "date", "weekly_sales"), "sales")
    stats = bt.scaler_fit(sales, ["weekly_sales"])
    ahead = (sales.groupBy("store").agg(F.max("date").alias("origin"))
             .select("store", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("horizon"), "origin")
             .select("store", F.date_add("origin", F.col("horizon") * 7).alias("date"), "horizon"))
    train = bt.scaler_transform(sales, stats, ["weekly_sales"], zero_for_constant=True)
    models = ar.fit_models(train.withColumn("fold", F.lit(0)))
    found = ar.forecast(models, ahead.select(F.lit(0).alias("fold"), "store", "date",
                                             F.lit(None).cast("double").alias("weekly_sales")))
    scaled = ahead.join(found.select("store", "date", "yhat_scaled"), ["store", "date"], "left").fillna(0.0, ["yhat_scaled"])
    yhat = bt.scaler_inverse(scaled, stats, col="yhat_scaled", out="yhat", zero_for_constant=True)

    known = tables.read_table(spark, data_dir, "model_runs").select("run_id").unionByName(
        tables.read_table(spark, data_dir, "model_forecasts").select("run_id"))
    run_id = F.lit((known.agg(F.max("run_id")).first()[0] or 0) + 1).cast("long").alias("run_id")
    (yhat.select(run_id, "store", F.col("date").alias("target_date"), "horizon", "yhat",
                 F.current_timestamp().alias("issued_at")).write.parquet(f"{out_dir}/model_forecasts"))
    (spark.range(1).select(run_id, F.lit("ARIMA").alias("model"), F.lit("sales").alias("feature_set"),
                           F.lit(None).cast("int").alias("n_features"),
                           F.lit(time.monotonic() - started).alias("train_seconds"),
                           F.current_timestamp().alias("trained_at"), F.lit(f"weeks={weeks}").alias("params"))
     .write.parquet(f"{out_dir}/model_runs"))
    return spark.read.parquet(f"{out_dir}/model_forecasts").select("store", "target_date", "horizon", "yhat")
