"""Backtest planning jobs: splits, folds, scalers and design matrices over F."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import backtest as bt
from panelcast.operators import design as dm
from panelcast.plans.ingest import clean_panel, feature_table


def final_split(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """F with ``role`` 'train' or 'test' by distinct dates."""
    return bt.split_by_dates(feature_table(spark, data_dir), frac)


def split_by_dates(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    return final_split(spark, data_dir, frac).select("store", "date", "role")


def split_by_rows(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    return bt.split_by_rows(clean_panel(spark, data_dir), frac).select("store", "date", "role")


def split_by_days(spark: SparkSession, data_dir: str, days: int = 52) -> DataFrame:
    return bt.split_by_days(clean_panel(spark, data_dir), days).select("store", "date", "data_set")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_split(spark, data_dir).filter(F.col("role") == "train").drop("role")


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return bt.expanding_folds(training_rows(spark, data_dir), k).select("fold", "store", "date", "role")


def calendar_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.calendar_folds(training_rows(spark, data_dir)).select("fold", "store", "date", "role")


def folds_with_final(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding folds 1..k of the training dates plus the final split as fold 0."""
    split = final_split(spark, data_dir)
    folds = bt.expanding_folds(split.filter(F.col("role") == "train").drop("role"), k)
    return bt.with_final_split(folds, split)


def fold_ranges(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return bt.fold_ranges(folds_with_final(spark, data_dir, k))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.scaler_fit(training_rows(spark, data_dir))


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    f = final_split(spark, data_dir)
    stats = bt.scaler_fit(f.filter(F.col("role") == "train"))
    return bt.scaler_transform(f, stats, keep=["store", "date"])


def scaler_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    f = final_split(spark, data_dir)
    stats = bt.scaler_fit(f.filter(F.col("role") == "train"))
    scaled = bt.scaler_transform(f, stats, keep=["store", "date"]).select("store", "date", "weekly_sales")
    return bt.scaler_inverse(scaled, stats).select("store", "date", "weekly_sales")


def scale_folds(spark: SparkSession, data_dir: str, raw_target: bool = False) -> DataFrame:
    out = bt.scale_folds(folds_with_final(spark, data_dir), raw_target=raw_target)
    return out.select("fold", "store", "date", "role", *bt.SCALED_COLUMNS)


def design_matrix(spark: SparkSession, data_dir: str, preset: str = "full") -> DataFrame:
    return dm.design_matrix(feature_table(spark, data_dir), preset)


def varying_regressors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per (fold, store), the arimax regressors with two or more distinct training values."""
    folded = folds_with_final(spark, data_dir, k)
    wide = dm.design_wide(folded.filter(F.col("role") == "train"), "arimax", keep=("fold", "store"))
    names = dm.feature_names("arimax")
    spread = wide.groupBy("fold", "store").agg(
        *[(F.max(F.col(f"`{n}`")) > F.min(F.col(f"`{n}`"))).alias(n) for n in names])
    long = spread.unpivot(["fold", "store"], names, "feature", "varies")
    return long.filter(F.col("varies")).select("fold", "store", "feature")
