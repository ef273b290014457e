"""Exploration jobs over the clean panel, and the one-job exploration run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import explore as ex
from panelcast.operators import features as feat
from panelcast.plans.ingest import clean_panel
from panelcast.session import scratch_path, stored


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.panel_shape(clean_panel(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel is stored first, as the profile reads it several times."""
    return ex.profile_columns(stored(clean_panel(spark, data_dir), "panel"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.missing_counts(clean_panel(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.numeric_ranges(clean_panel(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.distinct_counts(clean_panel(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.numeric_summary(clean_panel(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.approx_sales_quantiles(clean_panel(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.histograms(clean_panel(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.value_counts(clean_panel(spark, data_dir))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.distinct_keys(clean_panel(spark, data_dir))


def total_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.total_sales_by_date(clean_panel(spark, data_dir))


def holiday_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.holiday_sales_by_date(clean_panel(spark, data_dir))


def holiday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.holiday_summary(clean_panel(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.store_summary(clean_panel(spark, data_dir))


def store_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.store_sales_by_date(clean_panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.correlation_matrix(clean_panel(spark, data_dir))


def linear_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.linear_trends(clean_panel(spark, data_dir))


def holiday_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.holiday_year_crosstab(clean_panel(spark, data_dir))


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.unpivot_metrics(clean_panel(spark, data_dir))


def zscore_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.zscore_by_store(clean_panel(spark, data_dir))


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.top_stores(ex.store_summary(clean_panel(spark, data_dir)))


def store_history(spark: SparkSession, data_dir: str, store: int = 1, start: str = "2010-01-01",
                  end: str = "2013-12-31", days: int = 52) -> DataFrame:
    return ex.store_history(clean_panel(spark, data_dir), store, start, end, days)


def sort_panel(spark: SparkSession, data_dir: str, order: str = "store_date",
               n: int | None = None) -> DataFrame:
    return ex.sort_panel(clean_panel(spark, data_dir), order, n)


EXPLORATION_TABLES = {
    "panel_shape": ex.panel_shape,
    "profile_columns": ex.profile_columns,
    "missing_counts": ex.missing_counts,
    "numeric_ranges": ex.numeric_ranges,
    "distinct_counts": ex.distinct_counts,
    "numeric_summary": ex.numeric_summary,
    "gap_check": feat.gap_check,
    "histograms": ex.histograms,
    "value_counts": ex.value_counts,
    "total_sales_by_date": ex.total_sales_by_date,
    "holiday_sales_by_date": ex.holiday_sales_by_date,
    "holiday_summary": ex.holiday_summary,
    "store_summary": ex.store_summary,
    "correlation_matrix": ex.correlation_matrix,
    "linear_trends": ex.linear_trends,
    "holiday_year_crosstab": ex.holiday_year_crosstab,
    "top_stores": lambda p: ex.top_stores(ex.store_summary(p)),
}


def explore_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write all seventeen exploration tables in one job.

    The clean panel is computed once and stored as a table in the shared folder,
    so every summary scans only the columns it needs.
    Returns (table_name, n_rows) per written table.  Fails before writing
    anything when a required column is missing.
    """
    panel = clean_panel(spark, data_dir)
    feat.require_columns(panel)
    panel = stored(panel, "panel")
    out_dir = out_dir or scratch_path(spark, "explore")
    rows = []
    for name, build in EXPLORATION_TABLES.items():
        path = f"{out_dir}/{name}"
        build(panel).write.parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")
