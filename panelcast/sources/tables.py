"""Readers and writers for the feed, the model registry and the feature table.

Every reader declares its schema, so a scan never infers types and Parquet
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_WEEKS_SCHEMA = T.StructType([
    T.StructField("Store", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Weekly_Sales", T.DoubleType()),
    T.StructField("Holiday_Flag", T.IntegerType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Fuel_Price", T.DoubleType()),
    T.StructField("CPI", T.DoubleType()),
    T.StructField("Unemployment", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

# The columns of the raw files, before delivery adds its own.
SALES_SCHEMA = T.StructType(STORE_WEEKS_SCHEMA.fields[:8])

FEED_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("checksum", T.StringType()),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("train_seconds", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("params", T.StringType()),
])

MODEL_FORECASTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("store", T.LongType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("issued_at", T.TimestampType()),
])

FEATURE_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("store", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "store_weeks": STORE_WEEKS_SCHEMA,
    "feed_batches": FEED_BATCHES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_forecasts": MODEL_FORECASTS_SCHEMA,
    "feature_weights": FEATURE_WEIGHTS_SCHEMA,
}

# The 28 columns of the feature table, in their saved order.
FEATURE_SCHEMA = T.StructType([
    T.StructField("store", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("is_q4", T.BooleanType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("holiday_flag", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("fuel_price", T.DoubleType()),
    T.StructField("cpi", T.DoubleType()),
    T.StructField("unemployment", T.DoubleType()),
    T.StructField("lag1", T.DoubleType()),
    T.StructField("lag2", T.DoubleType()),
    T.StructField("lag4", T.DoubleType()),
    T.StructField("lag8", T.DoubleType()),
    T.StructField("ma4", T.DoubleType()),
    T.StructField("ma8", T.DoubleType()),
    T.StructField("store_mean_to_prev", T.DoubleType()),
    T.StructField("store_sd_to_prev", T.DoubleType()),
    T.StructField("sin1", T.DoubleType()),
    T.StructField("cos1", T.DoubleType()),
    T.StructField("sin2", T.DoubleType()),
    T.StructField("cos2", T.DoubleType()),
    T.StructField("is_holiday_num", T.IntegerType()),
    T.StructField("inter_holiday_lag1", T.DoubleType()),
    T.StructField("inter_temp_holiday", T.DoubleType()),
    T.StructField("inter_cpi_unemp", T.DoubleType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project tables from ``data_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_weeks")


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """The eight columns of raw weekly CSV files as trimmed text, found by their header names.

    Empty text and 'NA' are null.  Raises when a column is missing; files whose
    header differs from the first one's fail when they are read.
    """
    lines = spark.read.csv(path, header=True, enforceSchema=False)
    missing = [c for c in SALES_SCHEMA.fieldNames() if c not in lines.columns]
    if missing:
        raise ValueError(f"columns missing in {path}: {missing}")
    text = {c: F.regexp_replace(c, r"^\s+|\s+$", "") for c in SALES_SCHEMA.fieldNames()}
    return lines.select(*[F.when(~t.isin("", "NA"), t).alias(c) for c, t in text.items()])


def as_sales(text: DataFrame) -> DataFrame:
    """Typed columns of :func:`read_sales_text`; a value that does not fit its column is null."""
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SALES_SCHEMA])


def misfit_lines(text: DataFrame) -> DataFrame:
    """The lines holding a value that does not fit its column."""
    misfit = [F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in SALES_SCHEMA]
    return text.filter(reduce(or_, misfit))


def write_features_table(df: DataFrame, path: str) -> None:
    """Type-preserving snapshot of the feature table (Parquet)."""
    df.select(*FEATURE_COLUMNS).write.parquet(path)


def write_features_csv(df: DataFrame, path: str) -> None:
    """The feature table as text: header, 'NA' for null, ISO dates."""
    (df.select(*FEATURE_COLUMNS)
       .write
       .option("header", True).option("nullValue", "NA").option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table written by :func:`write_features_csv`, types restored."""
    return (spark.read.schema(FEATURE_SCHEMA)
            .option("header", True).option("nullValue", "NA").option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def nan_to_null(c):
    """NaN is not a value in this project: it becomes null on ingest."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
