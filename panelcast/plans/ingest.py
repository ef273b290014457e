"""Table-level ingest jobs: feed to clean panel, merges, audits, feature table.

Each job takes a SparkSession and the folder holding the project tables and
returns a DataFrame; jobs that publish tables take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import panel as pnl
from panelcast.plans.publish import new_version
from panelcast.session import scratch_path, stored
from panelcast.sources import panel_table, tables


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """P: the clean panel over the whole feed."""
    return pnl.clean_panel(tables.read_store_weeks(spark, data_dir))


def load_store_weeks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into a stored clean panel at ``out_dir`` (a new folder), with its
    quarantined keys and rows beside it, and return the panel."""
    table = out_dir or scratch_path(spark, "panel")
    panel_table.append_feed(tables.read_store_weeks(spark, data_dir), table)
    return panel_table.read_panel(spark, table)


def read_sales_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read raw weekly CSV files into typed panel columns, one row per line.

    Lines with a value that does not fit its column are reported below
    ``out_dir`` (a new folder); the value itself becomes null.
    """
    text = tables.read_sales_text(spark, path)
    tables.misfit_lines(text).write.parquet(f"{out_dir or scratch_path(spark, 'csv')}/misfit_lines")
    return pnl.panel_values(tables.as_sales(text))


def merge_store_weeks(spark: SparkSession, data_dir: str, cutoff: str = "2012-06-01 00:00:00",
                      work_dir: str | None = None) -> DataFrame:
    """Store P as of load time ``cutoff``, then upsert the rows loaded after it.

    Each delivery is decided on its own and appended, so the cost of a merge
    follows the delivery, not the panel; running it again changes nothing.
    """
    raw = tables.read_store_weeks(spark, data_dir)
    ts = F.to_timestamp(F.lit(cutoff))
    table = work_dir or scratch_path(spark, "merge")
    panel_table.append_feed(raw.filter(F.col("loaded_at") <= ts), table)
    panel_table.append_feed(raw.filter(F.col("loaded_at") > ts), table)
    return panel_table.read_panel(spark, table)


def quarantine_store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row kept out of the panel for a fault, with the reason and its file."""
    return pnl.faulty_rows(tables.read_store_weeks(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return pnl.duplicate_keys(tables.read_store_weeks(spark, data_dir), strict=strict)


def reconcile_feed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_store_weeks(spark, data_dir).select("batch_id", "loaded_at")
    return pnl.reconcile_batches(raw, tables.read_table(spark, data_dir, "feed_batches"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """F over the clean panel of the whole feed, with the key and leakage gates."""
    return feat.build_features(clean_panel(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build F and write it below ``out_dir`` (a new folder) as Parquet and as CSV,
    which is read back and compared, with the warm-up and gap audits beside it."""
    out_dir = out_dir or scratch_path(spark, "feature-table")
    history = feat.checked_history(clean_panel(spark, data_dir))
    tables.write_features_table(feat.trim_history(history), f"{out_dir}/features")
    f = spark.read.schema(tables.FEATURE_SCHEMA).parquet(f"{out_dir}/features")
    tables.write_features_csv(f, f"{out_dir}/features_csv")
    if _content(tables.read_features_csv(spark, f"{out_dir}/features_csv")) != _content(f):
        raise ValueError("feature CSV does not read back equal to the Parquet table")
    feat.audit_warmup(history).write.parquet(f"{out_dir}/audit_warmup")
    feat.gap_check(history).write.parquet(f"{out_dir}/gap_check")
    return f


def _content(df: DataFrame) -> tuple:
    """Row count and summed row hashes: equal for equal rows in any order, without a shuffle."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first())


def pretrim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean_panel(spark, data_dir).select(*feat.REQUIRED_COLUMNS)
    return feat.history_features(panel, with_lag3=True)


def audit_warmup(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return feat.audit_warmup(pretrim_features(spark, data_dir), n)


def audit_leakage(spark: SparkSession, data_dir: str, tol: float = 1e-8) -> DataFrame:
    return feat.audit_leakage(pretrim_features(spark, data_dir), tol)


def audit_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose lagged sales were unknown or different when their week came."""
    typed = pnl.typed_rows(tables.read_store_weeks(spark, data_dir)).filter(F.col("date").isNotNull())
    return feat.audit_late_data(feat.checked_history(clean_panel(spark, data_dir)), typed)


def gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.gap_check(clean_panel(spark, data_dir))


def head_per_store(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return feat.head_per_store(feature_table(spark, data_dir), n)


def update_features_incremental(spark: SparkSession, data_dir: str,
                                cutoff: str = "2012-06-01 00:00:00",
                                work_dir: str | None = None) -> DataFrame:
    """Features as of ``cutoff``, then a merge of later rows and a rebuild of
    only the stores whose panel rows changed.

    A store's features depend only on its own series, so recomputing the
    changed stores' series reproduces a full rebuild.
    """
    raw = tables.read_store_weeks(spark, data_dir)
    ts = F.to_timestamp(F.lit(cutoff))
    work_dir = work_dir or scratch_path(spark, "features")
    panel, features = f"{work_dir}/panel", f"{work_dir}/features"
    panel_table.append_feed(raw.filter(F.col("loaded_at") <= ts), panel)
    old = panel_table.read_panel(spark, panel)
    store_features(feat.build_features(old), old.select("store").distinct(), features)

    late = raw.filter(F.col("loaded_at") > ts)
    # Rows loaded later win every week they name, so they name the changed stores.
    changed = stored(pnl.typed_rows(late).filter(F.col("date").isNotNull()).select("store").distinct(),
                     "changed-stores")
    panel_table.append_feed(late, panel)
    series = panel_table.read_panel(spark, panel).join(changed, "store", "left_semi")
    store_features(feat.build_features(series), changed, features)
    return read_features(spark, features)


def store_features(f: DataFrame, stores: DataFrame, table: str) -> None:
    """Append new feature rows of ``stores``; the second write makes them the live ones."""
    version = F.lit(new_version()).alias("version")
    f.select(*tables.FEATURE_COLUMNS, version).write.mode("append").parquet(f"{table}/rows")
    stores.select("store", version).write.mode("append").parquet(f"{table}/versions")


def read_features(spark: SparkSession, table: str) -> DataFrame:
    """The feature rows of each store's newest version."""
    live = spark.read.parquet(f"{table}/versions").groupBy("store").agg(F.max("version").alias("version"))
    return (spark.read.parquet(f"{table}/rows").join(live, ["store", "version"], "left_semi")
            .select(*tables.FEATURE_COLUMNS))
