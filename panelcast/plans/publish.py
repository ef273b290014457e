"""Atomic publication of a set of tables.

Tables are written under ``<root>/v=<version>/<name>``.  A version is live once
its empty marker file exists, and readers take the newest live version, so they
see all tables of one version or all of another.  Nothing is renamed, replaced
or deleted: a publication that stops half-way leaves the live version as it was,
on object stores too.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def new_version() -> str:
    """A name that sorts after those given out before."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish_tables(spark: SparkSession, root: str, built: dict[str, DataFrame]) -> dict[str, int]:
    """Write the tables as one new version; returns their row counts."""
    version = new_version()
    counts = {}
    for name, df in built.items():
        path = f"{root}/v={version}/{name}"
        df.write.parquet(path)
        counts[name] = spark.read.schema(df.schema).parquet(path).count()
    marker, fs = _path(spark, f"{root}/v={version}/{MARKER}")
    fs.create(marker, False).close()
    return counts


def current_version(spark: SparkSession, root: str) -> str | None:
    pattern, fs = _path(spark, f"{root}/v=*/{MARKER}")
    live = [s.getPath().getParent().getName() for s in fs.globStatus(pattern) or []]
    return max(live).removeprefix("v=") if live else None


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/v={current_version(spark, root)}/{name}")
