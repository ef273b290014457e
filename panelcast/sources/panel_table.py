"""The stored clean panel: decided weeks and rejected rows, both append-only.

A delivery appends the winners it decides to ``<table>/weeks`` and the rows
whose date does not parse to ``<table>/rejected``.  Nothing stored is replaced
or removed: readers take the newest decision of each (store, date), a hash
aggregation that combines before the shuffle.  Hence a small delivery costs a
small write however large the panel is, a write that fails leaves the table as
it was, and a repeated delivery changes no result.

A key whose newest rows conflict is stored with ``conflict`` set, so that it
hides the value that an earlier delivery gave.  Rows of one load may come in
several deliveries: readers compare what these decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import panel as pnl

def append_weeks(won: DataFrame, table: str, by_date: bool = False) -> None:
    """Store the winners of :func:`panelcast.operators.panel.winners`.

    With ``by_date`` each date has its own folder, for readers of single weeks;
    a table keeps the layout of its first delivery.
    """
    rows = won.select(*pnl.CLEAN_COLUMNS, "conflict")
    if by_date:
        rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(f"{table}/weeks")
    else:
        rows.sortWithinPartitions("store", "date").write.mode("append").parquet(f"{table}/weeks")


def append_rejected(rejected: DataFrame, table: str) -> None:
    rejected.write.mode("append").parquet(f"{table}/rejected")


def append_feed(raw: DataFrame, table: str) -> None:
    """Upsert feed rows: decide their weeks, and set aside the rows without a date."""
    typed = pnl.typed_rows(raw)
    append_weeks(pnl.winners(typed.filter(F.col("date").isNotNull())), table)
    append_rejected(pnl.rejected_rows(typed), table)


def read_weeks(spark: SparkSession, table: str) -> DataFrame:
    """The newest decision of every (store, date), conflicting ones included."""
    code = F.when(F.col("holiday_flag") == "Holiday", 1).when(F.col("holiday_flag") == "Non-Holiday", 0)
    return pnl.winners(spark.read.parquet(f"{table}/weeks").withColumn("holiday_code", code))


def read_panel(spark: SparkSession, table: str) -> DataFrame:
    return read_weeks(spark, table).filter(~F.col("conflict")).select(*pnl.CLEAN_COLUMNS)


def read_conflicts(spark: SparkSession, table: str) -> DataFrame:
    """Keys kept out of the panel because their newest rows disagree."""
    return (read_weeks(spark, table).filter("conflict")
            .select("store", "date", "batch_id", "loaded_at"))


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """Distinct feed rows whose date does not parse."""
    return spark.read.parquet(f"{table}/rejected").distinct()


def compact(spark: SparkSession, table: str, new_table: str) -> None:
    """Write the table's newest decisions to ``new_table``, which can then take its place.

    Later deliveries may go to the new table; the old one stays as it is.
    """
    append_weeks(read_weeks(spark, table), new_table)
    append_rejected(read_rejected(spark, table), new_table)
