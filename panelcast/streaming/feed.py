"""Structured Streaming jobs: keep the clean panel and forecast accuracy current.

Each micro-batch decides the winners of its own rows and appends them to the
stored tables, whose readers take the newest decision of a key.  The streams
themselves keep no state, so a micro-batch costs what it holds however large the
panel has become, and corrections, replays and rows that arrive more than a year
after their week update their key whenever they come.  A micro-batch replayed
after a failure changes no result, and the checkpoint folder makes stops and
restarts lose nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import forecasts as fc
from panelcast.operators import panel as pnl
from panelcast.plans import publish
from panelcast.session import stored
from panelcast.sources import panel_table
from panelcast.sources.tables import MODEL_FORECASTS_SCHEMA, STORE_WEEKS_SCHEMA


def _start(rows: DataFrame, checkpoint: str, apply, available_now: bool):
    w = (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, batch_id: apply(batch)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_panel_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> list:
    """Read feed files from ``source_dir`` as a stream and keep the stored panel current.

    Returns the started queries; with ``available_now`` they stop by themselves
    once the files present at start are processed.
    """
    reader = spark.readStream.schema(STORE_WEEKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return [_start(reader.parquet(source_dir), f"{checkpoint}/feed",
                   lambda batch: panel_table.append_feed(batch, table), available_now)]


def update_accuracy(spark: SparkSession, panel: str, forecasts: str, result: str, dates: list) -> None:
    """Publish a new version of every run's WAPE after the given dates got new rows.

    Errors are kept as sums per run and target date.  Only the given dates are
    read from the stored tables, which have a folder for each date, and summed
    again; all others keep their sums.  Summing a date again after a failure
    changes nothing.
    """
    if not (dates and _exists(spark, f"{panel}/weeks") and _exists(spark, forecasts)):
        return  # a date counts once it has both, and is summed when the later of them comes
    issued = spark.read.schema(MODEL_FORECASTS_SCHEMA).parquet(forecasts).where(F.col("target_date").isin(dates))
    actual = panel_table.read_panel(spark, panel).where(F.col("date").isin(dates))
    weeks = fc.weekly_error_sums(fc.join_actuals(issued, actual))
    if publish.current_version(spark, result):
        kept = publish.current_table(spark, result, "weeks").where(~F.col("target_date").isin(dates))
        weeks = kept.unionByName(weeks)
    weeks = stored(weeks.coalesce(1), "week-errors")  # one row per run and week
    publish.publish_tables(spark, result, {"weeks": weeks, "accuracy": fc.wape_of_weeks(weeks)})


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _append(batch: DataFrame, date_col: str, write) -> list:
    """Append a micro-batch with ``write`` and return its distinct dates, at most those of the calendar."""
    batch.persist()  # both the write and the dates read it
    try:
        write(batch)
        return [r[0] for r in batch.select(date_col).distinct().collect() if r[0]]
    finally:
        batch.unpersist()


def start_accuracy_streams(spark: SparkSession, feed_dir: str, forecast_dir: str, work_dir: str,
                           available_now: bool = True) -> list:
    """Two streams, forecasts and the feed, each appending to its stored table and
    then updating the accuracy of every run for the dates that changed."""
    panel, forecasts, result = f"{work_dir}/panel", f"{work_dir}/forecasts", f"{work_dir}/accuracy"
    # Both queries' micro-batch functions run on the Spark driver; the lock keeps
    # one from publishing over sums that the other has just changed.
    lock = threading.Lock()

    def apply_panel(batch: DataFrame) -> None:
        won = pnl.winners(pnl.typed_rows(batch).filter(F.col("date").isNotNull()))
        with lock:
            dates = _append(won, "date", lambda rows: panel_table.append_weeks(rows, panel, by_date=True))
            update_accuracy(spark, panel, forecasts, result, dates)

    def apply_forecasts(batch: DataFrame) -> None:
        with lock:
            dates = _append(batch, "target_date", lambda rows: rows.hint("rebalance", "target_date").write
                            .mode("append").partitionBy("target_date").parquet(forecasts))
            update_accuracy(spark, panel, forecasts, result, dates)

    feed = spark.readStream.schema(STORE_WEEKS_SCHEMA).parquet(feed_dir)
    delivered = spark.readStream.schema(MODEL_FORECASTS_SCHEMA).parquet(forecast_dir)
    return [
        _start(feed, f"{work_dir}/_checkpoints/feed-rows", apply_panel, available_now),
        _start(delivered, f"{work_dir}/_checkpoints/forecasts", apply_forecasts, available_now),
    ]


def read_accuracy(spark: SparkSession, work_dir: str) -> DataFrame:
    return publish.current_table(spark, f"{work_dir}/accuracy", "accuracy")
