"""The streaming panel upkeep, stopped and restarted between deliveries, ends
with the same clean panel as the batch load of the whole feed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows
from panelcast.operators import panel as pnl
from panelcast.plans import ingest
from panelcast.sources import panel_table
from panelcast.sources.tables import STORE_WEEKS_SCHEMA, read_table
from panelcast.streaming import feed


def test_restarted_stream_equals_batch_load(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    raw = read_table(spark, data_dir, "store_weeks")
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())
    half = batches[len(batches) // 2]
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "panel", "ckpt"))
    # Two deliveries: the earlier batches, then the rest after a restart.
    for part, rows in (("part1", F.col("batch_id") < half), ("part2", F.col("batch_id") >= half)):
        raw.filter(rows).write.parquet(f"{src}/{part}")
        for query in feed.start_panel_stream(spark, f"{src}/*", table, ckpt):
            assert query.awaitTermination(300)
    want = ingest.clean_panel(spark, data_dir).select(*pnl.CLEAN_COLUMNS)
    assert_same_rows(panel_table.read_panel(spark, table), want.columns, want.collect())
    rejected = pnl.rejected_rows(pnl.typed_rows(raw)).distinct()
    assert_same_rows(panel_table.read_rejected(spark, table), rejected.columns, rejected.collect())


def test_stream_without_state_finds_a_conflict_across_micro_batches(spark, tmp_path):
    """Made-up rows of one load that disagree come in two files."""
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "panel", "ckpt"))
    loaded = dt.datetime(2010, 3, 1)
    for part, rows in (("part1", [(1, 10.0), (2, 20.0)]), ("part2", [(1, 11.0), (2, 20.0)])):
        spark.createDataFrame([(store, "05-02-2010", amount, 0, None, None, None, None, 1, loaded, "made-up")
                               for store, amount in rows], STORE_WEEKS_SCHEMA).coalesce(1).write.parquet(f"{src}/{part}")
    for query in feed.start_panel_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1):
        assert query.awaitTermination(300)
    assert [(r.store, r.weekly_sales) for r in panel_table.read_panel(spark, table).collect()] == [(2, 20.0)]
    assert [r.store for r in panel_table.read_conflicts(spark, table).collect()] == [1]
    assert not list((tmp_path / "ckpt").rglob("state"))


def test_accuracy_follows_late_and_corrected_weeks(spark, tmp_path):
    """Each delivery touches some weeks; the others keep their errors."""
    feed_dir, forecast_dir, work = (str(tmp_path / n) for n in ("feed", "forecasts", "work"))
    weeks = {1: "05-02-2010", 2: "12-02-2010"}

    def deliver(n: int, sales=(), forecasts=()) -> dict:
        loaded = dt.datetime(2010, 3, n)
        rows = [(store, weeks[week], amount, 0, None, None, None, None, n, loaded, "made-up") for store, week, amount
                in sales]
        (spark.createDataFrame(rows, STORE_WEEKS_SCHEMA)
         .write.parquet(f"{feed_dir}/{n}"))
        (spark.createDataFrame([(run, store, week, yhat) for run, store, week, yhat in forecasts],
                               "run_id long, store long, week int, yhat double")
         .select("run_id", "store", F.to_date(F.when(F.col("week") == 1, "2010-02-05").otherwise("2010-02-12"))
                 .alias("target_date"), F.lit(1).alias("horizon"), "yhat", F.timestamp_seconds(F.lit(n)).alias("issued_at"))
         .write.parquet(f"{forecast_dir}/{n}"))
        for query in feed.start_accuracy_streams(spark, f"{feed_dir}/*", f"{forecast_dir}/*", work):
            assert query.awaitTermination(300)
        return {r.run_id: (r.n_rows, r.n_missing, r.wape) for r in feed.read_accuracy(spark, work).collect()}

    assert deliver(1, [(1, 1, 100.0), (2, 1, 200.0)], [(7, 1, 1, 110.0), (7, 2, 1, 180.0), (7, 1, 2, 90.0)]) == {
        7: (2, 0, 0.1)}
    # The second week's sales arrive, and so does a second run.
    assert deliver(2, [(1, 2, 100.0)], [(8, 1, 1, None)]) == {7: (3, 0, 0.1), 8: (1, 1, None)}
    # A corrected week and a newer forecast take the place of what was counted.
    assert deliver(3, [(1, 1, 110.0)], [(8, 1, 1, 99.0)]) == {7: (3, 0, 30 / 410), 8: (1, 0, 0.1)}
    # Sales withdrawn from a week leave nothing of it behind.
    assert deliver(4, [(1, 1, None)]) == {7: (2, 0, 0.1)}
