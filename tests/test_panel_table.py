"""Deliveries appended to the stored panel decide it as one load of all rows does."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.operators import features as feats
from panelcast.operators import panel as pnl
from panelcast.plans import ingest, publish
from panelcast.sources import panel_table
from panelcast.sources.tables import STORE_WEEKS_SCHEMA


def feed_rows(spark, rows):
    """Made-up feed rows from (store, date text, sales, batch, day of load)."""
    return spark.createDataFrame(
        [(store, date, sales, 0, 50.0, 3.0, 200.0, 7.0, batch, dt.datetime(2012, 1, day), f"f{batch}.csv")
         for store, date, sales, batch, day in rows], STORE_WEEKS_SCHEMA)


def sales(df):
    return sorted((r["store"], r["date"].day, r["weekly_sales"]) for r in df.collect())


def test_store_whose_only_week_turns_conflicting_leaves_the_panel(spark, tmp_path):
    table = str(tmp_path / "panel")
    first = feed_rows(spark, [(1, "06-01-2012", 10.0, 1, 7), (2, "06-01-2012", 20.0, 1, 7)])
    late = feed_rows(spark, [(1, "06-01-2012", 11.0, 2, 8), (1, "06-01-2012", 12.0, 2, 8),
                             (3, "no date", 1.0, 2, 8)])
    panel_table.append_feed(first, table)
    assert sales(panel_table.read_panel(spark, table)) == [(1, 6, 10.0), (2, 6, 20.0)]
    for _ in range(2):  # a repeated delivery changes nothing
        panel_table.append_feed(late, table)
        assert sales(panel_table.read_panel(spark, table)) == [(2, 6, 20.0)]
        assert [r["store"] for r in panel_table.read_conflicts(spark, table).collect()] == [1]
        assert [r["date_text"] for r in panel_table.read_rejected(spark, table).collect()] == ["no date"]
    compacted = str(tmp_path / "compacted")
    panel_table.compact(spark, table, compacted)
    assert spark.read.parquet(f"{compacted}/weeks").count() == 2
    table = compacted
    # A later correction settles the conflict; an older row does not come back.
    panel_table.append_feed(feed_rows(spark, [(1, "6/1/2012", 13.0, 3, 9), (2, "6/1/2012", 5.0, 0, 5)]), table)
    assert sales(panel_table.read_panel(spark, table)) == [(1, 6, 13.0), (2, 6, 20.0)]


def test_faulty_rows_keep_copies_and_leave_out_replaced_rows(spark):
    raw = feed_rows(spark, [(1, "06-01-2012", 9.0, 1, 7), (1, "06-01-2012", 11.0, 2, 8),
                            (1, "06-01-2012", 11.0, 2, 8), (1, "06-01-2012", None, 2, 8),
                            (2, " 31-02-2012", 5.0, 2, 8), (2, "06-01-2012", 5.0, 2, 8)])
    got = sorted((r["reason"], r["store"], r["date_text"], str(r["weekly_sales"]))
                 for r in pnl.faulty_rows(raw).collect())
    assert got == [("conflict", 1, "06-01-2012", "11.0"), ("conflict", 1, "06-01-2012", "11.0"),
                   ("conflict", 1, "06-01-2012", "None"), ("date", 2, " 31-02-2012", "5.0")]


def test_incremental_features_drop_a_store_that_lost_its_weeks(spark, tmp_path):
    weeks = [dt.date(2012, 1, 6) + dt.timedelta(weeks=i) for i in range(9)]
    raw = feed_rows(spark, [(store, d.strftime("%d-%m-%Y"), 10.0 * store + i, 1, 7)
                            for store in (1, 2) for i, d in enumerate(weeks)]
                    # Store 1 falls below the eight weeks of history when one week turns conflicting.
                    + [(1, "06-01-2012", 1.0, 2, 9), (1, "06-01-2012", 2.0, 2, 9)])
    raw.write.parquet(str(tmp_path / "store_weeks.parquet"))
    got = ingest.update_features_incremental(spark, str(tmp_path), "2012-01-08 00:00:00", str(tmp_path / "work"))
    assert [r["store"] for r in got.collect()] == [2]
    whole = feats.build_features(ingest.clean_panel(spark, str(tmp_path)))
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def test_feature_job_writes_tables_that_read_back_equal(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    f = ingest.build_features(spark, f"{data_root}/sf0.001", out)
    again = ingest.feature_table(spark, f"{data_root}/sf0.001")
    assert f.count() > 0 and f.exceptAll(again).isEmpty() and again.exceptAll(f).isEmpty()
    stores = f.select("store").distinct().count()
    assert spark.read.parquet(f"{out}/gap_check").count() >= stores
    assert spark.read.parquet(f"{out}/audit_warmup").count() >= stores


def test_unfinished_publication_stays_hidden(spark, tmp_path):
    root = str(tmp_path / "reports")
    assert publish.current_version(spark, root) is None
    assert publish.publish_tables(spark, root, {"t": spark.range(3)}) == {"t": 3}
    # A later version without its marker is one whose writer stopped.
    spark.range(5).write.parquet(f"{root}/v={publish.new_version()}/t")
    assert publish.current_table(spark, root, "t").count() == 3
    publish.publish_tables(spark, root, {"t": spark.range(4).filter(F.col("id") > 1)})
    assert publish.current_table(spark, root, "t").count() == 2


def test_repeated_keys_are_counted_without_copies_of_the_feed(spark, capsys):
    loaded = dt.datetime(2010, 3, 1)
    rows = [(s, "05-02-2010", v, 0, None, None, None, None, b, loaded, "made-up")
            for s, v, b in [(1, 5.0, 1), (1, 5.0, 1), (1, float("nan"), 2), (1, None, None), (2, 5.0, 1),
                            (3, 0.0, None), (3, -0.0, None), (None, 1.0, 7), (None, 2.0, 7)]]
    repeated = pnl.duplicate_keys(spark.createDataFrame(rows, STORE_WEEKS_SCHEMA))
    assert {tuple(r)[:1] + tuple(r)[2:] for r in repeated.collect()} == {(1, 4, 2, 2), (3, 2, 0, 1), (None, 2, 1, 2)}
    repeated.explain()
    assert "Expand" not in capsys.readouterr().out
