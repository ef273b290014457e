"""The clean panel P: one latest row per (store, week) from the raw feed.

The feed repeats lines, restates weeks in correction files, replays whole
files under new batch ids and sends some weeks more than a year late.  The
winner of a (store, date) key is the row with the latest ``loaded_at``, then
the larger ``batch_id``.  Exact copies count once; when the winning rows still
disagree on a value the key is quarantined instead of guessed.

The winner is found with one hash aggregation whose buffers are two structs,
so Spark combines map-side before the shuffle: a store that re-sends the same
weeks thousands of times costs one buffer per key and task, not one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import parse_day_month_year
from panelcast.sources.tables import nan_to_null

VALUE_COLUMNS = ["weekly_sales", "holiday_flag", "temperature", "fuel_price", "cpi", "unemployment"]
MEASURES = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"]
PANEL_COLUMNS = ["store", "date", "weekly_sales", "holiday_flag", "temperature",
                 "fuel_price", "cpi", "unemployment"]
CLEAN_COLUMNS = PANEL_COLUMNS + ["batch_id", "loaded_at"]
KEY = ["store", "date"]

RAW_TO_SNAKE = {
    "Store": "store", "Date": "date_text", "Weekly_Sales": "weekly_sales",
    "Holiday_Flag": "holiday_code", "Temperature": "temperature", "Fuel_Price": "fuel_price",
    "CPI": "cpi", "Unemployment": "unemployment",
}


def holiday_label(code: Column) -> Column:
    """0 is 'Non-Holiday', 1 is 'Holiday'; any other code is unknown (null)."""
    return F.when(code == 0, "Non-Holiday").when(code == 1, "Holiday")


def clean_names(raw: DataFrame) -> DataFrame:
    """Rename the feed's columns to snake_case."""
    return raw.select(*[F.col(c).alias(RAW_TO_SNAKE.get(c, c)) for c in raw.columns])


def typed_rows(raw: DataFrame) -> DataFrame:
    """Per-row typing of the feed: parsed date, NaN as null, holiday label.

    Keeps ``date_text`` so that rejected rows can be reported with their text.
    ``holiday_code`` is the label as 0/1/null, used to compare versions.
    """
    df = clean_names(raw)
    return df.select("store", "date_text", *_typed_values(), "batch_id", "loaded_at", "source_file")


def _typed_values() -> list[Column]:
    return [parse_day_month_year(F.col("date_text")).alias("date"),
            nan_to_null("weekly_sales").alias("weekly_sales"),
            F.when(F.col("holiday_code").isin(0, 1), F.col("holiday_code")).alias("holiday_code"),
            *[nan_to_null(c).alias(c) for c in MEASURES[1:]]]


def panel_values(raw: DataFrame) -> DataFrame:
    """The panel's columns of every raw row, whether or not its date parses."""
    typed = clean_names(raw).select("store", *_typed_values())
    return typed.withColumn("holiday_flag", holiday_label(F.col("holiday_code"))).select(*PANEL_COLUMNS)


_NUMERIC_VALUES = ["weekly_sales", "holiday_code", "temperature", "fuel_price", "cpi", "unemployment"]


def _ascending_values() -> Column:
    # Nulls lowest, then by value: the natural struct order.
    return F.struct(*[F.col(c).alias(c) for c in _NUMERIC_VALUES])


def _descending_values() -> Column:
    # Exactly the reverse order: non-null before null, larger values first.
    fields = []
    for c in _NUMERIC_VALUES:
        fields.append(F.col(c).isNull().alias(f"{c}_null"))
        fields.append((-F.col(c)).alias(c))
    return F.struct(*fields)


def winners(typed: DataFrame) -> DataFrame:
    """Aggregate dated rows to one row per key, with a conflict flag.

    ``hi`` is the winning row with the greatest values and ``lo`` the winning
    row with the least values; the winners conflict exactly when they differ.
    Both orders put (loaded_at, batch_id) first, so only rows of the latest
    load take part.  Rows may be winners of parts of the feed themselves: one
    whose ``conflict`` is set makes its key conflict.
    """
    conflict = F.col("conflict") if "conflict" in typed.columns else F.lit(False)
    agg = (typed
           .groupBy("store", "date")
           .agg(F.max(F.struct(F.col("loaded_at"), F.col("batch_id"), conflict.alias("conflict"),
                               _ascending_values().alias("v")))
                .alias("hi"),
                F.max(F.struct(F.col("loaded_at"), F.col("batch_id"), _descending_values().alias("v")))
                .alias("lo")))
    same = F.lit(True)
    for c in _NUMERIC_VALUES:
        same = same & F.col(f"hi.v.{c}").eqNullSafe(-F.col(f"lo.v.{c}"))
    return agg.select(
        "store", "date",
        F.col("hi.v.weekly_sales").alias("weekly_sales"),
        holiday_label(F.col("hi.v.holiday_code")).alias("holiday_flag"),
        F.col("hi.v.temperature").alias("temperature"),
        F.col("hi.v.fuel_price").alias("fuel_price"),
        F.col("hi.v.cpi").alias("cpi"),
        F.col("hi.v.unemployment").alias("unemployment"),
        F.col("hi.batch_id").alias("batch_id"),
        F.col("hi.loaded_at").alias("loaded_at"),
        (F.col("hi.conflict") | ~same).alias("conflict"),
    )


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Feed rows whose date does not parse."""
    return (typed.filter(F.col("date").isNull())
            .select("store", "date_text", "weekly_sales", "batch_id", "loaded_at", "source_file"))


def clean_panel(raw: DataFrame) -> DataFrame:
    """Raw feed to clean panel P; keys whose winning rows disagree are left out."""
    won = winners(typed_rows(raw).filter(F.col("date").isNotNull()))
    return won.filter(~F.col("conflict")).select(*CLEAN_COLUMNS)


def faulty_rows(raw: DataFrame) -> DataFrame:
    """Every feed row kept out of P for a fault of its own, exact copies included.

    ``reason`` is 'date' when the date does not parse, and 'conflict' when the
    row is one of several winners of its week that disagree.  Rows that a newer
    one replaces are not faulty.
    """
    typed = typed_rows(raw)
    dated = typed.filter(F.col("date").isNotNull())
    disputed = winners(dated).filter("conflict").select("store", "date", "loaded_at", "batch_id")
    conflicts = dated.join(disputed, disputed.columns, "left_semi")
    columns = ["store", "date_text", "date", "weekly_sales", "batch_id", "loaded_at", "source_file"]
    return (typed.filter(F.col("date").isNull()).select(F.lit("date").alias("reason"), *columns)
            .unionByName(conflicts.select(F.lit("conflict").alias("reason"), *columns)))


def duplicate_keys(raw: DataFrame, strict: bool = False) -> DataFrame:
    """(store, date) keys delivered more than once, with batch and version counts.

    In strict mode the call raises when any key repeats (the gate before
    feature building); the check reads only one row.

    Distinct values are counted along each key's sorted rows, so a task keeps one
    copy of a row, where several distinct counts in one aggregation keep three.
    """
    typed = typed_rows(raw).filter(F.col("date").isNotNull())
    version = F.struct(*[F.col(c) for c in _NUMERIC_VALUES])
    key = Window.partitionBy("store", "date")
    dup = (typed.select("store", "date", "batch_id", version.alias("version"))
           .withColumn("version", F.dense_rank().over(key.orderBy("version")))
           .withColumn("n_rows", F.count(F.lit(1)).over(key))
           .filter(F.col("n_rows") > 1)
           .withColumn("batch", F.dense_rank().over(key.orderBy("batch_id")))
           .groupBy("store", "date")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                # Unknown batches rank as one and are not counted.
                (F.max("batch") - F.max(F.col("batch_id").isNull().cast("int"))).cast("bigint").alias("n_batches"),
                F.max("version").cast("bigint").alias("n_versions")))
    if strict and not dup.isEmpty():
        raise ValueError("duplicate (store, date) keys in the feed")
    return dup


def reconcile_batches(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Delivered against declared rows for every batch in the manifest or the feed."""
    delivered = (raw.groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("delivered_rows"),
                      F.min("loaded_at").alias("first_loaded_at")))
    listed = batches.select("batch_id", "source_file", "declared_rows", F.lit(True).alias("listed"))
    j = listed.join(delivered, "batch_id", "full_outer")
    n = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("listed").isNull(), "unlisted")
              .when(n == 0, "missing")
              .when(F.col("declared_rows").isNull(), "unknown")
              .when(n < F.col("declared_rows"), "short")
              .when(n > F.col("declared_rows"), "over")
              .otherwise("ok"))
    return j.select("batch_id", "source_file", "declared_rows", n.alias("delivered_rows"),
                    status.alias("status"), "first_loaded_at")


# DuckDB text of the clean panel, over a view named store_weeks; the oracle
# queries of this package build on it.
CLEAN_PANEL_SQL = r"""
typed AS (
  SELECT Store AS store, Date AS date_text, source_file,
         CASE WHEN regexp_full_match(trim(Date), '([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})')
              THEN TRY_CAST(regexp_extract(trim(Date), '([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})', 3) || '-' ||
                            lpad(regexp_extract(trim(Date), '([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})', 2), 2, '0') || '-' ||
                            lpad(regexp_extract(trim(Date), '([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})', 1), 2, '0') AS DATE)
         END AS date,
         CASE WHEN isnan(Weekly_Sales) THEN NULL ELSE Weekly_Sales END AS weekly_sales,
         CASE Holiday_Flag WHEN 0 THEN 'Non-Holiday' WHEN 1 THEN 'Holiday' END AS holiday_flag,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS temperature,
         CASE WHEN isnan(Fuel_Price) THEN NULL ELSE Fuel_Price END AS fuel_price,
         CASE WHEN isnan(CPI) THEN NULL ELSE CPI END AS cpi,
         CASE WHEN isnan(Unemployment) THEN NULL ELSE Unemployment END AS unemployment,
         batch_id, loaded_at
  FROM store_weeks
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY store, date ORDER BY loaded_at DESC, batch_id DESC) AS rk
  FROM typed WHERE date IS NOT NULL
),
won AS (
  SELECT store, date,
         count(DISTINCT (weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment)) AS n_versions,
         any_value(weekly_sales) AS weekly_sales, any_value(holiday_flag) AS holiday_flag,
         any_value(temperature) AS temperature, any_value(fuel_price) AS fuel_price,
         any_value(cpi) AS cpi, any_value(unemployment) AS unemployment,
         any_value(batch_id) AS batch_id, any_value(loaded_at) AS loaded_at
  FROM ranked WHERE rk = 1 GROUP BY store, date
),
p AS (
  SELECT store, date, weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment,
         batch_id, loaded_at
  FROM won WHERE n_versions = 1
)"""

LOAD_STORE_WEEKS_SQL = "WITH " + CLEAN_PANEL_SQL + "\nSELECT * FROM p"

FAULTY_ROWS_SQL = "WITH " + CLEAN_PANEL_SQL + """
SELECT 'date' AS reason, store, date_text, date, weekly_sales, batch_id, loaded_at, source_file
FROM typed WHERE date IS NULL
UNION ALL
SELECT 'conflict', store, date_text, date, weekly_sales, batch_id, loaded_at, source_file
FROM ranked WHERE rk = 1 AND (store, date) IN (SELECT (store, date) FROM won WHERE n_versions > 1)"""

DUPLICATE_KEYS_SQL = "WITH " + CLEAN_PANEL_SQL.split("ranked AS")[0].rstrip().rstrip(",") + r"""
SELECT store, date, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT (weekly_sales, holiday_flag, temperature, fuel_price, cpi, unemployment)) AS n_versions
FROM typed WHERE date IS NOT NULL
GROUP BY store, date HAVING count(*) > 1"""

RECONCILE_FEED_BATCHES_SQL = r"""
WITH d AS (SELECT batch_id, count(*) AS delivered_rows, min(loaded_at) AS first_loaded_at
           FROM store_weeks GROUP BY batch_id),
j AS (SELECT coalesce(b.batch_id, d.batch_id) AS batch_id, b.source_file, b.declared_rows,
             coalesce(d.delivered_rows, 0) AS delivered_rows, d.first_loaded_at,
             b.batch_id IS NOT NULL AS listed
      FROM feed_batches b FULL OUTER JOIN d ON b.batch_id = d.batch_id)
SELECT batch_id, source_file, declared_rows, delivered_rows,
       CASE WHEN NOT listed THEN 'unlisted' WHEN delivered_rows = 0 THEN 'missing'
            WHEN declared_rows IS NULL THEN 'unknown' WHEN delivered_rows < declared_rows THEN 'short'
            WHEN delivered_rows > declared_rows THEN 'over' ELSE 'ok' END AS status,
       first_loaded_at
FROM j"""
