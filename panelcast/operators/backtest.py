"""Time-aware splits, backtest folds and per-store scaling.

Splits and folds are decided by a handful of scalars (date counts and cut
dates) that are computed in Spark and applied as literal predicates, so the
row-level work is a projection that pushes down to the scan.  Folds become a
``fold`` column: a row used by several folds is emitted once per fold, so all
folds are scored in one plan instead of one job per fold.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.ranking import with_global_position

SCALED_COLUMNS = ["weekly_sales", "lag1", "lag2", "lag4", "lag8", "ma4", "ma8",
                  "store_mean_to_prev", "store_sd_to_prev", "inter_holiday_lag1"]


def date_cutoff(df: DataFrame, frac: float = 0.8):
    """The last training date when the first floor(frac*n) distinct dates train.

    Returns (cutoff or None, n).  The distinct dates of a weekly panel span a
    bounded calendar, so numbering them is a small job.
    """
    dates = df.select("date").distinct()
    n = dates.count()
    k = int(math.floor(frac * n))
    if k == 0:
        return None, n
    cut = dates.orderBy("date").limit(k).agg(F.max("date")).first()[0]
    return cut, n


def split_by_dates(df: DataFrame, frac: float = 0.8) -> DataFrame:
    """Add ``role``: 'train' for the first floor(frac*n) distinct dates, else 'test'."""
    cut, _ = date_cutoff(df, frac)
    role = F.lit("test") if cut is None else F.when(F.col("date") <= F.lit(cut), "train").otherwise("test")
    return df.withColumn("role", role)


def split_by_rows(df: DataFrame, frac: float = 0.8) -> DataFrame:
    """First floor(frac*N) rows in (date, store) order train; a date may be cut."""
    n = df.count()
    k = int(math.floor(frac * n))
    pos = with_global_position(df.select("store", "date"), ["date", "store"], "_rn")
    roles = pos.select("store", "date",
                       F.when(F.col("_rn") <= k, "train").otherwise("test").alias("role"))
    return df.join(roles, ["store", "date"])


def split_by_days(df: DataFrame, days: int = 52) -> DataFrame:
    """'Train' up to max(date) - days, 'Test' after."""
    last = df.agg(F.max("date")).first()[0]
    if last is None:
        return df.withColumn("data_set", F.lit(None).cast("string"))
    cut = F.date_sub(F.lit(last), days)
    return df.withColumn("data_set", F.when(F.col("date") <= cut, "Train").otherwise("Test"))


def expanding_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds over the distinct training dates.

    With n dates and L = ceil(n / 2k), fold i trains on the first
    n - (k - i + 1) * L dates and validates on the next L.  Each input row is
    emitted once for every fold that uses it, with ``fold`` and ``role``.
    """
    dates = train.select("date").distinct()
    n = dates.count()
    L = int(math.ceil(n / (2 * k))) if n else 0
    if n == 0 or n - k * L < 1:
        raise ValueError(f"{n} dates are too few for {k} expanding folds")
    pos = with_global_position(dates, ["date"], "_dpos")
    # One row per distinct date: small, and its size is bounded by the calendar.
    j = train.join(F.broadcast(pos), "date")
    first_fold = F.greatest(F.lit(1), F.lit(k) - F.floor((F.lit(n) - F.col("_dpos")) / L).cast("int"))
    j = j.withColumn("fold", F.explode(F.sequence(first_fold, F.lit(k))))
    train_end = F.lit(n) - (F.lit(k) - F.col("fold") + 1) * L
    return (j.withColumn("role", F.when(F.col("_dpos") <= train_end, "train").otherwise("valid"))
            .filter(F.col("_dpos") <= train_end + L)
            .drop("_dpos"))


@dataclass(frozen=True)
class CalendarFold:
    """Trains on dates after ``start`` (from the first one if it is None) up to ``cut``, validates up to ``end``."""

    fold: int
    start: dt.date | None
    cut: dt.date
    end: dt.date


def add_months(day: dt.date, months: int) -> dt.date:
    """The same day of another month, or that month's last day."""
    year, month = divmod(12 * day.year + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def calendar_plan(first: dt.date, last: dt.date, initial_months: int = 12, assess_months: int = 3,
                  skip_months: int = 3, max_folds: int = 5, sliding: bool = False) -> list[CalendarFold]:
    """Folds counted back from the last training date, the latest first.

    Fold k cuts ``skip_months`` * k before ``last`` and validates on the next
    ``assess_months``.  It exists only if ``initial_months`` lie between
    ``first`` and its cut.  It trains on everything up to the cut or, when
    ``sliding``, on the last ``initial_months`` only.
    """
    folds = []
    for k in range(1, max_folds + 1):
        cut = add_months(last, -skip_months * k)
        if add_months(first, initial_months) > cut:
            break
        end = add_months(last, -skip_months * (k - 1)) if assess_months == skip_months else add_months(cut, assess_months)
        folds.append(CalendarFold(k, add_months(cut, -initial_months) if sliding else None, cut, end))
    return folds


def calendar_folds(train: DataFrame, **plan) -> DataFrame:
    """``train`` with ``fold`` and ``role``, once for every fold of ``calendar_plan`` that uses a row."""
    first, last = train.agg(F.min("date"), F.max("date")).first()
    folds = calendar_plan(first, last, **plan) if last else []
    if not folds:
        return train.withColumn("fold", F.lit(None).cast("int")).withColumn(
            "role", F.lit(None).cast("string")).limit(0)
    spec = F.array(*[F.struct(F.lit(f.fold).alias("fold"), F.lit(f.start).cast("date").alias("start"),
                              F.lit(f.cut).alias("cut"), F.lit(f.end).alias("end")) for f in folds])
    d = F.col("date")
    return (train.withColumn("_f", F.explode(spec))
            .filter((d <= F.col("_f.end")) & (F.col("_f.start").isNull() | (d > F.col("_f.start"))))
            .withColumn("fold", F.col("_f.fold"))
            .withColumn("role", F.when(d <= F.col("_f.cut"), "train").otherwise("valid"))
            .drop("_f"))


def with_final_split(folds: DataFrame, split: DataFrame) -> DataFrame:
    """Add the final train/test split as fold 0, its test rows as 'valid'."""
    final = (split.withColumn("fold", F.lit(0))
             .withColumn("role", F.when(F.col("role") == "test", "valid").otherwise(F.col("role"))))
    return folds.unionByName(final.select(*folds.columns))


def fold_ranges(folded: DataFrame) -> DataFrame:
    tr = F.col("role") == "train"
    return (folded.groupBy("fold")
            .agg(F.min(F.when(tr, F.col("date"))).alias("train_start"),
                 F.max(F.when(tr, F.col("date"))).alias("train_end"),
                 F.min(F.when(~tr, F.col("date"))).alias("test_start"),
                 F.max(F.when(~tr, F.col("date"))).alias("test_end")))


def scaler_fit(train: DataFrame, cols=SCALED_COLUMNS, by=("store",)) -> DataFrame:
    """Per-group mean and sample sd of each column over non-null values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    return train.groupBy(*by).agg(*aggs)


def scaler_transform(df: DataFrame, stats: DataFrame, cols=SCALED_COLUMNS, by=("store",),
                     keep=None, zero_for_constant: bool = False) -> DataFrame:
    """(x - mean) / sd with the group's training statistics.

    Null for an unseen group, a null value, or a null or zero sd; with
    ``zero_for_constant`` a value whose group has a null or zero sd becomes 0
    instead, which is what the model pipelines feed a constant column.  The
    statistics table has one row per store; Spark broadcasts it only when its
    measured size is under the broadcast threshold.
    """
    j = df.join(stats, list(by), "left")
    out = []
    for c in cols:
        scaled = F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_sd"))
        if zero_for_constant:
            degenerate = F.col(f"{c}_sd").isNull() | (F.col(f"{c}_sd") == 0)
            scaled = F.when(F.col(c).isNotNull() & F.col(f"{c}_mean").isNotNull() & degenerate,
                            F.lit(0.0)).otherwise(scaled)
        out.append(scaled.alias(c))
    keep = [k for k in (keep or df.columns) if k not in cols]
    return j.select(*[F.col(k) for k in keep], *out)


def scaler_inverse(df: DataFrame, stats: DataFrame, col: str = "weekly_sales",
                   stat: str = "weekly_sales", by=("store",), out: str | None = None,
                   zero_for_constant: bool = False) -> DataFrame:
    """x * sd + mean with the group's statistics: back to sales units.

    With ``zero_for_constant``, as in :func:`scaler_transform`, a group without
    an sd gives its mean.
    """
    sd = F.col(f"{stat}_sd")
    s = stats.select(*by, F.col(f"{stat}_mean").alias("_m"),
                     (F.coalesce(sd, F.lit(0.0)) if zero_for_constant else sd).alias("_s"))
    j = df.join(s, list(by), "left")
    return j.withColumn(out or col, F.col(col) * F.col("_s") + F.col("_m")).drop("_m", "_s")


def scale_folds(folded: DataFrame, cols=SCALED_COLUMNS, raw_target: bool = False,
                zero_for_constant: bool = False) -> DataFrame:
    """Fit the scaler on each fold's training rows and apply it to the whole fold.

    One aggregation over (fold, store) and one join cover every fold.
    """
    stats = scaler_fit(folded.filter(F.col("role") == "train"), cols, by=("fold", "store"))
    scaled = scaler_transform(folded, stats, cols, by=("fold", "store"),
                              zero_for_constant=zero_for_constant)
    if raw_target:
        raw = folded.select("fold", "store", "date", F.col("weekly_sales").alias("_raw"))
        scaled = (scaled.join(raw, ["fold", "store", "date"])
                  .withColumn("weekly_sales", F.when(F.col("role") == "valid", F.col("_raw"))
                              .otherwise(F.col("weekly_sales")))
                  .drop("_raw"))
    return scaled


def fold_stats(folded: DataFrame, cols=SCALED_COLUMNS) -> DataFrame:
    return scaler_fit(folded.filter(F.col("role") == "train"), cols, by=("fold", "store"))
