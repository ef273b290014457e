"""Design matrices: named numeric model inputs for five presets.

Categories and booleans are dummy-coded explicitly (a dummy is 1.0 for the
row's level, else 0.0) so the columns are the same whatever the data's level
frequencies.  The wide form keeps one double column per feature; the long form
(store, date, feature, value) is the published table.  Store dummies grow
with the number of stores, so models receive them as a sparse one-hot vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COVARIATES = ["temperature", "fuel_price", "cpi", "unemployment"]
# The 22 numeric columns of the engineered feature set, in table order.
NUMBERS = ["year", "month", "week", "temperature", "fuel_price", "cpi", "unemployment",
           "lag1", "lag2", "lag4", "lag8", "ma4", "ma8", "store_mean_to_prev", "store_sd_to_prev",
           "sin1", "cos1", "sin2", "cos2", "inter_holiday_lag1", "inter_temp_holiday",
           "inter_cpi_unemp"]
PRESETS = ("raw", "baseline", "arimax", "full", "gbt")


def _dummy(c: str, level) -> Column:
    return F.when(F.col(c) == F.lit(level), 1.0).otherwise(0.0)


def preset_columns(preset: str) -> tuple[list[tuple[str, Column]], list[str]]:
    """(feature name, expression) pairs and the input columns that must be non-null.

    The gbt preset's store dummies are not listed here; see :func:`store_dummies`.
    """
    if preset == "raw":
        cols = [("holiday_flag", _dummy("holiday_flag", "Holiday"))]
        cols += [(c, F.col(c).cast("double")) for c in COVARIATES]
        return cols, ["holiday_flag", *COVARIATES]
    if preset == "baseline":
        cols = [("holiday_flagNon-Holiday", _dummy("holiday_flag", "Non-Holiday")),
                ("holiday_flagHoliday", _dummy("holiday_flag", "Holiday"))]
        cols += [(c, F.col(c).cast("double")) for c in COVARIATES]
        return cols, ["holiday_flag", *COVARIATES]
    if preset in ("arimax", "full", "gbt"):
        cols = [(c, F.col(c).cast("double")) for c in NUMBERS]
        cols += [("is_q4TRUE", _dummy("is_q4", True)),
                 ("holiday_flagHoliday", _dummy("holiday_flag", "Holiday"))]
        inputs = [*NUMBERS, "is_q4", "holiday_flag"]
        if preset == "full":
            cols.append(("is_q4FALSE", _dummy("is_q4", False)))
        if preset == "gbt":
            cols = [("(Intercept)", F.lit(1.0))] + cols + [
                ("date", F.unix_date(F.col("date")).cast("double"))]
            inputs = inputs + ["date", "store"]
        return cols, inputs
    raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def feature_names(preset: str) -> list[str]:
    """Feature names as the models and published tables use them."""
    return [n for n, _ in preset_columns(preset)[0]]


# The gbt preset has a feature called 'date' (days since 1970-01-01); in the
# wide form it is stored under another name so it does not shadow the key.
_WIDE_NAME = {"date": "date_days"}


def wide_names(preset: str) -> list[str]:
    """Column names of the preset's features in the wide form."""
    return [_WIDE_NAME.get(n, n) for n in feature_names(preset)]


def complete_rows(df: DataFrame, preset: str) -> DataFrame:
    _, inputs = preset_columns(preset)
    return df.dropna(subset=inputs)


def design_wide(df: DataFrame, preset: str, keep=("store", "date")) -> DataFrame:
    """Kept columns plus one double column per preset feature, complete rows only."""
    cols, _ = preset_columns(preset)
    rows = complete_rows(df, preset)
    return rows.select(*[F.col(k) for k in keep], *[e.alias(_WIDE_NAME.get(n, n)) for n, e in cols])


def store_levels(df: DataFrame) -> DataFrame:
    """Distinct stores with a dummy index; the smallest store is the reference level.

    Indices run 0..m-2 over the other stores in ascending order and the
    smallest store gets m-1, which a one-hot encoding with ``dropLast`` drops.
    """
    from panelcast.functions.ranking import with_global_position
    stores = df.select("store").filter(F.col("store").isNotNull()).distinct()
    m = stores.count()
    pos = with_global_position(stores, ["store"], "_p")
    return pos.select("store", F.when(F.col("_p") == 1, F.lit(m - 1)).otherwise(F.col("_p") - 2)
                      .cast("double").alias("store_idx")), m


def store_dummies(df: DataFrame) -> DataFrame:
    """Long-form store dummies for the gbt preset: store<s> for every store but the smallest."""
    levels = df.select("store").filter(F.col("store").isNotNull()).distinct()
    smallest = levels.agg(F.min("store")).first()[0]
    others = levels.filter(F.col("store") != F.lit(smallest)).select(F.col("store").alias("level"))
    rows = complete_rows(df, "gbt").select("store", "date")
    # Every kept row gets one value per store level; the level table is one row
    # per store and is broadcast when small.
    return rows.join(others, how="cross").select(
        "store", "date", F.concat(F.lit("store"), F.col("level").cast("string")).alias("feature"),
        F.when(F.col("store") == F.col("level"), 1.0).otherwise(0.0).alias("value"))


def design_matrix(df: DataFrame, preset: str) -> DataFrame:
    """Long form (store, date, feature, value) of a preset over complete rows."""
    wide = design_wide(df, preset)
    long = wide.unpivot(["store", "date"], wide_names(preset), "feature", "value")
    for wide_name_, name in ((v, k) for k, v in _WIDE_NAME.items()):
        long = long.withColumn("feature", F.when(F.col("feature") == wide_name_, F.lit(name))
                               .otherwise(F.col("feature")))
    if preset == "gbt":
        long = long.unionByName(store_dummies(df))
    return long
