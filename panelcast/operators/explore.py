"""Exploration and data-quality summaries of the clean panel.

Each function reads the clean panel P (store, date, the five measures and the
holiday label) and returns the small table behind one chart or check.  All of
them are single aggregations with map-side combining; none gathers a column
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import date_text
from panelcast.functions.ranking import exact_quantiles, with_global_position
from panelcast.functions.stats import money_avg, money_sum
from panelcast.operators.features import REQUIRED_COLUMNS, require_columns

MEASURES = ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"]
COVARIATES = ["temperature", "fuel_price", "cpi", "unemployment"]
CATEGORIES = ["store", "holiday_flag"]


def panel_shape(panel: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Rows, columns, stores, dates and the date span; fails on a missing column."""
    require_columns(panel, required)
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(panel.columns)).cast("int").alias("n_columns"),
        F.countDistinct("store").alias("n_stores"),
        F.countDistinct("date").alias("n_dates"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def missing_counts(panel: DataFrame, cols=REQUIRED_COLUMNS) -> DataFrame:
    """Nulls per column, most missing first."""
    counts = panel.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return (counts.unpivot([], list(cols), "variable", "missing_n")
            .orderBy(F.col("missing_n").desc(), "variable"))


def numeric_ranges(panel: DataFrame, cols=MEASURES) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return panel.agg(*aggs)


def unpivot_metrics(panel: DataFrame, cols=MEASURES) -> DataFrame:
    """Wide to long (store, date, metric, value), nulls kept."""
    return panel.select("store", "date", *cols).unpivot(
        ["store", "date"], list(cols), "metric", "value")


def distinct_counts(panel: DataFrame, cols=MEASURES) -> DataFrame:
    """Exact distinct non-null values per numeric column, fewest first."""
    long = unpivot_metrics(panel, cols).filter(F.col("value").isNotNull())
    counted = (long.groupBy("metric").agg(F.countDistinct("value").alias("n_distinct"))
               .withColumnRenamed("metric", "variable"))
    names = panel.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    return (names.join(counted, "variable", "left")
            .select("variable", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
            .orderBy("n_distinct", "variable"))


def numeric_summary(panel: DataFrame, col: str = "weekly_sales") -> DataFrame:
    """n, min, exact quartiles, mean and max of one column, nulls skipped."""
    basic = panel.agg(F.count(col).alias("n"), F.min(col).alias("min"), money_avg(col).alias("mean"),
                      F.max(col).alias("max"))
    q = exact_quantiles(panel.select(col), [], col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.drop("n")
    j = basic.join(q, how="left") if q.columns else basic
    return j.select("n", "min", "q1", "median", "mean", "q3", "max")


def profile_columns(panel: DataFrame) -> DataFrame:
    """Completeness plus number, category or date summaries for the eight columns."""
    spark = panel.sparkSession
    total = panel.agg(F.count(F.lit(1)).alias("n_all"),
                      *[F.count_if(F.col(c).isNull()).alias(f"{c}__miss") for c in REQUIRED_COLUMNS],
                      *[F.avg(c).alias(f"{c}__mean") for c in MEASURES],
                      *[F.stddev_samp(c).alias(f"{c}__sd") for c in MEASURES],
                      F.countDistinct("store").alias("store__uniq"),
                      F.countDistinct("holiday_flag").alias("holiday_flag__uniq"),
                      F.countDistinct("date").alias("date__uniq"),
                      F.min("date").alias("date__min"), F.max("date").alias("date__max"))
    rows = []
    for c in REQUIRED_COLUMNS:
        kind = "numeric" if c in MEASURES else ("date" if c == "date" else "category")
        rows.append(F.struct(
            F.lit(c).alias("variable"), F.lit(kind).alias("kind"),
            F.col(f"{c}__miss").cast("bigint").alias("n_missing"),
            F.try_divide(F.col("n_all") - F.col(f"{c}__miss"), F.col("n_all")).cast("double")
             .alias("complete_rate"),
            (F.col(f"{c}__mean") if kind == "numeric" else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"{c}__sd") if kind == "numeric" else F.lit(None).cast("double")).alias("sd"),
            (F.col(f"{c}__uniq") if kind != "numeric" else F.lit(None).cast("bigint")).alias("n_unique"),
            (F.col("date__min") if kind == "date" else F.lit(None).cast("date")).alias("min_date"),
            (F.col("date__max") if kind == "date" else F.lit(None).cast("date")).alias("max_date"),
        ))
    base = total.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    # Exact quartiles of the five measures in one distributed sort.
    long = unpivot_metrics(panel).select(F.col("metric").alias("variable"), "value")
    q = exact_quantiles(long, ["variable"], "value",
                        {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}).drop("n")
    # Top four values of each category, by count then value; each task keeps only its own four.
    tops = []
    for c in ("store", "holiday_flag"):
        first = panel.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).limit(4)
        ranked = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("n"), F.col(c).alias("v"))))
        tops.append(first.agg(ranked.alias("r")).where(F.size("r") > 0).select(
            F.lit(c).alias("variable"),
            F.array_join(F.transform("r", lambda s: F.concat(s["v"].cast("string"), F.lit(": "), (-s["n"]).cast("string"))),
                         ", ").alias("top_counts")))
    top = tops[0].unionByName(tops[1])
    out = base.join(q, "variable", "left").join(top, "variable", "left")
    return out.select("variable", "kind", "n_missing", "complete_rate", "mean", "sd",
                      F.col("p0").cast("double").alias("p0"), F.col("p25").cast("double").alias("p25"),
                      F.col("p50").cast("double").alias("p50"), F.col("p75").cast("double").alias("p75"),
                      F.col("p100").cast("double").alias("p100"),
                      "n_unique", "top_counts", "min_date", "max_date")


def histograms(panel: DataFrame, cols=MEASURES, bins: int = 30) -> DataFrame:
    """Bin counts per metric over its own range; bin 0 is centred on the minimum."""
    long = unpivot_metrics(panel, cols).filter(F.col("value").isNotNull())
    ranges = long.groupBy("metric").agg(F.min("value").alias("m"), F.max("value").alias("mx"))
    width = (F.col("mx") - F.col("m")) / (bins - 1)
    # One row per metric, so the join is broadcast.
    j = long.join(F.broadcast(ranges.withColumn("w", width)), "metric")
    k = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.ceil((F.col("value") - F.col("m")) / F.col("w") - F.lit(0.5)))
    k = F.least(F.greatest(k, F.lit(0)), F.lit(bins - 1)).cast("int")
    return (j.withColumn("bin", k)
            .groupBy("metric", "bin", "m", "w").agg(F.count(F.lit(1)).alias("n"))
            .select("metric", "bin", (F.col("m") + F.col("bin") * F.col("w")).alias("bin_center"), "n"))


def value_counts(panel: DataFrame) -> DataFrame:
    """Rows per store, per holiday label and per date; null values are a group."""
    s = panel.groupBy("store").count().select(F.lit("store").alias("column"),
                                              F.col("store").cast("string").alias("value"), "count")
    h = panel.groupBy("holiday_flag").count().select(F.lit("holiday_flag").alias("column"),
                                                     F.col("holiday_flag").alias("value"), "count")
    d = panel.groupBy("date").count().select(F.lit("date").alias("column"),
                                             date_text(F.col("date")).alias("value"), "count")
    return s.unionByName(h).unionByName(d).withColumnRenamed("count", "n")


def distinct_keys(panel: DataFrame) -> DataFrame:
    """Sorted distinct stores and dates with 1-based positions."""
    stores = panel.select("store").filter(F.col("store").isNotNull()).distinct()
    dates = panel.select("date").filter(F.col("date").isNotNull()).distinct()
    sp = with_global_position(stores, ["store"]).select(
        F.lit("store").alias("column"), F.col("store").cast("string").alias("value"),
        F.col("position").cast("int").alias("position"))
    dp = with_global_position(dates, ["date"]).select(
        F.lit("date").alias("column"), date_text(F.col("date")).alias("value"),
        F.col("position").cast("int").alias("position"))
    return sp.unionByName(dp)


def total_sales_by_date(panel: DataFrame) -> DataFrame:
    return panel.groupBy("date").agg(
        F.coalesce(money_sum("weekly_sales"), F.lit(0.0)).alias("total_sales"),
        F.count(F.lit(1)).alias("n_stores"))


def holiday_sales_by_date(panel: DataFrame) -> DataFrame:
    return panel.groupBy("date", "holiday_flag").agg(
        money_avg("weekly_sales").alias("mean_sales"), F.count(F.lit(1)).alias("n_rows"))


def holiday_summary(panel: DataFrame) -> DataFrame:
    """Mean, exact median and rows per holiday label (null label its own group)."""
    basic = panel.groupBy("holiday_flag").agg(money_avg("weekly_sales").alias("mean_sales"),
                                              F.count(F.lit(1)).alias("n_rows"))
    med = exact_quantiles(panel, ["holiday_flag"], "weekly_sales", {"median_sales": 0.5}).drop("n")
    j = basic.join(med, basic["holiday_flag"].eqNullSafe(med["holiday_flag"]), "left")
    return j.select(basic["holiday_flag"], "mean_sales", "median_sales", "n_rows")


def store_summary(panel: DataFrame) -> DataFrame:
    return (panel.groupBy("store")
            .agg(F.coalesce(money_sum("weekly_sales"), F.lit(0.0)).alias("total_sales"),
                 money_avg("weekly_sales").alias("mean_sales"),
                 F.count(F.lit(1)).alias("n_weeks"))
            .orderBy(F.col("total_sales").desc(), "store"))


def store_sales_by_date(panel: DataFrame) -> DataFrame:
    return (panel.groupBy("store", "date").agg(F.sum("weekly_sales").alias("weekly_sales"))
            .orderBy("store", "date"))


def correlation_matrix(panel: DataFrame, cols=MEASURES) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows."""
    aggs = []
    for a in cols:
        for b in cols:
            r = F.try_divide(F.regr_sxy(F.col(a), F.col(b)),
                             F.sqrt(F.regr_sxx(F.col(a), F.col(b)) * F.regr_syy(F.col(a), F.col(b))))
            aggs.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"),
                                 F.when(F.regr_count(F.col(a), F.col(b)) >= 2, r).alias("r"),
                                 F.regr_count(F.col(a), F.col(b)).alias("n_pairs")))
    return panel.agg(F.array(*aggs).alias("m")).select(F.inline("m"))


def linear_trends(panel: DataFrame, y: str = "weekly_sales", xs=COVARIATES) -> DataFrame:
    rows = []
    for x in xs:
        n = F.regr_count(F.col(y), F.col(x))
        sxx = F.regr_sxx(F.col(y), F.col(x))
        ok = (n >= 2) & (sxx > 0)
        rows.append(F.struct(F.lit(x).alias("covariate"),
                             F.when(ok, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
                             F.when(ok, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
                             n.alias("n")))
    return panel.agg(F.array(*rows).alias("m")).select(F.inline("m"))


def holiday_year_crosstab(panel: DataFrame) -> DataFrame:
    """Counts by holiday label and year over every (label, year) pair, zeros kept."""
    counts = (panel.withColumn("year", F.year("date"))
              .groupBy("holiday_flag", "year").agg(F.count(F.lit(1)).alias("n")))
    # The label set has at most three values and the years span the panel, so the
    # grid is built inside one small row rather than by joining two tables.
    levels = counts.agg(
        F.array_distinct(F.collect_list("year")).alias("years"),
        F.max(F.col("holiday_flag").isNull().cast("int")).alias("has_null"))
    grid = (levels.select(F.explode(F.when(F.col("has_null") == 1,
                                           F.array(F.lit("Non-Holiday"), F.lit("Holiday"),
                                                   F.lit(None).cast("string")))
                                     .otherwise(F.array(F.lit("Non-Holiday"), F.lit("Holiday"))))
                          .alias("holiday_flag"), "years")
            .select("holiday_flag", F.explode("years").alias("year")))
    g, c = grid.alias("g"), counts.alias("c")
    j = g.join(c, F.col("g.holiday_flag").eqNullSafe(F.col("c.holiday_flag"))
               & (F.col("g.year") == F.col("c.year")), "left")
    return j.select(F.col("g.holiday_flag").alias("holiday_flag"),
                    F.col("g.year").cast("int").alias("year"),
                    F.coalesce(F.col("c.n"), F.lit(0)).cast("bigint").alias("n"))


def zscore_by_store(panel: DataFrame, cols=MEASURES) -> DataFrame:
    """In-sample z-scores per store with the sample sd; null when sd is null or 0."""
    w = Window.partitionBy("store")
    out = []
    for c in cols:
        sd = F.stddev_samp(c).over(w)
        out.append(F.when(sd != 0, (F.col(c) - F.avg(c).over(w)) / sd).alias(f"{c}_z"))
    return panel.select("store", "date", *out)


def top_stores(summary: DataFrame) -> DataFrame:
    """Top ten by total sales, and the top twenty keeping ties at the boundary."""
    spark = summary.sparkSession
    top10 = summary.orderBy(F.col("total_sales").desc(), "store").limit(10)
    # The 20th highest total: the least of the top-20 totals.
    cut = summary.orderBy(F.col("total_sales").desc(), "store").limit(20).agg(
        F.min("total_sales").alias("t")).first()["t"]
    top20 = summary if cut is None else summary.filter(F.col("total_sales") >= F.lit(cut))
    w = Window.orderBy(F.col("total_sales").desc())
    a = top10.select(F.lit("top10").alias("variant"), "store", "total_sales",
                     F.rank().over(w).cast("int").alias("rank"))
    b = top20.select(F.lit("top20_ties").alias("variant"), "store", "total_sales",
                     F.rank().over(w).cast("int").alias("rank"))
    del spark
    return a.unionByName(b)


def store_history(panel: DataFrame, store: int, start: str, end: str, days: int = 52) -> DataFrame:
    """One store's rows in [start, end], labelled by the global cut-off max(date) - days."""
    last = panel.agg(F.max("date")).first()[0]
    rows = panel.filter((F.col("store") == store)
                        & F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    if last is None:
        return rows.select("store", "date", "weekly_sales", F.lit(None).cast("string").alias("data_set"))
    cut = F.date_sub(F.lit(last), days)
    return rows.select("store", "date", "weekly_sales",
                       F.when(F.col("date") <= cut, "Train").otherwise("Test").alias("data_set"))


def sort_panel(panel: DataFrame, order: str = "store_date", n: int | None = None) -> DataFrame:
    keys = ["store", "date"] if order == "store_date" else ["date", "store"]
    cols = ["store", "date", "weekly_sales", "holiday_flag"]
    if n is not None:
        head = panel.select(*cols).orderBy(*keys).limit(n)
        w = Window.orderBy(*keys)
        return head.select(F.row_number().over(w).cast("bigint").alias("position"), *cols)
    return with_global_position(panel.select(*cols), keys).select("position", *cols)


def approx_sales_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95th sales percentiles per store in one pass.

    ``percentile_approx`` keeps a bounded sketch per store (relative rank error
    1/accuracy) and merges sketches map-side, so a store with a third of all
    rows costs no more memory than any other.
    """
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    g = (panel.filter(F.col("weekly_sales").isNotNull()).groupBy("store")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("weekly_sales", probs, accuracy).alias("q")))
    return g.select("store", "n", *[F.col("q")[i].alias(f"p{int(p * 100):02d}")
                                    for i, p in enumerate(probs)])


# DuckDB statements of the same summaries over a view named store_weeks, used
# by the tests to check the Spark plans.
def _over_panel(select: str) -> str:
    from panelcast.operators.panel import CLEAN_PANEL_SQL
    return "WITH " + CLEAN_PANEL_SQL + "\n" + select


PANEL_SHAPE_SQL = _over_panel("""
SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns, count(DISTINCT store) AS n_stores,
       count(DISTINCT date) AS n_dates, min(date) AS min_date, max(date) AS max_date FROM p""")

MISSING_COUNTS_SQL = _over_panel("""
SELECT variable, missing_n FROM (
  SELECT 'store' AS variable, count(*) FILTER (WHERE store IS NULL) AS missing_n FROM p UNION ALL
  SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM p UNION ALL
  SELECT 'weekly_sales', count(*) FILTER (WHERE weekly_sales IS NULL) FROM p UNION ALL
  SELECT 'holiday_flag', count(*) FILTER (WHERE holiday_flag IS NULL) FROM p UNION ALL
  SELECT 'temperature', count(*) FILTER (WHERE temperature IS NULL) FROM p UNION ALL
  SELECT 'fuel_price', count(*) FILTER (WHERE fuel_price IS NULL) FROM p UNION ALL
  SELECT 'cpi', count(*) FILTER (WHERE cpi IS NULL) FROM p UNION ALL
  SELECT 'unemployment', count(*) FILTER (WHERE unemployment IS NULL) FROM p)
ORDER BY missing_n DESC, variable""")

NUMERIC_RANGES_SQL = _over_panel("""
SELECT min(weekly_sales) AS weekly_sales_min, max(weekly_sales) AS weekly_sales_max,
       min(temperature) AS temperature_min, max(temperature) AS temperature_max,
       min(fuel_price) AS fuel_price_min, max(fuel_price) AS fuel_price_max,
       min(cpi) AS cpi_min, max(cpi) AS cpi_max,
       min(unemployment) AS unemployment_min, max(unemployment) AS unemployment_max FROM p""")

DISTINCT_COUNTS_SQL = _over_panel("""
SELECT variable, n_distinct FROM (
  SELECT 'weekly_sales' AS variable, count(DISTINCT weekly_sales) AS n_distinct FROM p UNION ALL
  SELECT 'temperature', count(DISTINCT temperature) FROM p UNION ALL
  SELECT 'fuel_price', count(DISTINCT fuel_price) FROM p UNION ALL
  SELECT 'cpi', count(DISTINCT cpi) FROM p UNION ALL
  SELECT 'unemployment', count(DISTINCT unemployment) FROM p)
ORDER BY n_distinct, variable""")

NUMERIC_SUMMARY_SQL = _over_panel("""
SELECT count(weekly_sales) AS n, min(weekly_sales) AS min,
       quantile_cont(weekly_sales, 0.25) AS q1, quantile_cont(weekly_sales, 0.5) AS median,
       CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE) / count(weekly_sales) AS mean, quantile_cont(weekly_sales, 0.75) AS q3, max(weekly_sales) AS max
FROM p""")

GAP_CHECK_SQL = _over_panel("""
, s AS (SELECT store, date, date - lag(date) OVER (PARTITION BY store ORDER BY date) AS step FROM p)
SELECT store, coalesce(bool_or(step <> 7), false) AS has_gap, min(date) AS min_date,
       max(date) AS max_date, count(*) AS n_weeks FROM s GROUP BY store""")

VALUE_COUNTS_SQL = _over_panel("""
SELECT 'store' AS "column", CAST(store AS VARCHAR) AS value, count(*) AS n FROM p GROUP BY store
UNION ALL SELECT 'holiday_flag', holiday_flag, count(*) FROM p GROUP BY holiday_flag
UNION ALL SELECT 'date', strftime(date, '%Y-%m-%d'), count(*) FROM p GROUP BY date""")

DISTINCT_KEYS_SQL = _over_panel("""
SELECT 'store' AS "column", CAST(store AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY store) AS INTEGER) AS position
FROM (SELECT DISTINCT store FROM p WHERE store IS NOT NULL)
UNION ALL
SELECT 'date', strftime(date, '%Y-%m-%d'), CAST(row_number() OVER (ORDER BY date) AS INTEGER)
FROM (SELECT DISTINCT date FROM p WHERE date IS NOT NULL)""")

TOTAL_SALES_BY_DATE_SQL = _over_panel("""
SELECT date, coalesce(CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_sales, count(*) AS n_stores FROM p GROUP BY date""")

HOLIDAY_SALES_BY_DATE_SQL = _over_panel("""
SELECT date, holiday_flag, CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE) / count(weekly_sales) AS mean_sales, count(*) AS n_rows
FROM p GROUP BY date, holiday_flag""")

HOLIDAY_SUMMARY_SQL = _over_panel("""
SELECT holiday_flag, CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE) / count(weekly_sales) AS mean_sales, quantile_cont(weekly_sales, 0.5) AS median_sales,
       count(*) AS n_rows FROM p GROUP BY holiday_flag""")

STORE_SUMMARY_SQL = _over_panel("""
SELECT store, coalesce(CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_sales, CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE) / count(weekly_sales) AS mean_sales,
       count(*) AS n_weeks FROM p GROUP BY store ORDER BY total_sales DESC, store""")

STORE_SALES_BY_DATE_SQL = _over_panel("""
SELECT store, date, sum(weekly_sales) AS weekly_sales FROM p GROUP BY store, date ORDER BY store, date""")

HOLIDAY_YEAR_CROSSTAB_SQL = _over_panel("""
, lv AS (SELECT 'Non-Holiday' AS holiday_flag UNION ALL SELECT 'Holiday'
         UNION ALL SELECT NULL WHERE EXISTS (SELECT 1 FROM p WHERE holiday_flag IS NULL)),
yr AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM p),
c AS (SELECT holiday_flag, CAST(year(date) AS INTEGER) AS year, count(*) AS n FROM p GROUP BY 1, 2)
SELECT lv.holiday_flag, yr.year, coalesce(c.n, 0) AS n
FROM lv CROSS JOIN yr LEFT JOIN c ON lv.holiday_flag IS NOT DISTINCT FROM c.holiday_flag AND yr.year = c.year""")

UNPIVOT_METRICS_SQL = _over_panel("""
SELECT store, date, 'weekly_sales' AS metric, weekly_sales AS value FROM p
UNION ALL SELECT store, date, 'temperature', temperature FROM p
UNION ALL SELECT store, date, 'fuel_price', fuel_price FROM p
UNION ALL SELECT store, date, 'cpi', cpi FROM p
UNION ALL SELECT store, date, 'unemployment', unemployment FROM p""")

TOP_STORES_SQL = _over_panel("""
, s AS (SELECT store, coalesce(CAST(sum(CAST(weekly_sales AS DECIMAL(38,2))) AS DOUBLE), 0.0) AS total_sales FROM p GROUP BY store),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank,
             row_number() OVER (ORDER BY total_sales DESC, store) AS rn FROM s),
t AS (SELECT min(total_sales) AS t FROM r WHERE rn <= 20)
SELECT 'top10' AS variant, store, total_sales, rank FROM r WHERE rn <= 10
UNION ALL SELECT 'top20_ties', store, total_sales, rank FROM r, t WHERE total_sales >= t.t""")

SORT_PANEL_SQL = _over_panel("""
SELECT row_number() OVER (ORDER BY store, date) AS position, store, date, weekly_sales, holiday_flag FROM p""")

SPLIT_BY_DAYS_SQL = _over_panel("""
SELECT store, date, CASE WHEN date <= (SELECT max(date) FROM p) - 52 THEN 'Train' ELSE 'Test' END AS data_set
FROM p""")

SPLIT_BY_ROWS_SQL = _over_panel("""
, r AS (SELECT store, date, row_number() OVER (ORDER BY date, store) AS rn, count(*) OVER () AS n FROM p)
SELECT store, date, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS role FROM r""")
