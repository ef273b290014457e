"""Global positions and exact quantiles without a single-task window.

A window with no partition key sends every row to one task.  These helpers
instead sort with range partitioning, number the rows inside each partition
and add the sizes of the partitions before it, so the work stays spread over
the cluster and inside the JVM.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import stored

# monotonically_increasing_id() holds the partition above this many bits and
# the row's number within the partition below them.
_ROW_BITS = 33
#: Rows that one task sorts, about; a larger table is sorted by more tasks.
SORTED_ROWS = 500_000


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order given by ``order``.

    ``df`` is evaluated once and its sorted rows are written to a scratch table;
    the driver sees one count per partition of the sort.  Rows that are equal in
    ``order`` may lie in several partitions, so a frequent value fills no task.
    """
    row, tie = f"_{name}_row", f"_{name}_tie"
    rows = stored(df, "unsorted")
    tasks = 1 + rows.count() // SORTED_ROWS
    keys = [*order, F.col(tie)]
    ordered = stored(rows.withColumn(tie, F.monotonically_increasing_id())
                     .repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).drop(tie)
                     .withColumn(row, F.monotonically_increasing_id()), "sorted")
    part = F.shiftright(row, _ROW_BITS).cast("int")
    sizes = {r["part"]: r["n"] for r in
             ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = [sizes.get(k, 0) for k in range(max(sizes, default=0) + 1)]
    before = F.array(*[F.lit(n).cast("long") for n in accumulate([0, *counts[:-1]])])
    within = F.col(row).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.withColumn(name, before[part] + within + 1).drop(row)


def exact_quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, nulls skipped.

    For sorted values x1..xn the p quantile sits at position 1 + p*(n - 1),
    interpolated linearly between the neighbouring order statistics.  Rows
    are sorted once across the cluster; each group's offset in the global
    order comes from a small table of group counts.  Returns one row per
    group with a non-null value: the groups, ``n`` and one column per prob.
    """
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    gkey = [F.col(g) for g in groups]
    pos = with_global_position(vals, [*(g.asc_nulls_first() for g in gkey), F.col("_v")], "_pos")
    counts = pos.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    # Offsets of each group in the global order: a running sum over the group
    # table, which has one row per group.
    w = Window.orderBy(*[F.col(g).asc_nulls_first() for g in groups]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("n").over(w), F.lit(0)))
    wanted = []
    for name, p in probs.items():
        h = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(h).cast("long") + 1 + F.col("_off")
        hi = F.ceil(h).cast("long") + 1 + F.col("_off")
        frac = h - F.floor(h)
        wanted.append(F.struct(F.lit(name).alias("q"), lo.alias("lo"), hi.alias("hi"),
                               frac.alias("frac")))
    targets = offsets.select(*groups, "n", F.explode(F.array(*wanted)).alias("t")).select(
        *groups, "n", "t.*")
    # Positions are global, so the position alone identifies the row.  The few
    # wanted rows are picked where they lie; the sorted table is not shuffled again.
    needed = targets.select(F.explode(F.array("lo", "hi")).alias("_pos")).distinct()
    found = pos.join(F.broadcast(needed), "_pos", "left_semi")
    lo_v = found.select(F.col("_pos").alias("_lp"), F.col("_v").alias("v_lo"))
    hi_v = found.select(F.col("_pos").alias("_hp"), F.col("_v").alias("v_hi"))
    j = targets.join(lo_v, F.col("lo") == F.col("_lp"), "left")
    j = j.join(hi_v, F.col("hi") == F.col("_hp"), "left")
    j = j.withColumn("qv", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
    out = j.groupBy(*groups, "n").pivot("q", list(probs)).agg(F.first("qv"))
    return out
