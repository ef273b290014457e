"""Mixing of sources to target weights.

Sizes are added up per source and turned into repetition rates.  A document is
then emitted floor(rate) times, plus once more with probability equal to the
rate's fraction.  These draws run along each source's documents in order of
size from one hashed start, so that small sources come near their target too
and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.ranking import with_global_position
from panelcast.llm.text import WORD, documents, fresh_name, whole
from panelcast.session import stored

WEIGHTS = (1.0, 2.0, 3.0)
_UNIT = float(1 << 53)


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: float = 3.0) -> DataFrame:
    """Words that each source should give to a mix as large as all its input.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, take ``weights`` in turn.  A target stops at ``most_repeats`` times
    its source's size; the excess goes to the other sources by weight until no
    target is above.  Returns ``source``, ``source_size`` and ``target``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_global_position(totals, [F.col("source").asc_nulls_last()], "rank")
    turn = ((F.col("rank") - 1) % len(weights)).cast("int")
    ranked = stored(ranked.select("source", "source_size",
                                  F.array(*map(F.lit, weights))[turn].alias("weight")), "sources")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    words = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # the words per weight rise with every source that reaches its limit
        at_limit = F.lit(level) * F.col("weight") >= limit
        row = ranked.agg(F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)).alias("given"),
                         F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
                         F.count(F.when(at_limit, 1)).alias("full")).first()
        if row["full"] == full or not row["open"]:
            break
        level, full = (words - row["given"]) / row["open"], row["full"]
    return ranked.select("source", "source_size",
                         F.least(F.lit(level) * F.col("weight"), limit).alias("target"))


def draw_hash(id_col: str, text_col: str, seed: int) -> Column:
    """Tells documents apart, and orders those of equal size."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def draw_copies(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``sizes`` (``source``, ``size``, ``hashed``).

    Every document of a source has the same rate.  Along the documents in order
    of size, the fraction adds up, and a document gets its extra copy where the
    sum passes a whole number.  Returns ``of_source``, ``of_hash``,
    ``source_size``, ``target`` and ``copies``, one row per source and hash.
    """
    rows = sizes.groupBy("source", "hashed").agg(F.max("size").alias("size"))
    placed = with_global_position(rows, [F.col("source").asc_nulls_last(), "size", "hashed"], "place")
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "of_source"), 11) / F.lit(_UNIT)
    fraction = rate - F.floor(rate)
    extra = F.floor(start + fraction * F.col("place")) - F.floor(start + fraction * (F.col("place") - 1))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "of_source", F.col("hashed").alias("of_hash"), "source_size", "target",
        (F.floor(rate) + extra).cast("long").alias("copies"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``size`` in words, ``source_size``,
    ``target`` and ``copies``.  Null and empty texts have size 0; sources of
    size 0 have target 0 and no copies.  Rows of a source that repeat an id and
    a text share one draw.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(whole(text_col)).alias("size"),
                               draw_hash(id_col, text_col, seed).alias("hashed")), "sizes")
    return (sizes.join(draw_copies(sizes, seed), (F.col("hashed") == F.col("of_hash"))
                       & F.col("source").eqNullSafe(F.col("of_source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with every row as often as ``plan_mix`` takes it, all columns unchanged."""
    name = {k: fresh_name(docs, k) for k in ("of_source", "of_hash", "copies", "hashed")}
    hashed = draw_hash(id_col, text_col, seed)
    sizes = stored(docs.select(F.col(source_col).alias("source"), word_count(whole(text_col)).alias("size"),
                               hashed.alias("hashed")), "sizes")
    copies = draw_copies(sizes, seed).where("copies > 0").select(
        *[F.col(c).alias(name[c]) for c in ("of_source", "of_hash", "copies")])
    keyed = docs.withColumn(name["hashed"], hashed)
    return (keyed.join(copies, (keyed[name["hashed"]] == copies[name["of_hash"]])
                       & keyed[source_col].eqNullSafe(copies[name["of_source"]]))
            .withColumn(name["copies"], F.explode(F.array_repeat(F.lit(1), F.col(name["copies"]).cast("int"))))
            .select(*[keyed[c] for c in docs.columns]))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    return plan_mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
