"""Removal of lines that many documents repeat: menus, licences, footers.

Long lines are exploded with their position, normalised and hashed.  A hash
found in many documents marks boilerplate; its lines go everywhere but in one
document, and the texts are put together again by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import WHITE_SPACE, ascii_lower, documents, whole
from panelcast.session import stored


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_docs`` documents.

    A line's key is the line without white space at its ends, A-Z in lower
    case; keys under ``min_chars`` code points never count.  The document with
    the largest id keeps its copies of a repeated line.

    Returns one row per input row: the id, ``n_lines`` before dropping,
    ``n_dropped`` and the remaining ``text``.  A null or empty text is one
    empty line.  Rows that share an id are one document when documents are
    counted, and each keeps its own lines; rows without an id are one document
    that sorts before all others.  Other columns are not returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    # Rows may share an id, so a text is addressed by id and content hash.
    address = [F.col("id"), F.xxhash64("text").alias("version")]
    lines = texts.select(*address, F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    keys = (lines.withColumn("key", F.btrim("line", F.lit(WHITE_SPACE)))
            .where(F.length("key") >= min_chars).withColumn("key", ascii_lower(F.col("key"))))
    keys = stored(keys.select("id", "version", "position", F.xxhash64("key").alias("h1"),
                              F.xxhash64(F.lit(1), "key").alias("h2")), "line-keys")

    # Counting (hash, document) pairs first spreads a line that very many
    # documents share over all tasks.  The result is stored so that its join is
    # planned by its true size: broadcast, or split where a line is very common.
    repeated = stored(keys.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
                .groupBy("h1", "h2").agg(F.count("one").alias("n_docs"), F.max("id").alias("keeper"))
                .where(F.col("n_docs") >= min_docs).drop("n_docs"), "repeated-lines")
    dropped = (keys.join(repeated, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("at_id"), F.col("version").alias("at_version"))
               .agg(F.collect_set("position").alias("dropped")))

    texts = texts.select(*address, "text")
    found = texts.join(dropped, F.col("id").eqNullSafe(F.col("at_id"))
                       & (F.col("version") == F.col("at_version")), "left")
    found = found.withColumn("lines", F.split("text", "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return found.select(
        F.col("id").alias(id_col),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, with a digest of what remains."""
    return drop_repeated_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
