"""Exact duplicate removal that a very common text cannot slow down.

Copies are combined in three stages: inside each task, then in salted groups
that spread a common text over many tasks, then across the salts.  Every
stage groups by the text itself beside its digest, so only identical contents
are ever combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import ascii_lower, documents, fresh_name, whole
from panelcast.session import stored


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text: A-Z in lower case."""
    return F.sha2(ascii_lower(text), 256)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: ``digest``, ``keep_id``, ``group_size``.

    ``keep_id`` is the largest id among the copies; null texts count as empty.
    Should two different texts ever share a digest, the job stops with an
    error instead of treating them as copies.
    """
    rows = docs.select(F.col(id_col).alias("id"), ascii_lower(whole(text_col)).alias("content"))
    rows = rows.select("id", "content", F.sha2("content", 256).alias("digest"),
                       (F.spark_partition_id() % salts).alias("salt"))
    salted = rows.groupBy("digest", "salt", "content").agg(F.max("id").alias("id"),
                                                           F.count(F.lit(1)).alias("n"))
    # At most one row per text and salt is left, so a group now fits any task.
    texts = (salted.repartition("digest").groupBy("digest", "content")
             .agg(F.max("id").alias("id"), F.sum("n").alias("n")))
    groups = texts.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"),
                                         F.count(F.lit(1)).alias("contents"))
    return groups.select(
        "digest", "keep_id",
        F.when(F.col("contents") == 1, F.col("group_size"))
        .otherwise(F.raise_error(F.lit("different texts share a digest")).cast("long"))
        .alias("group_size"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the row with the largest id of each group of equal texts, all columns unchanged.

    Of rows that repeat both id and text one stays.  A text all of whose
    copies lack an id keeps one of them.
    """
    digest, keeper = fresh_name(docs, "digest"), fresh_name(docs, "keeper")
    groups = stored(copy_groups(docs, id_col, text_col), "copies").select(
        F.col("digest").alias(digest), F.col("keep_id").alias(keeper))
    marked = docs.withColumn(digest, text_digest(whole(text_col)))
    # A digest and an id together are no hot key: each pair is one row, or that row repeated.
    kept = marked.join(groups, (marked[digest] == groups[digest])
                       & marked[id_col].eqNullSafe(groups[keeper]), "left_semi")
    return kept.dropDuplicates([digest, id_col]).select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    docs = documents(spark, data_dir)
    groups = stored(copy_groups(docs), "copies")
    return (docs.select("doc_id", text_digest(whole("text")).alias("text_sha256"))
            .join(groups.withColumnRenamed("digest", "text_sha256"), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
