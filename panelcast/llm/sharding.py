"""Stable assignment of documents to shards by jump consistent hashing.

A key's shard follows from its hash and the number of shards alone; there is
no table to keep.  When a shard is appended, a key either stays or moves into
the new shard, so 1 / (n + 1) of the rows move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.ranking import with_global_position
from panelcast.llm.text import documents, whole

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * _STEP + np.uint64(1)
        fraction = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = ((shard[moving] + 1) * (float(1 << 31) / fraction)).astype(np.int64)
        lands = jump < shards
        moving = moving[lands]
        shard[moving] = jump[lands]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a 64-bit hash column."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(key)


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id",
                  text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Place every row in a shard and number the rows of each shard without gaps.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus ``overhead`` for its header), ``text_crc32``, ``shard``, ``slot`` (the
    row's number in its shard, in id order) and ``grown_shard``, its place if
    one more shard were added.  Rows that share an id share a shard; rows
    without an id share one as well.  A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"),
                       (F.octet_length(whole(text_col)) + overhead).cast("long").alias("size"),
                       F.crc32(whole(text_col)).alias("text_crc32"))
    rows = rows.select("id", "size", "text_crc32", shard_of(F.col("key"), shards).alias("shard"),
                       shard_of(F.col("key"), shards + 1).alias("grown_shard"))
    # One sort over the cluster numbers all shards at once; a shard's first
    # position then makes its slots start from 0.
    placed = with_global_position(rows, ["shard", "id", "text_crc32", "size"], "position")
    first = placed.groupBy(F.col("shard").alias("of_shard")).agg(F.min("position").alias("first"))
    return (placed.join(F.broadcast(first), F.col("shard") == F.col("of_shard"))  # a row per shard
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("position") - F.col("first")).alias("slot"), "grown_shard"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40, its slot there, and its shard of 41."""
    return assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
