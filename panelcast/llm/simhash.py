"""Near duplicates by SimHash: exact search for fingerprints a few bits apart.

Two fingerprints within r bits agree in at least b - r of any b blocks of bits,
so fingerprints are compared inside rooms that share those blocks.  Full rooms
are split into tiles by number of set bits; tile pairs whose counts differ by
more than r hold no links and are never formed.  Inside a room numpy compares
with exclusive-or and bit counts, so no link is missed and none is guessed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.graph import components
from panelcast.llm.tasks import arrow_schema, map_rows, segments
from panelcast.llm.text import documents, fresh_name, whole
from panelcast.session import stored

BITS = 64
#: Fingerprints in a tile.
TILE = 1024
# Rows: byte values; columns: their bits, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint: each bit as in most XXH64 hashes of the text's word shingles.

    A-Z are lowered and words are separated by ASCII white space.  Fewer words
    than a shingle make one shingle; a text without words has fingerprint 0.
    """
    ones, n, words = np.zeros(BITS, np.int64), 0, []
    for part in segments(text.lower()):
        words += part.split()
        if len(words) >= shingle:
            hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*(words[i:] for i in range(shingle)))),
                                  repeat(seed)))
            columns = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
            for k in range(8):
                ones[8 * k:8 * k + 8] += np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS
            n += len(columns)
            words = words[len(words) - shingle + 1:] if shingle > 1 else []
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), seed) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def linked_stars(values: np.ndarray, radius: int) -> tuple[list[np.ndarray], list[int]]:
    """Members and centres of the groups that links of up to ``radius`` bits form."""
    members, centres = [], []
    while len(values):
        centre, values = values[0], values[1:]
        reached = [centre]
        while reached and len(values):
            near = np.bitwise_count(values ^ reached.pop()) <= radius
            if near.any():
                found, values = values[near], values[~near]
                reached.extend(found)
                members.append(found)
                centres.append(centre)
    return members, centres


def room_links(rooms: np.ndarray, values: np.ndarray, radius: int, small: int = 64) -> Iterator[tuple]:
    """Linked groups of each room; ``rooms`` is sorted."""
    starts = np.flatnonzero(np.append(True, rooms[1:] != rooms[:-1]))
    sizes = np.diff(np.append(starts, len(rooms)))
    busy = sizes > small
    of = np.repeat(np.arange(len(starts)), sizes)
    # Most rooms hold a few unrelated fingerprints: look at all of them together first.
    for step in range(1, min(small, int(sizes.max()))):
        same = np.flatnonzero((of[step:] == of[:-step]) & ~busy[of[step:]])
        near = np.bitwise_count(values[same + step] ^ values[same]) <= radius
        busy[of[same[near]]] = True
    for k in np.flatnonzero(busy):
        yield from zip(*linked_stars(values[starts[k]:starts[k] + sizes[k]], radius))


def room_masks(blocks: int, radius: int) -> list[int]:
    """The bits that every choice of ``blocks - radius`` of the blocks covers."""
    edge = [BITS * k // blocks for k in range(blocks + 1)]
    return [sum((1 << edge[k + 1]) - (1 << edge[k]) for k in chosen)
            for chosen in combinations(range(blocks), blocks - radius)]


def blocks_for(n: int, radius: int, tile: int = TILE) -> int:
    """The fewest blocks with which ``n`` evenly spread fingerprints fill no room beyond a tile.

    More blocks make smaller rooms but more copies of each fingerprint.
    """
    return next(blocks for blocks in range(radius + 1, BITS + 1)
                if n <= tile << min(m.bit_count() for m in room_masks(blocks, radius)))


def near_links(prints: DataFrame, radius: int = 3, blocks: int | None = None, tile: int = TILE) -> DataFrame:
    """Edges that connect all fingerprints up to ``radius`` bits apart, directly or through others.

    ``prints`` has distinct ``fingerprint`` values.  Of each linked group in a
    room, every member is tied to one centre, so a group gives as many edges as
    it has members, not as it has pairs.  The number of ``blocks`` follows that
    of the fingerprints unless given; the groups are the same for each.
    """
    masks = room_masks(blocks or blocks_for(prints.count(), radius, tile), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    value = F.col("fingerprint")
    rows = prints.select("fingerprint", F.bit_count(value).alias("ones"), F.explode(
        F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("room"))

    tiles = rows.groupBy("room", "ones").agg(F.count(F.lit(1)).alias("n"))
    full = (tiles.groupBy(F.col("room").alias("full_room"))
            .agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(
                F.struct("ones", F.ceil(F.col("n") / tile).cast("int").alias("parts")))).alias("parts"))
            .where(F.col("n") > tile).drop("n"))
    own = F.struct(F.col("ones"), F.pmod(F.xxhash64("fingerprint"), F.element_at("parts", F.col("ones")))
                   .cast("int").alias("part"))
    others = F.flatten(F.transform(
        F.filter(F.map_keys("parts"), lambda o: F.abs(o - F.col("ones")) <= radius),
        lambda o: F.transform(F.sequence(F.lit(0), F.element_at("parts", o) - 1),
                              lambda p: F.struct(o.alias("ones"), p.alias("part")))))
    pairs = F.transform(others, lambda other: F.xxhash64("room", F.least(own, other), F.greatest(own, other)))
    rows = (rows.join(full, F.col("room") == F.col("full_room"), "left")
            .select("fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("room")).otherwise(pairs))
                    .alias("room")))
    types = arrow_schema("a bigint, b bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rooms, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(rooms: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            for members, centre in room_links(rooms, values, radius) if len(rooms) else ():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(members.view(np.int64)), pa.array(np.full(len(members), centre).view(np.int64))],
                    schema=types)

        for batch in batches:
            rooms = np.append(rooms, batch.column(0).to_numpy())
            values = np.append(values, batch.column(1).to_numpy().view(np.uint64))
            if len(rooms):
                done = np.searchsorted(rooms, rooms[-1])  # the last room may go on in the next batch
                yield from links(rooms[:done], values[:done])
                rooms, values = rooms[done:], values[done:]
        yield from links(rooms, values)

    return (rows.repartition("room").sortWithinPartitions("room").select("room", "fingerprint")
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in.

    Returns one row per input row: the id, ``fingerprint`` (64 bits as a
    bigint) and ``component_id``, the smallest id that links of up to
    ``radius`` bits lead to, its own included.  Null texts count as empty.
    """
    return _grouped(docs, id_col, text_col, shingle, radius).drop("text_hash")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """``near_duplicates`` with ``text_hash``, which tells apart texts that share an id."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(rows: dict[str, list]) -> dict[str, list]:
        values = np.array([simhash(t, shingle) for t in rows["raw"]], np.uint64)
        return {"id": rows["id"], "text_hash": rows["text_hash"], "fingerprint": values.view(np.int64)}

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(whole(text_col)).alias("text_hash"),
                        whole(text_col).cast("binary").alias("raw"))
    prints = stored(map_rows(texts, run, f"id {kind}, text_hash bigint, fingerprint bigint"), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-nodes")
    linked = components(near_links(nodes, radius))
    nodes = (nodes.join(linked, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    groups = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = stored(nodes.join(groups, "component").select(F.col("fingerprint").alias("value"), "component_id"),
                   "simhash-groups")
    return (prints.join(nodes, F.col("fingerprint") == F.col("value"))
            .select(F.col("id").alias(id_col), "fingerprint", "component_id", "text_hash"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, all columns unchanged.

    Rows of a group that share the id that stays all stay; rows without an id
    stay.  Different texts with the same id are judged each on its own.
    """
    dropped, content = fresh_name(docs, "dropped_id"), fresh_name(docs, "dropped_text")
    others = (_grouped(docs, id_col, text_col, shingle, radius).where(F.col(id_col) != F.col("component_id"))
              .select(F.col(id_col).alias(dropped), F.col("text_hash").alias(content)))
    return docs.join(others, (docs[id_col] == others[dropped])
                     & (F.xxhash64(whole(docs[text_col])) == others[content]), "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(documents(spark, data_dir), shingle=3, radius=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
