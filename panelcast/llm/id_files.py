"""Files of token ids with constant-time access by document key.

A file row is a shard: the raw ids of consecutive documents, and an index that
maps each document's key to its place among them.  The index is a minimal
perfect hash, so it takes a few bits per key and one lookup; a stored
fingerprint of the key tells unknown keys apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import WordIds, default_tokenizer
from panelcast.llm.tasks import ROWS, arrow_schema
from panelcast.llm.text import documents, whole
from panelcast.session import scratch_path

#: Ids after which a shard is closed; a single longer document makes a longer shard.
SHARD_IDS = 1 << 20
SHARD_SCHEMA = ("part int, shard int, first_id {id}, last_id {id}, start bigint, n_ids bigint, "
                "keys array<{id}>, bits array<binary>, places binary, ids binary")
_PLACE = np.dtype([("print", "<u4"), ("start", "<u8"), ("size", "<u8")])


def key_hashes(keys: list) -> np.ndarray:
    """64-bit hashes of keys; a key that comes again gets the next number of its repeats."""
    seen: dict = {}
    out = np.empty(len(keys), np.uint64)
    for i, key in enumerate(keys):
        seen[key] = n = seen.get(key, -1) + 1
        out[i] = key_hash(key, n)
    return out


def key_hash(key, repeat: int = 0) -> int:
    return xxhash.xxh64_intdigest(f"{key}#{repeat}")


def _positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct 64-bit hashes to 0 .. n-1.

    Each level is a bit array; a key sets its bit if no other key of the level
    wants it, else it tries the next level.  A key's number is the count of set
    bits before its own.
    """

    def __init__(self, bits: list[np.ndarray]):
        self.bits = bits
        self.before = []
        total = 0
        for level in bits:
            self.before.append(total + np.cumsum(level) - level)
            total += int(level.sum())

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        if len(np.unique(hashes)) != len(hashes):
            raise ValueError("two keys of a shard have the same hash")
        bits = []
        while len(hashes):
            size = 8 * (len(hashes) // 4 + 1)
            at = _positions(hashes, len(bits), size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone.astype(np.int64))
            hashes = hashes[~alone[at]]
        return cls(bits)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 or any number for hashes that were not built in."""
        out = np.full(len(hashes), -1, np.int64)
        rest = np.arange(len(hashes))
        for level, (bits, before) in enumerate(zip(self.bits, self.before)):
            at = _positions(hashes[rest], level, len(bits))
            hit = bits[at] == 1
            out[rest[hit]] = before[at[hit]]
            rest = rest[~hit]
        return out

    def pack(self) -> list[bytes]:
        return [np.packbits(b.astype(np.uint8)).tobytes() for b in self.bits]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8)).astype(np.int64) for b in packed])


def index_keys(keys: list, sizes: list[int]) -> tuple[list[bytes], bytes]:
    """The packed index of documents that lie one after the other with ``sizes`` ids each."""
    hashes = key_hashes(keys)
    perfect = PerfectHash.build(hashes)
    places = np.zeros(len(keys), _PLACE)
    at = perfect.find(hashes)
    places["print"][at] = hashes >> np.uint64(32)
    places["start"][at] = np.cumsum([0, *sizes[:-1]])
    places["size"][at] = sizes
    return perfect.pack(), places.tobytes()


def locate(hashes: np.ndarray, bits: list[bytes], places: bytes) -> np.ndarray:
    """Places of the hashed keys in their shard; ``size`` is 0 for unknown keys."""
    table = np.frombuffer(places, _PLACE)
    at = PerfectHash.unpack(bits).find(hashes)
    found = table[np.maximum(at, 0)].copy()
    found["size"][(at < 0) | (found["print"] != hashes >> np.uint64(32))] = 0
    return found


def locate_all(keys: list, bits: list[bytes], places: bytes) -> list[tuple]:
    """Each key with the place of each of its documents in the shard; ``keys`` are distinct."""
    out, first, step = [], 0, 1
    while keys:
        hashes = np.array([key_hash(k, n) for k in keys for n in range(first, first + step)], np.uint64)
        found = locate(hashes, bits, places).reshape(len(keys), step)
        # Repeats are numbered without gaps, so a key's documents end at the first unknown number.
        known = np.cumprod(found["size"] > 0, axis=1).sum(1)
        out += [(k, p) for k, row, n in zip(keys, found, known) for p in row[:n]]
        keys = [k for k, n in zip(keys, known) if n == step]
        first, step = first + step, 2 * step
    return out


class LibraryEncoder:
    """Encodes many words in one call of the tokenizers library.

    Words of letters alone are told apart by the vocabulary's word ends, others
    by a special token between them.
    """

    def __init__(self, tokenizer_json: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark_id = max(special, default=-1)
        self.mark = special[self.mark_id].content if special else ""
        self.words = WordIds(self.encode, [t.content for t in special.values()])
        vocab, end = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for t, i in vocab.items() if end and t.endswith(end)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, words: list[str]) -> list[bytes]:
        letters = [w for w in words if w.isalpha()]
        ids = self._ids(" ".join(letters))
        stops = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(stops) != len(letters):  # the vocabulary marks no word ends
            return self._encode_marked(words)
        raw = ids.tobytes()
        known = {w: raw[a:b] for w, a, b in zip(letters, [0, *stops], stops)}
        others = [w for w in words if w not in known]
        known.update(zip(others, self._encode_marked(others)))
        return [known[w] for w in words]

    def _encode_marked(self, words: list[str]) -> list[bytes]:
        if not self.mark or any(self.mark[0] in w for w in words):  # words may hold the mark
            return [self._ids(w).tobytes() for w in words]
        ids = self._ids(self.mark.join(words))
        raw, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.mark_id)).tolist()
        return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(raw)])]


@lru_cache(maxsize=2)
def library_words(tokenizer_json: str) -> WordIds:
    """One memory per Python worker, so that it serves all of the worker's tasks."""
    return LibraryEncoder(tokenizer_json).words


def _encoded(batch: pa.RecordBatch, encoder: WordIds) -> Iterator[tuple]:
    """Keys and ids of a batch's documents, ``ROWS`` at a time."""
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        yield from zip(part.column(0).to_pylist(), encoder.encode_texts(part.column(1).to_pylist()))


def write_id_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode whole texts and write their ids in ascending id order to ``path``.

    ``end_id`` is appended to every document, so a null or empty text has one
    id.  Rows without an id come first.  Rows that share an id are ordered by
    text and stay separate documents.  Texts are sorted before they are
    encoded, and each task writes its shards as it goes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = SHARD_SCHEMA.format(id=docs.schema[id_col].dataType.simpleString())
    types = arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_words(spec.value), TaskContext.get().partitionId()
        keys, ids, shard, start, held = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            bits, places = index_keys(keys, [len(i) // 4 for i in ids])
            row = {"part": part, "shard": shard, "first_id": keys[0], "last_id": keys[-1], "start": start,
                   "n_ids": held, "keys": keys, "bits": bits, "places": places, "ids": b"".join(ids)}
            return pa.RecordBatch.from_pylist([row], schema=types)

        for batch in batches:
            for key, encoded in _encoded(batch, encoder):
                # Repeats of an id are told apart by number, so they share a shard.
                if held >= shard_ids and key != keys[-1]:
                    yield close()
                    shard, start, keys, ids, held = shard + 1, start + held, [], [], 0
                keys.append(key)
                ids.append(encoded + end)
                held += len(ids[-1]) // 4
        if keys:
            yield close()

    rows = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"))
    # Only ids decide the ranges, so no texts are sampled for them.
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text").select("id", F.col("text").cast("binary"))
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_id_files(spark: SparkSession, path: str, keys: list | None = None) -> DataFrame:
    """Documents of id files: ``id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Every document is found through its shard's index.  With ``keys`` only
    those are looked up, and only shards whose range can hold them are read;
    a key gives all documents that share it, an unknown key none.
    """
    shards = spark.read.parquet(path)
    kind = shards.schema["first_id"].dataType.simpleString()
    # One total per writing task, summed up here into where each task's ids start.
    totals = {r["part"]: r["n"] for r in shards.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(totals):
        before[part], total = total, total + totals[part]
    if keys is not None:
        keys = list(dict.fromkeys(keys))
        # Rows without an id come first, so a shard that starts with one starts below every key.
        below = F.col("first_id").isNull()
        within = [below if k is None else (below | (F.col("first_id") <= F.lit(k)))
                  & F.coalesce(F.col("last_id") >= F.lit(k), F.lit(False)) for k in keys]
        shards = shards.where(F.exists(F.array(*within), lambda x: x) if within else F.lit(False))
    schema = f"id {kind}, start bigint, n_tokens bigint, ids binary"
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                index = shard["bits"], shard["places"]
                found = (zip(shard["keys"], locate(key_hashes(shard["keys"]), *index)) if keys is None
                         else locate_all(keys, *index))
                known = [(k, int(p["start"]), int(p["size"])) for k, p in found if p["size"]]
                first, ids = before[shard["part"]] + shard["start"], memoryview(shard["ids"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, t) for a, t in zip(
                        ([k for k, _, _ in known], [first + s for _, s, _ in known], [n for _, _, n in known],
                         [bytes(ids[4 * s:4 * (s + n)]) for _, s, n in known]), types.types)], schema=types)

    return shards.select("part", "start", "keys", "bits", "places", "ids").mapInArrow(run, schema)


def indexed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's place in freshly written id files, and a checksum of its ids there.

    The files go to a new folder under the session's checkpoint folder.
    """
    path = scratch_path(spark, "ids")
    write_id_files(documents(spark, data_dir), path, tokenizer_file or default_tokenizer(), end_id=2)
    return read_id_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                             F.crc32("ids").alias("ids_crc32"))
