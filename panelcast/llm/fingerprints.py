"""Document fingerprints that stay alike when a text is edited.

Triplets of nearby bytes are hashed into buckets.  The fingerprint holds the
quartile of each bucket's count and the text's length on a log scale, so it
shifts a little with every edit, and two fingerprints have a bounded
difference score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tasks import SEGMENT_BYTES, arrow_schema
from panelcast.llm.text import documents, whole

BUCKETS = 256
# Bytes of a five-byte window that make its triplets: always the first one, and two of the others.
_TRIPLETS = [(j, k) for j in range(1, 5) for k in range(j + 1, 5)]
# A hashed byte for each byte value and place in the triplet.
_TABLES = np.random.Generator(np.random.PCG64(5)).permuted(np.tile(np.arange(256, dtype=np.uint8), (3, 1)), axis=1)
#: Score of two unrelated texts: codes 0 to 3 differ by 1.25 on average.
_FAR = 1.25 * BUCKETS
_LENGTH_STEPS = 16


def digest(text: bytes) -> np.ndarray:
    """Bucket quartiles (0 to 3) and, last, the length code of a text."""
    counts = np.zeros(BUCKETS, np.int64)
    raw = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(raw) - 4, 0), SEGMENT_BYTES):
        part = raw[start:start + SEGMENT_BYTES + 4]
        a, b, c = (table[part] for table in _TABLES)
        n = len(part) - 4
        hashed = [a[:n] ^ b[j:j + n] ^ c[k:k + n] ^ np.uint8(37 * i) for i, (j, k) in enumerate(_TRIPLETS)]
        counts += np.bincount(np.concatenate(hashed), minlength=BUCKETS)
    ordered = np.sort(counts)
    codes = np.searchsorted(ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]], counts)
    return np.append(codes, min(255, round(8 * np.log2(len(raw) + 1)))).astype(np.uint8)


def to_hex(codes: np.ndarray) -> str:
    """Fingerprint as text: four buckets to a byte, then the length code."""
    four = codes[:-1].reshape(-1, 4)
    packed = four[:, 0] << 6 | four[:, 1] << 4 | four[:, 2] << 2 | four[:, 3]
    return packed.tobytes().hex() + f"{codes[-1]:02x}"


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, 0 from the score of unrelated texts on."""
    apart = np.abs(a.astype(np.int16) - b.astype(np.int16))
    score = apart[:-1].sum() + min(int(apart[-1]), _LENGTH_STEPS)
    return max(0.0, 1.0 - float(score) / _FAR)


def in_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts in partitions of ascending ids, each followed by the document after its last.

    Returns ``id``, ``text`` and ``lead``; a partition ends with rows whose
    ``lead`` is true, the first of which is the next partition's first document
    (for the last partition: the first of all).  The texts are shuffled once.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_col), F.lit(-(1 << 63)))  # rows without an id come first
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / n for i in range(n)], 100 * n).alias("cuts"),
                    F.min(key).alias("first")).first()
    heads = np.unique(np.array([cuts["first"], *(cuts["cuts"] or [])], dtype=np.int64)) if cuts["cuts"] else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        """The key's partition, then those that need the row as a follower."""
        values = keys.to_numpy(np.int64)
        own = np.maximum(np.searchsorted(heads, values, side="right") - 1, 0)
        head = heads[own] == values
        return pd.Series([[p, (p or len(heads)) - 1] if h else [p] for p, h in zip(own.tolist(), head.tolist())])

    rows = docs.select(F.col(id_col).alias("id"), whole(text_col).alias("text"), places(key).alias("places"))
    rows = rows.select("id", "text", F.posexplode("places").alias("lead", "place"))
    return (rows.repartitionById(len(heads), F.col("place"))
            .sortWithinPartitions("lead", F.col("id").asc_nulls_first(), "text")
            .select("id", "text", (F.col("lead") == 1).alias("lead")))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its half-edited form and the document after it.

    Documents follow each other by ascending integer id, the first after the
    last; rows that share an id follow by text.  Returns one row per input row:
    the id, ``n_chars``, ``edited`` (the edited text), ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text
    counts as empty; texts under five bytes have no triplets and differ by
    length only.
    """
    schema = (f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_chars bigint, edited string, "
              "fingerprint string, edited_fingerprint string, near_edited double, near_next double")

    types = arrow_schema(schema)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last = None
        for batch in batches:
            for key, text, lead in zip(*(batch.column(i) for i in range(3))):
                now = (key.as_py(), text.as_py(), digest(text.as_buffer().to_pybytes() if text.is_valid else b""))
                if last:
                    yield last, now
                if lead.as_py():
                    return
                last = now

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for (key, text, code), (_, following, next_code) in pairs(batches):
            new = edited(text, following)
            new_code = digest(new.encode())
            out.append((key, len(text), new, to_hex(code), to_hex(new_code), likeness(code, new_code),
                        likeness(code, next_code)))
            held += len(new)
            if held > 8 * SEGMENT_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.types)], schema=types)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types.types)], schema=types)

    return in_order(docs, id_col, text_col).mapInArrow(run, schema)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprint_edits(documents(spark, data_dir)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")
