"""Text quality scores from a factorisation machine.

The inputs are hashed words, statistics of a text's structure and its length.
Besides a weight each input has a short vector, and two inputs interact by the
product of their vectors.  The sum over all pairs is half of the squared sum
less the sum of squares, so scoring is linear in the number of inputs.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tasks import map_rows, segments
from panelcast.llm.text import documents, fresh_name, whole

WORD_SLOTS = 1 << 14
RANK = 8
#: Most labelled documents that a model is fitted on.
SAMPLE = 12_000
CACHE_ENTRIES = 400_000
_LETTERS_UP = np.arange(65, 91)
_LETTERS_LOW = np.arange(97, 123)
_DIGITS = np.arange(48, 58)
_MARKS = np.array([*b"!#$%&*+/<=>?@[]^_{|}~"])
STATISTICS = ("length", "words", "word_length", "distinct_words", "top_word", "echoes", "upper", "digits",
              "marks", "line_length", "distinct_lines", "not_ascii", "ends_open")
SLOTS = WORD_SLOTS + len(STATISTICS)


class WordSlots(dict):
    """Slot of each word; emptied when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = slot = xxhash.xxh32_intdigest(word) % WORD_SLOTS
        return slot


_slots = WordSlots()


def inputs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a whole text; words first, statistics last."""
    counts, echoes, n_words, last = Counter(), 0, 0, b""
    for part in segments(text.lower()):
        words = part.split()
        counts.update(words)
        echoes += sum(map(bytes.__eq__, words, [last, *words[:-1]]))
        n_words += len(words)
        last = words[-1] if words else last
    bytes_of = np.zeros(256, np.int64)
    raw = np.frombuffer(text, np.uint8)
    for start in range(0, len(raw), 1 << 20):
        bytes_of += np.bincount(raw[start:start + (1 << 20)], minlength=256)
    size, lines = max(len(text), 1), text.split(b"\n")
    letters = max(bytes_of[_LETTERS_UP].sum() + bytes_of[_LETTERS_LOW].sum(), 1)
    n = max(n_words, 1)
    statistics = [math.log1p(len(text)) / 12, math.log1p(n_words) / 10, min(len(text) / n / 12, 3),
                  len(counts) / n, max(counts.values(), default=0) / n, echoes / n,
                  bytes_of[_LETTERS_UP].sum() / letters, 4 * bytes_of[_DIGITS].sum() / size,
                  8 * bytes_of[_MARKS].sum() / size, math.log1p(size / len(lines)) / 10,
                  len(set(lines)) / len(lines), bytes_of[128:].sum() / size,
                  float(not text.rstrip().endswith((b".", b"!", b"?")))]
    values = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)))
    values /= max(np.sqrt(np.square(values).sum()), 1.0)
    # Words that share a slot are one input, so a text has at most ``SLOTS`` inputs.
    slots, place = np.unique(np.fromiter(map(_slots.__getitem__, counts), np.int32, len(counts)), return_inverse=True)
    values = np.bincount(place, values).astype(np.float32)
    return (np.append(slots, np.arange(WORD_SLOTS, SLOTS, dtype=np.int32)),
            np.append(values, np.array(statistics, np.float32)))


class FactorisationMachine:
    """Weights ``w`` and vectors ``v`` of all slots; ``score`` gives the chance of label 1."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bias = np.zeros(1, np.float32)
        self.w = np.zeros(SLOTS, np.float32)
        self.v = rng.normal(0, 0.05, (SLOTS, RANK)).astype(np.float32)

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        part = self.v[slots] * values[:, None]
        pairs = 0.5 * (np.square(part.sum(0)) - np.square(part).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias[0] + self.w[slots] @ values + pairs, -30, 30))))

    def fit(self, slots: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, epochs: int = 12,
            batch: int = 256, rate: float = 0.02, decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
        """Adam on the log loss, in batches of documents."""
        rng, step = np.random.default_rng(seed), 0
        state = [(np.zeros_like(p), np.zeros_like(p)) for p in (self.bias, self.w, self.v)]
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                sizes = [len(slots[i]) for i in rows]
                s, x = np.concatenate([slots[i] for i in rows]), np.concatenate([values[i] for i in rows])
                starts, of = np.cumsum([0, *sizes[:-1]]), np.repeat(np.arange(len(rows)), sizes)
                part = self.v[s] * x[:, None]
                total = np.add.reduceat(part, starts)
                pairs = 0.5 * (np.square(total) - np.add.reduceat(np.square(part), starts)).sum(1)
                margin = self.bias[0] + np.add.reduceat(self.w[s] * x, starts) + pairs
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
                by_input = error[of] * x
                pull = by_input[:, None] * (total[of] - part)
                slopes = (np.array([error.sum()]), np.bincount(s, by_input, SLOTS) + decay * self.w,
                          np.stack([np.bincount(s, pull[:, k], SLOTS) for k in range(RANK)], 1) + decay * self.v)
                step += 1
                for p, g, (mean, square) in zip((self.bias, self.w, self.v), slopes, state):
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(key, parts: int = 3, out: int = 1):
    """Whether a document's label is kept from training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == out, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents outside the held-out third.

    The sample is drawn by a hash of the id, so reruns agree.  Rows without an
    id or label are skipped.  Without labels every text scores 0.5.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(id_col))
             .groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).alias("label"))
             .orderBy(F.xxhash64("label_id"), "label_id").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), whole(text_col).cast("binary").alias("raw")).join(
        F.broadcast(known), F.col("id") == F.col("label_id"))  # at most ``sample`` rows

    def run(rows: dict[str, list]) -> dict[str, list]:
        got = [inputs(t) for t in rows["raw"]]
        return {"id": rows["id"], "label": rows["label"], "slots": [s.tobytes() for s, _ in got],
                "x": [x.tobytes() for _, x in got]}

    kind = docs.schema[id_col].dataType.simpleString()
    got = map_rows(rows.select("id", "raw", F.col("label").cast("int").alias("label")), run,
                   f"id {kind}, label int, slots binary, x binary").toPandas()
    got = got.drop_duplicates("id").sort_values("id")
    machine = FactorisationMachine()
    if len(got):
        machine.fit([np.frombuffer(s, np.int32) for s in got["slots"]],
                    [np.frombuffer(x, np.float32) for x in got["x"]], got["label"].to_numpy(np.float32))
    else:
        machine.v[:] = 0
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``score``, 0 to 1, of every whole text; a null text counts as empty.

    Returns the id and the score, one row per input row.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(rows: dict[str, list]) -> dict[str, list]:
        return {"id": rows["id"], "score": [model.value.score(*inputs(t)) for t in rows["raw"]]}

    return map_rows(docs.select(F.col(id_col).alias("id"), whole(text_col).cast("binary").alias("raw")), run,
                    f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, machine: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text",
              least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, all columns unchanged.

    Rows that share an id stay or go by their own text.
    """
    model, score = docs.sparkSession.sparkContext.broadcast(machine), fresh_name(docs, "score")

    @F.pandas_udf("double")
    def scored(texts):
        return texts.map(lambda t: model.value.score(*inputs(t)))

    return (docs.withColumn(score, scored(whole(text_col).cast("binary"))).where(F.col(f"`{score}`") >= least)
            .drop(score))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the model learns from the ``labels`` table."""
    docs = documents(spark, data_dir)
    machine = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, machine).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
