"""Ranked lexical search: the best documents for each of a set of query texts.

A score is a product of matrices: term weights of the queries times impacts of
the terms in the documents.  Both hold whole numbers, and the terms are cut
into tiles small enough that no partial sum leaves the range in which doubles
are exact, so dense BLAS products give exact scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tasks import segments
from panelcast.llm.text import documents, whole
from panelcast.session import stored

#: Documents and terms of one tile, and most cells of a block's table of query weights.
TILE_DOCS, TILE_TERMS, BLOCK_CELLS = 512, 2048, 1 << 24
#: Every impact is below this, and every partial sum below 2^53.
_TOP_IMPACT = 1_000_000
_LARGEST_WEIGHT = (1 << 53) // _TOP_IMPACT // TILE_TERMS
_DOCS, _WORDS = -1, -2
# Terms are runs of ASCII letters, digits and everything outside ASCII.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(raw: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, A-Z lower-cased."""
    return raw.translate(_FOLD).split()


def weight_layers(weights: np.ndarray) -> list[np.ndarray]:
    """Digits of ``weights`` to the base ``_LARGEST_WEIGHT``, lowest first; nearly always a single table."""
    layers = []
    while not layers or weights.any():
        weights, digits = np.divmod(weights, _LARGEST_WEIGHT)
        layers.append(digits.astype(float))
    return layers


def tile_scores(layers: list[np.ndarray], term: np.ndarray, doc: np.ndarray, impact: np.ndarray,
                n_docs: int) -> np.ndarray:
    """Exact scores, queries by documents, from the impacts of ``term`` in ``doc``.

    Only terms that occur in the tile take part in its products.
    """
    present, row = np.unique(term, return_inverse=True)
    total = np.zeros((layers[0].shape[1], n_docs), np.int64)
    order = np.argsort(row, kind="stable")
    row, doc, impact = row[order], doc[order], impact[order]
    for at in range(0, len(present), TILE_TERMS):
        rows = slice(*np.searchsorted(row, [at, at + TILE_TERMS]))
        table = np.zeros((min(TILE_TERMS, len(present) - at), n_docs))
        table[row[rows] - at, doc[rows]] = impact[rows]
        for digit, layer in enumerate(layers):
            part = (layer[present[at:at + TILE_TERMS]].T @ table).astype(np.int64)
            total += part * _LARGEST_WEIGHT ** digit
    return total


class BestDocuments:
    """The ``size`` best documents of every query so far; equal scores go by ascending id, null ids last."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.least = np.ones(queries, np.int64)
        self.held = [np.zeros(0, np.int64)] * 4  # query, score, whether the id is null, id

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        new = query, scores[query, doc], missing[doc], ids[doc]
        query, score, missing, ids = map(np.concatenate, zip(self.held, new))
        order = np.lexsort((ids, missing, -score, query))
        query = query[order]
        starts = np.searchsorted(query, np.arange(len(self.least)))
        place = np.arange(len(query)) - starts[query]
        keep = place < self.size
        self.held = [query[keep], *(c[order][keep] for c in (score, missing, ids))]
        last = place[keep] == self.size - 1
        self.least[self.held[0][last]] = self.held[1][last]  # equal scores still count: their ids may be smaller


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Length of every whole text in terms, and how often it holds each term of ``vocabulary``.

    Returns ``id``, ``n``, and the terms' numbers and counts as 32-bit integers in ``terms`` and ``counts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for raw in batch.column(1):
                size, tally = 0, Counter()
                for part in segments(raw.as_py()):
                    words = terms(part)
                    size += len(words)
                    tally.update(map(number, words, repeat(-1)))
                tally.pop(-1, None)
                sizes.append(size)
                found.append(np.fromiter(tally, np.int32, len(tally)).tobytes())
                counts.append(np.fromiter(tally.values(), np.int32, len(tally)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()),
                 pa.array(counts, pa.binary())], names=["id", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), whole(text_col).cast("binary").alias("raw")).mapInArrow(
        run, "id bigint, n bigint, terms binary, counts binary")


def document_counts(counted: DataFrame) -> dict[int, int]:
    """Documents that hold each term, and under two negative keys all documents with terms and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Counter()
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            tally[_DOCS] += int((sizes > 0).sum())
            tally[_WORDS] += int(sizes.sum())
            found = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32)
            tally.update(dict(zip(*(c.tolist() for c in np.unique(found, return_counts=True)))))
        yield pa.RecordBatch.from_arrays([pa.array(tally, pa.int32()), pa.array(tally.values(), pa.int64())],
                                         names=["term", "docs"])

    totals = counted.select("n", "terms").mapInArrow(run, "term int, docs bigint").groupBy("term").agg(
        F.sum("docs").alias("docs"))
    return {r.term: r.docs for r in totals.collect()}  # at most one row per term of the queries


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Queries as (id, counts of their terms), in blocks whose table of weights stays small."""
    block, width = [], 0
    rows = queries.select(F.col(id_col).alias("id"), whole(text_col).alias("text")).orderBy("id", "text")
    for row in rows.toLocalIterator():
        tally = Counter(terms(row.text.encode()))
        if block and (len(block) + 1) * (width + len(tally)) > BLOCK_CELLS:
            yield block
            block, width = [], 0
        block.append((row.id, tally))
        width += len(tally)
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``size`` best documents for every row of ``queries``, from all documents.

    A document scores for each term it shares with the query, more for rare
    terms, for repeats and in short texts; all arithmetic is on whole numbers.
    With N documents that hold any term, L terms in them, df documents that
    hold a term and tf occurrences in a document of n terms, the term adds
    floor(1000 ln((2N+2) / (2df+1))) * (10^9 tf div (1000 tf + 12 m)), where
    m = 75 + (25 n N div L).

    Returns ``query_id``, ``rank`` (from 1), the document's id and ``score``;
    documents without a common term are not listed, and a query without terms
    has no rows.  Equal scores go by ascending id, null ids last.  Null texts
    count as empty; repeated rows rank side by side, and repeated queries each
    get their rows.  Document ids are whole numbers.
    """
    found = None
    for block in query_blocks(queries, query_id, query_text):
        part = _search_block(docs, block, size, id_col, text_col)
        found = part if found is None else found.union(part)
    kind = queries.schema[query_id].dataType.simpleString()
    if found is None:
        return docs.sparkSession.createDataFrame([], f"{query_id} {kind}, rank int, {id_col} bigint, score bigint")
    return found.select(F.col("query").cast(kind).alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _search_block(docs: DataFrame, block: list[tuple], size: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(tally for _, tally in block))))}
    counted = stored(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    holding = document_counts(counted)
    n_docs, n_terms = holding.get(_DOCS, 0), max(holding.get(_WORDS, 0), 1)
    weights = np.zeros((len(vocabulary), len(block)), np.int64)
    for column, (_, tally) in enumerate(block):
        for term, times in tally.items():
            row = vocabulary[term]
            if row in holding:
                weights[row, column] = times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[row] + 1)))
    shared = spark.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layers = weight_layers(shared.value)
        best = BestDocuments(len(block), size)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(at, TILE_DOCS)
                found = tile.column(2).to_pylist()
                held = np.array([len(f) // 4 for f in found])
                doc = np.repeat(np.arange(len(held)), held)
                term = np.frombuffer(b"".join(found), np.int32)
                times = np.frombuffer(b"".join(tile.column(3).to_pylist()), np.int32).astype(np.int64)
                length = 75 + 25 * tile.column(1).to_numpy() * n_docs // n_terms
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
                ids = tile.column(0)
                best.add(tile_scores(layers, term, doc, impact, len(held)),
                         ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64), ids.fill_null(0).to_numpy())
        query, score, missing, ids = best.held
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(score, pa.int64()), pa.array(ids, pa.int64(), mask=missing == 1)],
            names=["place", "score", "id"])

    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = (counted.mapInArrow(run, "place int, score bigint, id bigint")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))
    names = spark.createDataFrame([(i, None if q is None else str(q)) for i, (q, _) in enumerate(block)],
                                  "place int, query string")
    return ranked.join(F.broadcast(names), "place")  # one row per query of the block


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best documents for every text of ``benchmark``."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
