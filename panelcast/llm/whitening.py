"""Whitened principal components of a table of vectors.

The covariance matrix is never formed: a Jacobi-Davidson solver asks for its
products with a few vectors at a time, and each product is one Spark job over
the centred vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tasks import arrow_schema
from panelcast.session import stored

#: Most vectors that are packed into one binary block.
BLOCK_ROWS = 4096
_LONG = 1 << 63


def eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, guard: int = 8,
               inner: int = 4, widest: int = 64, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit vectors, of a symmetric matrix.

    The block Jacobi-Davidson method: Rayleigh-Ritz in a growing subspace,
    which each round widens by the solutions of the projected correction
    equations (A - value) t = -residual, found by ``inner`` steps of MINRES.
    Pairs are locked from the largest down once their residual reaches double
    precision; ``guard`` more pairs are followed, so that none is missed.  ``product``
    multiplies the matrix by the columns it is given.
    """
    wanted, block = min(wanted, size), min(wanted + guard, size)
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(2 * block, size))))[0]
    image, locked, values, best, stuck = product(space), np.zeros((size, 0)), [], np.inf, 0
    while True:
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale = max([*values[:1], ritz[0], np.finfo(float).tiny])
        rest = image - space * ritz
        rest -= locked @ (locked.T @ rest)
        errors = np.linalg.norm(rest, axis=0)
        worst = errors[:wanted - len(values)].max()
        # Rounding in the products may stop a residual just above the goal.
        stuck, best = (stuck + 1, best) if worst > best / 2 else (0, worst)
        goal = 1e-14 * scale * np.sqrt(size) if stuck < 3 else 1e-11 * scale
        while len(values) < wanted and errors[0] <= goal:
            values.append(ritz[0])
            locked = np.column_stack([locked, space[:, 0]])
            space, image, rest, ritz, errors = space[:, 1:], image[:, 1:], rest[:, 1:], ritz[1:], errors[1:]
            stuck, best = 0, np.inf
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        if stuck > 20:
            raise ArithmeticError(f"residual {worst:g} does not fall any further")
        if space.shape[1] + block > widest:  # restart from the best part of the subspace
            keep = max(widest // 2, block)
            space, image = space[:, :keep], image[:, :keep]
        block = min(block, space.shape[1])
        step = _corrections(product, np.column_stack([locked, space[:, :block]]), ritz[:block], rest[:, :block], inner)
        basis = np.column_stack([locked, space])
        for _ in range(2):
            step -= basis @ (basis.T @ step)
            step, weights, _ = np.linalg.svd(step, full_matrices=False)
            step = step[:, weights > 1e-10 * max(weights.max(initial=0), np.finfo(float).tiny)]
        step = step[:, :size - basis.shape[1]]
        if step.shape[1]:
            space, image = np.column_stack([space, step]), np.column_stack([image, product(step)])


def _corrections(product: Callable, away: np.ndarray, values: np.ndarray, rest: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for all correction equations at once; every product serves all of them.

    Solutions are orthogonal to the columns of ``away``.
    """
    def project(x: np.ndarray) -> np.ndarray:
        return x - away @ (away.T @ x)

    steps = max(1, min(steps, len(rest) - away.shape[1]))
    goal = -project(rest)
    size = np.linalg.norm(goal, axis=0)
    chain = [goal / np.where(size > 0, size, 1)]
    small = np.zeros((rest.shape[1], steps + 1, steps))
    for k in range(steps):
        new = project(product(chain[-1]) - chain[-1] * values)
        for _ in range(2):  # exact orthogonality costs little with so few steps
            for i, old in enumerate(chain):
                part = (old * new).sum(0)
                small[:, i, k] += part
                new = new - old * part
        length = np.linalg.norm(new, axis=0)
        small[:, k + 1, k] = length
        chain.append(new / np.where(length > 0, length, 1))
    out = np.zeros_like(rest)
    for j in range(rest.shape[1]):
        target = np.zeros(steps + 1)
        target[0] = size[j]
        parts = np.linalg.lstsq(small[j], target, rcond=1e-13)[0]
        out[:, j] = sum(p * chain[i][:, j] for i, p in enumerate(parts))
    return project(out)


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """floor(scale * entry) of every entry as a long; null for vectors that hold a null or non-finite entry."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad,
                  F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


class CentredVectors:
    """Distinct vectors in binary blocks, with the sums that one Spark job each takes over them."""

    def __init__(self, distinct: DataFrame, vector_col: str):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.column(0).slice(at, BLOCK_ROWS)
                    lengths = part.value_lengths().unique().to_pylist()
                    if len(lengths) > 1:
                        raise ValueError(f"vectors of different lengths: {lengths}")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([len(part)], pa.int64()), pa.array([part.flatten().to_numpy().tobytes()])],
                        names=["n", "block"])

        self.blocks = stored(distinct.select(vector_col).mapInArrow(pack, "n bigint, block binary"), "vectors")
        self.size = 0
        totals = self._sums(lambda x: x.sum(0), exact=True)
        if totals:
            self.count = sum(n for n, _ in totals)
            parts = [np.frombuffer(t, np.int64).tolist() for _, t in totals]
            if len({len(p) for p in parts}) > 1:
                raise ValueError("vectors of different lengths")
            self.sums = [sum(column) for column in zip(*parts)]
            self.size = len(self.sums)
            self.mean = np.array([s / self.count for s in self.sums])

    def _sums(self, function: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> list[tuple[int, bytes]]:
        """One sum per task of ``function`` over its blocks, in the order of the tasks."""
        width = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, total = 0, None
            for batch in batches:
                for n, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                    x = np.frombuffer(raw.as_buffer(), np.int64).reshape(n, -1)
                    if exact and float(np.abs(x).max()) * (rows + n) >= _LONG:
                        raise OverflowError("the sums do not fit 64 bits")
                    if width and x.shape[1] != width:
                        raise ValueError("vectors of different lengths")
                    part = function(x)
                    rows, total = rows + n, part if total is None else total + part
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([rows], pa.int64()), pa.array([total.tobytes()])],
                                                 names=["n", "total"])

        return [(r.n, r.total) for r in self.blocks.mapInArrow(run, "n bigint, total binary").collect()]

    def average(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean over all vectors of what ``function`` sums over a block of centred ones."""
        mean = self.mean
        parts = [np.frombuffer(t) for _, t in self._sums(lambda x: np.ascontiguousarray(function(x - mean), float))]
        return np.sum(parts, axis=0) / self.count

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        return self.average(lambda c: c.T @ (c @ columns)).reshape(columns.shape)


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """Coordinates of every vector along the largest principal components, each with variance 1.

    Entries are taken as floor(scale * entry).  Rows without a vector, with an
    empty one or with a null or non-finite entry are left out; a null id stays.
    Mean and covariance are those of the distinct vectors, so repeated rows do
    not pull the axes.  Returns one row per vector and component, numbered
    from 1: the id, ``component``, ``n`` (distinct vectors), ``deviation``
    (sum over dimensions of (n * x - sum)^2, null where it exceeds a long),
    ``whitened`` (null for a component without variance), ``explained`` (its
    share of the variance) and ``identity_error`` (how far the coordinates'
    covariance is from the identity).  Vectors of different lengths are an error.
    """
    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), fixed_point(F.col(vector_col), scale).alias("x")).where("x is not null")
    fit = CentredVectors(rows.select("x").distinct(), "x")
    schema = (f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    if not fit.size:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    values, vectors = eigenpairs(fit.covariance_times, fit.size, components)
    variance = float(fit.average(lambda c: np.square(c).sum(keepdims=True))[0])
    real = values > 1e-12 * variance
    axes = vectors[:, real] / np.sqrt(values[real])
    error = None
    if real.any():
        middle = fit.average(lambda c: (c @ axes).sum(0))
        spread = fit.average(lambda c: (c @ axes - middle).T @ (c @ axes - middle)).reshape(len(middle), -1)
        error = float(np.abs(spread - np.eye(len(middle))).max())
    shares = [float(v / variance) if variance else None for v in values]
    n, sums, mean, types = fit.count, fit.sums, fit.mean, arrow_schema(schema)
    places = np.cumsum(real) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, x = batch.column(0), batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            apart, turned = _deviations(x, n, sums), (x - mean) @ axes
            for k, share in enumerate(shares):
                whitened = turned[:, places[k]] if real[k] else [None] * len(x)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(v, t) for v, t in zip(
                        ([k + 1] * len(x), [n] * len(x), apart, whitened, [share] * len(x), [error] * len(x)),
                        types.types[1:]))], schema=types)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sums of (n * x - sum)^2; whole numbers of any size where 64 bits might not do."""
    largest = n * int(np.abs(x).max()) + max(map(abs, sums))
    if largest ** 2 * len(sums) < _LONG:
        return np.square(n * x - np.array(sums, np.int64)).sum(1).tolist()
    exact = (sum((n * v - s) ** 2 for v, s in zip(row, sums)) for row in x.tolist())
    return [v if v < _LONG else None for v in exact]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every vector of ``embeddings``."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
