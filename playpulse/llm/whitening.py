"""Whitening embeddings with an exact covariance.

Entries become whole numbers. For every dimension, and for the sum of every two, the
squares of the centred values are added up exactly. The variance of a sum exceeds the sum
of the variances by twice the covariance, which gives the whole matrix (polarisation).
Its eigenvectors are the components that the vectors are projected on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import stored

#: A coordinate is counted in steps of 1 / SCALE from -SHIFT / SCALE on.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
BLOCK_ROWS = 4096
LIMIT = 1 << 62


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x) with the vectors in whole numbers.

    Drops null and empty vectors, those with null or non-finite entries, and those whose
    length is not the most common one (of several such, the greatest). Entries beyond
    2**55 steps count as that many."""
    vector = F.transform(vector_col, lambda c: c.cast("double"))
    usable = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c)) & (F.size("v") > 0)
    kept = rows.select(F.col(id_col).alias("id"), vector.alias("v")).where(usable)
    length = kept.groupBy(F.size("v").alias("d")).count().agg(F.max_by("d", F.struct("count", "d"))).first()[0]
    bound = float(1 << 55)
    x = F.transform("v", lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(bound)), F.lit(-bound))) + F.lit(SHIFT))
    return kept.where(F.size("v") == F.lit(length)).select("id", x.alias("x"))


def matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of at most BLOCK_ROWS rows with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            flat = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1)


def exact(y: np.ndarray, terms: int) -> np.ndarray:
    """``y`` in a type in which ``terms`` squares of twice its values add up exactly."""
    largest = max(abs(int(y.max())), abs(int(y.min())), 1)
    return y if 4 * largest * largest * terms < LIMIT else y.astype(object)


def pair_squares(fit: DataFrame, centre: list[int]) -> np.ndarray:
    """Sums of (y_i + y_j)**2 for every i < j, and of y_i**2 on the diagonal, where y is x
    less ``centre``: whole numbers of any size in the upper triangle of a matrix."""
    d = len(centre)
    upper = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(upper[0]), object)
        for _, x in matrices(batches, 0):
            y = exact(x - np.array(centre), len(x))
            sums = []
            for i in range(d):
                both = y[:, i:] + y[:, i:i + 1]
                both[:, 0] = y[:, i]
                sums.append((both * both).sum(axis=0))
            total += np.concatenate(sums).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(list(map(Decimal, total)), pa.decimal128(38, 0))],
            ["pair", "squares"])

    rows = fit.select("x").mapInArrow(run, "pair int, squares decimal(38,0)").groupBy("pair").agg(F.sum("squares"))
    out = np.zeros((d, d), object)
    for pair, squares in rows.collect():  # one row for each two dimensions
        out[upper[0][pair], upper[1][pair]] = int(squares)
    return out


@dataclass(frozen=True)
class Whitening:
    n: int  # distinct vectors that it was fitted to
    sums: list[int]  # their sum in each dimension
    components: np.ndarray  # unit columns, largest variance first
    variances: np.ndarray
    explained: np.ndarray  # share of each component in the whole variance

    def project(self, z: np.ndarray) -> np.ndarray:
        """Whitens rows of n * x - sums."""
        return (z / self.n).astype(float) @ self.components / np.sqrt(self.variances)


def covariance(n: int, sums: list[int], squares: np.ndarray, centre: list[int]) -> np.ndarray:
    """The covariance from exact sums: n * n times a variance is a whole number."""
    d, rest = len(sums), [s - n * c for s, c in zip(sums, centre)]
    spread = [n * squares[i, i] - rest[i] ** 2 for i in range(d)]
    out = np.zeros((d, d))
    for i in range(d):
        out[i, i] = spread[i] / (n * n)
        for j in range(i + 1, d):
            together = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (together - spread[i] - spread[j]) / (2 * n * n)
    return out


def fit_whitening(fit: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Fits up to ``most`` components to the vectors ``x``, each row counting once.

    Components without variance are left out; a single vector has none. None if there are
    no vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for _, x in matrices(batches, 0):
            n, total = n + len(x), total + exact(x, len(x)).sum(axis=0).astype(object)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64()),
                 pa.array(list(map(Decimal, total)), pa.decimal128(38, 0))], ["i", "n", "total"])

    rows = fit.select("x").mapInArrow(run, "i int, n long, total decimal(38,0)").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()  # one row a dimension
    if not rows:
        return None
    n, sums = rows[0].n, [int(r.total) for r in rows]
    centre = [s // n for s in sums]
    v = covariance(n, sums, pair_squares(fit, centre), centre)
    variances, vectors = np.linalg.eigh(v)
    order = np.argsort(-variances, kind="stable")[:most]
    order = order[variances[order] > len(v) * np.finfo(float).eps * max(variances.max(), 0)]
    vectors, variances = vectors[:, order], variances[order]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0)
    return Whitening(n, sums, vectors * np.sign(largest), variances, variances / np.trace(v))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) for each row of ``vectors`` (id, x): the exact sum of
    (n * x - sums)**2 over all dimensions, null if it takes more than 64 bits, and the
    whitened coordinates, one for each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.array(model.sums, object)
        small = max(map(abs, model.sums), default=0) < LIMIT
        for part, x in matrices(batches, 1):
            fits = small and max(abs(int(x.max())), abs(int(x.min()))) * model.n < LIMIT
            z = x * model.n - reach.astype(np.int64) if fits else x.astype(object) * model.n - reach
            z = exact(z, z.shape[1])
            deviation = (z * z).sum(axis=1).tolist()
            white = model.project(z)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([d if d < 2 * LIMIT else None for d in deviation], pa.int64()),
                 pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy()
            white = flat.reshape(-1, k)
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "total"])

    if not k:
        return 0.0
    white = whiten(fit.select(F.lit(0).alias("id"), "x"), model).select("whitened")
    rows = white.mapInArrow(run, "i int, total double").groupBy("i").agg(F.sum("total")).orderBy("i").collect()
    total = np.array([r[1] for r in rows]).reshape(k + 1, k) / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whitened_components(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Fits a whitening to the distinct vectors of ``rows`` and applies it to all of them.

    One row for each vector and component: the id, ``component`` from 1, ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``. See
    ``whole_vectors`` for the vectors that are dropped. Repeated rows are returned each,
    but fitted once. Without usable vectors, or with a single distinct one, there are no rows.
    """
    vectors = whole_vectors(rows, id_col, vector_col)
    fit = stored(vectors.select("x").distinct())
    model = fit_whitening(fit)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        vectors = vectors.limit(0)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    white = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return white.select(
        F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("k")).alias("explained"),
        F.lit(identity_error(fit, model)).alias("identity_error"))
