"""Whitening of embedding vectors along their strongest principal components.

The components are found by the Jacobi-Davidson method. The covariance is never formed:
Spark only multiplies it with a few vectors at a time, each task adding up its own rows'
centred products. A small basis on the driver gives the current estimates
(Rayleigh-Ritz). Their errors are corrected by equations that leave out the directions
already found, solved roughly by MINRES side by side, so that one pass over the rows
serves all of them. Components are locked, strongest first, once their residual is as
small as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
#: Entries beyond this have no exact whole number in double precision and count as not finite.
LARGEST = 2.0 ** 40
#: A residual is at the limit of double precision at this share of the largest eigenvalue.
ROUNDING = 2.0 ** -46
INNER_STEPS, OUTER_STEPS = 6, 200


def whole_numbers(batch: pa.RecordBatch, size: int) -> tuple[pa.Array, np.ndarray]:
    """The ids and scaled vectors of the rows whose vector has ``size`` finite entries."""
    vectors = batch.column("vector").cast(pa.list_(pa.float64()))
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    entries = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)  # a null entry is NaN here
    with np.errstate(invalid="ignore"):
        usable = (np.abs(entries) < LARGEST).all(1)
    return batch.column("id").filter(fits).filter(pa.array(usable)), np.floor(SCALE * entries[usable]).astype(np.int64) + SHIFT


class FitList:
    """The usable vectors of a table, with sums over them that Spark computes."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        sizes = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        self.size = sizes["size"] if sizes else 0
        self.n, self.sums = 0, np.zeros(0, np.int64)
        if self.size:
            size = self.size
            found = self.added(lambda x: np.append(x.sum(0), len(x)), size + 1, "long")
            self.n, self.sums = int(found[-1]), found[:-1]

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    def added(self, of: Callable[[np.ndarray], np.ndarray], cells: int, kind: str = "double") -> np.ndarray:
        """``of`` a matrix of vectors gives ``cells`` numbers; this is their sum over all rows."""
        size = self.size

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(of(whole_numbers(b, size)[1]) for b in batches)
            if np.ndim(total):
                yield pa.record_batch({"cell": np.arange(cells), "value": total})

        found = self.rows.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(cells, np.int64 if kind == "long" else np.float64)
        out[found.column("cell").to_numpy()] = found.column("value").to_numpy()
        return out

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times each column, without forming it."""
        mean = self.mean

        def of(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()

        return self.added(of, block.size).reshape(block.shape) / self.n

    def trace(self) -> float:
        mean = self.mean
        return float(self.added(lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0]) / self.n


def without(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The columns less their parts along an orthonormal basis."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def minres(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, side by side."""
    divided = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    size = np.linalg.norm(right, axis=0)
    v, v_old = divided(right, np.broadcast_to(size, right.shape)), np.zeros_like(right)
    x, w, w_old = (np.zeros_like(right) for _ in range(3))
    cosine, cosine_old = np.ones_like(size), np.ones_like(size)
    sine, sine_old = np.zeros_like(size), np.zeros_like(size)
    left, beta = size, np.zeros_like(size)
    for _ in range(steps):
        new = times(v)
        alpha = (v * new).sum(0)
        new -= alpha * v + beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        diagonal = cosine * alpha - cosine_old * sine * beta
        length = np.hypot(diagonal, beta_new)
        w, w_old = divided(v - sine_old * beta * w_old - (sine * alpha + cosine_old * cosine * beta) * w, np.broadcast_to(length, v.shape)), w
        cosine_old, sine_old, cosine, sine = cosine, sine, divided(diagonal, length), divided(beta_new, length)
        x += cosine * left * w
        left = -sine * left
        v, v_old, beta = divided(new, np.broadcast_to(beta_new, new.shape)), v, beta_new
    return x


def strongest(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix and their unit vectors, by Jacobi-Davidson.

    ``times`` multiplies the matrix with a block of columns. There are at most
    ``wanted``, and none whose eigenvalue can't be told from zero.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), []
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 2 * wanted))))[0]
    images, largest = times(basis), 0.0
    for _ in range(OUTER_STEPS):
        small = basis.T @ images
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        basis, images, theta = basis @ turn[:, ::-1], images @ turn[:, ::-1], theta[::-1]
        largest = max(largest, theta[0])
        residuals = without(images - basis * theta, locked)
        open_ones = np.linalg.norm(residuals, axis=0) > ROUNDING * largest
        done = min(int(np.argmax(np.append(open_ones, True))), wanted - len(values))
        locked, values = np.hstack([locked, basis[:, :done]]), [*values, *theta[:done]]
        basis, images, theta, residuals = basis[:, done:], images[:, done:], theta[done:], residuals[:, done:]
        missing = wanted - len(values)
        if not missing or not basis.shape[1]:
            break
        if basis.shape[1] > 8 * wanted:
            basis, images = basis[:, :3 * wanted], images[:, :3 * wanted]
        near, shift = np.hstack([locked, basis[:, :missing]]), theta[:missing]
        new = minres(lambda v: without(times(v) - v * shift, near), -without(residuals[:, :missing], near), INNER_STEPS)
        new = without(new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny), np.hstack([locked, basis]))
        left, strength, _ = np.linalg.svd(new, full_matrices=False)
        left = without(left[:, strength > 1e-10], np.hstack([locked, basis]))
        if left.shape[1]:
            left = np.linalg.qr(left)[0]
            basis, images = np.hstack([basis, left]), np.hstack([images, times(left)])
        else:  # the basis holds every direction; fresh products take out what rounding has added up
            basis = np.linalg.qr(without(basis, locked))[0]
            images = times(basis)
    else:
        raise RuntimeError(f"{wanted - len(values)} components did not converge in {OUTER_STEPS} steps")
    order = np.argsort(values)[::-1]
    order = order[np.array(values)[order] > size * ROUNDING * largest]
    return np.array(values)[order], locked[:, order]


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """Each row's sum of (n x - sums) squared, which may pass 64 bits."""
    away = n * x - sums
    if len(x) and float(np.abs(away).max()) ** 2 * x.shape[1] >= 2.0 ** 62:
        away = away.astype(object)
    return [Decimal(int(d)) for d in (away * away).sum(1)]


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Each vector's whitened values along the table's strongest principal components.

    An entry c becomes the whole number floor(1024 c) + 100000. Left out are null vectors,
    those with null or non-finite entries or ones beyond 2^40, and those of another
    length than most. Repeated rows count each time.

    One row per vector and component, strongest first from 1: ``id_col``, ``component``, ``n``
    (vectors used), ``deviation`` (exact sum of (n x - sum of all x) squared), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    whitened values' covariance is from the identity, at most). There are fewer components
    if the vectors vary in fewer directions, and no rows if they don't vary. Only the two
    named columns are read.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("vector is not null")
    fit = FitList(rows)
    values, directions = strongest(fit.covariance_times, fit.size, components) if fit.n > 1 else (np.zeros(0), np.zeros((fit.size, 0)))
    k, n, sums, size = len(values), fit.n, fit.sums, fit.size
    explained, error = values, 0.0
    if k:
        mean, to_white = fit.mean, directions / np.sqrt(values)

        def moments(x: np.ndarray) -> np.ndarray:
            z = (x - mean) @ to_white
            return np.vstack([z.T @ z, z.sum(0)]).ravel()

        second, first = np.split(fit.added(moments, k * k + k).reshape(k + 1, k) / n, [k])
        explained, error = values / fit.trace(), float(np.abs(second - first.T @ first - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = whole_numbers(batch, size) if k else (batch.column("id").slice(0, 0), np.zeros((0, size), np.int64))
            row = np.repeat(np.arange(len(ids)), k)
            z = (x - mean) @ to_white if k else np.zeros(0)
            yield pa.record_batch({
                "id": ids.take(pa.array(row)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids)), "n": np.full(len(row), n),
                "deviation": pa.array(exact_deviations(x, n, sums), pa.decimal128(38, 0)).take(pa.array(row)),
                "whitened": z.ravel(), "explained": np.tile(explained, len(ids)), "identity_error": np.full(len(row), error)})

    return rows.mapInArrow(project, f"id {kind}, component int, n long, deviation decimal(38, 0), whitened double, "
                                    "explained double, identity_error double").withColumnRenamed("id", id_col)
