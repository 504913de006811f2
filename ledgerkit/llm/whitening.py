"""Whiten embeddings along the leading components of their covariance.

The covariance matrix is never formed. Spark multiplies it with a narrow block
of vectors, one pass over the centred vectors at a time. A Chebyshev polynomial
of these products damps the unwanted part of the spectrum; QR and a
Rayleigh-Ritz step turn what remains into components. This repeats until the
residuals certify them.

Vectors are rounded to whole steps of 1 / ``SCALE`` first, and the covariance
counts each distinct vector once, so copies have no weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.session import scratch_path, ship_package

SCALE = 256
#: Vectors in the block beside the wanted components; more of them need fewer passes.
GUARD = 28
#: Residual of a component, relative to the largest eigenvalue, that certifies it.
TOLERANCE = 1e-13
MAX_STEPS = 60
#: Products that measure the spectrum's lower end.
PROBES = 10
DEGREE = 12


@dataclass(frozen=True)
class Components:
    """``vectors`` (one a column) with their ``variances``, largest first, of ``n`` distinct vectors with these ``sums``."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    vectors: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.vectors / np.sqrt(self.variances))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def rounded(rows: DataFrame, vector_col: str) -> DataFrame:
    """``rows`` with the vector as whole numbers in ``x``; rows without a whole, finite vector are left out."""
    entry = lambda c: c.cast("double")
    sound = F.forall(vector_col, lambda c: F.coalesce(F.abs(entry(c)) < float("inf"), F.lit(False)) & ~F.isnan(entry(c)))
    return rows.where(sound).withColumn("x", F.transform(vector_col, lambda c: F.floor(entry(c) * SCALE)))


def _summed(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` (a flat array) over blocks of all vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch["x"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.record_batch({"entry": np.arange(len(total), dtype=np.int32), "value": total})

    sums = fit.select("x").mapInArrow(partial, f"entry int, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])  # as many rows as a measure has entries


def _probed(product: Callable[[np.ndarray], np.ndarray], size: int, pick: np.random.Generator) -> tuple[np.ndarray, float]:
    """Orthonormal vectors of a Lanczos run and a lower bound of the spectrum that it finds."""
    basis, images, rest = pick.standard_normal((size, 1)), np.zeros((size, 0)), 0.0
    basis /= np.linalg.norm(basis)
    for _ in range(min(PROBES, size)):
        images = np.hstack([images, product(basis[:, -1:])])
        left = images[:, -1:]
        for _ in range(2):
            left = left - basis @ (basis.T @ left)
        rest = float(np.linalg.norm(left))
        if rest <= 1e-12 * np.linalg.norm(images) or basis.shape[1] == size:
            break
        basis = np.hstack([basis, left / rest])
    inner = basis[:, : images.shape[1]].T @ images
    return basis, max(0.0, float(np.linalg.eigvalsh((inner + inner.T) / 2)[0]) - rest)


def leading(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a matrix, and their vectors, from products with it alone."""
    pick = np.random.default_rng(0)
    width = min(size, count + GUARD)
    start, low = _probed(product, size, pick)
    block = np.linalg.qr(np.hstack([start, pick.standard_normal((size, width))])[:, :width])[0]
    for _ in range(MAX_STEPS):
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:count]
        if residual.max() <= TOLERANCE * max(values[0], 0.0):
            return values[:count], block[:, :count]
        # Damp the part of the spectrum from its lower end to the block's last value.
        centre, half = (values[-1] + low) / 2, (values[-1] - low) / 2
        if half <= 1e-12 * values[0]:
            block = np.linalg.qr(image)[0]
            continue
        gain = np.arccosh(np.maximum((values[[0, count - 1]] - centre) / half, 1.0))
        degree = int(np.clip(27 / max(gain[0] - gain[1], 1e-9), 2, DEGREE))  # the first must not drown the last
        before, now = block, (image - centre * block) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (product(now) - centre * now) / half - before
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components aren't certified after {MAX_STEPS} steps: residuals {residual}")


def fit_components(fit: DataFrame, count: int) -> Components | None:
    """The leading components of distinct vectors ``x`` of one length; None if they don't vary.

    ``fit`` is read once for each product, so it should be a written table.
    """
    totals = _summed(fit, lambda x: np.concatenate([[len(x)], x.sum(0), [(x * x).sum()]]), "long")
    if len(totals) < 3:
        return None
    n, sums = int(totals[0]), totals[1:-1]
    total = (n * int(totals[-1]) - sum(int(s) ** 2 for s in sums)) / n**2
    if total <= 0:
        return None
    mean = sums / n

    def product(block: np.ndarray) -> np.ndarray:
        return _summed(fit, lambda x: ((x - mean).T @ ((x - mean) @ block)).ravel()).reshape(block.shape) / n

    values, vectors = leading(product, len(mean), min(count, len(mean)))
    varied = values > 1e-12 * total
    return Components(n, sums, total, values[varied], vectors[:, varied])


def identity_error(fit: DataFrame, found: Components) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on them."""
    k = len(found.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        w = found.whitened(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    sums = _summed(fit, moments) / found.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def whiten(rows: DataFrame, id_col: str, vector_col: str, count: int = 4) -> DataFrame:
    """One row per row and component, from 1: ``id_col``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``n`` is the number of distinct vectors, ``deviation`` the exact squared
    distance from their mean, times n squared. Rows whose vector is null, or
    has null or non-finite entries, are left out; so are vectors that are empty
    or not of the most common length (the longer of two), and components
    without variance.
    """
    spark = rows.sparkSession
    ship_package(spark)
    out = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = rounded(rows.select(id_col, F.col(vector_col).alias("vector")), "vector").where(F.size("vector") > 0)
    path = scratch_path(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<long>").parquet(path)
    length = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fit = fit.where(F.size("x") == (length.size if length else 0))
    found = fit_components(fit, count)
    if found is None:
        return spark.createDataFrame([], out)
    error = identity_error(fit, found)
    explained = found.variances / found.total_variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            x = _matrix(batch["x"]) if len(batch) else np.zeros((0, len(found.sums)), np.int64)
            apart = found.n * x - found.sums
            if len(x) and (apart.astype(float) ** 2).sum(1).max() > 9e18:
                raise OverflowError("a squared distance doesn't fit 64 bits")
            yield pa.record_batch({
                id_col: batch["id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * k, found.n),
                "deviation": np.repeat((apart * apart).sum(1), k),
                "whitened": found.whitened(x).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(x) * k, error),
            })

    return rows.where(F.size("x") == length.size).select(F.col(id_col).alias("id"), "x").mapInArrow(apply, out)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sound embedding along the four leading components."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id", "embedding")
