"""Whiten embeddings: uncorrelated components of variance one, by falling share of the variance.

The covariance is gathered over all distinct vectors by the executors; only its
matrix, whose size depends on the vectors' length alone, reaches the driver.
There its eigenvectors are found by spectral divide and conquer: the polar factor
of the covariance less a shift tells the eigenvalues above the shift from those
below, and each of the two invariant subspaces is split again until one component
is left.  The polar factor comes from the dynamically weighted Halley iteration
(Nakatsukasa and Higham, 2013), which needs QR decompositions only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches
from starmart.llm.staging import staged

#: Vectors are rounded down to multiples of 1/GRID and moved by OFFSET, so that sums over them are exact.
GRID, OFFSET = 64, 1_000_000
#: Entries from this size on don't fit the grid; their vectors leave like those that aren't finite.
TOO_LARGE = 2.0**56
#: Partial sums that one task adds up.
FAN_IN = 64

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues 1 and -1."""
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS / n  # low: a bound below the singular values
    for _ in range(30):
        root = (4 * (1 - low**2) / low**4) ** (1 / 3)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        stacked, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        step = q / r * x + (p - q / r) / np.sqrt(r) * stacked[:n] @ stacked[n:].T
        step = (step + step.T) / 2
        moved = np.linalg.norm(step - x)
        x, low = step, min(1 - _EPS, low * (p + q * low**2) / (1 + r * low**2))
        if moved < 1e-12 * n:
            break
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns that span what the projector keeps."""
    columns = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(2):
        columns, _ = np.linalg.qr(projector @ columns)
    return columns


def _halves(a: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two invariant subspaces, the one with the larger eigenvalues first."""
    identity, mean = np.eye(len(a)), np.trace(a) / len(a)
    for nudge in (0, 1, -1, 2, -2, 3, -3):  # an eigenvalue on the shift itself belongs to neither side
        above = (polar_factor(a - (mean + nudge * spread / (50 * len(a))) * identity) + identity) / 2
        rank = round(np.trace(above))
        if 0 < rank < len(a) and np.linalg.norm(above @ above - above) < 1e-9:
            break
    return _basis(above, rank), _basis(identity - above, len(a) - rank)


def principal_components(covariance: np.ndarray, wanted: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Equal eigenvalues share a subspace, of which any orthonormal basis may be returned.
    """
    alike = 4 * _EPS * len(covariance) * np.linalg.norm(covariance)
    found, open_spaces, missing = [], [np.eye(len(covariance))], wanted or len(covariance)
    while open_spaces and missing > 0:  # the space with the largest eigenvalues is the last one
        space = open_spaces.pop()
        inside = space.T @ covariance @ space
        inside = (inside + inside.T) / 2
        spread = np.linalg.norm(inside - np.trace(inside) / len(inside) * np.eye(len(inside)))
        if spread <= alike:
            found.append(space)
            missing -= space.shape[1]
        else:
            upper, lower = _halves(inside, spread)
            open_spaces += [space @ lower, space @ upper]
    vectors = np.hstack(found)
    values = np.einsum("ik,ij,jk->k", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``part`` over all batches of the vectors ``x``; none without vectors.

    Tasks add up their own batches, and further tasks the sums of FAN_IN others, so
    the driver receives a single array.
    """
    def add(batches, part=part):
        total = None
        for batch in batches:
            if batch.num_rows:
                here = part(_matrix(batch.column(0)))
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["x"])

    tasks = rows.rdd.getNumPartitions()
    sums = map_batches(rows.select("x"), add, f"x array<{kind}>")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        sums = map_batches(sums.repartition(tasks), lambda batches: add(batches, lambda parts: parts.sum(axis=0)), f"x array<{kind}>")
    total = sums.first()
    return None if total is None else np.array(total.x)


def whiten(vectors: DataFrame, key: str, column: str, components: int = 16) -> DataFrame:
    """One row per vector: ``key``, ``deviation``, ``whitened``, ``n``, ``explained`` and ``identity_error``.

    ``whitened`` holds the vector's coordinates on the first principal components, each
    with variance one; ``explained`` the share of the variance of each.  ``deviation`` is
    the exact squared distance from the mean, times n squared, on the integer grid (null
    beyond a long).  Distinct vectors count once in the mean and covariance, ``n`` of them.
    ``identity_error`` is the largest distance between the covariance of the whitened
    vectors and the identity.

    Vectors that are null or hold null, infinite or huge entries leave.  Vectors of
    another length than most take no part: their ``whitened`` is null.  Components without
    variance are left out; if none has any, ``whitened`` is empty.
    """
    entries = F.transform(column, lambda v: v.cast("double"))
    usable = F.forall(entries, lambda v: F.coalesce(F.abs(v) < TOO_LARGE, F.lit(False)))
    rows = vectors.select(F.col(key), entries.alias("x")).where(F.col(column).isNotNull() & usable)
    rows = staged(rows.select(key, F.transform("x", lambda v: F.floor(v * GRID) + OFFSET).alias("x")), "vectors-on-grid")
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, deviation bigint, whitened array<double>"

    common = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = common.length if common else 0
    fit = staged(rows.where(F.size("x") == length).select("x").distinct(), "distinct-vectors")
    # Halves of 32 bits, so that no sum overflows.
    sums = _added_up(fit, lambda x: np.concatenate([[len(x)], (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "bigint") if length else None
    if sums is None:
        return rows.select(key, F.lit(0).cast("bigint").alias("deviation"), F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("bigint").alias("n"), F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    n = int(sums[0])
    totals = [(int(high) << 32) + int(low) for high, low in zip(sums[1 : length + 1], sums[length + 1 :])]
    whole = np.array([total // n for total in totals])
    rest = np.array([total % n for total in totals])

    def centred(x):
        return (x - whole) - rest / n  # the whole part leaves exactly

    def products(x):
        z = centred(x)
        return (z.T @ z).ravel()

    covariance = _added_up(fit, products, "double").reshape(length, length) / n
    values, directions = principal_components(covariance, components)
    real = values > 4 * _EPS * length * np.trace(covariance)
    scaled = directions[:, real] / np.sqrt(values[real])
    explained = [float(v) for v in values[real] / np.trace(covariance)] if real.any() else []
    error = 0.0
    if explained:
        def whitened_products(x):
            z = centred(x) @ scaled
            return (z.T @ z).ravel()

        after = _added_up(fit, whitened_products, "double").reshape(len(explained), -1) / n
        error = float(np.abs(after - np.eye(len(explained))).max())

    def project(batches):
        for batch in batches:
            x = batch.column(1)
            fits = x.value_lengths().to_numpy(zero_copy_only=False) == length
            inside = _matrix(x.filter(pa.array(fits))) if fits.any() else np.empty((0, length), np.int64)
            spread = n * (inside - whole) - rest  # a sum that fits a long comes out right even if terms wrap around
            exact = (spread * spread).sum(axis=1)
            about = ((n * centred(inside)) ** 2).sum(axis=1)
            deviation, coordinates = np.full(len(fits), None, object), np.full(len(fits), None, object)
            deviation[fits] = [int(d) if a < 2.0**63 else None for d, a in zip(exact, about)]
            for at, row in zip(np.flatnonzero(fits), centred(inside) @ scaled):
                coordinates[at] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.array(coordinates, pa.list_(pa.float64()))], [key, "deviation", "whitened"]
            )

    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return map_batches(rows, project, schema).select("*", F.lit(n).cast("bigint").alias("n"), shares.alias("explained"), F.lit(error).alias("identity_error"))
