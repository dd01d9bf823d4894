"""Whiten embeddings by the leading components of their covariance.

Counts, sums and covariance are added up by Spark. The eigenvectors of the
covariance, a matrix as wide as a vector, come from contour integration: the
axis of eigenvalues is cut into intervals, and a circle around each one filters
the components that belong to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Points on the upper half of each circle, and directions searched beyond the expected ones.
POINTS = 8
SPARE = 4
# Most eigenvalues that one circle is asked for.
TOGETHER = 3
SEED = 11
_LOW = (1 << 26) - 1


def positive_count(matrix: np.ndarray) -> int:
    """Number of positive eigenvalues, read from a symmetric elimination by Sylvester's law.

    Pivots are single entries, or two rows at once where these are larger.
    """
    a, found = matrix.copy(), 0
    while len(a):
        size = np.abs(a)
        own = size.diagonal().argmax()
        i, j = np.unravel_index(size.argmax(), a.shape)
        if size[i, j] == 0:
            break
        pivot = [own] if size[own, own] >= 0.64 * size[i, j] else [i, j]
        rest = np.delete(np.arange(len(a)), pivot)
        block, side = a[np.ix_(pivot, pivot)], a[np.ix_(rest, pivot)]
        found += int(block[0, 0] > 0) if len(pivot) == 1 else 1  # such a pair has one of each sign
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return found


def intervals(matrix: np.ndarray, count: int) -> Iterator[tuple[float, float, int]]:
    """Intervals that hold the largest ``count`` eigenvalues, with how many each holds.

    Bisection goes on until an interval holds few eigenvalues, or only ones that
    double precision cannot tell apart. Intervals further down are left out.
    """
    size = np.abs(matrix).sum(axis=1).max()
    unit = np.eye(len(matrix))
    pending = [(-0.01 * size, 1.01 * size, len(matrix), 0)]
    while pending:
        low, high, above_low, above_high = pending.pop()
        inside = above_low - above_high
        if inside == 0 or above_high >= count:
            continue
        if inside <= TOGETHER or high - low < 1e-13 * size:
            yield low, high, inside
            continue
        middle = (low + high) / 2
        above = positive_count(matrix - middle * unit)
        pending += [(low, middle, above_low, above), (middle, high, above, above_high)]


def interval_components(matrix: np.ndarray, low: float, high: float, inside: int) -> np.ndarray:
    """Eigenvectors, as columns, of the ``inside`` eigenvalues between ``low`` and ``high``."""
    d = len(matrix)
    centre, radius = (low + high) / 2, max((high - low) / 2, 1e-12 * np.abs(matrix).max())
    turn = np.exp(1j * np.pi * (np.arange(POINTS) + 0.5) / POINTS)
    shifted = (centre + radius * turn)[:, None, None] * np.eye(d) - matrix
    scale = np.abs(matrix).sum(axis=1).max()
    basis = np.random.default_rng(SEED).standard_normal((d, min(d, inside + SPARE)))
    before = np.inf
    for _ in range(200):
        solved = np.linalg.solve(shifted, np.broadcast_to(basis, (POINTS, *basis.shape)))
        basis = np.linalg.qr((radius * turn[:, None, None] * solved).real.sum(axis=0))[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        nearest = np.argsort(np.abs(values - centre))[:inside]
        found = basis[:, nearest]
        error = np.abs(matrix @ found - found * values[nearest]).max() / scale
        if error < 1e-13 and error >= before / 2:  # no longer improving
            return found
        before = error
    raise ArithmeticError(f"{inside} eigenvalues between {low} and {high} were not found")


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Components without variance are left out. Should an interval not give as
    many eigenvectors as its inertia says, the search ends with an error.
    """
    if not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    parts = [interval_components(matrix, *interval) for interval in intervals(matrix, count)]
    basis = np.linalg.qr(np.hstack(parts))[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:count]
    order = order[values[order] > 1e-12 * max(np.trace(matrix), 0)]
    return values[order], basis @ inner[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers, a 1,024th part each, shifted to be positive."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(1024 * flat).astype(np.int64).reshape(len(column), -1) + 100_000


def _squares(z: np.ndarray) -> pa.Array:
    """Sum of squares of each row, exact beyond 64 bits."""
    high, low = z >> 26, z & _LOW
    parts = [(x * y).sum(axis=1).tolist() for x, y in ((high, high), (high, low), (low, low))]
    return pa.array([(h << 52) + (m << 27) + s for h, m, s in zip(*parts)], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on the leading components of their covariance, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows whose vector is null, empty,
    holds null or non-finite entries, or has another length than most (the
    shorter one if equal) are left out. An entry c counts as the whole number
    x = floor(1024 c) + 100000, so counts and sums are exact.

    Returns one row per row left and component, numbered from 1 by falling
    eigenvalue: ``vec_id``, ``component``, ``n`` (rows left), ``deviation`` (sum
    over dimensions of (n x - sum of all x) squared), ``whitened``, ``explained``
    (share of the total variance) and ``identity_error`` (how far the covariance
    of all whitened rows is from the identity at most). There are fewer components where
    the rows have fewer dimensions or vary in fewer, and none for a single row. Repeated rows stay.
    """
    usable = vectors.select("vec_id", "embedding").where(
        "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))"
    )
    lengths = usable.groupBy(F.size("embedding").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    top = lengths.orderBy(F.desc("n"), "d").first()
    empty = usable.sparkSession.createDataFrame(
        [], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    if top is None:
        return empty
    d, n = top
    usable = usable.where(F.size("embedding") == d)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(b.column("embedding")).sum(axis=0) for b in batches), np.zeros(d, np.int64))
        yield pa.RecordBatch.from_pydict({"i": np.arange(d), "x": total})

    added = usable.select("embedding").mapInArrow(sums, "i long, x long").groupBy("i").agg(F.sum("x")).collect()
    total = np.array([x for _, x in sorted(added)])

    def covariance(rows: DataFrame, columns: np.ndarray) -> np.ndarray:
        """Covariance of the centred rows, each multiplied by ``columns`` first."""
        width = columns.shape[1]

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((width, width))
            for batch in batches:
                z = (n * _matrix(batch.column("embedding")) - total) / n @ columns
                out += z.T @ z
            i, j = np.triu_indices(width)
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "x": out[i, j]})

        added = rows.select("embedding").mapInArrow(products, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x"))
        out = np.zeros((width, width))
        for i, j, x in added.collect():
            out[i, j] = out[j, i] = x / n
        return out

    matrix = covariance(usable, np.eye(d))
    values, columns = leading_components(matrix, components)
    if not len(values):
        return empty
    columns = columns / np.sqrt(values)
    error = float(np.abs(covariance(usable, columns) - np.eye(len(values))).max())
    explained = values / np.trace(matrix)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            z = n * _matrix(batch.column("embedding")) - total
            row = pa.array(np.repeat(np.arange(len(z)), k))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(row),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(z)),
                "n": np.full(len(row), n),
                "deviation": _squares(z).take(row),
                "whitened": (z / n @ columns).ravel(),
                "explained": np.tile(explained, len(z)),
                "identity_error": np.full(len(row), error),
            })

    return usable.mapInArrow(project, empty.schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
