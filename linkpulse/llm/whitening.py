"""Whitened principal components of vectors, found by spectrum slicing.

A shifted covariance matrix, factored as L D L^T, has as many negative entries in D
as eigenvalues lie below the shift. Such counts close in on each leading eigenvalue
until it is alone in an interval. Rayleigh quotient iteration then converges to it
cubically, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.sources.tables import read_table

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
LARGEST = 2.0 ** 40     # entries from here on count as not finite: sums of them would not be exact
MERGERS = 64            # partial sums that reach the driver for each length of vector
PIVOT = (1 + 17 ** 0.5) / 8


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are below ``shift``.

    Counts the negative eigenvalues of D in L D L^T, whose blocks of one or two rows
    are chosen so that the factors stay small (Bunch-Kaufman pivoting).
    """
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        column = np.abs(a[1:, 0])
        size = 1
        if len(column) and (most := column.max()) > 0 and abs(a[0, 0]) < PIVOT * most:
            r = int(column.argmax()) + 1
            row = np.abs(a[r])
            row[r] = 0
            if abs(a[0, 0]) * row.max() < PIVOT * most ** 2:
                # The other diagonal entry if it is large enough, else both rows together.
                size = 1 if abs(a[r, r]) >= PIVOT * row.max() else 2
                order = np.arange(len(a))
                order[[size - 1, r]] = order[[r, size - 1]]
                a = a[np.ix_(order, order)]
        block, side, rest = a[:size, :size], a[size:, :size], a[size:, size:]
        if size == 2:
            below += 1 if block[0, 0] * block[1, 1] < block[0, 1] ** 2 else 2 * int(block[0, 0] < 0)
        else:
            below += int(block[0, 0] < 0)
            if block[0, 0] == 0:        # then the whole column is zero: the shift is an eigenvalue
                a = rest
                continue
        a = rest - side @ np.linalg.solve(block, side.T)
    return below


def _polish(matrix: np.ndarray, value: float, found: np.ndarray, rng: np.random.Generator,
            scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the shift ``value``, at right angles to the vectors found before."""
    def step(shift: float, v: np.ndarray) -> np.ndarray:
        try:
            w = np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:
            w = np.linalg.solve(matrix - (shift + 4 * np.finfo(float).eps * scale) * np.eye(len(matrix)), v)
        w /= np.linalg.norm(w)
        for _ in range(2):
            w -= found.T @ (found @ w)
        return w / np.linalg.norm(w)

    v = step(value, rng.normal(size=len(matrix)))
    v = step(value, v)
    for _ in range(12):
        value = v @ matrix @ v
        if np.linalg.norm(matrix @ v - value * v) <= 8 * np.finfo(float).eps * scale:
            break
        v = step(value, v)
    return float(v @ matrix @ v), v


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (rows) of a symmetric matrix without negative eigenvalues.

    Components whose variance is zero up to rounding are left out.
    """
    d = len(covariance)
    radius = np.abs(covariance).sum(axis=1).max()       # no eigenvalue is greater
    if radius == 0:
        return np.zeros(0), np.zeros((0, d))
    tiny = 4 * d * np.finfo(float).eps * radius
    values, vectors = [], np.zeros((0, d))
    rng = np.random.default_rng(0)
    counts = {0.0: 0, radius + tiny: d}     # eigenvalues below each shift tried so far

    def below(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_below(covariance, shift)
        return counts[shift]

    for rank in range(1, min(most, d) + 1):
        # Number ``rank`` from the top has d - rank eigenvalues below it.
        low = max(s for s, n in counts.items() if n <= d - rank)
        high = min(s for s, n in counts.items() if n > d - rank)
        while high > tiny:
            alone = below(high) - below(low) == 1
            if alone or high - low <= tiny:
                value, vector = _polish(covariance, (low + high) / 2, vectors, rng, radius)
                slack = max(tiny, 1e-12 * abs(value))
                certified = below(value - slack) <= d - rank < below(value + slack)
                if certified or high - low <= tiny:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if below(middle) <= d - rank else (low, middle)
        if high <= tiny or value <= tiny:
            break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scaled integer vectors of a batch (vector, ...) and their rows, one matrix for each length."""
    vectors = batch.column(0)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for d in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == d)
        flat = pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64())
        data = flat.to_numpy(zero_copy_only=False).reshape(-1, d)      # nulls become NaN
        with np.errstate(invalid="ignore"):
            good = (np.abs(data) < LARGEST).all(axis=1)
        if good.any():
            yield np.floor(SCALE * data[good]).astype(np.int64) + OFFSET, rows[good]


def _totals(vectors: DataFrame, moment: Callable[[np.ndarray], np.ndarray], kind: type) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vector, the number of vectors and the sum of ``moment`` over them."""
    schema = "part int, d int, n long, total binary"

    def rows(part: int, sums: dict) -> pa.RecordBatch:
        return pa.record_batch([pa.array([part] * len(sums), pa.int32()), pa.array(list(sums), pa.int32()),
                                pa.array([n for n, _ in sums.values()], pa.int64()),
                                pa.array([t.tobytes() for _, t in sums.values()], pa.binary())],
                               ["part", "d", "n", "total"])

    def add(sums: dict, d: int, n: int, total: np.ndarray) -> None:
        before = sums.get(d)
        sums[d] = (before[0] + n, before[1] + total) if before else (n, total)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for x, _ in _whole_vectors(batch):
                add(sums, x.shape[1], len(x), moment(x))
        yield rows(TaskContext.get().partitionId() % MERGERS, sums)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for d, n, total in zip(*(batch[c].to_pylist() for c in ("d", "n", "total"))):
                add(sums, d, n, np.frombuffer(total, kind))
        yield rows(0, sums)

    merged = vectors.mapInArrow(first, schema).repartition(MERGERS, "part").mapInArrow(merge, schema)
    out = {}
    for r in merged.collect():      # at most MERGERS rows for each length
        add(out, r.d, r.n, np.frombuffer(r.total, kind))
    return out


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector on the leading principal components, scaled to variance 1.

    Returns one row per vector and component: (id, component, n, deviation, whitened,
    explained, identity_error), over entries scaled to integers. All vectors are
    fitted. ``deviation`` is the squared distance from the mean, times n squared, in
    whole numbers (null if it doesn't fit a long). ``identity_error`` says how far the
    covariance of the whitened vectors is from the identity.

    Vectors that are null or empty, or hold null, non-finite or huge entries (LARGEST),
    take no part. Vectors of different lengths are fitted apart. Repeated rows count
    as often as they occur. Components without variance are left out, so a single
    vector, or equal ones, give no rows; nor does an empty table.
    """
    only = vectors.select(vector_col)
    sums = _totals(only, lambda x: x.sum(axis=0), np.int64)

    def product(x: np.ndarray) -> np.ndarray:
        n, total = sums[x.shape[1]]
        centred = x - total / n
        return (centred.T @ centred).ravel()

    fits = {}
    for d, (n, total) in _totals(only, product, np.float64).items():
        covariance = total.reshape(d, d) / n
        values, axes = leading_components(covariance, components)
        if len(values):
            scaled = axes / np.sqrt(values)[:, None]
            error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max())
            fits[d] = n, sums[d][1], scaled, values / np.trace(covariance), error

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, rows in _whole_vectors(batch):
                if x.shape[1] not in fits:
                    continue
                n, total, scaled, explained, error = fits[x.shape[1]]
                k = len(scaled)
                whitened = (x - total / n) @ scaled.T
                ids = batch.column(1).take(pa.array(np.repeat(rows, k)))
                yield pa.record_batch([
                    ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(ids), n, np.int64)), _deviations(x, n, total).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    pa.array(whitened.ravel()), pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(ids), error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = dict(vectors.dtypes)[id_col]
    return (vectors.select(vector_col, F.col(id_col).alias("id"))
            .mapInArrow(project, f"id {id_type}, component int, n long, deviation long, whitened double, "
                                 "explained double, identity_error double")
            .withColumnRenamed("id", id_col))


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Sum of (n x - total) squared for each row, exactly."""
    spread = float(np.abs(x - total / n).max()) * n + 1
    if spread ** 2 * x.shape[1] < 2 ** 62 and float(x.max()) * n < 2 ** 62:
        return pa.array(((n * x - total) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
    return pa.array([v if v < 2 ** 63 else None for v in exact.tolist()], pa.int64())


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 32 leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
