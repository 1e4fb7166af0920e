"""Whitening of whole-number vectors by components computed without rounding.

Sums of products over all distinct vectors are exact integers, so the scatter matrix is
too, and so is its characteristic polynomial.  ``exact_roots`` finds the variances and
components from it; only the projection of the vectors on them is done in floating point.
The driver holds matrices of the vectors' dimension, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import exact_roots
from eddy.llm.components import checkpointed

#: Bits behind the point of roots, and of the numbers used to find eigenvectors.
ROOT_BITS = 64
VECTOR_BITS = 256
#: Numbers are multiplied in parts of so many bits, whose sums of products are exact in floating point.
_PART_BITS = 18
_MOST_ROWS = 1 << 16
_LIMIT = 1 << 60


def whole_vector(vector: Column, scale: float, shift: int) -> Column:
    """Entries times ``scale``, rounded down, plus ``shift``; null if an entry is null, not finite or too large."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < _LIMIT, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(left: np.ndarray) -> dict[int, np.ndarray]:
    """Sums of products of every two columns, in parts that count ``2 ** key`` times."""
    parts, rest = [], left
    while len(parts) == 0 or rest.any():
        if np.abs(rest).max(initial=0) < 1 << _PART_BITS:
            parts.append(rest.astype(np.float64))
            break
        parts.append((rest & ((1 << _PART_BITS) - 1)).astype(np.float64))
        rest = rest >> _PART_BITS
    out: dict[int, np.ndarray] = {}
    for i, a in enumerate(parts):
        for j, b in enumerate(parts):
            product = (a.T @ b).astype(np.int64).astype(object)
            out[(i + j) * _PART_BITS] = out.get((i + j) * _PART_BITS, 0) + product
    return out


def product_sums(vectors: DataFrame, size: int, base: list[int]) -> list[list[int]]:
    """Exact sums of products of every two entries of ``vector`` less ``base``, with a 1 put before the first entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), _MOST_ROWS):
                rows = _rows(batch.column(0).slice(at, _MOST_ROWS)) - np.array(base, np.int64)
                for shift, sums in _exact_products(np.hstack([np.ones((len(rows), 1), np.int64), rows])).items():
                    total[shift] = total.get(shift, 0) + sums
        upper = np.triu_indices(size + 1)
        for shift, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array([shift] * len(upper[0]), pa.int32()),
                                              pa.array([str(value) for value in sums[upper]])], ["i", "j", "shift", "total"])

    sums = vectors.select("vector").mapInArrow(add, "i int, j int, shift int, total string")
    out = [[0] * (size + 1) for _ in range(size + 1)]
    for i, j, shift, total in sums.groupBy("i", "j", "shift").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        out[i][j] += int(total) << shift
    return [[out[min(i, j)][max(i, j)] for j in range(size + 1)] for i in range(size + 1)]


def _in_tasks(spark: SparkSession, numbers: list[int], work: Callable[[int], list], kind: str) -> dict[int, list]:
    """``work`` of every number, done in tasks; each gives a short list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([work(n) for n in given], pa.list_(
                pa.int64() if kind == "bigint" else pa.float64()))], ["number", "found"])

    tasks = min(len(numbers), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(n,) for n in numbers], "number bigint").repartition(tasks)
    return {row[0]: row[1] for row in table.mapInArrow(run, f"number bigint, found array<{kind}>").collect()}


def principal_components(spark: SparkSession, scatter: list[list[int]], count: int) -> tuple[np.ndarray, list[int]]:
    """Unit eigenvectors of the ``count`` largest positive eigenvalues, one a row, and these times ``2 ** ROOT_BITS``."""
    trace = sum(row[i] for i, row in enumerate(scatter))
    if trace == 0:
        return np.zeros((0, len(scatter))), []
    left = _in_tasks(spark, exact_roots.primes_for(trace, len(scatter)), lambda prime: exact_roots.polynomial_modulo(scatter, prime), "bigint")
    roots = exact_roots.largest_roots(exact_roots.from_remainders(list(left.items())), count, ROOT_BITS)
    # roots close to each other are handled together, so that their vectors come out orthogonal
    groups: dict[int, list[int]] = {}
    for i, root in enumerate(roots):
        start = max(groups, default=0)
        groups.setdefault(start if i and (roots[i - 1] - root) << 40 < roots[0] else i, []).append(root << VECTOR_BITS - ROOT_BITS)
    found = _in_tasks(spark, list(groups), lambda start: exact_roots.unit_vectors(scatter, groups[start], VECTOR_BITS).ravel().tolist(), "double")
    return np.concatenate([np.reshape(found[start], (-1, len(scatter))) for start in sorted(found)]), roots


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project vectors on the components of largest variance, each scaled to variance 1.

    Returns ``(id_col, component, n, deviation, whitened, explained, identity_error)`` for
    every vector and component, numbered from 1 by falling variance.  Mean and variance are
    those of the ``n`` distinct vectors.  ``deviation`` is the sum over entries of
    ``(n * x - S) ** 2`` with ``S`` the entry's sum, null if it exceeds 64 bits;
    ``explained`` is the component's share of all variance; ``identity_error`` is the
    largest difference between the covariance of the results and the identity.

    Vectors are arrays of 64-bit integers below ``2 ** 60`` in size.  Null and empty ones
    are left out, and so are those shorter than the longest.  Rows of equal id are all
    returned.  Components without variance are left out: if all vectors are equal, nothing
    comes back.  Among components of equal variance the choice is arbitrary, but the same for all rows.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(F.size("vector") > 0)
    fit = checkpointed(given.select("vector").distinct())
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    size = fit.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    given, fit = given.filter(F.size("vector") == size), fit.filter(F.size("vector") == size)
    base = fit.first()[0]
    sums = product_sums(fit, size, base)
    n, total = sums[0][0], sums[0][1:]
    scatter = [[n * sums[i + 1][j + 1] - total[i] * total[j] for j in range(size)] for i in range(size)]
    basis, roots = principal_components(spark, scatter, components)
    trace = sum(row[i] for i, row in enumerate(scatter))
    explained = [root / (trace << ROOT_BITS) for root in roots]
    # the scatter is n * n times the covariance, and centred entries are n times the deviations from the mean
    scaled = basis.T / np.sqrt([root / (1 << ROOT_BITS) for root in roots])

    def centred(column: pa.ListArray) -> np.ndarray:
        rows = _rows(column) - np.array(base, np.int64)
        if int(np.abs(rows).max(initial=0)) * n + max(map(abs, total)) >= 1 << 63:
            rows = rows.astype(object)
        return rows * n - np.array(total, rows.dtype)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(roots) + 1, len(roots) + 1))
        for batch in batches:
            rows = centred(batch.column(0)).astype(np.float64) @ scaled
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            found += rows.T @ rows
        i, j = np.indices(found.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(found.ravel())], ["i", "j", "total"])

    measured = np.zeros((len(roots) + 1, len(roots) + 1))
    for i, j, value in fit.mapInArrow(covariance, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        measured[i, j] = value / n
    error = float(np.abs(measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:]) - np.eye(len(roots))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(batch.column(1))
            if rows.dtype != object and int(np.abs(rows).max(initial=0)) ** 2 * size >= 1 << 63:
                rows = rows.astype(object)
            deviation = [int(value) if value < 1 << 63 else None for value in (rows * rows).sum(axis=1)]
            whitened, k = rows.astype(np.float64) @ scaled, len(roots)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()), pa.array(np.full(len(rows) * k, n)),
                pa.array(deviation, pa.int64()).take(each), pa.array(whitened.ravel()), pa.array(np.tile(explained, len(rows))),
                pa.array(np.full(len(rows) * k, error))], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return given.mapInArrow(project, schema).withColumnRenamed("id", id_col)
