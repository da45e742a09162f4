"""Whitening of embeddings from the exact characteristic polynomial of their covariance.

Vectors are rounded to integers, so their scatter matrix is exact.  Its
characteristic polynomial is worked out modulo many primes at once, one task for
some of them (reduction to Hessenberg form), and put together by the Chinese
remainder theorem.  All its roots are real: the signs of its coefficients, shifted
to a point, then count the roots beyond that point, which isolates every root.
Components are null vectors of the matrix less a root, found by inverse iteration
in integers of hundreds of bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vectors are multiplied by this and rounded down (a constant offset would change no result).
SCALE = 64
#: Bits of the largest root, and of the fractions in inverse iteration.
ROOT_BITS, FRACTION_BITS = 192, 256
_PRIMES_BELOW = 2**31


def usable(vector: Column) -> Column:
    """Whether a vector is whole: not null, not empty, all entries finite numbers."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rounded vectors of a batch, one a row, without the constant offset."""
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    if len(flat) and np.abs(flat).max() >= 2**62:
        raise ValueError("an entry is too large to round to a long")
    return flat.astype(np.int64).reshape(len(vectors), -1)


def _exact_product(x: np.ndarray) -> np.ndarray:
    """x'x as exact integers: in doubles where they are exact, else in Python's."""
    if len(x) and int(np.abs(x).max()) ** 2 * len(x) >= 2**53:
        x = x.astype(object)
        return x.T @ x
    return (x.T.astype(float) @ x.astype(float)).astype(np.int64)


def scatter(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums by dimension and n times their centred products' sum, all exact.

    Tasks send their own totals, one row for each pair of dimensions.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            x = _matrix(batch.column(0))
            total += _exact_product(np.column_stack([x, np.ones(len(x), np.int64)]))
        i, j = np.triu_indices(dims + 1)
        value = pa.array([str(v) for v in total[i, j]], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), value], ["i", "j", "value"])

    found = vectors.select("embedding").mapInArrow(totals, "i int, j int, value string")
    sums = found.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()  # a row for each pair of dimensions
    both = np.zeros((dims + 1, dims + 1), object)
    for row in sums:
        both[row.i, row.j] = both[row.j, row.i] = int(row.value)
    n, total = int(both[dims, dims]), both[:dims, dims]
    return n, total, n * both[:dims, :dims] - np.outer(total, total)


def _primes() -> Iterator[int]:
    """Primes below 2**31, falling (Miller-Rabin with the bases that settle this range)."""
    for p in count(_PRIMES_BELOW - 1, -2):
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(a, odd, p) in (1, p - 1) or any(pow(a, odd << r, p) == p - 1 for r in range(1, twos)) for a in (2, 3, 5, 7)):
            yield p


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` of the characteristic polynomial, lowest power first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if below[0]:
            i = k + below[0]
            h[[i, k]] = h[[k, i]]
            h[:, [i, k]] = h[:, [k, i]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    found = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the leading k by k block
    found[0, 0] = 1
    for k in range(d):
        weights = np.zeros(k + 1, np.int64)
        along = 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * along % p
            along = along * int(h[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return found[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, of a matrix of integers without negative eigenvalues.

    No coefficient exceeds (1 + trace / d) ** d, so primes with twice that product settle all.
    """
    d = len(matrix)
    bits = d * math.log2(1 + int(np.trace(matrix)) / d) + 2
    primes = [p for p, _ in zip(_primes(), range(int(bits / 30.99) + 1))]
    shared = spark.sparkContext.broadcast(matrix)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(shared.value, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.tolist() for f in found], pa.list_(pa.int64()))], ["p", "found"])

    tasks = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    coefficients, modulus = [0] * (d + 1), 1
    for row in tasks.mapInArrow(work, "p long, found array<long>").collect():
        inverse = pow(modulus, -1, row.p)
        coefficients = [c + modulus * ((f - c) * inverse % row.p) for c, f in zip(coefficients, row.found, strict=True)]
        modulus *= row.p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def _roots_beyond(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``: sign changes of the shifted polynomial (exact, as all roots are real)."""
    shifted = polynomial[::-1]
    for last in range(len(shifted), 1, -1):
        for i in range(1, last):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """(root, multiplicity) of the positive roots, largest first, until ``most`` are found.

    Roots are rounded up to integers; those that round to the same one count together.
    """
    top = 1 << max(-polynomial[-2], 1).bit_length()  # the roots add up to less
    found, missing = [], most
    open_ranges = [(0, top, _roots_beyond(polynomial, 0), 0)]  # roots above low and up to high; and how many lie beyond high
    while open_ranges and missing > 0:
        low, high, above_low, above_high = open_ranges.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:
            low, high = _close_in(polynomial, low, high, above_high)
        if high - low == 1:
            found.append((high, inside))
            missing -= inside
            continue
        middle = (low + high) // 2
        beyond = _roots_beyond(polynomial, middle)
        open_ranges += [(low, middle, above_low, beyond), (middle, high, beyond, above_high)]
    return found


def _close_in(polynomial: list[int], low: int, high: int, beyond: int) -> tuple[int, int]:
    """Halve the range of a single root down to 1 by the polynomial's sign at its middle."""
    positive_above = beyond % 2 == 0
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in reversed(polynomial):
            value = value * middle + c
        if value == 0 or (value > 0) == positive_above:
            high = middle
        else:
            low = middle
    return low, high


def null_vectors(matrix: np.ndarray, root: int, multiplicity: int, rounds: int = 3) -> list[np.ndarray]:
    """Unit eigenvectors of an integer matrix for a root given to hundreds of bits.

    Inverse iteration on integers with ``FRACTION_BITS`` fractional bits; vectors of a
    repeated root are kept orthogonal.
    """
    one, d = 1 << FRACTION_BITS, len(matrix)
    lower = (matrix - root * np.eye(d, dtype=int).astype(object)) * one // max(root, 1)
    order = np.arange(d)
    for k in range(d):  # LU factors in place, rows exchanged for the largest pivot
        pivot = k + max(range(d - k), key=lambda i: abs(lower[k + i, k]))
        lower[[k, pivot]] = lower[[pivot, k]]
        order[[k, pivot]] = order[[pivot, k]]
        if not lower[k, k]:
            lower[k, k] = 1
        lower[k + 1 :, k] = lower[k + 1 :, k] * one // lower[k, k]
        lower[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k, k + 1 :]) // one
    found: list[np.ndarray] = []
    for start in range(multiplicity):
        v = np.random.default_rng(start).integers(-(2**30), 2**30, d).astype(object) * (one >> 30)
        for _ in range(rounds):
            v = v[order]
            for k in range(d):
                v[k] -= (lower[k, :k] * v[:k]).sum() // one if k else 0
            for k in range(d - 1, -1, -1):
                v[k] = (v[k] * one - ((lower[k, k + 1 :] * v[k + 1 :]).sum() if k < d - 1 else 0)) // lower[k, k]
            size = math.isqrt(int((v * v).sum())) or 1
            v = v * one // size
            for other in found:
                v = v - other * int((v * other).sum() // one) // one
            v = v * one // (math.isqrt(int((v * v).sum())) or 1)
        found.append(v)
    return [np.array([int(c) / one for c in v]) for v in found]


def components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of ``matrix`` and their unit vectors (columns), largest first.

    A matrix of lower rank has fewer.
    """
    trace = int(np.trace(matrix))
    if not trace:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scale = 1 << max(0, ROOT_BITS - trace.bit_length())
    polynomial = characteristic_polynomial(spark, matrix)
    d = len(matrix)
    roots = largest_roots([c * scale ** (d - k) for k, c in enumerate(polynomial)], most)
    shared = spark.sparkContext.broadcast(matrix * scale)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, v) for k, root, n in zip(*(c.to_pylist() for c in batch.columns), strict=True) for v in null_vectors(shared.value, int(root), n)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int32()), pa.array([v.tolist() for _, v in rows], pa.list_(pa.float64()))], ["k", "v"])

    tasks = spark.createDataFrame([(k, str(root), n) for k, (root, n) in enumerate(roots)], "k int, root string, n int")
    tasks = tasks.repartition(min(len(roots), spark.sparkContext.defaultParallelism))
    found = sorted(tasks.mapInArrow(work, "k int, v array<double>").collect(), key=lambda r: r.k)[:most]
    return np.array([roots[r.k][0] / scale for r in found]), np.array([r.v for r in found]).T


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Each vector on the ``most`` principal components of all, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows whose embedding is null, empty or holds
    null or non-finite entries are dropped, as are those whose length isn't the commonest one
    (of equally common ones, the longest).  Repeated rows each count and each return.  Returns
    a row for each vector and component: ``component`` (from 1), ``n`` (vectors used),
    ``deviation`` (squared distance from the mean, times n squared; exact, null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the result is from the identity).  Components without variance
    are left out, so equal vectors give no row.
    """
    spark = vectors.sparkSession
    whole = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    sizes = whole.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = sizes.dims if sizes else 1
    whole = whole.filter(F.size("embedding") == dims)
    n, total, matrix = scatter(whole, dims)
    values, axes = components(spark, matrix, most)
    mean = np.array([float(t / n) if n else 0.0 for t in total])
    # The matrix is n squared times the covariance.
    project = axes / np.sqrt(values) * n
    explained = values / max(int(np.trace(matrix)), 1)
    shared = spark.sparkContext.broadcast((total, mean, project))
    k = len(values)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, mean, project = shared.value
        products = np.zeros((k, k))
        for batch in batches:
            white = (_matrix(batch.column(0)) - mean) @ project
            products += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), pa.array(products.ravel())], ["cell", "value"])

    cells = whole.select("embedding").mapInArrow(spread, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    off = F.abs(F.col("value") / n - F.when(F.col("cell") % (k + 1) == 0, 1.0).otherwise(0.0))
    error = cells.agg(F.max(off)).first()[0] if k else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean, project = shared.value
        for batch in batches:
            x = _matrix(batch.column(1))
            far = [int(d) for d in ((n * x.astype(object) - total) ** 2).sum(axis=1)] if len(x) else []
            white = (x - mean) @ project
            row = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch.column(0).take(row),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array([d if d < 2**63 else None for d in far], pa.int64()).take(row),
                pa.array(white.ravel()),
                pa.array(np.tile(explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    rows = whole.mapInArrow(apply, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
    return rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).cast("double").alias("identity_error"))
