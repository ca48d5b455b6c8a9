"""Whitening of vectors by their principal components, found from an exact polynomial.

The scatter matrix of whole-number vectors is a whole-number matrix, so its characteristic
polynomial has whole coefficients. Spark tasks find them modulo many primes, and the Chinese
remainder theorem puts them together. All roots of such a polynomial are real, so its signs tell
exactly how many lie above a point: bisection isolates each eigenvalue, repeated ones included, and
inverse iteration in long decimals gives its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Context, Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table, saved
from recordflow.llm.vectors import scaled_vectors

LIMIT = 1 << 40
#: Bits to which the largest eigenvalue is known, and digits of the inverse iteration.
ROOT_BITS, DIGITS = 160, 100
#: Whole numbers are multiplied in limbs of so many bits and blocks of so many rows, so that sums of
#: their products stay below 2^53, where floating-point numbers are still exact.
LIMB, BLOCK = 20, 1 << 12


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for whole numbers, as a table of Python integers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for start in range(0, len(x), BLOCK):
        rest, limbs = x[start:start + BLOCK], []
        while (rest >> LIMB != rest >> 63).any():
            limbs.append(rest & ((1 << LIMB) - 1))
            rest = rest >> LIMB
        limbs = [limb.astype(float) for limb in (*limbs, rest)]
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << (LIMB * (i + j))
    return total


def moments(vectors: DataFrame, dimensions: int) -> tuple[int, list[int], np.ndarray]:
    """The number of usable vectors, their sum, and n times their scatter matrix, all exact.

    Every task adds up its own vectors; the driver gets one number for each pair of dimensions.
    """
    places = np.triu_indices(dimensions + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            x = scaled_vectors(batch.column(0), dimensions, LIMIT)[1]
            total += exact_products(np.column_stack((np.ones(len(x), np.int64), x)))
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(
            [Decimal(v) for v in total[places]], pa.decimal128(38, 0))], ["a", "b", "total"])

    sums = vectors.mapInArrow(add_up, "a long, b long, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total"))
    total = np.zeros((dimensions + 1,) * 2, object)
    for row in sums.collect():
        total[row.a, row.b] = total[row.b, row.a] = int(row.total)
    n, s = total[0, 0], total[0, 1:]
    return n, s.tolist(), n * total[1:, 1:] - np.outer(s, s)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the matrix's characteristic polynomial modulo the prime ``p``, lowest first.

    Similarity transforms bring the matrix to Hessenberg form, whose leading blocks give the
    polynomial one degree after another.
    """
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if len(below):
            pivot = m + below[0]
            h[[m, pivot]] = h[[pivot, m]]
            h[:, [m, pivot]] = h[:, [pivot, m]]
            factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
            h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m]) % p
            h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        factors, path = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factors[i] = int(h[i, k - 1]) * path % p
            path = path * int(h[i, i - 1]) % p
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (factors[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[d]


def primes_below(start: int, least_product: int) -> list[int]:
    """The largest primes below ``start`` (at most 2^31) whose product exceeds ``least_product``."""
    sieve = np.ones(math.isqrt(start) + 1, bool)
    sieve[:2] = False
    for i in range(2, math.isqrt(len(sieve)) + 1):
        sieve[i * i::i] = False
    small, found, product = np.flatnonzero(sieve), [], 1
    while product <= least_product:
        start -= 1
        if (start % small).all():
            found.append(start)
            product *= start
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric whole-number matrix without negative
    eigenvalues. Each prime is one piece of work for Spark."""
    d, trace = len(matrix), int(np.trace(matrix))
    bound = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(1 << 31, 2 * bound)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "rest"])

    tasks = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    product, result = math.prod(primes), np.zeros(d + 1, object)
    for p, rest in tasks.mapInArrow(reduce, "p long, rest array<long>").collect():
        others = product // p
        result += np.array(rest, object) * (others * pow(others, -1, p))
    return [c - product if 2 * c > product else c for c in (result % product).tolist()]


def roots_above(coefficients: list[int], x: int) -> int:
    """How many roots lie above ``x``: the changes of sign once ``x`` is moved to zero."""
    moved = list(coefficients)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += x * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[Decimal]:
    """Up to ``count`` positive roots, largest first; a root of multiplicity m comes m times.

    All roots must be real and none negative.
    """
    d = len(coefficients) - 1
    trace = -coefficients[d - 1]
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << (shift * (d - k)) for k, c in enumerate(coefficients)]
    roots = []
    for k in range(1, min(count, roots_above(coefficients, 0)) + 1):
        low, high = 0, (trace << shift) + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        roots.append(Decimal(2 * low + 1) / (2 << shift))
    return roots


def solution(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a system of decimals by elimination; a pivot of zero counts as a very small one."""
    a = np.column_stack((matrix, right))
    for i in range(len(a)):
        pivot = i + int(np.abs(a[i:, i]).argmax())
        a[[i, pivot]] = a[[pivot, i]]
        a[i] = a[i] / (a[i, i] or Decimal(10) ** -DIGITS)
        a[i + 1:, i:] -= np.outer(a[i + 1:, i], a[i, i:])
    x = a[:, -1]
    for i in range(len(a) - 1, 0, -1):
        x[:i] -= a[:i, i] * x[i]
    return x


def principal_components(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each root, one a row, orthogonal to those before it.

    Its largest entry is positive.
    """
    exact, found = np.array([[Decimal(int(v)) for v in row] for row in matrix], object), []
    for k, root in enumerate(roots):
        shifted = exact - np.diag([root] * len(matrix))
        x = np.array([Decimal((i + 3) ** (k + 2) % 1009 + 1) for i in range(len(matrix))], object)
        for _ in range(3):
            x = solution(shifted, x)
            for other in found:
                x = x - other * (other @ x)
            x = x / (x @ x).sqrt()
        found.append(x if x[np.abs(x).argmax()] > 0 else -x)
    return np.array(found, object)


def whitened(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector on the first principal components, scaled to variance 1; one row for each component.

    Entries are multiplied by 1024 and rounded down. Columns: ``id_column``, ``component`` (from 1),
    ``n`` (vectors used), ``deviation`` (the sum over dimensions of (n * x - sum)^2, exact, null beyond
    a long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity, at most).

    Vectors that are null or hold a null or non-finite entry are left out, and so are those of another
    length than most (of equally frequent lengths, the longer counts). Repeated rows count as often as
    they occur, and null ids stay. There are only as many components as have variance: equal vectors,
    like an empty table, give an empty result. An entry of 2^30 or more in size raises an error. The
    work on the matrix grows with the fourth power of the dimensions; it is meant for a few hundred.
    """
    spark, id_type = vectors.sparkSession, vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    length = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    n, total, scatter = moments(rows.select("vector"), length[0]) if length else (0, [], np.zeros((0, 0), object))
    trace = int(np.trace(scatter))
    if not trace:
        return spark.createDataFrame([], f"{id_column} {id_type}, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    with localcontext(Context(prec=DIGITS)):
        roots = largest_roots(characteristic_polynomial(spark, scatter), components)
        # The scatter matrix is n^2 times the covariance.
        scaled = [axis * (n / root.sqrt()) for axis, root in zip(principal_components(scatter, roots), roots)]
        axes, middle = np.array(scaled).astype(float), np.array([float(Decimal(s) / n) for s in total])
        explained = [float(root / trace) for root in roots]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrapped = np.array([s % (1 << 64) for s in total], np.uint64).view(np.int64)
        for batch in batches:
            usable, x = scaled_vectors(batch.column(1), len(total), LIMIT)
            apart = x - middle
            # Whole numbers wrap around at 2^64, so the result is exact wherever it fits.
            deviation = ((n * x - wrapped) ** 2).sum(axis=1)
            too_large = (apart ** 2).sum(axis=1) * float(n) ** 2 >= 2.0 ** 63
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(usable), pa.array(deviation, mask=too_large), pa.array(
                list(apart @ axes.T), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    projected = saved(rows.mapInArrow(project, f"id {id_type}, deviation long, whitened array<double>"))
    value = [F.col("whitened")[k] for k in range(len(roots))]
    error = max(projected.agg(*(F.abs(F.covar_pop(value[i], value[j]) - int(i == j))
                                for i in range(len(roots)) for j in range(i + 1))).first())
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.array(*map(F.lit, explained))[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight main components."""
    return whitened(read_table(spark, folder, "embeddings"))
