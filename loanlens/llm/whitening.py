"""Whitening of embedding vectors along their strongest principal components, from exact integers.

Vectors are quantised, so the scatter matrix of the distinct ones (their count squared times the covariance) is a
matrix of whole numbers, added up exactly whatever the order. Its characteristic polynomial is computed exactly too:
modulo many primes, by reduction to Hessenberg form, in tasks, and put together by the Chinese remainder theorem. All
its roots are real and none is negative, so the sign changes of the polynomial's coefficients, moved by a, count the
roots above a (Descartes' rule). Bisection by that count isolates each root, equal ones included, to far more digits
than a double has. Inverse iteration in long decimals on the matrix less that root gives its null space, the
component.

Vectors that are null, empty or hold a null, NaN or infinite component are left out. A direction without variance has
no component, so there are fewer than asked for if the vectors span fewer dimensions, and no rows if all vectors are
equal or there are none. Equal eigenvalues get perpendicular components of their common space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.vectors import EXACT, blocks, lists, matrix, saved, whole

#: Binary digits to which a root is found, relative to its size.
ROOT_BITS = 120
#: Decimal digits of the inverse iteration; the matrix less a root loses about 36 of them.
DIGITS = 90
#: Primes that one task works with at a time.
PRIMES = 32


@dataclass
class Components:
    """What whitens a vector: the count and sums of the fitted vectors, and for each component its unit vector,
    variance and share of all variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact matrix product of whole numbers, by the fastest arithmetic that can hold it."""
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b if bound < 1 << 63 else a.astype(object) @ b.astype(object)


def scatter(distinct: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and products (upper triangle filled to a full matrix) of the vectors ``x``, as Python integers.

    Each task adds up its own vectors; one number for each pair of dimensions leaves it.
    """
    upper = np.triu_indices(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in blocks(batches):
            x = np.column_stack([np.ones(batch.num_rows, np.int64), matrix(batch.column("x"))])
            total += product(x.T, x)
        sums = pa.array([Decimal(int(v)) for v in total[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), sums], names=["place", "total"])

    sums = distinct.mapInArrow(add, "place bigint, total decimal(38,0)").groupBy("place")
    rows = sums.agg(F.sum("total").alias("total")).collect()
    out = np.zeros((width + 1, width + 1), object)
    for row in rows:
        i, j = upper[0][row.place], upper[1][row.place]
        out[i, j] = out[j, i] = int(row.total)
    return out[0, 0], out[0, 1:], out[1:, 1:]


def primes_below(limit: int) -> Iterator[int]:
    """Primes downwards from ``limit`` (at most 2^31), by the Miller-Rabin test with bases that are proof enough
    there."""
    for n in range((limit - 2) | 1, 7, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                break
        else:
            yield n


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(a, p)], np.int64)


def polynomials(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Characteristic polynomials of matrices ``a[k]`` modulo the primes ``p[k]``: coefficients from the constant up."""
    a, d, every = a.copy(), a.shape[1], np.arange(len(p))
    q, q2 = p[:, None], p[:, None, None]
    for m in range(1, d - 1):
        # The pivot is the first entry of column m - 1 below the diagonal that isn't 0 for this prime.
        pivot = m + (a[:, m:, m - 1] != 0).argmax(1)
        a[every, m], a[every, pivot] = a[every, pivot], a[every, m]
        a[every, :, m], a[every, :, pivot] = a[every, :, pivot], a[every, :, m]
        u = a[:, m + 1:, m - 1] * _inverse(a[:, m, m - 1], p)[:, None] % q
        a[:, m + 1:] = (a[:, m + 1:] - u[:, :, None] * a[:, m, None] % q2) % q2
        a[:, :, m] = (a[:, :, m] + (a[:, :, m + 1:] * u[:, None] % q2).sum(2)) % q
    out = np.zeros((d + 1, len(p), d + 1), np.int64)
    out[0, :, 0] = 1
    for k in range(1, d + 1):
        out[k, :, 1:] = out[k - 1, :, :-1]
        weights, below = np.zeros((k, len(p)), np.int64), np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = a[:, i, k - 1] * below % p
            below = below * a[:, i, i - 1] % p if i else below
        out[k] = (out[k] - (weights[:, :, None] * out[:k] % q).sum(0)) % q
    return out[d]


def characteristic(spark: SparkSession, m: np.ndarray) -> list[int]:
    """Coefficients, from the constant up, of det(x - m) for a symmetric matrix of whole numbers without negative
    eigenvalues."""
    d, trace = len(m), int(np.trace(m))
    # With all roots positive, no coefficient exceeds that of a polynomial with d roots at their mean.
    bits, primes = math.ceil(d * math.log2(2 + trace // d)) + 2, []
    for p in primes_below(1 << 31):
        primes.append(p)
        if 30 * len(primes) > bits:
            break

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column(0).to_pylist():
                p = primes[at * PRIMES:(at + 1) * PRIMES]
                found = polynomials(np.array([(m % q).astype(np.int64) for q in p]), np.array(p, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(p), lists(found)], names=["prime", "coefficients"])

    tasks = -(-len(primes) // PRIMES)
    rows = spark.range(0, tasks, 1, tasks).mapInArrow(solve, "prime bigint, coefficients array<bigint>").collect()
    modulus = math.prod(r.prime for r in rows)
    out = [0] * (d + 1)
    for row in rows:
        others = modulus // row.prime
        weight = others * pow(others, -1, row.prime)
        for k, c in enumerate(row.coefficients):
            out[k] += c * weight
    return [c % modulus - (modulus if (d - k) % 2 and c % modulus else 0) for k, c in enumerate(out)]


def roots_above(coefficients: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``a``, each as often as it occurs."""
    scale, c = 1, []
    for x in coefficients:
        c.append(x * scale)
        scale *= a or 1
    if a:
        # The polynomial of y = x / a - 1: repeated running sums from the highest power down.
        c, moved = c[::-1], []
        while c:
            *c, last = accumulate(c)
            moved.append(last)
        c = moved
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> tuple[list[int], int]:
    """The largest positive roots of a polynomial with real roots only, times 2 to the returned power, falling."""
    d = len(coefficients) - 1
    positive = roots_above(coefficients, 0)
    top = abs(coefficients[d - 1]) + 1
    shift = max(0, 2 * ROOT_BITS - top.bit_length())
    scaled = [c << shift * (d - k) for k, c in enumerate(coefficients)]
    found: list[int] = []
    for k in range(min(count, positive)):
        low, high = 0, found[-1] + 1 if found else top << shift
        above_low, above_high = positive, roots_above(scaled, high)
        while high - low > max(1, low >> ROOT_BITS):
            middle = (low + high) // 2
            if above_low - above_high == 1:
                # One simple root is left: the polynomial's sign tells on which side of the middle it lies.
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above = above_low if value and (value < 0) == above_low % 2 else above_high
            else:
                above = roots_above(scaled, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found, shift


def null_vector(m: np.ndarray, root: Decimal, others: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that the matrix maps to ``root`` times itself, perpendicular to ``others``, in decimals."""
    d = len(m)
    a = np.array([[Decimal(int(x)) for x in row] for row in m], object)
    a[np.arange(d), np.arange(d)] -= root
    tiny = (abs(root) + 1).scaleb(-DIGITS)
    order = np.arange(d)
    for k in range(d):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    x = np.array([Decimal(int(v)) for v in np.random.default_rng(seed).integers(1, 1 << 30, d)], object)
    for _ in range(3):
        x = x[order]
        for k in range(d):
            x[k + 1:] -= a[k + 1:, k] * x[k]
        for k in range(d - 1, -1, -1):
            x[k] /= a[k, k]
            x[:k] -= a[:k, k] * x[k]
        for _ in range(2):
            for other in others:
                x = x - other * (x @ other)
            x = x / (x @ x).sqrt()
    return x


def fit(distinct: DataFrame, width: int, count: int) -> Components:
    """The strongest components of the vectors ``x``, each of which counts once."""
    n, sums, products = scatter(distinct, width)
    m = n * products - np.outer(sums, sums)
    trace = int(np.trace(m))
    roots, shift = largest_roots(characteristic(distinct.sparkSession, m), count) if trace else ([], 0)
    with localcontext() as context:
        context.prec = DIGITS
        found: list[np.ndarray] = []
        for k, root in enumerate(roots):
            same = [v for v, r in zip(found, roots) if r - root <= max(2, root >> ROOT_BITS - 20)]
            found.append(null_vector(m, Decimal(root) / (1 << shift), same, k))
        variances = [float(Decimal(r) / (1 << shift) / (n * n)) for r in roots]
        explained = [float(Decimal(r) / (1 << shift) / trace) for r in roots]
    units = np.array(found, np.float64).reshape(len(found), width)
    return Components(n, np.array(sums.tolist(), np.int64), units, np.array(variances), np.array(explained))


def whitened(x: np.ndarray, c: Components) -> np.ndarray:
    """Centred vectors along each component, in units of its standard deviation."""
    centred = (x * c.n - c.sums) / c.n if c.n * int(np.abs(x).max(initial=0)) < 1 << 62 else x - c.sums / c.n
    return centred @ c.vectors.T / np.sqrt(c.variances)


def deviations(x: np.ndarray, c: Components) -> pa.Array:
    """Sums over the dimensions of ``(n * x - sum)^2``: exact, or null where 64 bits can't hold them."""
    estimate = ((x * float(c.n) - c.sums) ** 2).sum(1)
    with np.errstate(over="ignore"):
        # Overflow in between cancels out if the total fits.
        return pa.array(((x * np.int64(c.n) - c.sums) ** 2).sum(1), mask=estimate > 9.2e18)


def identity_error(distinct: DataFrame, c: Components) -> float:
    """How far the covariance of the whitened fitted vectors is from the identity: the largest absolute entry."""
    k = len(c.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in blocks(batches):
            w = np.column_stack([np.ones(batch.num_rows), whitened(matrix(batch.column("x")), c)])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    rows = distinct.mapInArrow(add, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((k + 1) ** 2)
    total[[r.place for r in rows]] = [r.total for r in rows]
    total = total.reshape(k + 1, k + 1) / c.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """One row for each usable vector and component: ``component`` (from 1, strongest first), ``n`` (distinct
    vectors), ``deviation`` (see :func:`deviations`), ``whitened``, ``explained`` and ``identity_error``, after the
    columns ``keep`` (all but the vector by default; one with a new column's name gives way)."""
    new = StructType.fromDDL("component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    kept = [c for c in (keep or vectors.columns) if c != vector and c.lower() not in new.names]
    schema = StructType([vectors.schema[c] for c in kept] + new.fields)

    def quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows, x = whole(batch, vector)
            if len(rows):
                yield pa.RecordBatch.from_arrays([lists(x)], names=["x"])

    # Equal vectors are dropped within each task before any are shuffled.
    distinct = saved(vectors.select(vector).mapInArrow(quantised, "x array<bigint>").distinct(), "distinct_vectors")
    first = distinct.first()
    c = fit(distinct, len(first.x), components) if first else None
    if c is None or not len(c.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(distinct, c), len(c.variances)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows, x = whole(batch, vector)
            if not len(rows):
                continue
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            columns = [np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)), np.full(len(rows) * k, c.n),
                       deviations(x, c).take(each), whitened(x, c).ravel(),
                       np.tile(c.explained, len(rows)), np.full(len(rows) * k, error)]
            old = [batch.column(name).take(pa.array(rows)).take(each) for name in kept]
            yield pa.RecordBatch.from_arrays([*old, *map(pa.array, columns)], names=schema.names)

    return vectors.select(*dict.fromkeys([*kept, vector])).mapInArrow(work, schema)
