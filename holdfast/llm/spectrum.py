"""Eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction and reconstructed with the Chinese remainder
theorem. Its roots are isolated in integer arithmetic, so a zero eigenvalue is exactly zero and a small one is as
precise as a large one. Inverse iteration then finds each eigenspace. Primes and roots are processed in parallel.
"""

import decimal
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Primes stay below this limit so that the product of two residues fits in 64 bits.
_PRIME_LIMIT = 1 << 31
_ROOT_BITS = 128
_ITERATION_DIGITS = 76
_INVERSE_ITERATIONS = 3


class PolynomialRoot(NamedTuple):
    """A polynomial root, accurate to about 38 digits, and its multiplicity."""

    value: Fraction
    multiplicity: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to `count` positive eigenvalues in descending order, and their unit eigenvectors as rows.

    Repeated eigenvalues get a deterministic orthonormal basis of their eigenspace. In each vector, the entry with the
    largest magnitude is positive.
    """
    compute_eigenspace = partial(
        _compute_eigenspace, matrix, characteristic_polynomial(spark, matrix)
    )
    eigenspaces = list(
        filter(
            None,
            _map_on_executors(
                spark, compute_eigenspace, range(min(count, len(matrix)))
            ),
        )
    )
    eigenvalues = [value for value, basis in eigenspaces for _ in basis]
    eigenvectors = np.vstack(
        [np.empty((0, len(matrix))), *(basis for _, basis in eigenspaces)]
    )
    return eigenvalues[:count], eigenvectors[:count]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the exact coefficients of det(x*I - matrix), constant term first. Entries must be Python integers."""
    # Each coefficient is a sum of principal minors, and Hadamard's inequality bounds each minor by its row norms.
    bound = math.prod(2 + math.isqrt(row @ row) for row in matrix)
    primes = _select_prime_moduli(2 * bound)
    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residues in zip(
        primes, _map_on_executors(spark, partial(polynomial_modulo, matrix), primes)
    ):
        coefficients += (
            (residues.astype(object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if value > bound else value for value in coefficients]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime, by recurrence over a Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    polys = np.zeros((len(matrix) + 1, len(matrix) + 1), np.int64)
    polys[0, 0] = 1
    # Entry i is the product of the subdiagonal from row i + 1 down to the current row.
    subdiag_products = np.ones(len(matrix), np.int64)
    for k in range(len(matrix)):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        weights = subdiag_products[: k + 1] * hessenberg[: k + 1, k] % prime
        polys[k + 1] = (
            np.roll(polys[k], 1)
            - (weights[:, None] * polys[: k + 1] % prime).sum(axis=0)
        ) % prime
    return polys[-1]


def isolate_root(coefficients: Sequence[int], larger: int) -> PolynomialRoot | None:
    """Return the positive root that has exactly `larger` roots above it, or None if there is no such root.

    The polynomial must be monic with only real roots, so that Descartes' rule of signs counts the roots above a point
    exactly. The interval is bisected using that count until it contains one root, then using only the polynomial's
    sign. Roots that bisection cannot separate are treated as one repeated root.
    """
    # Fujiwara's bound on the magnitude of any root.
    bits = max(
        (
            -(-value.bit_length() // k)
            for k, value in enumerate(reversed(coefficients[:-1]), 1)
        ),
        default=0,
    )
    # Track the interval (low, high] and the number of roots above each endpoint.
    low, high = Fraction(0), Fraction(2 << bits)
    above_low = _count_roots_above(coefficients, low)
    above_high = 0
    if above_low <= larger:
        return None
    while (high - low) * (1 << _ROOT_BITS) > low:
        middle = (low + high) / 2
        if above_low - above_high > 1:
            above_middle = _count_roots_above(coefficients, middle)
        else:
            above_middle = (
                above_low
                if _evaluate_scaled_polynomial(coefficients, middle) * (-1) ** above_low
                > 0
                else above_high
            )
        if above_middle > larger:
            low, above_low = middle, above_middle
        else:
            high, above_high = middle, above_middle
    return (
        PolynomialRoot((low + high) / 2, above_low - above_high)
        if above_high == larger
        else None
    )


def null_space(matrix: np.ndarray, root: PolynomialRoot) -> np.ndarray:
    """Return orthonormal rows spanning the null space of matrix - root*I, using high-precision inverse iteration.

    Each iteration amplifies the null space component by the gap to the nearest other root divided by the root's error.
    """
    as_decimals = np.frompyfunc(Decimal, 1, 1)
    with decimal.localcontext(prec=_ITERATION_DIGITS):
        shift = Decimal(root.value.numerator) / root.value.denominator
        shifted = as_decimals(matrix) - shift * np.identity(len(matrix), object)
        solve = _build_lu_solver(shifted, shift.scaleb(-_ITERATION_DIGITS))
        basis = as_decimals(
            np.random.default_rng(0).normal(size=(root.multiplicity, len(matrix)))
        )
        for _ in range(_INVERSE_ITERATIONS):
            basis = solve(basis.T).T
            for i, vector in enumerate(basis):
                vector /= (vector @ vector).sqrt()
                basis[i + 1 :] -= np.outer(basis[i + 1 :] @ vector, vector)
    basis = basis.astype(float)
    return basis * np.sign(
        np.take_along_axis(basis, np.abs(basis).argmax(axis=1, keepdims=True), axis=1)
    )


def _compute_eigenspace(
    matrix: np.ndarray, coefficients: Sequence[int], larger: int
) -> tuple[Fraction, np.ndarray] | None:
    root = isolate_root(coefficients, larger)
    return root and (root.value, null_space(matrix, root))


def _map_on_executors(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to each item on the executors. Results are pickled because they can overflow Spark's types."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield pa.record_batch(
                    {"id": [index], "result": [pickle.dumps(func(items[index]))]}
                )

    results = (
        spark.range(len(items))
        .mapInArrow(compute, "id long, result binary")
        .toArrow()
        .sort_by("id")
    )
    return [pickle.loads(result) for result in results["result"].to_pylist()]


def _select_prime_moduli(bound: int) -> list[int]:
    """Return enough of the largest primes below `_PRIME_LIMIT` for their product to exceed `bound`."""
    divisors = np.arange(3, math.isqrt(_PRIME_LIMIT) + 1, 2)
    primes, candidate = [], _PRIME_LIMIT - 1
    while bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            bound //= candidate
        candidate -= 2
    return primes


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero the entries below the subdiagonal in place, using similarity transforms to preserve the eigenvalues."""
    for row in range(1, len(matrix) - 1):
        if not len(nonzero := np.flatnonzero(matrix[row:, row - 1])):
            continue
        swap = [row, row + nonzero[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[row + 1 :, row - 1]
            * pow(int(matrix[row, row - 1]), -1, prime)
            % prime
        )
        matrix[row + 1 :] = (matrix[row + 1 :] - np.outer(factors, matrix[row])) % prime
        matrix[:, row] = (
            matrix[:, row] + (matrix[:, row + 1 :] * factors % prime).sum(axis=1)
        ) % prime
    return matrix


def _scaled(coefficients: Sequence[int], point: Fraction) -> list[int]:
    """Return coefficients, leading term first, with the roots scaled by the point's denominator (a power of two)."""
    bits = point.denominator.bit_length() - 1
    return [value << bits * power for power, value in enumerate(reversed(coefficients))]


def _evaluate_scaled_polynomial(coefficients: Sequence[int], point: Fraction) -> int:
    """Evaluate the polynomial at `point`, up to a positive scale factor."""
    value, numerator = 0, point.numerator
    for coefficient in _scaled(coefficients, point):
        value = value * numerator + coefficient
    return value


def _count_roots_above(coefficients: Sequence[int], point: Fraction) -> int:
    """Count the roots above `point` as the sign changes in the coefficients after a Taylor shift to that point."""
    shifted = _scaled(coefficients, point)
    numerator = point.numerator
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * numerator
    return sum(
        left != right
        for left, right in pairwise(value > 0 for value in shifted if value)
    )


def _build_lu_solver(
    matrix: np.ndarray, epsilon: Decimal
) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a nearly singular matrix in place, replacing zero pivots with `epsilon`, and return a solver."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix)):
        swap = [k, k + np.abs(matrix[k:, k]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[k, k] = matrix[k, k] or epsilon
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        rhs = rhs[permutation]
        for k in range(1, len(matrix)):
            rhs[k] -= matrix[k, :k] @ rhs[:k]
        for k in reversed(range(len(matrix))):
            rhs[k] /= matrix[k, k]
            rhs[:k] -= np.outer(matrix[:k, k], rhs[k])
        return rhs

    return solve
