"""Eigenvalues and eigenvectors of an integer matrix from its exact characteristic polynomial.

The matrix is symmetric and has no negative eigenvalue, like every scatter matrix.  Its
polynomial is found modulo many primes by reduction to Hessenberg form and put together
from the remainders.  All its roots are real, so the number of sign changes in its
coefficients is the number of positive ones.  Counting them for shifted polynomials
isolates every root, with no rounding.  Eigenvectors come from inverse iteration in fixed
point, with as many bits as the spacing of the roots needs.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import comb, isqrt

import numpy as np

#: Remainders stay below this, so that products fit in 64 bits.
_TOP = 1 << 31


def primes_below(top: int = _TOP) -> Iterable[int]:
    """Primes from ``top`` downwards."""
    small = [n for n in range(3, 1 << 16, 2) if all(n % d for d in range(3, int(n ** 0.5) + 1, 2))]
    small = np.array(small, np.int64)
    for n in range(top - 1, 1 << 16, -2):
        if (n % small).all():
            yield n


def primes_for(trace: int, size: int) -> list[int]:
    """Enough primes to tell the coefficients of such a matrix's polynomial apart.

    A coefficient is a sum of products of ``k`` eigenvalues, largest if all are equal.
    """
    bits = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1)).bit_length() + 1
    found = []
    for prime in primes_below():
        found.append(prime)
        bits -= prime.bit_length() - 1
        if bits <= 0:
            return found
    raise ValueError("the matrix is too large for primes of 31 bits")


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime, the constant one first."""
    h = np.array([[value % prime for value in row] for row in matrix], np.int64)
    size = len(h)
    for column in range(size - 2):
        pivots = np.flatnonzero(h[column + 1:, column])
        if len(pivots) == 0:
            continue
        row, pivot = column + 1, column + 1 + int(pivots[0])
        if pivot != row:
            h[[row, pivot]] = h[[pivot, row]]
            h[:, [row, pivot]] = h[:, [pivot, row]]
        factors = h[row + 1:, column] * pow(int(h[row, column]), -1, prime) % prime
        h[row + 1:] = (h[row + 1:] - factors[:, None] * h[row] % prime) % prime
        h[:, row] = (h[:, row] + (h[:, row + 1:] * factors % prime).sum(axis=1)) % prime
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, size + 1):
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - int(h[k - 1, k - 1]) * polynomials[k - 1]) % prime
        below = 1
        for i in range(1, k):
            below = below * int(h[k - i, k - i - 1]) % prime
            if below == 0:
                break
            polynomials[k] = (polynomials[k] - below * int(h[k - i - 1, k - 1]) % prime * polynomials[k - i - 1]) % prime
    return [int(value) for value in polynomials[size]]


def from_remainders(remainders: list[tuple[int, list[int]]]) -> list[int]:
    """The coefficients, of either sign, that leave these remainders: pairs of a prime and what is left modulo it."""
    whole = 1
    for prime, _ in remainders:
        whole *= prime
    weights = [whole // prime * pow(whole // prime, -1, prime) for prime, _ in remainders]
    found = [sum(w * left[k] for w, (_, left) in zip(weights, remainders)) % whole for k in range(len(remainders[0][1]))]
    return [value - whole if 2 * value > whole else value for value in found]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed a whole number, of a polynomial with real roots only."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, start - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[int]:
    """The ``count`` largest positive roots from the largest down, each times ``2 ** bits`` and rounded down.

    Roots are counted with multiplicity; fewer come back if fewer are positive.
    """
    size = len(polynomial) - 1
    scaled = [value << bits * (size - i) for i, value in enumerate(polynomial)]
    found: list[int] = []

    def sign(point: int) -> int:
        value = 0
        for coefficient in reversed(scaled):
            value = value * point + coefficient
        return (value > 0) - (value < 0)

    def search(low: int, high: int, above_low: int, above_high: int) -> None:
        """Roots above ``low`` and up to ``high``, of which ``above_low - above_high`` exist."""
        if len(found) >= count or above_low == above_high:
            return
        if high - low == 1:
            # a root at high itself counts as rounded down to it
            found.extend([low if sign(high) else high] * (above_low - above_high))
            return
        if above_low - above_high == 1 and sign(high):
            upper = sign(high)
            while high - low > 1:
                middle = (low + high) // 2
                here = sign(middle)
                if here == 0:
                    low, high = middle, middle + 1
                    break
                low, high = (low, middle) if here == upper else (middle, high)
            found.append(low)
            return
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        search(middle, high, above, above_high)
        search(low, middle, above_low, above)

    # no root exceeds the sum of all
    search(0, max(1, -scaled[-2]) + 1, roots_above(scaled, 0), 0)
    return found[:count]


def _solve(rows: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Solve a system of fixed-point numbers with ``bits`` bits behind the point, by elimination with row exchanges."""
    rows, right, size = rows.copy(), right.copy(), len(rows)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, best]], right[[k, best]] = rows[[best, k]], right[[best, k]]
        if rows[k, k] == 0:
            rows[k, k] = 1
        factors = (rows[k + 1:, k] << bits) // rows[k, k]
        rows[k + 1:, k:] -= (factors[:, None] * rows[k, k:]) >> bits
        right[k + 1:] -= (factors * right[k]) >> bits
    for k in reversed(range(size)):
        right[k] = ((right[k] - ((rows[k, k + 1:] * right[k + 1:]).sum() >> bits)) << bits) // rows[k, k]
    return right


def unit_vectors(matrix: list[list[int]], roots: list[int], bits: int) -> np.ndarray:
    """One unit eigenvector a row for each root, given times ``2 ** bits``; they are orthogonal even if roots are equal."""
    size = len(matrix)
    exact = np.array([[value << bits for value in row] for row in matrix], object)
    one, found = 1 << bits, []

    def apart(vector: np.ndarray) -> np.ndarray:
        for other in found:
            vector = vector - ((other * ((other * vector).sum() >> bits)) >> bits)
        return (vector << bits) // max(1, isqrt(int((vector * vector).sum())))

    for number, root in enumerate(roots):
        rows = exact.copy()
        rows[np.arange(size), np.arange(size)] -= root
        # any start will do that no eigenvector is likely to be orthogonal to
        vector = np.array([one + (i * i * 7919 + number * 104729) % 1009 * (one >> 10) for i in range(size)], object)
        for _ in range(2):
            vector = apart(_solve(rows, apart(vector), bits))
        found.append(vector)
    return np.array([[int(value) / one for value in vector] for vector in found], np.float64).reshape(len(roots), size)
