"""Eigenvalues and eigenvectors of a symmetric integer matrix by way of its exact characteristic polynomial.

The matrix must have no negative eigenvalue, like a scatter matrix. The work grows with about the fourth power of
its width, so it suits up to a few hundred dimensions.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator
from itertools import pairwise
from math import prod

import numpy as np

# Bits after the point of an eigenvalue, and decimal digits while solving for its eigenvector.
FRACTION_BITS, DIGITS = 80, 60


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that leave no doubt below 2^31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(x in (1, n - 1) or any(pow(x, 2 ** k, n) == n - 1 for k in range(1, twos))
               for x in (pow(base, odd, n) for base in (2, 3, 5, 7)))


def _primes() -> Iterator[int]:
    return (n for n in range(2 ** 31 - 1, 2 ** 30, -2) if _is_prime(n))


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The inverse of each value by its own prime; 0 for 0."""
    return np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(values, primes)], np.int64)


def _polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial by every prime, lowest power first, after reduction to Hessenberg form."""
    d, each, p = len(matrix), np.arange(len(primes)), primes[:, None, None]
    h = np.array([[[v % q for v in row] for row in matrix.tolist()] for q in primes.tolist()], np.int64)
    for m in range(1, d - 1):
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[each, pivot], h[each, m] = h[each, m], h[each, pivot]
        h[each, :, pivot], h[each, :, m] = h[each, :, m], h[each, :, pivot]
        factor = h[:, m + 1:, m - 1] * _inverses(h[:, m, m - 1], primes)[:, None] % p[:, 0]
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m, None, :] % p) % p
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None, :] % p).sum(axis=2)) % p[:, 0]
    found = np.zeros((d + 1, len(primes), d + 1), np.int64)  # of the leading blocks, by their width
    found[0, :, 0] = 1
    for k in range(d):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] -= h[:, k, k, None] * found[k] % p[:, 0]
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            found[k + 1] -= (h[:, i, k] * below % primes)[:, None] * found[i] % p[:, 0]
        found[k + 1] %= p[:, 0]
    return found[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """The exact coefficients, lowest power first, put together from enough primes by Chinese remainders."""
    d = len(matrix)
    # no coefficient exceeds the product of all (1 + eigenvalue)
    bound = 2 * (2 + int(np.trace(matrix)) // max(d, 1)) ** d
    primes, size = [], 1
    for prime in _primes():
        if size > bound:
            break
        primes.append(prime)
        size *= prime
    residues = _polynomials(matrix, np.array(primes, np.int64))
    shares = [size // p * pow(size // p, -1, p) for p in primes]
    found = [sum(int(r) * share for r, share in zip(column, shares)) % size for column in residues.T]
    return [c - size if c > size // 2 else c for c in found]


def _roots_above(poly: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes of the polynomial moved there, as all its roots are real."""
    moved = list(poly)
    for start in range(len(moved) - 1):
        for i in range(len(moved) - 2, start - 1, -1):
            moved[i] += at * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in pairwise(signs))


def _isolate(poly: list[int], low: int, high: int, above: int, inside: int, most: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(low, high]`` with a single root or of width 1, and their roots, from the largest down.

    ``above`` roots exceed ``high`` and ``inside`` lie in the interval; those after the first ``most`` don't matter.
    """
    if not inside or above >= most:
        return
    if inside == 1 or high - low == 1:
        yield low, high, inside
        return
    middle = (low + high) // 2
    upper = _roots_above(poly, middle) - above
    yield from _isolate(poly, middle, high, above, upper, most)
    yield from _isolate(poly, low, middle, above + upper, inside - upper, most)


def _refine(poly: list[int], low: int, high: int) -> int:
    """The single root in ``(low, high]``, rounded up, by Newton steps that stay within bounds of opposite sign."""
    def value(x: int) -> tuple[int, int]:
        v = slope = 0
        for c in reversed(poly):
            slope = slope * x + v
            v = v * x + c
        return v, slope

    v, slope = value(high)
    if v == 0:
        return high
    positive, x = v > 0, high
    while high - low > 1:
        step = x - v // slope if slope else low
        # a step that leaves the bounds, or lands on one, gives way to halving
        x = step if low < step < high else (low + high) // 2
        v, slope = value(x)
        if v == 0:
            return x
        if (v > 0) == positive:
            high = x
            # steps come from above and never pass the root, so look at its other side
            if high - low > 1 and (value(high - 1)[0] > 0) != positive:
                return high
        else:
            low = x
    return high


def eigenvalues(poly: list[int], most: int) -> list[decimal.Decimal]:
    """The ``most`` largest positive roots, with repeats, in falling order."""
    d = len(poly) - 1
    fine = [c << FRACTION_BITS * (d - k) for k, c in enumerate(poly)]  # its roots are larger by 2^FRACTION_BITS
    high = 1 << max(abs(poly[d - 1]).bit_length(), 1)  # beyond the sum of all roots
    found: list[int] = []
    for low, high, inside in _isolate(poly, 0, high, 0, _roots_above(poly, 0), most):
        low, high = low << FRACTION_BITS, high << FRACTION_BITS
        for a, b, n in [(low, high, 1)] if inside == 1 else _isolate(fine, low, high, 0, inside, inside):
            found += [_refine(fine, a, b) if n == 1 else b] * n
    with decimal.localcontext(prec=DIGITS):
        return [decimal.Decimal(root) / (1 << FRACTION_BITS) for root in found[:most]]


def _solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves linear systems with ``matrix`` by elimination with row swaps; a zero pivot counts as a tiny one."""
    m, swaps, d = matrix.copy(), [], len(matrix)
    tiny = decimal.Decimal(1).scaleb(-DIGITS // 2)
    for k in range(d):
        best = k + max(range(d - k), key=lambda i: abs(m[k + i, k]))
        m[[k, best]] = m[[best, k]]
        swaps.append(best)
        m[k, k] = m[k, k] or tiny
        m[k + 1:, k] = m[k + 1:, k] / m[k, k]
        m[k + 1:, k + 1:] -= m[k + 1:, k, None] * m[k, k + 1:]

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for k in range(d):  # all swaps first, as the factors were swapped along with the rows
            x[[k, swaps[k]]] = x[[swaps[k], k]]
        for k in range(d):
            x[k + 1:] -= m[k + 1:, k] * x[k]
        for k in range(d - 1, -1, -1):
            x[k] = x[k] / m[k, k]
            x[:k] -= m[:k, k] * x[k]
        return x
    return solve


def eigenvectors(matrix: np.ndarray, values: list[decimal.Decimal]) -> np.ndarray:
    """A unit vector from the null space of ``matrix - value`` for every value, one per column.

    Two steps of inverse iteration find it. Repeated values get vectors at right angles to each other. The largest
    entry is positive.
    """
    d, found = len(matrix), []
    with decimal.localcontext(prec=DIGITS):
        exact = np.array([[decimal.Decimal(v) for v in row] for row in matrix.tolist()], object)
        last = solve = None
        for number, value in enumerate(values):
            if value != last:
                moved = exact.copy()
                moved[np.diag_indices(d)] -= value
                solve, last = _solver(moved), value
            # any start will do that is not at right angles to the answer
            x = np.array([decimal.Decimal((i * 7919 + number * 104_729) % 1009 + 1) for i in range(d)], object)
            for _ in range(2):
                x = solve(x)
                for other in found:
                    x = x - other * (other @ x)
                x = x / (x @ x).sqrt()
            found.append(x if x[np.argmax(np.abs(x))] > 0 else -x)
    return np.array(found, float).T.reshape(d, len(values))
