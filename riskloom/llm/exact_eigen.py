"""Eigenvalues and eigenvectors of symmetric integer matrices from the exact characteristic polynomial.

The polynomial is worked out modulo many primes (a Hessenberg form gives it in
cubic time) and put together by Chinese remaindering. Its roots are all real,
so Descartes' rule of signs counts them exactly, repeated ones included, and
isolates each. Eigenvectors come from inverse iteration in fixed-point
arithmetic. The size of the work depends on the matrix's side only.
"""

from __future__ import annotations

from math import comb, isqrt

import numpy as np

#: Roots are found to so many binary places; eigenvectors are solved with twice as many.
PLACES = 96


def is_prime(n: int) -> bool:
    """Whether ``n`` below 3.2 billion is a prime (Miller-Rabin, exact for these bases)."""
    if n < 2 or any(n % q == 0 for q in (2, 3, 5, 7)):
        return n in (2, 3, 5, 7)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << i, n) == n - 1 for i in range(twos)) for a in (2, 3, 5, 7))


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes whose product exceeds twice any coefficient of the characteristic polynomial of a positive semidefinite matrix."""
    side = len(matrix)
    mean = sum(matrix[i][i] for i in range(side)) // max(side, 1) + 1
    bound = 2 * max(comb(side, k) * mean**k for k in range(side + 1)) + 1
    found, product, candidate = [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def hessenberg(h: np.ndarray, p: int) -> np.ndarray:
    """A matrix similar to ``h`` modulo ``p`` that is zero below its first subdiagonal."""
    h = h.copy()
    for k in range(len(h) - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    return h


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients, constant first, of the characteristic polynomial modulo the prime ``p`` (below 2 ** 31)."""
    side = len(matrix)
    h = hessenberg(np.array([[x % p for x in row] for row in matrix], np.int64).reshape(side, side), p)
    found = np.zeros((side + 1, side + 1), np.int64)  # of the leading blocks of every size
    found[0, 0] = 1
    for k in range(side):
        found[k + 1, 1:] = found[k, :-1]
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(axis=0)) % p
    return found[side].tolist()


def combine(remainders: dict[int, list[int]]) -> list[int]:
    """The coefficients, of either sign, with these ``remainders`` modulo each prime."""
    product = 1
    for p in remainders:
        product *= p
    total = [0] * len(next(iter(remainders.values())))
    for p, values in remainders.items():
        rest = product // p
        unit = rest * pow(rest, -1, p)
        total = [t + v * unit for t, v in zip(total, values)]
    return [t - product if t > product // 2 else t for t in (t % product for t in total)]


def roots_above(polynomial: list[int], at: int) -> int:
    """Roots greater than ``at``, repeated ones counted, of a polynomial whose roots are all real.

    They are the sign changes between the coefficients once ``at`` is moved to 0.
    """
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int, places: int = PLACES) -> list[int]:
    """The ``wanted`` largest positive roots, falling, repeated ones listed repeatedly; in units of ``2 ** -places``.

    Fewer if there are fewer. All roots must be real and none negative.
    """
    degree = len(polynomial) - 1
    positive = degree - next(i for i, c in enumerate(polynomial) if c)
    fine = [c << places * (degree - i) for i, c in enumerate(polynomial)]  # the roots times 2 ** places
    found: list[int] = []
    counted: dict[int, int] = {0: positive, -fine[degree - 1] if degree else 0: 0}  # no root exceeds their sum
    for k in range(1, min(wanted, positive) + 1):
        low = max(x for x, n in counted.items() if n >= k)
        high = min(x for x, n in counted.items() if n < k)
        while high - low > 1:
            middle = (low + high) // 2
            if counted[low] == k and counted[high] == k - 1:  # a single root: its sign tells the side
                value = 0
                for c in reversed(fine):
                    value = value * middle + c
                counted[middle] = k if (value < 0) == (k % 2 == 1) and value else k - 1
            else:
                counted[middle] = roots_above(fine, middle)
            low, high = (middle, high) if counted[middle] >= k else (low, middle)
        found.append(high)
    return found


def eigenvectors(matrix: list[list[int]], values: list[int], places: int = PLACES) -> np.ndarray:
    """A unit eigenvector per eigenvalue (in units of ``2 ** -places``), at right angles to each other, one per row.

    The largest entry of each is positive.
    """
    side, fine = len(matrix), 2 * places
    whole = np.array(matrix, dtype=object).reshape(side, side)
    draw = np.random.default_rng(1)
    found: list[np.ndarray] = []
    for value in values:
        # elimination of (matrix - value), with its steps kept to be applied to each right-hand side
        a = whole << fine
        a[np.arange(side), np.arange(side)] -= value << (fine - places)
        order, steps = np.arange(side), []
        for k in range(side):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if not a[k, k]:
                a[k, k] = 1
            factors = (a[k + 1 :, k] << fine) // a[k, k]
            a[k + 1 :, k:] -= (factors[:, None] * a[k, k:]) >> fine
            steps.append((pivot, factors))
        vector = np.array([int(x) << fine for x in draw.integers(1, 1000, side)], dtype=object)
        for _ in range(3):
            for k, (pivot, factors) in enumerate(steps):
                vector[[k, pivot]] = vector[[pivot, k]]
                vector[k + 1 :] -= (factors * vector[k]) >> fine
            for k in range(side - 1, -1, -1):
                vector[k] = ((vector[k] << fine) - (a[k, k + 1 :] * vector[k + 1 :]).sum()) // a[k, k]
            vector = _unit(vector, fine)
            for other in found:
                vector = vector - ((other * ((other * vector).sum() >> fine)) >> fine)
            vector = _unit(vector, fine)
        found.append(vector * (1 if vector[int(np.argmax(np.abs(vector)))] > 0 else -1))
    return np.array([[float(x / 2**fine) for x in v] for v in found]).reshape(len(values), side)


def _unit(vector: np.ndarray, fine: int) -> np.ndarray:
    return (vector << fine) // max(1, isqrt(int((vector * vector).sum())))
