"""Local-level Kalman smoother as fixed integer weights.

With unit variances and the initial mean set to the newest observation, the
smoothed series x of observations s_0..s_{n-1} (newest first) minimises

    (x_0 - s_0)^2 + sum_w (s_w - x_w)^2 + sum_{w>=1} (x_w - x_{w-1})^2.

Its gradient gives a tridiagonal system A x = B s with A = tridiag(-1, 3, -1)
except A[n-1][n-1] = 2, and B = diag(2, 1, ..., 1). Neither depends on the
data, so x = adj(A) B s / det(A) for every series. The integer matrix and
determinant are solved once on the driver with exact fractions; on the
executors each smoothed week is one integer dot product and one division,
which keeps the whole smoother inside whole-stage code generation and makes
results exact and engine-independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _system(n: int) -> tuple[list[list[Fraction]], list[Fraction]]:
    a = [[Fraction(0)] * n for _ in range(n)]
    for i in range(n):
        a[i][i] = Fraction(3 if i < n - 1 else 2)
        if i > 0:
            a[i][i - 1] = Fraction(-1)
        if i < n - 1:
            a[i][i + 1] = Fraction(-1)
    b = [Fraction(2 if i == 0 else 1) for i in range(n)]
    return a, b


@lru_cache(maxsize=None)
def smoother_numerators(n: int) -> tuple[tuple[tuple[int, ...], ...], int]:
    """Integer matrix N and divisor D with x_i = sum_j N[i][j] s_j / D."""
    a, b = _system(n)
    inv = [[Fraction(int(i == j)) for j in range(n)] for i in range(n)]
    m = [row[:] for row in a]
    det = Fraction(1)
    for col in range(n):
        pivot = m[col][col]
        det *= pivot
        for j in range(n):
            m[col][j] /= pivot
            inv[col][j] /= pivot
        for r in range(n):
            if r != col and m[r][col] != 0:
                f = m[r][col]
                for j in range(n):
                    m[r][j] -= f * m[col][j]
                    inv[r][j] -= f * inv[col][j]
    rows = []
    for i in range(n):
        row = []
        for j in range(n):
            v = inv[i][j] * b[j] * det
            assert v.denominator == 1
            row.append(int(v))
        rows.append(tuple(row))
    return tuple(rows), int(det)


def _dot(coefs: Sequence[int], series: Sequence[Column]) -> Column:
    terms = [F.lit(c) * s for c, s in zip(coefs, series) if c != 0]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def smoothed_week(series: Sequence[Column], week: int) -> Column:
    """Smoothed value of one week of a newest-first BIGINT series."""
    num, det = smoother_numerators(len(series))
    return _dot(num[week], series).cast("double") / F.lit(float(det))


@lru_cache(maxsize=None)
def level_coefficients(n: int, offset: int, weights: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Integer weights c_j on raw weeks with sum_i w_i x_{offset+i} = sum_j c_j s_j / D."""
    num, det = smoother_numerators(n)
    coefs = tuple(
        sum(w * num[offset + i][j] for i, w in enumerate(weights)) for j in range(n)
    )
    return coefs, det


def decayed_level(series: Sequence[Column], offset: int, weights: tuple[int, ...], divisor: int) -> Column:
    """Recency-weighted mean of smoothed weeks offset..offset+len(weights)-1.

    The numerator is an exact integer, divided once by divisor * det.
    """
    coefs, det = level_coefficients(len(series), offset, tuple(weights))
    return _dot(coefs, series).cast("double") / F.lit(float(divisor * det))
