"""The integer-weight smoother equals a direct least-squares solve."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlens.functions.smoother import decayed_level, level_coefficients, smoothed_week, smoother_numerators


def solve(s: np.ndarray) -> np.ndarray:
    """Minimise (x0-s0)^2 + sum (s_w-x_w)^2 + sum (x_w-x_{w-1})^2 by stacked least squares."""
    n = len(s)
    rows, rhs = [], []
    e0 = np.zeros(n)
    e0[0] = 1
    rows.append(e0)
    rhs.append(s[0])
    for w in range(n):
        e = np.zeros(n)
        e[w] = 1
        rows.append(e)
        rhs.append(s[w])
    for w in range(1, n):
        e = np.zeros(n)
        e[w], e[w - 1] = 1, -1
        rows.append(e)
        rhs.append(0.0)
    x, *_ = np.linalg.lstsq(np.array(rows), np.array(rhs, dtype=float), rcond=None)
    return x


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=200_000), min_size=15, max_size=15))
def test_weights_match_least_squares(series):
    num, det = smoother_numerators(15)
    s = np.array(series, dtype=float)
    exact = np.array([sum(c * v for c, v in zip(row, series)) / det for row in num])
    assert np.allclose(exact, solve(s), rtol=1e-9, atol=1e-6)


def test_short_series():
    for n in (1, 2, 3, 8):
        num, det = smoother_numerators(n)
        s = np.arange(1, n + 1, dtype=float) ** 2
        exact = np.array([sum(c * v for c, v in zip(row, s)) / det for row in num])
        assert np.allclose(exact, solve(s))


def test_level_coefficients_sum_weights():
    weights = (13, 7, 6, 5, 4, 3, 2, 1)
    coefs, det = level_coefficients(15, 0, weights)
    # A constant series smooths to itself, so its level is sum(weights) * c.
    assert sum(coefs) == sum(weights) * det


def test_spark_columns(spark):
    rows = [
        ("a", [3, 0, 0, 5, 1, 0, 0, 0, 2, 9, 0, 0, 0, 1, 4]),
        ("b", [0] * 15),
        ("c", [200_000] + [0] * 14),
    ]
    df = spark.createDataFrame(rows, "sku string, s array<bigint>")
    series = [F.col("s")[w] for w in range(15)]
    weights = (13, 7, 6, 5, 4, 3, 2, 1)
    out = df.select(
        "sku",
        *[smoothed_week(series, w).alias(f"x{w}") for w in range(15)],
        decayed_level(series, 0, weights, sum(weights)).alias("level"),
    ).collect()
    for r in out:
        s = np.array(dict(rows)[r["sku"]], dtype=float)
        x = solve(s)
        assert np.allclose([r[f"x{w}"] for w in range(15)], x, atol=1e-6)
        assert r["level"] == pytest.approx(float(np.dot(weights, x[:8]) / sum(weights)), abs=1e-6)


def test_null_series_gives_null(spark):
    df = spark.createDataFrame([("a", None)], "sku string, s array<bigint>")
    series = [F.col("s")[w] for w in range(15)]
    assert df.select(smoothed_week(series, 0).alias("x")).first()["x"] is None
