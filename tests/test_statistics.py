"""Distributed exact quantiles and box statistics against NumPy on generated values."""

from __future__ import annotations

import numpy as np
import pytest

from textlens.operators.stats import box_stats, exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 1000), ("d", 5000)):
        vals = rng.integers(0, 40, n).astype(float) if g == "d" else rng.normal(size=n)
        rows += [(g, float(v)) for v in vals]
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["q_0"], r["q_1"], r["q_2"]) for r in exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    for g in "abcd":
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.75])  # linear interpolation, position 1 + p(n-1)
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1:], want, rtol=0, atol=1e-12)


def test_exact_quantiles_with_huge_range_and_repeats(spark):
    vals = [0.0] * 3000 + [1.0, 2.0, 9.0e18, -9.0e18] + [5.0] * 10
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = exact_quantiles(df, [], "v", (0.1, 0.5, 0.999)).first()
    assert np.allclose([r["q_0"], r["q_1"], r["q_2"]], np.quantile(vals, [0.1, 0.5, 0.999]))


def test_box_stats(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=200)) + [8.0, -9.0]
    df = spark.createDataFrame([("x", 1, float(v)) for v in vals], "label string, topic int, gamma double")
    r = box_stats(df, ["label", "topic"], "gamma").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    arr = np.array(vals)
    lower = arr[arr >= q1 - 1.5 * iqr].min()
    upper = arr[arr <= q3 + 1.5 * iqr].max()
    assert r["n"] == len(vals)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert (r["lower"], r["upper"]) == pytest.approx((lower, upper))
    assert r["outliers"] == int(((arr < lower) | (arr > upper)).sum())
