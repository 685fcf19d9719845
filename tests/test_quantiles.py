"""The distributed exact percentiles equal a brute-force sort of the same values."""

from __future__ import annotations

import math
import random

import pytest

from listinglens.operators.quantiles import (
    CONTINUOUS,
    DISCRETE,
    Quantile,
    approx_quantiles,
    continuous_position,
    discrete_rank,
    exact_quantiles,
)


def brute(values, p, method):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    if n == 0:
        return None
    if method == DISCRETE:
        return xs[discrete_rank(p, n) - 1]
    k1, k2, w = continuous_position(p, n)
    return xs[k1 - 1] + w * (xs[k2 - 1] - xs[k1 - 1])


def _frame(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.repartition(partitions)


SPECS = [
    Quantile("d01", "x", 0.01),
    Quantile("d50", "x", 0.5),
    Quantile("d99", "x", 0.99),
    Quantile("c01", "x", 0.01, CONTINUOUS),
    Quantile("c99", "x", 0.99, CONTINUOUS),
    Quantile("d00", "x", 0.0),
    Quantile("d100", "x", 1.0),
]


@pytest.mark.parametrize("n", [1, 2, 99, 100, 101, 300, 1000])
def test_small_columns(spark, n):
    rng = random.Random(n)
    values = [round(rng.uniform(0, 50), 1) for _ in range(n)] + [None] * 3
    got = exact_quantiles(_frame(spark, values, 3), SPECS)
    for q in SPECS:
        assert got[q.name] == pytest.approx(brute(values, q.p, q.method), abs=0, rel=1e-12), q


@pytest.mark.parametrize("partitions", [1, 7])
def test_nearly_unique_column(spark, partitions):
    rng = random.Random(7)
    values = [rng.lognormvariate(11, 0.6) for _ in range(20_000)] + [None] * 10
    values += values[:500]  # repeated values
    got = exact_quantiles(_frame(spark, values, partitions), SPECS)
    for q in SPECS:
        assert got[q.name] == brute(values, q.p, q.method), q


def test_outliers_do_not_hide_the_other_values(spark):
    values = [1.0 + i * 1e-9 for i in range(3000)] + [1e300, -1e300, 5e17, float("inf"), float("-inf")]
    specs = [q for q in SPECS if q.method == DISCRETE]
    got = exact_quantiles(_frame(spark, values, 3), specs)
    for q in specs:
        assert got[q.name] == brute(values, q.p, q.method), q


def test_heavy_ties(spark):
    values = [2.0] * 5000 + [3.0] * 30 + [1.0] * 40 + [float(i) for i in range(100)]
    got = exact_quantiles(_frame(spark, values, 4), SPECS)
    for q in SPECS:
        assert got[q.name] == brute(values, q.p, q.method), q


def test_integer_columns_keep_their_type(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(1000)], "r int")
    got = exact_quantiles(df, [Quantile("m", "r", 0.5)])
    assert got == {"m": 3} and isinstance(got["m"], int)


def test_does_not_depend_on_row_order(spark):
    rng = random.Random(3)
    values = [rng.random() for _ in range(5000)]
    a = exact_quantiles(_frame(spark, values, 1), SPECS)
    b = exact_quantiles(_frame(spark, list(reversed(values)), 5), SPECS)
    assert a == b


def test_approx_is_within_the_stated_rank_error(spark):
    rng = random.Random(11)
    values = [rng.gauss(0, 1) for _ in range(30_000)]
    got = approx_quantiles(_frame(spark, values, 4), [Quantile("a", "x", 0.99), Quantile("b", "x", 0.01)])
    xs = sorted(values)
    n = len(xs)
    for name, p in (("a", 0.99), ("b", 0.01)):
        v = got[name]
        r = math.ceil(p * n)
        below = sum(1 for x in xs if x < v)
        at_most = sum(1 for x in xs if x <= v)
        assert v in set(xs)
        assert below < r + 0.001 * n and at_most >= r - 0.001 * n


def test_large_integers_that_are_equal_as_doubles(spark):
    values = [2**60 + i % 50 for i in range(120)] + [-(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    for rows in (df, df.where("x BETWEEN 1 AND 2000000000000000000")):
        held = sorted(row["x"] for row in rows.collect())
        found = exact_quantiles(rows, [Quantile("mid", "x", 0.5), Quantile("top", "x", 0.99)])
        assert [found["mid"], found["top"]] == [held[discrete_rank(p, len(held)) - 1] for p in (0.5, 0.99)]


def test_two_passes_are_enough_despite_outliers(spark, monkeypatch):
    rng = random.Random(5)
    values = [rng.lognormvariate(11, 0.6) for _ in range(30_000)] + [1e12, -1e9, 0.0]
    df = _frame(spark, values, 4)
    passes, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda frame: passes.append(frame) or collect(frame))
    got = exact_quantiles(df, SPECS)
    assert len(passes) == 2
    for q in SPECS:
        assert got[q.name] == brute(values, q.p, q.method), q


def test_values_beyond_the_ranges_by_size_and_nan(spark):
    values = [s * 10.0**e for e in range(-320, 309, 7) for s in (-1, 1)] + [0.0, float("inf"), float("-inf")]
    specs = [Quantile(f"p{i}", "x", i / 20) for i in range(21)]
    got = exact_quantiles(_frame(spark, values, 3), specs)
    assert got == {q.name: brute(values, q.p, DISCRETE) for q in specs}
    with_nan = exact_quantiles(_frame(spark, values + [float("nan")] * len(values), 3), [Quantile("half", "x", 0.5), Quantile("last", "x", 1.0)])
    assert with_nan["half"] == float("inf") and math.isnan(with_nan["last"])


def test_several_columns_with_nulls_and_other_types(spark):
    rows = [(i % 5 if i % 3 else None, i * 0.5 if i % 4 else None, 2**60 + i, None) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b double, c bigint, d double")
    got = exact_quantiles(df, [Quantile(c, c, 0.3) for c in "abcd"])
    assert got == {c: brute([row[k] for row in rows], 0.3, DISCRETE) for k, c in enumerate("abcd")}
