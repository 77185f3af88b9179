"""Embedding whitening against a plain numpy version, on small vectors that are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm.whitening import complete, fixed_point, refine_axes, whiten


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>, component string").repartition(3)


def test_equals_a_plain_version_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 10**9
    x[7] = x[8]  # a repeated vector
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [1, 2], "x"), (903, [], "x")]
    got = whiten(_frame(spark, [(i, v.tolist(), "x") for i, v in enumerate(x)] + odd), components=4).collect()
    assert len(got) == 300 * 4 and {r["vec_id"] for r in got} == set(range(300))

    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / len(x))
    sums = [sum(int(v) for v in column) for column in x.T]
    for r in got:
        k = -r["component"]
        expected = z[r["vec_id"]] @ axes[:, k] / np.sqrt(values[k])
        assert abs(abs(r["whitened"]) - abs(expected)) < 1e-9
        assert r["deviation"] == sum((300 * int(v) - s) ** 2 for v, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(values[k] / values.sum()) and r["n"] == 300 and r["identity_error"] < 1e-12
    table = np.zeros((300, 4))
    for r in got:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
    assert np.abs(table.T @ table / 300 - np.eye(4)).max() < 1e-12


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [i, 2 * i, 5], "x") for i in range(10)] + [(None, [3, 6, 5], "x")]
    got = whiten(_frame(spark, rows)).collect()
    assert {r["component"] for r in got} == {1} and len(got) == 11 and sum(r["vec_id"] is None for r in got) == 1
    assert whiten(_frame(spark, [(1, [4, 4], "x"), (2, [4, 4], "x")])).count() == 0
    assert whiten(_frame(spark, [(1, None, "x")]).where("false")).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    got = whiten(_frame(spark, [(1, [0], "x"), (2, [2**40], "x")])).collect()
    assert [r["deviation"] for r in got] == [None, None]


@pytest.mark.parametrize("values", [np.arange(1.0, 41) ** 2, np.r_[np.full(15, 5.0), 5 + 1e-9 * np.arange(10), np.arange(15.0)], np.ones(40)])
def test_axes_beat_double_precision(values):
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, x = refine_axes(a)
    assert np.abs(a @ x - x * found).max() < 1e-14 * np.abs(values).max() * 10
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-15
    assert (np.diff(found) <= 0).all()


def test_incomplete_vectors(spark):
    rows = [([0.5, -0.26],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(complete(df["v"])).collect()] == [True, False, False, False, False]
    assert df.limit(1).select(fixed_point(df["v"], 4)).first()[0] == [2, -2]
