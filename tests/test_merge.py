"""Merge operators: latest row per key, upserts, change feed, Type 2 history, surrogate keys."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.keys import assign_surrogate_keys, version_key
from tessera.operators.merge import change_counts, change_feed, latest_per_key, upsert, upsert_partial, version_history


def test_latest_and_first_rows_with_null_lowest(spark):
    rows = [(1, 3, None, "a"), (1, 3, 5, "b"), (1, 2, 9, "c"), (2, None, None, "x"), (2, None, 1, "y")]
    df = spark.createDataFrame(rows, "k int, t int, m int, v string")
    out = {r.k: r for r in latest_per_key(df, ["k"], ["t", "m"], ["v"], ["m"]).collect()}
    assert out[1].v == "b"  # greatest t, then the non-NULL m beats NULL
    assert out[1].m == 9  # first row: t = 2
    assert out[2].v == "y"


def test_upsert_is_idempotent_and_order_free(spark):
    target = spark.createDataFrame([(1, 1, "old"), (2, 1, "keep")], "k int, ts int, v string")
    batch = spark.createDataFrame([(1, 2, "new"), (3, 2, "ins"), (1, 0, "stale")], "k int, ts int, v string")
    once = upsert(target, batch, ["k"], ["ts"])
    twice = upsert(once, batch, ["k"], ["ts"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert dict((r.k, r.v) for r in once.collect()) == {1: "new", 2: "keep", 3: "ins"}


def test_partial_upsert_keeps_first_values(spark):
    target = spark.createDataFrame([(1, 1, "Asha", 4.0)], "k int, ts int, name string, rating double")
    batch = spark.createDataFrame([(1, 2, "Renamed", 4.5)], "k int, ts int, name string, rating double")
    row = upsert_partial(target, batch, ["k"], ["ts"], ["ts", "rating"]).collect()[0]
    assert (row.name, row.rating, row.ts) == ("Asha", 4.5, 2)


def test_change_feed_images(spark):
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, v string")
    ch = change_feed(before, after, ["k"], ["v"])
    got = sorted((r._action, r._is_update, r.k, r.v) for r in ch.collect())
    assert got == [("DELETE", True, 2, None), ("INSERT", False, 4, "d"), ("INSERT", True, 2, "b")]
    counts = {(r._action, r._is_update): r.changes for r in change_counts(ch).collect()}
    assert counts == {("DELETE", True): 1, ("INSERT", True): 1, ("INSERT", False): 1}


def test_version_history_opens_only_on_change(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [(1, t[0], "a"), (1, t[1], "a"), (1, t[2], None), (1, t[3], None), (1, t[4], "a"), (2, t[2], "z")]
    df = spark.createDataFrame(rows, "k int, b timestamp_ntz, v string")
    hist = sorted(version_history(df, ["k"], "b", ["v"]).collect(), key=lambda r: (r.k, r.eff_start_date))
    k1 = [(r.eff_start_date, r.eff_end_date, r.is_current, r.v, r._version) for r in hist if r.k == 1]
    assert k1 == [(t[0], t[2], False, "a", 1), (t[2], t[4], False, None, 2), (t[4], None, True, "a", 3)]
    assert [(r.k, r.is_current) for r in hist if r.k == 2] == [(2, True)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 6), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=25))
def test_history_properties(spark, rows):
    # One row per (key, batch): keep the last generated row for each pair.
    snap = {}
    for k, b, v in rows:
        snap[(k, b)] = v
    data = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(days=b), v) for (k, b), v in snap.items()]
    df = spark.createDataFrame(data, "k int, b timestamp_ntz, v string")
    hist = version_history(df, ["k"], "b", ["v"]).collect()
    for k in {r.k for r in hist}:
        vs = sorted((r for r in hist if r.k == k), key=lambda r: r.eff_start_date)
        assert sum(r.is_current for r in vs) == 1
        for a, b in zip(vs, vs[1:]):
            assert a.eff_end_date == b.eff_start_date and a.v != b.v
        # brute force: versions are the batches whose value differs from the previous batch
        seq = sorted((bt, v) for (kk, bt), v in snap.items() if kk == k)
        expected = [bt for i, (bt, v) in enumerate(seq) if i == 0 or seq[i - 1][1] != v]
        assert [r.eff_start_date for r in vs] == [dt.datetime(2024, 1, 1) + dt.timedelta(days=x) for x in expected]


def test_surrogate_keys_dense_unique_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    a = assign_surrogate_keys(df, ["k"], "sk", buckets=16)
    b = assign_surrogate_keys(df.repartition(3), ["k"], "sk", buckets=16)
    ka = {r.k: r.sk for r in a.collect()}
    kb = {r.k: r.sk for r in b.collect()}
    assert sorted(ka.values()) == list(range(1, 5001))
    assert ka == kb


def test_version_key_is_unique_for_every_long(spark):
    ids = [1, 2, -1, 0, (1 << 42) - 1, 1 << 42, 10**13, (1 << 63) - 1, -(1 << 63)]
    df = spark.createDataFrame([(k, n) for k in ids for n in (1, 2, (1 << 20) - 1, 1 << 20)], "k long, n int")
    keys = [r[0] for r in df.select(version_key("k", "n")).collect()]
    assert len(set(keys)) == 4 * len(ids) and None not in keys


def test_upsert_if_changed_skips_no_op_updates(spark):
    from tessera.operators.merge import upsert_if_changed

    target = spark.createDataFrame([(1, "Delhi", None, "t0", "c0"), (2, "Pune", "Yes", "t0", "c0")],
                                   "k int, city string, flag string, modified string, created string")
    source = spark.createDataFrame([(1, "Delhi", None, "t1", "c1"), (2, "Pune", "No", "t1", "c1"),
                                    (3, "Agra", "Yes", "t1", "c1")],
                                   "k int, city string, flag string, modified string, created string")
    out = {r.k: r for r in upsert_if_changed(target, source, ["k"], ["city", "flag"], keep=["created"]).collect()}
    assert (out[1].modified, out[1].created) == ("t0", "c0")  # NULL equals NULL: nothing changed
    assert (out[2].flag, out[2].modified, out[2].created) == ("No", "t1", "c0")
    assert out[3].created == "c1"
