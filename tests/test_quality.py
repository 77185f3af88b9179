"""Data-quality operators and masking on rows written here (made up for the test)."""

from __future__ import annotations

import datetime as dt

from tessera.operators.quality import (
    cascade_delete,
    check_columns,
    check_foreign_key,
    check_unique,
    mask_by_tag,
    profile_columns,
    tag_columns,
)


def test_column_checks_count_violations(spark):
    df = spark.createDataFrame([(1, None, "abcdef"), (2, "x", "ab"), (None, "y", None)], "id int, city string, zip string")
    out = {(r.column_name, r.rule): r.violations for r in check_columns(df, ["id", "city"], {"zip": 5}).collect()}
    assert out == {("id", "not null"): 1, ("city", "not null"): 1, ("zip", "length <= 5"): 1}


def test_unique_and_foreign_keys(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "cid long, pid long")
    assert [(r.id, r.rows) for r in check_unique(parent, ["id"]).collect()] == [(2, 2)]
    assert [r.cid for r in check_foreign_key(child, "pid", parent, "id").collect()] == [11]


def test_masking_follows_tags_and_replaces_nulls(spark):
    df = spark.createDataFrame([("1", "9800000000", None, dt.date(1990, 1, 1), "Veg")],
                               "id string, mobile string, email string, dob date, pref string")
    tagged = tag_columns(df, {"mobile": "PII", "email": "EMAIL", "dob": "PII"})
    row = mask_by_tag(tagged).collect()[0]
    assert (row.mobile, row.email, row.dob, row.pref) == ("** PII **", "** EMAIL **", None, "Veg")
    retagged = tag_columns(tagged, {"pref": "SENSITIVE"})
    assert mask_by_tag(retagged).collect()[0].pref == "** Phone **"


def test_cascade_keeps_lines_of_missing_invoices(spark):
    customers = spark.createDataFrame([(1,), (2,)], "c long")
    invoices = spark.createDataFrame([(100, 1), (101, 2)], "i long, c long")
    lines = spark.createDataFrame([(100, 1), (101, 1), (999, 1)], "i long, n int")
    purge = spark.createDataFrame([(1,)], "c long")
    kc, ki, kl = cascade_delete(customers, "c", [(invoices, "c", "i"), (lines, "i", "n")], purge, "c")
    assert [r.c for r in kc.collect()] == [2]
    assert [r.i for r in ki.collect()] == [101]
    assert sorted(r.i for r in kl.collect()) == [101, 999]


def test_profile_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("अनिका ",), (None,), ("",)], "name string")
    row = profile_columns(df, "t").collect()[0]
    assert (row.data_type, row.rows, row.nulls, row.max_length) == ("string", 3, 1, 6)
