"""Column functions: parsing, calendar arithmetic, text splitting, whole-number division.

The malformed values below ('12O', ' - ', '31-02-1990') are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions import parse as P
from tessera.functions.dates import date_parts, month_boundaries
from tessera.operators.relational import truncating_div


def test_whole_numbers_and_safe_casts(spark):
    rows = [(" 12 ", "187.00"), ("4.5", " - "), ("+5", "12O"), (None, "1.5"), ("abc", None), ("-3", "77.17366073")]
    df = spark.createDataFrame(rows, "k string, v string")
    out = df.select(P.is_whole_number("k").alias("ok"), P.to_long("k").alias("n"),
                    P.to_decimal("v", 10, 2).alias("d"), P.to_decimal("v", 9, 6).alias("d6")).collect()
    assert [r.ok for r in out] == [True, False, True, False, False, True]
    assert [r.n for r in out] == [12, None, 5, None, None, -3]
    assert [r.d for r in out] == [Decimal("187.00"), None, None, Decimal("1.50"), None, Decimal("77.17")]
    assert out[5].d6 == Decimal("77.173661")


def test_strict_time_formats_and_flags(spark):
    rows = [("2022-09-02 09:31:44", "True"), ("2022-09-02 09:31:44.5", "yes"), (None, "FALSE"), ("31-02-1990", None)]
    df = spark.createDataFrame(rows, "t string, f string")
    out = df.select(P.matches_timestamp("t", P.TS_SECONDS).alias("ok"), P.to_flag("f").alias("flag"),
                    P.to_date("t").alias("d")).collect()
    assert [r.ok for r in out] == [True, False, True, False]
    assert [r.flag for r in out] == [True, None, False, None]
    assert all(r.d is None for r in out)


def test_month_boundaries_count_calendar_crossings(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2023, 12, 1), dt.date(2025, 1, 31)),
                                (dt.date(2024, 5, 5), dt.date(2024, 5, 30))], "a date, b date")
    assert [r[0] for r in df.select(month_boundaries("a", "b")).collect()] == [1, 13, 0]


def test_calendar_parts_follow_the_functions(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2021, 1, 1),)], "d date")
    parts = date_parts("d")
    out = df.select(parts["day_of_week"].alias("dow"), parts["day_name"].alias("name"), parts["week"].alias("w")).collect()
    assert (out[0].dow, out[0].name) == (0, "Sun")
    assert out[1].w == 53


def test_truncating_division_matches_integer_division(spark):
    rows = [(151875, 11), (-7, 2), (7, -2), (5, 0), (None, 3), (9_000_000_000_000_000, 7)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(truncating_div(F.col("a"), F.col("b"))).collect()]
    assert got == [13806, -3, -3, None, None, 9_000_000_000_000_000 // 7]


def test_rank_at_most_keeps_ties_and_nulls(spark):
    from tessera.operators.relational import rank_at_most

    df = spark.createDataFrame([("a", 10), ("b", 10), ("c", 9), ("d", 8), ("e", 8), ("f", 8), ("g", 1), ("h", None)],
                               "k string, v long")
    got = sorted((r.k, r.rank) for r in rank_at_most(df, "v", 4).collect())
    assert got == [("a", 1), ("b", 1), ("c", 3), ("d", 4), ("e", 4), ("f", 4)]
    few = spark.createDataFrame([("a", 3), ("b", None)], "k string, v long")
    assert sorted((r.k, r.rank) for r in rank_at_most(few, "v", 5).collect()) == [("a", 1), ("b", 2)]
