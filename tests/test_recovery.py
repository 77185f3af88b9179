"""Recovered rows, dimension changes and customer cohorts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.sales import jobs as S
from tessera.sales.cohorts import CUSTOMER_COHORTS_SQL
from tessera.warehouse import jobs as W
from tessera.warehouse.entities import ENTITIES
from tessera.warehouse.recovery import RECOVERED_ROWS_SQL, recovered_rows
from tessera.warehouse.reports import dimension_changes
from tests.conftest import duck_over
from tests.util import same_rows


@pytest.mark.parametrize("fn,sql", [(S.sales_customer_cohorts, CUSTOMER_COHORTS_SQL), (W.wh_recover_delimiter, RECOVERED_ROWS_SQL)])
def test_matches_sql(spark, data_root, fn, sql):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        got, exp = fn(spark, folder), duck_over(folder).execute(sql)
        assert got.columns == [d[0] for d in exp.description]
        rows = got.collect()
        assert rows
        same_rows(rows, exp.fetchall())


def test_only_whole_lines_are_recovered(spark):
    e = ENTITIES["location"]
    empty = [None] * (len(e.stage_columns) - 1)
    # Made up: a whole line, one part too few, no id, and a row that landed properly.
    lines = ["7|Pune||411001|Yes|2024-01-01 00:00:00|", "7|Pune|MH", "x|Pune|MH|411001|Yes|a|b"]
    rows = [(line, *empty, "f.csv") for line in lines] + [("8|9", "Pune", *empty[1:], "g.csv")]
    stage = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (*e.stage_columns, "_stg_file_name")))
    got = [tuple(r) for r in recovered_rows(stage, e).collect()]
    assert got == [("7", "Pune", None, "411001", "Yes", "2024-01-01 00:00:00", None, "f.csv")]


def test_versions_opened_and_closed_since(spark):
    e = ENTITIES["location"]
    d = e.dim
    day = lambda n: dt.datetime(2024, 7, n)
    rows = [(1, day(1), day(5), False), (1, day(5), None, True), (2, day(1), None, True)]
    kinds = f"{e.key_names[0]} long, {d.start} timestamp_ntz, {d.end} timestamp_ntz, {d.current} boolean"
    changes = dimension_changes({"location": spark.createDataFrame(rows, kinds)}, day(5))
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("location", "1", "closed", day(5), day(1), day(5), False),
        ("location", "1", "opened", day(5), day(5), None, True),
    ]
