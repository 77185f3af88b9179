"""Inspection of physical plans, for tests and reviews of job plans.

These read the text of ``DataFrame.explain`` (the same text a person reads) and answer
the questions that matter at scale: does Python run per row, is there a cartesian
product, which columns does each Parquet scan read, which filters reach the reader.
"""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapCoGroupsInPandas", "PythonMapInArrow", "MapInArrow")


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def python_operators(df: DataFrame) -> list[str]:
    """Plan operators that run Python code on rows (empty for a JVM-only plan)."""
    text = plan_text(df)
    return [op for op in PYTHON_OPERATORS if op in text]


def has_cartesian_product(df: DataFrame) -> bool:
    text = plan_text(df)
    return "CartesianProduct" in text or "BroadcastNestedLoopJoin" in text


def read_schemas(df: DataFrame) -> list[str]:
    """The ``ReadSchema`` of every Parquet scan: the columns actually read."""
    return re.findall(r"ReadSchema: (struct<.*>)", plan_text(df))


def pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PushedFilters: (\[.*\])", plan_text(df))


def exchanges(df: DataFrame) -> int:
    """Number of shuffle exchanges in the plan (broadcasts not counted)."""
    return len(re.findall(r"\bExchange hashpartitioning|\bExchange rangepartitioning|\bExchange SinglePartition|"
                          r"\bExchange RoundRobinPartitioning", plan_text(df, "simple")))
