"""As-of joins: what was in force at a row's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_force(rows: DataFrame, versions: DataFrame, key: str, at: str, start: str, end: str, columns: Sequence[str]) -> DataFrame:
    """Adds ``columns`` of the version of each row's ``key`` whose [start, end) holds the row's ``at`` time.

    ``end`` is NULL for the version still open. The columns are NULL where no version was in
    force, or the key or time is NULL. A key's versions travel together as one row, so a key on
    a large share of ``rows`` meets a single row, and adaptive execution can split its rows
    over tasks. A key has at most one version per load, which bounds that row.
    """
    spans = versions.where(F.col(key).isNotNull()).groupBy(F.col(key)).agg(
        F.collect_list(F.struct(F.col(start).alias("_from"), F.col(end).alias("_to"), *columns)).alias("_versions")
    )
    holds = lambda v: (v["_from"] <= F.col(at)) & (v["_to"].isNull() | (v["_to"] > F.col(at)))
    found = rows.join(spans, key, "left").withColumn("_version", F.get(F.filter("_versions", holds), F.lit(0)))
    return found.select(*rows.columns, *[F.col("_version")[c].alias(c) for c in columns])
