"""Recovers rows whose file landed with a wrong delimiter."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import union_all
from tessera.warehouse.entities import ENTITIES, Entity

RECOVERED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.stage_table}' AS table_name, list_transform(string_split({e.stage_columns[0]}, '|'), lambda x: nullif(x, '')) AS fields, "
    f"_stg_file_name, _stg_file_load_ts FROM {e.stage_table} "
    f"WHERE coalesce({', '.join(e.stage_columns[1:])}) IS NULL AND len(string_split({e.stage_columns[0]}, '|')) = {len(e.stage_columns)} "
    f"AND regexp_full_match(trim(string_split({e.stage_columns[0]}, '|')[1]), '[0-9]+')"
    for e in ENTITIES.values()
)


def recovered_rows(stage: DataFrame, e: Entity) -> DataFrame:
    """The stage rows that hold a whole ``|``-joined line in their first column, split into their columns.

    They have the stage table's columns, lineage included, and can be loaded as they are. Lines
    with another number of parts, or without a whole number as their id, stay in quarantine.
    """
    first, *others = e.stage_columns
    parts = F.split(first, r"\|", -1)
    whole = (F.size(parts) == len(e.stage_columns)) & F.trim(parts[0]).rlike(r"\A[0-9]+\z")
    lines = stage.where(F.coalesce(*others).isNull() & F.col(first).contains("|") & whole)
    return lines.withColumns({c: F.nullif(parts[i], F.lit("")) for i, c in enumerate(e.stage_columns)})


def recovered_lines(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Every recovered row of all stage tables, its fields as an array in the table's order."""
    lineage = ("_stg_file_name", "_stg_file_load_ts")
    return union_all([
        recovered_rows(stages[name], e).select(F.lit(e.stage_table).alias("table_name"), F.array(*e.stage_columns).alias("fields"), *lineage)
        for name, e in ENTITIES.items()
    ])
