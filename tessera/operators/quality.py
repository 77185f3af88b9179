"""Data-quality checks, column tags and masking.

Checks return the violating rows (or one summary row per rule) instead of refusing a
write, so they can run on any table and their output can be published like any report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG_KEY = "tag"

# Mask text per tag; columns tagged PRICE are published as they are.
MASKS = {
    "PII": "** PII **",
    "EMAIL": "** EMAIL **",
    "SENSITIVE": "** Phone **",
}


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach a tag (PII, EMAIL, SENSITIVE, PRICE) to columns through field metadata.

    Expressions such as ``trim`` drop metadata, so tags are applied after the last
    transformation of a column.
    """
    out = df
    for name, tag in tags.items():
        meta = dict(out.schema[name].metadata or {})
        meta[TAG_KEY] = tag
        out = out.withMetadata(name, meta)
    return out


def column_tags(df: DataFrame) -> dict[str, str]:
    return {f.name: f.metadata[TAG_KEY] for f in df.schema.fields if f.metadata and TAG_KEY in f.metadata}


def mask_columns(df: DataFrame, policies: Mapping[str, str]) -> DataFrame:
    """Replace every value of each named column (NULL included) by its policy's mask.

    Text columns get the mask text; columns of other types become NULL of their type.
    """
    repl = {}
    for name, tag in policies.items():
        mask = MASKS.get(tag)
        if mask is None:
            continue
        dtype = df.schema[name].dataType
        repl[name] = F.lit(mask) if isinstance(dtype, T.StringType) else F.lit(None).cast(dtype)
    return df.withColumns(repl) if repl else df


def mask_by_tag(df: DataFrame) -> DataFrame:
    """Mask every column by the tag in its metadata."""
    return mask_columns(df, column_tags(df))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row (NULL keys pass)."""
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_pk"), "left_anti")


def check_columns(df: DataFrame, not_null: Sequence[str] = (), max_lengths: Mapping[str, int] | None = None) -> DataFrame:
    """One row per rule with the number of violating rows (NOT NULL and text length rules)."""
    rules: list[tuple[str, str, Column]] = []
    for c in not_null:
        rules.append((c, "not null", F.count_if(F.col(c).isNull())))
    for c, n in (max_lengths or {}).items():
        rules.append((c, f"length <= {n}", F.count_if(F.char_length(F.col(c)) > n)))
    if not rules:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, violations long")
    row = df.agg(*[expr.alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").cast("long").alias("violations"))
        for i, (c, rule, _) in enumerate(rules)
    ]))
    return row.select(stacked.alias("v")).select("v.*")


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add absent columns with their DEFAULT expression."""
    return df.withColumns({c: e for c, e in defaults.items() if c not in df.columns})


def cascade_delete(
    parent: DataFrame,
    parent_key: str,
    children: Sequence[tuple[DataFrame, str, str]],
    remove: DataFrame,
    remove_key: str,
) -> list[DataFrame]:
    """ON DELETE CASCADE as a purge: remove ``remove`` keys from ``parent`` and dependants.

    ``children`` is a chain ``[(table, fk_to_previous_level, own_key), ...]`` from the parent
    down. Each level removes the rows that point at a removed row of the level above, found
    with a semi join; the survivors are an anti join. Rows whose key points at nothing
    stay, as a database cascade would leave them.
    """
    # Semi and anti joins ignore repeated keys on the right, so no de-duplication is needed.
    gone = remove.select(F.col(remove_key).alias("_gone"))
    out = [parent.join(gone, F.col(parent_key) == F.col("_gone"), "left_anti")]
    for table, fk, own in children:
        dropped = table.join(gone, F.col(fk) == F.col("_gone"), "left_semi")
        out.append(table.join(gone, F.col(fk) == F.col("_gone"), "left_anti"))
        gone = dropped.select(F.col(own).alias("_gone"))
    return out


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark type name, row count, NULL count and longest text in characters.

    One aggregation pass over the table computes every column's measures at once.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.max(F.char_length(F.col(f"`{f.name}`"))).alias(f"l{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        length = F.col(f"l{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
        entries.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("long").alias("rows"),
            F.col(f"n{i}").cast("long").alias("nulls"),
            length.cast("int").alias("max_length"),
        ))
    return row.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Table name, column count and row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.col("row_count").cast("long"),
    )
