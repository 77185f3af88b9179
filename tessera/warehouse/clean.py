"""Stage → clean: reject, type and reduce landed rows to one clean row per business key.

Rules shared by every entity:

* A row whose key, trimmed, is not a whole number is rejected ('bad key'); a row failing
  one of the entity's strict checks is rejected ('bad value'). Rejected rows go to
  quarantine with their file name; they never reach the clean table.
* A key's latest row has the greatest file time, then modified time (NULL lowest), then
  file name, then the landed values in column order. Clean columns come from that row,
  except the entity's "first" columns, which come from the least row under the same order.

The reduction is kept in a mergeable *state* form — the key, a ``_latest`` struct and a
``_first`` struct, each led by its ordering fields — so the same code serves a one-shot
load, an incremental batch (merge state with new rows) and a streamed micro-batch; replays
and arrival order do not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_surrogate_keys
from tessera.operators.quality import tag_columns
from tessera.warehouse.entities import Entity

ORDER_STRUCT = "_o"


def _order_struct(e: Entity) -> Column:
    fields = [F.col("_stg_file_load_ts").alias("load_ts"), F.col(e.modified).alias("modified"),
              F.col("_stg_file_name").alias("file_name")]
    fields += [F.col(f"_raw_{c}").alias(f"raw_{c}") for c in e.stage_columns]
    return F.struct(*fields)


def latest_columns(e: Entity) -> list[str]:
    cols = [c for c in e.column_names if c not in e.first]
    if e.with_file_name:
        cols.append("_stg_file_name")
    return cols


def reject_reason(e: Entity) -> Column:
    """NULL for rows that load, else 'bad key' or 'bad value'."""
    return (F.when(~e.key_ok(), F.lit("bad key"))
            .when(~(e.extra_keys_ok() & e.strict_ok()), F.lit("bad value")))


def typed_rows(stage: DataFrame, e: Entity) -> DataFrame:
    """Accepted landed rows, typed, with the ordering struct.

    Only the stage columns the entity needs are read, so the Parquet scan is pruned.
    """
    base = stage.select(*e.stage_columns, "_stg_file_name", "_stg_file_load_ts").where(reject_reason(e).isNull())
    typed = base.select(
        *e.key_exprs(),
        *e.column_exprs(),
        F.col("_stg_file_name"),
        F.col("_stg_file_load_ts"),
        *[F.col(c).alias(f"_raw_{c}") for c in e.stage_columns],
    )
    return typed.withColumn(ORDER_STRUCT, _order_struct(e)).drop(*[f"_raw_{c}" for c in e.stage_columns])


def rejected_rows(stage: DataFrame, e: Entity) -> DataFrame:
    """Quarantine: every rejected landed row with table, file, raw key and reason (repeats kept)."""
    reason = reject_reason(e)
    return stage.select(
        F.lit(e.stage_table).alias("table_name"),
        F.col("_stg_file_name").alias("file_name"),
        F.col(e.key[0][1]).alias("raw_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def to_state(rows: DataFrame, e: Entity) -> DataFrame:
    """Typed rows in state form: one ``_latest`` and one ``_first`` struct per row.

    ``_first`` is NULL for an entity without "first" columns, as nothing would be read from it.
    """
    latest = latest_columns(e)
    order = F.col(ORDER_STRUCT).alias("o")
    first = F.struct(order, *[F.col(c) for c in e.first]) if e.first else F.lit(None).cast("boolean")
    out = rows.select(
        *e.key_names,
        F.col("_stg_file_load_ts").alias("_batch"),
        F.struct(order, *[F.col(c) for c in latest]).alias("_latest"),
        first.alias("_first"),
    )
    return out


def reduce_state(state: DataFrame, e: Entity, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Merge state rows: the greatest ``_latest`` and least ``_first`` per key.

    ``max``/``min`` aggregate partially before the shuffle, so repeated or hot keys are
    reduced inside each task first.
    """
    return state.groupBy(*e.key_names, *extra_keys).agg(
        F.max("_latest").alias("_latest"),
        F.min("_first").alias("_first"),
        F.max("_batch").alias("_batch"),
    )


def merge_state(state: DataFrame, new_rows: DataFrame, e: Entity) -> DataFrame:
    """The next state after adding typed rows; replaying the same rows changes nothing."""
    return reduce_state(state.unionByName(to_state(new_rows, e)), e)


def state_to_clean(state: DataFrame, e: Entity, extra: Sequence[str] = ()) -> DataFrame:
    """Clean columns in declaration order from the state form, then the ``extra`` ones as they are."""
    cols = clean_columns(e)
    if e.with_file_name:
        cols.append(F.col("_latest._stg_file_name").alias("_stg_file_name"))
    return state.select(*cols, *extra)


def with_surrogate_key(clean: DataFrame, e: Entity) -> DataFrame:
    """Add the entity's surrogate key.

    With one numeric business id per row the id itself is already a unique long, so it
    is used as is (no extra pass); text and composite keys are numbered.
    """
    if len(e.key) == 1 and e.key[0][2] == "long":
        out = clean.withColumn(e.sk, F.col(e.key_names[0]).cast("long"))
    else:
        out = assign_surrogate_keys(clean, e.key_names, e.sk)
    ordered = [e.sk, *e.key_names, *e.column_names] + (["_stg_file_name"] if e.with_file_name else [])
    return tag_columns(out.select(*ordered), e.tags)


def clean_table(stage: DataFrame, e: Entity) -> DataFrame:
    """The clean table after every landed file: one row per accepted key with its surrogate key."""
    state = reduce_state(to_state(typed_rows(stage, e), e), e)
    return with_surrogate_key(state_to_clean(state, e), e)


def clean_snapshots(stage: DataFrame, e: Entity, rows: DataFrame | None = None) -> DataFrame:
    """The key's clean row after each batch (file time) that touched it, with ``_batch``.

    Within a batch the latest row is the batch's greatest row, because file time leads the
    order; the first row of a key never changes once it has loaded, so it is the least row
    over all of the key's batches. The window partitions by key, the same partitioning a
    Type 2 history needs next, and holds at most one row per batch for each key.
    """
    rows = typed_rows(stage, e) if rows is None else rows
    per_batch = (to_state(rows, e).groupBy(*e.key_names, "_batch")
                 .agg(F.max("_latest").alias("_latest"), F.min("_first").alias("_first")))
    return snapshots(per_batch, e)


def snapshots(per_batch: DataFrame, e: Entity, extra: Sequence[str] = ()) -> DataFrame:
    """The clean row after each batch, from the state of each (key, batch)."""
    if e.first:
        per_batch = per_batch.withColumn("_first", F.min("_first").over(Window.partitionBy(*e.key_names)))
    return per_batch.select(*clean_columns(e), F.col("_batch"), *extra)


def clean_columns(e: Entity) -> list[Column]:
    cols = [F.col(k) for k in e.key_names]
    for c in e.column_names:
        cols.append(F.col(f"_first.{c}").alias(c) if c in e.first else F.col(f"_latest.{c}").alias(c))
    return cols
