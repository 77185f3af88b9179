"""Merge operators: latest row per key, upserts, change capture and Type 2 history.

Parquet files cannot be updated in place, so every merge here is a function that returns
the next snapshot of a table. All of them are built on one idea: the winner of a key is
the greatest row under a total order, so merging is ``max`` over a struct. That makes a
merge associative, commutative and idempotent: files may arrive in any order, a batch may
be replayed, and the result is the same. ``max``/``min`` over a struct also aggregate
partially on the map side, so a key that holds a large share of the rows is reduced in
each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import col_of


def _ordered_struct(order: Sequence[str | Column], payload: Sequence[str]) -> Column:
    fields = [col_of(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload]
    return F.struct(*fields)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    latest: Sequence[str],
    earliest: Sequence[str] = (),
) -> DataFrame:
    """One row per key.

    ``latest`` columns come from the key's greatest row and ``earliest`` columns from its
    least row, both under ``order`` compared left to right with NULL lowest.
    """
    aggs = [F.max(_ordered_struct(order, latest)).alias("_latest")]
    if earliest:
        aggs.append(F.min(_ordered_struct(order, earliest)).alias("_earliest"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in latest]
    cols += [F.col(f"_earliest.{c}").alias(c) for c in earliest]
    return out.select(*cols)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """MERGE without deletes: each key keeps its greatest row across target and source.

    ``order`` names columns present in both frames (for example file time, modified time,
    file name); rows of the source that lose to the target change nothing, so replaying a
    batch is harmless.
    """
    cols = target.columns
    both = target.unionByName(source.select(*cols))
    payload = [c for c in cols if c not in keys]
    return latest_per_key(both, keys, [F.col(c) for c in order], payload).select(*cols)


def upsert_partial(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """MERGE that updates only ``update_cols``; other columns keep the key's first row.

    The first row is the least under ``order`` across target and source, so a column that
    must never change after the first load (an address's owner, a rider's name) stays put
    even when a later file disagrees.
    """
    cols = target.columns
    both = target.unionByName(source.select(*cols))
    fixed = [c for c in cols if c not in keys and c not in update_cols]
    return latest_per_key(both, keys, [F.col(c) for c in order], list(update_cols), fixed).select(*cols)


def upsert_if_changed(
    target: DataFrame, source: DataFrame, keys: Sequence[str], compare: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """MERGE that updates a key only when a ``compare`` column differs (NULL-safely).

    ``source`` holds at most one row per key (reduce it with ``latest_per_key`` first).
    Matched keys whose compared values are equal keep the target row untouched, so audit
    columns are not rewritten by no-op updates; ``keep`` columns are never updated.
    New keys are inserted; nothing is deleted.
    """
    cols = target.columns
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    take_source = in_s & (~in_t | _null_safe_differs(compare, "t", "s"))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in keep:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out)


def _null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    conds = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Net row changes from ``before`` to ``after`` as INSERT and DELETE images.

    A new key is one INSERT (``_is_update`` false); a vanished key one DELETE; a changed key
    (any ``compare`` column differs, NULL-safely) a DELETE of the old image and an INSERT of
    the new, both flagged ``_is_update``. Output columns: ``_action``, ``_is_update`` and
    the columns of ``after``.
    """
    cols = after.columns
    b = before.select(*cols).withColumn("_in_b", F.lit(True)).alias("b")
    a = after.withColumn("_in_a", F.lit(True)).alias("a")
    cond = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys]
    j = b.join(a, cond, "full_outer")
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))
    in_a = F.coalesce(F.col("a._in_a"), F.lit(False))
    changed = in_a & in_b & _null_safe_differs(compare, "a", "b")
    images = F.array(
        F.when(in_a & (~in_b | changed), F.struct(F.lit("INSERT").alias("_action"), changed.alias("_is_update"),
                                                   *[F.col(f"a.{c}").alias(c) for c in cols])),
        F.when(in_b & (~in_a | changed), F.struct(F.lit("DELETE").alias("_action"), changed.alias("_is_update"),
                                                   *[F.col(f"b.{c}").alias(c) for c in cols])),
    )
    return (j.select(F.explode(images).alias("_img"))
            .where(F.col("_img").isNotNull())
            .select("_img.*"))


def change_counts(changes: DataFrame) -> DataFrame:
    """Change rows waiting to be applied, by action and update flag."""
    return changes.groupBy("_action", "_is_update").agg(F.count(F.lit(1)).alias("changes"))


def version_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    tracked: Sequence[str],
    start_col: str = "eff_start_date",
    end_col: str = "eff_end_date",
    current_col: str = "is_current",
) -> DataFrame:
    """Type 2 history from one clean row per (key, batch) in which the key was touched.

    A version opens at the key's first batch and at every batch whose row differs from
    the previous one in a tracked column (NULL equals NULL); the previous row is the
    current version, because an unchanged row opens nothing. Intervals are half-open:
    ``end`` is the next version's ``start``, NULL for the current version.

    ``_version`` numbers a key's versions from 1. Each key contributes at most one row per
    batch, so a window partition is bounded by the number of batches, not by the size of
    the data.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(batch_col))
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in tracked])
    cur = F.struct(*[F.col(c) for c in tracked])
    first = F.lag(F.lit(1)).over(w).isNull()
    flagged = snapshots.withColumn("_opens", first | ~prev.eqNullSafe(cur))
    versions = flagged.where("_opens").drop("_opens")
    w2 = Window.partitionBy(*keys).orderBy(F.col(batch_col))
    nxt = F.lead(F.col(batch_col)).over(w2)
    return (versions.withColumn(end_col, nxt)
            .withColumn("_version", F.row_number().over(w2))
            .withColumnRenamed(batch_col, start_col)
            .withColumn(current_col, F.col(end_col).isNull()))


def close_and_open(
    dim: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    batch_ts: Column,
    start_col: str = "eff_start_date",
    end_col: str = "eff_end_date",
    current_col: str = "is_current",
) -> DataFrame:
    """Apply one batch of clean rows to a Type 2 dimension.

    ``changes`` holds at most one row per key (the key's clean row after the batch).
    Current versions whose tracked values differ are closed at ``batch_ts``; a new version
    opens for them and for keys not seen before. Rows equal to the current version change
    nothing, so rerunning a batch is harmless. Closed history passes through untouched.
    """
    history = dim.where(~F.col(current_col))
    current = dim.where(F.col(current_col)).alias("d")
    ch = changes.alias("c")
    cond = [F.col(f"d.{k}") == F.col(f"c.{k}") for k in keys]
    j = current.join(ch, cond, "full_outer")
    has_d = F.col(f"d.{keys[0]}").isNotNull()
    has_c = F.col(f"c.{keys[0]}").isNotNull()
    differs = _null_safe_differs(tracked, "d", "c")
    cols = dim.columns
    keep_current = j.where(has_d & (~has_c | ~differs)).select(*[F.col(f"d.{c}").alias(c) for c in cols])
    closed = (j.where(has_d & has_c & differs)
              .select(*[(batch_ts.alias(c) if c == end_col else
                         F.lit(False).alias(c) if c == current_col else F.col(f"d.{c}").alias(c)) for c in cols]))
    opened = (j.where(has_c & (~has_d | differs))
              .select(*[(batch_ts.alias(c) if c == start_col else
                         F.lit(None).cast(dim.schema[end_col].dataType).alias(c) if c == end_col else
                         F.lit(True).alias(c) if c == current_col else F.col(f"c.{c}").alias(c))
                        for c in cols if c in changes.columns or c in (start_col, end_col, current_col)]))
    missing = [c for c in cols if c not in opened.columns]
    for c in missing:
        opened = opened.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return history.unionByName(keep_current).unionByName(closed).unionByName(opened.select(*cols))
