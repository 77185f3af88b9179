"""Operational reports over the stage and clean layers: load history, quarantine,
duplicate keys, orphans, profiles, change capture and the masked customer table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import parse as P
from tessera.operators.quality import check_foreign_key, mask_by_tag, profile_columns, profile_table
from tessera.sources.tables import union_all
from tessera.warehouse.clean import latest_columns, rejected_rows, to_state, typed_rows
from tessera.warehouse.entities import ENTITIES, Entity


def load_history(stages: Mapping[str, DataFrame], since: dt.datetime | None = None) -> DataFrame:
    """Per stage table and landed file: checksum, file time, rows loaded and rejected, last copy."""
    parts = []
    for name, e in ENTITIES.items():
        df = stages[name]
        parts.append(df.groupBy("_stg_file_name").agg(
            F.max("_stg_file_md5").alias("file_md5"),
            F.max("_stg_file_load_ts").alias("file_load_ts"),
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(~P.is_whole_number(e.key[0][1])).alias("rows_rejected"),
            F.max("_copy_data_ts").alias("last_copy_ts"),
        ).select(F.lit(e.stage_table).alias("table_name"), F.col("_stg_file_name").alias("file_name"),
                 "file_md5", "file_load_ts", F.col("rows_loaded").cast("long"),
                 F.col("rows_rejected").cast("long"), "last_copy_ts"))
    out = union_all(parts)
    if since is not None:
        out = out.where(F.col("last_copy_ts") >= F.lit(since).cast("timestamp_ntz"))
    return out


def quarantine(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Every landed row a load rejects, from all nine stage tables."""
    return union_all([rejected_rows(stages[name], e) for name, e in ENTITIES.items()])


def duplicate_keys(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Business keys that arrive with more than one distinct landed row."""
    parts = []
    for name, e in ENTITIES.items():
        df = stages[name]
        key_text = F.concat_ws("|", *[F.trim(F.col(src)) for _, src, _ in e.key])
        distinct_rows = df.where(P.is_whole_number(e.key[0][1])).dropDuplicates()
        parts.append(distinct_rows.groupBy(key_text.alias("key_value")).agg(F.count(F.lit(1)).alias("versions"))
                     .where(F.col("versions") > 1)
                     .select(F.lit(e.stage_table).alias("table_name"), "key_value", F.col("versions").cast("long")))
    return union_all(parts)


# (relationship, child entity, child fk column, parent entity, parent key column)
RELATIONSHIPS = [
    ("restaurant.location_id_fk", "restaurant", "location_id_fk", "location", "location_id"),
    ("delivery_agent.location_id_fk", "delivery_agent", "location_id_fk", "location", "location_id"),
    ("address.customer_id_fk", "address", "customer_id_fk", "customer", "customer_id"),
    ("orders.customer_id_fk", "orders", "customer_id_fk", "customer", "customer_id"),
    ("menu.restaurant_id_fk", "menu", "restaurant_id_fk", "restaurant", "restaurant_id"),
    ("orders.restaurant_id_fk", "orders", "restaurant_id_fk", "restaurant", "restaurant_id"),
    ("order_item.order_id_fk", "order_item", "order_id_fk", "orders", "order_id"),
    ("delivery.order_id_fk", "delivery", "order_id_fk", "orders", "order_id"),
    ("order_item.menu_id_fk", "order_item", "menu_id_fk", "menu", "menu_id"),
    ("delivery.delivery_agent_id_fk", "delivery", "delivery_agent_id_fk", "delivery_agent", "delivery_agent_id"),
    ("delivery.customer_address_id_fk", "delivery", "customer_address_id_fk", "address", "address_id"),
]


def orphan_report(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows of the clean tables whose non-NULL foreign key has no parent."""
    parts = []
    for rel, child, fk, parent, pk in RELATIONSHIPS:
        e = ENTITIES[child]
        parent_df = clean[parent].select(P.to_long(F.col(pk).cast("string")).alias(pk))
        orphans = check_foreign_key(clean[child], fk, parent_df, pk)
        parts.append(orphans.select(
            F.lit(rel).alias("relationship"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in e.key_names]).alias("child_key"),
            F.col(fk).cast("long").alias("missing_key"),
        ))
    return union_all(parts)


def column_profile(stages: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([profile_columns(stages[name], e.stage_table) for name, e in ENTITIES.items()])


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([profile_table(df, name) for name, df in tables.items()])


def _image(side: Column, e: Entity, cols: list[str]) -> list[Column]:
    latest = set(latest_columns(e))
    return [F.col(k) for k in e.key_names] + [
        side.getField("l").getField(c).alias(c) if c in latest else side.getField("f").getField(c).alias(c)
        for c in cols
    ]


def net_changes(stage: DataFrame, e: Entity, cut: dt.datetime) -> DataFrame:
    """Net changes of the clean table between files landed before ``cut`` and all files.

    Both snapshots come from one aggregation: per key, the latest and first rows over all
    files and over the files before the cut (conditional ``max``/``min``). A new key is an
    INSERT; a changed key is a DELETE of its old image and an INSERT of its new one, both
    flagged as an update. Compared columns are the clean data columns, NULL-safely.
    """
    cut_lit = F.lit(cut).cast("timestamp_ntz")
    st = to_state(typed_rows(stage, e), e)
    agg = st.groupBy(*e.key_names).agg(
        F.max("_latest").alias("al"), F.min("_first").alias("af"),
        F.max(F.when(F.col("_batch") < cut_lit, F.col("_latest"))).alias("bl"),
        F.min(F.when(F.col("_batch") < cut_lit, F.col("_first"))).alias("bf"),
    )
    cols = e.column_names
    after_img = F.struct(F.col("al").alias("l"), F.col("af").alias("f"))
    before_img = F.struct(F.col("bl").alias("l"), F.col("bf").alias("f"))
    a_vals = F.struct(*_image(after_img, e, cols)[len(e.key_names):])
    b_vals = F.struct(*_image(before_img, e, cols)[len(e.key_names):])
    existed = F.col("bl").isNotNull()
    changed = existed & ~a_vals.eqNullSafe(b_vals)
    images = F.array(
        F.when(~existed | changed, F.struct(F.lit("INSERT").alias("_action"), changed.alias("_is_update"),
                                            a_vals.alias("v"))),
        F.when(changed, F.struct(F.lit("DELETE").alias("_action"), F.lit(True).alias("_is_update"),
                                 b_vals.alias("v"))),
    )
    out = agg.select(*e.key_names, F.explode(images).alias("i")).where(F.col("i").isNotNull())
    return out.select(F.col("i._action").alias("_action"), F.col("i._is_update").alias("_is_update"),
                      *e.key_names, *[F.col(f"i.v.{c}").alias(c) for c in cols])


def masked(clean: DataFrame, drop: tuple[str, ...] = ("_stg_file_name",)) -> DataFrame:
    """The clean table with every tagged column masked by its tag."""
    return mask_by_tag(clean).drop(*drop)


def dimension_changes(dims: Mapping[str, DataFrame], since: dt.datetime) -> DataFrame:
    """Type 2 versions that opened or closed at ``since`` or later, a row for each event."""
    parts = []
    for name, versions in dims.items():
        e = ENTITIES[name]
        d = e.dim
        event = lambda kind, at: F.struct(F.lit(kind).alias("change"), F.col(at).alias("change_ts"))
        rows = versions.select(
            F.lit(name).alias("dimension"), F.concat_ws("|", *e.key_names).alias("business_key"),
            F.inline(F.array(event("opened", d.start), event("closed", d.end))),
            F.col(d.start).alias("eff_start"), F.col(d.end).alias("eff_end"), F.col(d.current).alias("is_current"))
        parts.append(rows.where(F.col("change_ts") >= F.lit(since).cast("timestamp_ntz")))
    return union_all(parts)
