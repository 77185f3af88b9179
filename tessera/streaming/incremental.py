"""Incremental maintenance of the fact from streamed files, one micro-batch at a time.

State lives in versioned Parquet folders (see ``state``), one version per step:

* clean tables in mergeable state form (``tessera.warehouse.clean``), per entity, to which
  a step adds its own rows as a layer;
* the fact, stored by order month: a step rewrites only the months of the orders it
  touched, and a small manifest records which version of each month is current;
* the pending list of order lines that could not resolve yet, retried every step.

Every write goes to the step's own version, so a replayed step (after a crash, a lost
executor or an at-least-once redelivery) finds its committed outputs in place and
completes only what is missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import year_month
from tessera.streaming import state as S
from tessera.streaming.warehouse import ORDER_ID
from tessera.warehouse import clean as C
from tessera.warehouse import dims as D
from tessera.warehouse import fact as FT
from tessera.warehouse.entities import ENTITIES, Entity


def clean_layers(spark: SparkSession, root: str, e: Entity) -> S.LayeredTable:
    """An entity's clean table in state form; ``clean_rows`` merges its layers."""
    return S.LayeredTable(spark, f"{root}/clean/{e.name}")


def clean_rows(layers: DataFrame, e: Entity) -> DataFrame:
    return C.state_to_clean(C.reduce_state(layers, e), e)


def step_clean(spark: SparkSession, root: str, e: Entity, new_stage: DataFrame, step: int) -> DataFrame:
    """Upsert a step's landed rows into the entity's clean table; quarantine its rejects.

    Returns the table's layers after the step. Replaying the step reuses what it committed.
    """
    table = clean_layers(spark, root, e)
    table.add(C.to_state(C.typed_rows(new_stage, e), e), lambda rows: C.reduce_state(rows, e), step)
    S.write_version(C.rejected_rows(new_stage, e), f"{root}/quarantine/{e.name}", step)
    return table.read(step + 1)


class MonthlyFact:
    """The fact stored by order month, with a manifest of each month's current version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = f"{root}/fact/data"
        self.manifest = f"{root}/fact/manifest"

    def _manifest(self, step: int) -> DataFrame | None:
        v = S.latest_before(self.spark, self.manifest, step)
        return None if v is None else S.read_version(self.spark, self.manifest, v)

    def read(self, step: int | None = None) -> DataFrame | None:
        """The whole fact as of the last committed step (or before ``step``)."""
        m = self._manifest(2**62 if step is None else step)
        if m is None:
            return None
        # The manifest has one row per month: a bounded list of paths for the driver.
        paths = [f"{self.data}/v={r['version']}/order_month={r['order_month']}" for r in m.collect()]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.data).parquet(*paths).drop("v")

    def write_step(self, rebuilt: DataFrame, touched_orders: DataFrame, step: int) -> None:
        """Replace the rows of ``touched_orders`` in the months they touch."""
        manifest = self._manifest(step)
        new_months = rebuilt.select("order_month").distinct()
        months = new_months
        if manifest is None:
            content = rebuilt
        else:
            prev = self.read(step)
            old_rows = prev.join(touched_orders, "order_id", "left_semi") if prev is not None else None
            old_months = old_rows.select("order_month").distinct() if old_rows is not None else None
            months = new_months.unionByName(old_months).distinct() if old_months is not None else new_months
            keep = (prev.join(months, "order_month", "left_semi").join(touched_orders, "order_id", "left_anti")
                    if prev is not None else None)
            content = rebuilt if keep is None else keep.unionByName(rebuilt.select(*keep.columns))
        written = (S.write_version(content, self.data, step, partition_by=("order_month",))
                   .select("order_month").distinct())
        entries = written.withColumn("version", F.lit(step))
        if manifest is not None:
            # A month that lost its last order was not written; it leaves the manifest.
            entries = manifest.join(months, "order_month", "left_anti").unionByName(entries)
        S.write_version(entries, self.manifest, step)


def touched_orders(new_rows: Mapping[str, DataFrame], pending: DataFrame | None) -> DataFrame:
    """Order ids a step must rebuild: new or changed orders, lines and deliveries, and
    the orders of lines still pending from earlier steps."""
    parts = [
        C.typed_rows(new_rows["orders"], ENTITIES["orders"]).select("order_id"),
        C.typed_rows(new_rows["order_item"], ENTITIES["order_item"]).select(F.col("order_id_fk").alias("order_id")),
        C.typed_rows(new_rows["delivery"], ENTITIES["delivery"]).select(F.col("order_id_fk").alias("order_id")),
    ]
    if pending is not None:
        parts.append(pending.select("order_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def clean_orders(layers: Mapping[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The clean rows of exactly the given orders, their lines and their deliveries.

    The order id is part of all three keys, so only these orders' rows are merged.
    """
    clean = {}
    for name, key in ORDER_ID.items():
        own = layers[name].join(orders.select(F.col("order_id").alias(key)), key, "left_semi")
        clean[name] = clean_rows(own, ENTITIES[name])
    return clean


def step_fact(
    spark: SparkSession, root: str, layers: Mapping[str, DataFrame], dims: Mapping[str, DataFrame],
    new_rows: Mapping[str, DataFrame], step: int, as_of: str | dt.date = D.DEFAULT_AS_OF,
) -> None:
    """Rebuild the fact rows and pending lines of the orders a step touched."""
    pend_root = f"{root}/pending"
    pv = S.latest_before(spark, pend_root, step)
    pending_prev = S.read_version(spark, pend_root, pv) if pv is not None else None
    touched = touched_orders(new_rows, pending_prev)
    touched = S.write_version(touched, f"{root}/touched", step)
    clean = clean_orders(layers, touched)
    clean["orders"] = S.write_version(clean["orders"], f"{root}/orders", step)
    # These orders need no day before their own earliest one.
    lines = FT.order_item_lines(clean, dict(dims), D.calendar(clean["orders"], as_of))
    lines = S.write_version(lines, f"{root}/lines", step)
    order_day = clean["orders"].select("order_id", year_month("order_date").alias("order_month"))
    fact = FT.fact_rows(lines).join(order_day, "order_id", "left")
    MonthlyFact(spark, root).write_step(fact, touched, step)
    pending = FT.pending_rows(lines)
    if pending_prev is not None:
        pending = pending_prev.join(touched, "order_id", "left_anti").unionByName(pending)
    S.write_version(pending, pend_root, step)
