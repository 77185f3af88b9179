"""Checks of the warehouse against itself: prices, totals, declared rules, and how long lines waited."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_date
from tessera.operators.asof import in_force
from tessera.warehouse import clean as C
from tessera.warehouse.dims import DEFAULT_AS_OF
from tessera.warehouse.entities import ENTITIES

# Columns that must hold a value, and the greatest number of characters in others, per clean table.
REQUIRED = {
    "location": ("city", "state", "state_code", "zip_code", "active_flag", "created_ts"),
    "restaurant": ("name",),
    "customer": ("name",),
    "menu": ("item_name", "description", "price"),
    "delivery_agent": ("name", "phone", "vehicle_type"),
}
LONGEST = {
    "location": {"city": 100, "state": 100, "state_code": 2, "city_tier": 6, "zip_code": 10, "active_flag": 10},
    "restaurant": {"name": 100, "restaurant_phone": 15, "operating_hours": 100, "active_flag": 10, "open_status": 10, "locality": 100},
    "customer": {"name": 100, "mobile": 15, "email": 100, "login_by_using": 50, "gender": 10},
}
# Stage columns that hold one of a few codes, spelled in more ways than there are codes.
CODED = {
    "location": ("activeflag",),
    "restaurant": ("activeflag", "openstatus"),
    "customer": ("loginbyusing", "gender"),
    "address": ("primaryflag", "addresstype"),
    "menu": ("category", "availability", "itemtype"),
    "delivery_agent": ("vehicletype", "status", "gender"),
    "orders": ("status", "paymentmethod"),
    "delivery": ("deliverystatus",),
}


def menu_price_audit(items: DataFrame, menu_versions: DataFrame) -> DataFrame:
    """Order lines whose price is not the dish's menu price at the time the line was created."""
    lines = items.select("order_item_id", F.col("order_id_fk").alias("order_id"), F.col("menu_id_fk").alias("menu_id"), "created_dt", "price")
    versions = menu_versions.select("menu_id", "eff_start_date", "eff_end_date", F.col("price").alias("menu_price"))
    priced = in_force(lines, versions, "menu_id", "created_dt", "eff_start_date", "eff_end_date", ["menu_price"])
    return priced.where(~F.col("price").eqNullSafe(F.col("menu_price"))).select(
        "order_item_id", "order_id", "menu_id", "created_dt", "price", "menu_price",
        (F.col("price") - F.col("menu_price")).cast("decimal(11,2)").alias("difference"),
    )


def order_total_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose total is missing or differs from the sum of their lines."""
    sums = items.groupBy(F.col("order_id_fk").alias("order_id")).agg(F.count("*").alias("line_count"), F.sum("subtotal").alias("lines_total"))
    lines_total = F.coalesce("lines_total", F.lit(0)).cast("decimal(38,2)")
    both = orders.select("order_id", "total_amount").join(sums, "order_id", "left").withColumn("lines_total", lines_total)
    return both.where(~F.col("total_amount").eqNullSafe(F.col("lines_total"))).select(
        "order_id", "total_amount", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"), "lines_total",
        (F.col("total_amount") - F.col("lines_total")).cast("decimal(38,2)").alias("difference"),
    )


def constraint_report(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Values of the clean tables that are missing where required, or longer than declared."""
    frames = []
    for name, required in REQUIRED.items():
        def violation(column: str, kind: str, broken: Column) -> Column:
            return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("violation")))

        found = [violation(c, "missing", F.col(c).isNull()) for c in required]
        found += [violation(c, "too long", F.length(c) > most) for c, most in LONGEST.get(name, {}).items()]
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in ENTITIES[name].key_names])
        rows = clean[name].select(key.alias("business_key"), F.explode(F.array_compact(F.array(*found))).alias("v"))
        frames.append(rows.select(F.lit(name).alias("table_name"), "v.column_name", "business_key", "v.violation"))
    return reduce(DataFrame.unionByName, frames)


def value_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """How often each spelling occurs in the coded stage columns, most frequent first.

    Each table is read once and its columns' values are counted before they are shuffled.
    """
    frames = []
    for name, columns in CODED.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        rows = stages[name].select(F.lit(ENTITIES[name].stage_table).alias("table_name"), F.inline(pairs))
        frames.append(rows.groupBy("table_name", "column_name", "value").agg(F.count("value").alias("occurrences")))
    return reduce(DataFrame.unionByName, frames).orderBy("table_name", "column_name", F.desc("occurrences"), "value")


# ---- waiting lines -------------------------------------------------------------------------

def _leading(snapshots: DataFrame, group: Sequence[str], member: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Which member of each group led after each batch: its ``columns``, from ``since`` until before ``until``.

    ``snapshots`` has a row per member and batch that changed it. The leader is the greatest by ``order``.
    """
    by_member = Window.partitionBy(*group, *member).orderBy("_batch")
    spans = snapshots.withColumn("_next", F.lead("_batch").over(by_member)).withColumnRenamed("_batch", "_since")
    moments = snapshots.select(*group, F.col("_batch").alias("since")).distinct()
    live = (F.col("_since") <= F.col("since")) & (F.col("_next").isNull() | (F.col("_next") > F.col("since")))
    best = moments.join(spans, list(group)).where(live).groupBy(*group, "since").agg(
        F.max(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], *columns)).alias("_best"))
    until = F.lead("since").over(Window.partitionBy(*group).orderBy("since"))
    return best.select(*group, "since", until.alias("until"), *[F.col(f"_best.{c}").alias(c) for c in columns])


def late_lines(stages: Mapping[str, DataFrame], as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order lines that could enter the fact only some batches after they landed.

    Instead of replaying batches, every row that a line needs gets the time from which it is
    there. What changes over time (an order's latest delivery, a restaurant's location, the
    winner among rows of one line) gives spans; the line enters at the earliest batch at which
    one span of each kind is complete and still lasts.
    """
    typed = {n: C.typed_rows(stages[n], e) for n, e in ENTITIES.items()}

    def since(entity: str, key: str, name: str) -> DataFrame:
        """(name, name_since): the batch from which each key of an entity is there."""
        rows = typed[entity].select(F.expr(key).alias(name), "_stg_file_load_ts").where(F.col(name).isNotNull())
        return rows.groupBy(name).agg(F.min("_stg_file_load_ts").alias(f"{name}_since"))

    def leading(entity: str, group: dict[str, str], member: list[str], order: list[str], columns: list[str], name: str) -> DataFrame:
        rows = C.clean_snapshots(stages[entity], ENTITIES[entity], typed[entity]).withColumnsRenamed(group)
        return _leading(rows, list(group.values()), member, order, columns).withColumnsRenamed({"since": f"{name}_since", "until": f"{name}_until"})

    e = ENTITIES["orders"]
    orders = C.state_to_clean(C.reduce_state(C.to_state(typed["orders"], e), e), e)
    orders = orders.where(F.to_date("order_date") <= F.lit(as_date(as_of))).select(
        "order_id", F.col("customer_id_fk").alias("customer_id"), F.col("restaurant_id_fk").alias("restaurant_id"))
    restaurants = leading("restaurant", {"restaurant_id": "restaurant_id"}, [], [], ["location_id_fk"], "restaurant")
    deliveries = leading("delivery", {"order_id_fk": "order_id"}, ["delivery_id", "delivery_agent_id_fk"],
                         ["delivery_date", "modified_date", "delivery_id", "delivery_agent_id_fk"],
                         ["customer_address_id_fk", "delivery_agent_id_fk"], "delivery")
    lines = leading("order_item", {"order_item_id": "order_item_id", "order_id_fk": "order_id"}, ["menu_id_fk"],
                    ["modified_dt", "menu_id_fk"], ["menu_id_fk"], "line")

    ready = (
        orders.join(since("orders", "order_id", "order_id"), "order_id")
        .join(since("customer", "try_cast(customer_id AS bigint)", "customer_id"), "customer_id")
        .join(restaurants, "restaurant_id")
        .join(since("location", "location_id", "location_id_fk"), "location_id_fk")
        .join(deliveries, "order_id")
        .join(since("address", "address_id", "customer_address_id_fk"), "customer_address_id_fk")
        .join(since("delivery_agent", "delivery_agent_id", "delivery_agent_id_fk"), "delivery_agent_id_fk")
    )
    lines = lines.join(since("menu", "menu_id", "menu_id_fk"), "menu_id_fk", "left")
    both = lines.join(ready, "order_id")
    start = F.greatest(*[F.col(c) for c in both.columns if c.endswith("_since")])
    until = F.least(*[F.col(c) for c in both.columns if c.endswith("_until")])  # NULL: still lasts
    entered = both.where(F.col("menu_id_fk_since").isNotNull() & (until.isNull() | (start < until)))
    entered = entered.groupBy("order_item_id", "order_id").agg(F.min(start).alias("fact_batch"))
    landed = typed["order_item"].groupBy("order_item_id", F.col("order_id_fk").alias("order_id")).agg(
        F.min("_stg_file_load_ts").alias("landed_batch"))
    late = entered.join(landed, ["order_item_id", "order_id"]).where("fact_batch > landed_batch")

    # One row per file time: bounded by the calendar, so a single task may number them.
    times = reduce(DataFrame.unionByName, [df.select("_stg_file_load_ts") for df in stages.values()]).distinct()
    numbered = times.select("_stg_file_load_ts", F.row_number().over(Window.orderBy("_stg_file_load_ts")).alias("n"))
    place = lambda c: numbered.select(F.col("_stg_file_load_ts").alias(c), F.col("n").alias(f"{c}_n"))
    return late.join(place("landed_batch"), "landed_batch").join(place("fact_batch"), "fact_batch").select(
        "order_item_id", "order_id", "landed_batch", "fact_batch",
        (F.col("fact_batch_n") - F.col("landed_batch_n")).cast("long").alias("batches_waited"))
