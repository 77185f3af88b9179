"""Warehouse jobs over a folder of stage tables (``<folder>/stg_<entity>.parquet``).

Each job takes ``(spark, folder)`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table
from tessera.warehouse import audit as A
from tessera.warehouse import clean as C
from tessera.warehouse import dims as D
from tessera.warehouse import fact as FT
from tessera.warehouse import recovery as RC
from tessera.warehouse import reports as R
from tessera.warehouse.enrich import enrich_location
from tessera.warehouse.entities import DIMENSIONS, ENTITIES
from tessera.warehouse.kpi import revenue_kpis

DEFAULT_CUT = dt.datetime(2024, 7, 1)


def read_stages(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, e.stage_table) for name, e in ENTITIES.items()}


def load_entity(spark: SparkSession, folder: str, name: str, with_sk: bool = True) -> DataFrame:
    """The clean table of an entity; ``with_sk=False`` skips the surrogate key for jobs
    that only join on business keys (a key assignment is a join Spark cannot prune)."""
    e = ENTITIES[name]
    stage = read_table(spark, folder, e.stage_table)
    if with_sk:
        return C.clean_table(stage, e)
    return C.state_to_clean(C.reduce_state(C.to_state(C.typed_rows(stage, e), e), e), e)


def dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    e = ENTITIES[name]
    return D.dimension_history(read_table(spark, folder, e.stage_table), e)


def order_lines(spark: SparkSession, folder: str, as_of: str | dt.date = D.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Every clean order line resolved against the warehouse, and the calendar."""
    clean = {n: load_entity(spark, folder, n, with_sk=False) for n in ("orders", "order_item", "delivery")}
    dims = {n: dimension(spark, folder, n) for n in DIMENSIONS}
    cal = D.calendar(clean["orders"], as_of)
    return FT.order_item_lines(clean, dims, cal), cal


# ---- clean loads ----------------------------------------------------------------------

def wh_enrich_location(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_location(read_table(spark, folder, "stg_location"))


def wh_load_location(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "location")


def wh_load_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "restaurant")


def wh_load_customer(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "customer")


def wh_load_address(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "address")


def wh_load_menu(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "menu")


def wh_load_delivery_agent(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "delivery_agent")


def wh_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "orders")


def wh_load_order_item(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "order_item")


def wh_load_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return load_entity(spark, folder, "delivery")


# ---- dimensions -----------------------------------------------------------------------

def wh_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder, "location")


def wh_dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder, "restaurant")


def wh_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder, "customer")


def wh_dim_address(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder, "address")


def wh_dim_menu(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder, "menu")


def wh_dim_delivery_agent(spark: SparkSession, folder: str) -> DataFrame:
    return dimension(spark, folder, "delivery_agent")


def wh_dim_date(spark: SparkSession, folder: str, as_of: str | dt.date = D.DEFAULT_AS_OF) -> DataFrame:
    return D.calendar(load_entity(spark, folder, "orders", with_sk=False), as_of)


# ---- fact and KPIs --------------------------------------------------------------------

def wh_fact_order_item(spark: SparkSession, folder: str, as_of: str | dt.date = D.DEFAULT_AS_OF) -> DataFrame:
    lines, _ = order_lines(spark, folder, as_of)
    return FT.fact_rows(lines)


def wh_pending_order_items(spark: SparkSession, folder: str, as_of: str | dt.date = D.DEFAULT_AS_OF) -> DataFrame:
    lines, _ = order_lines(spark, folder, as_of)
    return FT.pending_rows(lines)


def _kpi(spark: SparkSession, folder: str, by: list[str], delivered_only: bool) -> DataFrame:
    lines, cal = order_lines(spark, folder)
    fact = FT.fact_rows(lines)
    restaurants = dimension(spark, folder, "restaurant") if "restaurant_name" in by else None
    return revenue_kpis(fact, cal, by, delivered_only, restaurants)


def wh_kpi_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, ["year"], True)


def wh_kpi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, ["year", "month"], True)


def wh_kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, ["year", "month", "day_of_the_month"], True)


def wh_kpi_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, ["year", "month", "day_name"], False)


def wh_kpi_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, ["year", "month", "delivery_status", "restaurant_name"], False)


# ---- operational reports ----------------------------------------------------------------

def wh_load_history(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    return R.load_history(read_stages(spark, folder), since)


def wh_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.quarantine(read_stages(spark, folder))


def wh_recover_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    return RC.recovered_lines(read_stages(spark, folder))


def wh_dim_changes_since(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_CUT) -> DataFrame:
    return R.dimension_changes({n: dimension(spark, folder, n) for n in DIMENSIONS}, since)


def wh_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_keys(read_stages(spark, folder))


def wh_orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.orphan_report({n: load_entity(spark, folder, n, with_sk=False) for n in ENTITIES})


def wh_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.column_profile(read_stages(spark, folder))


SALES_TABLES = ("dim_customers", "dim_products", "fact_sales")


def wh_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    tables = {e.stage_table: read_table(spark, folder, e.stage_table) for e in ENTITIES.values()}
    tables.update({t: read_table(spark, folder, t) for t in SALES_TABLES})
    return R.table_profile(tables)


def wh_customer_changes(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    return R.net_changes(read_table(spark, folder, "stg_customer"), ENTITIES["customer"], cut)


def wh_change_counts(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    from tessera.operators.merge import change_counts

    return change_counts(wh_customer_changes(spark, folder, cut))


def wh_masked_customer(spark: SparkSession, folder: str) -> DataFrame:
    return R.masked(load_entity(spark, folder, "customer"))


# ---- audits ---------------------------------------------------------------------------------

def wh_menu_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.menu_price_audit(load_entity(spark, folder, "order_item", with_sk=False), dimension(spark, folder, "menu"))


def wh_order_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_total_check(*[load_entity(spark, folder, n, with_sk=False) for n in ("orders", "order_item")])


def wh_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.constraint_report({n: load_entity(spark, folder, n, with_sk=False) for n in A.REQUIRED})


def clean_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.value_counts(read_stages(spark, folder))


def wh_fact_late_lines(spark: SparkSession, folder: str, as_of: str | dt.date = D.DEFAULT_AS_OF) -> DataFrame:
    return A.late_lines(read_stages(spark, folder), as_of)
