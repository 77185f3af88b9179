"""Queries against their reference SQL (DuckDB) on the sf0.01 tables and the odd tables.

The odd tables repeat rows and keys and carry NULLs where the regular tables have none.
"""

from __future__ import annotations

import os

import pytest

from tessera.sales import jobs as S
from tessera.sales import queries as Q
from tessera.warehouse import jobs as W
from tessera.warehouse import sql as WS
from tests.conftest import duck_over
from tests.util import same_rows

SALES = [
    (S.sales_countries, Q.COUNTRIES_SQL), (S.sales_product_hierarchy, Q.PRODUCT_HIERARCHY_SQL),
    (S.sales_order_date_range, Q.ORDER_DATE_RANGE_SQL), (S.sales_customer_age_range, Q.CUSTOMER_AGE_RANGE_SQL),
    (S.sales_measures, Q.MEASURES_SQL), (S.sales_customers_by_country, Q.CUSTOMERS_BY_COUNTRY_SQL), (S.sales_customers_by_gender, Q.CUSTOMERS_BY_GENDER_SQL),
    (S.sales_products_by_category, Q.PRODUCTS_BY_CATEGORY_SQL), (S.sales_avg_cost_by_category, Q.AVG_COST_BY_CATEGORY_SQL),
    (S.sales_revenue_by_category, Q.REVENUE_BY_CATEGORY_SQL), (S.sales_revenue_by_customer, Q.REVENUE_BY_CUSTOMER_SQL),
    (S.sales_items_by_country, Q.ITEMS_BY_COUNTRY_SQL), (S.sales_top_products, Q.TOP_PRODUCTS_SQL),
    (S.sales_ranked_products, Q.RANKED_PRODUCTS_SQL), (S.sales_bottom_products, Q.BOTTOM_PRODUCTS_SQL),
    (S.sales_top_customers, Q.TOP_CUSTOMERS_SQL), (S.sales_fewest_orders, Q.FEWEST_ORDERS_SQL),
    (S.sales_by_year_month, Q.BY_YEAR_MONTH_SQL), (S.sales_by_month_start, Q.BY_MONTH_START_SQL),
    (S.sales_by_month_label, Q.BY_MONTH_LABEL_SQL), (S.sales_cumulative, Q.CUMULATIVE_SQL),
    (S.sales_product_yoy, Q.PRODUCT_YOY_SQL), (S.sales_cost_segments, Q.COST_SEGMENTS_SQL),
    (S.sales_customer_segments, Q.CUSTOMER_SEGMENTS_SQL), (S.sales_category_share, Q.CATEGORY_SHARE_SQL),
    (S.sales_customer_report, Q.CUSTOMER_REPORT_SQL), (S.sales_product_report, Q.PRODUCT_REPORT_SQL),
]

WAREHOUSE = [
    (W.wh_enrich_location, WS.ENRICH_LOCATION_SQL), (W.wh_load_history, WS.LOAD_HISTORY_SQL),
    (W.wh_table_profile, WS.TABLE_PROFILE_SQL), (W.wh_rejected_rows, WS.REJECTED_ROWS_SQL),
    (W.wh_duplicate_keys, WS.DUPLICATE_KEYS_SQL), (W.wh_kpi_yearly, WS.KPI_YEARLY_SQL),
    (W.wh_kpi_monthly, WS.KPI_MONTHLY_SQL), (W.wh_kpi_weekday, WS.KPI_WEEKDAY_SQL),
    (W.wh_kpi_restaurant, WS.KPI_RESTAURANT_SQL), (W.wh_pending_order_items, WS.PENDING_ORDER_ITEMS_SQL),
    (W.wh_column_profile, WS.COLUMN_PROFILE_SQL), (W.wh_orphan_report, WS.ORPHAN_REPORT_SQL),
    (W.wh_dim_date, WS.DIM_DATE_SQL), (W.wh_customer_changes, WS.CUSTOMER_CHANGES_SQL),
    (W.wh_change_counts, WS.CHANGE_COUNTS_SQL), (W.wh_load_orders, WS.LOAD_ORDERS_SQL),
    (W.wh_load_menu, WS.LOAD_MENU_SQL), (W.wh_load_address, WS.LOAD_ADDRESS_SQL),
    (W.wh_load_delivery_agent, WS.LOAD_DELIVERY_AGENT_SQL), (W.wh_load_restaurant, WS.LOAD_RESTAURANT_SQL),
    (W.wh_dim_delivery_agent, WS.DIM_DELIVERY_AGENT_KEYED_SQL), (W.wh_dim_menu, WS.DIM_MENU_SQL),
]


def _folders(data_root):
    return [os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")]


@pytest.mark.parametrize("fn,sql", SALES, ids=[f.__name__ for f, _ in SALES])
def test_sales_matches_sql(spark, data_root, fn, sql):
    for folder in _folders(data_root):
        got = fn(spark, folder)
        exp = duck_over(folder).execute(sql)
        assert [c.lower() for c in got.columns] == [d[0].lower() for d in exp.description]
        same_rows(got.collect(), exp.fetchall())


@pytest.mark.parametrize("fn,sql", WAREHOUSE, ids=[f.__name__ for f, _ in WAREHOUSE])
def test_warehouse_matches_sql(spark, data_root, fn, sql):
    for folder in _folders(data_root):
        got = fn(spark, folder)
        exp = duck_over(folder).execute(sql)
        assert [c.lower() for c in got.columns] == [d[0].lower() for d in exp.description]
        same_rows(got.collect(), exp.fetchall())


def test_fact_lines_match_sql_apart_from_keys(spark, data_root):
    for folder in _folders(data_root):
        fact = W.wh_fact_order_item(spark, folder)
        rows = fact.select("order_item_id", "order_id", "quantity", "price", "subtotal", "delivery_status",
                           "estimated_time").collect()
        same_rows(rows, duck_over(folder).execute(WS.FACT_LINES_SQL).fetchall())
        keys = fact.select("order_item_fact_sk").distinct().count()
        assert keys == len(rows)


def test_clean_order_lines_match_sql_apart_from_keys(spark, data_root):
    for folder in _folders(data_root):
        got = W.wh_load_order_item(spark, folder).drop("order_item_sk").collect()
        same_rows(got, duck_over(folder).execute(WS.ORDER_ITEMS_SQL).fetchall())


def test_rider_history_matches_sql_apart_from_keys(spark, data_root):
    for folder in _folders(data_root):
        dim = W.wh_dim_delivery_agent(spark, folder)
        got = dim.drop("delivery_agent_hk").collect()
        same_rows(got, duck_over(folder).execute(WS.DIM_DELIVERY_AGENT_SQL).fetchall())
        assert dim.select("delivery_agent_hk").distinct().count() == len(got)


def test_diner_history_matches_sql_apart_from_keys(spark, data_root):
    for folder in _folders(data_root):
        got = W.wh_dim_customer(spark, folder).drop("customer_hk").collect()
        same_rows(got, duck_over(folder).execute(WS.DIM_CUSTOMER_SQL).fetchall())
