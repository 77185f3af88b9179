"""Plans of the main jobs: JVM-only, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import re

from tessera.plans.inspect import has_cartesian_product, pushed_filters, python_operators, read_schemas
from tessera.sales import jobs as S
from tessera.supply.queries import SupplyChain, category_profile
from tessera.warehouse import jobs as W


def test_warehouse_plans_stay_in_the_jvm(spark, sf001):
    for job in (W.wh_fact_order_item, W.wh_kpi_restaurant, W.wh_dim_customer, W.wh_duplicate_keys,
                W.wh_customer_changes):
        df = job(spark, sf001)
        assert python_operators(df) == [], job.__name__
        assert not has_cartesian_product(df), job.__name__


def test_scans_read_only_needed_columns(spark, sf001):
    schemas = read_schemas(W.wh_kpi_yearly(spark, sf001))
    # The order-line scan reads the eight landed columns and the lineage it orders by,
    # never the checksum or copy time.
    lines = [s for s in schemas if "orderitemid" in s]
    assert lines and all("_stg_file_md5" not in s and "_copy_data_ts" not in s for s in lines)
    sales = read_schemas(S.sales_by_year_month(spark, sf001))
    assert sales == ["struct<customer_key:bigint,order_date:date,sales_amount:int,quantity:smallint>"]


def test_filters_reach_the_reader(spark, sf001):
    filters = pushed_filters(S.sales_by_year_month(spark, sf001))
    assert any("IsNotNull(order_date)" in f for f in filters)


def test_sales_reports_have_no_cartesian_product(spark, sf001):
    for job in (S.sales_measures, S.sales_key_metrics, S.sales_category_share, S.sales_customer_report):
        df = job(spark, sf001)
        assert not has_cartesian_product(df), job.__name__
        assert python_operators(df) == []


def test_category_profile_keeps_no_table_of_single_order_rows(spark):
    products = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "product_id long, category string")
    orders = spark.createDataFrame([(1, 1, 4), (1, 1, 4), (1, 2, None), (2, 3, 7)], "order_id long, product_id long, quantity_ordered long")
    shipments = spark.sql("SELECT 1L AS order_id, DATE'2024-01-01' AS shipment_date, DATE'2024-01-04' AS delivery_date "
                          "UNION ALL SELECT 1L, DATE'2024-01-01', NULL")
    df = category_profile(SupplyChain(None, products, orders, shipments))
    assert [tuple(map(str, r)) for r in df.collect()] == [("a", "6", "4.0000", "3.0000")]
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", df._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("product_id" in k and "order_id" in k for k in keys)
