"""Audits of the warehouse and market baskets against reference SQL and small cases made up here."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.operators.asof import in_force
from tessera.sales import jobs as S
from tessera.sales.baskets import BOUGHT_TOGETHER_SQL, bought_together
from tessera.sales.queries import key_metrics
from tessera.warehouse import audit as A
from tessera.warehouse import audit_sql as Q
from tessera.warehouse import jobs as W
from tests.conftest import duck_over
from tests.util import same_rows


@pytest.mark.parametrize("fn,sql", [
    (W.wh_menu_price_audit, Q.MENU_PRICE_AUDIT_SQL), (W.wh_order_total_check, Q.ORDER_TOTAL_CHECK_SQL),
    (W.clean_value_counts, Q.VALUE_COUNTS_SQL), (S.sales_bought_together, BOUGHT_TOGETHER_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_root, fn, sql):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        got, exp = fn(spark, folder), duck_over(folder).execute(sql)
        assert got.columns == [d[0] for d in exp.description]
        rows = got.collect()
        assert rows
        same_rows(rows, exp.fetchall())


def test_version_in_force_at_boundaries_and_gaps(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    versions = spark.createDataFrame([(1, day(2), day(4), 10), (1, day(4), day(6), None), (1, day(8), None, 30), (None, day(1), None, 99)],
                                     "k int, since timestamp_ntz, until timestamp_ntz, price int")
    rows = spark.createDataFrame([(1, day(d), d) for d in range(1, 10)] + [(1, None, 20), (2, day(3), 21), (None, day(3), 22)],
                                 "k int, at timestamp_ntz, n int")
    got = {r.n: r.price for r in in_force(rows, versions, "k", "at", "since", "until", ["price"]).collect()}
    assert got == {1: None, 2: 10, 3: 10, 4: None, 5: None, 6: None, 7: None, 8: 30, 9: 30, 20: None, 21: None, 22: None}


def test_large_orders_are_paired_in_lanes(spark):
    baskets = {"big": list(range(40)), "small": [1, 2, 2], "one": [3], "none": [None]}
    sales = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_number string, product_key long")
    products = spark.createDataFrame([(1, "Bell")], "product_key long, product_name string")
    got = {(r.product_key_a, r.product_key_b): r for r in bought_together(sales, products, per_lane=7).collect()}
    expected = Counter(p for ps in baskets.values() for p in combinations(sorted({x for x in ps if x is not None}), 2))
    assert {k: r.orders for k, r in got.items()} == expected
    assert (got[1, 2].lift, got[1, 2].product_name_a, got[1, 2].product_name_b) == (2 * 3 / (2 * 2), "Bell", None)


def test_constraint_report(spark):
    text = lambda **c: spark.range(1).select(*[F.lit(v).cast("string").alias(k) for k, v in c.items()])
    clean = {
        "location": text(location_id="7", city=None, state="x" * 101, state_code="DL", city_tier="Tier-1", zip_code="", active_flag="Yes", created_ts="t"),
        "restaurant": text(restaurant_id="8", name="é" * 100, restaurant_phone="0" * 16, operating_hours="", active_flag="", open_status="", locality=""),
        "customer": text(customer_id="9", name=None, mobile="", email="", login_by_using="", gender="x" * 11),
        "menu": text(menu_id="1", item_name="", description="", price=None),
        "delivery_agent": text(delivery_agent_id="2", name="a", phone="b", vehicle_type="c"),
    }
    assert sorted(map(tuple, A.constraint_report(clean).collect())) == [
        ("customer", "gender", "9", "too long"), ("customer", "name", "9", "missing"), ("location", "city", "7", "missing"),
        ("location", "state", "7", "too long"), ("menu", "price", "1", "missing"), ("restaurant", "restaurant_phone", "8", "too long")]


def test_key_metrics_worked_out_by_hand(spark):
    sales = spark.createDataFrame([("A", 10, 2, 5), ("A", 20, 1, 20), ("B", None, 3, None), ("B", 7, None, 8)],
                                  "order_number string, sales_amount int, quantity int, price int")
    products = spark.createDataFrame([("Bell",), ("Bell",), ("Lamp",), (None,)], "product_name string")
    customers = spark.range(5).select(F.col("id").alias("customer_key"))
    assert dict(map(tuple, key_metrics(sales, products, customers).collect())) == {
        "Total Sales": 37, "Total Quantity": 6, "Average Price": 11, "Total Orders": 2, "Total Products": 2, "Total Customers": 5}
