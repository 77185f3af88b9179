"""Demand forecast against numpy's least-squares fit on the zero-filled monthly series.

The order rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import numpy as np

from tessera.supply.forecast import demand_forecast
from tessera.supply.queries import SupplyChain

ORDERS = [  # (product, date, quantity); product 2 has no orders in February
    (1, dt.date(2024, 1, 5), 10.0), (1, dt.date(2024, 1, 20), 5.0), (1, dt.date(2024, 2, 3), 12.0),
    (1, dt.date(2024, 3, 9), 20.0), (1, dt.date(2024, 4, 1), 22.0),
    (2, dt.date(2024, 1, 9), 30.0), (2, dt.date(2024, 3, 9), 10.0), (2, dt.date(2024, 4, 9), 1.0),
    (3, None, 99.0),
]


def test_forecast_matches_least_squares(spark):
    orders = spark.createDataFrame(
        [(i, p, 0, d, q, "Completed") for i, (p, d, q) in enumerate(ORDERS)],
        "order_id long, product_id long, supplier_id long, order_date date, quantity_ordered double, order_status string")
    products = spark.createDataFrame([(1, "a", "", 1.0, 40, "x"), (2, "b", "", 1.0, 0, "x")],
                                     "product_id long, product_name string, description string, unit_price double, "
                                     "quantity_in_stock long, category string")
    empty = spark.createDataFrame([], "supplier_id long, supplier_name string")
    t = SupplyChain(empty, products, orders, spark.createDataFrame([], "order_id long"))
    got = {(r.product_id, r.forecast_month): r for r in demand_forecast(t, horizon=2).collect()}
    series = {1: [15.0, 12.0, 20.0, 22.0], 2: [30.0, 0.0, 10.0, 1.0]}
    for p, ys in series.items():
        slope, intercept = np.polyfit(np.arange(4), ys, 1)
        for step, month in ((1, "2024-05"), (2, "2024-06")):
            expected = max(intercept + slope * (3 + step), 0.0)
            row = got[(p, month)]
            assert abs(row.forecast_quantity - round(expected, 4)) < 1e-6
            assert row.history_months == 4 and row.last_month_quantity == ys[-1]
    assert got[(1, "2024-05")].needs_restock is False
    assert got[(2, "2024-05")].needs_restock is (got[(2, "2024-05")].forecast_quantity > 0)
    assert not any(p == 3 for p, _ in got)
