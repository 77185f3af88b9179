"""Supply-chain questions over suppliers, products, order rows and shipments.

Tables (DataFrames) the queries expect:

* ``suppliers``: supplier_id, supplier_name, contact_person, phone_number, email
* ``products``: product_id, product_name, description, unit_price, quantity_in_stock, category
* ``orders``: order_id, product_id, supplier_id, order_date (date), quantity_ordered, order_status
  (one row per order line; an order id may repeat)
* ``shipments``: shipment_id, order_id, shipment_date, delivery_date, shipping_company, tracking_number

Revenue is unit price times quantity over order rows of every status. Means and
percentages are rounded half up to 4 places, as decimal.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, year_month
from tessera.operators.relational import top_k


@dataclass
class SupplyChain:
    suppliers: DataFrame
    products: DataFrame
    orders: DataFrame
    shipments: DataFrame


def _round4(c: Column, precision: int = 14) -> Column:
    return F.round(c.cast("decimal(38,10)"), 4).cast(f"decimal({precision},4)")


def _days(c_end: str = "delivery_date", c_start: str = "shipment_date") -> Column:
    return F.datediff(F.col(c_end), F.col(c_start))


def suppliers_all(t: SupplyChain) -> DataFrame:
    return t.suppliers


def product_prices(t: SupplyChain) -> DataFrame:
    return t.products.select("product_name", "unit_price")


def order_dates(t: SupplyChain) -> DataFrame:
    return t.orders.select("order_id", "order_date")


def shipment_dates(t: SupplyChain) -> DataFrame:
    return t.shipments.select("shipment_id", "shipment_date")


def total_stock(t: SupplyChain) -> DataFrame:
    return t.products.agg(F.sum("quantity_in_stock").cast("long").alias("total_stock"))


def avg_price(t: SupplyChain) -> DataFrame:
    return t.products.agg(F.round(F.avg(F.col("unit_price").cast("decimal(38,10)")), 6).alias("avg_unit_price"))


def max_quantity(t: SupplyChain) -> DataFrame:
    return t.orders.agg(F.max("quantity_ordered").alias("max_quantity_ordered"))


def contacts(t: SupplyChain) -> DataFrame:
    return t.suppliers.select("supplier_name", "contact_person")


def descriptions(t: SupplyChain) -> DataFrame:
    return t.products.select("product_name", "description")


def tracking(t: SupplyChain) -> DataFrame:
    return t.shipments.select("shipment_id", "shipping_company", "tracking_number")


def orders_with_supplier(t: SupplyChain) -> DataFrame:
    return t.orders.join(t.suppliers, "supplier_id").select("order_id", "order_date", "supplier_name")


def products_above(t: SupplyChain, price: float = 15) -> DataFrame:
    return t.products.where(F.col("unit_price") > price)


def orders_per_supplier(t: SupplyChain) -> DataFrame:
    return t.orders.groupBy("supplier_id").agg(F.count("order_id").cast("long").alias("total_orders"))


def quantity_per_product(t: SupplyChain) -> DataFrame:
    return t.orders.groupBy("product_id").agg(F.sum("quantity_ordered").alias("total_quantity"))


def shipments_with_order(t: SupplyChain) -> DataFrame:
    dates = t.orders.select("order_id", "order_date").distinct()
    return t.shipments.join(dates, "order_id")


def multi_contact(t: SupplyChain, by: str = "supplier_name", n: int = 2) -> DataFrame:
    """Suppliers (grouped by ``by``) with more than ``n`` contacts."""
    return (t.suppliers.groupBy(by).agg(F.count("contact_person").cast("long").alias("contacts"))
            .where(F.col("contacts") > n))


def avg_quantity(t: SupplyChain) -> DataFrame:
    return t.orders.agg(_round4(F.avg("quantity_ordered")).alias("avg_quantity_ordered"))


def orders_per_product(t: SupplyChain) -> DataFrame:
    """Order rows per product, 0 for products never ordered (left join, count of order ids)."""
    counts = t.orders.groupBy("product_id").agg(F.count("order_id").alias("n"))
    return t.products.select("product_id", "product_name").join(counts, "product_id", "left").select(
        "product_id", "product_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_orders"))


def orders_in_status(t: SupplyChain, status: str = "In Progress") -> DataFrame:
    return t.orders.where(F.col("order_status") == status)


def order_date_range(t: SupplyChain) -> DataFrame:
    return t.orders.agg(F.min("order_date").alias("earliest_order_date"), F.max("order_date").alias("latest_order_date"))


def _revenue_rows(t: SupplyChain) -> DataFrame:
    p = t.products.select("product_id", "unit_price")
    return t.orders.join(p, "product_id").withColumn("revenue", F.col("unit_price") * F.col("quantity_ordered"))


def total_revenue(t: SupplyChain) -> DataFrame:
    return _revenue_rows(t).agg(F.sum("revenue").alias("total_revenue"))


def quantity_per_supplier(t: SupplyChain) -> DataFrame:
    q = t.orders.groupBy("supplier_id").agg(F.sum("quantity_ordered").alias("total_quantity"))
    return q.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", "total_quantity")


def priciest_products(t: SupplyChain) -> DataFrame:
    top = t.products.agg(F.max("unit_price")).scalar()
    return t.products.where(F.col("unit_price") == top)


def order_details(t: SupplyChain) -> DataFrame:
    return (t.orders.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
            .join(t.products.select("product_id", "product_name"), "product_id")
            .select("order_id", "order_date", "supplier_name", "product_name", "quantity_ordered"))


def largest_orders(t: SupplyChain, k: int = 3) -> DataFrame:
    return top_k(t.orders.select("order_id", "product_id", "quantity_ordered"),
                 [F.col("quantity_ordered").desc_nulls_last(), F.col("order_id").asc(), F.col("product_id").asc()], k)


def _completion(df: DataFrame, keys: list[str]) -> DataFrame:
    rate = F.count_if(F.col("order_status") == "Completed") * 100 / F.count(F.lit(1))
    return df.groupBy(*keys).agg(_round4(rate, 10).alias("completion_rate"))


def completion_rate(t: SupplyChain) -> DataFrame:
    """Percentage of order rows that are completed; NULL when there are no rows."""
    rate = F.when(F.count(F.lit(1)) > 0,
                  F.count_if(F.col("order_status") == "Completed") * 100 / F.count(F.lit(1)))
    return t.orders.agg(_round4(rate, 10).alias("completion_rate"))


def shipments_per_carrier(t: SupplyChain) -> DataFrame:
    return t.shipments.groupBy("shipping_company").agg(F.count(F.lit(1)).cast("long").alias("total_shipments"))


def idle_suppliers(t: SupplyChain) -> DataFrame:
    return t.suppliers.join(t.orders.select("supplier_id"), "supplier_id", "left_anti").select(
        "supplier_id", "supplier_name")


def orders_with_shipment(t: SupplyChain) -> DataFrame:
    s = t.shipments.select("order_id", "shipment_date", "delivery_date")
    return t.orders.select("order_id", "order_date").join(s, "order_id", "left").select(
        "order_id", "order_date", "shipment_date", "delivery_date")


def top_suppliers_by_quantity(t: SupplyChain, k: int = 5) -> DataFrame:
    return top_k(quantity_per_supplier(t), [F.col("total_quantity").desc_nulls_last(), F.col("supplier_id").asc()], k)


def revenue_per_supplier(t: SupplyChain) -> DataFrame:
    r = _revenue_rows(t).groupBy("supplier_id").agg(F.sum("revenue").alias("total_revenue"))
    return r.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", F.col("total_revenue").cast("double"))


def carrier_delivery_days(t: SupplyChain) -> DataFrame:
    return t.shipments.groupBy("shipping_company").agg(_round4(F.avg(_days())).alias("average_delivery_time"))


def unordered_products(t: SupplyChain) -> DataFrame:
    return t.products.join(t.orders.select("product_id"), "product_id", "left_anti").select(
        "product_id", "product_name")


def top_carriers(t: SupplyChain, k: int = 3) -> DataFrame:
    return top_k(shipments_per_carrier(t), [F.col("total_shipments").desc(), F.col("shipping_company").asc()], k)


def supplier_completion(t: SupplyChain) -> DataFrame:
    r = _completion(t.orders, ["supplier_id"])
    return r.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", "completion_rate")


def low_stock(t: SupplyChain, below: int = 50) -> DataFrame:
    return t.products.where(F.col("quantity_in_stock") < below).select(
        "product_id", "product_name", F.col("quantity_in_stock").cast("long"))


def top_suppliers_by_revenue(t: SupplyChain, k: int = 5) -> DataFrame:
    return top_k(revenue_per_supplier(t), [F.col("total_revenue").desc_nulls_last(), F.col("supplier_id").asc()], k)


def orders_per_month(t: SupplyChain) -> DataFrame:
    return (t.orders.groupBy(year_month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_orders")).orderBy("month"))


def declining_suppliers(t: SupplyChain, as_of: str | dt.date = dt.date(2001, 6, 1), months: int = 3,
                        fewer_than: int = 3) -> DataFrame:
    """Suppliers whose orders since ``as_of`` minus ``months`` fall in fewer than ``fewer_than`` months."""
    since = F.add_months(F.lit(as_date(as_of)), -months)
    recent = t.orders.where(F.col("order_date") >= since)
    g = recent.groupBy("supplier_id").agg(F.countDistinct(year_month("order_date")).alias("active_months"))
    return (g.where(F.col("active_months") < fewer_than)
            .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
            .select("supplier_id", "supplier_name"))


def supplier_delivery_days(t: SupplyChain) -> DataFrame:
    j = t.orders.select("order_id", "supplier_id").join(
        t.shipments.select("order_id", "shipment_date", "delivery_date"), "order_id")
    g = j.groupBy("supplier_id").agg(_round4(F.avg(_days())).alias("avg_shipment_duration"))
    return g.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", "avg_shipment_duration")


def seasonal_demand(t: SupplyChain) -> DataFrame:
    return (t.orders.groupBy(year_month("order_date").alias("month"))
            .agg(F.sum("quantity_ordered").alias("total_quantity_ordered")).orderBy("month"))


def product_popularity(t: SupplyChain) -> DataFrame:
    counts = t.orders.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("total_orders"))
    return (counts.join(t.products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "total_orders")
            .orderBy(F.col("total_orders").desc(), "product_id"))


def category_profile(t: SupplyChain) -> DataFrame:
    """Per category: rows of products ⋈ order rows ⋈ shipments, mean quantity and mean duration.

    Shipments are summed up per order first, so the joins never multiply order rows, and the
    order rows per product before they meet the categories. No task keeps a table of single
    order rows.
    """
    cat = t.products.select("product_id", "category")
    ships = t.shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("m"), F.count(_days()).alias("md"), F.sum(_days()).alias("d"))
    lines = t.orders.select("product_id", "order_id", "quantity_ordered").join(ships, "order_id")
    # Means skip NULLs, as AVG does: each joined row counts in a mean only when its value
    # is present, so the denominators count present values, not rows.
    per_product = lines.groupBy("product_id").agg(
        F.sum("m").alias("rows"),
        F.sum(F.col("quantity_ordered") * F.col("m")).alias("sum_q"),
        F.sum(F.when(F.col("quantity_ordered").isNotNull(), F.col("m")).otherwise(0)).alias("n_q"),
        F.sum("d").alias("sum_d"),
        F.sum("md").alias("n_d"),
    )
    g = per_product.join(cat, "product_id").groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("rows", "sum_q", "n_q", "sum_d", "n_d")])
    return g.select(
        "category", F.col("rows").cast("long").alias("total_orders"),
        _round4(F.when(F.col("n_q") > 0, F.col("sum_q") / F.col("n_q"))).alias("avg_quantity_ordered"),
        _round4(F.when(F.col("n_d") > 0, F.col("sum_d") / F.col("n_d"))).alias("avg_shipment_duration"),
    )


def forward_demand(t: SupplyChain, as_of: str | dt.date = dt.date(2001, 1, 1), months: int = 6) -> DataFrame:
    start = F.lit(as_date(as_of))
    rows = t.orders.where(F.col("order_date").between(start, F.add_months(start, months)))
    return (rows.groupBy(year_month("order_date").alias("month"))
            .agg(F.sum("quantity_ordered").alias("total_quantity_ordered")).orderBy("month"))
