"""Monthly demand forecast per product, for replenishment.

A least-squares linear trend per product over the monthly quantities of the whole order
history, months without orders counting as zero demand, projected ``horizon`` months past
the last month of history (negative projections are clipped to zero). Everything is a
sum: per product only Σy and Σxy come from the data (one partial aggregation); n, Σx and
Σx² follow from the shared month range in closed form, so no per-product series is
materialised, densified or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.supply.queries import SupplyChain


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def demand_forecast(t: SupplyChain, horizon: int = 3) -> DataFrame:
    """Per product and future month: the trend forecast, recent demand and stock cover.

    Columns: product_id, product_name, forecast_month ('yyyy-MM'), forecast_quantity,
    history_months, last_month_quantity, quantity_in_stock, needs_restock (stock below the
    forecast for that month).
    """
    orders = t.orders.where(F.col("order_date").isNotNull()).withColumn("_m", _month_index("order_date"))
    span = orders.agg(F.struct(F.min("_m").alias("m0"), F.max("_m").alias("m1"))).scalar()
    m0, m1 = span.getField("m0"), span.getField("m1")
    x = F.col("_m") - m0
    per = orders.groupBy("product_id").agg(
        F.sum("quantity_ordered").cast("double").alias("sy"),
        F.sum(x.cast("double") * F.col("quantity_ordered")).alias("sxy"),
        F.sum(F.when(F.col("_m") == m1, F.col("quantity_ordered")).otherwise(0)).cast("double")
         .alias("last_month_quantity"),
    )
    n = (m1 - m0 + 1).cast("double")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * F.col("sxy") - sx * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sx) / n
    fit = per.select("product_id", "sy", "last_month_quantity", slope.alias("slope"), intercept.alias("intercept"),
                     n.cast("long").alias("history_months"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    future = fit.select("*", steps)
    month_idx = (m1 + F.col("step"))
    xf = (month_idx - m0).cast("double")
    forecast = F.greatest(F.col("intercept") + F.col("slope") * xf, F.lit(0.0))
    out = future.select(
        "product_id",
        F.format_string("%04d-%02d", F.floor(month_idx / 12).cast("int"), (month_idx % 12 + 1).cast("int"))
         .alias("forecast_month"),
        F.round(forecast, 4).alias("forecast_quantity"),
        "history_months", "last_month_quantity",
    )
    stock = t.products.select("product_id", "product_name", "quantity_in_stock")
    return out.join(stock, "product_id", "left").select(
        "product_id", "product_name", "forecast_month", "forecast_quantity", "history_months",
        "last_month_quantity", "quantity_in_stock",
        (F.col("quantity_in_stock") < F.col("forecast_quantity")).alias("needs_restock"),
    )
