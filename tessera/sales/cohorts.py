"""Customer retention by the month of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CUSTOMER_COHORTS_SQL = """
WITH sale AS (
    SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month, sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
),
started AS (SELECT customer_key, min(month) AS cohort_month FROM sale GROUP BY customer_key),
size AS (SELECT cohort_month, count(*) AS n FROM started GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, any_value(n) AS cohort_customers,
       count(DISTINCT customer_key) AS active_customers, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM sale JOIN started USING (customer_key) JOIN size USING (cohort_month) GROUP BY cohort_month, month
"""


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers still buying, and their revenue.

    Sales are summed per customer and month before anything else, so a customer's window holds
    one row per month. Sales without a date or customer are left out.
    """
    dated = sales.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
    month = F.trunc("order_date", "month").alias("month")
    monthly = dated.groupBy("customer_key", month).agg(F.sum("sales_amount").cast("long").alias("revenue"))
    started = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    grid = started.groupBy("cohort_month", later).agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return grid.select("cohort_month", "months_later", everyone.alias("cohort_customers"), "active_customers", "revenue")
