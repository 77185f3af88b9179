"""Sales analytics over a star of ``fact_sales``, ``dim_customers`` and ``dim_products``.

Money is whole, so averages and quotients of money truncate toward zero. Joins go from
the fact to a dimension with a left join: lines whose key matches no dimension row form
one NULL group rather than disappearing. Each query is a function of DataFrames; the
``*_SQL`` constants state the same result in SQL over tables of the same names and are
used to test the DataFrame versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, month_boundaries, month_label
from tessera.operators.relational import band, rank_at_most, share_of_total, top_k, truncated_mean, truncating_div

DEFAULT_AS_OF = dt.date(2025, 1, 15)


def _with_products(sales: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    return sales.join(products.select("product_key", *cols), "product_key", "left")


def _with_customers(sales: DataFrame, customers: DataFrame, cols: list[str]) -> DataFrame:
    c = customers.select(F.col("customer_key").alias("_ck"), *cols)
    return sales.join(c, sales["customer_key"] == c["_ck"], "left")


# ---- dimension exploration ---------------------------------------------------------------

def countries(customers: DataFrame) -> DataFrame:
    return customers.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers ORDER BY country NULLS FIRST"


def product_hierarchy(products: DataFrame) -> DataFrame:
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST"""


def order_date_range(sales: DataFrame) -> DataFrame:
    r = sales.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return r.withColumn("order_range_months",
                        month_boundaries("first_order_date", "last_order_date").cast("int"))


ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS order_range_months
FROM fact_sales"""


def customer_age_range(customers: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    y = as_date(as_of).year
    r = customers.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    return r.select(
        "oldest_birthdate", (F.lit(y) - F.year("oldest_birthdate")).cast("int").alias("oldest_age"),
        "youngest_birthdate", (F.lit(y) - F.year("youngest_birthdate")).cast("int").alias("youngest_age"),
    )


CUSTOMER_AGE_RANGE_SQL = """
SELECT min(birthdate) AS oldest_birthdate, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers"""


# ---- measures ----------------------------------------------------------------------------

def measures(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Eight headline measures in one row; the dimension counts are scalar subqueries."""
    fact = sales.agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        truncated_mean(F.col("price")).alias("avg_price"),
        F.count("order_number").alias("order_lines"),
        F.countDistinct("order_number").alias("total_orders"),
        F.countDistinct("customer_key").alias("customers_ordered"),
    )
    return fact.select(
        "total_sales", "total_quantity", "avg_price",
        F.col("order_lines").cast("long"), F.col("total_orders").cast("long"),
        products.agg(F.count("product_name")).scalar().cast("long").alias("total_products"),
        customers.agg(F.count("customer_key")).scalar().cast("long").alias("total_customers"),
        F.col("customers_ordered").cast("long"),
    )


MEASURES_SQL = """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(price) // count(price) AS BIGINT) AS avg_price, count(order_number) AS order_lines,
       count(DISTINCT order_number) AS total_orders,
       (SELECT count(product_name) FROM dim_products) AS total_products,
       (SELECT count(customer_key) FROM dim_customers) AS total_customers,
       count(DISTINCT customer_key) AS customers_ordered
FROM fact_sales"""


def key_metrics(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Six (measure_name, measure_value) rows from one pass over each table."""
    row = sales.agg(
        F.sum("sales_amount").cast("long").alias("a"),
        F.sum("quantity").cast("long").alias("b"),
        truncated_mean(F.col("price")).alias("c"),
        F.countDistinct("order_number").cast("long").alias("d"),
    ).select(
        "a", "b", "c", "d",
        products.agg(F.countDistinct("product_name")).scalar().cast("long").alias("e"),
        customers.agg(F.count("customer_key")).scalar().cast("long").alias("f"),
    )
    names = ["Total Sales", "Total Quantity", "Average Price", "Total Orders", "Total Products", "Total Customers"]
    pairs = [F.struct(F.lit(n).alias("measure_name"), F.col(c).alias("measure_value")) for n, c in zip(names, "abcdef")]
    return row.select(F.explode(F.array(*pairs)).alias("m")).select("m.*")


# ---- magnitude -----------------------------------------------------------------------------

def customers_by(customers: DataFrame, col: str) -> DataFrame:
    return (customers.groupBy(col).agg(F.count("customer_key").cast("long").alias("total_customers"))
            .orderBy(F.col("total_customers").desc(), F.col(col).asc_nulls_first()))


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(customer_key) AS total_customers FROM dim_customers GROUP BY country
ORDER BY total_customers DESC"""

CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(customer_key) AS total_customers FROM dim_customers GROUP BY gender
ORDER BY total_customers DESC"""


def products_by_category(products: DataFrame) -> DataFrame:
    return (products.groupBy("category").agg(F.count("product_key").cast("long").alias("total_products"))
            .orderBy(F.col("total_products").desc(), F.col("category").asc_nulls_first()))


PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, count(product_key) AS total_products FROM dim_products GROUP BY category
ORDER BY total_products DESC"""


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    return (products.groupBy("category").agg(truncated_mean(F.col("cost")).alias("avg_cost"))
            .orderBy(F.col("avg_cost").desc_nulls_last(), F.col("category").asc_nulls_first()))


AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS avg_cost FROM dim_products GROUP BY category
ORDER BY avg_cost DESC NULLS LAST"""


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    j = _with_products(sales, products, ["category"])
    return (j.groupBy("category").agg(F.sum("sales_amount").cast("long").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST"""


def _customer_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    j = _with_customers(sales, customers, ["first_name", "last_name"])
    return j.groupBy(F.col("_ck").alias("customer_key"), "first_name", "last_name").agg(
        F.sum("sales_amount").cast("long").alias("total_revenue")
    )


def revenue_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    return _customer_revenue(sales, customers).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_last()
    )


REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC NULLS LAST"""


def items_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    j = _with_customers(sales, customers, ["country"])
    return (j.groupBy("country").agg(F.sum("quantity").cast("long").alias("total_sold_items"))
            .orderBy(F.col("total_sold_items").desc_nulls_last(), F.col("country").asc_nulls_first()))


ITEMS_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_sold_items DESC NULLS LAST"""


# ---- ranking -------------------------------------------------------------------------------

def _product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    j = _with_products(sales, products, ["product_name"])
    return j.groupBy("product_name").agg(F.sum("sales_amount").cast("long").alias("total_revenue"))


def top_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    return top_k(_product_revenue(sales, products),
                 [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()], k)


TOP_PRODUCTS_SQL = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name ORDER BY total_revenue DESC NULLS LAST, p.product_name NULLS LAST LIMIT 5"""


def ranked_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Competition rank by revenue, ranks 1..k with ties."""
    r = rank_at_most(_product_revenue(sales, products), "total_revenue", k, "rank_products")
    return r.withColumn("rank_products", F.col("rank_products").cast("int"))


RANKED_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
         CAST(rank() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST) AS INTEGER) AS rank_products
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.product_name)
WHERE rank_products <= 5"""


def bottom_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    return top_k(_product_revenue(sales, products),
                 [F.col("total_revenue").asc_nulls_first(), F.col("product_name").asc_nulls_last()], k)


BOTTOM_PRODUCTS_SQL = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name ORDER BY total_revenue ASC NULLS FIRST, p.product_name NULLS LAST LIMIT 5"""


def top_customers(sales: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    return top_k(_customer_revenue(sales, customers),
                 [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_last()], k)


TOP_CUSTOMERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, c.customer_key NULLS LAST LIMIT 10"""


def fewest_orders(sales: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    j = _with_customers(sales, customers, ["first_name", "last_name"])
    g = j.groupBy(F.col("_ck").alias("customer_key"), "first_name", "last_name").agg(
        F.countDistinct("order_number").cast("long").alias("total_orders"))
    return top_k(g, [F.col("total_orders").asc(), F.col("customer_key").asc_nulls_last()], k)


FEWEST_ORDERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_orders ASC, c.customer_key NULLS LAST LIMIT 3"""


# ---- change over time ------------------------------------------------------------------------

def _monthly(sales: DataFrame, keys: list[Column]) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull()).groupBy(*keys).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.countDistinct("customer_key").cast("long").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def by_year_month(sales: DataFrame) -> DataFrame:
    keys = [F.year("order_date").cast("int").alias("order_year"), F.month("order_date").cast("int").alias("order_month")]
    return _monthly(sales, keys).orderBy("order_year", "order_month")


BY_YEAR_MONTH_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def by_month_start(sales: DataFrame) -> DataFrame:
    return _monthly(sales, [F.trunc("order_date", "month").alias("order_date")]).orderBy("order_date")


BY_MONTH_START_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""


def by_month_label(sales: DataFrame) -> DataFrame:
    return _monthly(sales, [month_label("order_date").alias("order_date")]).orderBy("order_date")


BY_MONTH_LABEL_SQL = """
SELECT strftime(order_date, '%Y-%b') AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""


def cumulative(sales: DataFrame) -> DataFrame:
    """Yearly sales with running total and running truncated mean of the yearly mean price.

    The windows run over one row per year, so their single partition stays tiny.
    """
    yearly = sales.where(F.col("order_date").isNotNull()).groupBy(F.trunc("order_date", "year").alias("order_date")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        truncated_mean(F.col("price")).alias("avg_price"),
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "order_date", "total_sales",
        F.sum("total_sales").over(w).cast("long").alias("running_total_sales"),
        truncating_div(F.sum("avg_price").over(w), F.count("avg_price").over(w)).alias("moving_average_price"),
    ).orderBy("order_date")


CUMULATIVE_SQL = """
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_date) // count(avg_price) OVER (ORDER BY order_date) AS BIGINT)
         AS moving_average_price
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales, sum(price) // count(price) AS avg_price
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY order_date"""


def product_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name and year: against the name's truncated mean and its previous year with sales.

    Windows partition by product name over one row per (name, year).
    """
    j = _with_products(sales.where(F.col("order_date").isNotNull()), products, ["product_name"])
    yearly = j.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name").agg(
        F.sum("sales_amount").cast("long").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    ordered = by_name.orderBy("order_year")
    avg_sales = truncating_div(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name))
    out = yearly.withColumn("avg_sales", avg_sales).withColumn("py_sales", F.lag("current_sales").over(ordered))
    out = out.withColumn("diff_avg", F.col("current_sales") - F.col("avg_sales")).withColumn(
        "diff_py", F.col("current_sales") - F.col("py_sales"))
    return out.select(
        "order_year", "product_name", "current_sales", "avg_sales", "diff_avg",
        band(F.col("diff_avg"), [(F.col("diff_avg") > 0, "Above Avg"), (F.col("diff_avg") < 0, "Below Avg")],
             "Avg").alias("avg_change"),
        "py_sales", "diff_py",
        band(F.col("diff_py"), [(F.col("diff_py") > 0, "Increase"), (F.col("diff_py") < 0, "Decrease")],
             "No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


PRODUCT_YOY_SQL = """
WITH y AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
z AS (
  SELECT *, CAST(sum(current_sales) OVER (PARTITION BY product_name)
                 // count(current_sales) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM y)
SELECT order_year, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
            ELSE 'Avg' END AS avg_change,
       py_sales, current_sales - py_sales AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease'
            ELSE 'No Change' END AS py_change
FROM z"""


# ---- segmentation ----------------------------------------------------------------------------

def cost_segments(products: DataFrame) -> DataFrame:
    cost = F.col("cost")
    rng = band(cost, [(cost < 100, "Below 100"), (cost.between(100, 500), "100-500"),
                      (cost.between(500, 1000), "500-1000")], "Above 1000")
    return (products.groupBy(rng.alias("cost_range")).agg(F.count(F.lit(1)).cast("long").alias("total_products"))
            .orderBy(F.col("total_products").desc(), "cost_range"))


COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(*) AS total_products
FROM dim_products GROUP BY 1 ORDER BY total_products DESC"""


def _segment(lifespan: Column, spend: Column, months: int = 12, threshold: int = 5000) -> Column:
    return band(lifespan, [((lifespan >= months) & (spend > threshold), "VIP"),
                           ((lifespan >= months) & (spend <= threshold), "Regular")], "New")


def customer_segments(sales: DataFrame, customers: DataFrame, months: int = 12, spend: int = 5000) -> DataFrame:
    j = _with_customers(sales, customers, [])
    per = j.groupBy(F.col("_ck").alias("customer_key")).agg(
        F.sum("sales_amount").alias("total_spending"),
        month_boundaries(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )
    seg = _segment(F.col("lifespan"), F.col("total_spending"), months, spend)
    return (per.groupBy(seg.alias("customer_segment")).agg(F.count(F.lit(1)).cast("long").alias("total_customers"))
            .orderBy(F.col("total_customers").desc()))


CUSTOMER_SEGMENTS_SQL = """
WITH per AS (
  SELECT c.customer_key, sum(f.sales_amount) AS total_spending,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY c.customer_key)
SELECT CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       count(*) AS total_customers
FROM per GROUP BY 1 ORDER BY total_customers DESC"""


def category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    j = _with_products(sales, products, ["category"])
    g = j.groupBy("category").agg(F.sum("sales_amount").cast("long").alias("total_sales"))
    out = share_of_total(g, "total_sales", "overall_sales", "percentage_of_total")
    return out.withColumn("overall_sales", F.col("overall_sales").cast("long")).orderBy(
        F.col("total_sales").desc_nulls_last())


CATEGORY_SHARE_SQL = """
WITH g AS (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
           FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY p.category)
SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales,
       round(CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) * 100, 2) AS percentage_of_total
FROM g ORDER BY total_sales DESC NULLS LAST"""


# ---- reports ---------------------------------------------------------------------------------


CUSTOMER_REPORT_SQL = """
WITH g AS (
  SELECT c.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate,
         max(f.order_date) AS last_order_date, min(f.order_date) AS first_order,
         count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.product_key) AS total_products
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL
  GROUP BY c.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate),
h AS (SELECT *, CAST(2025 - year(birthdate) AS INTEGER) AS age,
             CAST(date_diff('month', first_order, last_order_date) AS INTEGER) AS lifespan FROM g)
SELECT customer_key, customer_number, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       age,
       CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       last_order_date, CAST(date_diff('month', last_order_date, DATE '2025-01-15') AS INTEGER) AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // total_orders END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_spend
FROM h"""


PRODUCT_REPORT_SQL = """
WITH g AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         max(f.order_date) AS last_sale_date, min(f.order_date) AS first_sale,
         count(DISTINCT f.order_number) AS total_orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.customer_key) AS total_customers,
         round(avg(CASE WHEN f.quantity <> 0 THEN CAST(f.sales_amount AS DOUBLE) / f.quantity END), 1)
           AS avg_selling_price
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY p.product_key, p.product_name, p.category, p.subcategory, p.cost),
h AS (SELECT *, CAST(date_diff('month', first_sale, last_sale_date) AS INTEGER) AS lifespan FROM g)
SELECT product_key, product_name, category, subcategory, CAST(cost AS BIGINT) AS cost, last_sale_date,
       CAST(date_diff('month', last_sale_date, DATE '2025-01-15') AS INTEGER) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range'
            ELSE 'Low-Performer' END AS product_segment,
       lifespan, total_orders, total_sales, total_quantity, total_customers, avg_selling_price,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS avg_monthly_revenue
FROM h"""
