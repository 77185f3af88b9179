"""Market baskets: products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_LANE = 500  # products of one order that a task pairs with all the others

BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL),
single AS (SELECT product_key, count(*) AS n FROM basket GROUP BY product_key),
pair AS (
    SELECT a.product_key AS a, b.product_key AS b, count(*) AS n
    FROM basket a JOIN basket b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY ALL
)
SELECT p.a AS product_key_a, p.b AS product_key_b, x.product_name AS product_name_a, y.product_name AS product_name_b,
       p.n AS orders, s.n AS orders_a, t.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM basket) / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM pair p JOIN single s ON s.product_key = p.a JOIN single t ON t.product_key = p.b
LEFT JOIN dim_products x ON x.product_key = p.a LEFT JOIN dim_products y ON y.product_key = p.b
"""


def bought_together(sales: DataFrame, products: DataFrame, per_lane: int = PER_LANE) -> DataFrame:
    """Every pair of products that share an order: in how many, and how much more often than by chance.

    The products of a very large order are dealt over lanes, and each lane is paired with the
    whole order in a task of its own, so no order has to fit one task. Pairs are counted
    before they are shuffled.
    """
    basket = sales.where(F.col("product_key").isNotNull()).select("order_number", "product_key").distinct()
    lanes = basket.groupBy("order_number").agg(F.ceil(F.count("*") / per_lane).cast("int").alias("lanes"))
    dealt = basket.join(lanes, "order_number")
    left = dealt.select("order_number", F.col("product_key").alias("a"), F.pmod(F.xxhash64("product_key"), "lanes").cast("int").alias("lane"))
    right = dealt.select("order_number", F.col("product_key").alias("b"), F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"))
    pairs = left.join(right, ["order_number", "lane"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("orders"))

    alone = basket.groupBy("product_key").agg(F.count("*").alias("n"))
    side = lambda s: alone.join(products.select("product_key", "product_name"), "product_key", "left").toDF(s, f"orders_{s}", f"product_name_{s}")
    everything = lanes.agg(F.count("*")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("product_key_a"), F.col("b").alias("product_key_b"), "product_name_a", "product_name_b",
        "orders", "orders_a", "orders_b", (F.col("orders").cast("double") * everything / chance).alias("lift"))
