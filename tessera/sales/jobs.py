"""Sales jobs over a folder holding ``fact_sales``, ``dim_customers`` and ``dim_products``.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sales import queries as Q
from tessera.sales.baskets import bought_together
from tessera.sales.cohorts import customer_cohorts
from tessera.sources.publish import Publication
from tessera.sources.tables import read_table


def _t(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "fact_sales"), read_table(spark, folder, "dim_customers"),
            read_table(spark, folder, "dim_products"))


def sales_countries(spark, folder):
    return Q.countries(_t(spark, folder)[1])


def sales_product_hierarchy(spark, folder):
    return Q.product_hierarchy(_t(spark, folder)[2])


def sales_order_date_range(spark, folder):
    return Q.order_date_range(_t(spark, folder)[0])


def sales_customer_age_range(spark, folder, as_of=Q.DEFAULT_AS_OF):
    return Q.customer_age_range(_t(spark, folder)[1], as_of)


def sales_measures(spark, folder):
    s, c, p = _t(spark, folder)
    return Q.measures(s, p, c)


def sales_key_metrics(spark, folder):
    s, c, p = _t(spark, folder)
    return Q.key_metrics(s, p, c)


def sales_customers_by_country(spark, folder):
    return Q.customers_by(_t(spark, folder)[1], "country")


def sales_customers_by_gender(spark, folder):
    return Q.customers_by(_t(spark, folder)[1], "gender")


def sales_products_by_category(spark, folder):
    return Q.products_by_category(_t(spark, folder)[2])


def sales_avg_cost_by_category(spark, folder):
    return Q.avg_cost_by_category(_t(spark, folder)[2])


def sales_revenue_by_category(spark, folder):
    s, _, p = _t(spark, folder)
    return Q.revenue_by_category(s, p)


def sales_revenue_by_customer(spark, folder):
    s, c, _ = _t(spark, folder)
    return Q.revenue_by_customer(s, c)


def sales_items_by_country(spark, folder):
    s, c, _ = _t(spark, folder)
    return Q.items_by_country(s, c)


def sales_top_products(spark, folder, k=5):
    s, _, p = _t(spark, folder)
    return Q.top_products(s, p, k)


def sales_ranked_products(spark, folder, k=5):
    s, _, p = _t(spark, folder)
    return Q.ranked_products(s, p, k)


def sales_bottom_products(spark, folder, k=5):
    s, _, p = _t(spark, folder)
    return Q.bottom_products(s, p, k)


def sales_top_customers(spark, folder, k=10):
    s, c, _ = _t(spark, folder)
    return Q.top_customers(s, c, k)


def sales_fewest_orders(spark, folder, k=3):
    s, c, _ = _t(spark, folder)
    return Q.fewest_orders(s, c, k)


def sales_by_year_month(spark, folder):
    return Q.by_year_month(_t(spark, folder)[0])


def sales_by_month_start(spark, folder):
    return Q.by_month_start(_t(spark, folder)[0])


def sales_by_month_label(spark, folder):
    return Q.by_month_label(_t(spark, folder)[0])


def sales_cumulative(spark, folder):
    return Q.cumulative(_t(spark, folder)[0])


def sales_product_yoy(spark, folder):
    s, _, p = _t(spark, folder)
    return Q.product_yoy(s, p)


def sales_cost_segments(spark, folder):
    return Q.cost_segments(_t(spark, folder)[2])


def sales_customer_segments(spark, folder):
    s, c, _ = _t(spark, folder)
    return Q.customer_segments(s, c)


def sales_category_share(spark, folder):
    s, _, p = _t(spark, folder)
    return Q.category_share(s, p)


def sales_bought_together(spark, folder):
    s, _, p = _t(spark, folder)
    return bought_together(s, p)


def sales_customer_cohorts(spark, folder):
    return customer_cohorts(read_table(spark, folder, "fact_sales"))


def sales_customer_report(spark, folder, as_of=Q.DEFAULT_AS_OF):
    s, c, _ = _t(spark, folder)
    return Q.customer_report(s, c, as_of)


def sales_product_report(spark, folder, as_of=Q.DEFAULT_AS_OF):
    s, _, p = _t(spark, folder)
    return Q.product_report(s, p, as_of)


# Declared schemas of the three typed tables.
STAR_SCHEMAS = {
    "dim_customers": T.StructType([
        T.StructField("customer_key", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()), T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()), T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()), T.StructField("create_date", T.DateType()),
    ]),
    "dim_products": T.StructType([
        T.StructField("product_key", T.LongType()), T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()), T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()), T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()), T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.LongType()), T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("order_number", T.StringType()), T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()), T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()), T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.IntegerType()), T.StructField("quantity", T.ShortType()),
        T.StructField("price", T.IntegerType()),
    ]),
}


class LoadRejected(ValueError):
    """A landed value does not fit its declared type; nothing was written."""


def bind_by_position(landed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Landed fields bound to the declared schema by position.

    Returns the typed frame and a one-row frame counting values that do not fit: those that
    the cast turns into NULL or into another value, such as 1.7 into the whole number 1.
    """
    src = landed.columns
    typed, bad = [], []
    for i, f in enumerate(schema.fields):
        v = F.col(f"`{src[i]}`")
        t = v.try_cast(f.dataType)
        typed.append(t.alias(f.name))
        # Text that states another type's value exactly casts, other text doesn't; other types may cast with a loss.
        kind = landed.schema[i].dataType
        changed = F.lit(False) if isinstance(kind, T.StringType) else ~t.try_cast(kind).eqNullSafe(v)
        bad.append(F.count_if(v.isNotNull() & (t.isNull() | changed)))
    total = bad[0]
    for b in bad[1:]:
        total = total + b
    return landed.select(*typed), landed.agg(total.alias("bad_values"))


def load_star(landed: dict[str, DataFrame], target_folder: str) -> DataFrame:
    """Replace the three typed tables with the landed rows, all or nothing.

    Every table is checked before any is written; a value that does not fit raises
    ``LoadRejected``. Readers of the :class:`Publication` in ``target_folder`` then find all
    three new tables at once. Repeats and NULLs are kept. Returns the loaded fact table.
    """
    typed = {}
    for name, schema in STAR_SCHEMAS.items():
        frame, check = bind_by_position(landed[name], schema)
        bad = check.first()["bad_values"]
        if bad:
            raise LoadRejected(f"{name}: {bad} value(s) do not fit the declared types")
        typed[name] = frame
    star = Publication(typed["fact_sales"].sparkSession, target_folder)
    star.publish(typed)
    return star.read("fact_sales")


def sales_load_star(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Reload the three landed sales tables into typed tables under ``target``.

    ``target`` defaults to ``<checkpoint root>/sales_star``; a rerun replaces the same tables.
    """
    from tessera.session import job_folder

    landed = {name: read_table(spark, folder, name) for name in STAR_SCHEMAS}
    return load_star(landed, target or job_folder(spark, "sales_star"))
