"""Digital-marketing metrics over daily ad results.

Table ``ads``: date, campaign, platform, ad_format, impressions, clicks, conversions,
spend, sales, visits, bounces, pages, seconds_on_site. ``targets``: dimension ('campaign'
or 'platform'), value, target.

Every rate is a ratio of sums (never a mean of daily ratios), NULL when the denominator
is 0. Each metric is one partial-then-final aggregation; ranks and shares run over the
aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["impressions", "clicks", "conversions", "spend", "sales", "visits", "bounces", "pages", "seconds_on_site"]


def ratio(num: Column, den: Column, scale: int = 4) -> Column:
    return F.when(den != 0, F.round(num.cast("double") / den.cast("double"), scale))


def _sums(ads: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return ads.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def campaign_performance(ads: DataFrame) -> DataFrame:
    g = _sums(ads, ["campaign", "platform", "ad_format"])
    return g.select("campaign", "platform", "ad_format", "impressions", "clicks", "conversions", "spend", "sales",
                    ratio(F.col("sales") - F.col("spend"), F.col("spend")).alias("roi"))


def platform_comparison(ads: DataFrame) -> DataFrame:
    g = _sums(ads, ["platform"]).select(
        "platform", "clicks", "conversions", "spend",
        ratio(F.col("conversions"), F.col("clicks")).alias("conversion_rate"),
        ratio(F.col("spend"), F.col("conversions"), 2).alias("cost_per_conversion"))
    return g.withColumn("rank", F.rank().over(Window.orderBy(F.col("conversion_rate").desc_nulls_last())))


def format_effectiveness(ads: DataFrame) -> DataFrame:
    g = _sums(ads, ["ad_format"])
    return g.select("ad_format", "impressions", "clicks", "conversions",
                    ratio(F.col("clicks"), F.col("impressions")).alias("click_through_rate"),
                    ratio(F.col("conversions"), F.col("clicks")).alias("conversion_rate"))


def budget_vs_return(ads: DataFrame) -> DataFrame:
    """Share of spend against share of sales per campaign, ranked by return on spend."""
    g = _sums(ads, ["campaign"])
    total_spend = ads.agg(F.sum("spend")).scalar()
    total_sales = ads.agg(F.sum("sales")).scalar()
    out = g.select("campaign", "spend", "sales",
                   ratio(F.col("spend") * 100, total_spend, 2).alias("spend_share_pct"),
                   ratio(F.col("sales") * 100, total_sales, 2).alias("sales_share_pct"),
                   ratio(F.col("sales") - F.col("spend"), F.col("spend")).alias("roi"))
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("roi").desc_nulls_last())))


def seasonality(ads: DataFrame) -> DataFrame:
    g = _sums(ads, [F.trunc("date", "month").alias("month")])
    return g.select("month", "impressions", "clicks", "conversions", "spend", "sales",
                    ratio(F.col("bounces"), F.col("visits")).alias("bounce_rate")).orderBy("month")


def engagement(ads: DataFrame) -> DataFrame:
    g = _sums(ads, ["campaign"])
    return g.select("campaign", "visits",
                    ratio(F.col("pages"), F.col("visits"), 2).alias("pages_per_visit"),
                    ratio(F.col("seconds_on_site"), F.col("visits"), 2).alias("seconds_per_visit"))


def cost_efficiency(ads: DataFrame, dims: Sequence[str] = ("campaign", "platform", "ad_format")) -> DataFrame:
    """Cost per click and per thousand impressions by each dimension, in one unpivoted pass."""
    stacked = ads.select("spend", "clicks", "impressions", F.explode(F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("dv"))
    g = stacked.groupBy("dv.dimension", "dv.value").agg(
        F.sum("spend").alias("spend"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    return g.select("dimension", "value", "spend", "clicks", "impressions",
                    ratio(F.col("spend"), F.col("clicks"), 4).alias("cpc"),
                    ratio(F.col("spend") * 1000, F.col("impressions"), 4).alias("cpm"))


def sales_vs_target(ads: DataFrame, targets: DataFrame, dim: str = "campaign") -> DataFrame:
    g = ads.groupBy(F.col(dim).cast("string").alias("value")).agg(F.sum("sales").alias("sales"))
    total = ads.agg(F.sum("sales")).scalar()
    t = targets.where(F.col("dimension") == dim).select("value", "target")
    return g.join(t, "value", "left").select(
        F.lit(dim).alias("dimension"), "value", "sales",
        ratio(F.col("sales") * 100, total, 2).alias("share_of_total_pct"),
        "target", ratio(F.col("sales") * 100, F.col("target"), 2).alias("pct_of_target"))


def yoy(ads: DataFrame) -> DataFrame:
    """Year-over-year growth of sales and profit (sales − spend); windows over yearly rows."""
    g = ads.groupBy(F.year("date").alias("year")).agg(F.sum("sales").alias("sales"), F.sum("spend").alias("spend"))
    g = g.withColumn("profit", F.col("sales") - F.col("spend"))
    w = Window.orderBy("year")
    out = g.withColumn("prev_sales", F.lag("sales").over(w)).withColumn("prev_profit", F.lag("profit").over(w))
    return out.select("year", "sales", "profit",
                      ratio((F.col("sales") - F.col("prev_sales")) * 100, F.col("prev_sales"), 2).alias("sales_growth_pct"),
                      ratio((F.col("profit") - F.col("prev_profit")) * 100, F.abs(F.col("prev_profit")), 2)
                      .alias("profit_growth_pct")).orderBy("year")
