"""Workforce metrics: headcount, attrition, performance, satisfaction, pay and tenure.

Tables (DataFrames):

* ``employees``: employee_id, age, gender, department, job_role, education (label),
  monthly_income, years_at_company, years_in_role, years_since_promotion, attrition (bool)
* ``reviews``: review_id, employee_id, review_date, job_satisfaction (1-4),
  performance_rating (1-5)
* ``rating_labels``: rating, label (a small lookup)

Rates are ratios of sums, as percentages rounded to 2 places, NULL when the
denominator is 0. Breakdowns over several factors use grouping sets or an unpivot, so
each is one aggregation pass over the employees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import band

# Age bands and experience bands used by the breakdowns.
AGE_BANDS = [(25, "Under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54")]
AGE_DEFAULT = "55 and above"
EXPERIENCE_BANDS = [(3, "0-2 years"), (6, "3-5 years"), (11, "6-10 years")]
EXPERIENCE_DEFAULT = "Over 10 years"


def age_group(c: Column) -> Column:
    return band(c, [(c < hi, label) for hi, label in AGE_BANDS], AGE_DEFAULT)


def experience_band(c: Column) -> Column:
    return band(c, [(c < hi, label) for hi, label in EXPERIENCE_BANDS], EXPERIENCE_DEFAULT)


def _rate(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.round(num.cast("double") * 100 / den.cast("double"), 2))


def _with_bands(employees: DataFrame) -> DataFrame:
    return employees.withColumn("age_group", age_group(F.col("age")))


def headcount(employees: DataFrame) -> DataFrame:
    """Headcount and share by department, gender, age group, education, and department × gender."""
    e = _with_bands(employees)
    sets = [["department"], ["gender"], ["age_group"], ["education"], ["department", "gender"]]
    cols = ["department", "gender", "age_group", "education"]
    g = e.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        F.count(F.lit(1)).alias("headcount"), F.grouping_id().alias("_gid"))
    total = employees.agg(F.count(F.lit(1))).scalar()
    breakdown = F.when(F.col("_gid") == 7, "department").when(F.col("_gid") == 11, "gender") \
        .when(F.col("_gid") == 13, "age_group").when(F.col("_gid") == 14, "education") \
        .otherwise("department_gender")
    return g.select(breakdown.alias("breakdown"), *cols, F.col("headcount").cast("long"),
                    _rate(F.col("headcount"), total).alias("share_pct"))


def attrition(employees: DataFrame, factors: Sequence[str] = ("department", "job_role", "satisfaction",
                                                                "gender", "age_group")) -> DataFrame:
    """Attrition rate overall and per value of each factor, in one unpivoted aggregation."""
    e = _with_bands(employees)
    stacked = e.select(
        F.col("attrition"),
        F.explode(F.array(F.struct(F.lit("overall").alias("factor"), F.lit("all").alias("value")),
                          *[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value"))
                            for f in factors])).alias("fv"))
    g = stacked.groupBy("fv.factor", "fv.value").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("attrition")).alias("leavers"))
    return g.select("factor", "value", F.col("employees").cast("long"), F.col("leavers").cast("long"),
                    _rate(F.col("leavers"), F.col("employees")).alias("attrition_rate"))


def attrition_by_tenure(employees: DataFrame) -> DataFrame:
    g = employees.groupBy("years_at_company").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("attrition")).alias("leavers"))
    return g.select("years_at_company", F.col("employees").cast("long"), F.col("leavers").cast("long"),
                    _rate(F.col("leavers"), F.col("employees")).alias("attrition_rate")).orderBy("years_at_company")


def turnover_factors(employees: DataFrame, factors: Sequence[str] = ("department", "job_role", "gender",
                                                                       "age_group", "education",
                                                                       "satisfaction")) -> DataFrame:
    """Factor values ranked by attrition rate relative to the overall rate (lift)."""
    a = attrition(employees, factors)
    overall = a.where(F.col("factor") == "overall").select("attrition_rate").scalar()
    out = a.where(F.col("factor") != "overall").withColumn(
        "relative_to_overall", F.when(overall != 0, F.round(F.col("attrition_rate") / overall, 4)))
    # Ranks run over one row per factor value, a small aggregated frame.
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("relative_to_overall").desc_nulls_last())))


def _latest_review(reviews: DataFrame) -> DataFrame:
    """Each employee's latest review (date, then review id); an aggregation, not a window."""
    best = F.max(F.struct("review_date", "review_id", "performance_rating", "job_satisfaction")).alias("r")
    return reviews.groupBy("employee_id").agg(best).select(
        "employee_id", F.col("r.performance_rating").alias("performance_rating"),
        F.col("r.job_satisfaction").alias("job_satisfaction"))


def performance(reviews: DataFrame, employees: DataFrame, rating_labels: DataFrame) -> DataFrame:
    """Distribution of labelled ratings by department and role, with the share within each."""
    j = (reviews.select("employee_id", "performance_rating")
         .join(employees.select("employee_id", "department", "job_role"), "employee_id")
         .join(F.broadcast(rating_labels), F.col("performance_rating") == F.col("rating"), "left"))
    g = j.groupBy("department", "job_role", F.col("label").alias("rating_label")).agg(
        F.count(F.lit(1)).alias("reviews"))
    tot = Window.partitionBy("department", "job_role")
    return g.select("department", "job_role", "rating_label", F.col("reviews").cast("long"),
                    _rate(F.col("reviews"), F.sum("reviews").over(tot)).alias("share_pct"))


def satisfaction(reviews: DataFrame, employees: DataFrame,
                 dims: Sequence[str] = ("gender", "age_group", "education", "department")) -> DataFrame:
    """Mean job satisfaction by each demographic, from each employee's latest review."""
    e = _with_bands(employees).join(_latest_review(reviews), "employee_id")
    stacked = e.select(F.col("job_satisfaction"), F.explode(F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("dv"))
    return stacked.groupBy("dv.dimension", "dv.value").agg(
        F.round(F.avg("job_satisfaction"), 2).alias("avg_job_satisfaction"),
        F.count(F.lit(1)).cast("long").alias("employees"))


def compensation(employees: DataFrame) -> DataFrame:
    """Mean monthly income by department, role and experience band."""
    e = employees.withColumn("experience_band", experience_band(F.col("years_at_company")))
    return e.groupBy("department", "job_role", "experience_band").agg(
        F.round(F.avg("monthly_income"), 2).alias("avg_monthly_income"),
        F.count(F.lit(1)).cast("long").alias("employees"))


def tenure_promotion(employees: DataFrame, reviews: DataFrame, rating_labels: DataFrame, years: int = 5) -> DataFrame:
    """By latest rating: mean tenure, mean time in role and share promoted within ``years``."""
    e = employees.join(_latest_review(reviews), "employee_id", "left").join(
        F.broadcast(rating_labels), F.col("performance_rating") == F.col("rating"), "left")
    g = e.groupBy(F.col("label").alias("latest_rating")).agg(
        F.round(F.avg("years_at_company"), 2).alias("avg_years_at_company"),
        F.round(F.avg("years_in_role"), 2).alias("avg_years_in_role"),
        F.count_if(F.col("years_since_promotion") <= years).alias("_promoted"),
        F.count(F.lit(1)).alias("employees"))
    return g.select("latest_rating", "avg_years_at_company", "avg_years_in_role",
                    _rate(F.col("_promoted"), F.col("employees")).alias("promoted_within_pct"),
                    F.col("employees").cast("long"))
