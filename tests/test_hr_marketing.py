"""HR and marketing metrics against brute-force Python on rows written here (made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.hr import metrics as HR
from tessera.marketing import metrics as MK

EMP = "employee_id long, age int, gender string, department string, job_role string, education string, " \
      "monthly_income decimal(12,2), years_at_company int, years_in_role int, years_since_promotion int, " \
      "attrition boolean, satisfaction string"
EMPLOYEES = [
    (1, 24, "F", "Sales", "Rep", "College", Decimal(3000), 1, 1, 1, True, "1"),
    (2, 31, "M", "Sales", "Rep", "Master", Decimal(5000), 4, 2, 6, False, "3"),
    (3, 45, "F", "R&D", "Scientist", "Doctor", Decimal(9000), 12, 5, 2, False, "4"),
    (4, 52, "M", "R&D", "Scientist", "Master", Decimal(7000), 12, 12, 9, True, "2"),
]
REVIEWS = [(10, 1, dt.date(2024, 1, 1), 2, 3), (11, 1, dt.date(2024, 6, 1), 4, 5), (12, 3, dt.date(2024, 2, 1), 3, 4)]


def test_attrition_rates(spark):
    e = spark.createDataFrame(EMPLOYEES, EMP)
    rows = {(r.factor, r.value): r for r in HR.attrition(e).collect()}
    assert rows[("overall", "all")].attrition_rate == 50.0
    assert rows[("department", "Sales")].leavers == 1 and rows[("department", "R&D")].attrition_rate == 50.0
    assert rows[("age_group", "Under 25")].attrition_rate == 100.0
    tenure = {r.years_at_company: r.attrition_rate for r in HR.attrition_by_tenure(e).collect()}
    assert tenure == {1: 100.0, 4: 0.0, 12: 50.0}


def test_headcount_shares_add_up(spark):
    e = spark.createDataFrame(EMPLOYEES, EMP)
    rows = HR.headcount(e).collect()
    by = {}
    for r in rows:
        by.setdefault(r.breakdown, 0.0)
        by[r.breakdown] += r.share_pct
    assert all(abs(v - 100.0) < 1e-9 for v in by.values())
    assert {r.breakdown for r in rows} == {"department", "gender", "age_group", "education", "department_gender"}


def test_tenure_and_satisfaction_use_latest_review(spark):
    e = spark.createDataFrame(EMPLOYEES, EMP)
    r = spark.createDataFrame(REVIEWS, "review_id long, employee_id long, review_date date, job_satisfaction int, "
                                       "performance_rating int")
    labels = spark.createDataFrame([(4, "Outstanding"), (5, "Exceptional")], "rating int, label string")
    t = {x.latest_rating: x for x in HR.tenure_promotion(e, r, labels).collect()}
    assert t["Exceptional"].employees == 1 and t["Outstanding"].promoted_within_pct == 100.0
    assert t[None].employees == 2
    s = {(x.dimension, x.value): x.avg_job_satisfaction for x in HR.satisfaction(r, e).collect()}
    assert s[("gender", "F")] == 3.5  # employee 1's latest review says 4, employee 3's says 3


ADS = "date date, campaign string, platform string, ad_format string, impressions long, clicks long, " \
      "conversions long, spend decimal(18,2), sales decimal(18,2), visits long, bounces long, pages long, " \
      "seconds_on_site long"
ROWS = [
    (dt.date(2023, 1, 5), "A", "web", "video", 1000, 50, 5, Decimal(100), Decimal(300), 40, 10, 120, 4000),
    (dt.date(2023, 2, 5), "A", "app", "image", 2000, 20, 0, Decimal(50), Decimal(40), 10, 5, 20, 500),
    (dt.date(2024, 1, 5), "B", "web", "video", 0, 0, 0, Decimal(0), Decimal(10), 0, 0, 0, 0),
]


def test_marketing_ratios_are_ratios_of_sums(spark):
    ads = spark.createDataFrame(ROWS, ADS)
    camp = {(r.campaign, r.platform): r.roi for r in MK.campaign_performance(ads).collect()}
    assert camp[("A", "web")] == 2.0 and camp[("A", "app")] == -0.2 and camp[("B", "web")] is None
    fmt = {r.ad_format: r for r in MK.format_effectiveness(ads).collect()}
    assert fmt["video"].click_through_rate == 0.05 and fmt["image"].conversion_rate == 0.0
    eff = {(r.dimension, r.value): r for r in MK.cost_efficiency(ads).collect()}
    assert eff[("campaign", "A")].cpc == round(150 / 70, 4) and eff[("campaign", "B")].cpm is None
    yoy = {r.year: r for r in MK.yoy(ads).collect()}
    assert yoy[2024].sales_growth_pct == round((10 - 340) * 100 / 340, 2)
    t = spark.createDataFrame([("campaign", "A", Decimal(400))], "dimension string, value string, target decimal(18,2)")
    st = {r.value: r for r in MK.sales_vs_target(ads, t).collect()}
    assert st["A"].pct_of_target == 85.0 and st["B"].target is None
