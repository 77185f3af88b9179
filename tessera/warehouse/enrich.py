"""Location enrichment: state codes, union territories, capitals and city tiers.

Comparisons are exact (case and spaces matter) and use the state as landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import parse as P

# Two-letter state codes by state name as landed.
STATE_CODES = {
    "Delhi": "DL", "Maharashtra": "MH", "Uttar Pradesh": "UP", "Gujarat": "GJ", "Rajasthan": "RJ",
    "Kerala": "KL", "Punjab": "PB", "Karnataka": "KA", "Madhya Pradesh": "MP", "Odisha": "OR",
    "Chandigarh": "CH", "West Bengal": "WB", "Sikkim": "SK", "Andhra Pradesh": "AP", "Assam": "AS",
    "Jammu and Kashmir": "JK", "Puducherry": "PY", "Uttarakhand": "UK", "Himachal Pradesh": "HP",
    "Tamil Nadu": "TN", "Goa": "GA", "Telangana": "TG", "Chhattisgarh": "CG", "Jharkhand": "JH",
    "Bihar": "BR",
}

# States treated as union territories.
UNION_TERRITORIES = ["Delhi", "Chandigarh", "Puducherry", "Jammu and Kashmir"]

# (state, city) pairs that are capitals.
CAPITALS = [("Delhi", "New Delhi"), ("Maharashtra", "Mumbai")]

# City tiers; every other city is Tier-3.
TIER_1_CITIES = ["Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata", "Pune", "Ahmedabad"]
TIER_2_CITIES = ["Jaipur", "Lucknow", "Kanpur", "Nagpur", "Indore", "Bhopal", "Patna", "Vadodara", "Coimbatore",
                 "Ludhiana", "Agra", "Nashik", "Ranchi", "Meerut", "Raipur", "Guwahati", "Chandigarh"]


def enrich_location_columns(state: Column, city: Column) -> dict[str, Column]:
    """Derived location columns from the landed state and city."""
    codes = F.create_map(*[F.lit(x) for kv in STATE_CODES.items() for x in kv])
    capital = F.lit(False)
    for s, c in CAPITALS:
        capital = capital | ((state == s) & (city == c))
    return {
        "state": F.when(state == "Delhi", F.lit("New Delhi")).otherwise(state),
        "state_code": F.try_element_at(codes, state),
        "is_union_territory": F.coalesce(state.isin(UNION_TERRITORIES), F.lit(False)),
        "capital_city_flag": F.coalesce(capital, F.lit(False)),
        "city_tier": (F.when(city.isin(TIER_1_CITIES), F.lit("Tier-1"))
                      .when(city.isin(TIER_2_CITIES), F.lit("Tier-2"))
                      .otherwise(F.lit("Tier-3"))),
    }


def enrich_location(stage: DataFrame) -> DataFrame:
    """Every landed location row with a whole-number key, enriched; repeats stay."""
    d = enrich_location_columns(F.col("state"), F.col("city"))
    return stage.where(P.is_whole_number("locationid")).select(
        P.to_long("locationid").alias("location_id"),
        F.col("city"),
        d["state"].alias("state"),
        d["state_code"].alias("state_code"),
        d["is_union_territory"].alias("is_union_territory"),
        d["capital_city_flag"].alias("capital_city_flag"),
        d["city_tier"].alias("city_tier"),
        F.col("_stg_file_name"),
    )
