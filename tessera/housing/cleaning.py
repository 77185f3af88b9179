"""Cleaning of raw housing sales.

Input columns: UniqueID, ParcelID, PropertyAddress, SaleDate, SalePrice, LegalReference,
SoldAsVacant, OwnerAddress, TaxDistrict (extra columns pass through).

Steps: the date part of the sale time; a missing property address filled from another
row of the same parcel (the smallest address); property address split at the first
comma into address and city; owner address split from the right into address, city and
state; Y/N recoded to Yes/No; rows repeating an earlier row on parcel, address, price,
date and legal reference removed (the lowest UniqueID stays); unused columns dropped.

Group work is done with aggregations, which combine on the map side, rather than with
windows: one parcel, or one set of copied rows, may hold a large share of the table,
and an aggregation never pulls such a group into a single task before reducing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_first, split_from_right
from tessera.operators.relational import recode

DUPLICATE_KEYS = ("ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference")
DROPPED = ("OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate")


def standardize_date(df: DataFrame) -> DataFrame:
    return df.withColumn("SaleDateConverted", F.to_date("SaleDate"))


def fill_from_peers(df: DataFrame, key: str = "ParcelID", col: str = "PropertyAddress") -> DataFrame:
    """Fill a NULL ``col`` from the smallest non-NULL value among rows with the same ``key``."""
    donors = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(col).alias("_donor"))
    return df.join(donors, key, "left").withColumn(col, F.coalesce(F.col(col), F.col("_donor"))).drop("_donor")


def split_property_address(df: DataFrame, trim: bool = False) -> DataFrame:
    head, tail = split_first("PropertyAddress", ",", trim)
    return df.withColumns({"PropertySplitAddress": head, "PropertySplitCity": tail})


def split_owner_address(df: DataFrame, trim: bool = False) -> DataFrame:
    return df.withColumns({
        "OwnerSplitAddress": split_from_right("OwnerAddress", 3, ",", trim),
        "OwnerSplitCity": split_from_right("OwnerAddress", 2, ",", trim),
        "OwnerSplitState": split_from_right("OwnerAddress", 1, ",", trim),
    })


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value, largest first; the NULL group counts 0, as COUNT(col) does."""
    return df.groupBy(col).agg(F.count(col).alias("count")).orderBy(F.col("count").desc(), F.col(col))


def yes_no(df: DataFrame, col: str = "SoldAsVacant") -> DataFrame:
    return df.withColumn(col, recode(col, {"Y": "Yes", "N": "No"}))


def _first_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key group, the first row: lowest ``order``, then the least remaining values."""
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, "_first.*").select(*df.columns)


def remove_duplicates(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order: str = "UniqueID") -> DataFrame:
    """Keep the first row of each duplicate group (NULL keys group together)."""
    return _first_rows(df, keys, order)


def find_duplicates(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order: str = "UniqueID") -> DataFrame:
    """Every row after the first of its group, each copy of a repeated row listed once.

    Exact copies are first counted (an aggregation), so a row copied a million times is
    one row with a count until the very end; the group's first row is found by another
    aggregation; copies are restored with ``explode(sequence(...))``.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rest = [c for c in cols if c not in keys and c != order]
    firsts = counted.groupBy(*keys).agg(
        F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first"))
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    j = counted.alias("c").join(firsts.alias("f"), cond)
    this = F.struct(F.col(f"c.{order}"), *[F.col(f"c.{c}") for c in rest])
    extra = F.when(this == F.col("f._first"), F.col("c._n") - 1).otherwise(F.col("c._n"))
    out = j.select(*[F.col(f"c.{c}").alias(c) for c in cols], extra.alias("_k")).where(F.col("_k") > 0)
    return out.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy")).drop("_copy")


def clean_housing(df: DataFrame) -> DataFrame:
    """All steps in order (fill before deduplicating), then drop the unused columns."""
    out = (df.transform(standardize_date).transform(fill_from_peers).transform(split_property_address)
           .transform(split_owner_address).transform(yes_no).transform(remove_duplicates))
    return out.drop(*DROPPED)
