"""Relational building blocks shared by the analytical suites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import col_of


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (planned as a bounded top-k, not a full sort).

    Callers add a unique tie-breaker to ``order`` so the result is deterministic.
    """
    return df.orderBy(*order).limit(k)


def rank_at_most(df: DataFrame, value: str, n: int, name: str = "rank") -> DataFrame:
    """Competition rank by ``value`` descending (NULL last), keeping ranks <= n, ties kept.

    A row's rank is at most n exactly when its value is at least the n-th largest value,
    so a distributed top-n (each task keeps n rows) finds that threshold first; only rows
    at or above it — n plus ties — reach the single-partition ranking window.
    """
    order = F.col(value).desc_nulls_last()
    top = df.select(value).orderBy(order).limit(n)
    threshold = top.agg(F.min(value)).scalar()
    nulls_in_top = top.agg(F.count_if(F.col(value).isNull())).scalar()
    kept = df.where((F.col(value) >= threshold) | (F.col(value).isNull() & (nulls_in_top > 0)))
    return kept.withColumn(name, F.rank().over(Window.orderBy(order))).where(F.col(name) <= n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    ties: bool = False,
) -> DataFrame:
    """The best row of each group; with ``ties`` every row sharing the best rank.

    Filtering directly on the rank lets Spark plan a partial ``WindowGroupLimit`` before
    the shuffle: each task forwards only its best rows per group, so a group holding a
    large share of the rows does not reach one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("_pos", fn.over(w)).where(F.col("_pos") == 1).drop("_pos")


def band(value: Column, rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Searched CASE: the label of the first rule that holds; NULL conditions fall through."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def recode(c: str | Column, mapping: Mapping[str, str], keep_unmapped: bool = True) -> Column:
    """Map values through a literal lookup; unmapped values are kept or become NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(lookup, col_of(c))
    return F.coalesce(mapped, col_of(c)) if keep_unmapped else mapped


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def share_of_total(df: DataFrame, value: str, total_name: str, pct_name: str, scale: int = 2) -> DataFrame:
    """Each row's value, the grand total and the percentage share.

    The total is an uncorrelated scalar subquery: Spark computes the one-row aggregate
    once and inlines it, so there is neither a join nor a window over the whole frame.
    """
    total = df.agg(F.sum(value)).scalar()
    out = df.withColumn(total_name, total)
    return out.withColumn(
        pct_name, F.round(F.col(value).cast("double") / F.col(total_name).cast("double") * 100, scale)
    )


def scalar_of(df: DataFrame, agg: Column) -> Column:
    """A one-value aggregate of ``df`` usable inside another frame's expressions."""
    return df.agg(agg).scalar()


def truncating_div(num: Column, den: Column) -> Column:
    """Whole-number division truncating toward zero (T-SQL integer ``/``); NULL for a 0 divisor.

    Exact for any long: with r = n % d (sign of n), n - r is a multiple of d, so the
    decimal quotient is a whole number.
    """
    n, d = num.cast("long"), den.cast("long")
    exact = (n - n % d).cast("decimal(38,0)") / d.cast("decimal(38,0)")
    return F.when(d != 0, exact.cast("long"))


def truncated_mean(c: Column) -> Column:
    """Mean of whole numbers truncated toward zero, as integer AVG does in many SQL dialects."""
    return truncating_div(F.sum(c), F.count(c))
