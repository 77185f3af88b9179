"""Type 2 dimensions and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, date_parts
from tessera.functions.keys import date_key
from tessera.operators.keys import assign_surrogate_keys, version_key
from tessera.operators.merge import version_history
from tessera.warehouse.clean import clean_snapshots
from tessera.warehouse.entities import Entity

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def dimension_columns(e: Entity) -> list[str]:
    d = e.dim
    assert d is not None
    return [d.hk, *e.key_names, *d.tracked, d.start, d.end, d.current]


def dimension_history(stage: DataFrame, e: Entity) -> DataFrame:
    """Full Type 2 history of an entity from its landed rows, one batch per file time.

    Equivalent to applying every batch in time order: a version opens at a key's first
    batch and whenever the clean row's tracked columns change; ``hk`` is unique per version.
    """
    d = e.dim
    assert d is not None, f"{e.name} has no dimension"
    snaps = clean_snapshots(stage, e).select(*e.key_names, *d.tracked, "_batch")
    hist = version_history(snaps, e.key_names, "_batch", d.tracked, d.start, d.end, d.current)
    return with_version_keys(hist, e).select(*dimension_columns(e))


def packs_version_keys(e: Entity) -> bool:
    """Entities keyed by one numeric id get packed version keys (single pass)."""
    return len(e.key) == 1 and e.key[0][2] == "long"


def with_version_keys(hist: DataFrame, e: Entity, start: int | F.Column = 1) -> DataFrame:
    """Add the dimension key from ``_version``: packed when the id is numeric, else numbered.

    A text id ('7' and '07' are different keys) cannot be packed into a number, so those
    versions are numbered with ``assign_surrogate_keys`` from ``start``.
    """
    d = e.dim
    assert d is not None
    if packs_version_keys(e):
        return hist.withColumn(d.hk, version_key(e.key_names[0], "_version"))
    return assign_surrogate_keys(hist, [*e.key_names, d.start], d.hk, start)


def current_versions(dim: DataFrame, e: Entity) -> DataFrame:
    d = e.dim
    assert d is not None
    return dim.where(F.col(d.current))


def calendar(orders_clean: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per day from the earliest order date to ``as_of``, both included.

    The only aggregate is the earliest date; the day sequence it expands to is bounded by
    the calendar span, not by the data, which is what lets joins broadcast it.
    """
    end = F.lit(as_date(as_of))
    lo = orders_clean.agg(F.min(F.to_date("order_date")).alias("lo"))
    days = lo.where(F.col("lo").isNotNull() & (F.col("lo") <= end)).select(
        F.explode(F.sequence(F.col("lo"), end)).alias("calendar_date")
    )
    parts = date_parts("calendar_date")
    return days.select(
        date_key("calendar_date").alias("date_dim_hk"),
        F.col("calendar_date"),
        *[parts[k].cast("int" if k != "day_name" else "string").alias(k) for k in
          ("year", "quarter", "month", "week", "day_of_year", "day_of_week", "day_of_the_month", "day_name")],
    )
