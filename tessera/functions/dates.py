"""Calendar arithmetic as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.parse import col_of


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end``.

    12 * (year(end) - year(start)) + month(end) - month(start): 31 January to 1 February
    is 1, unlike ``months_between``.
    """
    s, e = col_of(start), col_of(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def year_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar year boundaries crossed: year(end) - year(start)."""
    return F.year(col_of(end)) - F.year(col_of(start))


def month_label(c: str | Column) -> Column:
    """'2023-Jan' style label."""
    return F.date_format(col_of(c), "yyyy-MMM")


def year_month(c: str | Column) -> Column:
    """'2023-01' style label."""
    return F.date_format(col_of(c), "yyyy-MM")


def day_of_week_from_sunday(c: str | Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(col_of(c)) - 1


def short_day_name(c: str | Column) -> Column:
    """Three-letter English day name with a capital first letter ('Mon')."""
    return F.date_format(col_of(c), "EEE")


def date_parts(c: str | Column) -> dict[str, Column]:
    """The calendar attributes of a date column, keyed by output name."""
    d = col_of(c)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day_of_year": F.dayofyear(d),
        "day_of_week": day_of_week_from_sunday(d),
        "day_of_the_month": F.dayofmonth(d),
        "day_name": short_day_name(d),
    }


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
