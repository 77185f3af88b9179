"""Typing of landed text as Column expressions (casts, safe casts, temporal and boolean parsing).

Everything here stays inside Spark's code-generated expressions; nothing calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c: str | Column) -> Column:
    """True when the trimmed text is an optionally signed run of digits that fits a long.

    NULL input gives False, never NULL, so the result can drive a reject rule directly.
    """
    t = F.trim(col_of(c))
    return F.coalesce(t.rlike(WHOLE_NUMBER_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False))


def to_long(c: str | Column) -> Column:
    """Trimmed text as a long; NULL when it is not a whole number (never fails)."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Safe decimal: rounds half up to the scale; text that does not parse or overflow is NULL."""
    return F.trim(col_of(c)).try_cast(f"decimal({precision},{scale})")


def is_number(c: str | Column) -> Column:
    """True when the text parses as a decimal number (used by strict reject rules)."""
    return F.trim(col_of(c)).try_cast("decimal(38,10)").isNotNull()


def to_timestamp_ntz(c: str | Column, fmt: str) -> Column:
    """Safe wall-clock timestamp in an exact pattern; anything else is NULL.

    The session time zone is UTC (see ``tessera.session``), so the parsed instant and the
    wall-clock value coincide.
    """
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def to_timestamp_tz(c: str | Column, fmt: str) -> Column:
    """Safe timestamp (with session time zone) in an exact pattern; else NULL."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt))


def to_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Safe date in an exact pattern; impossible dates such as 31-02-1990 are NULL."""
    return F.try_to_date(col_of(c), fmt)


def matches_timestamp(c: str | Column, fmt: str) -> Column:
    """For strict typing: True when the value is NULL or parses in the pattern."""
    c = col_of(c)
    return c.isNull() | F.try_to_timestamp(c, F.lit(fmt)).isNotNull()


def to_flag(c: str | Column) -> Column:
    """Three-valued boolean: lower-cased 'true' → True, 'false' → False, anything else NULL."""
    low = F.lower(col_of(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


TS_SECONDS = "yyyy-MM-dd HH:mm:ss"
TS_MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TS_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
