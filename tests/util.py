"""Comparison of result rows for tests."""

from __future__ import annotations

import decimal
import math


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(got: list, expected: list, tol: float = 1e-6) -> None:
    """Assert two bags of rows are equal, floats within a relative tolerance."""
    a = sorted([tuple(_norm(x) for x in r) for r in got], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in expected], key=_key)
    assert len(a) == len(b), f"row count {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (int, float)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{ra} vs {rb}"
            else:
                assert x == y, f"{ra} vs {rb}"
