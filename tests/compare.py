"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row


def plain(value):
    """Spark and DuckDB values as comparable plain Python values."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return tuple(_sort_key(v) for v in value)
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, "nan") if math.isnan(value) else (1, f"{round(value, 6):+.6e}")
    if isinstance(value, bool):
        return (2, str(value))
    if isinstance(value, int):
        return (1, f"{float(value):+.6e}")
    return (3, str(value))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(actual: list, expected: list, limit: int = 5) -> list[str]:
    """Human-readable differences between two row lists (empty when equal)."""
    a = sorted((plain(r) for r in actual), key=_sort_key)
    e = sorted((plain(r) for r in expected), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if not close(x, y):
            problems.append(f"got {x!r}\n     want {y!r}")
            if len(problems) >= limit:
                break
    return problems
