"""Comparison helpers for result rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def bag_diff(left, right, limit: int = 5) -> str:
    a, b = as_bag(left), as_bag(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left: {only_a}\nonly right: {only_b}"
