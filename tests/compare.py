"""Row-set comparison between a Spark result and an oracle result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if isinstance(value, Decimal):
        return round(float(value), places)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_rows, oracle_rows, places: int = 6, show: int = 5) -> None:
    """Multiset equality after normalising numbers, NULLs and dates."""
    left = normalise([tuple(r) for r in spark_rows], places)
    right = normalise([tuple(r) for r in oracle_rows], places)
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:show]}; "
        f"{sum(only_right.values())} rows only in oracle, e.g. {list(only_right)[:show]}"
    )
