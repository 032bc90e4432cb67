"""Date helpers: run-date literals, calendars and month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; empty when start is after end."""
    s, e = as_date(start), as_date(end)
    frame = spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias(name))
    return frame.where(F.lit(s <= e))


def date_spine_between(bounds: DataFrame, start: str, end: str, name: str = "day") -> DataFrame:
    """Calendar spanning the dates in columns ``start`` and ``end`` of a one-row frame."""
    return bounds.where(F.col(start) <= F.col(end)).select(
        F.explode(F.sequence(F.col(start), F.col(end))).alias(name)
    )


def month_label(d: Column) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(d, "yyyy-MM")
