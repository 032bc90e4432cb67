"""Unusual days on a series made up for the test: growing visits with a weekend pattern and two planted breaks."""

from __future__ import annotations

import datetime as dt

from rentwise.plans import monitoring


def test_planted_breaks_are_found(spark):
    first = dt.date(2025, 1, 1)
    rows = []
    for i in range(240):
        day = first + dt.timedelta(days=i)
        value = 100.0 + i / 4 + (40 if day.weekday() >= 5 else 0) + i % 3
        rows.append(("a", "visits", day, value * 3 if i == 120 else 0.0 if i == 220 else value))
    series = spark.createDataFrame(rows, "channel string, metric string, day date, value double")
    found = {r.day: r.score > 0 for r in monitoring.unusual_days(series).collect()}
    assert found == {first + dt.timedelta(days=120): True, first + dt.timedelta(days=220): False}
