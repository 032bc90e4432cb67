"""Promoted history and stored check results, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rentwise import jobs
from rentwise.plans import history
from rentwise.sources.tables import RENT_ORDERS, REVENUE, REVENUE_HISTORY

DAY = dt.date(2025, 5, 1)
RUN = dt.date(2025, 5, 9)


def _fact(spark, rows):
    full = [
        (0, order, DAY, status, "a", 7, None, item, 1, 1, Decimal("10.00"), "a", "a", Decimal(revenue))
        for order, item, status, revenue in rows
    ]
    return spark.createDataFrame(full, REVENUE)


def test_history_is_corrected_once(spark):
    promoted = spark.createDataFrame([
        (1, 1, 1, DAY, "accepted", Decimal("10.000"), RUN),   # right
        (2, 2, 1, DAY, "accepted", Decimal("10.000"), RUN),   # rejected since
        (3, 3, 1, DAY, "accepted", Decimal("10.000"), RUN),   # promoted twice
        (4, 3, 1, DAY, "accepted", Decimal("10.000"), RUN),
        (5, 9, 1, DAY, "rejected", Decimal("5.000"), RUN),    # order gone
    ], REVENUE_HISTORY)
    orders = spark.createDataFrame(
        [(i, DAY, s, 7, "a", None, None) for i, s in [(1, "accepted"), (2, "rejected"), (3, "accepted"), (4, "accepted"), (5, "pending")]],
        RENT_ORDERS,
    )
    # Order 4 was never promoted and is still pending in the fact; order 5 is undecided.
    fact = _fact(spark, [(1, 1, "accepted", "10"), (2, 1, "accepted", "10"), (3, 1, "accepted", "10"), (4, 1, "pending", "10"), (5, 1, "pending", "10")])
    changes = history.history_changes(promoted, orders, fact)
    assert sorted((r.order_id, r.action, r.status) for r in changes.collect()) == [
        (2, "update", "rejected"), (3, "update", "accepted"), (4, "insert", "accepted"),
    ]
    corrected = history.corrected_history(promoted, changes, "2025-06-30")
    assert sorted((r.id, r.order_id, r.status, r.promoted_on) for r in corrected.collect()) == [
        (1, 1, "accepted", RUN), (2, 2, "rejected", RUN), (3, 3, "accepted", RUN), (5, 9, "rejected", RUN),
        (6, 4, "accepted", dt.date(2025, 6, 30)),
    ]
    assert history.history_changes(corrected, orders, fact).count() == 0
    drift = {r.id: (r.status_drift, r.revenue_drift) for r in history.history_drift(promoted, orders, fact).collect()}
    assert drift == {2: (True, False), 5: (True, True)}


def test_restating_twice_changes_nothing(spark, sf001):
    wh = jobs.fresh_warehouse(spark)
    assert jobs.restate_history(spark, sf001, warehouse=wh).count() > 0
    assert jobs.restate_history(spark, sf001, warehouse=wh).count() == 0


def test_checked_rows_are_stored_whole(spark, odd):
    wh = jobs.fresh_warehouse(spark)
    rejected = {(r.source, r.id) for r in jobs.dq_columns(spark, odd, wh).collect()}
    for name in ("rent_orders", "order_lines", "country"):
        source = getattr(jobs.SourceTables(spark, odd), name)
        stored = wh.table(f"checked_{name}")
        assert stored.columns == source.columns
        bad = {i for s, i in rejected if s == name}
        assert sorted(r.id for r in stored.collect()) == sorted(r.id for r in source.collect() if r.id not in bad)
