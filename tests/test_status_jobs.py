"""Status sync and resolution of pending orders, with expected rows worked out by hand.

All orders and decisions are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from rentwise.plans import staging
from rentwise.sources.tables import RENT_ORDERS, STAGED_ORDERS, STATUS_DECISIONS

AS_OF = "2025-06-30"


def order(order_id, day, status):
    return (order_id, dt.date(2025, 6, day), status, 1, "direct", None, None)


def test_sync_copies_statuses_inside_the_window_only(spark):
    start = dt.date(2025, 7, 1)
    staged = spark.createDataFrame(
        [(i, dt.date(2025, 6, day), "pending", 1, "direct", start, start, 0, None) for i, day in ((1, 10), (2, 9), (3, 20))],
        STAGED_ORDERS,
    )
    # Order 1 lies on the window's first day, order 2 a day before it, and order 3 is gone from the source.
    source = spark.createDataFrame([order(1, 10, "accepted"), order(2, 9, "accepted")], RENT_ORDERS)
    got = {r.id: r.status for r in staging.sync_status(staged, source, AS_OF, days=20).collect()}
    assert got == {1: "accepted", 2: "pending", 3: "pending"}


def test_stale_pending_orders_take_their_latest_decision(spark):
    orders = [order(1, 1, "pending"), order(2, 1, "pending"), order(3, 29, "pending"), order(4, 1, "accepted"), order(5, 1, "pending")]
    noon, later = dt.datetime(2025, 6, 5, 12), dt.datetime(2025, 6, 6, 12)
    after_the_run = dt.datetime(2025, 7, 1)
    decisions = [
        (1, 1, "accepted", noon, "auto-scoring"),
        (2, 1, " Rejected", later, "manager-desk"),
        (3, 2, "accepted", noon, "auto-scoring"),
        (4, 2, "rejected", noon, "auto-scoring"),
        (5, 3, "accepted", noon, "auto-scoring"),
        (6, 4, "rejected", noon, "auto-scoring"),
        (7, 5, "accepted", after_the_run, "auto-scoring"),
    ]
    resolved = staging.resolve_pending(
        spark.createDataFrame(orders, RENT_ORDERS), spark.createDataFrame(decisions, STATUS_DECISIONS), AS_OF
    )
    got = {r.id: (r.status, r.updated_at, r.resolved) for r in resolved.collect()}
    assert got == {
        1: ("rejected", later, True),
        2: ("rejected", noon, True),
        3: ("pending", None, False),
        4: ("accepted", None, False),
        5: ("pending", None, False),
    }
