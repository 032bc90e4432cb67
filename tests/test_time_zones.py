"""Wall-clock waits don't depend on the session's time zone."""

import datetime as dt

from rentwise.plans.staging import time_to_decision


def test_time_to_decision_across_a_clock_change(spark):
    # New York's clocks jump from 02:00 to 03:00 on 2025-03-09.
    entered, decided = dt.datetime(2025, 3, 8, 12), dt.datetime(2025, 3, 9, 12, 30)
    orders = spark.createDataFrame([(1, entered)], "id long, created_at timestamp_ntz")
    feed = spark.createDataFrame(
        [(1, 1, "accepted", decided, "manager-desk")],
        "decision_id long, order_id long, status string, decided_at timestamp_ntz, decided_by string",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = time_to_decision(orders, feed).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2025-03", "manager-desk", 1, 24.5, 24.5)
