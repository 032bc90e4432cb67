"""Daily runs replayed over a range equal a one-shot backfill when orders finalise within the window."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

from rentwise import jobs
from rentwise.plans import revenue
from rentwise.sources.tables import REVENUE, SCHEMAS, SourceTables

from .compare import assert_same_rows

FIRST, LAST = dt.date(2024, 3, 1), dt.date(2024, 3, 10)


def _made_up_shop(spark) -> str:
    """A small made-up shop: orders entered on their day, decided one or two days later."""
    rng = random.Random(11)
    folder = tempfile.mkdtemp(prefix="run-shop-")
    orders, crm, lines, decisions = [], [], [], []
    line_id = decision_id = 0
    for oid in range(1, 81):
        day = FIRST + dt.timedelta(days=rng.randrange(0, 8))
        entered = dt.datetime.combine(day, dt.time(10, 0))
        decided = entered + dt.timedelta(days=rng.choice([1, 2]))
        status = rng.choice(["accepted", "accepted", "rejected"])
        path = rng.choice(["direct", "vk-cpc/direct", None, "google organic", "referral/yandex-cpc"])
        orders.append((oid, day, status, rng.randrange(1, 30), path, entered, decided))
        start = day + dt.timedelta(days=1)
        crm.append((oid, day, start, start + dt.timedelta(days=rng.randrange(1, 6)), rng.choice([None, "refer_10"])))
        for _ in range(rng.choice([1, 1, 2])):
            line_id += 1
            lines.append((line_id, oid, rng.randrange(1, 5)))
        decision_id += 1
        decisions.append((decision_id, oid, status, decided, "auto-scoring"))
    items = [(i, f"animal {i}", 1, D(f"{10 * i}.00"), D("500.00"), 3, 1) for i in range(1, 5)]
    costs = [(FIRST + dt.timedelta(days=k), "vk-cpc", 100, D("10.00")) for k in range(10)]
    tables = {
        "rent_orders": orders, "crm_rent": crm, "order_lines": lines, "rental_items": items,
        "status_decisions": decisions, "ad_costs": costs, "category": [(1, "alpha", "none")],
        "country": [(1, "Nowhere", "Far", 1000)], "staged_orders": [], "staged_lines": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_replay_equals_backfill(spark):
    source_dir = _made_up_shop(spark)
    wh = jobs.fresh_warehouse(spark)
    history = jobs.replay_daily_runs(spark, source_dir, FIRST.isoformat(), LAST.isoformat(), warehouse=wh)
    fact = wh.read_parts(wh.manifest()["tables"]["revenue_fact"], REVENUE)
    expected = revenue.finalised_rows(fact)
    columns = [c for c in REVENUE.fieldNames() if c != "row_id"]
    assert history.count() > 0
    assert_same_rows(history.select(*columns).collect(), expected.select(*columns).collect())
    # every order was decided by the last run, so nothing is left pending
    assert fact.where("status = 'pending'").count() == 0
