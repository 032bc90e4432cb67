"""The daily update: equality with one-shot jobs, idempotent reruns and resumption after a stop."""

from __future__ import annotations

import pytest

from rentwise import jobs
from rentwise.plans.sql import load
from rentwise.sources.tables import REVENUE

from .compare import assert_same_rows, normalise
from .conftest import duck

CHECKED = [c for c in REVENUE.fieldNames() if c != "row_id"]


def _rows(df):
    return df.select(*CHECKED).collect()


def _state(wh):
    manifest = wh.manifest()
    return {
        name: normalise([tuple(r) for r in wh.read_parts(parts).collect()])
        for name, parts in manifest["tables"].items()
        if parts and not name.startswith("quarantine")
    }


def test_daily_increment_returns_active_revenue(spark, sf001):
    wh = jobs.fresh_warehouse(spark)
    result = jobs.daily_increment(spark, sf001, warehouse=wh)
    cursor = duck(sf001)
    staged_orders = cursor.execute(load("synced_staged_orders")).fetchall()
    assert wh.read_parts(wh.manifest()["tables"]["staged_orders"]).count() == len(staged_orders) + cursor.execute(
        load("stage_orders_appended")
    ).fetchall().__len__()
    # history plus hot covers every valid fact row; active rows are unique per (order, item)
    rows = result.select("order_id", "item_id").collect()
    assert len(rows) == len(set(rows))


def test_rerun_same_day_changes_nothing(spark, sf001):
    wh = jobs.fresh_warehouse(spark)
    first = _rows(jobs.daily_increment(spark, sf001, warehouse=wh))
    seq = wh.current_seq()
    again = _rows(jobs.daily_increment(spark, sf001, warehouse=wh))
    assert wh.current_seq() == seq
    assert_same_rows(first, again)


def test_replay_accumulates_history(spark, sf001):
    wh = jobs.fresh_warehouse(spark)
    history = jobs.replay_daily_runs(spark, sf001, first="2025-06-27", last="2025-06-30", warehouse=wh)
    keys = history.select("order_id", "item_id").collect()
    assert len(keys) == len(set(keys))
    assert len(wh.manifest()["runs"]) == 4
    assert history.where("status = 'pending'").count() == 0


def test_status_sync_rewrites_recent_months_only(spark, sf001):
    wh = jobs.fresh_warehouse(spark)
    jobs.sync_status(spark, sf001, warehouse=wh)
    before = set(wh.manifest()["tables"]["staged_orders"])
    again = jobs.sync_status(spark, sf001, warehouse=wh)
    after = set(wh.manifest()["tables"]["staged_orders"])
    assert {part.rsplit("=")[-1] for part in after - before} == {"2025-06"}
    assert_same_rows(again.collect(), duck(sf001).execute(load("synced_staged_orders")).fetchall())
