"""Streams fed in two landings with a restart in between equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest

from rentwise import jobs
from rentwise.plans.sql import load
from rentwise.sources.tables import CRM_RENT, RENT_ORDERS, SourceTables
from rentwise.streaming import bursts
from rentwise.streaming import jobs as streams

from .compare import assert_same_rows
from .conftest import duck


def _land(source_dir: str, table: str, order_by: str, pieces: int = 4) -> tuple[str, list[str]]:
    """Split a table into ``pieces`` files by ``order_by`` (later pieces hold late, high-id rows)."""
    folder = tempfile.mkdtemp(prefix="run-land-")
    staging_dir = tempfile.mkdtemp(prefix="run-hold-")
    con = duckdb.connect()
    files = []
    for i in range(pieces):
        path = os.path.join(staging_dir, f"part-{i}.parquet")
        con.execute(
            f"COPY (SELECT * EXCLUDE (piece) FROM (SELECT *, ntile({pieces}) OVER (ORDER BY {order_by}) AS piece "
            f"FROM read_parquet('{source_dir}/{table}.parquet')) WHERE piece = {i + 1}) TO '{path}' (FORMAT parquet)"
        )
        files.append(path)
    return folder, files


def _move_in(folder: str, files: list[str]) -> None:
    for path in files:
        os.link(path, os.path.join(folder, os.path.basename(path)))


def _compare(df, source_dir, sql_name):
    cursor = duck(source_dir).execute(load(sql_name))
    names = [d[0] for d in cursor.description]
    assert_same_rows(df.select(*names).collect(), cursor.fetchall())


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_status_stream_restarts(spark, request, folder_name):
    source_dir = request.getfixturevalue(folder_name)
    landing, files = _land(source_dir, "status_decisions", "decision_id DESC")
    wh = jobs.fresh_warehouse(spark)
    _move_in(landing, files[:2])
    streams.start_status_updates(spark, landing, wh, max_files=1).awaitTermination()
    _move_in(landing, files[2:])
    streams.start_status_updates(spark, landing, wh, max_files=1).awaitTermination()
    _compare(streams.current_status(wh), source_dir, "current_status")


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_daily_channel_stream_counts_late_rows(spark, request, folder_name):
    source_dir = request.getfixturevalue(folder_name)
    landing, files = _land(source_dir, "rent_orders", "id")
    wh = jobs.fresh_warehouse(spark)
    _move_in(landing, files[:3])
    streams.start_daily_channel_orders(spark, landing, wh, max_files=1).awaitTermination()
    _move_in(landing, files[3:])
    streams.start_daily_channel_orders(spark, landing, wh, max_files=1).awaitTermination()
    _compare(streams.daily_channel_orders(wh), source_dir, "daily_channel_orders")


def test_orders_whose_terms_come_late_are_staged(spark):
    # Made-up orders and terms for the test.
    day = dt.date(2025, 1, 1)
    landing, known = tempfile.mkdtemp(prefix="run-land-"), [1]

    def land(*ids):
        rows = [(i, day, "pending", None, "a", None, None) for i in ids]
        spark.createDataFrame(rows, RENT_ORDERS).coalesce(1).write.mode("append").parquet(landing)

    def terms():
        return spark.createDataFrame([(i, day, day, day + dt.timedelta(days=2), None) for i in known], CRM_RENT)

    wh = jobs.fresh_warehouse(spark)

    def state():
        held = {r.id: r.reasons for r in wh.table("quarantine_orders").collect()}
        return sorted(r.id for r in streams.staged_orders(wh).collect()), held

    land(1, 2, 3, 4)
    streams.start_stage_orders(spark, landing, terms, wh).awaitTermination()
    assert state() == ([1], {2: ["no_crm_row"], 3: ["no_crm_row"], 4: ["no_crm_row"]})
    known += [2, 5]
    land(5)
    streams.start_stage_orders(spark, landing, terms, wh).awaitTermination()
    assert state() == ([1, 2, 5], {3: ["no_crm_row"], 4: ["no_crm_row"]})
    known.append(3)
    streams.retry_held_orders(terms(), wh)
    assert state() == ([1, 2, 3, 5], {4: ["no_crm_row"]})


def test_late_orders_join_bursts(spark):
    # Made-up orders of two customers.
    landing, wh = tempfile.mkdtemp(prefix="run-land-"), jobs.fresh_warehouse(spark)
    day = dt.datetime(2025, 1, 31, 22)

    def land(*orders):
        rows = [(i, day.date(), "pending", user, None, minutes if minutes is None else day + dt.timedelta(minutes=minutes), None) for i, (user, minutes) in enumerate(orders)]
        spark.createDataFrame(rows, RENT_ORDERS).coalesce(1).write.mode("append").parquet(landing)
        bursts.start_order_bursts(spark, landing, wh).awaitTermination()
        return sorted((r.user_id, (r.started_at - day).seconds // 60, (r.ended_at - day).seconds // 60, r.orders) for r in bursts.order_bursts(wh).collect())

    assert land((1, 0), (1, 110), (1, 169), (2, 0), (2, 60), (None, 0), (None, 1), (3, None)) == [(1, 110, 169, 2)]
    assert land((1, 55), (2, 60)) == [(1, 0, 169, 4), (2, 60, 60, 2)]


def test_revenue_stream_stores_its_input_once(spark, sf001):
    wh = jobs.fresh_warehouse(spark)
    jobs.stream_revenue_fact(spark, sf001, wh)
    assert set(wh.fs.list_names(f"{wh.root}/tables")) == {"revenue_inputs", "revenue_fact", "quarantine_revenue"}
