"""Joins by order id are dealt to more partitions as tables grow, so that a task's share stays bounded."""

from __future__ import annotations

import pytest

from rentwise import jobs
from rentwise.operators import partitioning
from rentwise.plans.staging import order_status_history
from rentwise.sources.tables import SourceTables


@pytest.fixture
def small_partitions(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_EACH", 40)


def test_status_history_grows_in_partitions(spark, sf001, small_partitions):
    src = SourceTables(spark, sf001)
    rows = max(src.rent_orders.count(), src.status_decisions.count())
    history = order_status_history(src.rent_orders, src.status_decisions)
    assert history.rdd.getNumPartitions() == -(-rows // 40)


def test_revenue_fact_grows_in_partitions(spark, sf001, small_partitions):
    src = SourceTables(spark, sf001)
    rows = max(src.staged_orders.count(), src.staged_lines.count())
    assert jobs.analysis_fact(spark, sf001).rdd.getNumPartitions() == -(-rows // 40)
