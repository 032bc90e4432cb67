"""The daily update and the registered views against independent formulations."""

from __future__ import annotations

import pytest

from rentwise import jobs
from rentwise.plans.sql import load

from .compare import assert_same_rows

SYNCED_AFTER_LOAD = """
CREATE TABLE new_orders AS
WITH loaded AS (SELECT * FROM staged_orders UNION ALL {appended})
SELECT s.id, s.order_date,
       CASE WHEN s.order_date >= DATE '2025-06-30' - 20 AND o.id IS NOT NULL THEN o.status ELSE s.status END AS status,
       s.user_id, s.source_path, s.rent_start, s.rent_end, s.rent_days, s.promocode
FROM loaded s LEFT JOIN rent_orders o ON o.id = s.id
"""
LINES_AFTER_LOAD = "CREATE TABLE new_lines AS SELECT * FROM staged_lines UNION ALL {appended}"


def test_registered_views_hold_the_marts(spark, sf001):
    inventory = {r.view_name: r.row_count for r in jobs.register_views(spark, sf001).collect()}
    assert inventory["revenue_fact"] == jobs.revenue_fact(spark, sf001).count()
    assert inventory["category_data"] == jobs.mart_category_share(spark, sf001).count()
    assert inventory["cohort"] == jobs.mart_cohort(spark, sf001).count()
    assert inventory["rolling_metrics"] == jobs.mart_rolling_metrics(spark, sf001).count()
    assert_same_rows(spark.table("category_data").collect(), jobs.mart_category_share(spark, sf001).collect())
