"""Plan checks: the relational jobs stay in the JVM (no Python evaluation in their plans)."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from rentwise import jobs

# Jobs whose whole work is relational; the model jobs and the forecast use
# Spark ML and a grouped pandas fit by design.
RELATIONAL = [
    "revenue_fact", "active_revenue", "mart_category_share", "mart_cohort", "mart_rolling_metrics",
    "day_channel_revenue", "user_acquisition", "status_run_summary", "order_status_history", "time_to_decision",
    "number_new_lines", "dedupe_order_lines", "next_ids", "returning_customer_pool", "dq_missing_dates", "dq_keys",
    "orders_without_lines", "orders_without_crm", "dq_cost_duplicates", "dq_stale_pending", "dq_reconcile_stage",
    "dq_price_drift", "dq_rent_terms", "dq_decision_feed", "attribute_orders", "explode_touches",
    "acceptance_rate_by_channel", "channel_transitions", "channel_roi_monthly", "cohort_retention_matrix",
    "customer_lifetime_value", "promo_effectiveness", "category_country_revenue", "rental_duration_profile",
    "item_occupancy", "path_length_performance", "linear_attribution", "top_items_by_month", "repeat_purchase_gap",
    "new_vs_returning_daily", "revenue_rollup", "approx_daily_buyers", "approx_order_value_quantiles",
    "approx_top_paths", "channel_cohort_ltv", "dq_status_drift", "dq_entry_lag",
]


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", RELATIONAL)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan, f"{job} evaluates Python: {node}"


def test_fact_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.mart_category_share(spark, sf001))
    assert "ReadSchema: struct<id:bigint,category_name:string>" in plan
    assert "total_price" not in plan and "item_name" not in plan
    assert "PushedFilters: [Or(And(EqualTo(status,pending)" in plan


def _simple_plan(df) -> list[str]:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


@pytest.mark.parametrize(
    "job", ["revenue_fact", "mart_category_share", "mart_cohort", "mart_rolling_metrics", "repeat_purchase_gap",
            "number_new_lines", "top_items_by_month", "order_status_history"],
)
def test_no_single_partition_window_over_rows(spark, sf001, job):
    lines = _simple_plan(getattr(jobs, job)(spark, sf001))
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        parents = [p for p in lines[:i] if "Window [" in p]
        if parents:
            # The only unpartitioned window allowed runs over the per-partition size table.
            assert "_part" in parents[-1], parents[-1]


@pytest.mark.parametrize("job", ["revenue_rollup", "promo_effectiveness"])
def test_orders_are_counted_where_they_lie(spark, sf001, job):
    """After the fact's own join no order ids are shuffled, only sums for each group."""
    exchanges = [line for line in _simple_plan(getattr(jobs, job)(spark, sf001)) if "ENSURE_REQUIREMENTS" in line]
    assert exchanges and not any("order_id" in line for line in exchanges)
