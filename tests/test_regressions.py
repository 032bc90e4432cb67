"""Regression cases for the behaviours the warehouse keeps on purpose and the fixes it makes.

All inputs are small made-up rows built here.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D


from rentwise.plans import marts, revenue, staging
from rentwise.sources.tables import (
    AD_COSTS, CATEGORY, CRM_RENT, ORDER_LINES, RENT_ORDERS, REVENUE, STAGED_LINES, STAGED_ORDERS,
)


def d(text):
    return dt.date.fromisoformat(text)


def fact_row(order_id, day, status, user=1, item=1, category=1, revenue_value="10.00", last="direct", row_id=None):
    value = D(revenue_value)
    return (row_id or order_id, order_id, d(day), status, last, user, None, item, 1, category, value, last, last,
            value.quantize(D("0.001")))


def test_unknown_category_is_named_empty(spark):
    fact = spark.createDataFrame([fact_row(1, "2024-01-05", "accepted", category=99)], REVENUE)
    category = spark.createDataFrame([(1, "alpha", "none")], CATEGORY)
    row = marts.category_share(fact, category).first()
    assert row.category_name == ""


def test_names_differing_in_case_stay_apart_and_shared_names_merge(spark):
    fact = spark.createDataFrame(
        [fact_row(1, "2024-01-05", "accepted", category=1), fact_row(2, "2024-01-06", "accepted", category=2),
         fact_row(3, "2024-01-07", "accepted", category=3)],
        REVENUE,
    )
    category = spark.createDataFrame([(1, "reptiles", "x"), (2, "Reptiles", "x"), (3, "reptiles", "y")], CATEGORY)
    got = {(r.category_name, r.orders) for r in marts.category_share(fact, category).collect()}
    assert got == {("reptiles", 2), ("Reptiles", 1)}


def test_old_pending_orders_leave_active_revenue(spark):
    fact = spark.createDataFrame(
        [fact_row(1, "2024-06-09", "pending"), fact_row(2, "2024-06-10", "pending"), fact_row(3, "2020-01-01", "accepted")],
        REVENUE,
    )
    active = {r.order_id for r in revenue.active_revenue_from_fact(fact, "2024-06-30").collect()}
    assert active == {2, 3}


def test_repeated_cost_rows_repeat_the_days_revenue(spark):
    fact = spark.createDataFrame([fact_row(1, "2024-01-01", "accepted", last="vk-cpc")], REVENUE)
    costs = spark.createDataFrame(
        [(d("2024-01-01"), "vk-cpc", 1, D("1.00")), (d("2024-01-01"), "vk-cpc", 2, D("2.00"))], AD_COSTS
    )
    rows = marts.rolling_metrics(spark, fact, fact.select("last_source"), costs, "2024-01-01", "2024-01-01").collect()
    assert len(rows) == 2 and all(r.revenue == D("10.00") for r in rows)
    assert {r.cumul_revenue for r in rows} == {D("20.00")}


def test_first_day_tie_takes_the_lowest_order(spark):
    fact = spark.createDataFrame(
        [fact_row(9, "2024-01-01", "accepted", last="vk-cpc"), fact_row(7, "2024-01-01", "accepted", last="direct")],
        REVENUE,
    )
    row = marts.user_acquisition(fact).first()
    assert (row.first_order_id, row.acquisition_channel) == (7, "direct")


def test_holes_below_the_highest_staged_id_are_loaded_once(spark):
    orders = spark.createDataFrame(
        [(i, d("2024-01-01"), "pending", 1, "direct", None, None) for i in range(1, 6)], RENT_ORDERS
    )
    crm = spark.createDataFrame([(i, d("2024-01-01"), d("2024-01-02"), d("2024-01-03"), None) for i in range(1, 6)], CRM_RENT)
    staged = spark.createDataFrame(
        [(i, d("2024-01-01"), "pending", 1, "direct", d("2024-01-02"), d("2024-01-03"), 1, None) for i in (1, 2, 4)],
        STAGED_ORDERS,
    )
    candidates = staging.order_candidates(orders, crm, staged)
    assert sorted(r.id for r in staging.accepted_candidates(candidates, ["id"]).collect()) == [3, 5]
    assert staging.low_watermark(orders, staged).first().low_watermark == 3
    everything = staged.unionByName(staging.accepted_candidates(candidates, staging.STAGED_ORDER_COLUMNS))
    assert staging.order_candidates(orders, crm, everything).count() == 0
    assert staging.low_watermark(orders, everything).first().low_watermark == 6


def test_rows_breaking_required_columns_are_held_back_with_reasons(spark):
    fact = spark.createDataFrame(
        [fact_row(1, "2024-06-29", "pending", user=None), fact_row(2, "2024-06-29", "pending")], REVENUE
    )
    assert [r.order_id for r in revenue.hot_window(fact, "2024-06-30").collect()] == [2]
    held = revenue.held_back_rows(fact).collect()
    assert [(r.order_id, r.reasons) for r in held] == [(1, ["null_user_id"])]


def test_zero_month_revenue_gives_null_share(spark):
    fact = spark.createDataFrame([fact_row(1, "2024-01-05", "accepted", revenue_value="0.00")], REVENUE)
    category = spark.createDataFrame([(1, "alpha", "none")], CATEGORY)
    row = marts.category_share(fact, category).first()
    assert row.revenue_percent is None and row.orders_percent == D("1.00")


def test_new_line_numbers_start_at_one_on_empty_staging(spark):
    lines = spark.createDataFrame([(10, 2, 1), (11, 1, 5), (12, 1, 3)], ORDER_LINES)
    staged = spark.createDataFrame([], STAGED_LINES)
    got = sorted((r.new_id, r.id) for r in staging.number_new_lines(lines, staged).collect())
    assert got == [(1, 12), (2, 11), (3, 10)]


def test_history_rows_never_change_and_match_on_order_and_item(spark):
    history = spark.createDataFrame([fact_row(1, "2024-06-20", "accepted", row_id=1)], REVENUE)
    # Later the order was rejected and renumbered; history keeps its row, nothing new is promoted.
    hot = spark.createDataFrame([fact_row(1, "2024-06-20", "rejected", row_id=5), fact_row(2, "2024-06-21", "rejected", row_id=1)], REVENUE)
    promoted = [(r.order_id, r.status) for r in revenue.new_finalised(hot, history, "2024-06-21").collect()]
    assert promoted == [(2, "rejected")]


def test_rent_days_may_be_zero_or_negative(spark):
    orders = spark.createDataFrame([(1, d("2024-01-01"), "pending", 1, "direct", None, None)], RENT_ORDERS)
    crm = spark.createDataFrame([(1, d("2024-01-01"), d("2024-01-05"), d("2024-01-03"), None)], CRM_RENT)
    staged = spark.createDataFrame([], STAGED_ORDERS)
    row = staging.order_candidates(orders, crm, staged).first()
    assert row.rent_days == -2 and row.reasons == []


def test_items_repeated_in_an_order_add_up_in_one_fact_row(spark):
    orders = spark.createDataFrame(
        [(1, d("2024-01-01"), "accepted", 1, "direct", d("2024-01-02"), d("2024-01-05"), 3, "refer_20")], STAGED_ORDERS
    )
    lines = spark.createDataFrame(
        [(1, 1, 7, "cat", 1, D("10.00"), D("1.00"), 1), (2, 1, 7, "cat", 1, D("5.00"), D("1.00"), 1),
         (3, 1, 8, "dog", 1, None, None, 1)],
        STAGED_LINES,
    )
    rows = {r.item_id: r for r in revenue.revenue_fact(orders, lines).collect()}
    assert rows[7].revenue_raw == D("45.00") and rows[7].revenue == D("36.000")
    assert rows[8].revenue_raw is None and rows[8].revenue is None
    assert sorted(r.row_id for r in rows.values()) == [1, 2]
