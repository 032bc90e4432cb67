"""Eight hand-worked orders through the fact, hot/history split and the three marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from rentwise.plans import marts, revenue
from rentwise.sources.tables import AD_COSTS, CATEGORY, STAGED_LINES, STAGED_ORDERS

AS_OF = "2024-01-07"
START = "2024-01-01"

# Made-up orders for the test: (id, order_date, status, user, path, rent_days, promocode, items)
ORDERS = [
    (1, "2023-01-10", "accepted", 1, "direct", 1, None, [1]),
    (2, "2023-12-17", "pending", 2, "other", 1, None, [1]),
    (3, "2023-12-18", "pending", 3, None, 2, "x100", [2]),
    (4, "2024-01-01", "accepted", 4, "yandex-cpc/direct/vk-cpc/referral", 2, "bloger_10", [1, 2]),
    (5, "2024-01-02", "rejected", 5, "direct/google organic", 3, "target_30", [1]),
    (6, "2024-01-03", "accepted", 1, "google organic/vk-cpc", 4, "refer_20", [2, 2]),
    (7, "2024-01-06", "pending", 4, "vk-social/referral", 1, None, [1]),
    (8, "2024-01-07", "pending", 6, "direct", 1, None, []),
]
PRICES = {1: (D("100.00"), 1), 2: (D("50.00"), 2)}


def _d(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def frames(spark):
    orders, lines = [], []
    line_id = 0
    for oid, day, status, user, path, days, promo, items in ORDERS:
        start = _d(day) + dt.timedelta(days=1)
        orders.append((oid, _d(day), status, user, path, start, start + dt.timedelta(days=days), days, promo))
        for item in items:
            line_id += 1
            price, category = PRICES[item]
            lines.append((line_id, oid, item, f"item {item}", 1, price, price * 10, category))
    staged_orders = spark.createDataFrame(orders, STAGED_ORDERS)
    staged_lines = spark.createDataFrame(lines, STAGED_LINES)
    category = spark.createDataFrame([(1, "alpha", "none"), (2, "beta", "none")], CATEGORY)
    costs = spark.createDataFrame(
        [(_d("2024-01-01"), "vk-cpc", 10, D("40.00")), (_d("2024-01-02"), "google organic", None, D("5.00")),
         (_d("2024-01-02"), "yandex-cpc", 7, D("30.00"))],
        AD_COSTS,
    )
    fact = revenue.revenue_fact(staged_orders, staged_lines).cache()
    return fact, category, costs


def test_fact_and_splits(frames):
    fact, _, _ = frames
    rows = {(r.order_id, r.item_id): r for r in fact.collect()}
    assert len(rows) == 9
    assert [r.row_id for r in sorted(rows.values(), key=lambda r: r.row_id)] == list(range(1, 10))
    assert rows[(4, 1)].revenue == D("180.000") and rows[(4, 2)].revenue == D("90.000")
    assert rows[(6, 2)].revenue_raw == D("400.00") and rows[(6, 2)].revenue == D("320.000")
    assert rows[(3, 2)].revenue == D("100.000") and rows[(5, 1)].revenue == D("210.000")
    assert rows[(8, None)].revenue is None
    assert (rows[(4, 1)].first_source, rows[(4, 1)].last_source) == ("yandex-cpc", "vk-cpc")
    hot = revenue.hot_window(fact, AS_OF)
    history = revenue.finalised_rows(fact)
    assert (hot.count(), history.count()) == (6, 5)
    assert revenue.active_revenue(hot, history).count() == 6
    assert revenue.active_revenue_from_fact(fact, AS_OF).count() == 6


def test_category_share(frames):
    fact, category, _ = frames
    got = {tuple(r) for r in marts.category_share(revenue.active_revenue_from_fact(fact, AS_OF), category).collect()}
    assert got == {
        (1, "alpha", 3, D("380.00"), 5, D("790.00"), D("0.60"), D("0.48")),
        (1, "beta", 2, D("410.00"), 5, D("790.00"), D("0.40"), D("0.51")),
        (12, "beta", 1, D("100.00"), 1, D("100.00"), D("1.00"), D("1.00")),
    }


def test_cohort(frames):
    fact, _, costs = frames
    got = sorted(tuple(r) for r in marts.cohort(revenue.active_revenue_from_fact(fact, AS_OF), costs).collect())
    z = D("0.00")
    assert got == sorted([
        (_d("2023-01-10"), _d("2023-01-10"), "direct", "direct", 0, D("100.00"), 1, 0, z),
        (_d("2023-01-10"), _d("2024-01-03"), "direct", "vk-cpc", 358, D("320.00"), 1, 0, z),
        (_d("2023-12-18"), _d("2023-12-18"), "direct", "direct", 0, D("100.00"), 1, 0, z),
        (_d("2024-01-01"), _d("2024-01-01"), "vk-cpc", "vk-cpc", 0, D("270.00"), 1, 0, z),
        (_d("2024-01-01"), _d("2024-01-01"), "vk-cpc", "vk-cpc", 0, z, 0, 10, D("40.00")),
        (_d("2024-01-01"), _d("2024-01-06"), "vk-cpc", "referral", 5, D("100.00"), 1, 0, z),
        (_d("2024-01-02"), _d("2024-01-02"), "google organic", "google organic", 0, z, 0, None, D("5.00")),
        (_d("2024-01-02"), _d("2024-01-02"), "yandex-cpc", "yandex-cpc", 0, z, 0, 7, D("30.00")),
    ])


def test_rolling_metrics(spark, frames):
    fact, _, costs = frames
    active = revenue.active_revenue_from_fact(fact, AS_OF)
    channels = revenue.finalised_rows(fact).select("last_source")
    result = marts.rolling_metrics(spark, active, channels, costs, START, AS_OF)
    assert result.count() == 21
    assert {r.last_source for r in result.select("last_source").distinct().collect()} == {
        "direct", "google organic", "vk-cpc",
    }
    vk = sorted((r for r in result.collect() if r.last_source == "vk-cpc"), key=lambda r: r.order_date)
    expected = [
        (D("270.00"), 1, D("270.00"), D("40.00"), 1, 270, 40),
        (D("0.00"), 1, D("270.00"), D("40.00"), 0.5, 135, 20),
        (D("320.00"), 2, D("590.00"), D("40.00"), 2 / 3, 590 / 3, 40 / 3),
        (D("0.00"), 2, D("590.00"), D("40.00"), 0.5, 147.5, 10),
        (D("0.00"), 2, D("590.00"), D("40.00"), 0.4, 118, 8),
        (D("0.00"), 2, D("590.00"), D("40.00"), 0.2, 64, 0),
        (D("0.00"), 2, D("590.00"), D("40.00"), 0.2, 64, 0),
    ]
    for row, (rev, c_orders, c_rev, c_costs, r_orders, r_rev, r_costs) in zip(vk, expected):
        assert (row.revenue, row.cumul_orders, row.cumul_revenue, row.cumul_costs) == (rev, c_orders, c_rev, c_costs)
        assert row.rolling_orders == pytest.approx(r_orders)
        assert row.rolling_revenue == pytest.approx(r_rev)
        assert row.rolling_costs == pytest.approx(r_costs)
