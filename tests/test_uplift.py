"""Promo uplift on made-up orders with and without an effect, and against a plain computation."""

from __future__ import annotations

import random

import pytest

from rentwise import jobs
from rentwise.plans.uplift import promo_uplift

SCHEMA = "month string, last_source string, rent_days int, promocode string, acceptance double, revenue double, orders long"


def made_up_orders(codes, orders=4000, seed=1):
    """Invented decided orders; each code adds its value to the chance of acceptance."""
    draw, rows = random.Random(seed), []
    for code, effect in codes.items():
        for _ in range(orders):
            month, source, days = draw.choice(["2025-01", "2025-02"]), draw.choice(["a", "b", None]), draw.choice([1, 2, None])
            accepted = draw.random() < 0.3 + 0.2 * (source == "a") + effect
            rows.append((month, source, days, code, float(accepted), draw.choice([100.0, 250.5]) * accepted, 1))
    return rows


def plain_uplift(rows, code):
    """Mean difference from like controls of both outcomes, and how many orders have any."""
    controls = {}
    for *like, promo, accepted, revenue, _ in rows:
        if promo is None:
            controls.setdefault(tuple(like), []).append((accepted, revenue))
    gains = [
        [own - sum(c[i] for c in controls[tuple(like)]) / len(controls[tuple(like)]) for i, own in enumerate((accepted, revenue))]
        for *like, promo, accepted, revenue, _ in rows
        if promo == code and tuple(like) in controls
    ]
    return len(gains), *(sum(g[i] for g in gains) / len(gains) if gains else None for i in (0, 1))


def test_effects_are_found_where_there_are_any(spark):
    rows = made_up_orders({None: 0.0, "good_10": 0.1, "none_20": 0.0})
    rows += [("2030-01", "c", 1, "none_20", 1.0, 5.0, 1), ("2030-01", "c", 1, "alone", 1.0, 5.0, 1)]
    got = {row.promocode: row for row in promo_uplift(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got["alone"].orders, got["alone"].matched, got["alone"].acceptance_uplift, got["alone"].revenue_high) == (1, 0, None, None)
    for code in ("good_10", "none_20"):
        matched, acceptance, revenue = plain_uplift(rows, code)
        assert got[code].matched == matched
        assert got[code].acceptance_uplift == pytest.approx(acceptance, abs=1e-8)
        assert got[code].revenue_uplift == pytest.approx(revenue, abs=1e-6)
    assert got["none_20"].orders == 4001
    assert got["good_10"].acceptance_low > 0.05 and got["good_10"].revenue_low > 0
    assert got["none_20"].acceptance_low < 0 < got["none_20"].acceptance_high


def test_intervals_hold_the_truth_and_hardly_depend_on_the_seed(spark):
    rows = made_up_orders({None: 0.0} | {f"code{i}": 0.0 for i in range(60)}, orders=300)
    rows += made_up_orders({None: 0.0}, orders=20000, seed=2)
    outcomes = spark.createDataFrame(rows, SCHEMA).groupBy(*SCHEMA.replace(",", "").split()[0:12:2]).sum("orders").withColumnRenamed("sum(orders)", "orders")
    first, second = ({row.promocode: row for row in promo_uplift(outcomes, seed=seed).collect()} for seed in (1, 2))
    assert sum(row.acceptance_low <= 0 <= row.acceptance_high for row in first.values()) >= 52
    for code, row in first.items():
        width = row.acceptance_high - row.acceptance_low
        assert abs(row.acceptance_low - second[code].acceptance_low) < width / 5
        assert abs(row.acceptance_high - second[code].acceptance_high) < width / 5


def test_uplift_over_source_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.promo_uplift(spark, folder).collect()
        assert rows and all(row.matched <= row.orders for row in rows)
        assert all(row.revenue_low <= row.revenue_high for row in rows if row.matched)
