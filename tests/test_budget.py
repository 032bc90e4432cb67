"""Ad budget planning on made-up channels with known effects."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from rentwise import jobs
from rentwise.plans.budget import PLANNED_DAYS, plan_budget

START = dt.date(2024, 1, 1)


def made_up_days(effects, days=540):
    """Days of invented spend whose revenue has a weekly course, noise and a known delayed effect."""
    draw, rows = random.Random(6), []
    for channel, (decay, strength) in effects.items():
        carried = 0.0
        for day in range(days):
            spend = draw.uniform(20, 400)
            carried = spend + decay * carried
            revenue = 500 + 0.3 * day + 80 * (day % 7 == 5) + strength * np.sqrt(carried) + draw.gauss(0, 20)
            # Some days lack their cost row.
            rows.append((channel, START + dt.timedelta(days=day), None if day % 90 == 50 else spend, float(revenue)))
    return rows


def test_planted_effects_are_found_and_the_budget_is_kept(spark):
    effects = {"fast": (0.0, 20.0), "slow": (0.8, 20.0), "useless": (0.4, 0.0)}
    days = spark.createDataFrame(made_up_days(effects), "channel string, day date, spend double, revenue double")
    plan = {row.channel: row for row in plan_budget(days).collect()}
    assert plan["fast"].decay == 0.0 and plan["slow"].decay == pytest.approx(0.8, abs=0.11)
    for channel, (decay, strength) in effects.items():
        spend = float(plan[channel].spend)
        expected = strength / np.sqrt(1 - decay) * np.sqrt(spend * PLANNED_DAYS)
        assert plan[channel].extra_revenue == pytest.approx(expected, rel=0.15, abs=4000)
    assert sum(row.planned_spend for row in plan.values()) == sum(row.spend for row in plan.values())
    assert plan["slow"].planned_spend > 3 * plan["fast"].planned_spend > 20 * plan["useless"].planned_spend
    assert sum(row.planned_extra_revenue for row in plan.values()) >= sum(row.extra_revenue for row in plan.values())


def test_budget_over_source_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        plan = jobs.plan_ad_budget(spark, folder).collect()
        assert {"vk-cpc", "yandex-cpc"} <= {row.channel for row in plan}
        assert len({row.channel for row in plan}) == len(plan)
        assert sum(row.planned_spend for row in plan) == sum(row.spend for row in plan) > Decimal(0)
