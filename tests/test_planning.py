"""Animals for rentals and the projection of revenue, against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.plans.animals import assign_animals
from rentwise.plans.maturing import line_revenue, project_final_revenue, revenue_changes
from rentwise.plans.staging import order_status_history
from rentwise.sources.tables import SourceTables

from .conftest import data_root

DAY = dt.date(2025, 1, 1)


def day(number):
    return DAY + dt.timedelta(days=number)


def check_assignment(rows):
    """No animal is out twice on one date, and each item uses as many as are out at once."""
    out, animals = defaultdict(list), defaultdict(set)
    for row in rows:
        animals[row.item_id].add(row.animal)
        for number in range((row.rent_end - row.rent_start).days):
            out[row.item_id, row.rent_start + dt.timedelta(days=number)].append(row.animal)
    assert all(len(set(used)) == len(used) for used in out.values())
    most = defaultdict(int)
    for (item, _), used in out.items():
        most[item] = max(most[item], len(used))
    for row in rows:
        assert row.animals_needed == most[row.item_id]
    assert all(used == set(range(1, most[item] + 1)) for item, used in animals.items())


def test_animals_of_random_rentals(spark):
    draw = random.Random(4)
    orders, lines = [], []
    for order in range(1, 900):
        start = draw.randrange(150)
        orders.append((order, draw.choice(["accepted", "accepted", "pending"]), day(0), day(start), day(start + draw.randrange(-1, 9)), 1))
        lines += [(order, draw.choice([1, 1, 1, 2, 3])) for _ in range(draw.randrange(4))]
    staged = spark.createDataFrame(orders, "id long, status string, order_date date, rent_start date, rent_end date, rent_days int")
    items = spark.createDataFrame(lines, "order_id long, item_id long")
    rows = assign_animals(staged, items).collect()
    out = {order[0] for order in orders if order[1] == "accepted" and order[4] > order[3]}
    assert sorted((r.order_id, r.item_id) for r in rows) == sorted({pair for pair in lines if pair[0] in out})
    check_assignment(rows)
    assert sorted(assign_animals(staged.repartition(5), items.repartition(3)).collect()) == sorted(rows)
    assert assign_animals(staged.limit(0), items).collect() == []


def test_animals_over_source_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        check_assignment(jobs.assign_animals(spark, folder).collect())


def test_lines_earn_from_their_price_day_while_accepted(spark):
    orders = spark.createDataFrame([(1, day(0)), (2, day(0)), (3, day(0))], "id long, order_date date")
    terms = spark.createDataFrame([(1, day(1), day(3), "x10"), (2, day(1), day(2), None)], "id long, rent_start date, rent_end date, promocode string")
    lines = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 2, 7), (4, 2, 8), (5, 3, 7)], "id long, order_id long, item_id long")
    at = [dt.datetime.combine(day(n), dt.time(23, 30)) for n in range(6)]
    entries = spark.createDataFrame([(1, at[0]), (2, at[5]), (3, at[1]), (4, at[1]), (5, at[1])], "line_id long, entered_at timestamp_ntz")
    prices = [(1, 7, day(-9), 10.0), (2, 7, day(5), 99.0), (3, 7, day(5), 20.0), (4, 8, day(0), None)]
    prices = spark.createDataFrame(prices, "id long, item_id long, valid_from date, price_per_day double")
    accepted = [(1, at[2], None), (2, at[1], at[4]), (2, at[5], at[5])]
    accepted = spark.createDataFrame(accepted, "order_id long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    earned = line_revenue(orders, terms, lines, entries, prices.withColumn("price_per_day", prices.price_per_day.cast("decimal(9,2)")))
    assert sorted((r.order_id, float(r.revenue)) for r in earned.collect()) == [(1, 18.0), (1, 36.0), (2, 10.0)]
    changes = {r.age: float(r.change) for r in revenue_changes(earned, accepted, str(day(5))).collect()}
    assert changes == {1: 10.0, 2: 18.0, 4: -10.0, 5: 36.0}
    assert {r.age for r in revenue_changes(earned, accepted, str(day(4))).collect()} == {1, 2, 4}


def test_projection_recovers_steady_growth(spark):
    """Made-up dates that earn 100 each, a quarter of it known at once and the rest after 20 days."""
    rows = [(day(n), age, part) for n in range(-300, 1) for age, part in ((0, 25), (20, 75)) if n + age <= 0]
    changes = spark.createDataFrame(rows, "order_date date, age int, change int")
    projected = project_final_revenue(changes, str(DAY)).collect()
    assert len(projected) == 60
    assert {float(r.known_revenue) for r in projected} == {25.0, 100.0}
    assert all(r.final_revenue == pytest.approx(100) for r in projected)
    nothing = project_final_revenue(changes.limit(0), str(DAY)).collect()
    assert [(float(r.known_revenue), r.final_revenue) for r in nothing] == [(0.0, 0.0)] * 60


def test_projection_misses_less_than_half_of_what_is_unknown(spark):
    """The revenue of the dates up to March 31 is final three months later."""
    folder, then, later = os.path.join(data_root(), "sf0.1"), "2025-03-31", "2025-06-29"
    projected = jobs.project_final_revenue(spark, folder, then).collect()
    known, final = (sum(float(r[c]) for r in projected) for c in ("known_revenue", "final_revenue"))
    src = SourceTables(spark, folder)
    accepted = order_status_history(src.rent_orders, src.status_decisions).where("status = 'accepted'")
    lines = line_revenue(src.rent_orders, src.crm_rent, src.order_lines, src.line_entries, src.item_prices)
    seen = revenue_changes(lines, accepted, later).where(F.col("age") <= 90)
    true = float(seen.where(F.col("order_date").between("2025-01-31", then)).agg(F.sum("change")).first()[0])
    assert abs(final - true) <= abs(known - true) / 2
