"""Approximate summaries within their error bounds, and chain attribution against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rentwise import jobs
from rentwise.plans import markov
from rentwise.plans.sql import load

from .conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_daily_buyers_within_five_percent(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    exact = {r[0]: (r[1], r[2]) for r in duck(source_dir).execute(load("daily_buyers")).fetchall()}
    got = {r.order_date: (r.buyers, r.orders) for r in jobs.approx_daily_buyers(spark, source_dir).collect()}
    assert got.keys() == exact.keys()
    for day, (buyers, orders) in got.items():
        true_buyers, true_orders = exact[day]
        assert orders == true_orders
        assert abs(buyers - true_buyers) <= 0.05 * true_buyers
        assert (buyers >= 1) == (true_buyers >= 1)


def test_top_paths_cover_heavy_hitters(spark, sf01):
    counts = duck(sf01).execute("SELECT source_path, count(*) FROM rent_orders GROUP BY 1").fetchall()
    total = sum(c for _, c in counts)
    true = dict(counts)
    got = jobs.approx_top_paths(spark, sf01).collect()
    assert len(got) <= 20 and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_count - true[r.source_path]) <= 0.001 * total
    heavy = {p for p, c in counts if c > 0.02 * total}
    assert heavy <= {r.source_path for r in got}
    assert [r.est_count for r in got] == sorted((r.est_count for r in got), reverse=True)


def _brute_force(orders):
    """Removal effects from paths counted in Python, solving each removed chain on its own."""
    counts: dict[tuple, int] = {}
    for path, status in orders:
        touches = ["direct"] if path is None else [] if path == "" else path.split("/")
        end = ("end", "conversion" if status == "accepted" else "none")
        states = [("start", ""), *[("touch", t) for t in touches], end]
        for step in zip(states, states[1:]):
            counts[step] = counts.get(step, 0) + 1
    out: dict[tuple, int] = {}
    for (a, _), n in counts.items():
        out[a] = out.get(a, 0) + n
    index = {state: i for i, state in enumerate(out)}

    def solve(removed):
        a = np.eye(len(index))
        r = np.zeros(len(index))
        for (f, t), n in counts.items():
            if t == ("end", "conversion"):
                r[index[f]] += n / out[f]
            elif t[0] == "touch" and t != removed:
                a[index[f], index[t]] -= n / out[f]
        return np.linalg.solve(a, r)[index[("start", "")]]

    base = solve(None)
    return {c[1]: 1 - solve(c) / base if base else 0.0 for c in index if c[0] == "touch"}


def _attribution(spark, rows):
    orders = spark.createDataFrame(rows, "source_path string, status string")
    return markov.markov_attribution(orders, jobs.fresh_warehouse(spark)).collect()


def test_markov_hand_case(spark):
    # Made-up orders for the test: one accepted path through 'a', one rejected through 'b'.
    got = {r.source: (r.removal_effect, r.attributed_conversions) for r in _attribution(spark, [("a", "accepted"), ("b", "rejected")])}
    assert got == {"a": (1.0, 1.0), "b": (0.0, 0.0)}


def test_channels_may_carry_any_name(spark):
    # Made-up paths for the test, with touches named like the ends of a path, repeats and loops.
    rows = [
        ("null/a", "accepted"), ("start/conversion", "accepted"), ("conversion/null/start", "rejected"), ("a/a/a/null", "pending"),
        ("", "accepted"), (None, "accepted"), ("a//start/a", "accepted"),
    ]
    expected = _brute_force(rows)
    got = {r.source: r.removal_effect for r in _attribution(spark, rows)}
    assert got == pytest.approx(expected, abs=1e-9)
    assert got["null"] > 0


def test_no_accepted_order_gives_no_credit(spark):
    got = _attribution(spark, [("a/b", "rejected"), ("b", "pending")])
    assert {(r.source, r.removal_effect, r.attributed_conversions) for r in got} == {("a", 0.0, 0.0), ("b", 0.0, 0.0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_markov_matches_brute_force(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    orders = [tuple(r) for r in jobs.SourceTables(spark, source_dir).rent_orders.select("source_path", "status").collect()]
    got = jobs.markov_channel_attribution(spark, source_dir).collect()
    assert {r.source: r.removal_effect for r in got} == pytest.approx(_brute_force(orders), abs=1e-9)
    assert sum(r.attributed_conversions for r in got) == pytest.approx(sum(status == "accepted" for _, status in orders))
