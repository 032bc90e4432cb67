"""Item sets, touch sequences and recommendations against plain versions, on made-up rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml.recommendation import ALSModel

from rentwise import jobs
from rentwise.plans.patterns import frequent_touch_sequences, items_rented_together, recommend_items


def test_item_sets_equal_a_count_of_all_sets(spark):
    draw = random.Random(8)
    baskets = {user: set(draw.choices(range(100, 109), weights=range(1, 10), k=draw.randint(1, 6))) for user in range(300)}
    baskets[300] = set(range(100, 109))
    counts = Counter(s for items in baskets.values() for n in range(1, 10) for s in itertools.combinations(sorted(items), n))
    number = len(baskets)
    expected = {
        ",".join(map(str, s)): (len(s), n, n / number / math.prod(counts[i,] / number for i in s))
        for s, n in counts.items()
        if len(s) > 1 and n >= 12
    }
    rented = spark.createDataFrame([(u, i, 2) for u, items in baskets.items() for i in items], "user_id long, item_id long, lines long")
    got = {row["items"]: (row.size, row.customers, pytest.approx(row.lift)) for row in items_rented_together(rented, least_customers=12).collect()}
    assert expected == got
    assert items_rented_together(rented, least_share=0.5).count() == sum(n >= 151 for s, n in counts.items() if len(s) > 1)
    assert items_rented_together(rented.limit(0)).count() == 0


def test_customer_with_thousands_of_frequent_items(spark):
    """Made-up rentals: 5,000 items that ten customers each rent alone, three that go together, and a customer with all."""
    alone = spark.range(50_000).selectExpr("id + 1000 as user_id", "id % 5000 as item_id")
    together = spark.range(15).selectExpr("id as user_id", "explode(array(0L, 1L, 2L)) as item_id")
    everything = spark.range(5000).selectExpr("999L as user_id", "id as item_id")
    rows = items_rented_together(alone.union(together).union(everything)).collect()
    assert {(row["items"], row.size, row.customers) for row in rows} == {("0,1", 2, 16), ("0,2", 2, 16), ("1,2", 2, 16), ("0,1,2", 3, 16)}


def test_touch_sequences_equal_a_search_of_all_paths(spark):
    draw = random.Random(9)
    paths = ["/".join(draw.choices(["a", "b", "B ", "", "c"], k=draw.randint(1, 5))) for _ in range(200)]
    rows = [(path, draw.choice(["accepted", "rejected", "Accepted"])) for path in [*paths, None, None, "a/a/a/a/a/a/a"]]
    orders, accepted = Counter(), Counter()
    for path, status in rows:
        touches = ["direct"] if path is None else path.split("/") if path else []
        for pattern in {c for n in range(2, len(touches) + 1) for c in itertools.combinations(touches, n)}:
            orders[pattern] += 1
            accepted[pattern] += status == "accepted"
    least = math.ceil(0.02 * sum(path != "" for path, _ in rows))
    expected = {("/".join(p), len(p), n, accepted[p]) for p, n in orders.items() if n >= least}
    frame = spark.createDataFrame(rows, "source_path string, status string")
    assert {tuple(row) for row in frequent_touch_sequences(frame, least_share=0.02).collect()} == expected
    assert frequent_touch_sequences(frame.limit(0)).count() == 0


def made_up_tastes(users=400, seed=5):
    """Invented rentals of two groups of customers, each with its own 30 items; the last item each is held out."""
    draw = random.Random(seed)
    known, later = [], []
    for user in range(users):
        base = 1000 * (user % 2)
        # Within a group, customers also prefer a third of its items.
        items = draw.sample(range(10), 5) if draw.random() < 0.8 else draw.sample(range(30), 5)
        chosen = [base + (item + 10 * (user // 2 % 3)) % 30 for item in items]
        known += [(user, item, 1) for item in chosen[:-1]]
        later.append((user, chosen[-1]))
    return known, later


def test_recommendations_follow_tastes(spark):
    known, later = made_up_tastes()
    known += [(9999, item, 1) for _, item, _ in {(0, i, 0) for _, i, _ in known}]  # One customer had everything.
    known += [(9998, item, 1) for item in sorted({i for _, i, _ in known})[2:]]  # One lacks two items.
    rows = recommend_items(spark.createDataFrame(known, "user_id long, item_id long, lines long")).collect()
    had, best = defaultdict(set), defaultdict(list)
    for user, item, _ in known:
        had[user].add(item)
    for row in sorted(rows, key=lambda row: (row.user_id, row.rank)):
        best[row.user_id].append(row.item_id)
        assert row.rank == len(best[row.user_id]) and row.item_id not in had[row.user_id]
    assert 9999 not in best and len(best[9998]) == 2
    assert all(len(set(best[user])) == 5 for user in range(400))
    own = [item // 1000 == user % 2 for user in range(400) for item in best[user]]
    assert sum(own) >= 0.9 * len(own)
    popular = [item for item, _ in Counter(item for _, item, _ in known).most_common()]
    plain = {user: [item for item in popular if item not in had[user]][:5] for user in range(400)}
    assert sum(item in best[user] for user, item in later) > 1.5 * sum(item in plain[user] for user, item in later)


def test_customers_with_the_same_rentals_are_scored_once(spark, monkeypatch):
    asked = []
    recommend = ALSModel.recommendForUserSubset

    def counted(model, users, number):
        asked.extend(row.user for row in users.select("user").collect())
        return recommend(model, users, number)

    monkeypatch.setattr(ALSModel, "recommendForUserSubset", counted)
    # Four lists of rentals; the last differs from the first only in how often an item was rented.
    lists = [[(1, 1), (2, 1)], [(2, 1), (3, 1)], [(n, 1) for n in range(4, 12)], [(1, 1), (2, 3)]]
    rented = [(user, item, lines) for user in range(40) for item, lines in lists[user % 4]]
    best = defaultdict(dict)
    for row in recommend_items(spark.createDataFrame(rented, "user_id long, item_id long, lines long")).collect():
        best[row.user_id][row.rank] = row.item_id
    assert len(asked) == 4
    assert all(best[user] == best[user % 4] for user in range(40))
    assert [len(best[user]) for user in range(4)] == [5, 5, 3, 5]


@pytest.mark.parametrize("job", [jobs.items_rented_together, jobs.frequent_touch_sequences, jobs.recommend_items])
def test_keys_are_unique_over_source_tables(spark, odd, job):
    rows = [tuple(row)[:2] for row in job(spark, odd).collect()]
    assert len(rows) == len(set(rows))
