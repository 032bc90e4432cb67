"""Properties: partition-count independence and attribution against a brute-force rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rentwise import jobs
from rentwise.functions.attribution import first_source, last_source, touch_count

from .compare import assert_same_rows

PAID = {"vk-cpc", "yandex-cpc"}
ORGANIC = {"yandex organic", "google organic"}
# Touch texts for generated paths, odd ones included: case variants, blanks, unknown and Unicode names.
ALPHABET = ["vk-cpc", "yandex-cpc", "yandex organic", "google organic", "direct", "referral", "VK-CPC",
            " vk-cpc", "yandex-cpc ", "other", "котики", ""]


def brute_force(path):
    if path is None:
        touches = ["direct"]
    elif path == "":
        touches = []
    else:
        touches = path.split("/")
    if not touches:
        return None, None, 0
    for tier in (PAID, ORGANIC, None):
        hits = [t for t in touches if (t in tier if tier is not None else t not in PAID and t not in ORGANIC)]
        if hits:
            return hits[0], hits[-1], len(touches)
    raise AssertionError("unreachable")


def test_attribution_matches_brute_force_on_random_paths(spark):
    rng = random.Random(7)
    paths = [None, ""]
    for _ in range(600):
        n = rng.choice([1, 1, 2, 3, 5, 20, 60])
        paths.append("/".join(rng.choice(ALPHABET) for _ in range(n)))
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, p string")
    got = {r.i: (r.f, r.l, r.n) for r in df.select(
        "i", first_source(F.col("p")).alias("f"), last_source(F.col("p")).alias("l"), touch_count(F.col("p")).alias("n")
    ).collect()}
    for i, p in enumerate(paths):
        assert got[i] == brute_force(p), p


def test_results_do_not_depend_on_partition_count(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([
                jobs.revenue_fact(spark, sf001).collect(),
                jobs.mart_cohort(spark, sf001).collect(),
                jobs.repeat_purchase_gap(spark, sf001).collect(),
                jobs.number_new_lines(spark, sf001).collect(),
            ])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for other in results[1:]:
        for a, b in zip(results[0], other):
            assert_same_rows(a, b)
