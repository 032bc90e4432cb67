"""Gap-free numbering against a single-partition row_number on small made-up frames."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentwise.operators.numbering import number_rows, running_totals


def test_number_rows_equals_row_number(spark):
    rng = random.Random(3)
    # Made-up keys: sparse ids, one id repeated on a third of the rows, and ties broken by a second key.
    rows = [(rng.choice([7] * 5 + [rng.randrange(1, 10**12) for _ in range(10)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, j long")
    order = [F.col("k"), F.col("j")]
    got = {(r.k, r.j): r.row_id for r in number_rows(df, order).collect()}
    expected = {(r.k, r.j): r.rid for r in df.select("k", "j", F.row_number().over(Window.orderBy(*order)).alias("rid")).collect()}
    assert got == expected


def test_empty_frame_numbers_nothing(spark):
    df = spark.createDataFrame([], "k long, j long")
    assert number_rows(df, [F.col("k")]).count() == 0


def test_running_totals_equal_a_plain_sum(spark):
    rng = random.Random(4)
    # Made-up sizes, one of them far above the rest.
    sizes = {rng.randrange(10**12): rng.randrange(5) for _ in range(2000)} | {5: 10**9}
    expected, total = {}, 0
    for key in sorted(sizes):
        expected[key] = total
        total += sizes[key]
    got = running_totals(spark.createDataFrame(list(sizes.items()), "k long, size long").repartition(7), "k", "size")
    assert {r.k: r.before for r in got.collect()} == expected
