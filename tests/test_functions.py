"""Golden cases for attribution, promo discounts and rounding."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentwise.functions.attribution import first_source, last_source, touch_count
from rentwise.functions.money import promo_discount, round_money, share_rounded, share_truncated

ATTRIBUTION_CASES = [
    (None, "direct", "direct", 1),
    ("", None, None, 0),
    ("yandex-cpc/direct/vk-cpc/referral", "yandex-cpc", "vk-cpc", 4),
    ("google organic/vk-cpc", "vk-cpc", "vk-cpc", 2),
    ("direct/google organic/yandex organic/other", "google organic", "yandex organic", 4),
    ("vk-social/referral", "vk-social", "referral", 2),
    ("VK-CPC/google organic", "google organic", "google organic", 2),
    ("/direct", "", "direct", 2),
    ("direct/", "direct", "", 2),
    ("vk-cpc/direct", "vk-cpc", "vk-cpc", 2),
    (" vk-cpc/yandex-cpc ", " vk-cpc", "yandex-cpc ", 2),
    ("a//b", "a", "b", 3),
    ("котики/vk-cpc/котики", "vk-cpc", "vk-cpc", 3),
]


@pytest.mark.parametrize("path,first,last,count", ATTRIBUTION_CASES)
def test_attribution(spark, path, first, last, count):
    df = spark.createDataFrame([(path,)], "p string")
    row = df.select(
        first_source(F.col("p")).alias("f"), last_source(F.col("p")).alias("l"), touch_count(F.col("p")).alias("n")
    ).first()
    assert (row.f, row.l, row.n) == (first, last, count)


def test_promo_discount(spark):
    codes = [None, "bloger_10", "refer_20", "target_30", "x110", "x100", "target_30 ", "BLOGER_10", "0"]
    df = spark.createDataFrame([(Decimal("100.00"), c) for c in codes], "raw decimal(18,2), code string")
    got = [r[0] for r in df.select(promo_discount(F.col("raw"), F.col("code"))).collect()]
    assert got == [Decimal(x) for x in ["100", "90", "80", "70", "90", "100", "100", "90", "100"]]


def test_round_half_even(spark):
    df = spark.createDataFrame([(Decimal("9.045"),), (Decimal("9.055"),), (Decimal("-9.045"),)], "v decimal(19,3)")
    got = [r[0] for r in df.select(round_money(F.col("v"))).collect()]
    assert got == [Decimal("9.04"), Decimal("9.06"), Decimal("-9.04")]


def test_shares(spark):
    rows = [(3, 5, Decimal("410.00"), Decimal("790.00")), (1, 8, Decimal("100"), Decimal("0")), (1, 0, Decimal("1"), Decimal("3")),
            (1, 200, Decimal("-1"), Decimal("3")), (3, 200, Decimal("2"), Decimal("3"))]
    df = spark.createDataFrame(rows, "n long, t long, r decimal(18,2), pr decimal(38,2)")
    got = [tuple(r) for r in df.select(share_rounded(F.col("n"), F.col("t")), share_truncated(F.col("r"), F.col("pr"))).collect()]
    assert got == [
        (Decimal("0.60"), Decimal("0.51")),
        (Decimal("0.12"), None),
        (None, Decimal("0.33")),
        (Decimal("0.00"), Decimal("-0.33")),
        (Decimal("0.02"), Decimal("0.66")),
    ]
