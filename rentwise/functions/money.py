"""Money arithmetic in exact decimals.

Python floats never enter: factors are ``Decimal`` literals, rounding is
half-to-even (``bround``) and shares of money are truncated the way decimal
division at the dividend's scale truncates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
NET_MONEY = "decimal(19,3)"

# Promo discounts keyed by the last two characters of the code: a code
# ending in '10' takes 10% off, '20' 20%, '30' 30%; anything else none.
PROMO_FACTORS = (("10", Decimal("0.9")), ("20", Decimal("0.8")), ("30", Decimal("0.7")))


def promo_discount(revenue_raw: Column, promocode: Column) -> Column:
    """Net revenue after the promo discount; NULL or unknown codes leave it unchanged."""
    expr = None
    for suffix, factor in PROMO_FACTORS:
        hit = promocode.endswith(suffix)
        value = revenue_raw * F.lit(factor)
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    return expr.otherwise(revenue_raw).cast(NET_MONEY)


def round_money(value: Column) -> Column:
    """Round half-to-even to cents."""
    return F.bround(value, 2).cast(MONEY)


def share_rounded(part: Column, total: Column) -> Column:
    """part / total of two counts, rounded half-to-even to two places; NULL when total is 0.

    Computed in integers (hundredths and remainder) so that no binary float
    rounding can move a tie.
    """
    p = part.cast("long")
    t = F.nullif(total.cast("long"), F.lit(0))
    q = F.call_function("div", p * 100, t)
    r = p * 100 - q * t
    bump = (F.lit(2) * r > t) | ((F.lit(2) * r == t) & (q % 2 == 1))
    hundredths = q + F.when(bump, F.lit(1)).otherwise(F.lit(0))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def share_truncated(part: Column, total: Column) -> Column:
    """part / total of two money values, truncated toward zero to two places; NULL when total is 0."""
    divisor = F.nullif(total.cast("decimal(38,2)"), F.lit(0))
    hundredths = F.call_function("div", part.cast("decimal(36,2)") * F.lit(100), divisor)
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
