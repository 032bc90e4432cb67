"""What ad spend brings in over the following days, and a split of the budget by it."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.dates import date_lit

#: Shares of an ad's effect that are left after a day, tried for each channel.
DECAYS = (0.0, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9)
#: Last days that are left out of the fit, as many of their orders are still undecided.
OPEN_DAYS = 21
#: Days of the planned period; the last ones of the same length give the budget.
PLANNED_DAYS = 30
_RESPONSE = "channel string, decay double, strength double, spend double"
_PLAN = (
    "channel string, decay double, spend decimal(18,2), extra_revenue double, return_of_next_unit double, "
    "planned_spend decimal(18,2), planned_extra_revenue double"
)


def _channel(name: Column) -> Column:
    return F.lower(F.trim(name))


def daily_spend_and_revenue(fact: DataFrame, ad_costs: DataFrame, as_of: str) -> DataFrame:
    """``spend`` and accepted ``revenue`` of each paid channel and day up to ``as_of``.

    Spellings of a channel count as one, and cost rows delivered twice count once.  A
    day without a cost row has no ``spend`` (null).
    """
    spend = ad_costs.distinct().groupBy(_channel(F.col("cost_source")).alias("channel"), F.col("cost_date").alias("day"))
    spend = spend.agg(F.sum(F.col("costs").cast("double")).alias("spend"))
    sales = fact.where("status = 'accepted'").groupBy(_channel(F.col("last_source")).alias("channel"), F.col("order_date").alias("day"))
    sales = sales.agg(F.sum(F.col("revenue").cast("double")).alias("revenue"))
    paid = spend.select("channel").distinct()
    joined = spend.join(sales.join(paid, "channel", "left_semi"), ["channel", "day"], "full")
    return joined.na.fill(0.0, ["revenue"]).where(F.col("day") <= date_lit(as_of))


def _carried(spend: np.ndarray, decay: float) -> np.ndarray:
    """Each day's spend with what is left of earlier days'."""
    total, out = 0.0, np.empty(len(spend))
    for day, amount in enumerate(spend):
        out[day] = total = amount + decay * total
    return out


def fit_response(days: pd.DataFrame) -> pd.DataFrame:
    """How one channel's revenue follows its spend: strength times the root of the carried spend.

    The root stands for diminishing returns.  Trend, season and weekday are fitted beside it, so
    that busy times with more ads don't count as the ads' effect.  Of all ``DECAYS``, the one
    that leaves the least error is kept.
    """
    channel = days["channel"].iloc[0]
    series = days.set_index(pd.to_datetime(days["day"]))[["spend", "revenue"]].astype(float).sort_index().asfreq("D")
    spend, revenue = series["spend"].interpolate().fillna(0.0).to_numpy(), series["revenue"].fillna(0.0).to_numpy()
    count, day = len(series), np.arange(len(series))
    season = [wave(2 * np.pi * turns * day / 365.25) for turns in (1, 2) for wave in (np.sin, np.cos)]
    others = np.column_stack([*np.eye(7)[series.index.dayofweek].T, day / max(1, count), *season])
    fitted = slice(0, count - OPEN_DAYS if count > 4 * OPEN_DAYS else count)
    best = (np.inf, 0.0, 0.0)
    for decay in DECAYS:
        columns = np.column_stack([np.sqrt(_carried(spend, decay)), others])[fitted]
        weights, *_ = np.linalg.lstsq(columns, revenue[fitted], rcond=None)
        error = float(((revenue[fitted] - columns @ weights) ** 2).sum())
        best = min(best, (error, decay, float(weights[0])))
    _, decay, strength = best
    # Under a steady spend of x a day, x / (1 - decay) is carried.
    steady = max(0.0, strength) / np.sqrt(1 - decay)
    return pd.DataFrame({"channel": [channel], "decay": [decay], "strength": [steady], "spend": [spend[-PLANNED_DAYS:].mean()]})


def split_budget(channels: pd.DataFrame) -> pd.DataFrame:
    """Split the current budget so that the next unit earns the same in every channel.

    With returns that follow the root of the spend, that is in proportion to the squared
    strengths.  If no channel shows an effect, the split stays as it is.  Cents that
    rounding leaves over go to the largest share.
    """
    channels = channels.sort_values("channel").reset_index(drop=True)
    strength, spend = channels["strength"].to_numpy(), channels["spend"].to_numpy() * PLANNED_DAYS
    cents = np.round(spend * 100).astype(np.int64)
    shares = strength**2 if strength.any() else spend
    planned = np.floor(cents.sum() * shares / max(shares.sum(), 1e-300)).astype(np.int64)
    planned[shares.argmax()] += cents.sum() - planned.sum()

    def extra(cents: np.ndarray) -> np.ndarray:
        return PLANNED_DAYS * strength * np.sqrt(cents / 100 / PLANNED_DAYS)

    def money(cents: np.ndarray) -> list:
        return [Decimal(int(c)).scaleb(-2) for c in cents]

    return pd.DataFrame({
        "channel": channels["channel"],
        "decay": channels["decay"],
        "spend": money(cents),
        "extra_revenue": extra(cents),
        "return_of_next_unit": extra(cents) / np.maximum(cents, 1) * 100 / 2,
        "planned_spend": money(planned),
        "planned_extra_revenue": extra(planned),
    })


def plan_budget(days: DataFrame) -> DataFrame:
    """Fit each channel of ``daily_spend_and_revenue`` and plan the next ``PLANNED_DAYS`` days.

    One row for each channel: how fast its effect fades (``decay``, the share left after a day),
    the last days' ``spend``, the ``extra_revenue`` that it brings, what one more unit would
    return, and the ``planned_spend`` with its expected extra revenue.  The planned
    spends add up to the last ones.  A task holds one channel's days, or one row
    for each channel.
    """
    responses = days.groupBy("channel").applyInPandas(fit_response, _RESPONSE)
    return responses.groupBy().applyInPandas(split_budget, _PLAN)
