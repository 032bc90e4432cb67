"""What promo codes change, against like orders without one."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.dates import month_label

#: Random reweightings of all orders behind an interval.
DRAWS = 400
LIKE = ["month", "last_source", "rent_days"]
_GAINS = "promocode string, draw int, weight double, acceptance double, revenue double"


def order_outcomes(fact: DataFrame) -> DataFrame:
    """Decided orders by what makes them alike, their ``promocode`` and outcome, with their number ``orders``.

    ``fact`` is the revenue fact with ``rent_days``.
    """
    order = ["order_id", "order_date", "status", "last_source", "rent_days", "promocode"]
    decided = fact.where(F.col("status").isin("accepted", "rejected")).groupBy(*order).agg(F.sum("revenue").alias("net"))
    accepted = F.col("status") == "accepted"
    outcomes = decided.select(
        month_label(F.col("order_date")).alias("month"), "last_source", "rent_days", "promocode",
        accepted.cast("double").alias("acceptance"), F.when(accepted, F.coalesce("net", F.lit(0))).otherwise(0).cast("double").alias("revenue"),
    )
    return outcomes.groupBy(*outcomes.columns).agg(F.count(F.lit(1)).alias("orders"))


def promo_uplift(outcomes: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Per promo code, how much likelier its orders are accepted and how much more they earn than like ones without a code.

    An order is compared with the mean of all orders without a code of the same month,
    channel and rental length.  Each interval spans 95% of the uplifts under random
    weights for all orders, with and without a code (a Bayesian bootstrap).

    Orders with the same outcome are weighed together: the sum of their weights has a
    gamma distribution.  So a task holds the distinct outcomes of one group of like
    orders, however many orders there are.
    """

    def gains(like: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        is_control = rows["promocode"].isna()
        if is_control.all() or not is_control.any():
            return pd.DataFrame(columns=["promocode", "draw", "weight", "acceptance", "revenue"])
        rows = rows.sort_values(["promocode", "acceptance", "revenue"], na_position="first", ignore_index=True)
        random = np.random.default_rng([seed, crc32(repr(like).encode())])
        number = rows["orders"].to_numpy(float)[:, None]
        # The first column has the plain numbers and so gives the uplift itself.
        weights = np.hstack([number, random.standard_gamma(number, (len(rows), draws))])
        values = [rows[name].to_numpy()[:, None] for name in ("acceptance", "revenue")]
        controls = weights[: is_control.sum()]
        means = [(controls * value[: len(controls)]).sum(axis=0) / controls.sum(axis=0) for value in values]
        found = []
        for code, at in rows.groupby("promocode").indices.items():
            own = weights[at]
            acceptance, revenue = ((own * (value[at] - mean)).sum(axis=0) for value, mean in zip(values, means, strict=True))
            found.append(pd.DataFrame({
                "promocode": code, "draw": np.arange(draws + 1), "weight": own.sum(axis=0), "acceptance": acceptance, "revenue": revenue,
            }))
        return pd.concat(found)

    summed = outcomes.groupBy(*LIKE).applyInPandas(gains, _GAINS).groupBy("promocode", "draw").agg(
        F.sum("weight").alias("weight"), *(F.sum(name).alias(name) for name in ("acceptance", "revenue"))
    )
    is_plain = F.col("draw") == 0
    columns = [F.max(F.when(is_plain, F.col("weight"))).alias("matched")]
    for name in ("acceptance", "revenue"):
        uplift = F.col(name) / F.col("weight")
        columns += [
            F.round(F.max(F.when(is_plain, uplift)), 9).alias(f"{name}_uplift"),
            *(F.percentile(F.when(~is_plain, uplift), F.lit(at)).alias(f"{name}_{end}") for end, at in (("low", 0.025), ("high", 0.975))),
        ]
    matched = summed.groupBy("promocode").agg(*columns)
    codes = outcomes.where("promocode is not null").groupBy("promocode").agg(F.sum("orders").alias("orders"))
    return codes.join(matched, "promocode", "left").select(
        "promocode", "orders", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), *matched.columns[2:]
    )
