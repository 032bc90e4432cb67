"""Daily channel series watched for breaks from their usual course."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.attribution import last_source

# Days of history a day is judged by: two spans for level and trend, one for the usual error.
SPAN_DAYS = 28
# A day is unusual when it misses its expected value by this many times the usual error.
UNUSUAL_ERRORS = 4.0
SERIES = ["channel", "metric"]


def daily_series(rent_orders: DataFrame, fact: DataFrame, ad_costs: DataFrame) -> DataFrame:
    """Orders, revenue, visits and ad costs per channel and day, with zeros on days without rows.

    Revenue counts orders of every status, or the last, undecided days would
    always look low.  Each measure runs to the last day that any channel has.
    """
    def measure(df: DataFrame, name: str, channel: Column, day: str, value: Column) -> DataFrame:
        return df.groupBy(channel.alias("channel"), F.lit(name).alias("metric"), F.col(day).alias("day")).agg(
            F.coalesce(F.sum(value), F.lit(0)).cast("double").alias("value")
        )

    rows = reduce(DataFrame.unionByName, [
        measure(rent_orders, "orders", F.coalesce(last_source(F.col("source_path")), F.lit("")), "order_date", F.lit(1)),
        measure(fact, "revenue", F.coalesce(F.col("last_source"), F.lit("")), "order_date", F.col("revenue")),
        measure(ad_costs, "visits", F.col("cost_source"), "cost_date", F.col("visits")),
        measure(ad_costs, "costs", F.col("cost_source"), "cost_date", F.col("costs")),
    ])
    ends = rows.groupBy("metric").agg(F.max("day").alias("_last"))
    calendar = rows.groupBy(*SERIES).agg(F.min("day").alias("_first")).join(ends, "metric").select(
        *SERIES, F.explode(F.sequence("_first", "_last")).alias("day")
    )
    return calendar.join(rows, [*SERIES, "day"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))


def unusual_days(series: DataFrame, errors: float = UNUSUAL_ERRORS) -> DataFrame:
    """Days whose value breaks from the level, trend and weekday pattern of the days before.

    ``score`` is the miss in units of the usual error; windows hold one row per day.
    """
    order = Window.partitionBy(*SERIES).orderBy("day")
    recent = order.rowsBetween(-SPAN_DAYS, -1)
    before = order.rowsBetween(-2 * SPAN_DAYS, -SPAN_DAYS - 1)
    weekday = Window.partitionBy(*SERIES, F.dayofweek("day")).orderBy("day").rowsBetween(-8, -1)
    level = series.select(
        "*", F.row_number().over(order).alias("_age"), F.avg("value").over(recent).alias("_level"),
        F.avg("value").over(before).alias("_before"),
        (F.col("value") - F.avg("value").over(order.rowsBetween(-7, -1))).alias("_offset"),
    )
    trend = (F.col("_level") - F.coalesce("_before", "_level")) / SPAN_DAYS * (SPAN_DAYS + 1) / 2
    expected = level.withColumn(
        "expected", F.greatest(F.col("_level") + trend + F.coalesce(F.avg("_offset").over(weekday), F.lit(0.0)), F.lit(0.0))
    ).withColumn("_error", F.col("value") - F.col("expected"))
    # Very even series have almost no error of their own; a twentieth of the expected value is always usual.
    usual = F.greatest(F.sqrt(F.avg(F.col("_error") * F.col("_error")).over(order.rowsBetween(-2 * SPAN_DAYS, -1))), F.col("expected") / 20)
    scored = expected.withColumn("_usual", usual).where((F.col("_age") > 3 * SPAN_DAYS) & (F.col("_usual") > 0))
    return scored.withColumn("score", F.col("_error") / F.col("_usual")).where(F.abs("score") > errors).select(
        *SERIES, "day", "value", "expected", "score"
    )
