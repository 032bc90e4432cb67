"""Marts over active revenue: category share, cohorts, rolling channel metrics.

All three read ``active_revenue`` (pending rows of the hot window plus
accepted rows of history).  Aggregations run before any join (daily channel
totals, per-user cohort keys), so joins meet pre-aggregated, bounded inputs.
Per-user keys are computed with a grouping, not a window, so a customer
holding a large share of orders is combined map-side instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.dates import date_spine
from rentwise.functions.money import MONEY, round_money, share_rounded, share_truncated

ROLLING_ROWS = 5
ROLLING_START = "2024-01-01"


def category_share(active: DataFrame, category: DataFrame, by_year: bool = False) -> DataFrame:
    """Each category's share of a month's distinct orders and revenue.

    Months of all years merge, unless ``by_year`` keeps the years apart in ``order_year``.
    """
    years = [F.year("order_date").alias("order_year")] if by_year else []
    period = ["order_year", "order_month"] if by_year else ["order_month"]
    names = category.select(F.col("id").alias("category_id"), "category_name")
    cells = (
        active.join(names, "category_id", "left")
        .groupBy(
            *years,
            F.month("order_date").alias("order_month"),
            F.coalesce(F.col("category_name"), F.lit("")).alias("category_name"),
        )
        .agg(F.countDistinct("order_id").alias("orders"), round_money(F.sum("revenue")).alias("revenue"))
    )
    month = Window.partitionBy(*period)
    return cells.select(
        *[F.col(c).cast("int") for c in period],
        "category_name",
        F.col("orders").cast("long"),
        "revenue",
        F.sum("orders").over(month).cast("long").alias("part_orders"),
        F.sum("revenue").over(month).cast("decimal(38,2)").alias("part_revenue"),
    ).select(
        "*",
        share_rounded(F.col("orders"), F.col("part_orders")).alias("orders_percent"),
        share_truncated(F.col("revenue"), F.col("part_revenue")).alias("revenue_percent"),
    )


def user_firsts(active: DataFrame) -> DataFrame:
    """Per user: earliest order date, that day's lowest order id and its last-touch channel."""
    first = F.min(F.struct("order_date", "order_id", "last_source"))
    return active.groupBy("user_id").agg(first.alias("_first")).select(
        "user_id",
        F.col("_first.order_date").alias("min_date"),
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.last_source").alias("acquisition_channel"),
    )


def user_acquisition(active: DataFrame) -> DataFrame:
    """Per user: cohort date, acquiring order and channel, distinct orders and unrounded revenue."""
    first = F.min(F.struct("order_date", "order_id", "last_source"))
    return active.groupBy("user_id").agg(
        first.alias("_first"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
    ).select(
        "user_id",
        F.col("_first.order_date").alias("min_date"),
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.last_source").alias("acquisition_channel"),
        F.col("orders").cast("long"),
        F.col("revenue").cast("decimal(38,3)"),
    )


def cohort(active: DataFrame, ad_costs: DataFrame) -> DataFrame:
    """Revenue by acquisition date and channel, current channel and age in days, stacked with cost rows."""
    # One row per customer, day and channel before the join, so that no task holds all orders of one customer.
    days = active.groupBy("user_id", "order_date", "last_source").agg(
        F.min("order_id").alias("order_id"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(round_money(F.col("revenue"))).alias("revenue"),
    )
    firsts = user_firsts(days).select(
        "user_id", "min_date", F.col("acquisition_channel").alias("first_cohort_source")
    )
    cells = (
        days.join(firsts, "user_id")
        .groupBy(
            "min_date", "order_date", "first_cohort_source", "last_source",
            F.datediff("order_date", "min_date").alias("delta"),
        )
        .agg(
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("orders").cast("long").alias("orders"),
        )
        .select(
            "min_date", "order_date", "first_cohort_source", "last_source", F.col("delta").cast("int"),
            "revenue", "orders", F.lit(0).cast("int").alias("visits"), F.lit(0).cast(MONEY).alias("costs"),
        )
    )
    spend = ad_costs.select(
        F.col("cost_date").alias("min_date"),
        F.col("cost_date").alias("order_date"),
        F.col("cost_source").alias("first_cohort_source"),
        F.col("cost_source").alias("last_source"),
        F.lit(0).cast("int").alias("delta"),
        F.lit(0).cast(MONEY).alias("revenue"),
        F.lit(0).cast("long").alias("orders"),
        F.col("visits").cast("int"),
        F.col("costs").cast(MONEY),
    )
    return cells.unionByName(spend)


def day_channel_revenue(active: DataFrame) -> DataFrame:
    """Daily distinct orders and rounded revenue per last-touch channel."""
    return active.groupBy("order_date", "last_source").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        round_money(F.sum("revenue")).alias("revenue"),
    ).select("order_date", "last_source", "orders", "revenue")


def rolling_metrics(
    spark: SparkSession,
    active: DataFrame,
    channels: DataFrame,
    ad_costs: DataFrame,
    start: str,
    as_of: str,
    rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Dense date x channel series with running totals and trailing means.

    ``channels`` is a one-column frame of ``last_source`` values.  The
    calendar is bounded by the date range and is the broadcast side of the
    grid; each channel's series is one window partition of at most
    (days x cost rows per day) rows.
    """
    days = F.broadcast(date_spine(spark, start, as_of, "order_date"))
    grid = channels.select("last_source").distinct().join(days, how="cross")
    daily = day_channel_revenue(active.where(F.col("order_date") >= F.lit(start)))
    costs = ad_costs.select(
        F.col("cost_date").alias("order_date"), F.col("cost_source").alias("last_source"), "visits", "costs"
    )
    cells = (
        grid.join(daily, ["order_date", "last_source"], "left")
        .join(costs, ["order_date", "last_source"], "left")
        .select(
            "order_date",
            "last_source",
            F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("visits", F.lit(0)).cast("int").alias("visits"),
            F.coalesce("costs", F.lit(0)).cast(MONEY).alias("costs"),
        )
    )
    by_day = Window.partitionBy("last_source").orderBy("order_date")
    running = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = by_day.rowsBetween(-(rows - 1), Window.currentRow)
    n = F.count(F.lit(1)).over(trailing)

    def mean(c: str):
        return F.sum(F.col(c)).over(trailing).cast("double") / n

    return cells.select(
        "order_date", "last_source", "revenue", "orders", "visits", "costs",
        F.sum("orders").over(running).cast("long").alias("cumul_orders"),
        F.sum("revenue").over(running).cast("decimal(38,2)").alias("cumul_revenue"),
        F.sum("visits").over(running).cast("long").alias("cumul_visits"),
        F.sum("costs").over(running).cast("decimal(38,2)").alias("cumul_costs"),
        mean("orders").alias("rolling_orders"),
        mean("revenue").alias("rolling_revenue"),
        mean("visits").alias("rolling_visits"),
        mean("costs").alias("rolling_costs"),
    )
