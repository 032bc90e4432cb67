"""Approximate summaries: distinct buyers, order-value quantiles and top paths.

Sketches (theta for distinct counts, Greenwald-Khanna for
quantiles) are merged map-side, so their cost does not grow with a busy day
or month.  The top-paths report counts exactly with a map-side combined
grouping and keeps the top rows per task, which is both exact and as cheap
as a heavy-hitter sketch on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.dates import month_label

# Entries of the distinct-count sketch, as a power of two: a standard error of
# 0.8% keeps daily estimates well inside a 5% error band.
DISTINCT_LOG_ENTRIES = 14
# Quantile sketch accuracy: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOP_PATHS = 20


def daily_buyers(rent_orders: DataFrame, log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """Distinct customers per day by a theta sketch, with exact order counts.

    A sketch keeps ``2 ** log_entries`` customers of a day: up to that many it counts
    exactly, and beyond them it estimates.
    """
    buyers = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries))
    return rent_orders.groupBy("order_date").agg(
        F.coalesce(buyers, F.lit(0)).cast("long").alias("buyers"), F.count(F.lit(1)).cast("long").alias("orders")
    )


def order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted order value per month."""
    values = fact.where((F.col("status") == "accepted") & F.col("revenue").isNotNull()).groupBy(
        "order_id", "order_date"
    ).agg(F.sum("revenue").cast("double").alias("value"))
    q = F.percentile_approx("value", list(QUANTILES), accuracy)
    return values.groupBy(month_label(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"), q.alias("_q")
    ).select(
        "month", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_paths(rent_orders: DataFrame, k: int = TOP_PATHS) -> DataFrame:
    """The ``k`` most frequent raw paths (NULL a path of its own), ranked by count."""
    counts = rent_orders.groupBy("source_path").agg(F.count(F.lit(1)).cast("long").alias("est_count"))
    top = counts.orderBy(F.desc("est_count"), F.asc_nulls_first("source_path")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("est_count"), F.asc_nulls_first("source_path"))).cast("int"),
    )
    return ranked.select("rank", "source_path", "est_count")
