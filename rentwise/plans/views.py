"""Stable names for the revenue fact and the marts, for SQL clients.

The fact is registered over its stored snapshot; the marts are views over
it, recomputed on each read, so every client sees the published fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.plans import marts, revenue

VIEW_NAMES = ("revenue_fact", "category_data", "cohort", "rolling_metrics")


def register_views(
    spark: SparkSession, fact: DataFrame, category: DataFrame, ad_costs: DataFrame, as_of: str,
    start: str = marts.ROLLING_START,
) -> list[str]:
    """Register the fact and the three marts as temporary views; returns their names."""
    active = revenue.active_revenue_from_fact(fact, as_of)
    channels = revenue.finalised_rows(fact).select("last_source")
    frames = {
        "revenue_fact": fact,
        "category_data": marts.category_share(active, category),
        "cohort": marts.cohort(active, ad_costs),
        "rolling_metrics": marts.rolling_metrics(spark, active, channels, ad_costs, start, as_of),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def view_inventory(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row and column counts of each registered view, read back through SQL."""
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}").withColumn(
            "column_count", F.lit(len(spark.table(name).columns))
        )
        for name in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
