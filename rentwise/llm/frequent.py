"""Splitting a table of counts where its most frequent rows fit into every task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_frequent(counts: DataFrame, name: str, most: int) -> float:
    """The least value of ``name`` that at most ``most`` rows of ``counts`` reach; infinite if the top ties alone are more.

    Only a histogram of the values, some hundred rows, reaches the driver.
    """
    level = F.floor(8 * F.log2(name))
    rows, least = 0, float("inf")
    histogram = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows"), F.min(name).alias("least"))
    for row in histogram.orderBy(F.desc("level")).collect():
        rows += row["rows"]
        if rows > most:
            break
        least = float(row["least"])
    return least
