"""Parallel extraction of a source query over JDBC.

The daily loads read the operational order database.  A query is read as
``numPartitions`` range scans on a numeric column, so the extract runs on
all executors instead of one connection; the range bounds come from one
MIN/MAX query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_bounds(spark: SparkSession, url: str, query: str, column: str, options: dict | None = None) -> tuple:
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) bounded")
        .options(**(options or {}))
        .load()
        .first()
    )
    return bounds["lo"], bounds["hi"]


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    num_partitions: int,
    options: dict | None = None,
    bounds: tuple | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``query`` as ``num_partitions`` parallel range reads on ``partition_column``.

    Filters applied later to the DataFrame are pushed into each range read.
    An empty result (no bounds) is read as one partition.
    """
    lo, hi = bounds if bounds is not None else query_bounds(spark, url, query, partition_column, options)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) extract")
        .option("fetchsize", fetch_size)
        .options(**(options or {}))
    )
    if lo is None or hi is None or num_partitions <= 1:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", num_partitions)
        .load()
    )
