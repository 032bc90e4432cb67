"""Partitions that hold a bounded number of rows, however large a table grows.

Spark deals shuffled rows to a number of partitions set for the session, so a task's
share, and the memory to sort or group it, grows with the table.  Joins and groupings by
a key that few rows share keep to this partitioning and so to its bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of the largest table in a partition, on average.
ROWS_EACH = 400_000


def partitions_for(*tables: DataFrame) -> int:
    """How many partitions hold the rows of each of ``tables``, at least one for every core.

    Rows are counted, which for Parquet tables reads only the files' footers.
    """
    rows = max(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_EACH))
