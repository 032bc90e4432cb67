"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.storage import stored


def number_within(rows: DataFrame, groups: list[str], order: list[str], number: str) -> DataFrame:
    """Number the rows of every group 0, 1, 2, ... in the new column ``number``.

    The rows are stored once with the partition that made them.  Each
    (partition, group) is numbered on its own and shifted by the rows that
    earlier partitions hold of the group, so a group with most of the rows is
    still spread over as many tasks as there are partitions.  ``rows`` should be
    narrow: they are written and shuffled.
    """
    parts = stored(rows.withColumn("_part", F.spark_partition_id()), "numbered")
    local = Window.partitionBy("_part", *groups).orderBy(*order)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        parts.groupBy("_part", *groups)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    return (
        parts.withColumn("_local", F.row_number().over(local) - 1)
        .join(shifts, ["_part", *groups])
        .withColumn(number, F.col("_local") + F.col("_shift"))
        .drop("_part", "_local", "_shift")
    )
