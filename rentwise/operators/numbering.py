"""Gap-free row numbering that scales past one partition.

``row_number()`` over an unpartitioned window sorts every row in a single task.
Here Spark sorts the rows across partitions of nearly equal size, whatever their
keys, and each row is stored with its place in its partition.  The row's number is
that place plus the rows of all earlier partitions, a sum over one row for each
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.sources.intermediate import stored

# monotonically_increasing_id() holds the partition above this many bits, and the place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, order_by: list[Column], id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` = 1, 2, 3, ... in ``order_by`` order, with no gap; tied rows are numbered in any order."""
    placed = stored(df.sort(*order_by).withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_place", _PLACE_BITS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.col("_offset") + place + 1)
        .drop("_part", "_place", "_offset")
    )


def running_totals(df: DataFrame, key: str, size: str) -> DataFrame:
    """For each ``key`` (unique), the sum of ``size`` over all smaller keys, as ``before``."""
    placed = stored(df.select(key, size).sort(key).withColumn("_place", F.monotonically_increasing_id()), "running-totals")
    placed = placed.withColumn("_part", F.shiftright("_place", _PLACE_BITS))
    in_part = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_size"))
    offsets = parts.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    before = F.col("_offset") + F.coalesce(F.sum(size).over(in_part), F.lit(0))
    return placed.join(F.broadcast(offsets), "_part").select(key, before.alias("before"))
