"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rentwise.session import warehouse_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    The table goes to ``spark.checkpoint.dir``, which all executors share, or where
    that is unset to the warehouse.  Several passes over the result see the same
    rows in the same files, even if executors are lost in between.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or warehouse_dir(spark)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
