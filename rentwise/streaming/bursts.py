"""Bursts of orders by one customer, kept current while the orders arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.sources.tables import RENT_ORDERS
from rentwise.sources.warehouse import Warehouse
from rentwise.streaming.upsert import UpsertTable

#: Partitions of the stored runs; those of the customers in a batch are rewritten.
BUCKETS = 64


def join_runs(runs: DataFrame, minutes: int) -> DataFrame:
    """Join runs of orders (``user_id``, ``started_at``, ``ended_at``, ``orders``) less than ``minutes`` apart.

    Runs that start on one day are joined first, so that a customer with very many
    orders reaches a single task only with the few runs that are left of them.
    """

    def joined(runs: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("started_at")
        last_end = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        apart = last_end.isNull() | (F.col("started_at") >= last_end + F.make_dt_interval(mins=F.lit(minutes)))
        marked = runs.withColumn("apart", apart.cast("int"))
        numbered = marked.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "run").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("orders").alias("orders")
        )

    by_day = joined(runs.withColumn("day", F.to_date("started_at")), "user_id", "day")
    return joined(by_day.drop("run"), "user_id").select(*runs.columns)


def _runs(wh: Warehouse, minutes: int) -> UpsertTable:
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS))
    return UpsertTable(wh, "order_runs", lambda rows: join_runs(rows, minutes), bucket, ["user_id", "started_at"])


def start_order_bursts(
    spark: SparkSession, orders_path: str, wh: Warehouse, minutes: int = 60, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep every customer's runs of orders entered less than ``minutes`` after one another.

    A late order extends a run or joins two; none is too late.  Orders without a
    customer or an entry time are in no run.
    """
    reader = spark.readStream.schema(RENT_ORDERS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    entered = reader.parquet(orders_path).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    single = entered.select(
        "user_id", F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"), F.lit(1).cast("long").alias("orders")
    )
    writer = single.writeStream.foreachBatch(_runs(wh, minutes).write_batch)
    writer = writer.option("checkpointLocation", f"{wh.root}/streams/order_runs/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def order_bursts(wh: Warehouse) -> DataFrame:
    """The runs of two or more orders as of the last batch."""
    schema = "user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, orders long"
    return _runs(wh, 0).current(schema).where("orders > 1")
