"""Streaming versions of the staging and status jobs.

Sources are Parquet folders (or a glob matching the table file) read with
Structured Streaming's file source; progress lives in a checkpoint folder
under the warehouse, so a restart resumes after the last committed batch.
Every sink commits through ``foreachBatch`` with a per-batch marker, which
makes replayed batches no-ops (exactly-once).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentwise.functions.attribution import last_source
from rentwise.functions.dates import month_label
from rentwise.plans import staging
from rentwise.sources.tables import RENT_ORDERS, SCHEMAS, STATUS_DECISIONS
from rentwise.sources.warehouse import Warehouse
from rentwise.streaming.upsert import UpsertTable, batch_done, id_block, last_batch


def table_stream_path(source_dir: str, name: str) -> str:
    """A glob matching exactly ``<source_dir>/<name>.parquet``, so the file source can stream one table file."""
    return f"{source_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _read(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/streams/{name}/checkpoint"


def _stage(orders: DataFrame | None, crm_rent: DataFrame, wh: Warehouse, base: dict, run: dict | None = None) -> None:
    """Stage ``orders`` and all orders held back so far, as far as their rental terms allow now."""
    columns = ["id", "order_date", "status", "user_id", "source_path"]
    waiting = wh.table("quarantine_orders", manifest=base)
    inputs = [df.select(*columns) for df in (orders, waiting) if df is not None]
    if not inputs:
        return
    found = staging.with_terms(reduce(DataFrame.unionByName, inputs), crm_rent)
    candidates = wh.read_parts([wh.write_snapshot(found, "order_candidates")])
    accepted = staging.accepted_candidates(candidates, staging.STAGED_ORDER_COLUMNS)
    held = wh.write_snapshot(candidates.where(F.size("reasons") > 0).select(*columns, "reasons"), "quarantine_orders")
    parts = wh.update_partitions(
        base["tables"].get("staged_orders", []), accepted, "staged_orders", month_label(F.col("order_date")), ["id"],
        accepted.unionByName, SCHEMAS["staged_orders"],
    )
    wh.publish(base, {"staged_orders": parts, "quarantine_orders": [held]}, run)


def start_stage_orders(
    spark: SparkSession, orders_path: str, read_terms: Callable[[], DataFrame], wh: Warehouse, available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stage orders as they arrive: join CRM terms, append staged rows, quarantine the rest.

    ``read_terms`` reads the CRM table anew for every batch, and each batch tries
    the quarantined orders again, so an order whose terms come late is staged then.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        base = wh.manifest()
        if not batch_done(base, "stage_orders", batch_id):
            _stage(batch, read_terms(), wh, base, last_batch("stage_orders", batch_id))

    orders = _read(spark, orders_path, RENT_ORDERS, max_files)
    writer = orders.writeStream.foreachBatch(commit).option("checkpointLocation", _checkpoint(wh, "stage_orders"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def retry_held_orders(crm_rent: DataFrame, wh: Warehouse) -> None:
    """Stage quarantined orders whose terms have come since, when no new orders arrive to trigger it."""
    _stage(None, crm_rent, wh, wh.manifest())


def staged_orders(wh: Warehouse) -> DataFrame:
    return wh.table("staged_orders", SCHEMAS["staged_orders"])


def _latest_decisions(rows: DataFrame) -> DataFrame:
    ids = F.array_distinct(F.flatten(F.collect_list("decision_ids"))).alias("decision_ids")
    return rows.groupBy("order_id").agg(F.max("latest").alias("latest"), ids)


def current_status_table(wh: Warehouse) -> UpsertTable:
    return UpsertTable(wh, "order_status", _latest_decisions, id_block("order_id"), ["order_id"])


def start_status_updates(
    spark: SparkSession, decisions_path: str, wh: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Keep each order's current status: the latest decision by (decided_at, decision_id).

    The table holds each order's latest decision and the ids of its decisions, so
    repeated deliveries count once and late, older rows change nothing.
    """
    decisions = _read(spark, decisions_path, STATUS_DECISIONS, max_files).select(
        "order_id",
        F.struct("decided_at", "decision_id", staging.normalised_status(F.col("status")).alias("status")).alias("latest"),
        F.array("decision_id").alias("decision_ids"),
    )
    return _start(decisions, current_status_table(wh), available_now)


def current_status(wh: Warehouse) -> DataFrame:
    """Each order's status, when and by which decision it was set, and how many decisions it had."""
    schema = "order_id long, latest struct<decided_at: timestamp_ntz, decision_id: long, status: string>, decision_ids array<long>"
    return current_status_table(wh).current(schema).select(
        "order_id", "latest.status", "latest.decided_at", "latest.decision_id", F.size("decision_ids").cast("long").alias("decisions")
    )


def _start(rows: DataFrame, table: UpsertTable, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(table.write_batch).option("checkpointLocation", _checkpoint(table.wh, table.table))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _summed_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_date", "last_source", "user_id").agg(F.sum("orders").alias("orders"))


def daily_channel_table(wh: Warehouse) -> UpsertTable:
    return UpsertTable(wh, "daily_channel_users", _summed_orders, month_label(F.col("order_date")), ["order_date", "last_source", "user_id"])


def start_daily_channel_orders(
    spark: SparkSession, orders_path: str, wh: Warehouse, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Running order counts per (order date, last-touch channel, customer) from the order stream.

    Customers are kept apart so that their distinct count is exact.  Orders count
    however late they come.
    """
    orders = _read(spark, orders_path, RENT_ORDERS, max_files).select(
        "order_date", last_source(F.col("source_path")).alias("last_source"), "user_id", F.lit(1).cast("long").alias("orders")
    )
    return _start(orders, daily_channel_table(wh), available_now)


def daily_channel_orders(wh: Warehouse) -> DataFrame:
    """The daily result table: orders and distinct customers per (order_date, last_source)."""
    schema = "order_date date, last_source string, user_id long, orders long"
    return daily_channel_table(wh).current(schema).groupBy("order_date", "last_source").agg(
        F.sum("orders").cast("long").alias("orders"), F.count("user_id").cast("long").alias("users")
    )
