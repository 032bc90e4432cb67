"""The revenue fact kept current while its four sources arrive as streams.

Orders, rental terms, order lines and decisions may come in any order.  All rows seen
so far are kept in one table by blocks of order ids, and each batch computes anew the
blocks that it has rows of, from everything known about their orders.  So a row waits for the
rows it belongs to however late those are, and the result doesn't depend on the order
of arrival, on batches or on restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentwise.plans import staging
from rentwise.plans.revenue import revenue_fact
from rentwise.sources.tables import REVENUE, SCHEMAS
from rentwise.sources.warehouse import Warehouse
from rentwise.streaming.upsert import batch_done, id_block, last_batch

#: The streamed tables and their column with the order id.
ORDER_KEYS = {"rent_orders": "id", "crm_rent": "id", "order_lines": "order_id", "status_decisions": "order_id"}
INPUTS = "revenue_inputs"
FACT = T.StructType(REVENUE.fields[1:])
HELD = T.StructType().add("order_id", "long").add("line_id", "long").add("reasons", T.ArrayType(T.StringType()))
#: Orders in a stored block; a batch rewrites the blocks that it has rows of.
BLOCK_ORDERS = 10_000_000


def _inputs(rows: DataFrame, table: str) -> DataFrame:
    """Rows of one table in the common shape: the order id and a struct for each table, all but one null."""
    structs = [
        (F.struct(*schema.names) if name == table else F.lit(None).cast(schema.simpleString())).alias(name)
        for name, schema in ((name, SCHEMAS[name]) for name in ORDER_KEYS)
    ]
    return rows.select(F.col(ORDER_KEYS[table]).alias("order_id"), *structs)


def _recompute(inputs: DataFrame, rental_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact rows of the orders in ``inputs``, and what is held back with its reasons.

    An order without terms, or a line of an unknown item, is held back as by the
    staging loads; so is a line whose order hasn't come yet.
    """

    def rows(table: str) -> DataFrame:
        return inputs.where(F.col(table).isNotNull()).select(f"{table}.*")

    orders = staging.with_terms(staging.merge_status_changes(rows("rent_orders"), rows("status_decisions")), rows("crm_rent"))
    lines = staging.with_catalogue(rows("order_lines"), rental_items)
    fact = revenue_fact(
        staging.accepted_candidates(orders, staging.STAGED_ORDER_COLUMNS),
        staging.accepted_candidates(lines, staging.STAGED_LINE_COLUMNS),
        row_ids=False,
    )
    known = rows("rent_orders").select(F.col("id").alias("order_id"), F.lit(True).alias("is_known"))
    waits = F.when(F.col("is_known").isNull(), F.array(F.lit("no_order"))).otherwise(F.array())
    held_lines = lines.join(known, "order_id", "left").select(
        "order_id", F.col("id").alias("line_id"), F.array_sort(F.concat("reasons", waits)).alias("reasons")
    )
    held_orders = orders.select(F.col("id").alias("order_id"), F.lit(None).cast("long").alias("line_id"), "reasons")
    return fact, held_orders.unionByName(held_lines).where(F.size("reasons") > 0)


def start_revenue_fact(
    spark: SparkSession, paths: dict[str, str], read_items: Callable[[], DataFrame], wh: Warehouse,
    available_now: bool = True, max_files: int | None = None, block_orders: int = BLOCK_ORDERS,
) -> StreamingQuery:
    """Update ``revenue_fact`` and ``quarantine_revenue`` of the warehouse from the streams at ``paths``.

    ``paths`` has a folder or glob for each table of ``ORDER_KEYS``; ``read_items`` reads the
    catalogue for every batch.  Repeated rows count once.  A batch publishes its inputs, fact rows and
    held-back rows together with its number, so one that is replayed changes nothing.
    """
    block = id_block("order_id", block_orders)

    def commit(batch: DataFrame, batch_id: int) -> None:
        base = wh.manifest()
        if batch_done(base, "revenue_fact", batch_id):
            return
        seen = base["tables"].get(INPUTS, [])
        inputs = wh.update_partitions(seen, batch, INPUTS, block, ["order_id"], batch.unionByName, batch.schema, once=True)
        touched = [part for part in inputs if part not in seen]
        if not touched:
            return
        # All orders of these blocks are written anew, so none has to be looked up among the batch's.
        known = wh.read_parts(touched, batch.schema)
        tables = {INPUTS: inputs}
        for name, rows, schema in zip(("revenue_fact", "quarantine_revenue"), _recompute(known, read_items()), (FACT, HELD), strict=True):
            blocks = {part.rsplit("/", 1)[-1] for part in touched}
            kept = [part for part in base["tables"].get(name, []) if part.rsplit("/", 1)[-1] not in blocks]
            tables[name] = kept + wh.write_partitions(rows.select(*schema.names), name, block, ["order_id"])
        wh.publish(base, tables, last_batch("revenue_fact", batch_id))

    def stream(table: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return _inputs(reader.parquet(paths[table]), table)

    writer = reduce(DataFrame.unionByName, map(stream, ORDER_KEYS)).writeStream.foreachBatch(commit)
    writer = writer.option("checkpointLocation", f"{wh.root}/streams/revenue_fact/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_fact(wh: Warehouse) -> DataFrame:
    """The revenue fact as of the last batch, without ``row_id``."""
    return wh.read_parts(wh.manifest()["tables"].get("revenue_fact", []), FACT)
