"""The promoted revenue history against the orders it came from.

Daily runs promote a revenue row once and never look at it again, while orders
still change: a second decision reverses the first, a line arrives late, rental
terms are corrected.  These plans find such rows and bring history up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.dates import date_lit
from rentwise.operators.numbering import number_rows
from rentwise.plans.revenue import valid_rows

PAIR = ["order_id", "item_id"]
HISTORY_COLUMNS = ["id", "order_id", "item_id", "order_date", "status", "revenue", "promoted_on"]


def _current_status(rent_orders: DataFrame) -> DataFrame:
    return rent_orders.select(F.col("id").alias("order_id"), F.col("status").alias("current_status"))


def history_drift(history: DataFrame, rent_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """History rows whose order now has another status or whose revenue is now another amount."""
    revenue = fact.where(F.col("item_id").isNotNull()).select(*PAIR, F.col("revenue").alias("current_revenue"))
    return (
        history.join(_current_status(rent_orders), "order_id", "left")
        .join(revenue, PAIR, "left")
        .select(
            "id", "order_id", "item_id", "status", "current_status", "revenue", "current_revenue",
            (~F.col("status").eqNullSafe(F.col("current_status")) | F.col("current_status").isNull()).alias("status_drift"),
            (~F.col("revenue").eqNullSafe(F.col("current_revenue")) | F.col("current_revenue").isNull()).alias("revenue_drift"),
        )
        .where("status_drift OR revenue_drift")
    )


def history_changes(history: DataFrame, rent_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """The (order, item) pairs whose history is wrong, with the values it should hold.

    ``action`` is 'insert' for a pair history lacks and 'update' for one that it
    holds twice or with other values; ``id`` and ``promoted_on`` are those of the
    row kept, NULL for an insert.
    """
    status = F.coalesce("current_status", "status")
    current = fact.join(_current_status(rent_orders), "order_id", "left").withColumn("status", status)
    target = valid_rows(current.where(F.col("status") != "pending")).select(*PAIR, "order_date", "status", "revenue")
    held = history.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct("id", "promoted_on", "order_date", "status", "revenue")).alias("_held"),
    )
    right = F.lit(True)
    for c in ("order_date", "status", "revenue"):
        right = right & F.col(c).eqNullSafe(F.col(f"_held.{c}"))
    return target.join(held, PAIR, "left").where(F.col("_rows").isNull() | (F.col("_rows") > 1) | ~right).select(
        *PAIR, F.when(F.col("_rows").isNull(), "insert").otherwise("update").alias("action"),
        "order_date", "status", "revenue", F.col("_held.id").alias("id"), F.col("_held.promoted_on").alias("promoted_on"),
    )


def corrected_history(history: DataFrame, changes: DataFrame, as_of: str) -> DataFrame:
    """History with ``changes`` applied; inserts are numbered after the highest id and dated ``as_of``."""
    untouched = history.select(*HISTORY_COLUMNS).join(changes.select(*PAIR), PAIR, "left_anti").select(*HISTORY_COLUMNS)
    updates = changes.where("action = 'update'").select(*HISTORY_COLUMNS)
    inserts = changes.where("action = 'insert'").drop("id").withColumn("promoted_on", date_lit(as_of))
    highest = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    numbered = number_rows(inserts, [F.col(c) for c in PAIR], "_number").crossJoin(F.broadcast(highest)).withColumn(
        "id", F.col("_base") + F.col("_number")
    )
    return untouched.unionByName(updates).unionByName(numbered.select(*HISTORY_COLUMNS))


def trace_orders(
    rent_orders: DataFrame, crm_rent: DataFrame, fact: DataFrame, active: DataFrame
) -> DataFrame:
    """Per source order, whether it reaches the marts or the first step at which it was lost.

    The fact has at least one row for every staged order, so one row per order
    summarised from it tells staging, lines and completeness at once.
    """
    complete = F.lit(True)
    for c in ("item_id", "user_id", "revenue_raw", "revenue", "first_source", "last_source"):
        complete = complete & F.col(c).isNotNull()
    staged = fact.groupBy(F.col("order_id").alias("id")).agg(
        F.max(F.col("item_id").isNotNull()).alias("_has_lines"),
        F.max(complete).alias("_complete"),
        F.max("status").alias("_status"),
    )
    in_marts = active.select(F.col("order_id").alias("id"), F.lit(True).alias("_active")).distinct()
    terms = crm_rent.select("id", F.lit(True).alias("_terms"))
    orders = rent_orders.select("id", "order_date").join(staged, "id", "left").join(in_marts, "id", "left").join(terms, "id", "left")
    return orders.select(
        "id", "order_date",
        F.when(F.col("_active"), "in_marts")
        .when(F.col("_status").isNull() & F.col("_terms").isNull(), "no_terms")
        .when(F.col("_status").isNull(), "not_staged")
        .when(~F.col("_has_lines"), "no_lines")
        .when(~F.col("_complete"), "incomplete")
        .when(F.col("_status") == "pending", "expired")
        .otherwise("not_accepted").alias("outcome"),
    )
