"""Incremental loads into staging and order-status maintenance.

Loads find their candidates with anti-joins on the key (so holes below the
highest staged id are loaded and nothing is loaded twice), enrich them with
a join on the same key (reusing that shuffle), and split the result into
rows to append and rows held back with their reasons.

Status jobs reduce the decision feed to one row per order with a grouping
before they join it to orders, so repeated deliveries and a busy order cost a
map-side combine, not a bigger join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.dates import date_lit
from rentwise.operators.numbering import number_rows
from rentwise.operators.partitioning import partitions_for

# Text limits of the staging tables, in Unicode code points.
STAGED_TEXT_LIMIT = 30
STATUS_WINDOW_DAYS = 20
RETURNING_POOL_DAYS = 24

STAGED_ORDER_COLUMNS = [
    "id", "order_date", "status", "user_id", "source_path", "rent_start", "rent_end", "rent_days", "promocode",
]
STAGED_LINE_COLUMNS = [
    "id", "order_id", "item_id", "item_name", "country_id", "price_per_day", "total_price", "category_id",
]


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Sorted distinct names of the checks whose condition holds."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(n)) for c, n in checks]))))


def order_candidates(rent_orders: DataFrame, crm_rent: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Unstaged source orders with their CRM terms and the reasons to hold them back."""
    unstaged = rent_orders.join(staged_orders.select("id"), "id", "left_anti")
    return with_terms(unstaged, crm_rent)


def with_terms(orders: DataFrame, crm_rent: DataFrame) -> DataFrame:
    """Orders joined to their CRM terms (one row per id), with the reasons to hold each back.

    Works on a stream of orders too: the CRM table is the static side.
    """
    terms = crm_rent.select("id", "rent_start", "rent_end", "promocode", F.lit(True).alias("_has_terms"))
    joined = orders.join(terms, "id", "left")
    return joined.select(
        "id", "order_date", "status", "user_id", "source_path", "rent_start", "rent_end",
        F.datediff("rent_end", "rent_start").cast("int").alias("rent_days"),
        "promocode",
        _reasons(
            (F.col("_has_terms").isNull(), "no_crm_row"),
            (F.char_length("promocode") > STAGED_TEXT_LIMIT, "promocode_too_long"),
        ).alias("reasons"),
    )


def line_candidates(order_lines: DataFrame, rental_items: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Unstaged order lines with catalogue values at load time and the reasons to hold them back."""
    return with_catalogue(order_lines.join(staged_lines.select("id"), "id", "left_anti"), rental_items)


def with_catalogue(order_lines: DataFrame, rental_items: DataFrame) -> DataFrame:
    """Order lines joined to their items, with the reasons to hold each back.

    The planner broadcasts the catalogue while it is small; beyond that,
    adaptive execution splits the lines of the best-selling item.
    """
    catalogue = rental_items.select(
        F.col("id").alias("item_id"), "item_name", "country_id", "price_per_day", "total_price", "category_id",
        F.lit(True).alias("_known"),
    )
    joined = order_lines.join(catalogue, "item_id", "left")
    return joined.select(
        *STAGED_LINE_COLUMNS,
        _reasons(
            (F.col("_known").isNull(), "unknown_item"),
            (F.char_length("item_name") > STAGED_TEXT_LIMIT, "item_name_too_long"),
        ).alias("reasons"),
    )


def accepted_candidates(candidates: DataFrame, columns: list[str]) -> DataFrame:
    return candidates.where(F.size("reasons") == 0).select(*columns)


def held_back(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.size("reasons") > 0).select("id", "reasons")


def low_watermark(rent_orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """One row: the smallest unstaged order id, or the highest id + 1 when all are staged."""
    unstaged = rent_orders.select("id").join(staged_orders.select("id"), "id", "left_anti")
    highest = rent_orders.agg(F.max("id").alias("max_id"))
    lowest = unstaged.agg(F.min("id").alias("min_id"))
    return lowest.crossJoin(highest).select(
        F.coalesce("min_id", F.col("max_id") + 1).cast("long").alias("low_watermark")
    )


def sync_status(staged_orders: DataFrame, rent_orders: DataFrame, as_of: str, days: int = STATUS_WINDOW_DAYS) -> DataFrame:
    """Copy source statuses onto staged orders dated on or after ``as_of - days``; nothing else changes."""
    cutoff = F.date_sub(date_lit(as_of), days)
    recent = staged_orders.where(F.col("order_date") >= cutoff)
    older = staged_orders.where(~(F.col("order_date") >= cutoff))
    source = rent_orders.select("id", F.col("status").alias("_source_status"))
    synced = recent.join(source, "id", "left").select(
        *[F.coalesce("_source_status", "status").alias("status") if c == "status" else F.col(c) for c in STAGED_ORDER_COLUMNS]
    )
    return synced.unionByName(older.select(*STAGED_ORDER_COLUMNS))


def date_range_report(rows: DataFrame, start_key: str = "start_date", end_key: str = "end_date") -> DataFrame:
    """One row holding a JSON object with the earliest and latest ``order_date`` of ``rows``."""
    bounds = rows.agg(
        F.date_format(F.min("order_date"), "yyyy-MM-dd").alias(start_key),
        F.date_format(F.max("order_date"), "yyyy-MM-dd").alias(end_key),
    )
    return bounds.select(F.to_json(F.struct(start_key, end_key), {"ignoreNullFields": "false"}).alias("summary"))


def normalised_status(status: Column) -> Column:
    return F.lower(F.trim(status))


def stale_pending(rent_orders: DataFrame, as_of: str) -> Column:
    return (F.col("status") == F.lit("pending")) & (F.col("order_date") < F.date_sub(date_lit(as_of), 1))


def latest_usable_decisions(decisions: DataFrame, as_of: str) -> DataFrame:
    """Per order, the latest decision made before the day after ``as_of``; on a tie 'rejected' wins.

    Repeated deliveries are identical rows, so the maximum is unaffected by
    them and no de-duplication shuffle is needed.
    """
    before = F.to_timestamp_ntz(F.date_add(date_lit(as_of), 1))
    usable = decisions.where(F.col("decided_at") < before).select(
        "order_id", "decided_at", normalised_status(F.col("status")).alias("status")
    )
    latest = F.max(F.struct("decided_at", (F.col("status") == F.lit("rejected")).alias("_rejected"), "status"))
    return usable.groupBy("order_id").agg(latest.alias("_latest")).select(
        "order_id", F.col("_latest.status").alias("_new_status"), F.col("_latest.decided_at").alias("_decided_at")
    )


ORDER_COLUMNS = ["id", "order_date", "status", "user_id", "source_path", "created_at", "updated_at"]


def resolve_pending(rent_orders: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """Stale pending orders take their latest usable decision; every other row is unchanged.

    Adds a boolean ``resolved`` column marking the rows that changed.
    """
    latest = latest_usable_decisions(decisions, as_of)
    joined = rent_orders.join(latest, rent_orders["id"] == latest["order_id"], "left")
    hit = stale_pending(rent_orders, as_of) & F.col("_new_status").isNotNull()
    return joined.select(
        "id", "order_date",
        F.when(hit, F.col("_new_status")).otherwise(F.col("status")).alias("status"),
        "user_id", "source_path", "created_at",
        F.when(hit, F.col("_decided_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        hit.alias("resolved"),
    )


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Per order, the latest decision by (decided_at, decision_id), status normalised."""
    latest = F.max(F.struct("decided_at", "decision_id", normalised_status(F.col("status")).alias("status")))
    return decisions.groupBy("order_id").agg(
        latest.alias("_latest"), F.countDistinct("decision_id").alias("decisions")
    ).select(
        "order_id",
        F.col("_latest.status").alias("status"),
        F.col("_latest.decided_at").alias("decided_at"),
        F.col("_latest.decision_id").alias("decision_id"),
        F.col("decisions").cast("long"),
    )


def merge_status_changes(rent_orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert the decision feed: an order takes its latest decision when it is newer than updated_at."""
    latest = latest_decisions(decisions).select(
        "order_id", F.col("status").alias("_new_status"), F.col("decided_at").alias("_decided_at")
    )
    joined = rent_orders.join(latest, rent_orders["id"] == latest["order_id"], "left")
    newer = F.col("_decided_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("_decided_at") > F.col("updated_at"))
    )
    return joined.select(
        "id", "order_date",
        F.when(newer, F.col("_new_status")).otherwise(F.col("status")).alias("status"),
        "user_id", "source_path", "created_at",
        F.when(newer, F.col("_decided_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def known_decisions(decisions: DataFrame, rent_orders: DataFrame) -> DataFrame:
    """Decisions of known orders, one row per decision_id, status normalised."""
    once = decisions.dropDuplicates(["decision_id"])
    return once.join(rent_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select(
        "order_id", "decision_id", "decided_at", "decided_by", normalised_status(F.col("status")).alias("status")
    )


def order_status_history(rent_orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Status intervals per order: 'pending' from entry, then one interval per decision.

    Orders and decisions are shuffled and sorted once, together, in partitions of a bounded size.
    """
    entry = F.coalesce(F.col("created_at"), F.to_timestamp_ntz(F.col("order_date")))
    entries = rent_orders.select(
        F.col("id").alias("order_id"), F.lit(None).cast("timestamp_ntz").alias("decided_at"), F.lit(None).cast("long").alias("decision_id"),
        F.lit("pending").alias("status"), entry.alias("valid_from"),
    )
    decided = decisions.where(F.col("order_id").isNotNull()).select(
        "order_id", "decided_at", "decision_id", normalised_status(F.col("status")).alias("status"), F.col("decided_at").alias("valid_from")
    )
    steps = entries.unionByName(decided).repartition(partitions_for(rent_orders, decisions), "order_id")
    is_entry = F.col("decided_at").isNull()
    # Copies of a decision are next to each other in this order, so that the second window needs no sort of its own.
    copies = Window.partitionBy("order_id", "decided_at", "decision_id").orderBy("status")
    once = steps.withColumn("_copy", F.row_number().over(copies)).where(is_entry | (F.col("_copy") == 1))
    per_order = Window.partitionBy("order_id").orderBy("decided_at", "decision_id")
    whole = per_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ended = once.select(
        "order_id", "status", "valid_from",
        F.when(is_entry, F.min("decided_at").over(whole)).otherwise(F.lead("decided_at").over(per_order)).alias("valid_to"),
        F.max(is_entry).over(whole).alias("_known"),
    )
    return ended.where("_known").select(
        "order_id", "status", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def first_decisions(rent_orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per known order, its earliest decision by (decided_at, decision_id) with the deciding desk."""
    known = known_decisions(decisions, rent_orders)
    earliest = F.min(F.struct("decided_at", "decision_id", "decided_by"))
    return known.groupBy("order_id").agg(earliest.alias("_e")).select(
        "order_id", F.col("_e.decided_at").alias("decided_at"), F.col("_e.decided_by").alias("decided_by")
    )


def _hours_between(start: Column, end: Column) -> Column:
    """Hours from one wall-clock time to another, whatever the session's time zone."""
    wait = end - start
    seconds = sum(F.extract(F.lit(part), wait) * size for part, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60)))
    return (seconds + F.extract(F.lit("SECOND"), wait)).cast("double") / 3600


def time_to_decision(rent_orders: DataFrame, decisions: DataFrame) -> DataFrame:
    """Hours from entry to first decision, per entry month and deciding desk."""
    firsts = first_decisions(rent_orders, decisions)
    entered = rent_orders.where(F.col("created_at").isNotNull()).select(F.col("id").alias("order_id"), "created_at")
    waits = entered.join(firsts, "order_id").select(
        F.date_format("created_at", "yyyy-MM").alias("month"),
        F.col("decided_by").alias("desk"),
        _hours_between(F.col("created_at"), F.col("decided_at")).alias("hours"),
    )
    return waits.groupBy("month", "desk").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def decision_survival(rent_orders: DataFrame, decisions: DataFrame, as_of: str) -> DataFrame:
    """Per entry month, the share of orders that still wait for a decision after so many whole hours.

    Orders undecided by the end of ``as_of`` count as waiting for as long as they have
    been seen to, and then leave the count without a decision (Kaplan-Meier), so recent
    months aren't biased towards quick decisions.  Orders decided before their entry are
    left out.  Only counts for each month and hour are put in order, not the orders.
    """
    end = F.to_timestamp_ntz(F.date_add(date_lit(as_of), 1))
    entered = rent_orders.where(F.col("created_at") < end).select(F.col("id").alias("order_id"), "created_at")
    firsts = first_decisions(rent_orders, decisions).select("order_id", "decided_at")
    seen = entered.join(firsts, "order_id", "left").where(F.col("decided_at").isNull() | (F.col("decided_at") >= F.col("created_at")))
    is_decided = F.coalesce(F.col("decided_at") < end, F.lit(False))
    hours = F.floor(_hours_between(F.col("created_at"), F.when(is_decided, F.col("decided_at")).otherwise(end)))
    counts = seen.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), hours.alias("hours")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(is_decided).alias("decided")
    )
    by_hours = Window.partitionBy("month").orderBy("hours")
    at_risk = F.sum("orders").over(by_hours.rowsBetween(0, Window.unboundedFollowing))
    steps = counts.withColumn("at_risk", at_risk).where(F.col("decided") > 0)
    share = F.product(1 - F.col("decided") / F.col("at_risk")).over(by_hours.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select("month", "hours", "at_risk", "decided", share.alias("waiting_share"))


def number_new_lines(order_lines: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Unstaged lines numbered after the highest staged line id, in (order_id, item_id, id) order."""
    new = order_lines.join(staged_lines.select("id"), "id", "left_anti")
    highest = staged_lines.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    numbered = number_rows(new.select("id", "order_id", "item_id"), [F.col("order_id"), F.col("item_id"), F.col("id")], "_number")
    return numbered.crossJoin(F.broadcast(highest)).select(
        (F.col("_base") + F.col("_number")).alias("new_id"), "id", "order_id", "item_id"
    )


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """One row per (order_id, item_id): the smallest line id and the number of lines."""
    return order_lines.groupBy("order_id", "item_id").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).cast("long").alias("line_count")
    ).select("id", "order_id", "item_id", "line_count")


def next_ids(rent_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Highest order, customer and line ids in use."""
    orders = rent_orders.agg(F.max("id").alias("max_order_id"), F.max("user_id").alias("max_user_id"))
    lines = order_lines.agg(F.max("id").alias("max_line_id"))
    return orders.crossJoin(lines).select(
        F.col("max_order_id").cast("long"), F.col("max_user_id").cast("long"), F.col("max_line_id").cast("long")
    )


def returning_customer_pool(rent_orders: DataFrame, as_of: str, days: int = RETURNING_POOL_DAYS) -> DataFrame:
    """Distinct customers with any order dated before ``as_of - days``."""
    return (
        rent_orders.where((F.col("order_date") < F.date_sub(date_lit(as_of), days)) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )
