"""Data-quality checks: keys, column rules, reconciliation and feed profiling.

Each check reduces the child side to one row per distinct value with a
grouping (combined map-side) before it meets the parent in an anti-join, so
a value held by many rows -- a busy order, the best-selling item -- costs a
counter, not a large join partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.dates import date_lit, date_spine_between
from rentwise.plans.staging import STAGED_TEXT_LIMIT, _reasons, normalised_status

# Upper bound of the warehouse's unsigned 32-bit population column.
UINT32_MAX = 4_294_967_295
MISSING_DATES_AFTER = "2024-04-01"
HOT_WINDOW_DAYS = 21


def missing_dates(rent_orders: DataFrame, after: str = MISSING_DATES_AFTER) -> DataFrame:
    """Days with no order between the first and last order dated after ``after``."""
    recent = rent_orders.where(F.col("order_date") > date_lit(after))
    bounds = recent.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = date_spine_between(bounds, "lo", "hi", "missing_date")
    present = rent_orders.select(F.col("order_date").alias("missing_date")).distinct()
    return calendar.join(present, "missing_date", "left_anti")


#: For each kind of key the columns that hold it; the first is the parent's own key.
KEY_COLUMNS = {
    "order": ("rent_orders.id", "crm_rent.id", "order_lines.order_id", "status_decisions.order_id"),
    "item": ("rental_items.id", "order_lines.item_id"),
    "category": ("category.id", "rental_items.category_id"),
    "country": ("country.id", "rental_items.country_id"),
    "line": ("order_lines.id",),
    "cost": ("ad_costs.cost_date,cost_source",),
}
#: Keys that may stand in one row of their table only.
PRIMARY_KEYS = {columns[0] for columns in KEY_COLUMNS.values()} | {"crm_rent.id"}


def _key_values(tables: dict[str, DataFrame]) -> DataFrame:
    """``key``, ``value`` and ``place`` (the column's place in ``KEY_COLUMNS``) of every key in every row; each table is read once."""
    parts = []
    for name, table in tables.items():
        held = []
        for key, columns in KEY_COLUMNS.items():
            for place, column in enumerate(columns):
                if column.startswith(f"{name}."):
                    fields = [F.col(field).cast("string") for field in column.removeprefix(f"{name}.").split(",")]
                    value = fields[0] if len(fields) == 1 else F.concat_ws("|", *fields)
                    held.append(F.struct(F.lit(key).alias("key"), value.alias("value"), F.lit(place).alias("place")))
        parts.append(table.select(F.inline(F.array(*held))))
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())


def key_violations(
    rent_orders: DataFrame, crm_rent: DataFrame, order_lines: DataFrame, rental_items: DataFrame,
    category: DataFrame, country: DataFrame, ad_costs: DataFrame, status_decisions: DataFrame,
) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the source tables.

    All keys are counted in one grouping: for each value, how many rows of each column
    hold it.  A value is an orphan where its parent's column has none.
    """
    tables = {
        "rent_orders": rent_orders, "crm_rent": crm_rent, "order_lines": order_lines, "rental_items": rental_items,
        "category": category, "country": country, "ad_costs": ad_costs, "status_decisions": status_decisions,
    }
    places = range(max(map(len, KEY_COLUMNS.values())))
    counts = _key_values(tables).groupBy("key", "value").agg(*(F.count_if(F.col("place") == i).alias(f"rows_{i}") for i in places))
    found = []
    for key, columns in KEY_COLUMNS.items():
        for place, column in enumerate(columns):
            rows, is_key = F.col(f"rows_{place}"), F.col("key") == key
            faults = {"duplicate": (rows > 1) & F.lit(column in PRIMARY_KEYS), "orphan": (rows > 0) & (F.col("rows_0") == 0)}
            for kind, fault in faults.items():
                found.append(F.when(is_key & fault, F.struct(F.lit(column).alias("check"), F.lit(kind).alias("kind"), rows.alias("rows"))))
    faulty = counts.select("value", F.explode(F.array_compact(F.array(*found))).alias("fault"))
    return faulty.select("fault.check", "fault.kind", F.col("value").alias("key_value"), "fault.rows")


def column_checks(
    rent_orders: DataFrame, crm_rent: DataFrame, order_lines: DataFrame, rental_items: DataFrame, country: DataFrame
) -> dict[str, DataFrame]:
    """Per source table, its whole rows with the sorted names of the checks they fail in ``reasons`` (empty when valid)."""
    terms = crm_rent.select("id", "promocode", F.lit(True).alias("_has_terms"))
    orders = rent_orders.join(terms, "id", "left").select(
        *rent_orders.columns,
        _reasons(
            (F.col("_has_terms").isNull(), "no_crm_row"),
            (F.char_length("promocode") > STAGED_TEXT_LIMIT, "promocode_too_long"),
            (F.char_length("status") > STAGED_TEXT_LIMIT, "status_too_long"),
        ).alias("reasons"),
    )
    catalogue = rental_items.select(F.col("id").alias("item_id"), "item_name", F.lit(True).alias("_known"))
    lines = order_lines.join(catalogue, "item_id", "left").select(
        *order_lines.columns,
        _reasons(
            (F.col("_known").isNull(), "unknown_item"),
            (F.char_length("item_name") > STAGED_TEXT_LIMIT, "item_name_too_long"),
        ).alias("reasons"),
    )
    countries = country.select(
        *country.columns,
        _reasons((~F.col("population").between(0, UINT32_MAX), "population_out_of_range")).alias("reasons"),
    )
    return {"rent_orders": orders, "order_lines": lines, "country": countries}


def rejected(checked: dict[str, DataFrame]) -> DataFrame:
    """The failing rows of all sources: ``source``, ``id`` and ``reasons``."""
    parts = [
        rows.where(F.size("reasons") > 0).select(F.lit(source).alias("source"), "id", "reasons")
        for source, rows in checked.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def valid(rows: DataFrame) -> DataFrame:
    """The rows that fail no check, with the columns of their source."""
    return rows.where(F.size("reasons") == 0).drop("reasons")


def orders_without_lines(rent_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    referenced = order_lines.select(F.col("order_id").alias("id")).distinct()
    return rent_orders.select("id").join(referenced, "id", "left_anti").select(F.col("id").alias("order_id"))


def orders_without_crm(rent_orders: DataFrame, crm_rent: DataFrame) -> DataFrame:
    return rent_orders.select("id", "order_date").join(crm_rent.select("id"), "id", "left_anti")


def cost_duplicates(ad_costs: DataFrame) -> DataFrame:
    """(day, channel) pairs held by several cost rows; distinct_rows treats NULL as equal to NULL."""
    return (
        ad_costs.groupBy("cost_date", "cost_source")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.countDistinct(F.struct("visits", "costs")).cast("long").alias("distinct_rows"),
        )
        .where(F.col("rows") >= 2)
    )


def stale_pending(rent_orders: DataFrame, as_of: str, days: int = HOT_WINDOW_DAYS) -> DataFrame:
    """Orders still pending after leaving the hot window."""
    run = date_lit(as_of)
    return rent_orders.where(
        (F.col("status") == F.lit("pending")) & (F.col("order_date") <= F.date_sub(run, days))
    ).select("id", "order_date", "user_id", F.datediff(run, F.col("order_date")).cast("int").alias("days_pending"))


def reconcile_stage(rent_orders: DataFrame, order_lines: DataFrame, staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Source orders and lines missing from staging."""
    orders = rent_orders.select("id").join(staged_orders.select("id"), "id", "left_anti")
    lines = order_lines.select("id").join(staged_lines.select("id"), "id", "left_anti")
    return orders.select(F.lit("order").alias("kind"), "id").unionByName(lines.select(F.lit("line").alias("kind"), "id"))


def price_drift(staged_lines: DataFrame, rental_items: DataFrame) -> DataFrame:
    """Staged lines whose load-time daily price differs (NULL-safe) from the current catalogue price."""
    catalogue = rental_items.select(F.col("id").alias("item_id"), F.col("price_per_day").alias("current_price"))
    return (
        staged_lines.select("id", "item_id", F.col("price_per_day").alias("staged_price"))
        .join(catalogue, "item_id")
        .where(~F.col("staged_price").eqNullSafe(F.col("current_price")))
        .select("id", "item_id", "staged_price", "current_price")
    )


def rent_term_faults(crm_rent: DataFrame, rent_orders: DataFrame) -> DataFrame:
    """CRM rows inconsistent with themselves or with their order."""
    orders = rent_orders.select("id", F.col("order_date").alias("_order_date"), F.lit(True).alias("_known"))
    checked = crm_rent.join(orders, "id", "left").select(
        "id",
        _reasons(
            (F.col("rent_end") <= F.col("rent_start"), "non_positive_period"),
            (F.col("rent_start") < F.col("order_date"), "starts_before_order"),
            (F.col("_known").isNotNull() & (F.col("order_date") != F.col("_order_date")), "date_mismatch"),
            (F.col("_known").isNull(), "unknown_order"),
        ).alias("reasons"),
    )
    return checked.where(F.size("reasons") > 0)


def decision_feed_faults(status_decisions: DataFrame, rent_orders: DataFrame) -> DataFrame:
    """Per order in the feed: repeated deliveries, odd status text, conflicts and unknown orders."""
    norm = normalised_status(F.col("status"))
    per_order = status_decisions.groupBy("order_id").agg(
        (F.count(F.lit(1)) - F.countDistinct("decision_id")).cast("long").alias("repeated"),
        F.sum(F.when(F.col("status").isin("accepted", "rejected"), 0).otherwise(1)).cast("long").alias("odd_status"),
        (F.max((norm == "accepted").cast("int")) + F.max((norm == "rejected").cast("int")) == 2).alias("conflicting"),
    )
    known = rent_orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    profiled = per_order.join(known, "order_id", "left").select(
        "order_id", "repeated", "odd_status", "conflicting", F.col("_known").isNull().alias("unknown_order")
    )
    return profiled.where(
        (F.col("repeated") > 0) | (F.col("odd_status") > 0) | F.col("conflicting") | F.col("unknown_order")
    )


def status_drift(staged_orders: DataFrame, rent_orders: DataFrame, as_of: str, window_days: int = 20) -> DataFrame:
    """Staged orders whose status differs from the source order's current status.

    Orders outside the status window keep their staged status for good, so a
    drifted order there is one whose outcome never reaches the revenue
    history; ``in_sync_window`` tells the two cases apart.
    """
    run = date_lit(as_of)
    source = rent_orders.select("id", F.col("status").alias("source_status"))
    return staged_orders.select("id", "order_date", F.col("status").alias("staged_status")).join(source, "id").where(
        F.col("staged_status") != F.col("source_status")
    ).select(
        "id", "order_date", "staged_status", "source_status",
        F.datediff(run, F.col("order_date")).cast("int").alias("days_old"),
        (F.col("order_date") >= F.date_sub(run, window_days)).alias("in_sync_window"),
    )


def entry_lag(rent_orders: DataFrame) -> DataFrame:
    """Orders per whole days between order date and entry time, with cumulative shares.

    Sizes the lateness a stream over orders must allow.  Orders with no
    entry time form the NULL row (left out of the cumulative share).  The
    grouped table has one row per lag in days, bounded by the calendar, so
    the running share is computed over it in one partition.
    """
    lags = rent_orders.select(F.datediff(F.to_date("created_at"), F.col("order_date")).cast("int").alias("lag_days"))
    counts = lags.groupBy("lag_days").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    total = F.sum("orders").over(Window.partitionBy(F.lit(1)))
    dated = F.col("lag_days").isNotNull()
    running = Window.partitionBy(dated).orderBy("lag_days").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "lag_days", "orders",
        (F.col("orders") / total).alias("share"),
        F.when(dated, F.sum("orders").over(running) / F.sum("orders").over(Window.partitionBy(dated))).alias("cumulative_share"),
    )
