"""The revenue fact and the tables cut from it.

The fact has one row per staged order and distinct item of its staged lines:
gross rental revenue (rental days times the summed daily prices), net revenue
after the promo discount, and priority-tier first/last-touch attribution.

Plan shape: order lines and orders are each shuffled once, by order id; the
per-(order, item) price sum and the order join run on that partitioning.  The item
key never drives a shuffle, so a best-selling item cannot skew it.  A ``row_id`` is
the number of fact rows of all earlier orders plus the row's place in its order, so
that only one number for each order is sorted and stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.attribution import first_source, last_source
from rentwise.functions.dates import date_lit
from rentwise.functions.money import MONEY, promo_discount
from rentwise.operators.numbering import running_totals

FACT_COLUMNS = [
    "row_id", "order_id", "order_date", "status", "source_path", "user_id", "promocode", "item_id",
    "country_id", "category_id", "revenue_raw", "first_source", "last_source", "revenue",
]
# Columns the warehouse tables require; a fact row with NULL in any of them is held back.
REQUIRED_COLUMNS = ["item_id", "user_id", "revenue_raw", "revenue", "first_source", "last_source"]

HOT_WINDOW_DAYS = 21


def revenue_fact(
    staged_orders: DataFrame,
    staged_lines: DataFrame,
    keep: tuple[str, ...] = (),
    row_ids: bool = True,
    where: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Revenue per staged order and item, with attribution and a gap-free row_id.

    ``keep`` names extra staged order columns (such as ``rent_days``) to carry
    after the fact columns, for analyses that need them without a second join.
    With ``row_ids=False`` there is no ``row_id`` column, and nothing is stored.
    ``where``, a condition on staged orders, keeps only their rows; these have the
    same ``row_id`` as in the whole fact.  ``partitions`` is the number of partitions to join
    in; without it, the session's settings decide.  Each holds whole orders.
    """
    number = [] if partitions is None else [partitions]
    lines = staged_lines.select("order_id", "item_id", "price_per_day", "country_id", "category_id").repartition(*number, "order_id")
    items = lines.groupBy("order_id", "item_id").agg(
        F.sum("price_per_day").alias("price_sum"),
        F.min("country_id").alias("country_id"),
        F.min("category_id").alias("category_id"),
    )
    wanted = staged_orders if where is None else staged_orders.where(where)
    orders = wanted.select(
        *dict.fromkeys(["id", "order_date", "status", "source_path", "user_id", "promocode", "rent_days", *keep])
    ).repartition(*number, "id")
    joined = orders.join(items, orders["id"] == items["order_id"], "left").select(
        orders["id"].alias("order_id"),
        "order_date", "status", "source_path", "user_id", "promocode", "item_id", "country_id", "category_id",
        (F.col("rent_days").cast("decimal(10,0)") * F.col("price_sum")).cast(MONEY).alias("revenue_raw"),
        *[orders[c] for c in keep],
    )
    fact = joined.select(
        "*",
        first_source(F.col("source_path")).alias("first_source"),
        last_source(F.col("source_path")).alias("last_source"),
        promo_discount(F.col("revenue_raw"), F.col("promocode")).alias("revenue"),
    )
    if not row_ids:
        return fact.select(*FACT_COLUMNS[1:], *keep)
    before = running_totals(_order_sizes(staged_orders, staged_lines), "id", "rows")
    place = F.row_number().over(Window.partitionBy("order_id").orderBy(F.col("item_id").asc_nulls_last()))
    numbered = fact.withColumn("_place", place).join(before, F.col("order_id") == F.col("id"))
    return numbered.withColumn("row_id", F.col("before") + F.col("_place")).select(*FACT_COLUMNS, *keep)


def _order_sizes(staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """How many fact ``rows`` each staged order has: its distinct items, or one without any."""
    distinct = staged_lines.select("order_id", "item_id").repartition("order_id").distinct()
    items = distinct.groupBy("order_id").agg(F.count("item_id").alias("items"))
    joined = staged_orders.select("id").join(items, F.col("id") == F.col("order_id"), "left")
    return joined.select("id", F.coalesce("items", F.lit(1)).alias("rows"))


def missing_required(fact: DataFrame) -> F.Column:
    """Sorted names of required columns that are NULL in the row (empty when valid)."""
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED_COLUMNS])
    )


def valid_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that fit the warehouse tables (no NULL in a required column)."""
    condition = None
    for c in REQUIRED_COLUMNS:
        term = F.col(c).isNotNull()
        condition = term if condition is None else condition & term
    return fact.where(condition)


def held_back_rows(fact: DataFrame) -> DataFrame:
    """Fact rows kept out of the warehouse, with the reasons."""
    return fact.withColumn("reasons", missing_required(fact)).where(F.size("reasons") > 0)


def hot_window(fact: DataFrame, as_of: str, days: int = HOT_WINDOW_DAYS) -> DataFrame:
    """Valid fact rows of any status dated after ``as_of - days`` (no upper bound)."""
    return valid_rows(fact.where(F.col("order_date") > F.date_sub(date_lit(as_of), days)))


def finalised_rows(fact: DataFrame) -> DataFrame:
    """Valid fact rows whose status is no longer exactly 'pending', of any date."""
    return valid_rows(fact.where(F.col("status") != F.lit("pending")))


def active_revenue(hot: DataFrame, history: DataFrame) -> DataFrame:
    """The marts' input: pending rows of the hot window plus accepted rows of history."""
    return hot.where(F.col("status") == F.lit("pending")).unionByName(
        history.where(F.col("status") == F.lit("accepted"))
    )


def is_active(as_of: str, days: int = HOT_WINDOW_DAYS) -> Column:
    """Whether an order's rows count as active: accepted, or pending inside the hot window."""
    recent = F.col("order_date") > F.date_sub(date_lit(as_of), days)
    return ((F.col("status") == F.lit("pending")) & recent) | (F.col("status") == F.lit("accepted"))


def active_revenue_from_fact(fact: DataFrame, as_of: str, days: int = HOT_WINDOW_DAYS) -> DataFrame:
    """Active revenue when history holds every finalised row: one filter over the fact.

    Equivalent to ``active_revenue(hot_window(fact), finalised_rows(fact))``
    but reads the fact once.
    """
    return valid_rows(fact.where(is_active(as_of, days)))


def new_finalised(hot: DataFrame, history: DataFrame, as_of: str, days: int = HOT_WINDOW_DAYS) -> DataFrame:
    """Non-pending hot rows whose (order_id, item_id) history lacks; history rows never change.

    An order keeps its date once it is staged, so only history inside the hot window
    can hold the same rows, and only that is read.
    """
    recent = history.where(F.col("order_date") > F.date_sub(date_lit(as_of), days))
    return hot.where(F.col("status") != F.lit("pending")).join(
        recent.select("order_id", "item_id"), ["order_id", "item_id"], "left_anti"
    )
