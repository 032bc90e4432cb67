"""Order, channel, customer and catalogue analyses.

Inputs are the source orders and the revenue fact.  Per-customer and
per-channel keys are found with groupings (partial aggregation), and
windows only run over groups whose size is bounded by the calendar or the
catalogue, never over all orders of one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.functions.attribution import first_source, last_source, touch_count, touches
from rentwise.functions.dates import month_label

# Channels that carry ad spend: the two paid-click and the two organic-search channels.
SPEND_CHANNELS = ("yandex-cpc", "vk-cpc", "google organic", "yandex organic")
ROI_FIRST_MONTH = "2023-07"
ROI_LAST_MONTH = "2025-06"
TOP_ITEMS = 10


def attribute_orders(rent_orders: DataFrame) -> DataFrame:
    path = F.col("source_path")
    return rent_orders.select(
        "id",
        first_source(path).alias("first_source"),
        last_source(path).alias("last_source"),
        touch_count(path).cast("int").alias("touches"),
    )


def explode_touches(rent_orders: DataFrame) -> DataFrame:
    """One row per touch with its 1-based position; '' paths give no rows."""
    return rent_orders.select(
        F.col("id").alias("order_id"), F.posexplode(touches(F.col("source_path"))).alias("pos", "source")
    ).select("order_id", (F.col("pos") + 1).cast("int").alias("position"), "source")


def acceptance_rate_by_channel(rent_orders: DataFrame) -> DataFrame:
    decided = rent_orders.where(F.col("status").isin("accepted", "rejected"))
    return decided.groupBy(
        month_label(F.col("order_date")).alias("month"), last_source(F.col("source_path")).alias("last_source")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("decided"),
        F.sum((F.col("status") == "accepted").cast("long")).cast("long").alias("accepted"),
    ).withColumn("rate", F.col("accepted").cast("double") / F.col("decided"))


def channel_transitions(rent_orders: DataFrame) -> DataFrame:
    """Counts of consecutive touch pairs and of the orders having each pair."""
    paths = rent_orders.select(F.col("id").alias("order_id"), touches(F.col("source_path")).alias("t"))
    steps = F.size("t") - 1
    pairs = paths.where(F.size("t") > 1).select(
        "order_id",
        F.explode(F.arrays_zip(F.slice("t", 1, steps).alias("a"), F.slice("t", 2, steps).alias("b"))).alias("p"),
    )
    return pairs.select("order_id", F.col("p.a").alias("from_source"), F.col("p.b").alias("to_source")).groupBy(
        "from_source", "to_source"
    ).agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.countDistinct("order_id").cast("long").alias("orders"),
    )


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def channel_roi_monthly(
    spark: SparkSession, fact: DataFrame, ad_costs: DataFrame,
    first_month: str = ROI_FIRST_MONTH, last_month: str = ROI_LAST_MONTH,
) -> DataFrame:
    """Accepted revenue by last touch against the same channel's costs and visits, per calendar month."""
    months = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")), F.expr("interval 1 month"))).alias("m")
    ).select(month_label(F.col("m")).alias("month"))
    channels = spark.createDataFrame([(c,) for c in SPEND_CHANNELS], "channel string")
    grid = F.broadcast(months).crossJoin(F.broadcast(channels))
    accepted = fact.where((F.col("status") == "accepted") & F.col("last_source").isin(*SPEND_CHANNELS))
    sales = accepted.groupBy(month_label(F.col("order_date")).alias("month"), F.col("last_source").alias("channel")).agg(
        F.countDistinct("order_id").alias("orders"), F.sum("revenue").alias("revenue")
    )
    spend = ad_costs.where(F.col("cost_source").isin(*SPEND_CHANNELS)).groupBy(
        month_label(F.col("cost_date")).alias("month"), F.col("cost_source").alias("channel")
    ).agg(F.sum("costs").alias("costs"), F.sum("visits").alias("visits"))
    cells = grid.join(sales, ["month", "channel"], "left").join(spend, ["month", "channel"], "left").select(
        "month", "channel",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,3)").alias("revenue"),
        F.coalesce("costs", F.lit(0)).cast("decimal(38,2)").alias("costs"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
    )
    return cells.select(
        "*",
        F.when(F.col("costs") != 0, F.col("revenue").cast("double") / F.col("costs").cast("double")).alias("roas"),
        F.when(F.col("orders") != 0, F.col("costs").cast("double") / F.col("orders")).alias("cost_per_order"),
    )


def cohort_retention_matrix(fact: DataFrame) -> DataFrame:
    accepted = fact.where((F.col("status") == "accepted") & F.col("user_id").isNotNull())
    # One row per customer and day before the join, so that no task holds all orders of one customer.
    days = accepted.groupBy("user_id", "order_date").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("revenue").alias("revenue")
    )
    cohorts = days.groupBy("user_id").agg(F.min("order_date").alias("_first"))
    rows = days.join(cohorts, "user_id").select(
        "user_id", "orders", "revenue",
        month_label(F.col("_first")).alias("cohort_month"),
        (_month_index(F.col("order_date")) - _month_index(F.col("_first"))).cast("int").alias("month_offset"),
    )
    cells = rows.groupBy("cohort_month", "month_offset").agg(
        F.countDistinct("user_id").cast("long").alias("active_users"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
    )
    sizes = cohorts.groupBy(month_label(F.col("_first")).alias("cohort_month")).agg(
        F.count(F.lit(1)).cast("long").alias("cohort_size")
    )
    return cells.join(F.broadcast(sizes), "cohort_month")


def customer_lifetime_value(rent_orders: DataFrame, fact: DataFrame) -> DataFrame:
    customers = rent_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum((F.col("status") == "accepted").cast("long")).cast("long").alias("accepted_orders"),
        F.sum((F.col("status") == "rejected").cast("long")).cast("long").alias("rejected_orders"),
    )
    spend = fact.where((F.col("status") == "accepted") & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("revenue").alias("_revenue"),
        F.countDistinct(F.when(F.col("revenue").isNotNull(), F.col("order_id"))).alias("_paid_orders"),
    )
    joined = customers.join(spend, "user_id", "left")
    revenue = F.coalesce("_revenue", F.lit(0)).cast("decimal(38,3)")
    return joined.select(
        "user_id", "first_order_date", "last_order_date", "orders", "accepted_orders", "rejected_orders",
        revenue.alias("revenue"),
        F.when(F.col("_paid_orders") > 0, revenue.cast("double") / F.col("_paid_orders")).alias("avg_order_value"),
    )


def promo_effectiveness(fact: DataFrame) -> DataFrame:
    """Orders, acceptance, revenue and discount per promo code.

    Rows are summed for each order first, where the fact holds them together, so that only
    a row per code leaves a task and none collects order ids to count.
    """
    has_id = F.col("order_id").isNotNull()
    accepted = F.col("status") == "accepted"
    decided = F.col("status").isin("accepted", "rejected")
    per_order = fact.groupBy("order_id", "promocode").agg(
        F.max(accepted & has_id).cast("long").alias("accepted"),
        F.max(decided & has_id).cast("long").alias("decided"),
        F.sum(F.when(accepted, F.col("revenue_raw"))).alias("gross"),
        F.sum(F.when(accepted, F.col("revenue"))).alias("net"),
    )
    per_code = per_order.groupBy("promocode").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted_orders"),
        F.coalesce(F.sum("decided"), F.lit(0)).alias("_decided"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(38,2)").alias("gross"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(38,3)").alias("net"),
    )
    return per_code.select(
        "promocode", "orders", "accepted_orders",
        F.when(F.col("_decided") > 0, F.col("accepted_orders").cast("double") / F.col("_decided")).alias("acceptance_rate"),
        "gross", "net", (F.col("gross") - F.col("net")).cast("decimal(38,3)").alias("discount"),
    )


def category_country_revenue(fact_with_days: DataFrame, category: DataFrame, country: DataFrame) -> DataFrame:
    """Accepted revenue and rented days by category and origin; expects the fact with ``rent_days``."""
    cats = category.select(F.col("id").alias("category_id"), "category_name")
    lands = country.select(F.col("id").alias("country_id"), "country_name", "continent")
    rows = fact_with_days.where((F.col("status") == "accepted") & F.col("item_id").isNotNull())
    joined = rows.join(cats, "category_id", "left").join(lands, "country_id", "left")
    return joined.groupBy(
        F.coalesce("category_name", F.lit("")).alias("category_name"),
        F.coalesce("continent", F.lit("")).alias("continent"),
        F.coalesce("country_name", F.lit("")).alias("country_name"),
    ).agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
        F.coalesce(F.sum("rent_days"), F.lit(0)).cast("long").alias("rent_days"),
    )


def accepted_order_items(staged_orders: DataFrame, staged_lines: DataFrame, key: str) -> DataFrame:
    """Accepted orders with each distinct ``key`` of their lines."""
    orders = staged_orders.where(F.col("status") == "accepted").select(
        F.col("id").alias("order_id"), "order_date", "rent_start", "rent_end", "rent_days"
    )
    pairs = staged_lines.select("order_id", key).distinct()
    return orders.join(pairs, "order_id")


def rental_duration_profile(staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    rows = accepted_order_items(staged_orders, staged_lines, "category_id")
    return rows.groupBy("category_id", "rent_days").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.avg(F.datediff("rent_start", "order_date").cast("double")).alias("avg_lead_days"),
    )


def item_occupancy(staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Accepted rentals out per item and day (rent_start <= day < rent_end)."""
    rows = accepted_order_items(staged_orders, staged_lines, "item_id").where(F.col("rent_end") > F.col("rent_start"))
    days = rows.select("item_id", F.explode(F.sequence("rent_start", F.date_sub("rent_end", 1))).alias("day"))
    return days.groupBy("item_id", "day").agg(F.count(F.lit(1)).cast("long").alias("rentals")).select(
        "item_id", "day", "rentals", (F.col("rentals") > 1).alias("overbooked")
    )


def path_length_performance(rent_orders: DataFrame, fact: DataFrame) -> DataFrame:
    paid = fact.where(F.col("status") == "accepted").groupBy("order_id").agg(F.sum("revenue").alias("_revenue"))
    orders = rent_orders.select(
        F.col("id").alias("order_id"), "status", touch_count(F.col("source_path")).cast("int").alias("touches")
    )
    joined = orders.join(paid, "order_id", "left")
    accepted = F.sum((F.col("status") == "accepted").cast("long"))
    decided = F.sum(F.col("status").isin("accepted", "rejected").cast("long"))
    return joined.groupBy("touches").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        accepted.cast("long").alias("accepted"),
        F.when(decided > 0, accepted.cast("double") / decided).alias("acceptance_rate"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,3)").alias("revenue"),
    )


def linear_attribution(fact: DataFrame) -> DataFrame:
    """Accepted revenue credited equally to every touch of the order's path."""
    per_order = fact.where((F.col("status") == "accepted") & F.col("revenue").isNotNull()).groupBy(
        "order_id", "source_path"
    ).agg(F.sum("revenue").alias("order_revenue"))
    t = touches(F.col("source_path"))
    shares = per_order.select(
        F.explode(t).alias("source"),
        (F.lit(1.0) / F.size(t)).alias("order_share"),
        (F.col("order_revenue").cast("double") / F.size(t)).alias("revenue_share"),
    )
    return shares.groupBy("source").agg(
        F.sum("order_share").alias("credited_orders"), F.sum("revenue_share").alias("credited_revenue")
    )


def top_items_by_month(fact: DataFrame, k: int = TOP_ITEMS) -> DataFrame:
    rows = fact.where((F.col("status") == "accepted") & F.col("item_id").isNotNull() & F.col("revenue").isNotNull())
    cells = rows.groupBy(month_label(F.col("order_date")).alias("month"), "item_id").agg(
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"), F.countDistinct("order_id").cast("long").alias("orders")
    )
    ranked = cells.withColumn(
        "rank", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("item_id"))).cast("int")
    )
    return ranked.where(F.col("rank") <= k).select("month", "rank", "item_id", "revenue", "orders")


def first_orders(rent_orders: DataFrame) -> DataFrame:
    """Per customer, the (order_date, id) of the first order, by grouping."""
    return rent_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("order_date", "id")).alias("_first")
    )


def new_vs_returning_daily(rent_orders: DataFrame) -> DataFrame:
    """Daily orders from first-time and returning customers; guest orders count as new.

    Each customer has one first order, so the day's counts of orders, guests and
    first orders give the split without joining orders to customers.
    """
    guest = F.col("user_id").isNull().cast("long")
    orders = rent_orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(guest).alias("_guests"), F.lit(0).cast("long").alias("_firsts")
    )
    firsts = first_orders(rent_orders).groupBy(F.col("_first.order_date").alias("order_date")).agg(
        F.lit(0).cast("long").alias("_orders"), F.lit(0).cast("long").alias("_guests"), F.count(F.lit(1)).alias("_firsts")
    )
    days = orders.unionByName(firsts).groupBy("order_date").agg(
        *[F.sum(c).alias(c) for c in ("_orders", "_guests", "_firsts")]
    )
    return days.select(
        "order_date",
        (F.col("_guests") + F.col("_firsts")).alias("new_orders"),
        (F.col("_orders") - F.col("_guests") - F.col("_firsts")).alias("returning_orders"),
        F.col("_firsts").alias("new_customers"),
    )


def repeat_purchase_gap(rent_orders: DataFrame) -> DataFrame:
    """Days between each customer's consecutive orders, ordered by (order_date, id).

    Two bounded windows replace one per-customer window: orders of one
    customer on one day are chained inside (user, day); the first order of a
    day links to the last order of the customer's previous order day, found
    on a table with one row per (user, day), so a customer's window holds at
    most one row per calendar day.
    """
    orders = rent_orders.where(F.col("user_id").isNotNull()).select("user_id", F.col("id").alias("order_id"), "order_date")
    same_day = Window.partitionBy("user_id", "order_date").orderBy("order_id")
    chained = orders.withColumn("_prev_same_day", F.lag("order_id").over(same_day))
    days = orders.groupBy("user_id", "order_date").agg(F.max("order_id").alias("_last_of_day"))
    by_day = Window.partitionBy("user_id").orderBy("order_date")
    links = days.select(
        "user_id", "order_date",
        F.lag("_last_of_day").over(by_day).alias("_prev_day_last"),
        F.lag("order_date").over(by_day).alias("_prev_day"),
    )
    joined = chained.join(links, ["user_id", "order_date"])
    prev_id = F.coalesce("_prev_same_day", "_prev_day_last")
    prev_date = F.when(F.col("_prev_same_day").isNotNull(), F.col("order_date")).otherwise(F.col("_prev_day"))
    return joined.where(prev_id.isNotNull()).select(
        "user_id", "order_id", prev_id.alias("prev_order_id"), F.datediff("order_date", prev_date).cast("int").alias("gap_days")
    )


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Accepted revenue with subtotals over year > month > category > last-touch channel.

    An order counts once in each group of each level.  Its rows lie together in the fact, so
    the first one of every group is marked there, and sums of marks replace distinct counts.
    """
    groups = ["year", "month", "category_id", "last_source"]
    rows = fact.where(F.col("status") == "accepted").select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category_id", "last_source",
        "order_id", "revenue",
    )

    def is_first(depth: int) -> F.Column:
        """Whether a row is its order's first in the group of the first ``depth`` columns; all depths share one sort."""
        same = Window.partitionBy("order_id", *groups[:depth]).orderBy(*groups[depth:], "revenue")
        return ((F.row_number().over(same) == 1) & F.col("order_id").isNotNull()).cast("long")

    marked = rows.select("*", *(is_first(depth).alias(f"first_{depth}") for depth in range(5)))
    sums = marked.groupBy(*groups).agg(F.sum("revenue").alias("revenue"), *(F.sum(f"first_{n}").alias(f"first_{n}") for n in range(5)))
    rolled = sums.rollup(*groups).agg(
        F.grouping_id().alias("_gid"),
        *(F.sum(f"first_{n}").alias(f"first_{n}") for n in range(5)),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
    )
    levels = [(15, "total"), (7, "year"), (3, "month"), (1, "category"), (0, "channel")]
    level = F.coalesce(*(F.when(F.col("_gid") == gid, name) for gid, name in levels))
    orders = F.coalesce(*(F.when(F.col("_gid") == gid, F.col(f"first_{n}")) for n, (gid, _) in enumerate(levels)), F.lit(0))
    return rolled.select(
        level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"), "category_id", "last_source",
        orders.alias("orders"), "revenue",
    )


LTV_DAYS = 90


def channel_cohort_ltv(fact: DataFrame, days: int = LTV_DAYS) -> DataFrame:
    """Accepted revenue in each customer's first ``days`` days, per acquisition channel and cohort month.

    A customer's acquisition channel is the last-touch channel of their
    earliest accepted order (lowest order id on that day); the window runs
    from that order's date through ``days`` days later.
    """
    accepted = fact.where((F.col("status") == "accepted") & F.col("user_id").isNotNull())
    # One row per customer and day before the join, so that no task holds all orders of one customer.
    spent = accepted.groupBy("user_id", "order_date").agg(
        F.min(F.struct("order_id", "last_source")).alias("_order"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    firsts = spent.groupBy("user_id").agg(F.min(F.struct("order_date", "_order")).alias("_f")).select(
        "user_id", F.col("_f.order_date").alias("_first_date"), F.col("_f._order.last_source").alias("acquisition_channel")
    )
    early = spent.join(firsts, "user_id").where(F.col("order_date") <= F.date_add(F.col("_first_date"), days))
    return early.groupBy("acquisition_channel", month_label(F.col("_first_date")).alias("cohort_month")).agg(
        F.countDistinct("user_id").cast("long").alias("customers"),
        F.sum("orders").cast("long").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,3)").alias("revenue"),
    ).withColumn("revenue_per_customer", F.col("revenue").cast("double") / F.col("customers"))
