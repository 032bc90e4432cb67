"""What recent order dates will earn once late orders, late lines and open decisions are in.

A date's accepted revenue grows for weeks after the date.  How it grew on dates that are
old enough gives the share usually known at each age.  A recent date then ends at what is
known now plus the usual missing share of a normal day's revenue, which, unlike scaling up
what is known, also works on the first days, when hardly any order is decided.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.dates import as_date, date_lit, date_spine
from rentwise.functions.money import MONEY, promo_discount

#: Days after which a date's revenue counts as final.
FINAL_AGE = 90
#: Order dates that are projected.
RECENT_DAYS = 60
#: Order dates old enough to be final from which the usual growth is learned.
LEARNED_DAYS = 365


def line_revenue(
    rent_orders: DataFrame, crm_rent: DataFrame, order_lines: DataFrame, line_entries: DataFrame, item_prices: DataFrame
) -> DataFrame:
    """Net ``revenue`` of each order line at its item's price on the day ``entered``.

    Of several prices from one day the one with the highest id holds.  Lines that lack
    a price, an entry time or rental terms earn nothing and are left out.
    """
    by_age = Window.partitionBy("item_id").orderBy("valid_from", "id")
    prices = item_prices.select(
        F.col("item_id").alias("priced_item"), "price_per_day", "valid_from", F.lead("valid_from").over(by_age).alias("valid_to")
    )
    entries = line_entries.select("line_id", F.to_date("entered_at").alias("entered"))
    terms = crm_rent.select("id", F.datediff("rent_end", "rent_start").alias("days"), "promocode")
    orders = rent_orders.select("id", "order_date").join(terms, "id").withColumnRenamed("id", "priced_order")
    holds = (F.col("entered") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("entered") < F.col("valid_to")))
    raw = (F.col("days").cast("decimal(10,0)") * F.col("price_per_day")).cast(MONEY)
    return (
        order_lines.join(entries, F.col("id") == F.col("line_id"))
        .join(prices, (F.col("item_id") == F.col("priced_item")) & holds)
        .join(orders, F.col("order_id") == F.col("priced_order"))
        .select("order_id", "order_date", "entered", promo_discount(raw, F.col("promocode")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )


def revenue_changes(lines: DataFrame, accepted: DataFrame, as_of: str) -> DataFrame:
    """By how much each order date's known revenue changed at each ``age`` in days, as seen at the end of ``as_of``.

    A line counts from the day on which it is entered and its order accepted, until
    the day of a later decision.  ``accepted`` has the times in which orders were accepted.
    """
    since = F.date_sub(date_lit(as_of), FINAL_AGE + LEARNED_DAYS - 1)
    periods = accepted.select(
        F.col("order_id").alias("accepted_order"), F.to_date("valid_from").alias("begin"), F.to_date("valid_to").alias("end")
    )
    counted = lines.where(F.col("order_date").between(since, date_lit(as_of))).join(
        periods, F.col("order_id") == F.col("accepted_order")
    )
    counted = counted.withColumn("begin", F.greatest("begin", "entered"))
    counted = counted.where(F.col("end").isNull() | (F.col("end") > F.col("begin")))
    gained = counted.select("order_date", F.col("begin").alias("day"), "revenue")
    lost = counted.where(F.col("end").isNotNull()).select("order_date", F.col("end").alias("day"), (-F.col("revenue")).alias("revenue"))
    age = F.greatest(F.datediff("day", "order_date"), F.lit(0)).alias("age")
    seen = gained.unionByName(lost).where(F.col("day") <= date_lit(as_of))
    return seen.groupBy("order_date", age).agg(F.sum("revenue").cast("decimal(38,3)").alias("change"))


def project_final_revenue(changes: DataFrame, as_of: str) -> DataFrame:
    """``known_revenue`` and the expected ``final_revenue`` of each of the last ``RECENT_DAYS`` order dates.

    Without any final date to learn from, what is known is taken as final.
    """
    spark, today = changes.sparkSession, as_date(as_of)
    final = changes.where((F.col("order_date") <= F.date_sub(date_lit(as_of), FINAL_AGE)) & (F.col("age") <= FINAL_AGE))
    grown = final.groupBy("age").agg(F.sum(F.col("change").cast("double")).alias("grown"))
    ages = spark.range(FINAL_AGE + 1).select(F.col("id").cast("int").alias("age")).join(grown, "age", "left").na.fill(0.0)
    known_by_age = F.sum("grown").over(Window.orderBy("age")) / F.nullif(F.sum("grown").over(Window.partitionBy()), F.lit(0.0))
    shares = ages.select("age", F.coalesce(known_by_age, F.lit(1.0)).alias("share"))

    known = changes.groupBy("order_date").agg(F.sum("change").cast("decimal(38,3)").alias("known_revenue"))
    recent = date_spine(spark, today - dt.timedelta(days=RECENT_DAYS - 1), today, "order_date").join(known, "order_date", "left")
    recent = recent.na.fill({"known_revenue": 0}).withColumn("age", F.datediff(date_lit(as_of), "order_date")).join(shares, "age")
    known_now, everything = F.col("known_revenue").cast("double"), Window.partitionBy()
    normal_day = F.sum(known_now).over(everything) / F.nullif(F.sum("share").over(everything), F.lit(0.0))
    missing = F.coalesce((1 - F.col("share")) * normal_day, F.lit(0.0))
    return recent.select("order_date", "known_revenue", (known_now + missing).alias("final_revenue"))
