"""Which animal goes out on which rental.

An item's animals wait in a queue: whoever comes back first leaves first.  With as
many animals as are ever out at once, say n, the queue is never empty, and the k-th
rental to start takes the animal of the (k - n)-th to end.  Rentals are thus linked to
earlier ones by two global sorts and a join on row numbers, which are unique, so that
no item, however popular, is handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.operators.numbering import number_rows
from rentwise.plans.analytics import accepted_order_items
from rentwise.sources.intermediate import stored


def animals_needed(rentals: DataFrame) -> DataFrame:
    """The most rentals of each item that are out on one date; one that ends on a date isn't out on it."""
    starts = rentals.select("item_id", F.col("rent_start").alias("day"), F.lit(1).alias("change"))
    ends = rentals.select("item_id", F.col("rent_end").alias("day"), F.lit(-1).alias("change"))
    days = starts.unionByName(ends).groupBy("item_id", "day").agg(F.sum("change").alias("change"))
    out = F.sum("change").over(Window.partitionBy("item_id").orderBy("day"))
    return days.select("item_id", out.alias("out")).groupBy("item_id").agg(F.max("out").alias("animals_needed"))


def assign_animals(staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Give each accepted rental (a distinct order and item) an animal, numbered from 1 within the item.

    No animal is out twice on one date, though it may leave on the date it comes
    back, and no item uses more animals than are ever out at once.  Rentals without a
    day between start and end are left out.  The result doesn't depend on row order.
    """
    rentals = accepted_order_items(staged_orders, staged_lines, "item_id").where(F.col("rent_end") > F.col("rent_start"))
    rentals = rentals.select("order_id", "item_id", "rent_start", "rent_end")
    by_start = number_rows(rentals, [F.col(c) for c in ("item_id", "rent_start", "order_id")], "started")
    both = number_rows(by_start, [F.col(c) for c in ("item_id", "rent_end", "order_id")], "ended")

    first = both.groupBy("item_id").agg(F.min("started").alias("first"))
    placed = stored(
        both.join(first.join(animals_needed(both), "item_id"), "item_id").withColumn("place", F.col("started") - F.col("first") + 1),
        "placed-rentals",
    )
    animals = _follow(placed).withColumnRenamed("started", "rental")
    return placed.join(animals, F.col("started") == F.col("rental")).select(
        "order_id", "item_id", "rent_start", "rent_end", "animal", "animals_needed"
    )


def _follow(placed: DataFrame) -> DataFrame:
    """The ``animal`` of each rental by its ``started`` number.

    Every pass doubles how far back a rental looks along its animal's earlier
    rentals.  These lie on different dates, so the passes grow with the logarithm of
    the calendar, not with the rentals.
    """
    new = F.col("place") <= F.col("animals_needed")
    known = placed.where(new).select("started", F.lit(None).cast("long").alias("after"), F.col("place").alias("animal"))
    ended = placed.select("ended", F.col("started").alias("after"))
    waiting = placed.where(~new).select("started", (F.col("started") - F.col("animals_needed")).alias("ended"))
    linked = waiting.join(ended, "ended").select("started", "after", F.lit(None).cast("long").alias("animal"))
    links = stored(known.unionByName(linked), "animal-links")
    while not (waiting := links.where(F.col("animal").isNull())).isEmpty():
        earlier = links.select(F.col("started").alias("_at"), F.col("after").alias("_after"), F.col("animal").alias("_animal"))
        further = waiting.join(earlier, F.col("after") == F.col("_at")).select(
            "started", F.col("_after").alias("after"), F.col("_animal").alias("animal")
        )
        links = stored(links.where(F.col("animal").isNotNull()).unionByName(further), "animal-links")
    return links.select("started", "animal")
