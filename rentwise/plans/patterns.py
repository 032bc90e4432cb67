"""Items that are rented together, touches that follow one another, and items to recommend."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.attribution import touches
from rentwise.operators.numbering import number_rows
from rentwise.sources.intermediate import stored


def _least(share: float, total: int) -> int:
    """The smallest whole number that is at least ``share`` of ``total``."""
    return math.ceil(Decimal(str(share)) * total)


def rentals(staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """``user_id``, ``item_id`` and the number of ``lines`` on the customer's accepted orders."""
    accepted = staged_orders.where("status = 'accepted' and user_id is not null").select(F.col("id").alias("order_id"), "user_id")
    return accepted.join(staged_lines.select("order_id", "item_id"), "order_id").groupBy("user_id", "item_id").agg(F.count("*").alias("lines"))


def _pairs_held(held: DataFrame, least: int) -> DataFrame:
    """``user_id``, ``first`` and ``last`` for each two items of a customer that at least ``least`` customers have.

    ``held`` has a row for each customer and the ``place`` of an item.  All pairs are only formed
    for the other customers than those with the longest lists.  As these are fewer than
    ``least``, a frequent pair shows among the others too, and is then looked up in the long lists.
    """
    several = held.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > 1)
    longest = stored(several.orderBy(F.desc("items"), "user_id").limit(least // 2).select("user_id"), "longest-baskets")
    others = held.join(F.broadcast(longest), "user_id", "left_anti")
    long_lists = held.join(F.broadcast(longest), "user_id")
    first, last = F.col("place").alias("first"), F.col("place").alias("last")
    formed = others.select("user_id", first).join(others.select("user_id", last), "user_id").where(F.col("first") < F.col("last"))
    counts = formed.groupBy("first", "last").agg(F.count(F.lit(1)).alias("customers"))
    likely = stored(counts.where(F.col("customers") >= least - least // 2), "likely-pairs")
    looked_up = likely.join(long_lists.select("user_id", first), "first").join(long_lists.select("user_id", last), ["user_id", "last"])
    among_long = looked_up.groupBy("first", "last").agg(F.count(F.lit(1)).alias("more"))
    total = F.col("customers") + F.coalesce("more", F.lit(0))
    frequent = stored(likely.join(among_long, ["first", "last"], "left").where(total >= least).select("first", "last"), "frequent-pairs")
    both = formed.unionByName(looked_up.select("user_id", "first", "last"))
    return stored(both.join(frequent, ["first", "last"], "left_semi").select("user_id", "first", "last"), "pairs-held")


def items_rented_together(rented: DataFrame, least_customers: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Sets of two or more items that enough customers have all rented.

    ``customers`` have every item of the set; ``lift`` is how much more often that is than if
    customers chose their items independently.  Sets grow by one item a round, from the most
    rented to the least; a customer's set goes on only with an item that makes a frequent pair with its last.
    """
    rented = stored(rented.select("user_id", "item_id").distinct(), "baskets")
    number = rented.select("user_id").distinct().count()
    least = max(least_customers, _least(least_share, number), 1)
    singles = rented.where("item_id is not null").groupBy("item_id").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)
    singles = stored(number_rows(singles, [F.desc("freq"), F.col("item_id")], "place"), "frequent-items")
    pairs = _pairs_held(rented.join(singles, "item_id").select("user_id", "place"), least)
    held = pairs.select("user_id", F.array("first", "last").alias("places"), "last")
    found = None
    while True:
        sets = stored(held.groupBy("places").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least), "item-sets")
        found = sets if found is None else found.unionByName(sets)
        if sets.isEmpty():
            break
        kept = held.join(sets, "places", "left_semi").withColumnRenamed("last", "first")
        longer = kept.join(pairs, ["user_id", "first"]).select("user_id", F.concat("places", F.array("last")).alias("places"), "last")
        held = stored(longer, "sets-held")
    chance = F.col("single.freq") / number
    items = found.select("places", "freq", F.explode("places").alias("place")).join(singles.alias("single").select("place", "item_id", chance.alias("chance")), "place")
    sets = items.groupBy("places", "freq").agg(F.array_sort(F.collect_list("item_id")).alias("items"), F.product("chance").alias("chance"))
    return sets.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("customers"),
        (F.col("freq") / number / F.col("chance")).alias("lift"),
    )


def frequent_touch_sequences(rent_orders: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sequences of two or more touches that at least ``least_share`` of the orders with a touch contain.

    Patterns grow by one touch a round (PrefixSpan).  A row stands for all orders with the
    same touches left after the pattern's earliest match; only rows of frequent
    patterns go on, so a round handles at most a row for each distinct rest and pattern.
    """
    paths = rent_orders.select(touches(F.col("source_path")).alias("rest"), (F.col("status") == "accepted").cast("long").alias("accepted"))
    sums = [F.sum("orders").alias("orders"), F.sum("accepted").alias("accepted")]
    rows = paths.where(F.size("rest") > 0).groupBy("rest").agg(F.count(F.lit(1)).alias("orders"), F.sum("accepted").alias("accepted"))
    rows = stored(rows.withColumn("pattern", F.array().cast("array<string>")), "touch-rests")
    least = _least(least_share, rows.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0])
    found = rows.groupBy("pattern").agg(*sums).limit(0)
    while True:
        step = rows.select("rest", "orders", "accepted", "pattern", F.explode(F.array_distinct("rest")).alias("touch")).select(
            F.concat("pattern", F.array("touch")).alias("pattern"),
            F.slice("rest", F.array_position("rest", F.col("touch")).cast("int") + 1, F.size("rest")).alias("rest"),
            "orders",
            "accepted",
        )
        step = stored(step.groupBy("pattern", "rest").agg(*sums), "touch-rests")
        frequent = stored(step.groupBy("pattern").agg(*sums).where(F.col("orders") >= max(1, least)), "touch-patterns")
        if frequent.isEmpty():
            break
        found = found.unionByName(frequent)
        rows = step.join(frequent.select("pattern"), "pattern", "left_semi")
    return found.where(F.size("pattern") > 1).select(
        F.array_join("pattern", "/").alias("sequence"), F.size("pattern").alias("touches"), "orders", F.col("accepted").alias("accepted_orders")
    )


def _same_rentals(numbered: DataFrame) -> DataFrame:
    """Each ``user`` with the number of ``items`` and, as ``scored``, the first user who rented the same items as often.

    Lists of rentals are compared by two sums of hashes, so that no list is held whole.
    """
    one, other = (F.sum(F.xxhash64(*pair).cast("decimal(20,0)")) for pair in (("item", "lines"), ("lines", "item")))
    hashes = [one.alias("one"), other.alias("other")]
    lists = stored(numbered.groupBy("user").agg(F.count("*").alias("items"), *hashes), "rental-lists")
    first = lists.groupBy("items", "one", "other").agg(F.min("user").alias("scored"))
    return lists.join(first, ["items", "one", "other"]).select("user", "items", "scored")


def recommend_items(rented: DataFrame, number: int = 5) -> DataFrame:
    """For each customer the ``number`` items new to them that fit their rentals best, by matrix factorisation.

    The model learns from how often every customer rented every item.  As it also
    ranks items that a customer had before, customers are asked for as many more as
    they have rented, in classes of like numbers, and known ones are dropped.

    The model fits customers with the same rentals alike, so one of them is scored for all.
    """
    rented = stored(rented, "rentals")
    users = number_rows(rented.select("user_id").distinct(), [F.col("user_id")], "user")
    items = number_rows(rented.select("item_id").distinct(), [F.col("item_id")], "item")
    numbered = rented.join(users, "user_id").join(items, "item_id")
    numbered = stored(numbered.select(F.col("user").cast("int"), F.col("item").cast("int"), "user_id", "item_id", F.col("lines").cast("float")), "ratings")
    alike = stored(_same_rentals(numbered), "customers-alike")
    size_class = F.ceil(F.log2(F.col("items") + number) / 2).cast("int").alias("size_class")
    had = stored(alike.where("user = scored").select("user", size_class), "customers-by-size")
    classes = sorted(row[0] for row in had.select("size_class").distinct().collect())
    ranked = numbered.select("user_id", F.lit(0).alias("rank"), "item_id", F.lit(0.0).alias("score")).limit(0)
    if not classes:
        return ranked
    model = ALS(
        userCol="user", itemCol="item", ratingCol="lines", implicitPrefs=True, rank=16, alpha=20.0, regParam=0.1, maxIter=10, seed=1
    ).fit(numbered)
    best = None
    for size_class in classes:
        asked = model.recommendForUserSubset(had.where(F.col("size_class") == size_class), 4**size_class)
        rows = asked.select("user", F.inline("recommendations"))
        best = rows if best is None else best.unionByName(rows)
    new = best.join(numbered.select("user", "item"), ["user", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "item"))
    top = new.withColumn("rank", rank).where(F.col("rank") <= number)
    named = top.withColumnRenamed("user", "scored").join(alike, "scored").join(users, "user").join(items, "item")
    return named.select("user_id", "rank", "item_id", F.col("rating").cast("double").alias("score"))
