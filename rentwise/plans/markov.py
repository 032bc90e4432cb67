"""Markov-chain channel attribution by removal effect.

Each order's touches form a path from a start to an end, which is a conversion
for accepted orders.  Spark counts the steps between channels; everything after
that is algebra on tables whose size follows the number of distinct steps.

Removing a channel loses the paths that would have passed through it.  A path
reaches channel c with probability v_c / N_cc, where v_c is the expected number
of visits to c and N_cc the expected number of visits once c is reached; from
there it converts with probability x_c.  So with P the overall conversion
probability

    removal effect of c = v_c * x_c / (N_cc * P)

Since the step probabilities are the observed ones, v_c and P are plain counts.
N, the matrix of expected visits, is the sum of all powers of the step matrix.
It is found by doubling: each pass is one distributed matrix product that
squares the highest power, so a few passes cover paths of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.attribution import touches
from rentwise.sources.warehouse import Warehouse

# Passes go on until no channel has more than this chance of a still longer path.
TOLERANCE = 1e-16


def transitions(rent_orders: DataFrame) -> DataFrame:
    """Counts of steps over all order paths.

    ``from_channel`` is NULL at the start of a path and ``to_channel`` at its end,
    so any text can name a channel; ``converted`` marks the ends of accepted orders.
    """
    edge = F.array(F.lit(None).cast("string"))
    path = touches(F.col("source_path"))
    steps = F.arrays_zip(F.concat(edge, path).alias("a"), F.concat(path, edge).alias("b"))
    pairs = rent_orders.select((F.col("status") == "accepted").alias("_accepted"), F.explode(steps).alias("p"))
    return pairs.groupBy(
        F.col("p.a").alias("from_channel"),
        F.col("p.b").alias("to_channel"),
        (F.col("p.b").isNull() & F.col("_accepted")).alias("converted"),
    ).agg(F.count(F.lit(1)).alias("n"))


def expected_visits(probabilities: DataFrame, wh: Warehouse) -> DataFrame:
    """Expected visits to ``col`` on a path that is at ``row``, from step probabilities (row, col, value)."""
    channels = probabilities.select("row").union(probabilities.select("col")).distinct()
    identity = channels.select(F.lit("sum").alias("part"), "row", F.col("row").alias("col"), F.lit(1.0).alias("value"))
    power = probabilities.select(F.lit("power").alias("part"), "row", "col", "value")
    matrices = identity.unionByName(power)
    while True:
        matrices = wh.read_parts([wh.write_snapshot(matrices, "visit_matrices")])
        total = matrices.where("part = 'sum'")
        power = matrices.where("part = 'power'")
        longer = power.groupBy("row").agg(F.sum("value").alias("p")).agg(F.max("p")).first()[0]
        if longer is None or longer < TOLERANCE:
            return total.select("row", "col", "value")
        left = power.select("row", F.col("col").alias("via"), F.col("value").alias("_w"))
        right = matrices.select("part", F.col("row").alias("via"), "col", "value")
        product = left.join(right, "via").select("part", "row", "col", (F.col("_w") * F.col("value")).alias("value"))
        matrices = product.unionByName(total).groupBy("part", "row", "col").agg(F.sum("value").alias("value"))


def markov_attribution(rent_orders: DataFrame, wh: Warehouse) -> DataFrame:
    """Removal effect and attributed conversions per channel text; ``wh`` holds the steps between passes."""
    steps = wh.read_parts([wh.write_snapshot(transitions(rent_orders), "channel_steps")])
    visits = steps.where(F.col("from_channel").isNotNull()).groupBy(F.col("from_channel").alias("row")).agg(
        F.sum("n").alias("_visits"),
        (F.sum(F.when(F.col("converted"), F.col("n")).otherwise(0)) / F.sum("n")).alias("_converts"),
    )
    inner = steps.where(F.col("from_channel").isNotNull() & F.col("to_channel").isNotNull())
    probabilities = inner.withColumnRenamed("from_channel", "row").join(visits, "row").select(
        "row", F.col("to_channel").alias("col"), (F.col("n") / F.col("_visits")).alias("value")
    )
    expected = expected_visits(probabilities, wh)
    # A channel that only ever stands alone in its path takes no part in the matrix: one visit, then the end.
    through = expected.join(visits.select(F.col("row").alias("col"), "_converts"), "col").groupBy("row").agg(
        F.sum(F.col("value") * F.col("_converts")).alias("_reaches"),
        F.sum(F.when(F.col("row") == F.col("col"), F.col("value"))).alias("_returns"),
    )
    accepted = steps.agg(F.coalesce(F.sum(F.when(F.col("converted"), F.col("n"))), F.lit(0)).alias("_accepted"))
    effects = visits.join(through, "row", "left").crossJoin(F.broadcast(accepted)).select(
        F.col("row").alias("source"),
        "_accepted",
        F.when(
            F.col("_accepted") > 0,
            F.col("_visits") * F.coalesce("_reaches", "_converts") / F.coalesce("_returns", F.lit(1.0)) / F.col("_accepted"),
        ).otherwise(F.lit(0.0)).alias("removal_effect"),
    )
    total = effects.agg(F.sum("removal_effect").alias("_total"))
    return effects.crossJoin(F.broadcast(total)).select(
        "source",
        "removal_effect",
        F.when(F.col("_total") > 0, F.col("_accepted") * F.col("removal_effect") / F.col("_total"))
        .otherwise(F.lit(0.0)).alias("attributed_conversions"),
    )
