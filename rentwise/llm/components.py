"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the least node of its component.

    Returns ``node`` and ``component``.  In each round a node takes the least
    label among its own, its neighbours' and its label's label, until nothing
    changes.  Rounds grow with the logarithm of the length of a chain.  Each
    round's labels are stored in the shared folder, and only the number of changes
    reaches the driver.
    """
    both = stored(links.union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = both.join(labels, both.b == labels.node).select(both.a.alias("node"), "component")
        far = labels.select("node", F.col("component").alias("via")).join(
            labels.select(F.col("node").alias("via"), "component"), "via"
        )
        own = labels.select("node", "component", F.col("component").alias("was"))
        votes = near.unionByName(far.select("node", "component")).withColumn("was", F.lit(None).cast("long"))
        moved = stored(
            own.unionByName(votes).groupBy("node").agg(F.min("component").alias("component"), F.max("was").alias("was")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component < was").isEmpty():
            return labels
