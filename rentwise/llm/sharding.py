"""Weighted rendezvous hashing of records into shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.numbering import number_within


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that wins ``key``.

    Every shard draws a uniform number u from the hash of (key, shard) and bids
    ``weight / -ln(u)``; the highest bid wins.  A shard so receives keys in
    proportion to its weight, and a bid depends on nothing but the key and the
    shard's own number and weight: appending a shard moves only the keys that it
    wins, removing the last one only the keys it held.  Null keys all share one
    shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def bid(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((weight / -F.log(uniform)).alias("bid"), shard.alias("shard"))

    bids = F.transform(F.array(*[F.lit(float(w)) for w in weights]), bid)
    return F.array_max(bids)["shard"].cast("int")


def shard_records(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id", order: Sequence[str] = ()
) -> DataFrame:
    """Give each record its ``shard`` and a gapless ``slot`` within it.

    Adds ``shard``, ``slot`` and ``grown_shard`` (the shard after one more of the
    mean weight joins).  Repeated keys share a shard and take separate slots,
    ordered by ``key`` and then ``order`` within each input partition; an empty
    input gives an empty result.  Input columns of the three names are replaced.
    """
    grown = [*weights, sum(weights) / len(weights)]
    placed = records.drop("shard", "slot", "grown_shard").withColumns(
        {"shard": rendezvous_shard(F.col(key), weights), "grown_shard": rendezvous_shard(F.col(key), grown)}
    )
    return number_within(placed, ["shard"], [key, *order], "slot")
