"""Connected components of a graph held in DataFrames.

Alternates two star contractions: every node first points its larger
neighbours, then its smaller ones, at the smallest node it knows. Each round
is a pre-aggregated minimum and a join, so a hub with very many links never
lands in one task, and the number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.staging import staged


def _contract(links: DataFrame) -> DataFrame:
    """One contraction: neighbours of ``node`` point at its smallest neighbour."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("low", "node").alias("low"))
    moved = links.join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.unionByName(smallest.withColumnRenamed("low", "other")).where("node > other").distinct()


def _contract_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at the smallest node around it."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("low", "node").alias("low"))
    return (links.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable node.

    ``links`` has two columns of longs, in either direction; repeats, self-links
    and NULL ends (which are dropped) are allowed. An empty graph gives no rows.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    now, seen = staged(now.distinct(), "links"), None
    while True:
        flipped = now.select(F.col("other").alias("node"), F.col("node").alias("other"))
        # Larger neighbours first, which needs links in both directions, then smaller ones.
        larger = _contract_larger(now.unionByName(flipped))
        now = staged(_contract(larger), "links")
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == seen:
            return now.select("node", F.col("other").alias("component")).unionByName(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen = mark
