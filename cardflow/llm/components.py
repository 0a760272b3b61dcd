"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Labels the nodes of ``edges(a, b)`` (longs) with the smallest node they reach.

    Returns ``(node, component)``, one row per node that has an edge to another node;
    an empty edge table gives an empty result.  Loops, repeated edges and edges in both
    directions are allowed; edges with a null end are ignored.

    Alternates two rewrites until every tree is a star: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The depth of a chain
    halves with each round.  The smallest neighbour is an aggregate, which combines on
    the map side, so a hub costs no task more than others.  Each round is checkpointed,
    so a lost executor costs one round at most.
    """
    current = edges.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    current = current.distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        )).alias("e")).select("e.u", "e.v").where("u <> v")
        current = small.distinct().checkpoint()
        state = current.agg(
            F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(cast(v as decimal(38, 0)))")
        ).first()
        if state == before:
            leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return leaves.union(roots)
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
