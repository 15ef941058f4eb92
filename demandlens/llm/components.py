"""Connected components by alternating large-star and small-star passes.

Each pass is a grouped minimum joined back to the edges. The minimum is combined
before the shuffle and written before the join, so that adaptive execution can
split the edges of a node that has very many. Edges are written to the shared
folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.storage import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    least = both.groupBy("node").agg(F.min("neighbour").alias("least"))
    least = stage(least.select("node", F.least("node", "least").alias("low")), "least")
    return both.join(least, "node").where("neighbour > node").select(F.col("neighbour").alias("high"), "low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = stage(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every linked id but the smallest of its component.

    ``links`` holds pairs of ids in its first two columns, in any order.
    Links with a null end and links of an id to itself are ignored;
    repeated links count once. A component is named by its smallest id.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = stage(edges.distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen = state
        edges = stage(_large_star(edges).distinct(), "starred")
        edges = stage(_small_star(edges).distinct(), "links")
