"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every node of ``edges`` (columns ``a`` and ``b``, any
    order, repeats and loops allowed) that has a link to another node and is not itself the
    smallest of its component. ``component`` is the smallest node reachable.

    Each step links nodes to the smallest neighbour they know, so the edges become stars after a
    number of steps that grows with the logarithm of the longest path. A node with very many
    edges is aggregated before the shuffle. The aggregates are stored before they are joined, since
    the planner splits a skewed key only where both sides come straight from a shuffle.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "component-edges")
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "component-lows")
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "component-edges")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "component-lows")
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
                 .select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct())
        edges = stored(small, "component-edges")
        after = _fingerprint(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
