"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridesnap.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (a, b): columns node, component.

    Alternates two steps that hang every node's neighbours onto the smallest
    of them: first the larger neighbours, then the smaller ones.  The graph
    becomes one star per component in a few rounds, and no step gathers a
    node's neighbours: a busy node is reduced to its minimum before the
    shuffle, and its join is split by adaptive execution.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "graph")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored, so that the join has a shuffle of its own, which can be split at a busy node.
        least = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                       .select("a", F.least("a", "m").alias("m")), "graph-least")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        links = stored(small, "graph")
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
