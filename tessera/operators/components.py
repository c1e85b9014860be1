"""Connected components of a graph given as an edge table.

Alternating stars: the first half of a round links every larger neighbour of a
node to the smallest node in its neighbourhood, the second half does the same
for its smaller neighbours. Both keep components intact and shorten paths, so
that the edges end as one star per component around its smallest node, after
a number of rounds that grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import stage


def _larger_neighbours(links: DataFrame) -> DataFrame:
    sides = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
                    F.struct(F.col("low").alias("node"), F.col("high").alias("other")))
    both = links.select(F.explode(sides).alias("_s")).select("_s.node", "_s.other")
    # Written, so that the join below shuffles both sides itself and can split a hub's rows.
    smallest = stage(both.groupBy("node").agg(F.min("other").alias("_m"))
                     .select("node", F.least("node", "_m").alias("smallest")), "components")
    return (both.join(smallest, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("smallest").alias("low")))


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    smallest = stage(links.groupBy("high").agg(F.min("low").alias("smallest")), "components")
    ends = F.array(F.col("high"), F.col("low"))
    return (links.join(smallest, "high").select(F.explode(ends).alias("high"), F.col("smallest").alias("low"))
            .where(F.col("high") != F.col("low")).distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); component is
    the smallest node reachable. Edges with a NULL end are ignored.

    Each round's edges are written and read back, and the loop ends when a
    round changes nothing.
    """
    edges = stage(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()), "components")
    links = stage(edges.where("src != dst").select(F.greatest("src", "dst").alias("high"),
                                                   F.least("src", "dst").alias("low")).distinct(), "components")
    before = None
    while True:
        content = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if content == before:
            break
        before = content
        links = stage(_smaller_neighbours(stage(_larger_neighbours(links), "components")), "components")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return (nodes.join(links.select(F.col("high").alias("node"), F.col("low").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
