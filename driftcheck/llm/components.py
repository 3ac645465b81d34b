"""Connected components of a large graph with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``node`` and ``component``.

    ``links`` has the columns a and b.  Stars around smaller and smaller
    centres are formed in alternation: first every node hands its larger
    neighbours to its smallest one, then its smaller ones.  The number of
    steps grows with the logarithm of the graph's size.  Every step starts
    from the stored result of the one before.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges, before = stored(edges, "links"), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        centres = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(centres, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        centres = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(centres, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(centres.withColumnRenamed("m", "v")).distinct(), "links")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
