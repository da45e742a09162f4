"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayform.llm.text import staged


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of every linked node's component: ``node, root``.

    ``links`` has two columns of comparable nodes.  Each round links the neighbours of
    every node to the smallest of them, larger ones first (large-star), then smaller ones
    (small-star), until only stars around each component's smallest node are left.  That
    takes a logarithmic number of rounds even for long chains.  No node's links are
    gathered in one place; every round is written out, so that a lost executor
    repeats one round at most.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    edges, last = staged(edges, "components"), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != last and state[0]:
        last = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(moved.union(least).distinct(), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct()
    )
