"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Nodes hang their larger, then their smaller neighbours on the smallest one
    they know, in turns, until each component is a star. The number of rounds
    grows with the logarithm of a component's size, and no round makes more links.
    """
    state = F.struct(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("h"))
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = links.select(state).first()[0]
    while before["n"]:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(smallest, "a")
        smaller = hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = links.select(state).first()[0]
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
