"""Groups of linked items, and of grid cells that touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlens.operators.broadcast import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """`item` and `first`, the smallest item that links lead to, for every linked item but the first ones.

    `links` has two long columns, `item` and `first`, in any order. Every round ties
    the neighbours of each item to the smallest one among them, so a chain
    gets shorter by a factor each time instead of by one link.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("item"), F.least(a, b).alias("first"))
    links = cut_lineage(links.where("item <> first").select(pair("item", "first").alias("p")).select("p.*").distinct())
    before = None
    while (now := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("item", "first"))).first())) != before:
        before = now
        # Larger neighbours of an item go to the smallest of all its neighbours and itself.
        both = links.select("item", F.col("first").alias("other")).unionByName(links.select(F.col("first").alias("item"), F.col("item").alias("other")))
        least = both.groupBy("item").agg(F.least(F.min("other"), F.col("item")).alias("first"))
        links = both.where("other > item").join(least, "item").select(F.col("other").alias("item"), "first").distinct()
        # Then an item and its smaller neighbours go to the smallest of these.
        least = links.groupBy("item").agg(F.min("first").alias("least"))
        smaller = links.join(least, "item").where("first > least").select(F.col("first").alias("item"), F.col("least").alias("first"))
        links = cut_lineage(smaller.unionByName(least.select("item", F.col("least").alias("first"))).distinct())
    return links


def touching_cells(cells: DataFrame, columns: int) -> DataFrame:
    """`cell` and `first`, the smallest cell of its group, for all cells of a grid around the globe.

    Cells are numbered row by row, `columns` to a row. They touch at an edge or a corner,
    and the last column touches the first.
    """
    cells = cells.select("cell")
    column = F.col("cell") % columns
    start = F.col("cell") - column
    beside = lambda up, right: start + up * columns + (column + right + columns) % columns
    near = F.explode(F.array(beside(0, 1), beside(1, -1), beside(1, 0), beside(1, 1)))
    links = cells.select(F.col("cell").alias("item"), near.alias("first")).join(cells.select(F.col("cell").alias("first")), "first", "left_semi")
    groups = linked_groups(links).withColumnRenamed("item", "cell")
    return cells.join(groups, "cell", "left").select("cell", F.coalesce("first", "cell").alias("first"))
