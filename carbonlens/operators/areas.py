"""Areas of polygons and of what two polygons share, as relational steps.

The plane is cut into horizontal strips at every vertex and every crossing of
two edges. Within a strip no edges cross, so the width of any region changes
linearly over it, and its width halfway up times the strip's height is its
exact area. Holes, several parts and self-crossing rings need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shared_areas(edges: DataFrame, key: str) -> DataFrame:
    """Per `key`: `old_area`, `new_area` and `shared_area` of its two shapes; keys without any area are absent.

    `edges` has one row per edge: the key, `old` (whether it belongs to the old
    shape or the new one), x1, y1, x2 and y2. A point lies in a shape if it is
    inside an odd number of its rings.
    """
    upward = F.when(F.col("y1") < F.col("y2"), F.struct("x1", "y1", "x2", "y2")).otherwise(
        F.struct(F.col("x2").alias("x1"), F.col("y2").alias("y1"), F.col("x1").alias("x2"), F.col("y1").alias("y2"))
    )
    edges = edges.where("y1 <> y2").select(key, "old", upward.alias("e")).select(key, "old", "e.*")
    edges = edges.withColumn("lean", (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))

    at_zero = lambda e: F.col(f"{e}.x1") - F.col(f"{e}.lean") * F.col(f"{e}.y1")
    low, high = F.greatest("a.y1", "b.y1"), F.least("a.y2", "b.y2")
    beside = (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.lean") < F.col("b.lean")) & (low < high)
    pairs = edges.alias("a").join(edges.alias("b"), beside)
    # The planner may test this before the join has left parallel edges out.
    crossing = F.try_divide(at_zero("a") - at_zero("b"), F.col("b.lean") - F.col("a.lean"))
    crossings = pairs.where((crossing > low) & (crossing < high)).select(f"a.{key}", crossing.alias("low"))
    levels = edges.select(key, F.explode(F.array("y1", "y2")).alias("low")).unionByName(crossings).distinct()
    strips = levels.withColumn("high", F.lead("low").over(Window.partitionBy(key).orderBy("low"))).where("high is not null")

    within = strips.join(edges, key).where("y1 <= low and y2 >= high")
    halfway = F.col("x1") + F.col("lean") * ((F.col("low") + F.col("high")) / 2 - F.col("y1"))
    across = Window.partitionBy(key, "low").orderBy("x")
    odd = lambda side: F.count_if(side).over(across.rowsBetween(Window.unboundedPreceding, 0)) % 2 == 1
    pieces = within.select(key, "old", "low", "high", halfway.alias("x")).select(
        key,
        ((F.lead("x").over(across) - F.col("x")) * (F.col("high") - F.col("low"))).alias("area"),
        odd(F.col("old")).alias("in_old"),
        odd(~F.col("old")).alias("in_new"),
    )
    area = lambda inside, name: F.coalesce(F.sum(F.when(inside, F.col("area"))), F.lit(0.0)).alias(name)
    old, new = F.col("in_old"), F.col("in_new")
    return pieces.groupBy(key).agg(area(old, "old_area"), area(new, "new_area"), area(old & new, "shared_area"))
