"""Exact medians that stay distributed when one group holds a large share of the rows.

Spark's `median` merges all values of a group in one task. Here each group's
two middle ranks are located by narrowing a value range: a histogram of
`buckets` equal-width bins over the current range is counted with map-side
partial aggregation (so a hot group is pre-aggregated on every executor),
the bin holding the wanted rank becomes the next range, and once a range
holds at most `exact_rows` values (or a single distinct value) the rank is
read off by sorting just those rows. The result is the mean of the middle
pair, exactly as `median` defines it.

The per-group target tables are small (two rows per group); they carry no
broadcast hint, and adaptive execution broadcasts them after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlens.operators.broadcast import cut_lineage, stored

_V, _C = "_v", "_col"


def _long(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])
    return (
        df.select(*keys, F.explode(pairs).alias("_kv"))
        .select(*keys, F.col("_kv.c").alias(_C), F.col("_kv.v").alias(_V))
        .where(F.col(_V).isNotNull() & ~F.isnan(_V))
    )


def exact_medians(
    df: DataFrame, keys: list[str], cols: list[str], buckets: int = 4096, exact_rows: int = 1_000_000, max_levels: int = 12
) -> DataFrame:
    """Per group (non-null keys): `<col>_median` for every col.

    Groups without any non-null value are absent; join the result onto the
    group's other aggregates to keep them (with null medians).
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    # The narrow (key, column, value) rows are read by every level; write them once.
    long = stored(_long(keyed, keys, cols))
    g = [*keys, _C]
    stats = long.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.min(_V).alias("lo"), F.max(_V).alias("hi"))
    # Two targets per group: ranks floor((n-1)/2) and floor(n/2), 0-based.
    targets = stats.select(
        *g,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("which"), F.floor((F.col("n") - 1) / 2).cast("long").alias("r")),
                F.struct(F.lit(2).alias("which"), F.floor(F.col("n") / 2).cast("long").alias("r")),
            )
        ).alias("_t"),
        "lo",
        "hi",
        F.col("n").alias("cnt"),
    ).select(*g, "_t.which", "_t.r", "lo", "hi", "cnt")
    targets = cut_lineage(targets)
    found: list[DataFrame] = []
    tk = [*g, "which"]
    for _ in range(max_levels):
        single = F.col("lo") == F.col("hi")
        small = ~single & (F.col("cnt") <= exact_rows)
        found.append(targets.where(single).select(*tk, F.col("lo").alias("value")))
        found.append(_select(long, targets.where(small), g, tk))
        open_ = targets.where(~single & ~small)
        if open_.isEmpty():
            break
        rows = long.join(open_, g).where(F.col(_V).between(F.col("lo"), F.col("hi")))
        width = F.col("hi") - F.col("lo")
        b = F.least(F.floor((F.col(_V) - F.col("lo")) / width * buckets).cast("long"), F.lit(buckets - 1))
        h = rows.withColumn("_b", b).groupBy(*tk, "r", "_b").agg(
            F.count(F.lit(1)).alias("c"), F.min(_V).alias("blo"), F.max(_V).alias("bhi")
        )
        w = Window.partitionBy(*tk).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        h = h.withColumn("_before", F.sum("c").over(w) - F.col("c"))
        nxt = h.where((F.col("r") >= F.col("_before")) & (F.col("r") < F.col("_before") + F.col("c"))).select(
            *tk, (F.col("r") - F.col("_before")).alias("r"), F.col("blo").alias("lo"), F.col("bhi").alias("hi"), F.col("c").alias("cnt")
        )
        targets = cut_lineage(nxt)
    else:
        raise RuntimeError("median refinement did not converge")
    vals = found[0]
    for f in found[1:]:
        vals = vals.unionByName(f)
    med = vals.groupBy(*g).agg(F.avg("value").alias("m"))
    out = med.groupBy(*keys).agg(*[F.max(F.when(F.col(_C) == c, F.col("m"))).alias(f"{c}_median") for c in cols])
    return out


def _select(long: DataFrame, ready: DataFrame, g: list[str], tk: list[str]) -> DataFrame:
    """Value at rank r inside each ready range: at most `exact_rows` rows per target are ranked."""
    rows = long.join(ready, g).where(F.col(_V).between(F.col("lo"), F.col("hi")))
    w = Window.partitionBy(*tk).orderBy(_V)
    ranked = rows.withColumn("_rn", F.row_number().over(w) - 1)
    return ranked.where(F.col("_rn") == F.col("r")).select(*tk, F.col(_V).alias("value"))
