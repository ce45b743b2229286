"""Telling certainly unique rows from possible repeats, so that only the latter are shuffled.

A counting Bloom filter records how often each of its places is hit by the
digests: every task counts its own, and the counts are merged. A row with a place that no other hits
is certainly unique. The filter grows with the rows up to a fixed
size. Beyond that, digests are split by hash into ranges, and each range is tested
against a filter of its own, one after the other.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonlens.llm.common import bitmap, in_bitmap, saved

# At 20 places a row, about 1 % of the unique rows are suspected. The largest filter takes 2**27 bits, 16 MB, and serves 6.7 million rows.
PLACES_PER_ROW = 20
LEAST_BITS, MOST_BITS = 10, 27


def _hashes(digest: Column) -> list[Column]:
    return [F.xxhash64(digest), F.xxhash64(digest, F.lit(1))]


def _bits(n: int, most_bits: int) -> int:
    return min(most_bits, max(LEAST_BITS, math.ceil(math.log2(max(1, n * PLACES_PER_ROW)))))


def among(values: DataFrame, value: Column, most_bits: int = MOST_BITS) -> Column:
    """A condition: true for every value in the one column of `values`, a written table, and for few others."""
    bits = _bits(values.count(), most_bits)
    return in_bitmap(bitmap(values.select(F.xxhash64(values.columns[0]).alias("h")), bits), F.xxhash64(value), bits)


def _suspect(rows: DataFrame, bits: int) -> Column:
    """A condition on `digest`: true for every value that occurs twice or more in `rows`."""
    slots = F.array(*(h.bitwiseAND(F.lit((1 << bits) - 1)) for h in _hashes(F.col("digest"))))
    hit_twice = rows.select(F.explode(slots).alias("slot")).groupBy("slot").count().where("count > 1").select("slot")
    counted = bitmap(hit_twice, bits)
    first, second = (in_bitmap(counted, h, bits) for h in _hashes(F.col("digest")))
    return first & second


def mark_repeats(rows: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """`rows`, a written table with a column `digest`, with `suspect`: false only where no other row has the same digest."""
    n = rows.count()
    bits = _bits(n, most_bits)
    ranges = math.ceil(n * PLACES_PER_ROW / (1 << bits))
    if ranges <= 1:
        return rows.withColumn("suspect", _suspect(rows, bits))
    part = F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(ranges)).cast("int")
    # In order within each file, so that reading one range skips the pages of the others.
    split = saved(rows.withColumn("range", part).sortWithinPartitions("range"), "ranges")
    tested = []
    for i in range(ranges):
        own = split.where(F.col("range") == i)
        tested.append(own.withColumn("suspect", _suspect(own, bits)))
    return reduce(DataFrame.unionAll, tested).drop("range")
