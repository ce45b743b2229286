"""Passes from a stream that delivers granules in pieces, against the fact table."""

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carbonlens.plans import facts
from carbonlens.sources.store import TableStore
from carbonlens.streaming import live_passes


def _passes(df):
    return {(r["source_file"], r["target_name"]): (r["first_time"], r["last_time"], r["soundings"], r["sif_median"]) for r in df.collect()}


def test_pieces_in_any_order_give_whole_passes(spark, sf001, scratch):
    rows = facts.build_sif_facts(spark, sf001).groupBy("source_file", "target_name")
    want = _passes(rows.agg(F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"), F.count("*").alias("soundings"), F.median("daily_sif_757nm").alias("sif_median")))
    table = pq.read_table(f"{sf001}/sif_soundings.parquet")
    order = list(range(len(table)))
    random.Random(2).shuffle(order)
    os.makedirs(f"{scratch}/landing")
    store = TableStore(spark, f"{scratch}/store")

    def land_and_run(part, rows):
        pq.write_table(table.take(rows), f"{scratch}/landing/part-{part}.parquet")
        live_passes.run_passes(spark, f"{scratch}/landing", sf001, store, f"{scratch}/checkpoint", max_files_per_trigger=1)
        return _passes(live_passes.current_passes(spark, store))

    third = len(order) // 3
    early = land_and_run(0, order[:third])
    assert early != want and set(early) <= set(want)
    land_and_run(1, order[third:])  # a new query goes on from the checkpoint
    got = land_and_run(2, order[: third // 2])  # rows delivered again
    assert set(got) == set(want) and want
    for key, (first, last, n, median) in want.items():
        assert got[key][:3] == (first, last, n)
        assert median == got[key][3] or abs(median - got[key][3]) < 1e-12
