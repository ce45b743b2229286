"""Successive ingest runs, compaction of the grown table, and downloads from recorded replies."""

import os
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from carbonlens.plans import archive_runs, facts
from carbonlens.sources import fetch
from carbonlens.sources.store import TableStore
from carbonlens.sources.tables import Archive

SIGNATURE = b"\x89HDF\r\n\x1a\n"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _runs_by_hand(root, rows_in_site):
    g = pd.read_parquet(f"{root}/granules.parquet")
    g = g[g["product"] == "co2"]
    held = set(pd.read_parquet(f"{root}/co2_soundings.parquet", columns=["source_file"]).source_file)
    landed = g.landed_at.dt.tz_localize(None) if g.landed_at.dt.tz is None else g.landed_at.dt.tz_convert("UTC").dt.tz_localize(None)
    settled, out = set(), Counter()
    for instant in archive_runs.RUN_INSTANTS:
        seen = g[landed < pd.Timestamp(instant)]
        valid = set(seen[seen["head"].map(bytes) == SIGNATURE].source_file)
        for f in set(seen.source_file) - settled:
            status = "invalid" if f not in valid else "loaded" if f in held else "empty"
            out[(instant, f, status, rows_in_site.get(f, 0) if status == "loaded" else 0)] += 1
        settled |= valid
    return out


def test_runs_take_up_new_and_failed_files_only(spark, sf001, odd):
    for root in (sf001, odd):
        want = _runs_by_hand(root, {r[0]: r[1] for r in facts.build_co2_facts(spark, root).groupBy("source_file").count().collect()})
        got = archive_runs.ingest_runs(spark, root).withColumn("run_at", F.date_format("run_at", "yyyy-MM-dd HH:mm:ss"))
        assert _bag(got) == want


def test_restarted_run_neither_loses_nor_repeats_rows(spark, sf001, scratch):
    a, store = Archive(spark, sf001), TableStore(spark, f"{scratch}/store")
    last = archive_runs.RUN_INSTANTS[-1]
    # As if a run had stopped after storing some files, before its log was written.
    some = a.granules.where("head is not null").select("source_file").distinct().orderBy("source_file").limit(20)
    store.append(archive_runs.FACTS, facts.co2_facts(a, files=some))
    archive_runs.ingest_run(a, store, last)
    want = _bag(facts.build_co2_facts(spark, sf001))
    assert _bag(store.read(archive_runs.FACTS)) == want
    archive_runs.ingest_run(a, store, last)
    assert _bag(store.read(archive_runs.FACTS)) == want
    again = store.read(archive_runs.RUN_LOG).groupBy("source_file", "status").count().where("count > 1")
    assert {r.status for r in again.collect()} <= {"invalid"}


def test_compaction_changes_files_but_no_row(spark, sf001, scratch):
    store = TableStore(spark, f"{scratch}/store")
    rows = facts.build_co2_facts(spark, sf001)
    for _ in range(2):  # every row twice, and some without a time
        store.append("t", rows.repartition(4).withColumn("datetime", F.when(F.col("population") % 2 == 0, F.col("datetime"))))
    want = store.read("t")
    types, want, years = want.dtypes, _bag(want), _bag(want.groupBy(F.year("datetime")).count())
    per_file = 30
    report = store.compact("t", per_file).collect()
    assert Counter((r.year, r.rows) for r in report) == years and None in {r.year for r in report}
    assert all(r.files_after <= 1 + r.rows // per_file for r in report)
    assert sum(r.files_after for r in report) < sum(r.files_before for r in report)
    assert _bag(store.read("t")) == want and store.read("t").dtypes == types
    assert len([d for d in os.listdir(f"{scratch}/store/t") if d.startswith("run=")]) == 1
    assert {r.rows for r in store.compact("t", per_file).collect()} == {r.rows for r in report}
    assert _bag(store.read("t")) == want
    assert store.compact("none", 5).count() == 0


def test_download_from_recorded_replies(spark, scratch):
    # Made-up replies: late success, always an error, no connection, none at all, and a success after too many tries.
    replies = [("u/late.nc4", 2, 200, b"x"), ("u/late.nc4", 1, 503, b""), ("u/late.nc4", 3, 404, b"later"), ("u/bad.nc4", 1, 404, None)]
    replies += [("u/bad.nc4", 2, 404, None), ("u/bad.nc4", 3, None, None), ("u/slow.nc4", 4, 200, b"y"), ("u/unlisted.nc4", 1, 200, b"z")]
    replies = spark.createDataFrame(replies, "url string, attempt long, status int, body binary")
    urls = spark.createDataFrame([("u/late.nc4",), ("u/bad.nc4",), ("u/slow.nc4",), ("u/none.nc4",)], "url string")
    got = {r.url: (r.status, r.attempts, r.bytes) for r in fetch.fetch_recorded(urls, replies, f"{scratch}/landed").collect()}
    assert got == {"u/late.nc4": (200, 2, 1), "u/bad.nc4": (None, 3, 0), "u/slow.nc4": (None, 3, 0), "u/none.nc4": (None, 3, 0)}
    assert os.listdir(f"{scratch}/landed") == ["late.nc4"]
