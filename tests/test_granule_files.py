"""Granule files: reading, converting, comparing and exporting them, and listing and triage of the archive."""

import os
import struct

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carbonlens.plans import granule_tables, places
from carbonlens.sources import granules, hdf5, hdf5_file
from carbonlens.sources.hdf5 import Variable
from carbonlens.sources.store import store_for


def _hdf5(arrays):
    """A small HDF5 file of one group per path prefix, made up for the test: every array in one piece."""
    out = bytearray(96)

    def put(data):
        at = len(out)
        out.extend(data + bytes(-len(data) % 8))
        return at

    def message(kind, body):
        body += bytes(-len(body) % 8)
        return struct.pack("<HHI", kind, len(body), 0) + body

    def header(*messages):
        body = b"".join(messages)
        return put(struct.pack("<BxHIIxxxx", 1, len(messages), 1, len(body)) + body)

    def array(a):
        kind, bits = {"f": (0x11, 0), "i": (0x10, 8), "S": (0x13, 0)}[a.dtype.kind]
        space = struct.pack("<BBBxxxxxQ", 1, 1, 0, len(a))
        layout = struct.pack("<BBQQ", 3, 1, put(a.tobytes()), a.nbytes)
        return header(message(1, space), message(3, struct.pack("<BBBBI", kind, bits | (a.dtype.byteorder == ">"), 0, 0, a.dtype.itemsize) + bytes(12)), message(8, layout))

    def group(tree):
        children = [(name, group(x) if isinstance(x, dict) else array(x)) for name, x in sorted(tree.items())]
        names, places = b"", []
        for name, _ in children:
            places.append(len(names))
            names += name.encode() + b"\0"
        heap = put(b"HEAP" + bytes(4) + struct.pack("<QQQ", len(names), 0, put(names)))
        links = b"".join(struct.pack("<QQ24x", place, at) for place, (_, at) in zip(places, children))
        node = put(b"SNOD" + struct.pack("<BxH", 1, len(children)) + links)
        root = put(b"TREE" + struct.pack("<BBHQQQQQ", 0, 0, 1, 0, 0, 0, node, 0))
        return header(message(17, struct.pack("<QQ", root, heap)))

    tree = {}
    for path, a in arrays.items():
        *groups, name = path.split("/")
        at = tree
        for g in groups:
            at = at.setdefault(g, {})
        at[name] = a
    root = group(tree)
    out[:8] = hdf5_file.SIGNATURE
    out[40:48], out[64:72] = struct.pack("<Q", len(out)), struct.pack("<Q", root)
    return bytes(out)


def test_files_give_rows_or_the_reason(spark, scratch):
    whole = _hdf5(
        {
            "Daily/value": np.array([1.5, np.nan, -999999], ">f4"),
            "flag": np.array([0, 1, 0], "i1"),
            "A/B/index": np.array([1, -1, 0], "i4"),
            "A/names": np.array(["é ".encode(), b"b"]),
        }
    )
    files = {"whole.nc4": whole, "short.nc4": whole[:-9], "page.nc4": b"<html>", "sparse.nc4": _hdf5({"flag": np.array([7], "<i8")})}
    for name, data in files.items():
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(data)
    wanted = {"value": Variable("Daily/value"), "flag": Variable("flag", "int"), "label": Variable("A/B/index", "string", names="A/names")}
    files = hdf5.folder(spark, scratch).unionByName(spark.createDataFrame([("none.nc4", bytearray())], "source_file string, payload binary"))
    rows = hdf5.scan(files, wanted, chunk_rows=2).collect()
    good = {(r.source_file, r.row_index): (r.value, r.flag, r.label) for r in rows if r.problem is None}
    assert good == {
        ("whole.nc4", 0): (1.5, 0, "b"),
        ("whole.nc4", 1): (None, 1, "UNKNOWN"),
        ("whole.nc4", 2): (-999999, 0, "é "),
        ("sparse.nc4", 0): (None, 7, None),
    }
    assert {r.source_file: r.problem.split(":")[0] for r in rows if r.problem} == {"short.nc4": "cut off", "page.nc4": "web page", "none.nc4": "empty"}


def _python_rows(data_dir, product, columns):
    """The soundings of all readable files, read array by array."""
    for f in pq.read_table(f"{data_dir}/archive_files.parquet").to_pylist():
        try:
            arrays = hdf5_file.datasets(f["payload"]) if f["product"] == product else {}
        except hdf5_file.UnreadableFile:
            continue
        if arrays:
            yield f["source_file"], [arrays[c].read().tolist() if c in arrays else None for c in columns]


def test_archive_soundings_match_the_current_edition(spark, sf01):
    """Most archived soundings are in the current edition too, at the same place and time."""
    old = granule_tables.read_granule_files(spark, sf01)
    new = spark.read.parquet(f"{sf01}/co2_soundings.parquet").select("sounding_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    both = old.where("product = 'co2'").join(new.distinct(), "sounding_id")
    assert both.count() > 0.9 * old.where("product = 'co2'").count()
    assert both.where("abs(latitude - lat) > 1e-4 or abs(longitude - lon) > 1e-4").count() == 0
    want = sum(len(a[0]) for p, c in (("co2", "xco2"), ("sif", "Daily_SIF_757nm")) for _, a in _python_rows(sf01, p, [c]))
    assert old.count() == want
    bad = store_for(spark, sf01).read(granule_tables.UNREADABLE)
    assert bad.where("reason is null").count() == 0 and bad.count() > 0


def test_conversion_keeps_every_value(spark, sf01):
    got = {(r["product"], r["path"]): r for r in granule_tables.convert_archive(spark, sf01).collect()}
    for path in ("Retrieval/xco2_uncertainty", "xco2_uncertainty", "xco2", "sounding_id"):
        values = [a for _, (a,) in _python_rows(sf01, "co2", [path]) if a is not None]
        there = [v for a in values for v in a if v == v and v != -999999]
        r = got["co2", path]
        assert (r["files"], r["values"], r["missing"]) == (len(values), sum(map(len, values)), sum(map(len, values)) - len(there))
        assert (r["smallest"], r["largest"]) == (min(there), max(there))
    names = [a for _, (a,) in _python_rows(sf01, "sif", ["Sequences/SequencesName"])]
    assert got["sif", "Sequences/SequencesName"]["values"] == sum(map(len, names))
    table = store_for(spark, sf01, "converted").read("co2_archive")
    assert table.count() == got["co2", "xco2"]["values"]
    chosen = granule_tables.extract_variables(spark, sf01, ("uncertainty", "nothing"))
    assert chosen.columns == ["source_file", "row_index", "Retrieval_xco2_uncertainty", "xco2_uncertainty"]
    assert chosen.where("(Retrieval_xco2_uncertainty is null) = (xco2_uncertainty is null)").count() == 0


def test_edition_shift_equals_plain_pairs(spark, sf01):
    got = {r["target_id"]: r for r in granule_tables.edition_shift(spark, sf01).collect()}
    columns = ["sounding_id", "xco2", "xco2_quality_flag"]
    old = pd.concat(pd.DataFrame(dict(zip(["id", "old", "old_flag"], a))) for _, a in _python_rows(sf01, "co2", columns))
    inside = places.within_site(spark, sf01, catalog="2026-04").select("source_file", "row_index", "target_id").distinct().toPandas()
    new = pq.read_table(f"{sf01}/co2_soundings.parquet").to_pandas().drop_duplicates(["source_file", "row_index"])
    new = new.drop_duplicates("sounding_id", keep=False).merge(inside, on=["source_file", "row_index"])
    pairs = old.drop_duplicates("id", keep=False).merge(new, left_on="id", right_on="sounding_id")
    pairs = pairs[pairs.old.notna() & pairs.xco2.notna() & (pairs.old != -999999) & (pairs.xco2 != -999999)]
    assert set(got) == set(pairs.target_id)
    for site, p in pairs.groupby("target_id"):
        both = p[(p.old_flag == 0) & (p.quality_flag == 0)]
        r = got[site]
        assert (r["pairs"], r["good_both"]) == (len(p), len(both))
        assert r["lost"] == ((p.old_flag == 0) & (p.quality_flag != 0)).sum()
        assert (r["shift_median"] is None) == (len(both) == 0)
        if len(both) > 1:
            assert abs(r["shift_median"] - (both.xco2 - both.old).median()) < 1e-9
            assert abs(r["shift_std"] - (both.xco2 - both.old).std()) < 1e-9


def test_manifest_from_listing_lines(spark):
    # A made-up listing page: relative, absolute and parent links, side files, repeats.
    html = "\n".join(
        [
            '<tr><td><a href="../">Parent</a></td></tr>',
            '<tr><td><a href="sat3_LtCO2_190806_B1_1s.nc4">x</a></td></tr>',
            '<tr><td><a href="sat3_LtCO2_190806_B1_1s.nc4">x</a></td></tr>',
            '<tr><td><a href="sat3_LtCO2_190806_B1_1s.nc4.xml">x</a></td></tr>',
            '<tr><td><a href="https://other.example.org/a/LtCO2.11r/2020/sat3_LtCO2_200101_B2_2s.nc4">y</a> <a href="z.nc4">z</a></td></tr>',
            '<tr><td><a href="README.txt">r</a></td></tr>',
        ]
    )
    pages = spark.createDataFrame([("https://h.example.net/sat3/LtCO2.11r/2019/?page=1", html)], "url string, html string")
    got = {r.url: r for r in granules.manifest(pages).collect()}
    assert set(got) == {
        "https://h.example.net/sat3/LtCO2.11r/2019/sat3_LtCO2_190806_B1_1s.nc4",
        "https://other.example.org/a/LtCO2.11r/2020/sat3_LtCO2_200101_B2_2s.nc4",
    }
    r = got["https://h.example.net/sat3/LtCO2.11r/2019/sat3_LtCO2_190806_B1_1s.nc4"]
    assert (r.source_file, r.year, r.product) == ("sat3_LtCO2_190806_B1_1s.nc4", 2019, "LtCO2.11r")


def test_validate_granules_kinds(spark, sf01):
    v = granules.validate_granules(spark, sf01)
    g = spark.read.parquet(f"{sf01}/granules.parquet")
    assert v.count() == g.count()
    kinds = {r.kind for r in v.select("kind").distinct().collect()}
    assert kinds <= {"hdf5", "html", "invalid"} and "hdf5" in kinds
    heads = {bytes(r.head): r.kind for r in g.join(v, ["source_file", "landed_at", "size_bytes"]).select("head", "kind").collect()}
    for head, kind in heads.items():
        want = "hdf5" if head == b"\x89HDF\r\n\x1a\n" else ("html" if head.startswith((b"<!DOCTYP", b"<html")) else "invalid")
        assert kind == want
