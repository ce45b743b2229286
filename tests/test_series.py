"""Per-target summaries and sequence-name lookups against pandas versions."""

import numpy as np
import pandas as pd

from carbonlens.plans import series


def _valid(spark, path, table, product):
    g = spark.read.parquet(f"{path}/granules.parquet").toPandas()
    ok = set(g[(g["product"] == product) & (g["head"].apply(bytes) == b"\x89HDF\r\n\x1a\n")].source_file)
    s = spark.read.parquet(f"{path}/{table}.parquet").toPandas()
    return s[s.source_file.isin(ok)].drop_duplicates(["source_file", "row_index"])


def test_co2_target_medians_match_pandas(spark, odd):
    s = _valid(spark, odd, "co2_soundings", "co2")
    s = s[(s.mode_code == 4) & (s.quality_flag == 0)].copy()
    s["target_name"] = s.target_name.str.strip(" \t\r\n\x0b\x0c")
    s = s.sort_values(["source_file", "row_index"])
    got = series.co2_target_medians(spark, odd).toPandas().set_index("target_name").sort_index()
    g = s.groupby("target_name")
    assert sorted(got.index) == sorted(g.groups)
    np.testing.assert_allclose(got.xco2.astype(float), g.xco2.median().sort_index(), rtol=1e-12, equal_nan=True)
    np.testing.assert_allclose(got.latitude.astype(float), g.latitude.mean().sort_index(), rtol=1e-9, equal_nan=True)
    assert set(got.operation_mode) == {"AM"} and set(got.xco2_quality_flag) == {0}


def test_sequence_names_by_index(spark, odd):
    got = series.sif_named_soundings(spark, odd).toPandas()
    s = _valid(spark, odd, "sif_soundings", "sif")
    s = s[(s.mode_code == 3) & (s.quality_flag == 0)]
    g = spark.read.parquet(f"{odd}/granules.parquet").where("sequence_names is not null").toPandas().drop_duplicates("source_file")
    names = dict(zip(g.source_file, g.sequence_names))

    def lookup(r):
        arr = names.get(r.source_file)
        if arr is None or r.sequence_index < 0 or r.sequence_index >= len(arr):
            return "UNKNOWN"
        return arr[r.sequence_index]

    want = pd.Series([lookup(r) for r in s.itertuples()]).value_counts().sort_index()
    have = got.sequence_name.value_counts().sort_index()
    assert len(got) == len(s)
    pd.testing.assert_series_equal(have, want, check_names=False)
