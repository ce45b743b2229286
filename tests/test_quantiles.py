"""The distributed exact median against Spark's median, with forced refinement levels."""

import numpy as np
from pyspark.sql import functions as F

from carbonlens.operators.quantiles import exact_medians


def test_exact_medians_equal_builtin_median(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(v)) for v in rng.normal(400, 5, 4000)]
    rows += [("hot", 400.0)] * 500  # a heavy tie inside the hot group
    rows += [("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", None), ("d", 3.0), ("d", 3.0), ("e", -999999.0), ("e", 1.0), ("e", 2.0), (None, 7.0)]
    rows += [("const", 2.5)] * 300
    df = spark.createDataFrame(rows, "k string, v double").withColumn("w", -F.col("v"))
    got = {r.k: (r.v_median, r.w_median) for r in exact_medians(df, ["k"], ["v", "w"], buckets=8, exact_rows=40).collect()}
    want = {
        r.k: (r.m, r.m2)
        for r in df.where("k is not null").groupBy("k").agg(F.median("v").alias("m"), F.median("w").alias("m2")).collect()
        if r.m is not None
    }
    assert got == want
