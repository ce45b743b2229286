"""Near copies among vectors against brute force."""

import math
import random

import pytest

from carbonlens.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, n int, part string"


def _links(rows, least=0.93):
    """Number of links and smallest reachable id of each row, by comparing all pairs."""

    def unit(v):
        size = math.sqrt(sum(x * x for x in v)) if v and all(x is not None and math.isfinite(x) for x in v) else 0
        return [x / size for x in v] if size else None

    units = [unit(r[1]) for r in rows]
    group = list(range(len(rows)))
    count = [0] * len(rows)
    for i, a in enumerate(units):
        for j in range(i):
            b = units[j]
            if a and b and len(a) == len(b) and rows[i][2] is not None and rows[i][2] == rows[j][2]:
                if sum(x * y for x, y in zip(a, b)) >= least:
                    count[i], count[j] = count[i] + 1, count[j] + 1
                    group = [group[j] if g == group[i] else g for g in group]
    least_id = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    return {r[0]: (n, least_id[g]) for r, n, g in zip(rows, count, group)}


def _rows():
    rng = random.Random(4)
    noisy = lambda v, s: [x + rng.gauss(0, s) for x in v]
    middles = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    vectors = [noisy(m, s) for m in middles for s in (0.1, 0.2, 0.3, 0.4) for _ in range(12)]
    vectors += [middles[0]] * 30 + [[rng.gauss(0, 1) for _ in range(12)] for _ in range(60)]
    odd = [None, [], [0.0] * 12, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 0.0], [1.0, 0.0, 0.0], [3.0, 0.1]]
    vectors += odd + odd
    rows = [(i, v, rng.choice([1, 1, 2, None]) if v is not middles[0] else 1, 0, "x") for i, v in enumerate(vectors)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block,per_cell", [(4096, 4000), (16, 30)])
def test_links_equal_brute_force(spark, monkeypatch, block, per_cell):
    monkeypatch.setattr(vector_copies, "VECTORS_PER_CELL", per_cell)
    rows = _rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    rounded = [(r["vec_id"], r["embedding"], r["label"]) for r in frame.collect()]
    got = vector_copies.vector_copies(frame, reach=0.38, block=block).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == _links(rounded)
    assert len(got) == len(rows) and all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_one_of_each_group_stays_with_all_columns(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 1, 5, "a"), (2, [1.0, 0.01], 1, 6, "b"), (3, [0.0, 1.0], 1, 7, "c"), (None, [0.3, 0.3], None, 8, "d")], SCHEMA)
    kept = vector_copies.drop_vector_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(r["part"] for r in kept.collect()) == ["a", "c", "d"]
    assert vector_copies.drop_vector_copies(frame.limit(0)).count() == 0


def test_most_pairs_at_the_limit_meet_by_default(spark, monkeypatch):
    """Of pairs at a cosine just above the limit, at least nine in ten are found with many cells."""
    monkeypatch.setattr(vector_copies, "VECTORS_PER_CELL", 100)
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        a = [rng.gauss(0, 1) for _ in range(48)]
        size = math.sqrt(sum(x * x for x in a))
        aside = [rng.gauss(0, 1) for _ in range(48)]
        along = sum(x * y for x, y in zip(a, aside)) / size**2
        aside = [y - along * x for x, y in zip(a, aside)]
        width = math.sqrt(sum(x * x for x in aside))
        rows += [(2 * i, a, 1, 0, ""), (2 * i + 1, [0.935 * x / size + math.sqrt(1 - 0.935**2) * y / width for x, y in zip(a, aside)], 1, 0, "")]
    got = vector_copies.vector_copies(spark.createDataFrame(rows, SCHEMA))
    assert got.where("n_links > 0").count() >= 0.9 * len(rows)
