"""Hard negatives against brute force over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jamsight.llm.hard_negatives import mine_hard_negatives

TYPES = "vec_id long, embedding array<float>, label int"


def brute_force(rows, positives=5, negatives=10, low=30, high=90, scale=256):
    usable = [(i, [int(np.floor(np.float64(np.float32(x)) * scale)) for x in v], lab) for i, v, lab in rows
              if None not in (i, v, lab) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, own, label in {r[0]: r for r in usable if r[0] % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, lab == label) for i, v, lab in usable if i != anchor)
        for s, p, _ in [r for r in scored if r[2]][:positives]:
            window = [r for r in scored if not r[2] and low * -s <= 100 * -r[0] <= high * -s][:negatives]
            out += [(anchor, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(window)]
    return sorted(out)


@pytest.mark.parametrize("room", [16 << 20, 400])
def test_negatives_match_brute_force(spark, monkeypatch, room):
    monkeypatch.setattr("jamsight.llm.hard_negatives.ANCHOR_BYTES", room)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 6)) + rng.normal(size=6) * 2
    x[100:300] = x[50]
    labels = rng.integers(0, 4, size=700)
    labels[300:500] = 1
    rows = [(i, v.tolist(), int(lab)) for i, (v, lab) in enumerate(zip(x, labels))]
    rows += [(710, None, 1), (720, [1.0] * 6, None), (None, [1.0] * 6, 1), (730, [float("nan")] + [1.0] * 5, 1),
             (740, [None] + [1.0] * 5, 2), (750, [float("inf")] * 6, 2), (760, [1.0, 2.0], 3), (770, [], 1), (780, [0.0] * 6, 9)]
    table = spark.createDataFrame(rows, TYPES).repartition(5).withColumns({"rank": F.lit("x"), "SCORE": F.lit(1)})
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_repeated_rows_large_numbers_and_empty_tables(spark):
    big = [(i, [float(10 ** 6 * (i % 5 + 1)), 3.0 * i], i % 3) for i in range(40)]
    table = spark.createDataFrame(big, TYPES)
    asks = F.col("vec_id") % 10 == 0
    assert sorted(map(tuple, mine_hard_negatives(table, asks).collect())) == brute_force(big)
    twice = {tuple(r) for r in mine_hard_negatives(table.unionByName(table), asks, negatives=80).collect()}
    assert {r[3] for r in twice} <= set(range(40)) and all(r[0] not in (r[1], r[3]) for r in twice)
    assert mine_hard_negatives(table.limit(0), asks).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
