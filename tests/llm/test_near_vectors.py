"""Near-duplicate vectors against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from jamsight.llm.near_vectors import link_recall, near_vector_groups


@pytest.mark.parametrize("graph", [6000, 150])
def test_groups_match_brute_force(spark, monkeypatch, graph):
    monkeypatch.setattr("jamsight.llm.near_vectors.REGION", 300)
    monkeypatch.setattr("jamsight.llm.near_vectors.GRAPH", graph)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 16))
    near = np.concatenate([b + rng.normal(scale=s, size=(k, 16)) for b, k, s in zip(base, [300, 40] + [2] * 150, [.1, .2] + [.15] * 150)])
    x = np.concatenate([base, near, base[:30], base[:20] * 3]).astype(np.float32)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    close = u @ u.T >= 0.95
    root = np.arange(len(x))
    while True:
        after = np.where(close, root[None], len(x)).min(axis=1)
        if (after == root).all():
            break
        root = after
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(10_000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    result = near_vector_groups(table).cache()
    got = {r.vec_id: r for r in result.collect()}
    assert len(got) == len(rows)
    counts = close.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= counts).all() and found.sum() >= 0.99 * counts.sum()
    assert np.mean([got[i].component_id == root[i] for i in range(len(x))]) > 0.99
    assert all(got[10_000 + i][1:] == (0, 10_000 + i, True) for i in range(len(odd)))
    assert link_recall(table.where("vec_id < 10000"), result, every=10) >= 0.97


def test_links_of_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(4)
    group = rng.normal(size=32) + rng.normal(scale=0.15, size=(13_000, 32))
    x = np.concatenate([group, rng.normal(size=(5000, 32))]).astype(np.float32)
    table = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x), pa.list_(pa.float32()))}))
    assert link_recall(table, near_vector_groups(table).cache()) >= 0.99


def test_empty_table(spark):
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
