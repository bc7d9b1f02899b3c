"""Seeds of the level model against an exhaustive split."""

import numpy as np
import pytest

from jamsight.operators.grouped_kmeans import best_split, grouped_seeds
from jamsight.operators.training import kmeans_from_split


def exhaustive(values):
    values = np.sort(values).astype(np.longdouble)
    s, q = (np.concatenate(([0.0], np.cumsum(c))) for c in (values, values ** 2))

    def cost(i, j):
        return q[j] - q[i] - (s[j] - s[i]) ** 2 / (j - i)

    return min(cost(0, i) + np.min([cost(i, j) + cost(j, len(values)) for j in range(i + 1, len(values))])
               for i in range(1, len(values) - 1))


def cost_of(values, centres):
    return (np.abs(values[:, None] - np.array(centres)) ** 2).min(axis=1).sum()


CASES = {
    "even": np.linspace(0, 1, 300),
    "two far outliers": np.concatenate([np.random.default_rng(1).normal(size=300), [1e7, 2e7]]),
    "outliers at two scales": np.concatenate([np.random.default_rng(2).uniform(size=250), [1e5, 1e5 + 1, 1e9]]),
    "three values": np.array([1.0] * 50 + [1.0 + 1e-9] * 50 + [5e6]),
    "heavy tail": np.exp(np.random.default_rng(3).normal(size=300) * 3),
}


def test_best_split_equals_exhaustive_search():
    for values in CASES.values():
        values = np.sort(values)
        centres, cost = best_split(values, np.ones(len(values)), 3)
        assert cost == pytest.approx(exhaustive(values - values.mean()), rel=2e-3, abs=1e-6)


def test_seeds_are_within_one_per_cent_of_the_best_split(spark, monkeypatch):
    monkeypatch.setattr("jamsight.operators.grouped_kmeans.BINS", 40)
    rows = [(name, float(v)) for name, values in CASES.items() for v in values] + [("two", 1.0), ("two", 2.0)] * 5
    points = spark.createDataFrame(rows, "name string, z double").repartition(4).persist()
    seeds = {r.name: r.cents for r in grouped_seeds(points, "name").collect()}
    assert seeds.keys() == CASES.keys()
    for name, values in CASES.items():
        assert cost_of(values, seeds[name]) <= 1.01 * exhaustive(values - values.mean()) + 1e-6, name
    values = CASES["two far outliers"]
    fitted = kmeans_from_split(points.where("name = 'two far outliers'").select("z"))
    assert cost_of(values, fitted.centroids) <= 1.01 * exhaustive(values)
