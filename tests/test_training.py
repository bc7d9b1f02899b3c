"""Training: street loads, scaler, Lloyd k-means and restarts on known inputs."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from jamsight.operators import training as tr
from jamsight.operators.order_stats import values_at_positions
from jamsight.operators.scoring import ModelError
from jamsight.plans.training import train_model

# Invented training reports: street and severities.
STREETS = {"A": [1], "B": [1, 1], "C": [2, 2], "D": [2, 2, 2], "E": [4, 4], "F": [4, 3, 4]}


def rows(spark, streets=STREETS):
    data = []
    n = 0
    for s, vs in streets.items():
        for v in vs:
            data.append((n, s, float(v)))
            n += 1
    return spark.createDataFrame(data, "report_id long, street string, severity double")


def best_split_cost(values, k=3):
    """Exhaustive optimum of 1-D k-means: clusters are contiguous runs of sorted values."""
    v = sorted(values)
    best = math.inf
    for cuts in itertools.combinations(range(1, len(v)), k - 1):
        parts = [v[a:b] for a, b in zip((0, *cuts), (*cuts, len(v)))]
        cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
        best = min(best, cost)
    return best


def test_profile_and_scaler(spark):
    prof = {r.street: r.load for r in tr.street_profile(rows(spark)).collect()}
    assert prof["A"] == pytest.approx(0.693147, abs=1e-6)
    assert prof["F"] == pytest.approx(18.637958, abs=1e-6)
    n, mean, scale = tr.fit_scaler(tr.street_profile(rows(spark)))
    assert n == 6
    assert mean == pytest.approx(7.991190, abs=1e-6)
    assert scale == pytest.approx(7.359181, abs=1e-6)


def test_trained_model(spark):
    b = train_model(spark, rows(spark))
    cents = sorted((c.centroid, c.level) for c in b.clusters)
    assert [lv for _, lv in cents] == ["LOW", "MEDIUM", "HIGH"]
    assert [c for c, _ in cents] == pytest.approx([-0.964144, -0.410559, 1.374703], abs=1e-6)
    assert b.load_formula == "log_weighted"


def test_restarts_reach_the_optimum_and_centroids_are_means(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.gauss(0, 1) for _ in range(9)] + [rnd.gauss(6, 0.5) for _ in range(5)]
    pts = spark.createDataFrame([(float(v),) for v in values], "z double")
    res = tr.kmeans_restarts(pts)
    assert res.cost <= best_split_cost(values) * 1.01 + 1e-12
    for c, n in zip(res.centroids, res.counts):
        members = [v for v in values if min(range(3), key=lambda i: (abs(v - res.centroids[i]), i))
                   == res.centroids.index(c)]
        assert len(members) == n
        assert sum(members) / n == pytest.approx(c)
    fixed = tr.lloyd_fixed_seeds(pts)
    assert res.cost <= fixed.cost * 1.01 + 1e-12


def test_fixed_seed_lloyd_matches_plain_python(spark):
    values = [0.1, 0.2, 0.25, 1.0, 1.1, 3.0, 3.2, 3.3, 9.0, 9.5]
    pts = spark.createDataFrame([(v,) for v in values], "z double")
    res = tr.lloyd_fixed_seeds(pts)
    s = sorted(values)
    n = len(s)
    cents = [s[max(1, math.ceil(q * n - 1e-12)) - 1] for q in (1 / 6, 1 / 2, 5 / 6)]
    prev, steps = None, 0
    while steps < 50:
        assign = [min(range(3), key=lambda i: (abs(v - cents[i]), i)) for v in values]
        steps += 1
        if assign == prev:
            break
        cents = [sum(v for v, a in zip(values, assign) if a == i) / assign.count(i)
                 if assign.count(i) else cents[i] for i in range(3)]
        prev = assign
    assert res.centroids == pytest.approx(cents)
    assert res.steps == steps


def test_too_few_distinct_loads_is_an_error(spark):
    with pytest.raises(ModelError):
        train_model(spark, rows(spark, {"A": [1], "B": [1]}))


def test_order_statistics_match_sorting(spark):
    import random

    rnd = random.Random(3)
    values = [float(rnd.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    positions = [1, 2, 500, 1500, 2999, 3000]
    got = values_at_positions(df, "v", positions, accuracy=100)
    s = sorted(values)
    assert got == {p: s[p - 1] for p in positions}


def test_per_state_models(spark):
    data = []
    n = 0
    for state, streets in (("S1", STREETS), ("S2", {"A": [1], "B": [1]})):
        for s, vs in streets.items():
            for v in vs:
                data.append((n, s, float(v), state))
                n += 1
    df = spark.createDataFrame(data, "report_id long, street string, severity double, state string")
    from jamsight.operators.grouped_kmeans import grouped_lloyd, grouped_seeds

    prof = (df.groupBy("state", "street").agg(F.avg("severity").alias("a"), F.count("*").alias("c"))
            .withColumn("load", F.pow("a", 2) * F.log1p("c")))
    stats = prof.groupBy("state").agg(F.avg("load").alias("m"), F.stddev_pop("load").alias("s"),
                                      F.count_distinct("load").alias("d"))
    pts = (prof.join(stats.filter("d >= 3"), "state")
           .withColumn("z", (F.col("load") - F.col("m")) / F.col("s")).select("state", "z"))
    best = grouped_lloyd(pts, grouped_seeds(pts, "state"), "state").collect()
    assert {r.state for r in best} == {"S1"}
    assert sorted(r.centroid for r in best) == pytest.approx([-0.964144, -0.410559, 1.374703],
                                                             abs=1e-6)


def test_mllib_method_reaches_near_optimal_cost(spark):
    values = [0.1, 0.2, 0.25, 1.0, 1.1, 3.0, 3.2, 3.3, 9.0, 9.5]
    pts = spark.createDataFrame([(v,) for v in values], "z double")
    res = tr.kmeans_mllib(pts, seeds=range(3))
    assert res.cost <= best_split_cost(values) * 1.01 + 1e-9
    assert sum(res.counts) == len(values)


def test_group_models_reach_the_best_split(spark):
    """Every group's cost is within 1 per cent of the best of all three-way splits."""
    import itertools
    import random

    from jamsight.operators.grouped_kmeans import grouped_lloyd, grouped_seeds

    rng = random.Random(4)
    groups = {"tied": [1.0] * 50 + [2.0] * 3 + [9.0], "three": [0.0, 0.5, 4.0], "far": [1.0, 1.1, 1.2, 1.3, 1e6],
              "wide": [rng.expovariate(1) for _ in range(60)], "near": [rng.gauss(0, 1) for _ in range(40)],
              "two": [1.0, 2.0, 2.0]}

    def cost(part):
        return sum((z - sum(part) / len(part)) ** 2 for z in part)

    points = spark.createDataFrame([(g, z) for g, zs in groups.items() for z in zs], "state string, z double")
    got = {}
    for row in grouped_lloyd(points, grouped_seeds(points, "state"), "state").collect():
        got[row.state] = got.get(row.state, 0) + row.cost
    assert set(got) == set(groups) - {"two"}
    for name, total in got.items():
        zs = sorted(groups[name])
        best = min(cost(zs[:a]) + cost(zs[a:b]) + cost(zs[b:]) for a, b in itertools.combinations(range(1, len(zs)), 2))
        assert total <= 1.01 * best + 1e-6, name
