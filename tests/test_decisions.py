"""Window decisions on small hand-built feeds with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from jamsight.operators.rerouting import window_decisions
from jamsight.operators.scoring import ModelError, bundle_from_rows
from jamsight.operators.windows import window_street_totals, with_buckets

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Invented events: seconds after BASE, street, severity, lat, lng.
EVENTS = [(1, "Main St", 4, 39.913, -75.013), (2, "Main St", 4, 39.913, -75.013),
          (3, "Oak Ave", 1, 39.913, -75.013), (4, "Elm St", 1, 39.933, -75.013),
          (5, "Pine Rd", 2, 39.913, -75.013), (6, "Pine Rd", 3, 39.913, -75.013),
          (7, "Main St", 4, 34.051, -118.243), (9.999, "Main St", 3, 34.051, -118.243),
          (10, "Main St", 2, 39.913, -75.013)]


def model(scaler=True, labels=("MEDIUM", "HIGH", "LOW")):
    mean, scale = (4.0, 2.0) if scaler else (None, None)
    return bundle_from_rows([dict(cluster=i, centroid=c, level=lab, scaler_mean=mean,
                                  scaler_scale=scale, load_formula="sum")
                             for i, (c, lab) in enumerate(zip((0.5, 2.0, -1.0), labels))])


def events(spark, rows=EVENTS):
    data = [(BASE + dt.timedelta(seconds=t), s, float(v), la, ln) for t, s, v, la, ln in rows]
    return spark.createDataFrame(data, "ts timestamp, street string, severity double, "
                                       "lat double, lng double")


def decide(spark, bundle, rows=EVENTS):
    totals = window_street_totals(with_buckets(events(spark, rows)))
    out = window_decisions(totals, bundle).collect()
    return {(_seconds(r.window_start), r.bucket, r.street):
            (r.load, r.load_z, r.level, r.alternatives) for r in out}


def _seconds(ts):
    ts = ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts
    return int((ts - BASE).total_seconds())


def test_worked_example(spark):
    got = decide(spark, model())
    assert got == {
        (0, 1, "Main St"): (8.0, 2.0, "HIGH", ["Oak Ave", "Elm St"]),
        (0, 1, "Oak Ave"): (1.0, -1.5, "LOW", None),
        (0, 1, "Elm St"): (1.0, -1.5, "LOW", None),
        (0, 1, "Pine Rd"): (5.0, 0.5, "MEDIUM", None),
        (0, 0, "Main St"): (7.0, 1.5, "HIGH", []),
        (10, 1, "Main St"): (2.0, -1.0, "LOW", None),
    }


def test_without_scaler_load_z_is_load(spark):
    for r in decide(spark, model(scaler=False)).values():
        assert r[0] == r[1]


def test_unlabeled_cluster_is_unknown(spark):
    got = decide(spark, model(labels=("MEDIUM", None, "LOW")))
    assert got[(0, 1, "Main St")][2] == "UNKNOWN"
    assert got[(0, 1, "Main St")][3] is None


def test_case_makes_distinct_streets_and_all_high_get_each_other(spark):
    rows = [(1, "Main St", 4, 39.913, -75.013), (2, "main st", 4, 39.913, -75.013),
            (3, "A", 9, 39.913, -75.013), (4, "B", 9, 39.913, -75.013),
            (5, "C", 9, 39.913, -75.013)]
    got = decide(spark, model(), rows)
    assert (0, 1, "main st") in got and (0, 1, "Main St") in got
    assert got[(0, 1, "A")][3] == ["main st", "Main St"] or got[(0, 1, "A")][3] == ["Main St", "main st"]
    three = [(1, "A", 9, 39.913, -75.013), (2, "B", 9, 39.913, -75.013),
             (3, "C", 9, 39.913, -75.013)]
    got = decide(spark, model(), three)
    assert got[(0, 1, "A")][3] == ["B", "C"]
    assert got[(0, 1, "C")][3] == ["A", "B"]


def test_alternative_laws(spark, sf001):
    from jamsight.plans.reroute import reroute_window_decisions, rank_streets_in_window

    d = reroute_window_decisions(spark, sf001)
    ranks = rank_streets_in_window(spark, sf001)
    joined = d.join(ranks.select("window_start", "bucket", "street", "streets"),
                    ["window_start", "bucket", "street"])
    for r in joined.filter(F.col("level") == "HIGH").collect():
        assert r.street not in r.alternatives
        assert len(r.alternatives) == min(2, r.streets - 1)
    assert joined.filter((F.col("level") != "HIGH") & F.col("alternatives").isNotNull()).count() == 0


def test_level_never_falls_as_load_rises(spark, sf001):
    from jamsight.plans.reroute import reroute_window_decisions

    order = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}
    rows = sorted((r.load_z, order[r.level]) for r in reroute_window_decisions(spark, sf001).collect())
    levels = [lv for _, lv in rows]
    assert levels == sorted(levels)


def test_model_rows_must_agree():
    rows = [dict(cluster=0, centroid=0.0, level="LOW", scaler_mean=1.0, scaler_scale=1.0,
                 load_formula="sum"),
            dict(cluster=1, centroid=1.0, level="HIGH", scaler_mean=2.0, scaler_scale=1.0,
                 load_formula="sum")]
    with pytest.raises(ModelError):
        bundle_from_rows(rows)


def test_no_python_udf_or_cartesian_product_in_decisions(spark, sf001):
    from jamsight.plans.reroute import reroute_window_decisions

    plan = reroute_window_decisions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_detour_next_window_load(spark, sf01):
    sf001 = sf01
    from jamsight.plans.reroute import detour_next_window_load, reroute_window_decisions

    d = detour_next_window_load(spark, sf001)
    high = reroute_window_decisions(spark, sf001).filter(F.col("level") == "HIGH")
    assert d.count() == (high.select(F.sum(F.size("alternatives"))).first()[0] or 0)
    assert d.filter(F.col("detour_load").isNull()).count() == 0
    assert d.filter(F.col("detour") == F.col("high_street")).count() == 0


def test_decisions_read_the_feed_once(spark, sf001):
    from jamsight.plans import reroute

    plan = reroute.reroute_window_decisions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("traffic_messages.parquet") == 1


def test_several_tasks_rank_one_large_group(spark):
    from jamsight.operators.rerouting import rank_streets

    # Made-up totals: one window of 20,000 streets with many equal loads, one of three, one without a bucket.
    def window(rows, start, bucket):
        return spark.range(rows).select(
            F.struct(F.timestamp_seconds(F.lit(start)).alias("start")).alias("window"),
            F.lit(bucket).cast("int").alias("bucket"), F.concat(F.lit("S"), "id").alias("street"),
            (F.col("id") * 7919 % 5).cast("double").alias("severity_sum"),
            F.timestamp_seconds(F.col("id") % 3).alias("first_seen"))

    totals = window(20_000, 0, 1).union(window(3, 10, 2)).union(window(4, 10, None))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the small ranges apart
    try:
        ranked = rank_streets(totals)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = {(r.window_start.timestamp(), r.bucket, r.street): (r["rank"], r.streets) for r in ranked.collect()}
    groups = {}
    for r in totals.collect():
        groups.setdefault((r.window.start.timestamp(), r.bucket), []).append((r.severity_sum, r.first_seen, r.street))
    assert got == {(*key, row[2]): (i, len(rows)) for key, rows in groups.items()
                   for i, row in enumerate(sorted(rows), 1)}
    assert rank_streets(totals.limit(0)).count() == 0
