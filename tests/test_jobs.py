"""Jobs that write tables, and feed statistics, on small made-up inputs."""

import json
import math

import pytest
from pyspark.sql import functions as F

from jamsight.operators.scoring import load_model
from jamsight.plans import backfill, history, reroute, sampling
from jamsight.sources import tables
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def made_up_feed(spark, tmp_path_factory):
    """Ten events of one hour in one place: six of A, three of B, one of C; then a broken message."""
    folder = tmp_path_factory.mktemp("feed")
    events = [(i, json.dumps({"Street": street, "Severity": severity, "Start_Lat": 40.0, "Start_Lng": -75.0}))
              for i, (street, severity) in enumerate([("A", 1)] * 6 + [("B", 2)] * 3 + [("C", 4)])]
    (spark.createDataFrame(events + [(10, "{")], "kafka_offset long, value string")
     .selectExpr("'t' as topic", "0 as kafka_partition", "kafka_offset",
                 "timestamp_seconds(1700000000 + 60 * kafka_offset) as broker_ts", "value")
     .write.parquet(str(folder / "traffic_messages.parquet")))
    return str(folder)


def test_union_of_samples_keeps_both_parts_and_cuts_by_key(spark, sf01):
    everything = rows_of_spark(sampling.union_training_samples(spark, sf01, n=10**9))
    history_part = rows_of_spark(sampling.sample_reports_fraction(spark, sf01).selectExpr(
        "'A' as source", "cast(report_id as string) as id", "street", "severity"))
    assert [r for r in everything if r[0] == "A"] == history_part
    assert {r[0] for r in everything} == {"A", "B"}
    head = rows_of_spark(sampling.union_training_samples(spark, sf01, n=20))
    assert len(head) == 20 and set(head) <= set(everything)


def test_trained_model_is_stored_and_scores_the_feed(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    got = backfill.train_then_reroute(spark, sf001, path)
    bundle = load_model(spark.read.parquet(path), 1)
    assert {c.level for c in bundle.clusters} == {"LOW", "MEDIUM", "HIGH"}
    rows = sorted(got.collect(), key=lambda r: r.load_z)
    order = ["LOW", "MEDIUM", "HIGH"]
    assert all(order.index(a.level) <= order.index(b.level) for a, b in zip(rows, rows[1:]))
    assert all(math.isclose(r.load_z, (r.load - bundle.mean) / bundle.scale) for r in rows)
    want = reroute.reroute_window_decisions(spark, sf001)
    keys = ["window_start", "bucket", "street", "load"]
    assert rows_of_spark(got.select(*keys)) == rows_of_spark(want.select(*keys))


def test_reroute_and_backfill_jobs_write_their_tables(spark, sf001, tmp_path):
    decisions, metrics, past = (str(tmp_path / name) for name in ("decisions", "metrics", "past"))
    for _ in range(2):
        reroute.run_reroute_job(spark, sf001, decisions, metrics)
    want = reroute.reroute_window_decisions(spark, sf001)
    assert rows_of_spark(spark.read.parquet(decisions).select(*want.columns)) == rows_of_spark(want)
    assert rows_of_spark(spark.read.parquet(metrics)) == rows_of_spark(reroute.reroute_window_metrics(spark, sf001))
    backfill.run_backfill_job(spark, sf001, past)
    want = backfill.backfill_history_decisions(spark, sf001)
    assert rows_of_spark(spark.read.parquet(past).select(*want.columns)) == rows_of_spark(want)


def test_deduped_history_has_every_report_once(spark, sf001, tmp_path):
    history.write_deduped_history(spark, sf001, str(tmp_path / "h"))
    got, raw = spark.read.parquet(str(tmp_path / "h")), tables.reports(spark, sf001)
    assert set(raw.columns) < set(got.columns)
    assert got.count() == got.select("report_id").distinct().count() == raw.select("report_id").distinct().count()
    extra = (set(got.columns) - set(raw.columns)).pop()
    assert got.agg(F.sum(extra)).first()[0] == raw.count()
