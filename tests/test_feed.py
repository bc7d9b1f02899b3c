"""Decoding, quarantine, de-duplication and spatial keys, against Python brute force."""

import json
import math
import os
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from jamsight.functions.spatial import pair_hash, point_bucket
from jamsight.operators.messages import decode_messages, drop_redeliveries, quarantine_messages
from jamsight.sources import tables

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DECIMAL.fullmatch(v.strip()):
        x = float(v.strip())
    else:
        return None
    return x if math.isfinite(x) else None


def brute_decode(value):
    """(reason, fields) for one message by the feed's rules, written plainly."""
    try:
        d = json.loads(value)
    except ValueError:
        return "not_json", None
    if not isinstance(d, dict):
        return "not_json", None
    if not isinstance(d.get("Street"), str):
        return "bad_street", None
    nums = [_number(d.get(k)) for k in ("Severity", "Start_Lat", "Start_Lng")]
    if any(n is None for n in nums):
        return "bad_number", None
    return None, (d["Street"], *nums, _number(d.get("Visibility")))


def _tables(data_root):
    for name in ("sf0.01", "odd"):
        p = os.path.join(data_root, name)
        if not os.path.isdir(p):
            p = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
        if os.path.isdir(p):
            yield p


def test_decode_and_quarantine_match_brute_force(spark, data_root):
    for d in _tables(data_root):
        raw = tables.messages(spark, d)
        records = {(r.kafka_partition, r.kafka_offset): r for r in raw.collect()}
        want_events, want_bad = {}, {}
        for key, r in records.items():
            reason, fields = brute_decode(r.value)
            if reason is None:
                want_events[key] = fields
            else:
                want_bad[key] = reason
        got_events = {(r.kafka_partition, r.kafka_offset): (r.street, r.severity, r.lat, r.lng,
                                                            r.visibility)
                      for r in decode_messages(raw).collect()}
        got_bad = {(r.kafka_partition, r.kafka_offset): r.reason
                   for r in quarantine_messages(raw).collect()}
        assert got_events == want_events
        assert got_bad == want_bad
        assert len(got_events) + len(got_bad) == len(records)


def test_decode_fail_mode_raises(spark):
    # Made-up feed records: one valid, one truncated.
    raw = spark.createDataFrame(
        [("t", 0, 1, "2024-01-01 00:00:00", '{"Street": "A", "Severity": 1, "Start_Lat": 1, "Start_Lng": 2}'),
         ("t", 0, 2, "2024-01-01 00:00:01", '{"Street": "A", "Sev')],
        "topic string, kafka_partition int, kafka_offset long, broker_ts string, value string"
    ).withColumn("broker_ts", F.col("broker_ts").cast("timestamp"))
    try:
        decode_messages(raw, on_error="fail").collect()
    except Exception as e:
        assert "unreadable feed record" in str(e)
    else:
        raise AssertionError("expected the job to fail")
    assert decode_messages(raw).count() == 1


def test_redeliveries_match_brute_force(spark, data_root):
    for d in _tables(data_root):
        raw = tables.messages(spark, d)
        recs = {}
        for r in raw.collect():
            recs[(r.kafka_partition, r.kafka_offset)] = r
        by_text = {}
        for r in recs.values():
            by_text.setdefault((r.kafka_partition, r.value), []).append(r)
        redelivered = set()
        for group in by_text.values():
            for a in group:
                for b in group:
                    if b.kafka_offset < a.kafka_offset and abs(
                            (a.broker_ts - b.broker_ts).total_seconds()) <= 60:
                        redelivered.add((a.kafka_partition, a.kafka_offset))
        got = {(r.kafka_partition, r.kafka_offset) for r in drop_redeliveries(raw).collect()}
        assert got == set(recs) - redelivered


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10_000_000, 10_000_000), st.integers(-10_000_000, 10_000_000)),
                min_size=1, max_size=20))
def test_pair_hash_equals_python(spark, cells):
    cells = cells + [(-1, -1), (-1, 0), (0, -1), (-2, -2), (0, 0)]
    df = spark.createDataFrame(cells, "x long, y long")
    got = [r.h for r in df.select(pair_hash(F.col("x"), F.col("y")).alias("h")).collect()]
    assert got == [hash((x, y)) for x, y in cells]


def test_point_buckets_of_known_cells(spark):
    pts = [(39.913, -75.013, 1), (39.933, -75.013, 1), (34.051, -118.243, 0), (0.019, -0.019, 1),
           (-0.019, 0.019, 1), (-0.03, -0.03, 2), (-0.05, -0.05, 2)]
    df = spark.createDataFrame(pts, "lat double, lng double, want int")
    for r in df.select("want", point_bucket(F.col("lat"), F.col("lng")).alias("b")).collect():
        assert r.b == r.want


def test_blocked_running_max_equals_plain_running_max(spark, sf01):
    from pyspark.sql import Window

    from jamsight.operators.messages import distinct_records
    from jamsight.plans.feed import previous_max_ts

    rec = distinct_records(tables.messages(spark, sf01))
    blocked = {(r.kafka_partition, r.kafka_offset): r._prev_max
               for r in previous_max_ts(rec, block=97).collect()}
    w = (Window.partitionBy("kafka_partition").orderBy("kafka_offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    plain = {(r.kafka_partition, r.kafka_offset): r.m for r in rec.select(
        "kafka_partition", "kafka_offset",
        F.max(F.unix_micros("broker_ts")).over(w).alias("m")).collect()}
    assert blocked == plain


def test_text_around_an_object_is_not_json(spark):
    from jamsight.operators.messages import parse_messages

    good = '{"Street": "A", "Severity": 2, "Start_Lat": 1.5, "Start_Lng": NaN, "x": {"y": [1]}}'.replace("NaN", "2")
    bad = [good + " tail", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", "", "null", "1", "[]", None]
    rows = spark.createDataFrame([(v,) for v in [good, " " + good + "\n", *bad]], "value string")
    reasons = {r.value: r.reason for r in parse_messages(rows).collect()}
    assert reasons[good] is None and reasons[" " + good + "\n"] is None
    assert {reasons[v] for v in bad} == {"not_json"}


def test_text_that_closes_the_wrapping_list_is_not_json(spark):
    from jamsight.operators.messages import parse_messages

    # Made-up messages that try to pass for a whole object by what follows it.
    good = '{"Street": "A", "Severity": 2, "Start_Lat": 1.5, "Start_Lng": 2, "x": {"y": ["]}"]}}'
    nan = good.replace("1.5", "NaN")
    bad = [v + tail for v in (good, nan) for tail in (']}', ']} junk', '],"x":[1', '],"m":[' + good, ']} {"m":[')]
    rows = spark.createDataFrame([(v,) for v in [good, nan, *bad]], "value string")
    reasons = {r.value: r.reason for r in parse_messages(rows).collect()}
    assert (reasons[good], reasons[nan]) == (None, "bad_number")
    assert {reasons[v] for v in bad} == {"not_json"}
