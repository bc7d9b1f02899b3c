"""The standing decision table and the repeatable samples."""

import pytest
from pyspark.sql import functions as F

from jamsight.operators.scoring import load_model
from jamsight.plans import reroute, sampling
from jamsight.plans.upsert import merge_decisions, read_decisions
from jamsight.sources import tables
from tests.compare import rows_of_spark


def test_merge_is_idempotent_and_keeps_untouched_keys(spark, sf001, tmp_path):
    raw = tables.messages(spark, sf001)
    bundle = load_model(tables.models(spark, sf001), 101)
    table = str(tmp_path / "decisions")
    cut = raw.agg(F.percentile_approx(F.unix_micros("broker_ts"), 0.5)).first()[0]
    early = raw.filter(F.unix_micros("broker_ts") < F.lit(cut))
    merge_decisions(spark, reroute.decisions_of_feed(early, bundle), table)
    first = rows_of_spark(read_decisions(spark, table))
    assert first == rows_of_spark(reroute.decisions_of_feed(early, bundle))
    full = rows_of_spark(reroute.decisions_of_feed(raw, bundle))
    merge_decisions(spark, reroute.decisions_of_feed(raw, bundle), table)
    assert rows_of_spark(read_decisions(spark, table)) == full
    merge_decisions(spark, reroute.decisions_of_feed(raw, bundle), table)
    assert rows_of_spark(read_decisions(spark, table)) == full


def test_failed_merge_leaves_table_unchanged(spark, sf001, tmp_path):
    raw = tables.messages(spark, sf001)
    bundle = load_model(tables.models(spark, sf001), 101)
    table = str(tmp_path / "decisions")
    merge_decisions(spark, reroute.decisions_of_feed(raw, bundle), table)
    before = rows_of_spark(read_decisions(spark, table))
    failing = reroute.decisions_of_feed(raw, bundle).withColumn(
        "load", F.when(F.col("load") > 0, F.raise_error(F.lit("boom"))).cast("double"))
    with pytest.raises(Exception):
        merge_decisions(spark, failing, table)
    assert rows_of_spark(read_decisions(spark, table)) == before


def test_merge_that_fails_while_committing_changes_no_day(spark, tmp_path):
    import os

    table = str(tmp_path / "decisions")
    days = spark.createDataFrame([(0, "A", 1.0), (86400, "B", 2.0)], "at long, street string, load double")
    decided = days.selectExpr("timestamp_seconds(at) as window_start", "timestamp_seconds(at + 10) as window_end",
                              "1 as bucket", "street", "load", "0D as load_z", "'LOW' as level",
                              "cast(null as array<string>) as alternatives")
    merge_decisions(spark, decided, table)
    before = rows_of_spark(read_decisions(spark, table))
    merge_decisions(spark, decided.withColumn("load", F.lit(9.0)), table)
    # The state that a failure during the commit leaves: some files are in place, the mark is not.
    os.remove(f"{table}/run=2/_SUCCESS")
    assert rows_of_spark(read_decisions(spark, table)) == before
    merge_decisions(spark, decided.where("street = 'B'").withColumn("load", F.lit(5.0)), table)
    assert {r.street: r.load for r in read_decisions(spark, table).collect()} == {"A": 1.0, "B": 5.0}


def test_fraction_sample_keeps_copies_together_and_is_stable(spark, sf01):
    a = sampling.sample_reports_fraction(spark, sf01)
    b = sampling.sample_reports_fraction(spark, sf01.rstrip("/") + "/")
    assert rows_of_spark(a) == rows_of_spark(b)
    ids = {r.report_id for r in a.collect()}
    all_rows = tables.reports(spark, sf01).filter(F.col("report_id").isin(list(ids)))
    from jamsight.operators.reports import training_rows

    assert training_rows(all_rows).count() == a.count()


def test_exact_sample_size(spark, sf001):
    got = sampling.sample_exact_reports(spark, sf001, n=100)
    assert got.count() == 100
    assert sampling.sample_exact_reports(spark, sf001, n=10**9).count() == \
        sampling._rows(spark, sf001).count()


def test_first_rows_are_those_of_a_full_sort(spark):
    from jamsight.operators.order_stats import first_rows

    df = spark.range(5000).selectExpr("id % 700 as key", "id % 9 as a", "id as b")
    rows = sorted(map(tuple, df.collect()))
    for n in (0, 1, 7, 2000, 4999, 6000):
        assert sorted(map(tuple, first_rows(df, "key", ["a", "b"], n).collect())) == rows[:n]


def test_limit_history_keeps_the_lowest_ids(spark, sf001):
    everything = sorted(r.report_id for r in sampling.limit_history(spark, sf001, n=10**9).collect())
    head = sorted(r.report_id for r in sampling.limit_history(spark, sf001, n=200).collect())
    assert head == everything[:200] and len(everything) > 200


def test_samples_by_hash_equal_a_sort_in_three_passes(spark, monkeypatch):
    from pyspark.sql import functions as F

    from jamsight.operators.order_stats import first_by_hash

    rows = spark.range(6000).select((F.col("id") % 5000).alias("id")).withColumn(
        "h", F.pmod(F.xxhash64("id"), F.lit(1 << 32))).persist()
    want = sorted((r.h, r.id) for r in rows.collect())
    passes = []
    for name in ("count", "collect"):
        monkeypatch.setattr(type(rows), name, lambda df, plain=getattr(type(rows), name): (passes.append(1), plain(df))[1])
    for n in (1, 500, 3001, 5999, 6000, 7000):
        passes.clear()
        got = first_by_hash(rows, "h", ["id"], n)
        assert len(passes) <= 2
        assert sorted((r.h, r.id) for r in got.collect()) == want[:n]
    same = rows.withColumn("h", F.lit(7).cast("long"))
    assert sorted(r.id for r in first_by_hash(same, "h", ["id"], 100).collect()) == sorted(
        i for _, i in want)[:100]
