"""The live job as one stream of results, with windows that also close when the feed goes quiet.

Spark's watermark moves only with new records, so a feed that stops would hold
its last windows back.  Here each window and bucket has a timer on the wall
clock.  It closes the window once the watermark has passed its end, or once the
watermark has stood still for a given time.  Decisions and metrics are then
computed by plain expressions on the closed window, so the stream can go to any
sink and needs no ``foreachBatch``.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from jamsight.operators.messages import decode_messages
from jamsight.operators.rerouting import DEFAULT_K
from jamsight.operators.scoring import ModelBundle, apply_model
from jamsight.operators.windows import DEFAULT_WINDOW, street_load, window_seconds, with_buckets
from jamsight.session import use_durable_state
from jamsight.streaming.jobs import DEFAULT_LATENESS, _start, distinct_stream_records

TOTAL = "street string, severity_sum double, event_count long, first_seen long"
CLOSED = ("window_start long, bucket int, latency_seconds double,"
          " streets array<struct<street:string,severity_sum:double,event_count:long,first_seen:long>>")


def partial_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Street totals of each Arrow batch, so that a busy window sends few rows to its task."""
    for batch in batches:
        totals = pa.Table.from_batches([batch]).group_by(["window_start", "bucket", "street"]).aggregate(
            [("severity", "sum"), ("severity", "count"), ("ts", "min")])
        yield from totals.rename_columns(
            ["window_start", "bucket", "street", "severity_sum", "event_count", "first_seen"]).to_batches()


class ClosingWindows(StatefulProcessor):
    """Keeps the street totals of a window and bucket until a timer finds that it can close.

    ``progress`` holds the watermark last seen and since when, the seconds
    spent on the window, and whether it was closed on a quiet feed.  A closed
    window stays known until the watermark passes it, so that nothing is
    emitted twice; records that come for it later are dropped.
    """

    def __init__(self, window_ms: int, quiet_ms: int, started_ms: int):
        self.window_ms, self.quiet_ms, self.started_ms = window_ms, quiet_ms, started_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.totals = handle.getListState("totals", TOTAL)
        self.progress = handle.getValueState("progress", "watermark long, since long, spent double, closed boolean")

    def handleInputRows(self, key, rows, timerValues):
        began = time.perf_counter()
        known = self.progress.get()
        if known is not None and known[3]:
            return
        self.totals.appendList([(r.street, r.severity_sum, r.event_count, r.first_seen) for r in rows])
        now = timerValues.getCurrentProcessingTimeInMs()
        if known is None:
            self.handle.registerTimer(now + self.quiet_ms)
            known = (timerValues.getCurrentWatermarkInMs(), now, 0.0, False)
        spent = known[2] + time.perf_counter() - began
        self.progress.update((known[0], known[1], spent, False))
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        began = time.perf_counter()
        now, watermark = timerValues.getCurrentProcessingTimeInMs(), timerValues.getCurrentWatermarkInMs()
        seen, since, spent, closed = self.progress.get()
        if watermark != seen:
            since = now
        passed = watermark >= key[0] // 1000 + self.window_ms
        # Time in which the job did not run says nothing about the feed.
        quiet = now - max(since, self.started_ms) >= self.quiet_ms
        result = None
        if not closed and (passed or quiet):
            streets = {}
            for street, severity, events, first in self.totals.get():
                known = streets.get(street, (0.0, 0, first))
                streets[street] = (known[0] + severity, known[1] + events, min(known[2], first))
            self.totals.clear()
            spent, closed = spent + time.perf_counter() - began, True
            result = Row(window_start=key[0], bucket=key[1], latency_seconds=spent,
                         streets=[Row(street=street, severity_sum=total[0], event_count=total[1], first_seen=total[2])
                                  for street, total in streets.items()])
        if passed:
            self.progress.clear()
        else:
            self.progress.update((watermark, since, spent, closed))
            self.handle.registerTimer(now + self.quiet_ms)
        if result is not None:
            yield result

    def close(self) -> None:
        pass


def window_results(closed: DataFrame, bundle: ModelBundle, window: str = DEFAULT_WINDOW, k: int = DEFAULT_K) -> DataFrame:
    """One row per street's decision and one of metrics for every closed window and bucket.

    ``kind`` tells them apart; columns that only the other kind has are null.
    """
    def load(total):
        return street_load(bundle.load_formula, total["severity_sum"], total["event_count"])

    order = F.array_sort(F.transform("streets", lambda s: F.struct(
        load(s).alias("load"), s["first_seen"].alias("first_seen"), s["street"].alias("street"))))
    rows = F.concat(F.array(F.struct(F.lit("metrics").alias("kind"), F.lit(None).cast("string").alias("street"),
                                     F.lit(None).cast("double").alias("load"))),
                    F.transform("streets", lambda s: F.struct(
                        F.lit("decision").alias("kind"), s["street"].alias("street"), load(s).alias("load"))))
    start = F.timestamp_micros("window_start")
    flat = closed.select(
        start.alias("window_start"), (start + F.expr(f"interval {window}")).alias("window_end"), "bucket",
        F.transform(F.slice(order, 1, k + 1), lambda s: s["street"]).alias("lowest"),
        F.aggregate("streets", F.lit(0).cast("long"), lambda n, s: n + s["event_count"]).alias("events"),
        F.size("streets").cast("long").alias("unique_roads"), "latency_seconds", F.inline(rows))
    decision = F.col("kind") == "decision"
    detours = F.slice(F.filter("lowest", lambda s: s != F.col("street")), 1, k)
    return apply_model(flat, bundle).select(
        "window_start", "window_end", "bucket", "kind", "street", "load", "load_z",
        F.when(decision, F.col("level")).alias("level"),
        F.when(decision & (F.col("level") == "HIGH"), detours).alias("alternatives"),
        *[F.when(~decision, c).alias(name) for name, c in [
            ("events", F.col("events")), ("unique_roads", F.col("unique_roads")),
            ("throughput", F.col("events") / window_seconds(window)), ("latency_seconds", F.col("latency_seconds"))]])


def live_results(feed: DataFrame, bundle: ModelBundle, window: str = DEFAULT_WINDOW, lateness: str = DEFAULT_LATENESS,
                 quiet: str = "1 minute", k: int = DEFAULT_K) -> DataFrame:
    """The stream of ``window_results`` over a feed, for any sink in append mode.

    A window closes when the feed's time has passed its end by ``lateness``, or
    when that time has stood still for ``quiet``; choose it longer than the
    pauses of a feed that goes on.  Each result is emitted once.  Call it again
    for every start of the job, also after a stop.
    """
    use_durable_state(feed.sparkSession)
    events = with_buckets(decode_messages(distinct_stream_records(feed, lateness), distinct=False))
    length = int(window_seconds(window) * 1_000_000)
    time_us = F.unix_micros("ts")
    partial = events.select((time_us - F.pmod(time_us, F.lit(length))).alias("window_start"), "bucket", "street",
                            "severity", time_us.alias("ts")).mapInArrow(
        partial_totals, f"window_start long, bucket int, {TOTAL}")
    windows = ClosingWindows(length // 1000, int(window_seconds(quiet) * 1000), int(time.time() * 1000))
    closed = partial.groupBy("window_start", "bucket").transformWithState(
        windows, CLOSED, "Append", "ProcessingTime")
    return window_results(closed, bundle, window, k)


def start_live_results(feed: DataFrame, bundle: ModelBundle, out_dir: str, checkpoint: str, trigger: dict | None = None,
                       **options):
    """Writes ``live_results`` to a parquet table, each row exactly once."""
    writer = live_results(feed, bundle, **options).writeStream.outputMode("append").format("parquet")
    return _start(writer.option("path", out_dir), checkpoint, trigger)
