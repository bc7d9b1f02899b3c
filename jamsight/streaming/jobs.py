"""Streaming jobs over the message feed.

Common shape: the feed is watermarked on ``broker_ts`` with an allowed
lateness that must cover the feed's largest timestamp disorder, so no valid
event is dropped; stored-twice and re-read records are removed by
``dropDuplicatesWithinWatermark`` on (partition, offset), whose state
expires with the watermark.  Windowed aggregates run in append mode, so each
window is emitted exactly once, when it closes.  Outputs are either the
exactly-once parquet file sink or ``foreachBatch`` writes keyed by batch id
(a retried batch overwrites its own folder), and every query keeps its
offsets and state under a checkpoint location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamsight.operators.messages import RECORD_KEY, decode_messages, parse_messages
from jamsight.operators.metrics import window_metrics
from jamsight.operators.render import decision_message, metrics_report
from jamsight.operators.rerouting import DEFAULT_K, window_decisions
from jamsight.operators.scoring import ModelBundle
from jamsight.operators.windows import DEFAULT_WINDOW, window_street_totals, with_buckets

DEFAULT_LATENESS = "4 hours"
BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent micro-batch write: a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark, root: str) -> DataFrame:
    """Everything written by ``write_batch`` under ``root``, without the batch column."""
    return spark.read.parquet(root).drop(BATCH_COLUMN)


def distinct_stream_records(feed: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Each (partition, offset) once, with state bounded by the watermark."""
    return feed.withWatermark("broker_ts", lateness).dropDuplicatesWithinWatermark(RECORD_KEY)


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_decode_stream(feed: DataFrame, events_dir: str, quarantine_dir: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS, trigger: dict | None = None):
    """Decode the feed into an event table; unreadable records go to quarantine.

    A bad record never stops the stream: each micro-batch is split by
    ``reason`` and both halves are written under the batch id.
    """
    parsed = parse_messages(distinct_stream_records(feed, lateness))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter(F.col("reason").isNull()).select(
            "kafka_partition", "kafka_offset", F.col("broker_ts").alias("ts"), "street",
            "severity", "lat", "lng", "visibility")
        bad = batch.filter(F.col("reason").isNotNull()).select(
            "kafka_partition", "kafka_offset", "broker_ts", "value", "reason")
        write_batch(good, events_dir, batch_id)
        write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(write), checkpoint, trigger)


def stream_window_totals(feed: DataFrame, window: str = DEFAULT_WINDOW,
                         lateness: str = DEFAULT_LATENESS, group_cols=("bucket",), also=()) -> DataFrame:
    """Streaming window street totals (the live job's keyed state)."""
    events = decode_messages(distinct_stream_records(feed, lateness), distinct=False)
    return window_street_totals(with_buckets(events), window, group_cols, also=also)


def start_reroute_stream(feed: DataFrame, bundle: ModelBundle, out_dir: str, checkpoint: str,
                         window: str = DEFAULT_WINDOW, lateness: str = DEFAULT_LATENESS,
                         k: int = DEFAULT_K, trigger: dict | None = None, alert_lines: bool = False):
    """The live rerouting job: closed-window totals, decisions and metrics.

    Totals are streaming state keyed by (window, bucket, street).  When a
    window closes, all of its streets arrive in one micro-batch, where the
    batch decision and metric operators run unchanged.  Writes go to
    ``totals``, ``decisions`` and ``metrics`` below ``out_dir``; with
    ``alert_lines`` the text that operators read, one row per decision and per
    metrics block (column ``kind``), goes to ``alerts``.
    """
    totals = stream_window_totals(feed, window, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decisions, metrics = window_decisions(batch, bundle, ("bucket",), k), window_metrics(batch, window)
        write_batch(batch, f"{out_dir}/totals", batch_id)
        write_batch(decisions, f"{out_dir}/decisions", batch_id)
        write_batch(metrics, f"{out_dir}/metrics", batch_id)
        if alert_lines:
            said = decisions.select("window_start", "bucket", F.lit("decision").alias("kind"), "street",
                                    decision_message().alias("message"))
            counted = metrics.select("window_start", "bucket", F.lit("metrics").alias("kind"),
                                     F.lit(None).cast("string").alias("street"),
                                     metrics_report(batch.sparkSession).alias("message"))
            write_batch(said.unionByName(counted), f"{out_dir}/alerts", batch_id)
        batch.unpersist()

    return _start(totals.writeStream.outputMode("append").foreachBatch(write), checkpoint,
                  trigger)


def start_bucket_count_stream(feed: DataFrame, out_dir: str, checkpoint: str,
                              window: str = "1 minute", lateness: str = DEFAULT_LATENESS,
                              trigger: dict | None = None):
    """Events and severity per bucket per minute, each minute emitted once on close."""
    events = with_buckets(decode_messages(distinct_stream_records(feed, lateness), distinct=False))
    counts = (events.groupBy(F.window("ts", window).alias("window"), "bucket")
              .agg(F.count(F.lit(1)).alias("events"), F.sum("severity").alias("severity_sum"))
              .select(F.col("window.start").alias("window_start"), "bucket", "events",
                      "severity_sum"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint, trigger)


def start_decoded_event_sink(feed: DataFrame, out_dir: str, checkpoint: str,
                             lateness: str = DEFAULT_LATENESS, trigger: dict | None = None):
    """Decoded events to the exactly-once parquet file sink."""
    events = decode_messages(distinct_stream_records(feed, lateness), distinct=False)
    writer = events.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _start(writer, checkpoint, trigger)
