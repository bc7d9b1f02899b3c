"""Queries over the raw message feed: decoding, quarantine, de-duplication,
grid cells and spatial buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.functions.spatial import DEFAULT_BUCKETS, DEFAULT_GRID, cell_bucket
from jamsight.operators import messages as msg
from jamsight.operators.windows import with_buckets, with_cells
from jamsight.sources import tables
from jamsight.plans import sqlparts as sp


def feed_events(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> DataFrame:
    """Valid typed events of the feed, each (partition, offset) once."""
    return msg.decode_messages(tables.messages(spark, tables_dir), on_error=on_error)


def decode_stream_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed messages as typed events; unreadable records are dropped."""
    return feed_events(spark, tables_dir).select(*msg.EVENT_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that cannot become an event, with the first failing reason."""
    return msg.quarantine_messages(tables.messages(spark, tables_dir))


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without stored-twice copies and producer redeliveries."""
    return msg.drop_redeliveries(tables.messages(spark, tables_dir)).select(
        "topic", "kafka_partition", "kafka_offset", "broker_ts", "value")


def grid_cells(spark: SparkSession, tables_dir: str, grid_size: float = DEFAULT_GRID) -> DataFrame:
    """Every decoded event snapped to its grid cell."""
    return with_cells(feed_events(spark, tables_dir), grid_size).select(
        "kafka_partition", "kafka_offset", "cell_x", "cell_y")


def spatial_buckets(spark: SparkSession, tables_dir: str, grid_size: float = DEFAULT_GRID,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Each occupied cell with its event count and spatial bucket.

    The hash is computed after the aggregation, once per cell, not per event.
    """
    cells = (with_cells(feed_events(spark, tables_dir), grid_size)
             .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("events")))
    return cells.select("cell_x", "cell_y",
                        cell_bucket(F.col("cell_x"), F.col("cell_y"), buckets).alias("bucket"),
                        "events")


def bucketed_events(spark: SparkSession, tables_dir: str, grid_size: float = DEFAULT_GRID,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return with_buckets(feed_events(spark, tables_dir), grid_size, buckets)


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed partition: rows, distinct offsets, copies, offset gaps, redeliveries."""
    raw = tables.messages(spark, tables_dir)
    counts = (raw.groupBy("kafka_partition")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("kafka_offset").alias("records"),
                   F.min("kafka_offset").alias("min_offset"),
                   F.max("kafka_offset").alias("max_offset")))
    redelivered = (msg.flag_redeliveries(raw).groupBy("kafka_partition")
                   .agg(F.sum(F.col("redelivered").cast("long")).alias("redelivered")))
    return (counts.join(redelivered, "kafka_partition", "left")
            .select("kafka_partition", "rows", "records",
                    (F.col("rows") - F.col("records")).alias("stored_twice"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                    .alias("missing"),
                    F.coalesce(F.col("redelivered"), F.lit(0)).cast("long").alias("redelivered")))


OFFSET_BLOCK = 1 << 16


def previous_max_ts(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``_prev_max``: the largest broker time among lower offsets of the partition.

    A running maximum over a whole partition would run in one task, and a
    feed partition can hold a large share of all records.  Offsets are cut
    into fixed blocks instead: the maximum of every earlier block comes from
    a small per-block table (one row per block), and only the running
    maximum inside a block is a window, so the work spreads over blocks.
    """
    from pyspark.sql import Window

    t = F.unix_micros("broker_ts")
    rec = records.withColumn("_block", F.floor(F.col("kafka_offset") / F.lit(block))).withColumn(
        "_t", t)
    per_block = rec.groupBy("kafka_partition", "_block").agg(F.max("_t").alias("_block_max"))
    before = (Window.partitionBy("kafka_partition").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_block.withColumn("_before", F.max("_block_max").over(before)).drop("_block_max")
    inside = (Window.partitionBy("kafka_partition", "_block").orderBy("kafka_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rec.withColumn("_inside", F.max("_t").over(inside))
            .join(prefix, ["kafka_partition", "_block"], "left")
            .withColumn("_prev_max", F.greatest("_before", "_inside"))
            .drop("_block", "_before", "_inside"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far broker timestamps fall behind arrival (offset) order, per partition.

    A record is late when its timestamp is before the largest timestamp among
    lower offsets of its partition; its lag is the difference in seconds.
    """
    records = tables.messages(spark, tables_dir).select(*msg.RECORD_KEY, "broker_ts").distinct()
    flagged = (previous_max_ts(records)
               .withColumn("_lag", (F.col("_prev_max") - F.col("_t")) / F.lit(1e6))
               .withColumn("_late", F.coalesce(F.col("_lag") > 0, F.lit(False))))
    return (flagged.groupBy("kafka_partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("_late").cast("long")).alias("late"),
                 F.coalesce(F.max(F.when(F.col("_late"), F.col("_lag"))), F.lit(0.0))
                 .alias("max_lag_seconds"),
                 F.sum((F.col("_late") & (F.col("_lag") > 10)).cast("long")).alias("late_over_10s"),
                 F.sum((F.col("_late") & (F.col("_lag") > 3600)).cast("long"))
                 .alias("late_over_1h")))


# Reference SQL (DuckDB) of the feed queries.
DECODED_EVENTS_SQL = "WITH " + sp.FEED_EVENTS_CTE + "\nSELECT * FROM feed_events"

EVENT_CELLS_SQL = ("WITH " + sp.FEED_EVENTS_CTE
                   + f"\nSELECT kafka_partition, kafka_offset, {sp.cells()} FROM feed_events")

CELL_BUCKETS_SQL = ("WITH " + sp.FEED_BUCKETED_CTE
                    + "\nSELECT cell_x, cell_y, any_value(bucket) AS bucket, count(*) AS events "
                      "FROM feed_b GROUP BY cell_x, cell_y")

LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM traffic_messages),
l AS (
    SELECT kafka_partition,
           (epoch_us(max(broker_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(broker_ts)) / 1e6
               AS lag
    FROM r
)
SELECT kafka_partition, count(*) AS records, count(*) FILTER (WHERE lag > 0) AS late,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0.0) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 10) AS late_over_10s,
       count(*) FILTER (WHERE lag > 3600) AS late_over_1h
FROM l GROUP BY kafka_partition"""

_REDELIVERED = """
r AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM traffic_messages),
redelivered AS (
    SELECT DISTINCT a.kafka_partition, a.kafka_offset FROM r a JOIN r b
      ON a.kafka_partition = b.kafka_partition AND a.value = b.value
     AND b.kafka_offset < a.kafka_offset
     AND abs(epoch_us(a.broker_ts) - epoch_us(b.broker_ts)) <= 60000000
)"""

REDELIVERIES_REMOVED_SQL = f"""
WITH {_REDELIVERED}
SELECT topic, kafka_partition, kafka_offset, broker_ts, value FROM r
WHERE (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM redelivered)"""

PARTITION_AUDIT_SQL = f"""
WITH {_REDELIVERED},
c AS (SELECT kafka_partition, count(*) AS rows, count(DISTINCT kafka_offset) AS records,
             min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
      FROM traffic_messages GROUP BY kafka_partition),
d AS (SELECT kafka_partition, count(*) AS redelivered FROM redelivered GROUP BY kafka_partition)
SELECT kafka_partition, rows, records, rows - records AS stored_twice, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing, coalesce(redelivered, 0) AS redelivered
FROM c LEFT JOIN d USING (kafka_partition)"""
