"""Replaying history through the rerouting logic, and training then scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.functions.numbers import is_finite
from jamsight.operators import reports as rep
from jamsight.operators.rerouting import window_decisions
from jamsight.operators.scoring import load_model
from jamsight.operators.windows import window_street_totals, with_buckets
from jamsight.plans import training
from jamsight.plans.reroute import LIVE_MODEL_ID, feed_totals, write_decisions
from jamsight.session import fresh_path
from jamsight.sources import tables
from jamsight.plans import sqlparts as sp


def history_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report once as an event at its start time, if it has a street,
    a finite severity and finite coordinates."""
    r = rep.distinct_reports(tables.reports(spark, tables_dir).select(
        "report_id", "street", "severity", "start_lat", "start_lng", "start_time"))
    return (r.filter(rep.has_street() & is_finite(F.col("severity"))
                     & is_finite(F.col("start_lat")) & is_finite(F.col("start_lng")))
            .select(F.col("start_time").alias("ts"), "street", "severity",
                    F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")))


def backfill_history_decisions(spark: SparkSession, tables_dir: str,
                               model_id: int = LIVE_MODEL_ID) -> DataFrame:
    """Daily decisions per bucket over the whole report history."""
    bundle = load_model(tables.models(spark, tables_dir), model_id)
    totals = window_street_totals(with_buckets(history_events(spark, tables_dir)), "1 day")
    return window_decisions(totals, bundle).drop("window_end")


def run_backfill_job(spark: SparkSession, tables_dir: str, out_path: str,
                     model_id: int = LIVE_MODEL_ID) -> None:
    """Write the backfilled decisions partitioned by day."""
    write_decisions(backfill_history_decisions(spark, tables_dir, model_id), out_path)


def train_then_reroute(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the history, store the model table, then score the feed with it.

    The stored table is read back, so scoring uses exactly what a separate
    scoring job would load.
    """
    path = model_path or fresh_path(spark, "trained-model")
    training.run_train_job(spark, tables_dir, path, model_id=1)
    bundle = load_model(spark.read.parquet(path), 1)
    return window_decisions(feed_totals(spark, tables_dir), bundle, load_formula="sum")


# Reference SQL (DuckDB) of the backfill.
HISTORY_DECISIONS_SQL = ("WITH hist AS (SELECT DISTINCT ON (report_id) * FROM congestion_reports),"
                         + f"""
hist_events AS (
    SELECT start_time AS ts, street, severity, start_lat AS lat, start_lng AS lng,
           {sp.cells('start_lat', 'start_lng')}
    FROM hist WHERE {sp.street_ok()} AND isfinite(severity) AND isfinite(start_lat)
                AND isfinite(start_lng)
),""" + sp.bucket_ctes("hist_events", "hist_b") + ","
                         + sp.decisions_ctes("hist_b", 86400, "bucket", 101) + """
SELECT window_start, bucket, street, load, load_z, level, alternatives FROM decisions""")


def bucket_skew_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of history events per spatial bucket and UTC day.

    The live job's keyed parallelism is capped by its busiest bucket; this
    shows how uneven the buckets are day by day over the whole history.
    """
    from pyspark.sql import Window
    from jamsight.functions.timeparts import utc_date

    ev = with_buckets(history_events(spark, tables_dir))
    g = ev.groupBy(utc_date(F.col("ts")).alias("day"), "bucket").agg(
        F.count(F.lit(1)).alias("events"))
    day = Window.partitionBy("day")
    return (g.withColumn("share", F.col("events") / F.sum("events").over(day))
            .withColumn("max_share", F.max("share").over(day)))


BUCKET_SKEW_BY_DAY_SQL = ("WITH hist AS (SELECT DISTINCT ON (report_id) * FROM congestion_reports),"
                          + f"""
hist_events AS (
    SELECT start_time AS ts, {sp.cells('start_lat', 'start_lng')}
    FROM hist WHERE {sp.street_ok()} AND isfinite(severity) AND isfinite(start_lat)
                AND isfinite(start_lng)
),""" + sp.bucket_ctes("hist_events", "hist_b") + """,
g AS (SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, bucket, count(*) AS events
      FROM hist_b GROUP BY ALL),
s AS (SELECT day, bucket, events, events / sum(events) OVER (PARTITION BY day) AS share FROM g)
SELECT day, bucket, events, share, max(share) OVER (PARTITION BY day) AS max_share FROM s""")
