"""The rerouting job on batch tables: window totals, decisions and metrics.

The same operators run inside the streaming job; here the feed is a table and
every window is complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.functions.spatial import DEFAULT_BUCKETS, DEFAULT_GRID
from jamsight.operators.metrics import window_metrics
from jamsight.operators.rerouting import DEFAULT_K, rank_streets, window_decisions
from jamsight.operators.scoring import load_model
from jamsight.operators.windows import DEFAULT_WINDOW, window_street_totals as totals_of
from jamsight.plans.feed import bucketed_events
from jamsight.session import work_dir
from jamsight.sources import tables
from jamsight.plans import sqlparts as sp

LIVE_MODEL_ID = 101
LOG_WEIGHTED_MODEL_ID = 103

DECISION_COLUMNS = ["window_start", "window_end", "bucket", "street", "load", "load_z", "level",
                    "alternatives"]


def feed_totals(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW,
                grid_size: float = DEFAULT_GRID, buckets: int = DEFAULT_BUCKETS,
                group_cols=("bucket",)) -> DataFrame:
    events = bucketed_events(spark, tables_dir, grid_size, buckets)
    return totals_of(events, window, group_cols)


def window_street_totals(spark: SparkSession, tables_dir: str,
                         window: str = DEFAULT_WINDOW) -> DataFrame:
    """Severity sum, count and first arrival per 10 s window, bucket and street."""
    return feed_totals(spark, tables_dir, window).select(
        "window", "bucket", "street", "severity_sum", "event_count", "first_seen")


def rank_streets_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets of each window and bucket ranked from least to most loaded."""
    return rank_streets(feed_totals(spark, tables_dir))


def reroute_window_decisions(spark: SparkSession, tables_dir: str, model_id: int = LIVE_MODEL_ID,
                             window: str = DEFAULT_WINDOW, k: int = DEFAULT_K) -> DataFrame:
    """Level of every street per window and bucket, with detours for HIGH streets."""
    bundle = load_model(tables.models(spark, tables_dir), model_id)
    return window_decisions(feed_totals(spark, tables_dir, window), bundle, ("bucket",), k)


def reroute_window_metrics(spark: SparkSession, tables_dir: str,
                           window: str = DEFAULT_WINDOW) -> DataFrame:
    """Events, distinct streets and arrival rate per window and bucket."""
    return window_metrics(feed_totals(spark, tables_dir, window), window)


def reroute_alternatives(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """HIGH decisions only, with their detours and how many there are."""
    d = reroute_window_decisions(spark, tables_dir, k=k)
    return (d.filter(F.col("level") == "HIGH")
            .select("window_start", "bucket", "street", "load", "alternatives",
                    F.size("alternatives").alias("count")))


def reroute_by_cell(spark: SparkSession, tables_dir: str, model_id: int = LIVE_MODEL_ID,
                    k: int = DEFAULT_K) -> DataFrame:
    """Decisions among streets of the same grid cell, so detours are nearby."""
    bundle = load_model(tables.models(spark, tables_dir), model_id)
    totals = feed_totals(spark, tables_dir, group_cols=("cell_x", "cell_y"))
    return window_decisions(totals, bundle, ("cell_x", "cell_y"), k)


def reroute_log_weighted_load(spark: SparkSession, tables_dir: str,
                              model_id: int = LOG_WEIGHTED_MODEL_ID) -> DataFrame:
    """Decisions scored with the training-side load formula of its model."""
    bundle = load_model(tables.models(spark, tables_dir), model_id)
    return window_decisions(feed_totals(spark, tables_dir), bundle, ("bucket",),
                            load_formula="log_weighted")


def level_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOW, MEDIUM, HIGH and UNKNOWN decision counts per hour and bucket."""
    from pyspark.sql import Window
    from jamsight.functions.timeparts import utc_hour_start

    d = reroute_window_decisions(spark, tables_dir).withColumn(
        "hour_start", utc_hour_start(F.col("window_start")))
    counts = (d.groupBy("hour_start", "bucket", "level")
              .agg(F.count(F.lit(1)).alias("decisions"),
                   F.count_distinct("street").alias("streets")))
    total = F.sum("decisions").over(Window.partitionBy("hour_start", "bucket"))
    return counts.withColumn("share", F.col("decisions") / total).select(
        "hour_start", "bucket", "level", "decisions", "streets", "share")


def high_street_streaks(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW,
                        min_windows: int = 3) -> DataFrame:
    """Runs of at least ``min_windows`` consecutive HIGH windows per bucket and street.

    Gaps-and-islands: within a street, consecutive HIGH windows share
    ``window index - row number``, so each run is one group of a plain
    aggregate.
    """
    from pyspark.sql import Window
    from jamsight.operators.windows import window_seconds

    w_us = int(window_seconds(window) * 1_000_000)
    high = (reroute_window_decisions(spark, tables_dir, window=window)
            .filter(F.col("level") == "HIGH")
            .withColumn("_idx", F.floor(F.unix_micros("window_start") / F.lit(w_us))))
    order = Window.partitionBy("bucket", "street").orderBy("_idx")
    runs = high.withColumn("_run", F.col("_idx") - F.row_number().over(order))
    return (runs.groupBy("bucket", "street", "_run")
            .agg(F.min("window_start").alias("streak_start"),
                 F.max("window_end").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("windows"),
                 F.sum("load").alias("load_total"))
            .filter(F.col("windows") >= min_windows)
            .select("bucket", "street", "streak_start", "streak_end", "windows", "load_total"))


def write_decisions(decisions: DataFrame, path: str, partition_by=("window_date",)) -> None:
    """Write decisions as a parquet table partitioned by UTC day of the window."""
    from jamsight.functions.timeparts import utc_date

    out = decisions.withColumn("window_date", utc_date(F.col("window_start")))
    out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def run_reroute_job(spark: SparkSession, tables_dir: str, decisions_path: str,
                    metrics_path: str, model_id: int = LIVE_MODEL_ID) -> None:
    """Batch rerouting job: decode, decide and write decisions and metrics tables."""
    write_decisions(reroute_window_decisions(spark, tables_dir, model_id), decisions_path)
    reroute_window_metrics(spark, tables_dir).write.mode("overwrite").parquet(metrics_path)


def decisions_of_feed(raw: DataFrame, bundle, window: str = DEFAULT_WINDOW,
                      k: int = DEFAULT_K) -> DataFrame:
    """Window decisions of a raw feed DataFrame with a loaded model."""
    from jamsight.operators.messages import decode_messages
    from jamsight.operators.windows import with_buckets

    totals = totals_of(with_buckets(decode_messages(raw)), window)
    return window_decisions(totals, bundle, ("bucket",), k)


# Reference SQL (DuckDB) of the rerouting queries.
_BUCKETED = "WITH " + sp.FEED_BUCKETED_CTE

WINDOW_TOTALS_SQL = _BUCKETED + f"""
SELECT struct_pack(start := {sp.window_start('ts', 10)},
                   "end" := {sp.window_start('ts', 10)} + INTERVAL 10 SECOND) AS "window",
       bucket, street, sum(severity) AS severity_sum, count(*) AS event_count,
       min(ts) AS first_seen
FROM feed_b GROUP BY ALL"""

STREET_RANKS_SQL = _BUCKETED + f""",
t AS (SELECT {sp.window_start('ts', 10)} AS window_start, bucket, street, sum(severity) AS load,
             min(ts) AS first_seen FROM feed_b GROUP BY ALL)
SELECT window_start, bucket, street, load, first_seen,
       row_number() OVER (PARTITION BY window_start, bucket ORDER BY load, first_seen, street)::INTEGER
           AS rank,
       (count(*) OVER (PARTITION BY window_start, bucket))::INTEGER AS streets
FROM t"""

WINDOW_DECISIONS_SQL = (_BUCKETED + "," + sp.decisions_ctes("feed_b", 10, "bucket", 101)
                        + "\nSELECT * FROM decisions")

WINDOW_METRICS_SQL = _BUCKETED + f"""
SELECT {sp.window_start('ts', 10)} AS window_start,
       {sp.window_start('ts', 10)} + INTERVAL 10 SECOND AS window_end, bucket,
       count(*) AS events, count(DISTINCT street) AS unique_roads, count(*) / 10.0 AS throughput
FROM feed_b GROUP BY ALL"""

HIGH_ALTERNATIVES_SQL = (_BUCKETED + "," + sp.decisions_ctes("feed_b", 10, "bucket", 101) + """
SELECT window_start, bucket, street, load, alternatives, len(alternatives)::INTEGER AS count
FROM decisions WHERE level = 'HIGH'""")

CELL_DECISIONS_SQL = ("WITH " + sp.FEED_EVENTS_CTE
                      + f",\nfeed_c AS (SELECT *, {sp.cells()} FROM feed_events),"
                      + sp.decisions_ctes("feed_c", 10, "cell_x, cell_y", 101)
                      + "\nSELECT * FROM decisions")

LOG_WEIGHTED_DECISIONS_SQL = (
    _BUCKETED + "," + sp.decisions_ctes("feed_b", 10, "bucket", 103,
                                        load="avg(severity) ^ 2 * ln(1 + count(*))")
    + "\nSELECT * FROM decisions")

HOURLY_LEVEL_COUNTS_SQL = (_BUCKETED + "," + sp.decisions_ctes("feed_b", 10, "bucket", 101) + """,
h AS (SELECT to_timestamp(floor(epoch(window_start) / 3600) * 3600) AS hour_start, * FROM decisions)
SELECT hour_start, bucket, level, count(*) AS decisions, count(DISTINCT street) AS streets,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start, bucket) AS share
FROM h GROUP BY hour_start, bucket, level""")

HIGH_STREAKS_SQL = (_BUCKETED + "," + sp.decisions_ctes("feed_b", 10, "bucket", 101) + """,
hi AS (SELECT *, epoch(window_start)::BIGINT // 10 AS idx FROM decisions WHERE level = 'HIGH'),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY bucket, street ORDER BY idx) AS run FROM hi)
SELECT bucket, street, min(window_start) AS streak_start, max(window_end) AS streak_end,
       count(*)::INTEGER AS windows, sum(load) AS load_total
FROM g GROUP BY bucket, street, run HAVING count(*) >= 3""")


def detour_next_window_load(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW,
                            k: int = DEFAULT_K) -> DataFrame:
    """How loaded each offered detour turned out to be in the following window.

    One row per HIGH decision and detour: the detour's load when it was
    offered and its load in the next window of the same bucket (0 when it
    had no events there).  A detour that fills up right after being offered
    is a poor one; this is the feedback for tuning k and the grouping.
    The check is two equi-joins on (window, bucket, street), no pairing, over
    totals that are computed once and stored.
    """
    from jamsight.operators.windows import window_seconds

    bundle = load_model(tables.models(spark, tables_dir), LIVE_MODEL_ID)
    work_dir(spark)
    totals = feed_totals(spark, tables_dir, window).checkpoint()
    loads = totals.select(F.col("window.start").alias("window_start"), "bucket", "street",
                          F.col("severity_sum").alias("load"))
    decisions = window_decisions(totals, bundle, ("bucket",), k)
    offered = (decisions.filter(F.col("level") == "HIGH")
               .select("window_start", "bucket", F.col("street").alias("high_street"),
                       F.posexplode("alternatives").alias("position", "street")))
    step = F.expr(f"INTERVAL {int(window_seconds(window))} SECONDS")
    now = offered.join(loads, ["window_start", "bucket", "street"], "left")
    later = loads.select((F.col("window_start") - step).alias("window_start"), "bucket", "street",
                         F.col("load").alias("next_load"))
    return (now.join(later, ["window_start", "bucket", "street"], "left")
            .select("window_start", "bucket", "high_street", (F.col("position") + 1).alias("rank"),
                    F.col("street").alias("detour"), F.col("load").alias("detour_load"),
                    F.coalesce(F.col("next_load"), F.lit(0.0)).alias("next_window_load")))
