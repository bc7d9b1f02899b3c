"""What the live feed says beyond single windows: hourly profiles, comparison
with history, the length of detours, and the effect of another model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamsight.functions.spatial import DEFAULT_GRID
from jamsight.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, utc_hour_start
from jamsight.operators import reports as rep
from jamsight.operators.rerouting import DEFAULT_K, scored_totals, window_decisions
from jamsight.operators.scoring import bundle_from_rows, load_model
from jamsight.operators.windows import DEFAULT_WINDOW, window_street_totals
from jamsight.plans import sqlparts as sp
from jamsight.plans.feed import bucketed_events, feed_events
from jamsight.plans.reroute import LIVE_MODEL_ID, feed_totals
from jamsight.session import work_dir
from jamsight.sources import tables

EARTH_RADIUS_KM = 6371.0


def hourly_street_load_profile(spark: SparkSession, tables_dir: str,
                               window: str = DEFAULT_WINDOW) -> DataFrame:
    """Mean window load per street and UTC hour of day, over windows with events."""
    hour = F.floor(F.pmod(F.unix_micros("window.start"), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    return (feed_totals(spark, tables_dir, window).groupBy("street", hour.cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("loads"), F.avg("severity_sum").alias("mean_load")))


def live_severity_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each street's hourly severity on the feed against its mean severity in the history.

    Both sides are reduced to one row per street (and hour) before they meet.
    """
    live = (feed_events(spark, tables_dir).groupBy("street", utc_hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("severity").alias("avg_severity")))
    reports = rep.distinct_reports(rep.training_rows(tables.reports(spark, tables_dir)))
    usual = reports.groupBy("street").agg(F.count(F.lit(1)).alias("past_reports"),
                                          F.avg("severity").alias("usual_severity"))
    return live.join(usual, "street", "left").select(
        "street", "hour_start", "events", "avg_severity",
        F.coalesce("past_reports", F.lit(0)).alias("past_reports"), "usual_severity",
        (F.col("avg_severity") - F.col("usual_severity")).alias("difference"))


def cell_distance_km(a: Column, b: Column, grid_size: float = DEFAULT_GRID) -> Column:
    """Great-circle distance between two grid cells, structs of ``cell_x`` and ``cell_y``."""
    def angle(cell, axis):
        return F.radians(cell[axis] * F.lit(grid_size))

    def half_chord(axis):
        return F.pow(F.sin((angle(a, axis) - angle(b, axis)) / 2), 2)

    h = half_chord("cell_x") + F.cos(angle(a, "cell_x")) * F.cos(angle(b, "cell_x")) * half_chord("cell_y")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def detour_distance(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW,
                    k: int = DEFAULT_K) -> DataFrame:
    """Kilometres from each cell of a HIGH street to the nearest cell of each detour.

    Detours are chosen by name within a bucket, so they can lie far away.  The
    totals carry the cells that each street was seen in; they are computed
    once, stored, and looked up by window, bucket and street.
    """
    work_dir(spark)
    cells = F.collect_set(F.struct("cell_x", "cell_y")).alias("cells")
    totals = window_street_totals(bucketed_events(spark, tables_dir), window, also=[cells]).checkpoint()
    bundle = load_model(tables.models(spark, tables_dir), LIVE_MODEL_ID)
    seen = totals.select(F.col("window.start").alias("window_start"), "bucket", "street", "cells")
    key = ["window_start", "bucket"]
    offered = (window_decisions(totals, bundle, ("bucket",), k).filter(F.col("level") == "HIGH")
               .select(*key, "street", F.explode("alternatives").alias("detour")))
    both = (offered.join(seen, [*key, "street"])
            .join(seen.select(*key, F.col("street").alias("detour"), F.col("cells").alias("_there")),
                  [*key, "detour"])
            .select(*key, "street", "detour", "_there", F.explode("cells").alias("_here")))
    km = F.array_min(F.transform("_there", lambda there: cell_distance_km(F.col("_here"), there)))
    return both.select(*key, "street", "_here.cell_x", "_here.cell_y", "detour", km.alias("km"))


def compare_stored_models(spark: SparkSession, tables_dir: str,
                          live_model_id: int = LIVE_MODEL_ID) -> DataFrame:
    """How often each stored model gives another level than the live one.

    All models score a row of the window totals together, so the feed is read once.
    """
    rows = tables.models(spark, tables_dir).dropDuplicates(["model_id", "cluster"]).collect()
    bundles = {i: bundle_from_rows([r for r in rows if r.model_id == i], i)
               for i in sorted({r.model_id for r in rows if r.model_id is not None})}
    scored = scored_totals(feed_totals(spark, tables_dir), bundles.pop(live_model_id)).withColumnRenamed(
        "level", "live_level")
    kept = ["live_level", "severity_sum", "event_count", "window"]
    for i, bundle in bundles.items():
        scored = scored_totals(scored.select(*kept), bundle).withColumnRenamed("level", f"level_{i}")
        kept.append(f"level_{i}")
    levels = [F.struct(F.lit(i).cast("long").alias("model_id"), F.col(f"level_{i}").alias("new_level"))
              for i in bundles]
    none = F.array().cast("array<struct<model_id:bigint,new_level:string>>")
    counts = (scored.select("live_level", F.explode(F.array(*levels) if levels else none).alias("m"))
              .groupBy("m.model_id", "live_level", "m.new_level").agg(F.count(F.lit(1)).alias("decisions")))
    total = F.sum("decisions").over(Window.partitionBy("model_id"))
    return counts.withColumn("share", F.col("decisions") / total)


# Reference SQL (DuckDB) of these queries.
_BUCKETED = "WITH " + sp.FEED_BUCKETED_CTE

HOURLY_LOAD_PROFILE_SQL = _BUCKETED + f""",
t AS (SELECT {sp.window_start('ts', 10)} AS window_start, bucket, street, sum(severity) AS load
      FROM feed_b GROUP BY ALL)
SELECT street, hour(window_start AT TIME ZONE 'UTC')::INTEGER AS hour, count(*) AS loads, avg(load) AS mean_load
FROM t GROUP BY ALL"""

LIVE_AGAINST_HISTORY_SQL = "WITH " + sp.FEED_EVENTS_CTE + f""",
live AS (SELECT street, {sp.window_start('ts', 3600)} AS hour_start, count(*) AS events,
                avg(severity) AS avg_severity FROM feed_events GROUP BY ALL),
hist AS (SELECT DISTINCT ON (report_id) * FROM congestion_reports),
usual AS (SELECT street, count(*) AS past_reports, avg(severity) AS usual_severity FROM hist
          WHERE {sp.street_ok()} AND {sp.not_nan('severity')} GROUP BY street)
SELECT live.*, coalesce(past_reports, 0) AS past_reports, usual_severity,
       avg_severity - usual_severity AS difference
FROM live LEFT JOIN usual USING (street)"""

DETOUR_DISTANCE_SQL = _BUCKETED + "," + sp.decisions_ctes("feed_b", 10, "bucket", 101) + f""",
seen AS (SELECT DISTINCT {sp.window_start('ts', 10)} AS window_start, bucket, street, cell_x, cell_y FROM feed_b),
offered AS (SELECT window_start, bucket, street, unnest(alternatives) AS detour
            FROM decisions WHERE level = 'HIGH')
SELECT o.window_start, o.bucket, o.street, a.cell_x, a.cell_y, o.detour,
       min(2 * 6371 * asin(sqrt(least(1, sin(radians((a.cell_x - b.cell_x) * 0.02) / 2) ^ 2
           + cos(radians(a.cell_x * 0.02)) * cos(radians(b.cell_x * 0.02))
             * sin(radians((a.cell_y - b.cell_y) * 0.02) / 2) ^ 2)))) AS km
FROM offered o
JOIN seen a ON a.window_start = o.window_start AND a.bucket = o.bucket AND a.street = o.street
JOIN seen b ON b.window_start = o.window_start AND b.bucket = o.bucket AND b.street = o.detour
GROUP BY ALL"""

MODEL_COMPARISON_SQL = _BUCKETED + f""",
t AS (SELECT {sp.window_start('ts', 10)} AS window_start, bucket, street, sum(severity) AS total,
             count(*) AS n FROM feed_b GROUP BY ALL),
m AS (SELECT DISTINCT ON (model_id, cluster) * FROM congestion_models),
loads AS (SELECT t.*, m.*, CASE load_formula WHEN 'sum' THEN total
                                ELSE (total / n) ^ 2 * ln(1 + n) END AS load FROM t, m),
levels AS (
    SELECT window_start, bucket, street, model_id, coalesce(level, 'UNKNOWN') AS level FROM loads
    QUALIFY row_number() OVER (PARTITION BY window_start, bucket, street, model_id ORDER BY
        abs(CASE WHEN scaler_mean IS NULL THEN load ELSE (load - scaler_mean) / scaler_scale END - centroid),
        cluster) = 1)
SELECT o.model_id, l.level AS live_level, o.level AS new_level, count(*) AS decisions,
       count(*) / (SELECT count(*) FROM t) AS share
FROM levels o JOIN levels l USING (window_start, bucket, street)
WHERE l.model_id = 101 AND o.model_id <> 101 GROUP BY ALL"""
