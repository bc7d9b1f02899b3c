"""Congestion episodes: overlapping reports of one street, joined."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamsight.functions.timeparts import MICROS_PER_HOUR, utc_date, utc_month
from jamsight.operators import reports as rep
from jamsight.plans.sqlparts import not_nan, street_ok
from jamsight.session import work_dir
from jamsight.sources import tables

PLACE = ["state", "city", "street"]


def join_overlapping(spans: DataFrame, within: list[str]) -> DataFrame:
    """Spans of a group that share an instant, directly or through others, become one.

    ``spans`` has the columns ``within``, episode_start, episode_end, reports and max_severity.
    """
    order = Window.partitionBy(*within).orderBy("episode_start", "episode_end")
    before = F.max("episode_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before >= F.col("episode_start"), 0).otherwise(1)
    return (spans.withColumn("_opens", opens)
            .withColumn("_episode", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*within, "_episode")
            .agg(F.min("episode_start").alias("episode_start"), F.max("episode_end").alias("episode_end"),
                 F.sum("reports").alias("reports"), F.max("max_severity").alias("max_severity"))
            .drop("_episode"))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of reports of a place (state, city, street) whose times overlap or touch.

    Reports are joined within the day they start on, then the days' episodes
    of a place, so a busy street is spread over many tasks.
    """
    reports = rep.distinct_reports(tables.reports(spark, tables_dir).select(
        "report_id", *PLACE, "severity", "start_time", "end_time"))
    spans = (reports.filter(rep.has_street() & (F.col("end_time") >= F.col("start_time")))
             .select(*PLACE, F.col("start_time").alias("episode_start"), F.col("end_time").alias("episode_end"),
                     F.lit(1).cast("long").alias("reports"),
                     F.when(~F.isnan("severity"), F.col("severity")).alias("max_severity"),
                     utc_date(F.col("start_time")).alias("_day")))
    daily = join_overlapping(spans, [*PLACE, "_day"])
    return join_overlapping(daily, PLACE).select(
        *PLACE, "episode_start", "episode_end", "reports", "max_severity")


def episode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes and their hours per place and UTC month, ranked within the month by time lost."""
    length = F.unix_micros("episode_end") - F.unix_micros("episode_start")
    totals = congestion_episodes(spark, tables_dir).groupBy(
        *PLACE, utc_month(F.col("episode_start")).alias("month")).agg(
        F.count("*").alias("episodes"), F.sum(length).alias("_time"))
    most = Window.partitionBy("month").orderBy(F.desc("_time"))
    return totals.select(*PLACE, "month", "episodes", (F.col("_time") / 3_600_000_000).alias("hours"),
                         F.rank().over(most).alias("rank"))


def shared_time(episodes: DataFrame) -> DataFrame:
    """Microseconds in which two streets of a city both have an episode, once per pair.

    Episodes are cut at full hours, so only those of the same city and hour meet.
    """
    hour = F.explode(F.sequence(F.expr(f"begins div {MICROS_PER_HOUR}"), F.expr(f"(ends - 1) div {MICROS_PER_HOUR}")))
    cut = episodes.filter("ends > begins").withColumn("hour", hour).select(
        *PLACE, "hour", F.greatest("begins", F.col("hour") * MICROS_PER_HOUR).alias("begins"),
        F.least("ends", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("ends"))
    a, b = cut.alias("a"), cut.alias("b")
    meet = (F.col("a.state").eqNullSafe(F.col("b.state")) & F.col("a.city").eqNullSafe(F.col("b.city"))
            & (F.col("a.hour") == F.col("b.hour")) & (F.col("a.street") < F.col("b.street"))
            & (F.col("a.begins") < F.col("b.ends")) & (F.col("b.begins") < F.col("a.ends")))
    return a.join(b, meet).groupBy("a.state", "a.city", "a.street", F.col("b.street").alias("other")).agg(
        F.sum(F.least("a.ends", "b.ends") - F.greatest("a.begins", "b.begins")).alias("shared"))


def streets_jammed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets of a city that are congested at the same time, so neither is a good detour for the other.

    ``share`` is the part of the street's congested time in which the other is congested too.
    """
    work_dir(spark)
    episodes = congestion_episodes(spark, tables_dir).select(
        *PLACE, F.unix_micros("episode_start").alias("begins"), F.unix_micros("episode_end").alias("ends")).checkpoint()
    total = episodes.groupBy(*PLACE).agg(F.sum(F.col("ends") - F.col("begins")).alias("total")).alias("t")
    both = F.array(F.struct("street", "other"), F.struct(F.col("other").alias("street"), F.col("street").alias("other")))
    pairs = shared_time(episodes).select("state", "city", "shared", F.inline(both)).alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in PLACE]
    return pairs.join(total, same).select(
        *[f"p.{c}" for c in PLACE], "other", (F.col("shared") / MICROS_PER_HOUR).alias("shared_hours"),
        (F.col("shared") / F.col("total")).alias("share"))


# Reference SQL (DuckDB): one pass over all reports of a place.
EPISODES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) * FROM congestion_reports),
s AS (SELECT state, city, street, start_time, end_time, CASE WHEN {not_nan('severity')} THEN severity END AS severity
      FROM r WHERE {street_ok()} AND end_time >= start_time),
o AS (SELECT *, coalesce(max(end_time) OVER (PARTITION BY state, city, street ORDER BY start_time, end_time
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_time, false) AS joined FROM s),
e AS (SELECT *, sum((NOT joined)::INTEGER) OVER (PARTITION BY state, city, street ORDER BY start_time, end_time
                ROWS UNBOUNDED PRECEDING) AS episode FROM o)
SELECT state, city, street, min(start_time) AS episode_start, max(end_time) AS episode_end,
       count(*) AS reports, max(severity) AS max_severity
FROM e GROUP BY state, city, street, episode"""

EPISODE_LEVELS_SQL = f"""
WITH t AS (SELECT state, city, street, date_trunc('month', episode_start)::DATE AS month, count(*) AS episodes,
                  sum(epoch_us(episode_end) - epoch_us(episode_start)) AS lost FROM ({EPISODES_SQL}) GROUP BY ALL)
SELECT state, city, street, month, episodes, lost / 3600000000 AS hours,
       rank() OVER (PARTITION BY month ORDER BY lost DESC)::INTEGER AS rank FROM t"""

JAMMED_TOGETHER_SQL = f"""
WITH e AS (SELECT state, city, street, epoch_us(episode_start) AS b, epoch_us(episode_end) AS e FROM ({EPISODES_SQL})),
total AS (SELECT state, city, street, sum(e - b) AS total FROM e GROUP BY ALL),
pairs AS (SELECT x.state, x.city, x.street, y.street AS other, sum(least(x.e, y.e) - greatest(x.b, y.b)) AS shared
          FROM e x JOIN e y ON x.state IS NOT DISTINCT FROM y.state AND x.city IS NOT DISTINCT FROM y.city
                           AND x.street <> y.street AND x.b < y.e AND y.b < x.e AND x.b < x.e AND y.b < y.e
          GROUP BY ALL)
SELECT p.state, p.city, p.street, other, shared / 3600000000 AS shared_hours, shared / total AS share
FROM pairs p JOIN total t ON p.state IS NOT DISTINCT FROM t.state AND p.city IS NOT DISTINCT FROM t.city
                         AND p.street = t.street"""
