"""Analytics over the congestion report history.

Most of these count each report once (``report_id`` copies are re-exports),
group with a plain aggregate (combined map-side before the shuffle) and use
UTC calendar parts computed from epoch time, so results do not depend on the
session time zone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamsight.functions.text import normalized_street
from jamsight.functions.timeparts import utc_date, utc_month, utc_year, wall_clock
from jamsight.functions.tokens import is_missing_text
from jamsight.operators import reports as rep
from jamsight.sources import tables
from jamsight.plans.sqlparts import not_nan as _nn, street_ok as _ok


def _history(spark, tables_dir, *cols) -> DataFrame:
    return rep.distinct_reports(tables.reports(spark, tables_dir).select("report_id", *cols))


def project_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five event fields of every history row, repeats and nulls kept."""
    return rep.project_reports(tables.reports(spark, tables_dir))


def drop_incomplete_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows complete in street, severity, coordinates and visibility."""
    return rep.complete_reports(tables.reports(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with a street and a severity."""
    return rep.training_rows(tables.reports(spark, tables_dir))


DEDUPED_COLUMNS = ["severity", "start_time", "end_time", "start_lat", "start_lng", "street",
                   "city", "state", "visibility_mi", "description"]


def dedupe_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report once, with how many copies the export held."""
    return rep.dedupe_with_copies(tables.reports(spark, tables_dir), DEDUPED_COLUMNS)


def write_deduped_history(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the de-duplicated history with every source column and a copy count."""
    raw = tables.reports(spark, tables_dir)
    cols = [c for c in raw.columns if c != "report_id"]
    rep.dedupe_with_copies(raw, cols).write.mode("overwrite").parquet(out_path)


def top_congested_streets_daily(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` streets of each UTC day by severity sum, then reports, then name."""
    r = _history(spark, tables_dir, "street", "severity", "start_time")
    r = r.filter(rep.has_street() & rep.not_nan(F.col("severity")))
    daily = (r.groupBy(utc_date(F.col("start_time")).alias("day"), "street")
             .agg(F.sum("severity").alias("severity_sum"), F.count(F.lit(1)).alias("reports")))
    w = Window.partitionBy("day").orderBy(F.desc("severity_sum"), F.desc("reports"), "street")
    return (daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "street", "severity_sum", "reports"))


def monthly_severity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume, rated share and severity per state and UTC month."""
    r = _history(spark, tables_dir, "state", "severity", "start_time").filter(
        F.col("state").isNotNull())
    rated = rep.not_nan(F.col("severity"))
    g = (r.groupBy("state", utc_month(F.col("start_time")).alias("month"))
         .agg(F.count(F.lit(1)).alias("reports"),
              F.count(F.when(rated, 1)).alias("rated"),
              F.avg(F.when(rated, F.col("severity"))).alias("avg_severity"),
              F.count(F.when(rated & (F.col("severity") >= 3), 1)).alias("_severe")))
    return g.select("state", "month", "reports", "rated", "avg_severity",
                    F.when(F.col("rated") > 0, F.col("_severe") / F.col("rated"))
                    .alias("severe_share"))


def delay_by_local_hour_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay profile by local weekday (1 = Monday) and hour, in each report's own zone."""
    r = _history(spark, tables_dir, "start_time", "local_time_zone", "delay_freeflow_mins").filter(
        F.col("local_time_zone").isNotNull() & F.col("delay_freeflow_mins").isNotNull())
    local = wall_clock(F.col("start_time"), F.col("local_time_zone"), spark)
    r = r.withColumn("_local", local)
    weekday = ((F.dayofweek("_local") + 5) % 7 + 1).cast("int")
    return (r.groupBy(weekday.alias("weekday"), F.hour("_local").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg("delay_freeflow_mins").alias("avg_delay_mins"),
                 F.max("delay_freeflow_mins").alias("max_delay_mins")))


def weather_condition_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity and visibility per weather condition text (null is its own group)."""
    r = _history(spark, tables_dir, "weather_conditions", "severity", "visibility_mi")
    rated = rep.not_nan(F.col("severity"))
    return (r.groupBy("weather_conditions")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg(F.when(rated, F.col("severity"))).alias("avg_severity"),
                 F.avg("visibility_mi").alias("avg_visibility_mi"),
                 F.count(F.when(F.col("visibility_mi") < 1, 1)).alias("low_visibility")))


def report_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long congestion lasts per state; counts missing and inverted end times."""
    r = _history(spark, tables_dir, "state", "start_time", "end_time").filter(
        F.col("state").isNotNull())
    no_end = F.col("end_time").isNull()
    bad_end = F.col("end_time") < F.col("start_time")
    timed = ~no_end & ~bad_end
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return (r.groupBy("state")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count(F.when(no_end, 1)).alias("no_end"),
                 F.count(F.when(bad_end, 1)).alias("bad_end"),
                 F.count(F.when(timed, 1)).alias("timed"),
                 F.avg(F.when(timed, minutes)).alias("avg_minutes"),
                 F.max(F.when(timed, minutes)).alias("max_minutes")))


def namesake_streets_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street names reported in two or more cities (merged by name-only matching)."""
    r = _history(spark, tables_dir, "street", "city", "state").filter(
        rep.has_street() & F.col("city").isNotNull())
    g = (r.groupBy("street")
         .agg(F.count_distinct("city").alias("cities"),
              F.count_distinct("state").alias("states"),
              F.count(F.lit(1)).alias("reports")))
    return g.filter(F.col("cities") >= 2)


def street_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized street names that occur under two or more raw spellings.

    Distinct raw spellings are found first (one small aggregate), so the
    normalization UDF runs once per spelling rather than once per report.
    """
    raw = tables.reports(spark, tables_dir).filter(F.col("street").isNotNull())
    spellings = raw.groupBy("street").agg(F.count(F.lit(1)).alias("_n"))
    normed = spellings.withColumn("norm", normalized_street(F.col("street")))
    g = (normed.groupBy("norm")
         .agg(F.array_sort(F.collect_list("street")).alias("variants"),
              F.sum("_n").alias("reports")))
    return g.filter(F.size("variants") >= 2).select("norm", "variants", "reports")


def street_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per street and UTC year: reports, mean severity, load and change on the year before."""
    r = rep.distinct_reports(rep.training_rows(tables.reports(spark, tables_dir),
                                               extra_cols=("start_time",)))
    g = (r.groupBy("street", utc_year(F.col("start_time")).alias("year"))
         .agg(F.count(F.lit(1)).alias("reports"), F.avg("severity").alias("avg_severity"))
         .withColumn("load", F.pow("avg_severity", 2) * F.log1p("reports")))
    w = Window.partitionBy("street").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_load = F.lag("load").over(w)
    return g.withColumn("load_change", F.when(prev_year == F.col("year") - 1,
                                              F.col("load") - prev_load)).select(
        "street", F.col("year").cast("int"), "reports", "avg_severity", "load", "load_change")




# Reference SQL (DuckDB) of the history queries.

_DISTINCT_REPORTS = "(SELECT DISTINCT ON (report_id) * FROM congestion_reports)"

PROJECTED_REPORTS_SQL = """
SELECT report_id, street, severity, start_lat AS lat, start_lng AS lng, visibility_mi AS visibility
FROM congestion_reports"""

COMPLETE_REPORTS_SQL = f"""
SELECT report_id, street, severity, start_lat AS lat, start_lng AS lng, visibility_mi AS visibility
FROM congestion_reports
WHERE {_ok()} AND {_nn('severity')} AND {_nn('start_lat')} AND {_nn('start_lng')}
      AND {_nn('visibility_mi')}"""

TRAINING_ROWS_SQL = f"""
SELECT report_id, street, severity FROM congestion_reports WHERE {_ok()} AND {_nn('severity')}"""

DEDUPED_REPORTS_SQL = """
SELECT report_id, any_value(severity) AS severity, any_value(start_time) AS start_time,
       any_value(end_time) AS end_time, any_value(start_lat) AS start_lat,
       any_value(start_lng) AS start_lng, any_value(street) AS street, any_value(city) AS city,
       any_value(state) AS state, any_value(visibility_mi) AS visibility_mi,
       any_value(description) AS description, count(*) AS copies
FROM congestion_reports GROUP BY report_id"""

TOP_STREETS_PER_DAY_SQL = f"""
WITH daily AS (
    SELECT (start_time AT TIME ZONE 'UTC')::DATE AS day, street,
           sum(severity) AS severity_sum, count(*) AS reports
    FROM {_DISTINCT_REPORTS} r WHERE {_ok()} AND {_nn('severity')}
    GROUP BY ALL
)
SELECT day, rank::INTEGER AS rank, street, severity_sum, reports FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY severity_sum DESC, reports DESC,
                                 street) AS rank
    FROM daily) WHERE rank <= 10"""

MONTHLY_SEVERITY_SQL = f"""
SELECT state, date_trunc('month', (start_time AT TIME ZONE 'UTC'))::DATE AS month,
       count(*) AS reports, count(*) FILTER (WHERE {_nn('severity')}) AS rated,
       avg(severity) FILTER (WHERE {_nn('severity')}) AS avg_severity,
       CASE WHEN count(*) FILTER (WHERE {_nn('severity')}) > 0 THEN
           (count(*) FILTER (WHERE {_nn('severity')} AND severity >= 3))::DOUBLE
           / count(*) FILTER (WHERE {_nn('severity')}) END AS severe_share
FROM {_DISTINCT_REPORTS} r WHERE state IS NOT NULL GROUP BY ALL"""

DELAY_BY_LOCAL_HOUR_SQL = f"""
SELECT isodow(timezone(local_time_zone, start_time))::INTEGER AS weekday,
       hour(timezone(local_time_zone, start_time))::INTEGER AS hour,
       count(*) AS reports, avg(delay_freeflow_mins) AS avg_delay_mins,
       max(delay_freeflow_mins) AS max_delay_mins
FROM {_DISTINCT_REPORTS} r
WHERE local_time_zone IS NOT NULL AND delay_freeflow_mins IS NOT NULL GROUP BY ALL"""

WEATHER_SEVERITY_SQL = f"""
SELECT weather_conditions, count(*) AS reports,
       avg(severity) FILTER (WHERE {_nn('severity')}) AS avg_severity,
       avg(visibility_mi) AS avg_visibility_mi,
       count(*) FILTER (WHERE visibility_mi < 1) AS low_visibility
FROM {_DISTINCT_REPORTS} r GROUP BY ALL"""

DURATION_BY_STATE_SQL = f"""
SELECT state, count(*) AS reports, count(*) FILTER (WHERE end_time IS NULL) AS no_end,
       count(*) FILTER (WHERE end_time < start_time) AS bad_end,
       count(*) FILTER (WHERE end_time >= start_time) AS timed,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0)
           FILTER (WHERE end_time >= start_time) AS avg_minutes,
       max((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0)
           FILTER (WHERE end_time >= start_time) AS max_minutes
FROM {_DISTINCT_REPORTS} r WHERE state IS NOT NULL GROUP BY ALL"""

NAMESAKE_STREETS_SQL = f"""
SELECT street, count(DISTINCT city) AS cities, count(DISTINCT state) AS states, count(*) AS reports
FROM {_DISTINCT_REPORTS} r WHERE {_ok()} AND city IS NOT NULL
GROUP BY street HAVING count(DISTINCT city) >= 2"""

STREET_YEARLY_TREND_SQL = f"""
WITH y AS (
    SELECT street, year(start_time AT TIME ZONE 'UTC')::INTEGER AS year, count(*) AS reports,
           avg(severity) AS avg_severity, avg(severity) ^ 2 * ln(1 + count(*)) AS load
    FROM {_DISTINCT_REPORTS} r WHERE {_ok()} AND {_nn('severity')} GROUP BY ALL
)
SELECT street, year, reports, avg_severity, load,
       CASE WHEN lag(year) OVER w = year - 1 THEN load - lag(load) OVER w END AS load_change
FROM y WINDOW w AS (PARTITION BY street ORDER BY year)"""
