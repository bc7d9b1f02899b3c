"""Time-zone-independent calendar parts of timestamps.

Spark renders and truncates ``timestamp`` values in the session time zone.
These helpers work on epoch microseconds instead, so UTC days, hours and
months come out the same whatever the session zone is.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "MM")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def floor_micros(ts: Column, step_micros: int) -> Column:
    """Start of the fixed-length interval (from the epoch) holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step_micros)) * F.lit(step_micros))


def utc_hour_start(ts: Column) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def wall_clock(ts: Column, zone: Column, spark: SparkSession) -> Column:
    """Local wall-clock time of an instant in ``zone`` (a ``timestamp_ntz``)."""
    local_in_session = ts.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(session_zone(spark)), zone, local_in_session)


def utc_text(ts: Column, spark: SparkSession, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as UTC wall-clock text."""
    return F.date_format(wall_clock(ts, F.lit("UTC"), spark), pattern)
