"""Cleaning the report history: projection, completeness rules, de-duplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamsight.functions.tokens import is_missing_text

EVENT_FIELDS = {"street": "street", "severity": "severity", "lat": "start_lat",
                "lng": "start_lng", "visibility": "visibility_mi"}


def not_nan(c):
    return c.isNotNull() & ~F.isnan(c)


def project_reports(reports: DataFrame) -> DataFrame:
    """The five event fields under the feed's names, with report_id; nothing dropped."""
    return reports.select("report_id", *[F.col(src).alias(dst) for dst, src in EVENT_FIELDS.items()])


def has_street(c=None):
    """True when the street (default column ``street``) is present."""
    return ~is_missing_text(F.col("street") if c is None else c)


def complete_reports(reports: DataFrame) -> DataFrame:
    """Rows complete in all five event fields (the rule before publishing)."""
    p = project_reports(reports)
    return p.filter(has_street() & not_nan(F.col("severity")) & not_nan(F.col("lat"))
                    & not_nan(F.col("lng")) & not_nan(F.col("visibility")))


def training_rows(reports: DataFrame, extra_cols=()) -> DataFrame:
    """Rows usable for training: a street and a severity, whatever else is missing."""
    return (reports.filter(has_street() & not_nan(F.col("severity")))
            .select("report_id", "street", "severity", *extra_cols))


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id.

    Rows sharing an id are whole-row copies, so a ``distinct`` over the
    selected columns (which include ``report_id``) keeps each report once and
    plans as a hash aggregate with a map-side combine.
    """
    return reports.distinct()


def dedupe_with_copies(reports: DataFrame, columns) -> DataFrame:
    """One row per report_id with its values and the number of copies.

    One aggregate: copies are combined map-side before the shuffle.
    """
    return (reports.groupBy("report_id")
            .agg(*[F.any_value(c, ignoreNulls=False).alias(c) for c in columns],
                 F.count(F.lit(1)).alias("copies")))
