"""Tumbling-window street totals: the state the live rerouting job keeps.

Events are keyed by spatial bucket (or any caller-chosen grouping such as the
grid cell) and summed per window and exact street string.  The aggregate is a
plain ``groupBy``, so Spark combines partial sums map-side before the shuffle:
a street that carries a large share of events costs one partial row per map
task, not one row per event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamsight.functions.spatial import DEFAULT_BUCKETS, DEFAULT_GRID, grid_cell, cell_bucket

DEFAULT_WINDOW = "10 seconds"


def window_seconds(duration: str) -> float:
    """Length in seconds of a duration string such as '10 seconds' or '1 day'."""
    n, unit = duration.split()
    unit = unit.rstrip("s").lower()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return float(n) * scale


def with_cells(events: DataFrame, grid_size: float = DEFAULT_GRID) -> DataFrame:
    return (events.withColumn("cell_x", grid_cell(F.col("lat"), grid_size))
            .withColumn("cell_y", grid_cell(F.col("lng"), grid_size)))


def with_buckets(events: DataFrame, grid_size: float = DEFAULT_GRID,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``bucket``, the spatial key of the live stream."""
    cells = with_cells(events, grid_size)
    return cells.withColumn("bucket", cell_bucket(F.col("cell_x"), F.col("cell_y"), buckets))


def window_street_totals(events: DataFrame, window: str = DEFAULT_WINDOW,
                         group_cols=("bucket",), ts_col: str = "ts", also=()) -> DataFrame:
    """Severity sum, event count and first arrival per window, group and street.

    ``events`` needs ``ts_col``, ``street``, ``severity`` and the group columns.
    Windows are tumbling from the epoch: start inclusive, end exclusive.
    ``also`` names further aggregates to keep with each total.
    """
    return (events
            .groupBy(F.window(F.col(ts_col), window).alias("window"), *group_cols, "street")
            .agg(F.sum("severity").alias("severity_sum"),
                 F.count(F.lit(1)).alias("event_count"),
                 F.min(ts_col).alias("first_seen"), *also))


def street_load(formula: str, severity_sum="severity_sum", event_count="event_count") -> Column:
    """The window load of a street under a model's load formula.

    ``sum`` is the severity sum; ``log_weighted`` is the training-side figure,
    mean severity squared times ln(1 + count).
    """
    total, count = (F.col(c) if isinstance(c, str) else c for c in (severity_sum, event_count))
    if formula == "sum":
        return total
    if formula == "log_weighted":
        return F.pow(total / count, 2) * F.log1p(count)
    raise ValueError(f"unknown load formula {formula!r}")
