"""A standing decision table that runs merge into by key.

Each run's decisions replace the stored rows of the same
(window_start, bucket, street); keys the run does not produce stay as they
were.  A run never changes stored files: it writes the days that it touches,
merged with what they held, to a new ``run=N`` folder.  Spark marks that folder
complete in one step at the end of its commit.  Readers take each day from the
newest complete run, so a run that fails at any point leaves the table as it
was, and repeating a run changes nothing.  Folders that newer runs have
replaced may be removed at any time by whoever keeps the table; runs must
follow one another.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.functions.timeparts import utc_date
from jamsight.session import matching_paths, work_dir

KEY = ["window_start", "bucket", "street"]
PARTITION = "window_date"
SCHEMA = ("window_start timestamp, window_end timestamp, bucket int, street string, load double, "
          "load_z double, level string, alternatives array<string>")
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


def merge_decisions(spark: SparkSession, new: DataFrame, table_path: str) -> None:
    """Upsert ``new`` decisions into the table at ``table_path`` by key."""
    work_dir(spark)
    new = new.select(*COLUMNS).withColumn(PARTITION, utc_date(F.col("window_start"))).checkpoint()
    touched = {str(row[0]) for row in new.select(PARTITION).distinct().collect()}
    stored = {day: path for day, path in _current_days(spark, table_path).items() if day in touched}
    kept = (_read(spark, stored.values()).join(new.select(*KEY), KEY, "left_anti")
            .withColumn(PARTITION, utc_date(F.col("window_start"))))
    runs = [_run_number(path) for path in matching_paths(spark, f"{table_path}/run=*")]
    (kept.select(*new.columns).unionByName(new).write.partitionBy(PARTITION)
     .parquet(f"{table_path}/run={max(runs, default=0) + 1}"))


def read_decisions(spark: SparkSession, table_path: str) -> DataFrame:
    """The current decision table, one row per key."""
    return _read(spark, _current_days(spark, table_path).values())


def _read(spark: SparkSession, folders) -> DataFrame:
    folders = list(folders)
    return (spark.read.schema(SCHEMA).parquet(*folders) if folders
            else spark.createDataFrame([], SCHEMA)).select(*COLUMNS)


def _run_number(path: str) -> int:
    return int(re.search(r"/run=(\d+)", path).group(1))


def _current_days(spark: SparkSession, table_path: str) -> dict:
    """Each stored day's folder in the newest complete run that holds the day."""
    complete = {_run_number(path) for path in matching_paths(spark, f"{table_path}/run=*/_SUCCESS")}
    days = matching_paths(spark, f"{table_path}/run=*/{PARTITION}=*")
    return {path.rsplit("=", 1)[1]: path for path in sorted(days, key=_run_number)
            if _run_number(path) in complete}
