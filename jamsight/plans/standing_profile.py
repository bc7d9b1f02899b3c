"""Monthly training from a standing street profile.

The profile holds one row of sums per street.  Sums merge, so a month's run
reads only that month's reports and adds them to the profile of the month
before; the history is never read again.  Every month has its own version of
the profile, and a version that is complete is not computed again, so a
repeated run counts no report twice.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.functions.timeparts import utc_month
from jamsight.operators import reports as rep
from jamsight.plans.training import grouped_models
from jamsight.session import fresh_path, matching_paths
from jamsight.sources import tables

PROFILE = "street string, severity_sum double, report_count long"
MODEL = "level string, centroid double, mean double, scale double, streets long, training_rows long, month date"


def complete_months(spark: SparkSession, folder: str) -> list[dt.date]:
    """Months with a completely written part, in order."""
    return sorted(dt.date.fromisoformat(path.split("month=")[1][:10])
                  for path in matching_paths(spark, f"{folder}/month=*/_SUCCESS"))


def add_month(spark: SparkSession, reports: DataFrame, table: str, month: dt.date) -> None:
    """Adds the reports that start in a UTC month to the standing profile.

    Months come in order of time; one that is there already stays as it is.
    """
    known = complete_months(spark, f"{table}/profiles")
    if month in known:
        return
    if known and month < known[-1]:
        raise ValueError(f"the profile goes on to {known[-1]:%Y-%m} already")
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=31)).replace(day=1)
    rows = rep.training_rows(reports.where((F.col("start_time") >= F.lit(start)) & (F.col("start_time") < F.lit(end))))
    profile = rows.groupBy("street").agg(F.sum("severity").alias("severity_sum"), F.count("*").alias("report_count"))
    if known:
        before = spark.read.schema(PROFILE).parquet(f"{table}/profiles/month={known[-1]}")
        profile = profile.unionByName(before).groupBy("street").agg(
            *[F.sum(c).alias(c) for c in ("severity_sum", "report_count")])
    profile.write.mode("overwrite").parquet(f"{table}/profiles/month={month}")


def train_months(spark: SparkSession, table: str) -> None:
    """Fits and stores the model of every month whose profile has none yet, all months together."""
    trained = {p.split("month=")[1][:10] for p in matching_paths(spark, f"{table}/models/month=*")}
    waiting = [str(m) for m in complete_months(spark, f"{table}/profiles") if str(m) not in trained]
    if not waiting:
        return
    mean = F.col("severity_sum") / F.col("report_count")
    profiles = (spark.read.schema(f"{PROFILE}, month date").parquet(f"{table}/profiles")
                .where(F.col("month").isin([dt.date.fromisoformat(m) for m in waiting]))
                .withColumn("load", F.pow(mean, 2) * F.log1p("report_count")))
    size = profiles.groupBy("month").agg(F.count("*").alias("streets"), F.sum("report_count").alias("training_rows"))
    (grouped_models(profiles, "month").drop("streets").join(size, "month")
     .write.mode("append").partitionBy("month").parquet(f"{table}/models"))


def read_models(spark: SparkSession, table: str) -> DataFrame:
    """(month, level, centroid, mean, scale, streets, training_rows) of all months trained so far."""
    models = (spark.read.schema(MODEL).parquet(f"{table}/models") if matching_paths(spark, f"{table}/models")
              else spark.createDataFrame([], MODEL))
    return models.select("month", "level", "centroid", "mean", "scale", "streets", "training_rows")


def retrain_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the congestion levels drift from month to month, each month adding its reports to the profile."""
    reports = tables.reports(spark, tables_dir)
    months = rep.training_rows(reports, extra_cols=("start_time",)).select(
        utc_month(F.col("start_time")).alias("month")).distinct().collect()
    table = fresh_path(spark, "standing-profile")
    for month in sorted(r.month for r in months):
        add_month(spark, reports, table, month)
    train_months(spark, table)
    return read_models(spark, table)
