"""Parquet tables of a dataset folder.

A dataset folder holds one parquet table per name
(``congestion_reports``, ``report_csv_lines``, ``traffic_messages``,
``congestion_models``).  Reading is lazy: Catalyst prunes columns and pushes
filters into the parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

REPORTS = "congestion_reports"
CSV_LINES = "report_csv_lines"
MESSAGES = "traffic_messages"
MODELS = "congestion_models"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORTS)


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CSV_LINES)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODELS)
