"""Repeatable training samples of the report history.

Sampling keys are hashes of the report id (see ``functions.sampling``), so a
sample is the same on every run and cluster size, and copies of a report are
kept or dropped together.  Exact-size samples keep the n rows with the smallest
keys, cut at the exact n-th key (see ``order_stats.first_by_hash``); n is the
feature here, a fixed training-set size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.functions.sampling import in_fraction, sample_hash
from jamsight.operators import reports as rep
from jamsight.operators.order_stats import first_by_hash, first_rows, values_at_positions
from jamsight.sources import tables
from jamsight.plans.sqlparts import not_nan, street_ok

SEED = 42
FRACTION = 0.1
SAMPLE_SIZE = 50_000


def _rows(spark, tables_dir) -> DataFrame:
    return rep.training_rows(tables.reports(spark, tables_dir))


def sample_fraction(rows: DataFrame, id_col: str = "report_id", seed: int = SEED,
                    fraction: float = FRACTION) -> DataFrame:
    key = sample_hash(F.col(id_col).cast("string"), seed)
    return rows.filter(in_fraction(key, fraction))


def sample_reports_fraction(spark: SparkSession, tables_dir: str, seed: int = SEED,
                            fraction: float = FRACTION) -> DataFrame:
    """A repeatable ``fraction`` sample of training rows."""
    return sample_fraction(_rows(spark, tables_dir), seed=seed, fraction=fraction)


def limit_history(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Training rows of the ``n`` smallest distinct report ids, repeats included.

    The distinct ids are kept while the n-th smallest is searched, so the
    history is read once for it.  It is then applied as a plain filter (pushed
    into the scan), so no join is needed.
    """
    rows = _rows(spark, tables_dir)
    ids = rows.select("report_id").distinct().persist()
    try:
        total = ids.count()
        if total <= n:
            return rows
        cutoff = values_at_positions(ids, "report_id", [n], total)[n]
    finally:
        ids.unpersist()
    return rows.filter(F.col("report_id") <= F.lit(cutoff))


def sample_exact_reports(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE,
                         seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) training rows with the smallest sampling keys."""
    rows = _rows(spark, tables_dir).withColumn(
        "_h", sample_hash(F.col("report_id").cast("string"), seed))
    return first_by_hash(rows, "_h", ["report_id"], n).select("report_id", "street", "severity")


def union_training_samples(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE,
                           seed: int = SEED, fraction: float = FRACTION) -> DataFrame:
    """Fractional samples of the history table and of the landed CSV exports,
    appended (duplicates kept) and cut to ``n`` rows by sampling key."""
    from jamsight.plans.landing import csv_report_scan

    a = (_rows(spark, tables_dir)
         .select(F.lit("A").alias("source"), F.col("report_id").cast("string").alias("id"),
                 "street", "severity"))
    b = (csv_report_scan(spark, tables_dir)
         .filter(F.col("street").isNotNull() & F.col("severity").isNotNull()
                 & F.col("report_code").isNotNull())
         .select(F.lit("B").alias("source"), F.col("report_code").alias("id"), "street",
                 "severity"))
    both = a.unionByName(b).withColumn("_h", sample_hash(F.col("id"), seed))
    sampled = both.filter(in_fraction(F.col("_h"), fraction))
    return first_rows(sampled, "_h", ["source", "id"], n).select("source", "id", "street",
                                                                 "severity")


# Reference SQL (DuckDB) of the samples.
_ROWS = f"""
SELECT report_id, street, severity,
       ('0x' || substr(md5('42:' || report_id::VARCHAR), 1, 8))::UBIGINT AS h
FROM congestion_reports WHERE {street_ok()} AND {not_nan('severity')}"""

FRACTION_SAMPLE_SQL = f"""
SELECT report_id, street, severity FROM ({_ROWS}) WHERE h < 0.1 * 4294967296"""

HISTORY_HEAD_SQL = f"""
WITH r AS ({_ROWS}),
ids AS (SELECT DISTINCT report_id FROM r ORDER BY report_id LIMIT 50000)
SELECT report_id, street, severity FROM r WHERE report_id IN (SELECT report_id FROM ids)"""

EXACT_SAMPLE_SQL = f"""
SELECT report_id, street, severity FROM ({_ROWS}) ORDER BY h, report_id LIMIT 50000"""
