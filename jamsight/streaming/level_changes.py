"""Alerts on change: a street's level is reported when it differs from the one before."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamsight.operators.rerouting import scored_totals
from jamsight.operators.scoring import ModelBundle
from jamsight.operators.windows import DEFAULT_WINDOW
from jamsight.session import matching_paths, remove_path
from jamsight.streaming.jobs import (BATCH_COLUMN, DEFAULT_LATENESS, _start, batch_folder, stream_window_totals,
                                     write_batch)

STATE = "window_start timestamp, bucket int, street string, level string, load double"


def changed_levels(decisions: DataFrame) -> DataFrame:
    """``decisions`` with ``previous_level``, without those that repeat the level before."""
    order = Window.partitionBy("bucket", "street").orderBy("window_start")
    return (decisions.withColumn("previous_level", F.lag("level").over(order))
            .filter(~F.col("level").eqNullSafe(F.col("previous_level"))))


def start_level_change_stream(feed: DataFrame, bundle: ModelBundle, out_dir: str, checkpoint: str,
                              window: str = DEFAULT_WINDOW, lateness: str = DEFAULT_LATENESS,
                              trigger: dict | None = None):
    """Writes level changes per bucket and street to ``changes`` below ``out_dir``.

    Windows close in order, so a micro-batch needs only the last level of each
    street before it.  ``levels`` holds these, one folder per micro-batch with
    closed windows; a repeated micro-batch starts from the folder before its own
    and replaces what it wrote.  Folders that this run wrote and no longer needs go.
    """
    totals = stream_window_totals(feed, window, lateness)
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = scored_totals(batch, bundle).select(
            "window_start", "bucket", "street", "level", "load").persist()
        if not scored.isEmpty():
            # A folder counts once Spark has marked it as complete.
            known = [int(p.split(f"{BATCH_COLUMN}=")[1].split("/")[0])
                     for p in matching_paths(spark, f"{out_dir}/levels/{BATCH_COLUMN}=*/_SUCCESS")]
            before = max((b for b in known if b < batch_id), default=None)
            last = (spark.createDataFrame([], STATE) if before is None
                    else spark.read.schema(STATE).parquet(batch_folder(f"{out_dir}/levels", before)))
            both = last.withColumn("_old", F.lit(True)).unionByName(scored.withColumn("_old", F.lit(False)))
            write_batch(changed_levels(both).filter(~F.col("_old")).select(
                "window_start", "bucket", "street", "previous_level", "level", "load"),
                f"{out_dir}/changes", batch_id)
            newest = both.groupBy("bucket", "street").agg(
                F.max(F.struct("window_start", "level", "load")).alias("n"))
            write_batch(newest.select("n.window_start", "bucket", "street", "n.level", "n.load"),
                        f"{out_dir}/levels", batch_id)
            written.append(batch_id)
            while len(written) > 2:
                remove_path(spark, batch_folder(f"{out_dir}/levels", written.pop(0)))
        scored.unpersist()

    return _start(totals.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
