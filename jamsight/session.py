"""Spark session helpers: a configured local session and a shared work folder."""

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(app: str = "jamsight", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local session with AQE, UTC time and the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that stage tables or keep streaming checkpoints write below it.  A
    local-mode session without the setting gets a fresh temporary folder; on
    a cluster the setting is required, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="jamsight-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the work folder."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def use_durable_state(spark: SparkSession) -> None:
    """Keeps the state of streams started from now on in RocksDB, with small checkpoints of what changed.

    State may then exceed the executors' memory.  Streams with a checkpoint go
    on with the kind of state that they have.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")


def matching_paths(spark: SparkSession, pattern: str) -> list:
    """Paths that match a glob pattern on its file system; none if nothing does."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().toString() for status in found or ()]


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file on its file system; a file that is gone, or whose target exists, is left alone."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source, target = path(source), path(target)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(source) and not fs.exists(target):
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")


def small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """A broadcast hint for a table of at most ``rows`` rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
