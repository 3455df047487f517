"""Session helpers: the job settings this pipeline relies on, and where it may write.

All times in the pipeline are UTC, so jobs pin the session time zone. Intermediate
results that must survive the loss of an executor go to the shared folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder unless the caller configured one (as tests do).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job of the pipeline applies to the session it is given.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small hourly batches still get several writer tasks; large inputs are sized by
    # total size over parallelism and never reach this floor.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

#: Session property naming the root folder for output zones of the catalogue jobs.
OUTPUT_ROOT_CONF = "hierloom.output.root"


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Pin the settings the pipeline's semantics depend on (UTC, dynamic overwrite, AQE)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # One task lists many hour folders; the default of one task per folder costs more than the listing.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running context (``spark.checkpoint.dir`` or ``setCheckpointDir``).
    Raises if none is set: a job must not silently fall back to local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared folder of the cluster"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for the zones the catalogue jobs write.

    ``hierloom.output.root`` if set, else a ``hierloom`` folder in the shared checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/hierloom"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder below the output root for one run of job ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def local_session(app: str = "hierloom", cores: str = "*", shuffle_partitions: int = 8,
                  scratch: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs.

    Sets a checkpoint folder only when the caller passes ``scratch``; clusters name
    their shared folder in ``spark.checkpoint.dir`` instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("HIERLOOM_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that tells later runs how far a job has come."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder in the shared checkpoint folder for intermediate tables of one job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/hierloom-{name}-{uuid.uuid4().hex}"


def stage_frames(spark: SparkSession, name: str, **frames) -> dict:
    """Write several frames in one Spark job and read them back with their lineage cut.

    The frames go to one Parquet table in the shared checkpoint folder, partitioned by
    frame name (same-named columns must share a type). Iterative jobs call this once per
    iteration: the written table survives executor loss, the plans of later iterations
    start from a plain file scan, and a frame with no rows has no partition folder, so
    emptiness is known without another job. Returns ``{name: DataFrame or None}``,
    ``None`` meaning no rows.
    """
    from pyspark.sql import functions as F

    path = scratch_dir(spark, name)
    tagged = None
    for tag, df in frames.items():
        part = df.withColumn("_frame", F.lit(tag))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    tagged.write.partitionBy("_frame").parquet(path)
    # The table serves this application only and goes when it ends.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    out = {}
    for tag, df in frames.items():
        folder = f"{path}/_frame={tag}"
        out[tag] = spark.read.parquet(folder).select(*df.columns) if path_exists(spark, folder) else None
    return out
