"""Intermediate tables of the corpus operators, in the shared folder the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.session import scratch_dir

#: Arrow batches are cut by size, so that a batch of very long documents stays small too.
BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables; sets the session's Arrow batch size."""
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_batches(spark: SparkSession) -> None:
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, its lineage cut.

    Lost executors then never force a recomputation of what lies before. The folder is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
