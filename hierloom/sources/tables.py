"""Scans with declared schemas.

Parquet binds by name, so a declared schema both types and prunes the scan; the
result always comes back in declared column order, also when a partition column
is recovered from folder names (Spark appends those last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hierloom import schemas


#: Folders in which snapshots of a table take turns, and the file that gives a finished one its version.
SLOTS = ("even", "odd")
VERSION_MARK = "_VERSION-"


def current_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Version and folder of the newest finished snapshot below ``path``; ``(0, None)`` if there is none."""
    found = []
    for slot in SLOTS:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{slot}")
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        found += [(int(n[len(VERSION_MARK):]), f"{path}/{slot}") for n in names if n.startswith(VERSION_MARK)]
    return max(found, default=(0, None))


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest finished snapshot of a table that :func:`hierloom.sinks.write_snapshot` keeps."""
    folder = current_snapshot(spark, path)[1]
    if folder is None:
        raise FileNotFoundError(f"no finished snapshot in {path}")
    return read_table(spark, folder, schema)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet under a declared schema, in declared column order.

    For an hour-partitioned folder the partition column comes from folder names, and a
    filter on it prunes folders before any file is opened.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def read_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fact lines as landed: ``source_file, line_no, loaded_at, line``."""
    return read_table(spark, table_path(data_dir, "fact_lines"), schemas.FACT_LINES)


def read_location_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location forest as an adjacency list: ``node_id, parent_id, location``."""
    return read_table(spark, table_path(data_dir, "location_nodes"), schemas.LOCATION_NODES)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """User export requests."""
    return read_table(spark, table_path(data_dir, "retrieval_requests"), schemas.RETRIEVAL_REQUESTS)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV files as raw text lines with their file path: ``source_file, line``.

    Lines are parsed afterwards with :mod:`hierloom.functions.parsing`, so a bad field
    never depends on which columns a later query selects.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )
