"""Parquet and CSV writers.

Hour-partitioned writes first *rebalance* on the hour column: adaptive execution
then gives each hour few files, splits a hot hour over several tasks and merges
tiny ones, instead of one task per hour or thousands of small files. Rows read from an
hour-partitioned zone are *gathered* already: a task holds whole hour files, so writing
them by hour again needs no shuffle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.session import mark, path_exists
from hierloom.sources.hours import hour_folders
from hierloom.sources.tables import SLOTS, VERSION_MARK, current_snapshot


#: Column of ready-made CSV lines.
CSV_TEXT = "csv_text"


def rebalanced(df: DataFrame, partition_col: str = schemas.PARTITION_COL) -> DataFrame:
    """Gather the rows by hour, so that what is derived from them row by row is written where it is."""
    return df.hint("rebalance", partition_col)


def write_partitioned(df: DataFrame, path: str, partition_col: str = schemas.PARTITION_COL,
                      mode: str = "overwrite", gathered: bool = False) -> None:
    """Write Parquet with one folder per value of ``partition_col``.

    ``mode="overwrite"`` uses dynamic partition overwrite: only the hours present in
    ``df`` are replaced, every other hour keeps its files. ``gathered`` rows are written
    where they are.
    """
    (
        (df if gathered else rebalanced(df, partition_col))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_col: str = schemas.PARTITION_COL, gathered: bool = False) -> None:
    """Replace the hour folders present in ``df`` and leave the others alone.

    It replaces, it does not merge: rows already in a replaced hour are gone.
    """
    write_partitioned(df, path, partition_col, mode="overwrite", gathered=gathered)


def replace_hours(df: DataFrame, hours: list[str], path: str, gathered: bool = False) -> None:
    """Replace each of ``hours`` by its rows in ``df``; an hour without rows there has none afterwards.

    All hours with rows go out in one write, which also notes them. It leaves the other ones alone, so those
    that the zone holds are overwritten without rows afterwards, side by side. ``df`` is evaluated once and
    must not read the hours it replaces.
    """
    written = Observation()
    seconds = F.collect_set(F.unix_seconds(schemas.PARTITION_COL)).cast("array<string>")
    replace_partitions(df.observe(written, F.array_join(seconds, ",").alias("hours")), path, gathered=gathered)
    kept = {f"{dt.datetime.fromtimestamp(int(s), dt.timezone.utc):%Y-%m-%d %H:%M:%S}" for s in written.get["hours"].split(",") if s}
    gone = hour_folders(df.sparkSession, path, sorted(set(hours) - kept))
    empty = df.sparkSession.createDataFrame([], df.drop(schemas.PARTITION_COL).schema)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda folder: empty.write.mode("overwrite").parquet(folder), gone))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet snapshot that replaces the previous one whole.

    Two slots take turns. The new snapshot overwrites the older one and counts from the moment its version
    is marked, so readers find the previous snapshot until then, also if the write fails halfway.
    """
    spark = df.sparkSession
    version, slot = current_snapshot(spark, path)
    target = [f"{path}/{name}" for name in SLOTS if f"{path}/{name}" != slot][0]
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(target)
    mark(spark, f"{target}/{VERSION_MARK}{version + 1}")


def export_csv(df: DataFrame, path: str, partition_col: str = schemas.PARTITION_COL,
               folder_col: str = schemas.EXPORT_PARTITION_COL,
               timestamp_format: str | None = None) -> None:
    """Export headerless CSV, one ``<folder_col>=<hour>`` folder per hour.

    The hour appears only in the folder name; NULL is an empty field; values are
    trimmed, and quoted when empty or holding a comma or quote (inner quotes escaped
    with a backslash). Timestamps default to millisecond precision; pass
    ``timestamp_format`` to keep more. The whole export folder is replaced.
    """
    # Static overwrite: a reused export folder must not keep hours of an earlier request.
    _csv_writer(df, partition_col, folder_col, timestamp_format).option("partitionOverwriteMode", "static").partitionBy(folder_col).csv(path)


def _csv_writer(df: DataFrame, partition_col: str, folder_col: str, timestamp_format: str | None = None, *more: str,
                gathered: bool = False):
    out = df.withColumnRenamed(partition_col, folder_col)
    writer = (out if gathered else out.hint("rebalance", *more, folder_col)).write.mode("overwrite").option("header", "false")
    return writer.option("timestampFormat", timestamp_format) if timestamp_format else writer


def replace_export_hours(df: DataFrame, path: str, partition_col: str = schemas.PARTITION_COL,
                         folder_col: str = schemas.EXPORT_PARTITION_COL, gathered: bool = False) -> None:
    """Write the hours of ``df`` into an existing CSV export; other hour folders keep their files."""
    _csv_writer(df, partition_col, folder_col, gathered=gathered).option("partitionOverwriteMode", "dynamic").partitionBy(folder_col).csv(path)


def csv_texts(df: DataFrame, partition_col: str = schemas.PARTITION_COL) -> DataFrame:
    """The CSV lines of gathered rows, many in one text: ``partition_col, csv_text``.

    The lines are those that :func:`export_csv` writes. Exports that share whole hours can share these texts,
    so that a row is formatted once, however many exports it goes to.
    """
    def joined_lines(batches):
        """One text for the lines of an hour that follow each other in a batch."""
        for batch in batches:
            hours, lines = batch.columns
            if len(lines):
                seconds = hours.cast(pa.int64()).to_numpy()
                first = np.flatnonzero(np.r_[True, seconds[1:] != seconds[:-1]])
                grouped = pa.ListArray.from_arrays(pa.array(np.r_[first, len(lines)], pa.int32()), lines.cast(pa.string()))
                yield pa.RecordBatch.from_arrays([hours.take(pa.array(first)), pc.binary_join(grouped, "\n")], ["hour", CSV_TEXT])

    line = F.to_csv(F.struct(*[c for c in df.columns if c != partition_col]))
    texts = df.select(F.col(partition_col).alias("hour"), line.alias("line")).mapInArrow(joined_lines, f"hour timestamp, {CSV_TEXT} string")
    return texts.withColumnRenamed("hour", partition_col)


def export_csv_folders(df: DataFrame, folders: dict[int, str], root: str, id_col: str = "request_id",
                       partition_col: str = schemas.PARTITION_COL, folder_col: str = schemas.EXPORT_PARTITION_COL,
                       gathered: bool = False) -> None:
    """Export the rows of many ids as CSV in one write, then give each id's part its own folder.

    ``folders`` maps each id to a folder below ``root`` that does not exist yet; an id without rows gets an
    empty one. Text and hour folders are those of :func:`export_csv`. Instead of rows, ``df`` may hold the
    texts of :func:`csv_texts`.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = {i: f"{root}/{folder.strip('/')}" for i, folder in folders.items()}
    if len(set(paths.values())) < len(paths):
        raise ValueError("two exports name the same folder")
    if taken := [p for p in paths.values() if path_exists(spark, p)]:
        raise FileExistsError(f"an export is there already: {taken[0]}")
    parts = f"{root}/_parts-{uuid.uuid4().hex}"
    # The folder is new, so there are no hours to keep, and the files need not be moved once more.
    writer = _csv_writer(df, partition_col, folder_col, None, id_col, gathered=gathered).option("partitionOverwriteMode", "static")
    writer = writer.partitionBy(id_col, folder_col)
    if CSV_TEXT in df.columns:
        writer.text(parts)
        _rename_texts(spark, parts)
    else:
        writer.csv(parts)
    for i, path in paths.items():
        source, target = jvm.org.apache.hadoop.fs.Path(f"{parts}/{id_col}={i}"), jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(conf)
        fs.mkdirs(target.getParent() if fs.exists(source) else target)
        if fs.exists(source) and not fs.rename(source, target):
            raise OSError(f"could not move an export to {path}")
    rest = jvm.org.apache.hadoop.fs.Path(parts)
    rest.getFileSystem(conf).delete(rest, True)


def _rename_texts(spark, folder: str) -> None:
    """Give the text files below a folder the ending of CSV files."""
    # The class is looked up once, since each lookup asks the JVM several times.
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def rename(uri: str) -> None:
        file = unquote(uri)
        if not fs.rename(to_path(file), to_path(file.removesuffix(".txt") + ".csv")):
            raise OSError(f"could not rename {file}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(rename, spark.read.text(folder).inputFiles()))
