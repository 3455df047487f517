"""Hour folders of a partitioned zone, opened by name so that no other folder is listed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hierloom import schemas
from hierloom.session import path_exists


def hour_names(rows: DataFrame) -> list[str]:
    """The distinct hours of ``rows`` as text: at most one short value per hour of the window."""
    hours = rows.select(F.date_format(schemas.PARTITION_COL, "yyyy-MM-dd HH:mm:ss").alias("hour")).distinct()
    return sorted(r.hour for r in hours.collect())


def is_hour(names: list[str]) -> Column:
    """Condition that names the hours as literals, so that a scan opens their folders only."""
    return F.expr(f"{schemas.PARTITION_COL} IN ({', '.join(f"TIMESTAMP '{n}'" for n in names)})") if names else F.lit(False)


def hour_folder(zone: str, name: str) -> str:
    """The folder in which a partitioned write keeps an hour."""
    return f"{zone}/{schemas.PARTITION_COL}={name.replace(':', '%3A')}"


def hour_folders(spark: SparkSession, zone: str, names: list[str]) -> list[str]:
    """The folders of those hours that the zone holds, looked up side by side."""
    if not path_exists(spark, zone):
        return []
    folders = [hour_folder(zone, name) for name in names]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [folder for folder, there in zip(folders, pool.map(lambda f: path_exists(spark, f), folders)) if there]


def read_hours(spark: SparkSession, zone: str, schema: StructType, names: list[str]) -> DataFrame:
    """The rows of some hours of a zone; hours it does not hold give none."""
    folders = hour_folders(spark, zone, names)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", zone).parquet(*folders).select(schema.names)
