"""Corrections of delivered results: hours that count facts twice, and exports that late lines have outdated.

Both find the hours concerned first and write nothing else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hierloom import schemas
from hierloom.operators import joins
from hierloom.plans.stages import EXPORT_COLUMNS
from hierloom.session import stage_frames
from hierloom.sinks import replace_export_hours, replace_hours
from hierloom.sources.hours import hour_names, is_hour, read_hours

#: End of the name under which a file is sent again.
RESENT = "_resend.csv"

#: A staged fact with the time its line landed.
LANDED_FACT = StructType([schemas.FACT_LINES["loaded_at"], *schemas.STAGED_FACT.fields])

#: A validated fact with the landed line it comes from.
TRACED_FACT = StructType([*schemas.FACT_LINES.fields[:2], *schemas.VALIDATED_FACT.fields])


def doubled_files(lines: DataFrame) -> DataFrame:
    """Files whose lines would count twice: ``source_file, replaced``.

    ``replaced`` files were sent again under another name, and the later file counts in their place. The
    others hold a line number more than once, because they were ingested again. The line numbers of a file
    are counted as bits, 64 to a group, so that few groups are shuffled.
    """
    bit = F.expr("shiftleft(1L, line_no & 63)")
    blocks = lines.groupBy("source_file", F.shiftright("line_no", 6).alias("block")).agg(F.count("*").alias("rows"), F.bit_or(bit).alias("places"))
    files = blocks.groupBy("source_file").agg(F.sum("rows").alias("rows"), F.sum(F.bit_count("places")).alias("places"))
    resent = files.where(F.col("source_file").endswith(RESENT)).select(
        F.regexp_replace("source_file", f"{RESENT}$".replace(".", r"\."), ".csv").alias("source_file"), F.lit(True).alias("replaced"))
    return files.join(resent, "source_file", "left").where("replaced OR rows > places").select(
        "source_file", F.coalesce("replaced", F.lit(False)).alias("replaced"))


def repair_doubled_hours(spark: SparkSession, lines: DataFrame, validated_dir: str, staged_dir: str,
                         occurrences: DataFrame) -> DataFrame:
    """Rebuild the staged hours in which a fact counts twice because its file landed twice.

    ``validated_dir`` holds all validated facts by hour, each with its file and line number. Of a file sent
    again under another name only the later version counts, even where they differ; of a line ingested more
    than once, one copy. Equal lines at different places of a file are separate facts. Returns the rows of
    the rebuilt hours; an hour may have none left. Other hours keep their files.
    """
    files = stage_frames(spark, "doubled", files=doubled_files(lines))["files"]
    if files is None:
        return spark.createDataFrame([], schemas.STAGED_FACT)
    facts = spark.read.schema(TRACED_FACT).parquet(validated_dir)
    suspects = joins.sized_join(facts, files, "source_file")
    place = ["source_file", "line_no", schemas.PARTITION_COL]
    surplus = suspects.groupBy(*place).agg(F.max("replaced").alias("replaced"), F.count("*").alias("copies")).where("replaced OR copies > 1")
    hours = hour_names(surplus)
    rows = joins.sized_join(read_hours(spark, validated_dir, TRACED_FACT, hours), files, "source_file", "left")
    # The smallest of the copies, so that every evaluation finds the same one.
    copies = rows.where("NOT replaced").groupBy("source_file", "line_no").agg(F.min(F.struct(*schemas.VALIDATED_COLUMNS)).alias("fact"))
    single = rows.where("replaced IS NULL").select(*schemas.VALIDATED_COLUMNS).unionByName(copies.select("fact.*"))
    replace_hours(joins.attach_nodes(single, occurrences).select(*schemas.STAGED_COLUMNS), hours, staged_dir)
    return read_hours(spark, staged_dir, schemas.STAGED_FACT, hours)


def refresh_stale_exports(spark: SparkSession, selected: DataFrame, folders: dict[int, str], export_root: str,
                          gathered: bool = False) -> DataFrame:
    """Export again the hours that have gained rows since their request was served.

    ``selected`` pairs requests with the staged rows they select now: ``request_id``, ``requested_at``, the
    row's ``loaded_at`` and the export's columns. ``folders`` maps a request to its export below
    ``export_root``. Returns all rows of the hours written; other hour folders keep their files. ``selected``
    is read once for each request, but only in its stale hours if it comes from a zone, ``gathered`` by hour.
    """
    hour = ["request_id", schemas.PARTITION_COL]
    stale = stage_frames(spark, "stale-exports", hours=selected.where("loaded_at > requested_at").select(*hour).distinct())["hours"]
    if stale is None:
        return selected.select("request_id", *EXPORT_COLUMNS).where("false")
    late = [r.request_id for r in stale.select("request_id").distinct().collect()]

    def export(request_id: int) -> None:
        asked = F.col("request_id") == request_id
        own = selected.where(asked & is_hour(hour_names(stale.where(asked)))).select(*EXPORT_COLUMNS)
        replace_export_hours(own, f"{export_root}/{folders[request_id].strip('/')}", gathered=gathered)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(export, late))
    return joins.sized_join(selected, stale, hour, "left_semi").select("request_id", *EXPORT_COLUMNS)
