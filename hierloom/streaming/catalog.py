"""Runnable streaming jobs over a folder of input tables: ``(spark, data_dir)``.

The landed lines are streamed from the ``fact_lines`` table as files arrive; each run
uses fresh output and checkpoint folders below the session's output root and drains
what has landed (``availableNow``) before returning the result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hierloom.session import fresh_dir
from hierloom.sources import read_location_nodes, table_path
from hierloom.streaming import jobs


def _paths(spark: SparkSession, data_dir: str, name: str):
    root = fresh_dir(spark, name)
    return table_path(data_dir, "fact_lines"), f"{root}/out", f"{root}/checkpoint"


def stream_validate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate lines continuously into the hour-partitioned validated table."""
    return jobs.stream_validate(spark, *_paths(spark, data_dir, "stream-validated"))


def stream_enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach newly validated facts to their reached tree nodes continuously."""
    source, out, ckpt = _paths(spark, data_dir, "stream-staged")
    return jobs.stream_enrich(spark, source, read_location_nodes(spark, data_dir), out, ckpt)


def stream_landing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each landed line once, even when its file is ingested again."""
    return jobs.stream_landing_dedup(spark, *_paths(spark, data_dir, "stream-dedup"))


def stream_late_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for validated lines landing more than two days late."""
    return jobs.stream_late_line_alerts(spark, *_paths(spark, data_dir, "stream-alerts"))


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running validation outcome counts per landing hour."""
    return jobs.stream_reject_counts(spark, *_paths(spark, data_dir, "stream-rejects"))


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live fact count and notional per validated hour."""
    return jobs.stream_hourly_totals(spark, *_paths(spark, data_dir, "stream-totals"))


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and lines landed per landing hour."""
    return jobs.stream_file_arrivals(spark, *_paths(spark, data_dir, "stream-arrivals"))


def stream_restate_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often late deliveries forced each validated hour to be rebuilt."""
    return jobs.stream_restate_queue(spark, *_paths(spark, data_dir, "stream-restates"))


def hourly_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the validated and staged tables current as lines land; return the staged table."""
    root = fresh_dir(spark, "refresh")
    return jobs.incremental_refresh(
        spark, table_path(data_dir, "fact_lines"), read_location_nodes(spark, data_dir),
        f"{root}/validated", f"{root}/staged", f"{root}/checkpoint",
    )
