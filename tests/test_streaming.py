"""Streaming jobs: the result does not depend on batch boundaries, and restarts add nothing."""

from __future__ import annotations

import pytest
from conftest import rows_of_spark
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.plans import pipeline, reports, stages
from hierloom.sources import read_fact_lines
from hierloom.streaming import jobs


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The small table's lines as a landing folder of several files in load order."""
    folder = str(tmp_path_factory.mktemp("landing") / "lines")
    lines = read_fact_lines(spark, small_dir)
    lines.repartitionByRange(6, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(folder)
    return folder


def bag(df):
    return rows_of_spark(df)


def test_validate_in_batches_equals_batch_job(spark, small_dir, landing, tmp_path):
    got = jobs.stream_validate(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=1)
    want = pipeline.validate_facts(spark, small_dir)
    assert bag(got) == bag(want)
    again = jobs.stream_validate(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=1)
    assert again.count() == want.count()


def test_hourly_totals_in_batches(spark, small_dir, landing, tmp_path):
    got = jobs.stream_hourly_totals(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=2)
    want = reports._validated(spark, small_dir).groupBy("partition_time").agg(F.count(F.lit(1)).alias("facts"))
    assert {r.partition_time: r.facts for r in got.collect()} == {r.partition_time: r.facts for r in want.collect()}


def test_landing_dedup_remembers_keys(spark, small_dir, landing, tmp_path):
    own = str(tmp_path / "landing")
    spark.read.parquet(landing).write.parquet(own)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = jobs.stream_landing_dedup(spark, own, out, ckpt, files_per_batch=2)
    lines = read_fact_lines(spark, small_dir)
    assert first.count() == lines.select("source_file", "line_no").distinct().count()
    # The same lines land again as new files in the landing folder: nothing new passes.
    spark.read.parquet(landing).write.mode("append").parquet(own)
    jobs.stream_landing_dedup(spark, own, out, ckpt)
    assert spark.read.parquet(out).count() == first.count()


def test_incremental_refresh_equals_full_join(spark, small_dir, landing, tmp_path):
    nodes = spark.read.parquet(f"{small_dir}/location_nodes.parquet")
    got = jobs.incremental_refresh(spark, landing, nodes, str(tmp_path / "validated"), str(tmp_path / "staged"),
                                   str(tmp_path / "ckpt"), files_per_batch=2)
    want = bag(pipeline.enrich_facts(spark, small_dir))
    assert bag(got) == want


def test_idle_refresh_changes_nothing(spark, small_dir, tmp_path):
    lines = read_fact_lines(spark, small_dir).where("loaded_at >= '2024-01-07 08:00:00' AND loaded_at < '2024-01-07 10:00:00'")
    lines.repartitionByRange(2, "loaded_at").write.parquet(str(tmp_path / "landing"))
    nodes = spark.read.parquet(f"{small_dir}/location_nodes.parquet")
    want = bag(stages.staged_facts(stages.validated_facts(lines), nodes))
    assert want
    for _ in range(2):
        got = jobs.incremental_refresh(spark, str(tmp_path / "landing"), nodes, str(tmp_path / "validated"),
                                       str(tmp_path / "staged"), str(tmp_path / "ckpt"), files_per_batch=1)
        assert bag(got.select(*schemas.STAGED_COLUMNS)) == want
