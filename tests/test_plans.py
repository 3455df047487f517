"""Physical plans: pruning reaches the scan, and the join never shuffles the facts for a small tree."""

from __future__ import annotations

from hierloom.operators import quality
from hierloom.operators.joins import sized_join
from hierloom.plans import stages
from hierloom.sinks import write_partitioned
from hierloom.sources import read_fact_lines, read_location_nodes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_prunes_hour_folders(spark, small_dir, tmp_path):
    facts = stages.validated_facts(read_fact_lines(spark, small_dir))
    out = str(tmp_path / "validated")
    write_partitioned(facts, out)
    window = stages.window_rows(stages.read_validated(spark, out), "2024-01-07", "2024-01-08")
    plan = plan_of(window)
    assert "PartitionFilters: [isnotnull(partition_time" in plan
    assert "2024-01-07" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    lines = read_fact_lines(spark, small_dir)
    plan = plan_of(stages.validated_facts(lines))
    assert "ReadSchema: struct<line:string>" in plan


def test_small_tree_is_broadcast(spark, small_dir):
    facts = stages.validated_facts(read_fact_lines(spark, small_dir))
    staged = stages.staged_facts(facts, read_location_nodes(spark, small_dir))
    plan = plan_of(staged)
    assert "BroadcastHashJoin" in plan
    assert plan.count("FileScan parquet") - plan.count("location_nodes") >= 1


def test_few_but_wide_rows_are_not_broadcast(spark):
    facts = spark.range(100).withColumnRenamed("id", "node_key")
    wide = spark.range(20).selectExpr("id AS node_key", "repeat('x', 1000) AS path")
    assert "ResolvedHint (strategy=broadcast)" in sized_join(facts, wide, "node_key", max_bytes=30_000)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in sized_join(facts, wide, "node_key", max_bytes=10_000)._jdf.queryExecution().analyzed().toString()


def test_a_line_is_split_once(spark, small_dir):
    for parsed in (stages.validated_facts, quality.classify_lines):
        plan = parsed(read_fact_lines(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(line") == 1
