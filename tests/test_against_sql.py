"""Each job against an independent SQL statement of the same result, run in DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck

from hierloom.plans import pipeline, reports, treereports
from hierloom.plans import sql_statements as sql
from hierloom.streaming import catalog as streams

CASES = [
    (pipeline.validate_facts, sql.VALIDATED_FACTS),
    (pipeline.parse_fact_lines, sql.PARSED_FACT_LINES),
    (pipeline.reject_report, sql.REJECTED_LINES),
    (pipeline.reject_counts_by_file, sql.OUTCOME_COUNTS_BY_FILE),
    (pipeline.reject_counts_by_day, sql.OUTCOME_COUNTS_BY_LOAD_DAY),
    (pipeline.validate_tree, sql.TREE_SNAPSHOT),
    (pipeline.tree_roots, sql.TREE_ROOTS),
    (pipeline.tree_children, sql.ROOT_CHILDREN),
    (pipeline.tree_levels, sql.TREE_LEVELS),
    (pipeline.level_join, sql.DEPTH_TWO_JOIN),
    (pipeline.enrich_facts, sql.STAGED_FACTS),
    (pipeline.retrieve_window, sql.RETRIEVED_WINDOW),
    (pipeline.request_windows, sql.REQUEST_WINDOWS),
    (reports.top_nodes_by_notional, sql.TOP_NODES_BY_NOTIONAL),
    (reports.notional_quality_by_hour, sql.NOTIONAL_QUALITY_BY_HOUR),
    (reports.hour_partition_manifest, sql.HOUR_PARTITION_MANIFEST),
    (reports.double_ingested_rows, sql.DUPLICATE_LANDING_ROWS),
    (reports.dedup_accepted_facts, sql.FACT_COPIES),
    (reports.lateness_profile, sql.LATENESS_BY_EVENT_DAY),
    (reports.restate_plan, sql.RESTATE_BY_LOAD_HOUR),
    (reports.out_of_window_facts, sql.OUT_OF_WINDOW_FACTS),
    (reports.file_inventory, sql.FILE_INVENTORY),
    (reports.running_notional_by_node, sql.RUNNING_NOTIONAL_BY_NODE),
    (reports.partition_gaps, sql.MISSING_HOURS),
    (treereports.unmatched_facts, sql.UNMATCHED_FACTS),
    (treereports.fact_fanout_check, sql.FACT_FANOUT),
    (treereports.hourly_notional_by_location, sql.NOTIONAL_BY_HOUR_AND_LABEL),
    (treereports.staged_rows_by_depth, sql.STAGED_ROWS_BY_DEPTH),
    (treereports.mixed_depth_hours, sql.MIXED_DEPTH_HOURS),
    (treereports.tree_depth_profile, sql.DEPTH_PROFILE),
    (treereports.tree_audit, sql.TREE_PROBLEMS),
    (pipeline.end_to_end_refresh, sql.REQUEST_EXPORT_ROWS),
    (pipeline.request_export_counts, sql.REQUEST_EXPORT_COUNTS),
    (pipeline.previous_day_join, sql.PREVIOUS_DAY_STAGED),
    (pipeline.late_data_restate, sql.LATE_RESTATED_HOURS),
    (pipeline.dynamic_partition_overwrite, sql.TWO_LOADS_REPLACED_BY_HOUR),
    (treereports.node_ancestor_paths, sql.ANCESTOR_PATHS),
    (treereports.subtree_sizes, sql.SUBTREE_SIZES),
    (treereports.subtree_notional_rollup, sql.SUBTREE_NOTIONAL),
    (treereports.daily_notional_by_root, sql.DAILY_NOTIONAL_BY_ROOT),
    (treereports.root_hour_over_hour, sql.ROOT_HOUR_OVER_HOUR),
    (treereports.export_with_ancestry, sql.FACTS_WITH_ANCESTRY),
    (treereports.cycle_members, sql.SHORTEST_CYCLES),
    (reports.notional_outliers, sql.NOTIONAL_OUTLIERS),
    (reports.heavy_hitter_nodes, sql.HEAVY_HITTERS),
    (streams.stream_late_line_alerts, sql.LATE_LINE_ALERTS),
    (streams.stream_hourly_totals, sql.HOURLY_TOTALS),
    (streams.stream_reject_counts, sql.OUTCOMES_BY_LOAD_HOUR),
    (streams.stream_landing_dedup, sql.DISTINCT_LANDED_LINES),
    (streams.stream_file_arrivals, sql.FILE_ARRIVALS_BY_LOAD_HOUR),
    (streams.stream_restate_queue, sql.REBUILDS_BY_HOUR),
    (streams.stream_validate_facts, sql.VALIDATED_FACTS),
    (streams.stream_enrich_facts, sql.STAGED_FACTS),
    (streams.hourly_incremental_refresh, sql.STAGED_FACTS),
    (pipeline.repair_doubled_hours, sql.REPAIRED_HOURS),
    (pipeline.refresh_stale_exports, sql.STALE_EXPORT_ROWS),
    (treereports.tree_reorg_impact, sql.REORGANISED_ROOTS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, statement):
    assert_same_rows(job(spark, small_dir), duck(small_dir), statement)


# Every case but the ones that write many hour folders per run (covered on the small tables).
SLOW_WRITERS = {"end_to_end_refresh", "stream_validate_facts", "stream_enrich_facts", "hourly_incremental_refresh"}
ODD_CASES = [c for c in CASES if c[0].__name__ not in SLOW_WRITERS]


@pytest.mark.parametrize("job,statement", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, odd_dir, job, statement):
    """Nulls, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), statement)
