"""The three stages of the hourly batch as DataFrame functions, and their zone writers.

validate: raw lines -> typed, checked facts bucketed by event hour (one narrow pass);
enrich:   facts -> facts with the label and depth of their reached tree node (one join);
retrieve: staged facts -> the hours of a date window, exported as headerless CSV.

Each stage reads the previous zone, so stages can run apart; every zone write
replaces only the hours present in its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.functions.timecols import in_window
from hierloom.operators import joins, quality, tree
from hierloom.sinks import export_csv, write_partitioned, write_snapshot
from hierloom.sources import read_snapshot, read_table


def validated_facts(lines: DataFrame, as_of=schemas.AS_OF, window_start=schemas.WINDOW_START,
                    window_end=schemas.WINDOW_END) -> DataFrame:
    """Validate stage for facts: ``node_key, notional, event_time, partition_time``."""
    return quality.validate(lines, as_of, window_start, window_end)


def validated_tree(nodes: DataFrame) -> DataFrame:
    """Validate stage for the tree: only the NOT NULL key rule; everything else stays."""
    return quality.require_not_null(nodes, schemas.LOCATION_NODES).select(*schemas.TREE_COLUMNS)


def staged_facts(facts: DataFrame, nodes: DataFrame, max_depth: int = schemas.MAX_DEPTH, by: str | None = None) -> DataFrame:
    """Join stage: every fact with each reached occurrence of its node (label, depth).

    The tree is walked once; the occurrences are measured so the join can broadcast them
    when they are proven small, leaving the facts unshuffled. ``by`` is that of
    :func:`hierloom.operators.joins.sized_join`.
    """
    occurrences = tree.levels(nodes, max_depth=max_depth)
    staged = joins.attach_nodes(facts, occurrences, by=by)
    return staged.select(*schemas.STAGED_COLUMNS)


def window_rows(staged: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Retrieve stage selection: staged rows whose hour bucket lies in the date window."""
    return staged.filter(in_window(F.col(schemas.PARTITION_COL), start, end, closed))


EXPORT_COLUMNS = ["node_key", "notional", "event_time", "location", schemas.PARTITION_COL]


# ---------------------------------------------------------------- zone runners

def run_validate(lines: DataFrame, nodes: DataFrame, validated_dir: str, tree_dir: str,
                 as_of=schemas.AS_OF, window_start=schemas.WINDOW_START,
                 window_end=schemas.WINDOW_END) -> None:
    """Write the validated zone: facts by hour (dynamic overwrite) and the tree snapshot."""
    write_partitioned(validated_facts(lines, as_of, window_start, window_end), validated_dir)
    write_snapshot(validated_tree(nodes), tree_dir)


def read_validated(spark: SparkSession, validated_dir: str) -> DataFrame:
    return read_table(spark, validated_dir, schemas.VALIDATED_FACT)


def read_tree_snapshot(spark: SparkSession, tree_dir: str) -> DataFrame:
    return read_snapshot(spark, tree_dir, schemas.LOCATION_NODES)


def read_staged(spark: SparkSession, staged_dir: str) -> DataFrame:
    return read_table(spark, staged_dir, schemas.STAGED_FACT)


def run_enrich(spark: SparkSession, validated_dir: str, tree_dir: str, staged_dir: str,
               window_start=schemas.WINDOW_START, window_end=schemas.WINDOW_END,
               max_depth: int = schemas.MAX_DEPTH) -> None:
    """Join stage over zones: windowed validated facts + tree snapshot -> staged zone, one write."""
    facts = window_rows(read_validated(spark, validated_dir), window_start, window_end)
    staged = staged_facts(facts, read_tree_snapshot(spark, tree_dir), max_depth, by=schemas.PARTITION_COL)
    write_partitioned(staged, staged_dir, gathered=True)


def run_retrieve(spark: SparkSession, staged_dir: str, start, end, export_dir: str,
                 timestamp_format: str | None = None) -> DataFrame:
    """Retrieve stage: export the window as headerless CSV; returns the exported rows.

    The window filter is on the partition column, so only the window's hour folders
    are read.
    """
    rows = window_rows(read_staged(spark, staged_dir), start, end).select(*EXPORT_COLUMNS)
    export_csv(rows, export_dir, timestamp_format=timestamp_format)
    return rows
