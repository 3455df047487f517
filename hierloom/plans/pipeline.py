"""Runnable jobs of the pipeline over a folder of input tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds ``fact_lines``,
``location_nodes`` and ``retrieval_requests`` as Parquet. Jobs that write zones
write them below the session's output root (see :mod:`hierloom.session`), each run
in a fresh folder, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.functions.timecols import previous_day_bounds, ts_lit
from hierloom.operators import joins, quality, tree
from hierloom.plans import requests as req
from hierloom.plans import stages
from hierloom.session import apply_job_conf, fresh_dir
from hierloom.sinks import CSV_TEXT, csv_texts, export_csv_folders, rebalanced, replace_partitions, write_partitioned, write_snapshot
from hierloom.sources import read_fact_lines, read_location_nodes, read_requests, read_table, table_path
from hierloom.sources.typed_csv import read_typed_csv

#: The sample user request of the retrieve stage: one day, both ends included.
RETRIEVE_START = "2024-01-07"
RETRIEVE_END = "2024-01-08"

#: Load times that split the landed lines into a first load, a second (late) load, and later ones.
SECOND_LOAD_START = "2024-01-10 00:00:00"
SECOND_LOAD_END = "2024-01-11 00:00:00"

#: Run time of the sample T-1 job.
T_MINUS_ONE_RUN = "2024-01-08 10:00:00"


def _inputs(spark: SparkSession, data_dir: str):
    apply_job_conf(spark)
    return read_fact_lines(spark, data_dir), read_location_nodes(spark, data_dir)


# ------------------------------------------------------------------ validate

def parse_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of the raw lines: every well-formed line before any quality rule."""
    lines, _ = _inputs(spark, data_dir)
    return quality.parse_lines(lines, keep=["source_file", "line_no"])


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank raw line validation drops, with the first rule it fails."""
    lines, _ = _inputs(spark, data_dir)
    return quality.rejects(lines)


def reject_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank, passed and rejected lines per reason."""
    lines, _ = _inputs(spark, data_dir)
    return quality.outcome_counts(quality.classify_lines(lines), ["source_file"])


def reject_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: lines, blank, passed and rejected lines per reason (the feeds' quality trend)."""
    from hierloom.functions.timecols import utc_date

    lines, _ = _inputs(spark, data_dir)
    classified = quality.classify_lines(lines).withColumn("load_day", utc_date(F.col("loaded_at")))
    return quality.outcome_counts(classified, ["load_day"])


def validate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stage: write the hour-partitioned validated facts; return them read back."""
    lines, _ = _inputs(spark, data_dir)
    out = fresh_dir(spark, "validated")
    write_partitioned(stages.validated_facts(lines), out)
    return stages.read_validated(spark, out)


def validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stage for the tree: write the flat snapshot; return it read back."""
    _, nodes = _inputs(spark, data_dir)
    out = fresh_dir(spark, "tree")
    write_snapshot(stages.validated_tree(nodes), out)
    return stages.read_tree_snapshot(spark, out)


# ------------------------------------------------------------------ enrich

def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, nodes = _inputs(spark, data_dir)
    return stages.staged_facts(stages.validated_facts(lines), nodes)


def enrich_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stage: write the staged facts by hour in one write; return them read back."""
    out = fresh_dir(spark, "staged")
    write_partitioned(_staged(spark, data_dir), out)
    return stages.read_staged(spark, out)


def tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top level of the forest: ``node_id, location`` of rows with no parent."""
    _, nodes = _inputs(spark, data_dir)
    return tree.roots(nodes).select("node_id", "location")


def tree_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step of the walk: rows directly below the roots."""
    _, nodes = _inputs(spark, data_dir)
    return tree.children(nodes, tree.roots(nodes).select("node_id"))


def tree_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reached tree row with its depth."""
    _, nodes = _inputs(spark, data_dir)
    return tree.levels(nodes)


def level_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated facts joined with the nodes of depth 2 only."""
    lines, nodes = _inputs(spark, data_dir)
    return joins.level_join(stages.validated_facts(lines), tree.levels(nodes), depth=2)


# ------------------------------------------------------------------ retrieve

def _window_export(spark: SparkSession, data_dir: str, export_dir: str) -> DataFrame:
    """Stage only the requested window (the window filter reaches the line scan) and export it."""
    rows = stages.window_rows(_staged(spark, data_dir), RETRIEVE_START, RETRIEVE_END)
    out = fresh_dir(spark, "staged-window")
    write_partitioned(rows, out)
    return stages.run_retrieve(spark, out, RETRIEVE_START, RETRIEVE_END, export_dir)


def retrieve_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve stage for one request: export the window as CSV; return the exported rows."""
    return _window_export(spark, data_dir, fresh_dir(spark, "export"))


def export_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact text the retrieve stage writes: ``folder, csv_line`` read back from the files."""
    export_dir = fresh_dir(spark, "export")
    _window_export(spark, data_dir, export_dir)
    return read_export_lines(spark, export_dir)


def read_export_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Lines of a CSV export with the name of the hour folder each one sits in."""
    raw = spark.read.text(export_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("csv_line")
    )
    folder = F.url_decode(F.regexp_extract(F.col("path"), r"/(PARTITION_TIME=[^/]+)/[^/]+$", 1))
    return raw.select(folder.alias("folder"), "csv_line")


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """User requests validated and resolved to the hour buckets they cover."""
    apply_job_conf(spark)
    return req.request_windows(read_requests(spark, data_dir))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, join and retrieve: raw lines and tree to one CSV export per served request.

    Each stage reads the zone the previous one wrote. Returns every exported row with
    the id of its request.
    """
    lines, nodes = _inputs(spark, data_dir)
    root = fresh_dir(spark, "pipeline")
    validated_dir, tree_dir, staged_dir = f"{root}/validated", f"{root}/tree", f"{root}/staged"
    stages.run_validate(lines, nodes, validated_dir, tree_dir)
    stages.run_enrich(spark, validated_dir, tree_dir, staged_dir)
    requests = read_requests(spark, data_dir)
    served = req.served_requests(requests)
    staged = stages.read_staged(spark, staged_dir).select(*stages.EXPORT_COLUMNS)
    # A request takes whole hours, so their lines are made once and shared by all requests that ask for them.
    texts = req.select_for_requests(csv_texts(staged), served).select("request_id", schemas.PARTITION_COL, CSV_TEXT)
    # The request table is a small control table; all its exports go out in one write.
    export_csv_folders(texts, {r.request_id: r.save_location for r in served.collect()}, root, gathered=True)
    return req.select_for_requests(staged, served).select("request_id", *stages.EXPORT_COLUMNS)


def request_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows each served request exports, without writing any zone or export."""
    requests = read_requests(spark, data_dir)
    paired = req.select_for_requests(_staged(spark, data_dir), req.served_requests(requests))
    return paired.select("request_id", *stages.EXPORT_COLUMNS)


def request_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served request: exported rows, hour folders, node keys and notional sum."""
    apply_job_conf(spark)
    rows = request_export_rows(spark, data_dir)
    ok = req.request_windows(read_requests(spark, data_dir)).filter(F.col("status") == req.OK).select("request_id")
    counts = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(schemas.PARTITION_COL).alias("hours"),
        F.count_distinct("node_key").alias("node_keys"),
        _notional_sum(F.col("notional")).alias("notional_sum"),
    )
    return ok.join(counts, "request_id", "left").select(
        "request_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"),
        F.coalesce("node_keys", F.lit(0)).cast("bigint").alias("node_keys"),
        F.coalesce("notional_sum", F.lit(0.0)).alias("notional_sum"),
    )


def _notional_sum(notional):
    """Sum as double, skipping NULL and NaN, 0 when nothing remains."""
    return F.coalesce(F.sum(F.when(~F.isnan(notional), notional.cast("double"))), F.lit(0.0))


# ------------------------------------------------------------------ incremental

def _loaded_between(lines: DataFrame, start=None, end=None, end_inclusive: bool = False) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("loaded_at") >= ts_lit(start))
    if end is not None:
        cond = cond & ((F.col("loaded_at") <= ts_lit(end)) if end_inclusive else (F.col("loaded_at") < ts_lit(end)))
    return lines.filter(cond)


def dynamic_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches into one hour-partitioned table, the second replacing its hours."""
    lines, _ = _inputs(spark, data_dir)
    out = fresh_dir(spark, "validated")
    first = stages.validated_facts(_loaded_between(lines, end=SECOND_LOAD_START))
    second = stages.validated_facts(_loaded_between(lines, SECOND_LOAD_START, SECOND_LOAD_END))
    replace_partitions(first, out)
    replace_partitions(second, out)
    return stages.read_validated(spark, out)


def late_data_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the history, then rebuild only the hours that a later load of lines touches.

    The rebuilt hours hold every row of history and arrivals together; other hours keep
    their files. Returns the rebuilt hours read back.
    """
    from hierloom.plans.incremental import merge_load, write_load

    lines, nodes = _inputs(spark, data_dir)
    validated_dir, staged_dir = fresh_dir(spark, "validated"), fresh_dir(spark, "staged")
    history = _loaded_between(lines, end=SECOND_LOAD_START)
    arrivals = _loaded_between(lines, SECOND_LOAD_START, SECOND_LOAD_END)
    occurrences = tree.levels(nodes)
    write_load(stages.validated_facts(history), 0, validated_dir)
    facts = stages.read_validated(spark, validated_dir)
    staged = joins.attach_nodes(facts, occurrences, by=schemas.PARTITION_COL).select(*schemas.STAGED_COLUMNS)
    write_partitioned(staged, staged_dir, gathered=True)
    touched = merge_load(spark, stages.validated_facts(arrivals), 1, occurrences, validated_dir, staged_dir)
    return stages.read_staged(spark, staged_dir).where(touched).select(*schemas.STAGED_COLUMNS)


def previous_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """T-1 run: yesterday's hours, as landed by run time, joined to the tree and staged."""
    lines, nodes = _inputs(spark, data_dir)
    start, end = previous_day_bounds(T_MINUS_ONE_RUN)
    landed = _loaded_between(lines, end=T_MINUS_ONE_RUN, end_inclusive=True)
    facts = stages.window_rows(stages.validated_facts(landed), start, end, closed="left")
    staged_dir = fresh_dir(spark, "staged")
    replace_partitions(stages.staged_facts(facts, nodes), staged_dir)
    return stages.read_staged(spark, staged_dir)


def tree_change_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the facts under the previous tree snapshot, then rebuild the hours the current one changes."""
    from hierloom.plans.incremental import restate_tree_change

    lines, nodes = _inputs(spark, data_dir)
    previous = read_table(spark, table_path(data_dir, "location_nodes_previous"), schemas.LOCATION_NODES)
    validated_dir, staged_dir = fresh_dir(spark, "validated"), fresh_dir(spark, "staged")
    write_partitioned(stages.validated_facts(lines), validated_dir)
    facts = stages.read_validated(spark, validated_dir)
    occurrences = tree.levels(previous)
    staged = joins.attach_nodes(facts, occurrences, by=schemas.PARTITION_COL).select(*schemas.STAGED_COLUMNS)
    write_partitioned(staged, staged_dir, gathered=True)
    return restate_tree_change(spark, facts, previous, nodes, staged_dir, gathered=True, old_levels=occurrences)


def load_tree_snapshot(spark: SparkSession, csv_dir: str, tree_dir: str) -> DataFrame:
    """Load delivered tree files and write them as the snapshot that replaces the one in ``tree_dir``."""
    apply_job_conf(spark)
    write_snapshot(read_typed_csv(spark, csv_dir, schemas.LOCATION_NODES), tree_dir)
    return stages.read_tree_snapshot(spark, tree_dir)


# ------------------------------------------------------------------ corrections

def repair_doubled_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all landed lines, then rebuild the hours that count a fact twice because its file landed twice."""
    from hierloom.plans import corrections

    lines, nodes = _inputs(spark, data_dir)
    validated_dir, staged_dir = fresh_dir(spark, "validated"), fresh_dir(spark, "staged")
    occurrences = tree.levels(nodes)
    write_partitioned(quality.validate(lines, keep=["source_file", "line_no"]), validated_dir)
    facts = stages.read_validated(spark, validated_dir)
    staged = joins.attach_nodes(facts, occurrences, by=schemas.PARTITION_COL).select(*schemas.STAGED_COLUMNS)
    write_partitioned(staged, staged_dir, gathered=True)
    return corrections.repair_doubled_hours(spark, lines, validated_dir, staged_dir, occurrences)


def _landed_facts(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Staged facts with their landing time, gathered by hour before the join, so that labels are not shuffled."""
    facts = rebalanced(quality.validate(lines, keep=["loaded_at"]))
    return joins.attach_nodes(facts, occurrences, by=schemas.PARTITION_COL).select("loaded_at", *schemas.STAGED_COLUMNS)


def refresh_stale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every request as of its time, then export again the hours that later lines have changed."""
    from hierloom.plans import corrections

    lines, nodes = _inputs(spark, data_dir)
    requests = read_requests(spark, data_dir)
    served = req.served_requests(requests)
    staged_dir, root = fresh_dir(spark, "staged"), fresh_dir(spark, "exports")
    write_partitioned(_landed_facts(lines, tree.levels(nodes)), staged_dir, gathered=True)
    # Many requests may select a row, so the rows are kept once, by hour, and paired with requests when read.
    staged = read_table(spark, staged_dir, corrections.LANDED_FACT)
    asked = served.select("request_id", "requested_at")
    selected = joins.sized_join(req.select_for_requests(staged, served.drop("requested_at")), asked, "request_id", by=schemas.PARTITION_COL)
    selected = selected.select("request_id", "requested_at", "loaded_at", *stages.EXPORT_COLUMNS)
    folders = {r.request_id: r.save_location for r in served.collect()}
    delivered = selected.where("loaded_at <= requested_at").select("request_id", *stages.EXPORT_COLUMNS)
    export_csv_folders(delivered, folders, root, gathered=True)
    return corrections.refresh_stale_exports(spark, selected, folders, root, gathered=True)
