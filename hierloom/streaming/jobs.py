"""Continuous versions of the pipeline, on Structured Streaming.

Landed fact lines are read as a file stream (Parquet files of ``fact_lines`` rows,
in landing order). Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off:

* append-only results (validated, staged, de-duplicated lines, alerts) go to the
  Parquet file sink, whose commit log makes each micro-batch land exactly once and
  ignores the files of a failed attempt;
* running counts are stateful aggregations in update mode: each micro-batch writes
  the groups it changed to its own folder (a retry overwrites that folder), and the
  current value of a group is its row from the latest batch;
* the incremental refresh rewrites, per micro-batch, only the staged hours the
  batch touches, from every validated row of those hours.

No watermark is set: the pipeline accepts any lateness inside its window, so no
hour is ever closed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from hierloom import schemas
from hierloom.functions import parsing
from hierloom.functions.timecols import hour_bucket, hours_between
from hierloom.operators import joins, quality, tree
from hierloom.operators.summaries import notional_sum
from hierloom.plans import stages
from hierloom.plans.incremental import merge_load
from hierloom.session import apply_job_conf, path_exists, stage_frames

#: Lag beyond which a validated line raises an alert.
LATE_ALERT_HOURS = 48
#: Keyed state lives in RocksDB, so large key sets (seen lines) spill to local disk.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _session(spark: SparkSession) -> SparkSession:
    apply_job_conf(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return spark


def landed_lines(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed raw lines as a stream, under the declared schema.

    ``source`` is a landing folder of Parquet files, or a single Parquet file (then its
    folder is watched for that file name).
    """
    reader = spark.readStream.schema(schemas.FACT_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_dir(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")).start()
    if available_now:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _append_files(df: DataFrame, out_dir: str, checkpoint: str, partition_col: str | None = None) -> None:
    if partition_col:
        # Else every task of a batch adds a file to every folder it has rows of.
        df = df.hint("rebalance", partition_col)
    writer = df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    _run(writer.outputMode("append"))


def _update_groups(agg: DataFrame, out_dir: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    _run(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write))


def current_groups(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each group written by :func:`_update_groups`: its row of the latest batch."""
    if not path_exists(spark, out_dir):
        return None
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ------------------------------------------------------------------ append jobs

def stream_validate(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Validate lines as files land; append them to the hour-partitioned validated table."""
    _session(spark)
    facts = stages.validated_facts(landed_lines(spark, source, files_per_batch))
    _append_files(facts, out_dir, checkpoint, schemas.PARTITION_COL)
    return stages.read_validated(spark, out_dir)


def stream_enrich(spark: SparkSession, source: str, nodes: DataFrame, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Attach each newly validated fact to its reached tree nodes; append to the staged table.

    The tree is walked once before the stream starts and joined as a static table.
    """
    _session(spark)
    occurrences = stage_frames(spark, "levels", occ=tree.levels(nodes))["occ"]
    facts = stages.validated_facts(landed_lines(spark, source, files_per_batch))
    if occurrences is None:
        occurrences = spark.createDataFrame([], "node_id bigint, parent_id bigint, location string, depth int")
    staged = joins.attach_nodes(facts, occurrences).select(*schemas.STAGED_COLUMNS)
    _append_files(staged, out_dir, checkpoint, schemas.PARTITION_COL)
    return stages.read_staged(spark, out_dir)


def joined_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges ``first..last`` in order, those that touch or overlap as one."""
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.r_[True, first[1:] > last[:-1] + 1][:len(first)]
    return first[new], last[np.r_[np.flatnonzero(new)[1:], len(last)][:new.sum()] - 1]


def _unseen_lines(key, frames, state: GroupState):
    """Lines of one file whose numbers are in no range of the state, each number once."""
    first, last = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for lines in frames:
        lines = lines.drop_duplicates("line_no")
        number = lines["line_no"].to_numpy()
        at = np.searchsorted(first, number, "right") - 1
        seen = (at >= 0) & (number <= last[at]) if len(first) else np.zeros(len(number), bool)
        fresh = number[~seen]
        first, last = joined_ranges(np.r_[first, fresh], np.r_[last, fresh])
        yield lines[~seen]
    state.update((first.tolist(), last.tolist()))


def stream_landing_dedup(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Pass each landed (file, line number) once, even when its file is ingested again.

    What has passed is kept in the checkpointed state store, so it survives restarts: for each file the
    ranges of its line numbers, so that the state grows with the files and not with their lines.
    """
    _session(spark)
    lines = landed_lines(spark, source, files_per_batch).groupBy("source_file").applyInPandasWithState(
        _unseen_lines, schemas.FACT_LINES, "first array<int>, last array<int>", "append", "NoTimeout")
    _append_files(lines, out_dir, checkpoint)
    return spark.read.schema(schemas.FACT_LINES).parquet(out_dir)


def stream_late_line_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Alert on validated lines landing more than two days after their event."""
    _session(spark)
    rows = quality.validate(landed_lines(spark, source, files_per_batch),
                            keep=["source_file", "line_no", "loaded_at"])
    lag = hours_between(F.col("loaded_at"), F.col("event_time"))
    alerts = rows.filter(lag > LATE_ALERT_HOURS).select(
        "source_file", "line_no", "node_key", "event_time", "loaded_at", lag.alias("lag_hours")
    )
    _append_files(alerts, out_dir, checkpoint)
    return spark.read.parquet(out_dir).select(
        "source_file", "line_no", "node_key", "event_time", "loaded_at", "lag_hours"
    )


# ------------------------------------------------------------------ running counts

def _classified(lines: DataFrame) -> DataFrame:
    return quality.classify_lines(lines).withColumn("load_hour", hour_bucket(F.col("loaded_at")))


def stream_reject_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running outcome counts per landing hour; rejected lines also go to a quarantine table."""
    _session(spark)
    classified = _classified(landed_lines(spark, source, files_per_batch))
    rejected = classified.filter(F.col("outcome").isin(*parsing.REJECT_REASONS)).select(
        "source_file", "line_no", "loaded_at", "line", F.col("outcome").alias("reason")
    )
    _append_files(rejected, f"{out_dir}/quarantine", f"{checkpoint}/quarantine")
    counts = quality.outcome_counts(classified, ["load_hour"])
    _update_groups(counts, f"{out_dir}/counts", f"{checkpoint}/counts")
    cols = ["lines", "blank", "passed", "malformed", "null_required", "future"]
    return current_groups(spark, f"{out_dir}/counts", ["load_hour"], cols)


def stream_hourly_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Live fact count and notional per validated hour, updated whenever late lines land."""
    _session(spark)
    facts = stages.validated_facts(landed_lines(spark, source, files_per_batch))
    totals = facts.groupBy(schemas.PARTITION_COL).agg(
        F.count(F.lit(1)).alias("facts"), notional_sum(F.col("notional")).alias("notional_sum")
    )
    _update_groups(totals, out_dir, checkpoint)
    return current_groups(spark, out_dir, [schemas.PARTITION_COL], ["facts", "notional_sum"])


def stream_file_arrivals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per landing hour: files, resent files and lines that arrived.

    Distinct counts are not incremental, so the state is kept per (hour, file) and the
    per-hour figures are summed from the current state.
    """
    _session(spark)
    lines = landed_lines(spark, source, files_per_batch).withColumn("load_hour", hour_bucket(F.col("loaded_at")))
    per_file = lines.groupBy("load_hour", "source_file").agg(F.count(F.lit(1)).alias("lines"))
    _update_groups(per_file, out_dir, checkpoint)
    state = current_groups(spark, out_dir, ["load_hour", "source_file"], ["lines"])
    return state.groupBy("load_hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("source_file").endswith("_resend.csv"), 1)).alias("resent_files"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def stream_restate_queue(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per validated hour: how many landing hours delivered rows for it, and so forced rebuilds."""
    _session(spark)
    rows = quality.validate(landed_lines(spark, source, files_per_batch), keep=["loaded_at"])
    per_load = rows.withColumn("load_hour", hour_bucket(F.col("loaded_at"))).groupBy(
        schemas.PARTITION_COL, "load_hour"
    ).agg(F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
    _update_groups(per_load, out_dir, checkpoint)
    state = current_groups(spark, out_dir, [schemas.PARTITION_COL, "load_hour"], ["first_load", "last_load"])
    return state.groupBy(schemas.PARTITION_COL).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ).withColumn("rebuilds", F.col("loads") - 1)


# ------------------------------------------------------------------ incremental refresh

def incremental_refresh(spark: SparkSession, source: str, nodes: DataFrame, validated_dir: str,
                        staged_dir: str, checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Keep the validated and staged tables current as fact files land.

    Each micro-batch is one load (see :func:`hierloom.plans.incremental.merge_load`): its
    rows join those of their hours in the validated table, where a retried batch replaces
    only its own, and the staged hours it touches are rebuilt from every validated row in them. Late lines are thus merged with the rows
    already in their hour. An idle run processes no batch and changes nothing.
    Returns the staged table read back (``available_now``) or the running query.
    """
    _session(spark)
    occurrences = tree.levels(nodes)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        merge_load(spark, stages.validated_facts(batch), batch_id, occurrences, validated_dir, staged_dir)

    writer = (landed_lines(spark, source, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(refresh))
    query = _run(writer, available_now)
    if not available_now:
        return query
    if not path_exists(spark, staged_dir):
        return spark.createDataFrame([], schemas.STAGED_FACT)
    return stages.read_staged(spark, staged_dir)
