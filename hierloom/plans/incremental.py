"""Late data: rebuild only the staged hours that newly landed lines touch.

Both zones keep one folder per hour, however many loads have added to it. A load first writes its hours
whole, old rows and new ones, beside the validated zone; only then do they replace the hours there. A stop
in between loses nothing, because the next load finishes the replacement before it begins its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hierloom import schemas
from hierloom.operators import joins, tree
from hierloom.session import mark, path_exists, stage_frames
from hierloom.sinks import replace_hours, replace_partitions, write_partitioned
from hierloom.sources.hours import hour_names, is_hour, read_hours

#: A validated fact with the load that brought it.
LOADED_FACT = StructType([*schemas.VALIDATED_FACT.fields, StructField("load_id", IntegerType())])


def in_hours(hours: DataFrame) -> Column:
    """Condition that names the hours of ``hours`` as literals, so that a scan opens their folders only."""
    return is_hour(hour_names(hours))


def write_load(facts: DataFrame, load_id: int, validated_dir: str) -> None:
    """Write the first load of a validated zone; later ones go through :func:`merge_load`."""
    write_partitioned(facts.withColumn("load_id", F.lit(load_id)), validated_dir)


def finish_load(spark: SparkSession, validated_dir: str) -> None:
    """Replace the hours that the last load has rebuilt, unless that is done already."""
    rebuilt = f"{validated_dir}/_rebuilt"
    if path_exists(spark, f"{rebuilt}/_READY") and not path_exists(spark, f"{rebuilt}/_DONE"):
        replace_partitions(spark.read.schema(LOADED_FACT).parquet(rebuilt), validated_dir)
        mark(spark, f"{rebuilt}/_DONE")


def merge_load(spark: SparkSession, facts: DataFrame, load_id: int, occurrences: DataFrame, validated_dir: str,
               staged_dir: str) -> Column:
    """Add one load of validated facts and rebuild the staged hours it touches.

    Every validated row of those hours, from this load and all others, is joined to the tree's
    ``occurrences`` (see :func:`hierloom.operators.tree.levels`) and replaces the staged hour. Other
    hours are neither listed, read nor written. A load that is repeated replaces its own rows. Returns the
    condition that selects the touched hours.
    """
    finish_load(spark, validated_dir)
    facts = facts.select(*schemas.VALIDATED_COLUMNS).withColumn("load_id", F.lit(load_id)).persist()
    try:
        hours = hour_names(facts)
        if hours:
            others = read_hours(spark, validated_dir, LOADED_FACT, hours).where(F.col("load_id") != load_id)
            facts.unionByName(others).write.mode("overwrite").parquet(f"{validated_dir}/_rebuilt")
            mark(spark, f"{validated_dir}/_rebuilt/_READY")
            rows = spark.read.schema(LOADED_FACT).parquet(f"{validated_dir}/_rebuilt")
            joined = joins.attach_nodes(rows, occurrences).select(*schemas.STAGED_COLUMNS)
            # Both zones take their hours from the rebuilt rows, so neither write waits for the other.
            with ThreadPoolExecutor(max_workers=2) as pool:
                writes = [pool.submit(finish_load, spark, validated_dir), pool.submit(replace_partitions, joined, staged_dir)]
            for write in writes:
                write.result()
        return is_hour(hours)
    finally:
        facts.unpersist()


def occurrence_changes(old_occurrences: DataFrame, new_occurrences: DataFrame) -> DataFrame:
    """Node keys whose staged attachments differ between two walks: ``node_id``.

    A key changes when its multiset of (label, depth) occurrences differs, so its facts
    would be staged with other labels, depths or multiplicities.
    """
    cols = ["node_id", "location", "depth"]
    old = old_occurrences.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_old"))
    new = new_occurrences.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_new"))
    cond = [old[c].eqNullSafe(new[c]) for c in cols]
    both = old.join(new, cond, "full").select(
        F.coalesce(old["node_id"], new["node_id"]).alias("node_id"),
        F.coalesce(F.col("n_old"), F.lit(0)).alias("n_old"),
        F.coalesce(F.col("n_new"), F.lit(0)).alias("n_new"),
    )
    return both.filter(F.col("n_old") != F.col("n_new")).select("node_id").distinct()


def restate_tree_change(spark: SparkSession, facts: DataFrame, old_nodes: DataFrame, new_nodes: DataFrame,
                        staged_dir: str, gathered: bool = False, old_levels: DataFrame | None = None) -> DataFrame:
    """After a new tree snapshot, rebuild every staged hour whose facts change attachment.

    Both snapshots are walked; keys whose occurrences change are found, the hours
    holding facts of those keys are rebuilt from ``facts`` (validated rows) against the
    new snapshot and replaced by partition. Returns, per rebuilt hour, the staged rows
    before and after: ``partition_time, changed_keys, rows_before, rows_after``. ``facts``
    are read twice, once to find and count and once to rebuild, so give those of a zone; they are then
    ``gathered`` by hour. Pass ``old_levels`` (from :func:`hierloom.operators.tree.levels`) to reuse a walk
    of the old snapshot.
    """
    old_levels = old_levels if old_levels is not None else tree.levels(old_nodes)
    got = stage_frames(spark, "tree-change", old=old_levels, new=tree.levels(new_nodes))
    empty = "node_id bigint, parent_id bigint, location string, depth int"
    old_occ = got["old"] if got["old"] is not None else spark.createDataFrame([], empty)
    new_occ = got["new"] if got["new"] is not None else spark.createDataFrame([], empty)
    changed = stage_frames(spark, "tree-change", keys=occurrence_changes(old_occ, new_occ))["keys"]
    if changed is None:
        return spark.createDataFrame(
            [], f"{schemas.PARTITION_COL} timestamp, changed_keys bigint, rows_before bigint, rows_after bigint"
        )
    # For each key the rows that a fact of it had, and whether they change: all that the hours are counted from.
    had = old_occ.groupBy("node_id").agg(F.count(F.lit(1)).alias("had"))
    keys = had.join(changed.withColumn("changed", F.lit(True)), "node_id", "full").withColumnRenamed("node_id", "node_key")
    counts = joins.sized_join(facts, keys, "node_key").groupBy(schemas.PARTITION_COL).agg(
        F.count_distinct(F.when(F.col("changed"), F.col("node_key"))).alias("changed_keys"),
        F.coalesce(F.sum("had"), F.lit(0)).alias("rows_before"))
    hours = stage_frames(spark, "tree-change", hours=counts.where("changed_keys > 0"))["hours"]
    if hours is None:
        return spark.createDataFrame(
            [], f"{schemas.PARTITION_COL} timestamp, changed_keys bigint, rows_before bigint, rows_after bigint"
        )
    names = hour_names(hours)
    touched = facts.where(is_hour(names))
    rebuilt = joins.attach_nodes(touched, new_occ, by=schemas.PARTITION_COL).select(*schemas.STAGED_COLUMNS)
    replace_hours(rebuilt, names, staged_dir, gathered)
    after = read_hours(spark, staged_dir, schemas.STAGED_FACT, names).groupBy(schemas.PARTITION_COL).agg(F.count(F.lit(1)).alias("rows_after"))
    return hours.join(after, schemas.PARTITION_COL, "left").select(
        schemas.PARTITION_COL,
        F.col("changed_keys").cast("bigint"),
        F.col("rows_before").cast("bigint"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
    )
