"""Reports that need the location forest: walks, paths, roll-ups and tree checks.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The forest is
walked once per report (see :mod:`hierloom.operators.tree`); facts are aggregated
to one row per key (or per hour and key) before they meet tree-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.functions.labels import normalised_label
from hierloom.functions.timecols import HOUR_SECONDS, utc_date
from hierloom.operators import tree
from hierloom.operators.joins import sized_join
from hierloom.operators.summaries import fact_groups, merge_groups
from hierloom.plans import stages
from hierloom.plans.reports import PERCENTILE_ACCURACY
from hierloom.session import apply_job_conf, stage_frames
from hierloom.sources import read_fact_lines, read_location_nodes, read_table, table_path

UNKNOWN_KEY = "unknown_key"
UNREACHABLE = "unreachable"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_location_nodes(spark, data_dir)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return stages.validated_facts(read_fact_lines(spark, data_dir))


def _chains(nodes: DataFrame) -> DataFrame:
    return tree.ancestor_chains(nodes)


def _key_roots(nodes: DataFrame) -> DataFrame:
    """Distinct (node_id, root_id): the roots above every reached key."""
    return tree.key_depths(nodes, with_roots=True).select("node_id", "root_id").distinct()


def node_ancestor_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every root-to-node chain: key, depth, root, path of keys and path of labels joined by '/'."""
    chains = _chains(_nodes(spark, data_dir))
    return chains.select(
        "node_id", "depth", "root_id", "path_ids",
        F.array_join("path_labels", "/", "").alias("path"),
    )


def node_root_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which roots each reached key hangs below, with the root's label."""
    nodes = _nodes(spark, data_dir)
    pairs = _key_roots(nodes)
    root_labels = tree.roots(nodes).groupBy(F.col("node_id").alias("root_id")).agg(
        F.first("location").alias("root_location")
    )
    return pairs.join(root_labels, "root_id").select("node_id", "root_id", "root_location")


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reached key: number of distinct descendant keys and the height of its subtree."""
    pairs = tree.descendant_pairs(_nodes(spark, data_dir))
    return pairs.groupBy("node_id").agg(
        F.count_if(F.col("distance") > 0).alias("descendants"),
        F.max("distance").cast("int").alias("height"),
    )


def subtree_notional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reached key: facts and notional of the key and everything below it, each fact once."""
    nodes = _nodes(spark, data_dir)
    pairs = tree.descendant_pairs(nodes).select("node_id", "desc_id")
    per_key = fact_groups(_facts(spark, data_dir), ["node_key"]).withColumnRenamed("node_key", "desc_id")
    rolled = pairs.join(per_key, "desc_id", "left")
    out = rolled.groupBy("node_id").agg(
        F.coalesce(F.sum("facts"), F.lit(0)).cast("bigint").alias("facts"),
        F.coalesce(F.sum("notional_sum"), F.lit(0.0)).alias("notional_sum"),
    )
    return out


def tree_reorg_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root: its facts and notional under the previous tree and the current one, and the facts it won and lost.

    Facts are added up per node key before they meet the roots, so a hot key is one row for each root.
    """
    previous = read_table(spark, table_path(data_dir, "location_nodes_previous"), schemas.LOCATION_NODES)
    before = _key_roots(previous).withColumn("was", F.lit(True))
    after = _key_roots(_nodes(spark, data_dir)).withColumn("now", F.lit(True))
    both = before.join(after, ["node_id", "root_id"], "full").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("was", "now")})
    per_key = fact_groups(_facts(spark, data_dir), ["node_key"]).withColumnRenamed("node_key", "node_id")
    total = lambda value, when, zero: F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(zero))
    was, now = F.col("was"), F.col("now")
    return both.join(per_key, "node_id").groupBy("root_id").agg(
        total("facts", was, 0).alias("facts_before"),
        total("facts", now, 0).alias("facts_after"),
        total("facts", now & ~was, 0).alias("facts_in"),
        total("facts", was & ~now, 0).alias("facts_out"),
        total("notional_sum", was, 0.0).alias("notional_before"),
        total("notional_sum", now, 0.0).alias("notional_after"),
    )


def tree_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depth: occurrences, distinct keys and leaves (keys that parent no row)."""
    nodes = _nodes(spark, data_dir)
    occ = tree.levels(nodes)
    parents = nodes.filter(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("node_id")).distinct()
    flagged = occ.join(parents.withColumn("is_parent", F.lit(True)), "node_id", "left")
    return flagged.groupBy("depth").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_distinct("node_id").alias("distinct_keys"),
        F.count(F.when(F.col("is_parent").isNull(), 1)).alias("leaves"),
    )


def tree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys breaking the tree assumptions: repeated, with a missing parent, or unreachable."""
    nodes = _nodes(spark, data_dir)
    rows = tree.keyed_rows(nodes)
    keys = rows.select("node_id").distinct()
    dup = rows.groupBy("node_id").count().filter(F.col("count") > 1).select("node_id", F.lit(DUPLICATE_KEY).alias("problem"))
    missing = (
        rows.filter(F.col("parent_id").isNotNull())
        .join(keys.withColumnRenamed("node_id", "parent_id").filter(F.col("parent_id") != 0), "parent_id", "left_anti")
        .select("node_id", F.lit(MISSING_PARENT).alias("problem")).distinct()
    )
    reached = tree.key_depths(nodes).select("node_id").distinct()
    unreached = keys.join(reached, "node_id", "left_anti").select("node_id", F.lit(UNREACHABLE).alias("problem"))
    return dup.unionByName(missing).unionByName(unreached)


def cycle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on a parent cycle (self-parents included) with the length of the shortest cycle.

    Every key on a cycle is unreachable from a root (a reachable cycle makes the walk
    fail), so the search runs on the unreached keys only; if the walk fails it runs on
    the whole graph.
    """
    nodes = _nodes(spark, data_dir)
    try:
        reached = tree.key_depths(nodes).select("node_id").distinct()
    except tree.TreeDepthError:
        return tree.cycle_lengths(nodes)
    unreached = tree.keyed_rows(nodes).select("node_id").distinct().join(reached, "node_id", "left_anti")
    return tree.cycle_lengths(nodes, restrict=unreached)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised labels with the number of raw spellings and keys behind each."""
    nodes = tree.keyed_rows(_nodes(spark, data_dir)).filter(F.col("location").isNotNull())
    labelled = nodes.select("node_id", "location").distinct().withColumn("norm", normalised_label("location"))
    return labelled.groupBy("norm").agg(
        F.count_distinct("location").alias("variants"), F.count_distinct("node_id").alias("node_keys")
    )


# ------------------------------------------------------------------ facts on the tree

def unmatched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated facts the join drops: key unknown to the tree, or known but unreachable."""
    nodes = _nodes(spark, data_dir)
    reached = tree.key_depths(nodes).select(F.col("node_id").alias("node_key")).distinct()
    known = tree.keyed_rows(nodes).select(F.col("node_id").alias("node_key")).distinct()
    dropped = sized_join(_facts(spark, data_dir), reached, "node_key", "left_anti")
    tagged = sized_join(dropped, known.withColumn("known", F.lit(True)), "node_key", "left")
    return tagged.select(
        *schemas.VALIDATED_COLUMNS,
        F.when(F.col("known").isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.lit(UNREACHABLE)).alias("reason"),
    )


def fact_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys reached more than once, with the extra staged rows their facts produce."""
    nodes = _nodes(spark, data_dir)
    occ = tree.levels(nodes).groupBy(F.col("node_id").alias("node_key")).agg(F.count(F.lit(1)).alias("occurrences"))
    multi = occ.filter(F.col("occurrences") >= 2)
    per_key = _facts(spark, data_dir).groupBy("node_key").agg(F.count(F.lit(1)).alias("facts"))
    return per_key.join(multi, "node_key").select(
        "node_key", F.col("occurrences").cast("int"), "facts",
        (F.col("facts") * (F.col("occurrences") - 1)).cast("bigint").alias("extra_rows"),
    )


def _hour_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_groups(_facts(spark, data_dir), [schemas.PARTITION_COL, "node_key"])


def hourly_notional_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged hour and label: facts and notional (fan-out of repeated keys included)."""
    nodes = _nodes(spark, data_dir)
    occ = tree.levels(nodes).select(F.col("node_id").alias("node_key"), "location")
    staged = _hour_key_groups(spark, data_dir).join(occ, "node_key")
    return merge_groups(staged, [schemas.PARTITION_COL, "location"])


def staged_rows_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged hour and depth: attached facts and distinct node keys."""
    nodes = _nodes(spark, data_dir)
    occ = tree.levels(nodes).select(F.col("node_id").alias("node_key"), "depth")
    staged = _hour_key_groups(spark, data_dir).join(occ, "node_key")
    return staged.groupBy(schemas.PARTITION_COL, "depth").agg(
        F.sum("facts").cast("bigint").alias("rows"), F.count_distinct("node_key").alias("node_keys")
    )


def mixed_depth_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hours holding facts of several depths, and the rows a per-level overwrite would lose."""
    by_depth = staged_rows_by_depth(spark, data_dir)
    per_hour = by_depth.groupBy(schemas.PARTITION_COL).agg(
        F.count(F.lit(1)).cast("int").alias("depths"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.max("depth").cast("int").alias("deepest"),
        F.max_by("rows", "depth").alias("deepest_rows"),
    ).filter(F.col("depths") > 1)
    return per_hour.select(
        schemas.PARTITION_COL, "depths", "rows", "deepest",
        (F.col("rows") - F.col("deepest_rows")).cast("bigint").alias("at_risk"),
    )


def node_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reached key: shallowest depth, a label, facts, notional, first and last event."""
    nodes = _nodes(spark, data_dir)
    occ = tree.levels(nodes).groupBy("node_id").agg(
        F.min("depth").alias("min_depth"), F.first("location").alias("location")
    )
    per_key = _facts(spark, data_dir).groupBy(F.col("node_key").alias("node_id")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.coalesce(F.sum(F.when(~F.isnan("notional"), F.col("notional").cast("double"))), F.lit(0.0)).alias("notional_sum"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return occ.join(per_key, "node_id", "left").select(
        "node_id", F.col("min_depth").cast("int"), "location",
        F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
        F.coalesce("notional_sum", F.lit(0.0)).alias("notional_sum"),
        "first_event", "last_event",
    )


def daily_notional_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and root: facts and notional of every fact whose key hangs below the root."""
    nodes = _nodes(spark, data_dir)
    key_roots = _key_roots(nodes).withColumnRenamed("node_id", "node_key")
    facts = _facts(spark, data_dir).withColumn("event_date", utc_date(F.col(schemas.PARTITION_COL)))
    per_day_key = fact_groups(facts, ["event_date", "node_key"])
    return merge_groups(per_day_key.join(key_roots, "node_key"), ["event_date", "root_id"])


def root_hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root and hour: notional, the previous hour's notional (0 if none) and the change."""
    nodes = _nodes(spark, data_dir)
    key_roots = _key_roots(nodes).withColumnRenamed("node_id", "node_key")
    hourly = merge_groups(_hour_key_groups(spark, data_dir).join(key_roots, "node_key"),
                          ["root_id", schemas.PARTITION_COL])
    prev = hourly.select(
        "root_id",
        (F.col(schemas.PARTITION_COL) + F.expr(f"INTERVAL {HOUR_SECONDS} SECONDS")).alias(schemas.PARTITION_COL),
        F.col("notional_sum").alias("previous_sum"),
    )
    out = hourly.join(prev, ["root_id", schemas.PARTITION_COL], "left")
    previous = F.coalesce(F.col("previous_sum"), F.lit(0.0))
    return out.select(
        "root_id", schemas.PARTITION_COL, "notional_sum", previous.alias("previous_sum"),
        (F.col("notional_sum") - previous).alias("change"),
    )


def approx_notional_quantiles_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root: exact count and approximate 50th, 90th and 99th percentile of fact notional.

    Percentiles come from mergeable sketches built per task and merged after the
    shuffle, so a root holding most facts never gathers its values in one place.
    """
    nodes = _nodes(spark, data_dir)
    key_roots = _key_roots(nodes).withColumnRenamed("node_id", "node_key")
    facts = _facts(spark, data_dir).filter(F.col("notional").isNotNull() & ~F.isnan("notional"))
    rooted = sized_join(facts.select("node_key", "notional"), key_roots, "node_key")
    q = F.percentile_approx("notional", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rooted.groupBy("root_id").agg(F.count(F.lit(1)).alias("facts"), q.alias("q")).select(
        "root_id", "facts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def export_with_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of the sample retrieve window with every root-to-node chain of their key."""
    from hierloom.plans.pipeline import RETRIEVE_END, RETRIEVE_START

    nodes = _nodes(spark, data_dir)
    chains = _chains(nodes).select(
        F.col("node_id").alias("node_key"), "depth", "root_id", F.array_join("path_labels", "/", "").alias("path")
    )
    facts = stages.window_rows(_facts(spark, data_dir), RETRIEVE_START, RETRIEVE_END)
    return sized_join(facts, chains, "node_key").select(*schemas.VALIDATED_COLUMNS, "depth", "root_id", "path")


def snapshot_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Nodes whose rows differ between two snapshots: ``node_id, change, moved, renamed``.

    A node is the set of its distinct (parent, label) pairs, so copies of a row do not matter.
    """

    def sets(nodes: DataFrame, side: str) -> DataFrame:
        each = {"rows": ("parent_id", "location"), "parents": ("parent_id",), "labels": ("location",)}
        return nodes.filter("node_id IS NOT NULL").groupBy("node_id").agg(
            *(F.sort_array(F.collect_set(F.struct(*columns))).alias(f"{side}_{name}") for name, columns in each.items()))

    both = sets(previous, "old").join(sets(current, "new"), "node_id", "full").filter("NOT old_rows <=> new_rows")
    known = F.col("old_rows").isNotNull() & F.col("new_rows").isNotNull()
    change = F.when(known, "changed").when(F.col("old_rows").isNull(), "added").otherwise("removed")
    return both.select("node_id", change.alias("change"), (known & F.expr("NOT old_parents <=> new_parents")).alias("moved"),
                       (known & F.expr("NOT old_labels <=> new_labels")).alias("renamed"))


def tree_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes added, removed, moved or renamed since the previous tree snapshot."""
    previous = read_table(spark, table_path(data_dir, "location_nodes_previous"), schemas.LOCATION_NODES)
    return snapshot_changes(previous, read_location_nodes(spark, data_dir))
