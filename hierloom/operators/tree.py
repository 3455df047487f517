"""Walks over the location forest, stored as an adjacency list ``node_id, parent_id, location``.

The forest is a table like any other, so walks are joins. Instead of one
semi-join per level (as many Spark jobs as the tree is deep), walks *double*:
iteration ``j`` joins what is known about depths below ``2**j`` with the relation
"ancestor exactly ``2**j`` steps up", so a tree of depth D needs about log2(D)
iterations. Every iteration is materialised in the shared checkpoint folder to cut
lineage. All relations are keyed sets, so repeated keys never multiply work.

Semantics (identical rows count separately; NULL ``node_id`` rows never take part):

* a row is reached at depth 0 if its parent is NULL, and at depth d+1 if its parent
  key is the key of a row reached at depth d; a parent key on several rows at one
  depth does not repeat the child;
* rows no root reaches (orphans, cycles, self-parents and all below them) are absent;
* a walk that passes ``max_depth`` fails, which is how a cycle reachable from a root
  shows up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.session import stage_frames


class TreeDepthError(RuntimeError):
    """The walk went deeper than allowed: the forest has a cycle reachable from a root."""


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def keyed_rows(tree: DataFrame, key: str = "node_id") -> DataFrame:
    """Rows that can take part in a walk: those with a non-NULL key."""
    return tree.filter(F.col(key).isNotNull())


def roots(tree: DataFrame, key: str = "node_id", parent: str = "parent_id") -> DataFrame:
    """Rows with no parent: depth 0 of the forest (identical rows repeat)."""
    return keyed_rows(tree, key).filter(F.col(parent).isNull())


def children(tree: DataFrame, frontier_keys: DataFrame, key: str = "node_id",
             parent: str = "parent_id") -> DataFrame:
    """Rows whose parent key is among ``frontier_keys`` (a one-column DataFrame of keys).

    A semi join: a key repeated in the frontier does not repeat the child.
    """
    keys = frontier_keys.select(F.col(frontier_keys.columns[0]).alias(parent))
    return keyed_rows(tree, key).join(keys, parent, "left_semi").select(*tree.columns)


def key_depths(tree: DataFrame, key: str = "node_id", parent: str = "parent_id",
               max_depth: int = schemas.MAX_DEPTH, with_roots: bool = False) -> DataFrame:
    """Distinct ``(node_id, depth)``: every depth at which some row of a key is reached.

    ``with_roots`` adds ``root_id``: one row for each root above the key at that depth.

    Doubling: ``found`` holds all pairs with depth < span, ``step`` all key pairs
    (ancestor, descendant) exactly ``span`` child steps apart. Joining them yields
    every depth in ``[span, 2*span)``; squaring ``step`` doubles the span. The walk
    ends when an iteration finds nothing, since every deeper key has an ancestor in
    that range. Each iteration is one Spark job that writes both new relations to
    the shared checkpoint folder.
    """
    spark = tree.sparkSession
    rows = keyed_rows(tree, key)
    own_root = {"root_id": F.col("node_id")} if with_roots else {}
    start = stage_frames(
        spark, "walk",
        top=rows.filter(F.col(parent).isNull()).select(F.col(key).alias("node_id")).distinct()
        .withColumn("depth", F.lit(0)).withColumns(own_root),
        step=rows.filter(F.col(parent).isNotNull())
        .select(F.col(parent).alias("anc"), F.col(key).alias("desc")).distinct(),
    )
    if start["top"] is None:
        return spark.createDataFrame([], "node_id bigint, depth int" + ", root_id bigint" * with_roots)
    found, step, span = [start["top"]], start["step"], 1
    while step is not None:
        known = _union_all(found)
        a, b = step.alias("a"), step.alias("b")
        got = stage_frames(
            spark, "walk",
            fresh=known.join(step, known["node_id"] == step["anc"])
            .select(step["desc"].alias("node_id"), (known["depth"] + F.lit(span)).alias("depth"), *(known[c] for c in own_root))
            .distinct(),
            step=a.join(b, F.col("a.desc") == F.col("b.anc"))
            .select(F.col("a.anc").alias("anc"), F.col("b.desc").alias("desc")).distinct(),
        )
        fresh = got["fresh"]
        if fresh is None:
            break
        if 2 * span - 1 > max_depth and not fresh.filter(F.col("depth") > max_depth).isEmpty():
            raise TreeDepthError(f"tree walk passed max_depth={max_depth}: a reachable cycle")
        found.append(fresh)
        step, span = got["step"], span * 2
    return _union_all(found).select(F.col("node_id").cast("bigint"), F.col("depth").cast("int"), *own_root)


def levels(tree: DataFrame, key: str = "node_id", parent: str = "parent_id",
           max_depth: int = schemas.MAX_DEPTH, depths: DataFrame | None = None) -> DataFrame:
    """Breadth-first levels: every reached row with its ``depth``, one row per (row, depth).

    Columns: the tree's columns plus ``depth INT``. Pass ``depths`` (from
    :func:`key_depths`) to reuse a walk already done.
    """
    depths = depths if depths is not None else key_depths(tree, key, parent, max_depth)
    rows = keyed_rows(tree, key)
    top = rows.filter(F.col(parent).isNull()).withColumn("depth", F.lit(0))
    parent_depths = depths.select(F.col("node_id").alias(parent), (F.col("depth") + 1).alias("depth"))
    below = rows.join(parent_depths, parent, "inner").select(*tree.columns, "depth")
    return top.unionByName(below).withColumn("depth", F.col("depth").cast("int"))


def level(tree: DataFrame, depth: int, **kw) -> DataFrame:
    """The reached rows of one depth."""
    return levels(tree, **kw).filter(F.col("depth") == depth)


def ancestor_chains(tree: DataFrame, key: str = "node_id", parent: str = "parent_id",
                    label: str = "location", max_depth: int = schemas.MAX_DEPTH) -> DataFrame:
    """Every root-to-node chain of rows: ``node_id, depth, root_id, path_ids, path_labels``.

    A chain is a sequence of rows r0..rd with r0's parent NULL and each parent key the
    key of the row before. Identical rows give separate chains. Doubling as in
    :func:`key_depths`, over row sequences: complete chains shorter than ``span`` are
    extended by every segment of exactly ``span`` rows hanging below their last key.
    """
    spark = tree.sparkSession
    rows = keyed_rows(tree, key)
    # Rows that no root reaches are in no chain, but on a cycle their segments would never end.
    reached = key_depths(tree, key, parent, max_depth).select(F.col("node_id").alias("_reached")).distinct()
    start = stage_frames(
        spark, "chains",
        top=rows.filter(F.col(parent).isNull()).select(
            F.col(key).alias("node_id"),
            F.lit(0).alias("depth"),
            F.col(key).alias("root_id"),
            F.array(F.col(key)).alias("path_ids"),
            F.array(F.col(label)).alias("path_labels"),
        ),
        seg=rows.join(reached, F.col(parent) == F.col("_reached"), "left_semi").select(
            F.col(parent).alias("open_key"),
            F.col(key).alias("node_id"),
            F.array(F.col(key)).alias("ids"),
            F.array(F.col(label)).alias("labels"),
        ),
    )
    if start["top"] is None:
        return spark.createDataFrame(
            [], "node_id bigint, depth int, root_id bigint, path_ids array<bigint>, path_labels array<string>"
        )
    done, seg, span = [start["top"]], start["seg"], 1
    while seg is not None:
        known = _union_all(done)
        up, down = seg.alias("up"), seg.alias("down")
        got = stage_frames(
            spark, "chains",
            fresh=known.join(seg, known["node_id"] == seg["open_key"]).select(
                seg["node_id"].alias("node_id"),
                (known["depth"] + F.lit(span)).alias("depth"),
                known["root_id"].alias("root_id"),
                F.concat(known["path_ids"], seg["ids"]).alias("path_ids"),
                F.concat(known["path_labels"], seg["labels"]).alias("path_labels"),
            ),
            seg=up.join(down, F.col("up.node_id") == F.col("down.open_key")).select(
                F.col("up.open_key").alias("open_key"),
                F.col("down.node_id").alias("node_id"),
                F.concat("up.ids", "down.ids").alias("ids"),
                F.concat("up.labels", "down.labels").alias("labels"),
            ),
        )
        fresh = got["fresh"]
        if fresh is None:
            break
        if 2 * span - 1 > max_depth and not fresh.filter(F.col("depth") > max_depth).isEmpty():
            raise TreeDepthError(f"tree walk passed max_depth={max_depth}: a reachable cycle")
        done.append(fresh)
        seg, span = got["seg"], span * 2
    return _union_all(done).withColumn("depth", F.col("depth").cast("int"))


def descendant_pairs(tree: DataFrame, key: str = "node_id", parent: str = "parent_id",
                     max_depth: int = schemas.MAX_DEPTH) -> DataFrame:
    """Every reached key with itself and each key below it: ``node_id, desc_id, distance``.

    ``distance`` is the largest number of steps between the two. Doubling as in :func:`key_depths`, over
    distinct pairs of keys: however many chains join two keys, they are one row.
    """
    spark = tree.sparkSession
    reached = key_depths(tree, key, parent, max_depth).select(F.col("node_id").alias("desc")).distinct()
    below = keyed_rows(tree, key).select(F.col(parent).alias("anc"), F.col(key).alias("desc")).distinct()
    start = stage_frames(
        spark, "pairs",
        pairs=reached.select(F.col("desc").alias("anc"), "desc", F.lit(0).alias("distance")),
        # A key below a reached one is reached itself.
        step=below.join(reached.withColumnRenamed("desc", "anc"), "anc", "left_semi"),
    )
    pairs, step, span = start["pairs"], start["step"], 1
    if pairs is None:
        return spark.createDataFrame([], "node_id bigint, desc_id bigint, distance int")
    while step is not None:
        up, down = step.alias("up"), pairs.alias("down")
        longer = up.join(down, F.col("up.desc") == F.col("down.anc")).select(
            "up.anc", "down.desc", (F.col("down.distance") + span).alias("distance"))
        a, b = step.alias("a"), step.alias("b")
        got = stage_frames(
            spark, "pairs",
            pairs=pairs.unionByName(longer).groupBy("anc", "desc").agg(F.max("distance").alias("distance")),
            step=a.join(b, F.col("a.desc") == F.col("b.anc")).select("a.anc", "b.desc").distinct(),
        )
        pairs, step, span = got["pairs"], got["step"], span * 2
    return pairs.select(F.col("anc").alias("node_id"), F.col("desc").alias("desc_id"), F.col("distance").cast("int").alias("distance"))


def min_cycle_lengths(tree: DataFrame, key: str = "node_id", parent: str = "parent_id",
                      restrict: DataFrame | None = None, max_rounds: int = 64) -> DataFrame:
    """Keys that can return to themselves along parent edges, with the shortest return.

    Min-plus squaring of the parent-edge relation: after ``j`` rounds it holds the
    shortest walk between every connected key pair up to ``2**j`` edges long; it stops
    when a round changes nothing. ``restrict`` (one column of keys) limits the work to
    a subgraph known to hold every cycle, such as the keys no root reaches.
    """
    edges = tree.filter(F.col(key).isNotNull() & F.col(parent).isNotNull()).select(
        F.col(key).alias("src"), F.col(parent).alias("dst")
    )
    if restrict is not None:
        keep = restrict.select(F.col(restrict.columns[0]).alias("k"))
        edges = edges.join(keep.withColumnRenamed("k", "src"), "src", "left_semi")
        edges = edges.join(keep.withColumnRenamed("k", "dst"), "dst", "left_semi")
    spark = tree.sparkSession
    dist = stage_frames(spark, "cycles", dist=edges.groupBy("src", "dst").agg(F.lit(1).alias("d")))["dist"]
    if dist is None:
        return spark.createDataFrame([], "node_id bigint, cycle_length int")
    for _ in range(max_rounds):
        a, b = dist.alias("a"), dist.alias("b")
        longer = a.join(b, F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst"), (F.col("a.d") + F.col("b.d")).alias("d")
        )
        merged = dist.unionByName(longer).groupBy("src", "dst").agg(F.min("d").alias("d"))
        # Pairs only appear or get shorter, so any change shows as a pair that is new or shorter.
        improved = merged.alias("m").join(dist.alias("o"), ["src", "dst"], "left").filter(
            F.col("o.d").isNull() | (F.col("m.d") < F.col("o.d"))
        ).select("src", "dst", F.col("m.d").alias("d"))
        got = stage_frames(spark, "cycles", dist=merged, improved=improved)
        dist = got["dist"]
        if got["improved"] is None:
            break
    return dist.filter(F.col("src") == F.col("dst")).select(
        F.col("src").cast("bigint").alias("node_id"), F.col("d").cast("int").alias("cycle_length")
    )


def cycle_lengths(tree: DataFrame, key: str = "node_id", parent: str = "parent_id", restrict: DataFrame | None = None) -> DataFrame:
    """Keys on a parent cycle with the length of the shortest one: ``node_id, cycle_length``.

    From a key with one parent there is one way up, so keys that meet no branch are followed by pointer
    jumping: after enough doublings of the step, exactly the keys of plain rings are still met, and the
    smallest key of a ring names it. That takes a row for each key and a logarithm of rounds. Only keys that
    can come to a branch (a key with several parents) go through :func:`min_cycle_lengths`, pair by pair.
    """
    spark = tree.sparkSession
    edges = tree.where(F.col(key).isNotNull() & F.col(parent).isNotNull()).select(F.col(key).alias("id"), F.col(parent).alias("up")).distinct()
    if restrict is not None:
        edges = edges.join(restrict.select(F.col(restrict.columns[0]).alias("id")), "id", "left_semi")
    # A branch leads to itself and is marked; a key without edges ends the way.
    ways = edges.groupBy("id").agg(F.min("up").alias("up"), F.count("*").alias("ways"))
    ways = ways.select("id", F.when(F.col("ways") > 1, F.col("id")).otherwise(F.col("up")).alias("up"), (F.col("ways") > 1).alias("branch"))
    jumps = stage_frames(spark, "rings", jumps=ways.withColumn("low", F.least("id", "up")))["jumps"]
    if jumps is None:
        return spark.createDataFrame([], "node_id bigint, cycle_length int")
    for _ in range(jumps.count().bit_length()):
        on = jumps.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("branch").alias("meets"), F.col("low").alias("lower"))
        jumps = stage_frames(spark, "rings", jumps=jumps.join(on, "up").select(
            "id", F.col("next").alias("up"), (F.col("branch") | F.col("meets")).alias("branch"), F.least("low", "lower").alias("low")))["jumps"]
        if jumps is None:
            return spark.createDataFrame([], "node_id bigint, cycle_length int")
    met = jumps.where("NOT branch").select(F.col("up").alias("id")).distinct()
    rings = jumps.join(met, "id", "left_semi").select("id", "low")
    rings = rings.join(rings.groupBy("low").agg(F.count("*").cast("int").alias("cycle_length")), "low").select(F.col("id").alias("node_id"), "cycle_length")
    branching = stage_frames(spark, "rings", keys=jumps.where("branch").select("id"))["keys"]
    return rings if branching is None else rings.unionByName(min_cycle_lengths(tree, key, parent, branching))
