"""Hard negatives: rows of another label that score close below an anchor's best matches of its own.

Vectors are laid out along a Hilbert curve, label by label, in blocks of neighbouring rows. Each block
knows the least and greatest value of every dimension. Interval arithmetic on these gives the range in
which all scores of an anchor with the block's rows lie, so an anchor reads only the blocks whose range
meets its windows:

* its positives come from blocks of its own label that can beat what its own block offers already;
* its negatives come from blocks of other labels that can fall between the shares asked for.

Anchors are searched in batches against slices of their blocks, which bounds the memory of each task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hierloom.llm.staging import limit_batches, read_table, staged
from hierloom.llm.whitening import finite_vectors, of_common_length, summed, whole_steps

#: Dimensions and bits of each that place a vector on the curve.
CURVE_DIMS, CURVE_BITS = 12, 5

#: Rows of a block, blocks of a slice, blocks whose ranges are judged at once, anchors of a batch.
BLOCK_ROWS, SLICE_BLOCKS, SHELF_BLOCKS, BATCH_ANCHORS = 1024, 64, 4096, 4096

#: Beyond any score.
FAR = 1 << 62

BLOCK_COLUMNS = ("block long, label long, low array<long>, high array<long>, ids binary, rows binary, "
                 "anchors array<struct<id: long, x: binary, floor: long>>")
BLOCK_SCHEMA = pa.schema([
    ("block", pa.int64()), ("label", pa.int64()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())),
    ("ids", pa.binary()), ("rows", pa.binary()),
    ("anchors", pa.list_(pa.struct([("id", pa.int64()), ("x", pa.binary()), ("floor", pa.int64())])))])


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (values below ``2 ** bits``) on the Hilbert curve through all cells."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(len(x)):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of two matrices of whole numbers; floating point where it is exact."""
    most = lambda m: int(np.abs(m).max()) if m.size else 0
    if most(a) * most(b) * max(a.shape[1], 1) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _matrix(parts: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(parts), np.int64).reshape(-1, size)


def _curve(mean: np.ndarray, spread: np.ndarray):
    """Add each vector's place on the curve through the dimensions that differ most."""
    dims = np.sort(np.argsort(-spread, kind="stable")[:CURVE_DIMS])
    unit = np.maximum(spread[dims], 1e-9) * 4 / (1 << CURVE_BITS)

    def work(batches):
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            cells = np.clip((x[:, dims] - mean[dims]) / unit + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "label", "anchor"]).columns, pa.array(hilbert_keys(cells, CURVE_BITS)), pa.array([r.tobytes() for r in x], pa.binary())],
                ["id", "label", "anchor", "key", "x"])

    return work


def _cut_blocks(size: int, positives: int):
    """Blocks of sorted rows with one label: their ranges, rows and anchors.

    An anchor comes with the score of the last of its ``positives`` best matches in the block: what it
    finds elsewhere must reach that.
    """

    def block(number, label, ids, anchor, x):
        at = np.flatnonzero(anchor)
        floors = np.full(len(at), -FAR)
        for lo in range(0, len(at) if len(ids) > positives else 0, 256):
            some = at[lo:lo + 256]
            scores = inner_products(x[some], x)
            scores[ids[some][:, None] == ids[None, :]] = -FAR
            floors[lo:lo + 256] = np.partition(scores, len(ids) - positives, axis=1)[:, len(ids) - positives]
        anchors = [{"id": i, "x": r.tobytes(), "floor": f} for i, r, f in zip(ids[at].tolist(), x[at], floors.tolist())]
        return pa.RecordBatch.from_pylist(
            [{"block": number, "label": label, "low": x.min(0), "high": x.max(0), "ids": ids.tobytes(), "rows": x.tobytes(), "anchors": anchors}], BLOCK_SCHEMA)

    def work(batches):
        number, kept = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            own = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "id", "anchor")]
            own.append(_matrix(batch.column("x").to_pylist(), size))
            kept = [np.concatenate(pair) for pair in zip(kept, own)] if kept else own
            labels = kept[0]
            ends = np.r_[np.flatnonzero(labels[1:] != labels[:-1]) + 1, len(labels)]
            cuts = [at for a, b in zip(np.r_[0, ends[:-1]], ends) for at in range(a, b, BLOCK_ROWS)]
            # The last block may go on in the next batch.
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield block(number, labels[a], *(c[a:b] for c in kept[1:]))
                number += 1
            kept = [c[cuts[-1]:] for c in kept] if cuts else None
        if kept:
            yield block(number, kept[0][0], *kept[1:])

    return work


def _chosen_blocks(size: int, same_label: bool):
    """(batch, block): blocks whose range of scores meets a window of an anchor in the batch."""

    def work(anchors, zones):
        if not anchors.num_rows or not zones.num_rows:
            return pa.table({"batch": pa.array([], pa.int64()), "block": pa.array([], pa.int64())})
        x = _matrix(anchors.column("x").to_pylist(), size).astype(np.float64)
        low, high = (zones.column(c).combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64) for c in ("low", "high"))
        up, down = np.maximum(x, 0), np.minimum(x, 0)
        labels, own = zones.column("label").to_numpy(), anchors.column("label").to_numpy()
        lows, highs = (anchors.column(c).to_pylist() for c in ("lows", "highs"))
        wanted = np.zeros(len(labels), bool)
        for i in range(len(x)):
            top, bottom = high @ up[i] + low @ down[i], low @ up[i] + high @ down[i]
            # Room for rounding, where numbers are too large for exact floating point.
            reach = np.maximum(np.abs(high), np.abs(low)) @ np.abs(x[i])
            room = np.where(reach < 1 << 52, 0, 1e-9 * reach)
            fits = (labels == own[i]) == same_label
            for a, b in zip(lows[i], highs[i]):
                wanted |= fits & (a <= b) & (top + room >= a) & (bottom - room <= b)
        blocks = zones.column("block").filter(pa.array(wanted))
        return pa.table({"batch": pa.array(np.full(len(blocks), anchors.column("batch")[0].as_py())), "block": blocks})

    return work


def _best(size: int, same_label: bool, most: int):
    """(no, window, score, found): the best rows of a slice of blocks in each anchor's windows."""

    def work(anchors, blocks):
        out = [(np.zeros(0, np.int64),) * 4]
        if anchors.num_rows and blocks.num_rows:
            x = _matrix(anchors.column("x").to_pylist(), size)
            ids = [np.frombuffer(b, np.int64) for b in blocks.column("ids").to_pylist()]
            labels = np.repeat(blocks.column("label").to_numpy(), [len(b) for b in ids])
            rows, ids = _matrix(blocks.column("rows").to_pylist(), size), np.concatenate(ids)
            order = np.argsort(ids, kind="stable")
            ids, rows, labels = ids[order], rows[order], labels[order]
            no, own, own_id = (anchors.column(c).to_numpy() for c in ("no", "label", "id"))
            lows, highs = (anchors.column(c).to_pylist() for c in ("lows", "highs"))
            for lo in range(0, len(x), 64):
                for i, scores in enumerate(inner_products(x[lo:lo + 64], rows), lo):
                    fits = ((labels == own[i]) == same_label) & (ids != own_id[i])
                    for window, (a, b) in enumerate(zip(lows[i], highs[i])):
                        at = np.flatnonzero(fits & (scores >= a) & (scores <= b))
                        if len(at) > most:
                            least = np.partition(scores[at], len(at) - most)[len(at) - most]
                            above = at[scores[at] > least]
                            at = np.r_[above, at[scores[at] == least][:most - len(above)]]
                        out.append((np.full(len(at), no[i]), np.full(len(at), window), scores[at], ids[at]))
        return pa.table(dict(zip(("no", "window", "score", "found"), map(np.concatenate, zip(*out)))))

    return work


def _search(anchors: DataFrame, blocks: DataFrame, size: int, same_label: bool, most: int, name: str) -> DataFrame:
    """(no, window, rank, found, score): the ``most`` best rows in each of an anchor's windows of scores."""
    count, batches = blocks.count(), (anchors.agg(F.max("batch")).first()[0] or 0) + 1
    dealt = lambda parts: F.pmod(F.xxhash64("block"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    shelves, slices = count // SHELF_BLOCKS + 1, count // SLICE_BLOCKS + 1
    zones = blocks.select("block", "label", "low", "high", dealt(shelves).alias("shelf"), each(batches).alias("batch"))
    chosen = anchors.withColumn("shelf", each(shelves)).groupBy("batch", "shelf").cogroup(zones.groupBy("batch", "shelf"))
    chosen = chosen.applyInArrow(_chosen_blocks(size, same_label), "batch long, block long")
    chosen = staged(chosen.withColumn("slice", dealt(slices)), f"{name}-blocks")
    readers = anchors.join(chosen.select("batch", F.col("slice").alias("of")).distinct(), "batch").groupBy("batch", "of")
    read = chosen.join(blocks.select("block", "label", "ids", "rows"), "block").groupBy("batch", "slice")
    found = readers.cogroup(read).applyInArrow(_best(size, same_label, most), "no long, window long, score long, found long")
    rank = F.row_number().over(Window.partitionBy("no", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                        most: int = 90, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label in a window of scores.

    Components are counted in whole steps of ``1 / steps``, rounded down; a score is the inner product of
    two such vectors. An anchor's positives are its ``positives`` best other rows of the same label, its
    negatives the ``negatives`` best of other labels whose score is between ``least`` and ``most`` per cent of
    the positive's. Of equal scores the smaller id comes first; there may be fewer rows than asked for.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id or a label take no part, nor do vectors that are null, empty, hold
    null or non-finite components or differ in length from most. A row never finds rows with its own id;
    anchors that share an id are searched each for itself. Other columns are ignored.
    """
    limit_batches(vectors.sparkSession)
    rows = finite_vectors(vectors, vector_col).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), whole_steps(vector_col, steps).alias("x"))
    rows, size = of_common_length(rows.where("id IS NOT NULL AND label IS NOT NULL"))
    totals = np.array(summed(rows, lambda x: np.r_[len(x), x.sum(0), (x.astype(np.float64) ** 2).sum(0)], "double") or [1.0])
    mean, square = totals[1:1 + size] / totals[0], totals[1 + size:] / totals[0]
    keyed = staged(rows.mapInArrow(_curve(mean, np.sqrt(np.maximum(square - mean**2, 0))),
                                   "id long, label long, anchor boolean, key long, x binary"), "negatives-keyed")
    keyed = keyed.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id")
    blocks = staged(keyed.mapInArrow(_cut_blocks(size, positives), BLOCK_COLUMNS), "negatives-blocks")

    # Anchors are numbered along the curve, so that those of a batch want the same blocks.
    part = F.shiftright("block", 32).alias("part")
    held = blocks.where(F.size("anchors") > 0).select("block", part, F.size("anchors").alias("held"))
    offsets, total = [], 0
    for r in held.groupBy("part").agg(F.sum("held").alias("held")).orderBy("part").collect():
        offsets.append((r.part, total))
        total += r.held
    offsets = vectors.sparkSession.createDataFrame(offsets, "part long, offset long")
    before = F.sum("held").over(Window.partitionBy("part").orderBy("block")) - F.col("held") + F.col("offset")
    held = held.join(F.broadcast(offsets), "part").select("block", before.alias("first"))
    numbered = blocks.select("block", "label", F.posexplode("anchors").alias("at", "of")).join(held, "block").select(
        (F.col("first") + F.col("at")).alias("no"), F.floor(F.col("first") / BATCH_ANCHORS).alias("batch"), "label", "of.*")
    numbered = staged(numbered, "negatives-anchors")

    near = numbered.withColumn("lows", F.array("floor")).withColumn("highs", F.array(F.lit(FAR)))
    near = staged(_search(near, blocks, size, True, positives, "negatives-near"), "negatives-positives")
    # Whole numbers only: the smallest and greatest score within the shares.
    low, high = F.col("score") * least, F.col("score") * most
    near = near.withColumn("low", ((low + F.pmod(-low, F.lit(100))) / 100).cast("long")).withColumn("high", ((high - F.pmod(high, F.lit(100))) / 100).cast("long"))
    windows = near.groupBy("no").agg(F.array_sort(F.collect_list(F.struct("rank", "low", "high"))).alias("windows"))
    windows = numbered.join(windows, "no").select("no", "batch", "label", "id", "x", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    found = _search(windows, blocks, size, False, negatives, "negatives-far")
    pairs = near.select("no", (F.col("rank") - 1).cast("long").alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = pairs.join(numbered.select("no", F.col("id").alias("anchor_id")), "no")
    return found.join(pairs, ["no", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh embedding counts as one of the next label."""
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
