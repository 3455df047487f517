"""Near duplicates among embedding vectors, by sorted projection passes.

Each pass gives every vector a key, the signs of its projections on random directions laid end to
end, and sorts the vectors by label and key. Vectors with a small angle between them share a long
prefix in some pass and then stand close together, so each vector is compared with a bounded window
of neighbours only. What is sorted and compared is not the vector but a short row of its signs: the
share of signs in which two vectors differ tells the angle between them well enough to rule out most.

The candidates of all passes are united to groups. Only vectors in such groups are fetched, and the
cosines of a group are taken in blocks, however many of its vectors are alike. So links are complete
in dense groups too, while only their number and the components leave a task.
"""

from __future__ import annotations

from math import acos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.components import connected_components
from hierloom.llm.staging import limit_batches, read_table, staged

#: Signs in a key: enough to order billions of vectors.
KEY_BITS = 48

#: Signs by which neighbours are compared, and by how many standard deviations their number may mislead.
SIGN_BITS, DOUBT = 256, 4.5

#: Rows whose neighbours are compared at once.
BLOCK = 4096

#: Vectors of a group that are compared with each other in one go; larger groups are cut.
CHUNK = 16384


def unit_vectors(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that hold a usable vector, and these vectors scaled to length one in double precision.

    Null and zero vectors, and those with a null or non-finite component, are left out.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy()
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    rows, vectors = [], []
    for i in np.flatnonzero(lengths):
        x = flat[ends[i] - lengths[i]:ends[i]]
        if np.isfinite(x).all() and (top := np.abs(x).max()) > 0:
            x = x / top
            rows.append(i)
            vectors.append(x / np.sqrt(x @ x))
    return np.array(rows, np.int64), vectors


def _keys(passes: int, seed: int):
    """(id, label, size, turn, key, signs) for each pass and usable vector."""

    def work(batches):
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, vectors = unit_vectors(batch.column("vector"))
            sizes = np.array([len(x) for x in vectors], np.int64)
            for size in np.unique(sizes).tolist():
                if size not in directions:
                    count = max(passes * KEY_BITS, SIGN_BITS)
                    directions[size] = np.random.default_rng([seed, size]).standard_normal((size, count))
                own = np.flatnonzero(sizes == size)
                for at in range(0, len(own), BLOCK):
                    some = own[at:at + BLOCK]
                    signs = np.stack([vectors[i] for i in some]) @ directions[size] > 0
                    keys = signs[:, :passes * KEY_BITS].reshape(len(some), passes, KEY_BITS) @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))
                    short = pa.array([x.tobytes() for x in np.packbits(signs[:, :SIGN_BITS], axis=1)], pa.binary())
                    each, take = pa.array(np.repeat(np.arange(len(some)), passes)), pa.array(np.repeat(rows[some], passes))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(take), batch.column("label").take(take), pa.array(np.full(len(take), size, np.int32)),
                         pa.array(np.tile(np.arange(passes, dtype=np.int32), len(some))), pa.array(keys.ravel()), short.take(each)],
                        ["id", "label", "size", "turn", "key", "signs"])

    return work


def smallest_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one it can reach over the links ``a - b``."""
    root = np.arange(n)
    while True:
        low, new = np.minimum(root[a], root[b]), root.copy()
        for end in (root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _candidates(window: int, most: int):
    """Pairs that join each row to the rows among the ``window`` before it with at most ``most`` other signs.

    Of rows that hang together each is paired with the first only.
    """

    def work(batches):
        kept = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                own = [np.stack([part.column(c).to_numpy() for c in ("turn", "label", "size")], 1).astype(np.int64), part.column("id").to_numpy(),
                       np.frombuffer(b"".join(part.column("signs").to_pylist()), np.uint64).reshape(part.num_rows, -1)]
                groups, ids, signs = own = [np.concatenate(x) for x in zip(kept, own)] if kept else own
                group = np.cumsum(np.r_[True, (groups[1:] != groups[:-1]).any(1)])
                found = [np.zeros((2, 0), np.int64)]
                for step in range(1, min(window, len(ids) - 1) + 1):
                    near = np.bitwise_count(signs[step:] ^ signs[:-step]).sum(1, dtype=np.int64) <= most
                    to = np.flatnonzero(near & (group[step:] == group[:-step]))
                    found.append(np.stack([to, to + step]))
                root = smallest_connected(len(ids), *np.concatenate(found, 1))
                joined = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[root[joined]])], ["a", "b"])
                kept = [x[-window:] for x in own]

    return work


def _compare(ids, copies, vectors, split: int, least: float):
    """Links of each row, counted with their copies, and the smallest id it hangs together with.

    Rows before ``split`` meet those behind it; without a split all meet all.
    """
    sides = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    (a, b), weight = (np.arange(len(ids))[x] for x in sides), copies.astype(np.int64)
    count, linked = np.zeros(len(ids), np.int64), []
    for at in range(0, len(a), 512):
        near = (vectors[a[at:at + 512]] @ vectors[b].T >= least) & (ids[a[at:at + 512], None] != ids[None, b])
        count[a[at:at + 512]] += near @ weight[b]
        if split:
            count[b] += weight[a[at:at + 512]] @ near
        linked.append(np.packbits(near, axis=1))
    low, old = ids.copy(), None
    while old is None or (low != old).any():
        old = low.copy()
        for at, bits in zip(range(0, len(a), 512), linked):
            near, rows = np.unpackbits(bits, axis=1, count=len(b)).view(bool), a[at:at + 512]
            low[rows] = np.minimum(low[rows], np.where(near, low[None, b], np.iinfo(np.int64).max).min(1))
            low[b] = np.minimum(low[b], np.where(near, low[rows, None], np.iinfo(np.int64).max).min(0))
    return count, low


def _exact_links(least: float):
    """(id, others, low) for each row of a group or of two chunks of a large one."""

    def work(batches):
        kept, names = None, ["id", "others", "low"]

        def compared(group):
            _, chunk, ids, copies, raw = group
            vectors = np.frombuffer(b"".join(raw), np.float64).reshape(len(ids), -1)
            count, low = _compare(ids, copies, vectors, int(np.count_nonzero(chunk == chunk[0])) % len(ids), least)
            return ids, count, low

        for batch in batches:
            rows, vectors = unit_vectors(batch.column("vector"))
            own = [np.stack([batch.column(c).to_numpy() for c in ("component", "one", "two")], 1)]
            own += [batch.column(c).to_numpy() for c in ("chunk", "id", "copies")] + [np.array([*(x.tobytes() for x in vectors), None], object)[:-1]]
            own = [np.concatenate(x) for x in zip(kept, own)] if kept else own
            cuts = np.r_[0, np.flatnonzero((own[0][1:] != own[0][:-1]).any(1)) + 1]
            done = [compared([x[a:b] for x in own]) for a, b in zip(cuts[:-1], cuts[1:]) if _meets(own, a, b)]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*done)], names)
            kept = [x[cuts[-1]:] for x in own]
        if kept and _meets(kept, 0, len(kept[1])):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in compared(kept)], names)

    return work


def _meets(rows, a: int, b: int) -> bool:
    """Whether rows ``a`` to ``b`` hold what is to be compared: one chunk with itself, or two chunks."""
    return b > a and (rows[0][a, 1] == rows[0][a, 2] or rows[1][a] != rows[1][b - 1])


def link_near_vectors(vectors: DataFrame, least: float = 0.93, passes: int = 16, window: int = 160,
                      seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether the row is that one).
    Rows with a null label, and null, zero or non-finite vectors, link with nothing. Equal vectors
    of a label are compared once and count as linked with each other, however many there are. Rows
    without an id are returned without links. Rows that share an id are one vector for the links of
    others. Other columns are ignored.
    """
    limit_batches(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0) AND "
                        "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    digest = F.md5(F.array_join(F.transform("vector", lambda x: F.hex((x + 0.0).cast("string"))), " ")).alias("digest")
    members = staged(usable.select("id", "label", digest).distinct(), "vector-members")
    same = staged(members.groupBy("label", "digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    firsts = usable.join(same.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    keyed = firsts.mapInArrow(_keys(passes, seed), "id long, label long, size int, turn int, key long, signs binary")
    order = ["turn", "label", "size", "key", "id"]
    differ = acos(least) / pi
    most = int(SIGN_BITS * differ + DOUBT * sqrt(SIGN_BITS * differ * (1 - differ)))
    pairs = keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_candidates(window, most), "a long, b long")
    groups = connected_components(pairs, "vector-candidates")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    groups = staged(groups.join(sizes, "component").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks")), "vector-groups")
    near = firsts.withColumn("digest", digest).join(groups, "id").join(
        same.select("label", "digest", F.col("first").alias("id"), "copies"), ["label", "digest", "id"]).dropDuplicates(["label", "digest"])
    near = near.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).select(
        "component", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"), "chunk", "id", "copies", "vector")
    place = ["component", "one", "two"]
    near = near.repartition(*place).sortWithinPartitions(*place, "chunk", "id")
    links = staged(near.mapInArrow(_exact_links(least), "id long, others long, low long"), "vector-links")

    others = links.groupBy(F.col("id").alias("first")).agg(F.sum("others").alias("others"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")), "vector-components").withColumnRenamed("id", "first")
    classes = same.join(others, "first", "left").join(groups, "first", "left").select(
        "label", "digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    linked = members.join(classes, ["label", "digest"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = rows.select("id").join(linked, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label and whether it is the one to keep."""
    return link_near_vectors(read_table(spark, data_dir, "embeddings"))
