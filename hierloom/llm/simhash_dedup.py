"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Two fingerprints that differ in at most four bits differ in at most two bits of one half. So every
fingerprint is filed, for each half, under all values at most one bit away: two halves at most two
bits apart always share such a value. Fingerprints filed together are verified over all 64 bits.
The number of entries grows with the documents, never with the pairs, and a group of thousands of
near copies yields a spanning set of links, not all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.components import connected_components
from hierloom.llm.staging import limit_batches, read_table, staged

#: Shingles whose bits are counted at once; bounds the memory for very long texts.
BLOCK = 1 << 15

#: Largest distance the index of one-bit neighbourhoods in two halves covers without loss.
MAX_BITS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the hashes of all word shingles; ASCII letters count in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    starts, ends = starts[:max(1, len(words) - shingle + 1)], ends[min(shingle, len(words)) - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        part = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """(id, print: long) of every row."""

    def work(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [fingerprint(text.as_py() or b"", shingle) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(work, "id long, print long")


def _spanning_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a group that pairs within ``max_bits`` connect.

    Each reached fingerprint is compared with those not reached yet, which soon are few.
    """
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            found, left = left[near], left[~near]
            links += [(int(ids[at]), int(ids[x])) for x in found]
            queue += found.tolist()
    return links


def _verified(max_bits: int):
    """Links within each run of equal keys; rows come sorted by key."""

    def links_of(keys, prints, ids):
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        pairs = [np.stack([ids[two], ids[two + 1]], 1)]
        for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            if found := _spanning_links(prints[at:at + n], ids[at:at + n], max_bits):
                pairs.append(np.array(found, np.int64))
        pairs = np.unique(np.sort(np.concatenate(pairs), 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def work(batches):
        open_rows: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy() for i in range(3)]
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            if cut or open_rows and open_rows[-1][0][-1] != rows[0][0]:
                done = [*open_rows, [x[:cut] for x in rows]]
                keys, prints, ids = (np.concatenate(x) for x in zip(*done))
                yield links_of(keys, prints.view(np.uint64), ids)
                open_rows = []
            open_rows.append([x[cut:] for x in rows])
        if open_rows:
            keys, prints, ids = (np.concatenate(x) for x in zip(*open_rows))
            yield links_of(keys, prints.view(np.uint64), ids)

    return work


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest id reachable over links of at most ``max_bits`` (0 to 4)
    differing bits. A text with fewer words than a shingle counts as one shingle; a text without
    words (null, empty, blanks) has fingerprint zero and links like any other. Rows without an id
    take part and get the component of their fingerprint, null if no linked row has an id. Equal
    fingerprints are compared once, whatever their number. Other columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: the index finds no pair further apart")
    prints = staged(with_fingerprint(docs, shingle, id_col, text_col), "simhash-prints")
    nodes = staged(prints.groupBy("print").agg(F.min("id").alias("first")), "simhash-nodes")
    halves = {0: "shiftrightunsigned(print, 32)", 1: "print & 4294967295L"}
    filed = [f"transform(sequence(-1, 31), j -> {side << 32}L * 2 + (({value}) ^ IF(j < 0, 0L, shiftleft(1L, j))))" for side, value in halves.items()]
    index = nodes.where("first IS NOT NULL").select(F.explode(F.expr(f"concat({', '.join(filed)})")).alias("key"), "print", "first")
    links = index.repartition("key").sortWithinPartitions("key").mapInArrow(_verified(max_bits), "a long, b long")
    groups = connected_components(links, "simhash-links").withColumnRenamed("id", "first")
    nodes = nodes.join(groups, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return prints.join(nodes, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose group has a smaller id; rows without an id stay."""
    groups = simhash_groups(docs, shingle, max_bits, id_col, text_col)
    return docs.join(groups.where(F.col(id_col) > F.col("component_id")).select(id_col), id_col, "left_anti").select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
