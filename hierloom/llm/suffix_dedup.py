"""Remove every string of bytes that stands more than once in the corpus, with suffix arrays.

1. Every string of the wanted length is filed under its rarest-hashed short run of bytes. Equal strings
   choose equal runs, so a run that stands in one place only rules out all strings filed under it. About
   one run in seventy bytes is shuffled.
2. The text around the other runs is dealt to shards by run. A shard holds all strings of its runs, so
   repeats show within it: its suffix array puts equal strings side by side, and the common prefix of two
   neighbours tells how far they agree. A run with more text than a shard should hold is dealt over
   several shards.
3. Such shards are merged: each one's sorted list of distinct strings, as fingerprints, is looked up in
   the list of all of them by binary search.

Each string is filed once, so a string never meets itself. Memory is bounded by a shard or a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.staging import limit_batches, read_table, staged
from hierloom.llm.suffix_array import common_prefixes, packed_codes, suffix_array
from hierloom.llm.wordhash import BYTE_BASE, WORD_BASE, mix, powers, run_hashes, text_chunks

#: Text of one suffix array.
SHARD_BYTES = 2 << 20

#: Text filed under one run that a shard takes before the run is dealt over several shards.
PART_BYTES = 1 << 20

#: Strings that one piece of text in a shard may hold.
PIECE = 4096

#: Fingerprints merged at once.
MERGE_ROWS = 1_000_000


def _run_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, len(data)), out=sums[1:])
    inverse = powers(pow(BYTE_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[width:] - sums[:-width]) * inverse[:len(data) - width + 1])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        x, have = np.minimum(x[:-have], x[have:]), have * 2
    return np.minimum(x[:len(x) - (width - have)], x[width - have:]) if width > have else x


class _Stretches:
    """The strings of ``length`` bytes in a chunk of texts, as stretches filed under one run of bytes.

    ``start``, ``count``: first string of each stretch and how many follow each other; ``text``: the
    text it is in; ``run``: hash of the run; ``places``: how many places of the run were chosen.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.start = self.count = self.text = self.places = np.zeros(0, np.int64)
        self.run = np.zeros(0, np.uint64)
        if len(data) < length:
            return
        width = max(length // 3, 1)
        hashes = _run_hashes(data, width)
        # Half of the hash decides, then the place: of equal runs in a string the first counts.
        marked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_lowest(marked, length - width + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        whole = text[:len(text) - length + 1] == text[length - 1:]
        place = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1]) | (text[1:len(whole)] != text[:len(whole) - 1])])
        end = np.r_[place[1:], len(whole)]
        place, end = place[whole[place]], end[whole[place]]
        if not len(place):
            return
        run = hashes[chosen[place]]
        new = np.r_[True, (run[1:] != run[:-1]) | (place[1:] != end[:-1]) | (text[place[1:]] != text[place[:-1]])]
        first = np.flatnonzero(new)
        self.start, self.run, self.text = place[first], run[first], text[place[first]].astype(np.int64)
        self.count = end[np.r_[first[1:], len(place)] - 1] - self.start
        self.places = np.diff(np.r_[first, len(place)])


def _chosen_runs(length: int):
    """(id, digest, runs): per text the runs its strings are filed under, with their bytes and places.

    A text shorter than ``length`` gives no row.
    """

    def work(batches):
        for batch in batches:
            for at, data, bounds in text_chunks(batch.column("text")):
                found = _Stretches(data, bounds, length)
                if not len(found.start):
                    continue
                order = np.lexsort((found.run, found.text))
                text, run = found.text[order], found.run[order]
                first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (run[1:] != run[:-1])])
                size = np.add.reduceat((found.count + length - 1)[order], first)
                places = np.add.reduceat(found.places[order], first)
                text, run = text[first], run[first]
                owner, begin = np.unique(text, return_index=True)
                runs = pa.StructArray.from_arrays([pa.array(run.view(np.int64)), pa.array(size), pa.array(places)], ["run", "size", "places"])
                runs = pa.ListArray.from_arrays(pa.array(np.r_[begin, len(text)], pa.int32()), runs)
                rows = batch.select(["id", "digest"]).take(pa.array(owner + at))
                yield pa.RecordBatch.from_arrays([*rows.columns, runs], ["id", "digest", "runs"])

    return work


def _shared_stretches(length: int):
    """(run, part, open, digest, start, body): the text of all strings filed under runs of ``runs``."""

    def work(batches):
        for batch in batches:
            for at, data, bounds in text_chunks(batch.column("text")):
                found, runs = _Stretches(data, bounds, length), batch.column("runs").slice(at, len(bounds) - 1)
                known = runs.flatten()
                run, parts = known.field("run").to_numpy().view(np.uint64), known.field("parts").to_numpy()
                owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                own = lambda run, text: run + text.astype(np.uint64) * np.uint64(BYTE_BASE)
                keys = own(run, owner)
                order = np.argsort(keys)
                keys, mine = keys[order], own(found.run, found.text)
                spot = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
                hit = np.flatnonzero(keys[spot] == mine)
                parts = parts[order][spot[hit]]
                pieces = -(-found.count[hit] // PIECE)
                hit, parts = np.repeat(hit, pieces), np.repeat(parts, pieces)
                turn = np.arange(len(hit)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = found.start[hit] + turn * PIECE
                stop = np.minimum(start + PIECE, found.start[hit] + found.count[hit]) + length - 1
                text = found.text[hit]
                # From the text and the place in it alone, so that a repeated task deals alike.
                seeds = np.array([int(x[:8], 16) for x in batch.column("digest").slice(at, len(runs)).to_pylist()], np.int64)
                part = (mix((start - bounds[text] + (seeds[text] << 31)).astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % parts
                raw = data.tobytes()
                for lo in range(0, len(hit), PIECE):
                    some = slice(lo, lo + PIECE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.run[hit[some]].view(np.int64)), pa.array(part[some].astype(np.int32)), pa.array(parts[some] > 1),
                         batch.column("digest").take(pa.array(text[some] + at)), pa.array((start - bounds[text])[some].astype(np.int32)),
                         pa.array([raw[a:b] for a, b in zip(start[some].tolist(), stop[some].tolist())], pa.binary())],
                        ["run", "part", "open", "digest", "start", "body"])

    return work


def _repeats(table: pa.Table, length: int) -> pa.RecordBatch:
    """What one shard finds: spans of repeated strings, and the distinct strings of its open runs."""
    sizes = pc.binary_length(table.column("body")).to_numpy().astype(np.int64)
    stops = np.cumsum(sizes + 1)
    starts = stops - sizes - 1
    # One more than the byte; 255 never stands in UTF-8, so that zero ends a string.
    codes = np.frombuffer(b"\xff".join(table.column("body").to_pylist()) + b"\xff", np.uint8) + np.uint8(1)
    piece = np.repeat(np.arange(len(sizes)), sizes + 1)
    left = stops[piece] - 1 - np.arange(len(codes))
    keys = packed_codes(codes, left)
    order = suffix_array(keys, left)
    before, shared = common_prefixes(keys, left, order, length)
    same = shared >= length
    repeated = same.copy()
    repeated[before[same]] = True

    edges = np.diff(np.r_[False, repeated, False].astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    offset = table.column("start").to_numpy() - starts
    spans = piece[first], first + offset[piece[first]], last + offset[piece[first]] + length
    # Of equal strings the one sorted first speaks for all; its place matters only if it stands alone.
    lead = np.flatnonzero(table.column("open").to_numpy()[piece] & (left >= length) & ~same)
    values = codes.astype(np.uint64)
    prints = [run_hashes(values, lead, lead + length, base).view(np.int64) if len(lead) else np.zeros(0, np.int64) for base in (BYTE_BASE, WORD_BASE)]
    owner = np.r_[spans[0], piece[lead]]
    alone = np.r_[np.ones(len(first), bool), ~repeated[lead]]
    place = np.r_[spans[1], lead + offset[piece[lead]]].astype(np.int32)
    stop = np.r_[spans[2], lead + offset[piece[lead]] + length].astype(np.int32)
    none = np.r_[np.ones(len(first), bool), np.zeros(len(lead), bool)]
    digest = table.column("digest").combine_chunks().take(pa.array(owner, mask=~alone))
    return pa.RecordBatch.from_arrays(
        [digest, pa.array(place), pa.array(stop), *(pa.array(np.r_[np.zeros(len(first), np.int64), x], mask=none) for x in prints)],
        ["digest", "start", "stop", "print1", "print2"])


def _shards(length: int):
    """Cut sorted rows into shards of about ``SHARD_BYTES``, never inside a (run, part)."""

    def work(batches):
        kept, size = [], 0
        for batch in batches:
            run, part = batch.column("run").to_numpy(), batch.column("part").to_numpy()
            cuts = np.flatnonzero((run[1:] != run[:-1]) | (part[1:] != part[:-1])) + 1
            if kept and batch.num_rows:
                old = kept[-1].slice(kept[-1].num_rows - 1)
                if (old.column("run")[0].as_py(), old.column("part")[0].as_py()) != (run[0], part[0]):
                    cuts = np.r_[0, cuts]
            ends = np.r_[0, np.cumsum(pc.binary_length(batch.column("body")).to_numpy())]
            at = 0
            for cut in cuts.tolist():
                if size + ends[cut] - ends[at] >= SHARD_BYTES:
                    kept.append(batch.slice(at, cut - at))
                    yield _repeats(pa.Table.from_batches(kept), length)
                    kept, size, at = [], 0, cut
            if at < batch.num_rows:
                kept.append(batch.slice(at))
                size += ends[-1] - ends[at]
        if kept:
            yield _repeats(pa.Table.from_batches(kept), length)

    return work


def _merged(table: pa.Table) -> pa.Table:
    """Strings that stand once in their own shard and again in another one."""
    prints = np.empty((table.num_rows, 2), ">u8")
    for i in range(2):
        prints[:, i] = table.column(f"print{i + 1}").to_numpy().view(np.uint64)
    prints = prints.view("S16").ravel()
    everything = np.sort(prints)
    found = np.searchsorted(everything, prints, "right") - np.searchsorted(everything, prints, "left") > 1
    return table.select(["digest", "start", "stop"]).filter(pa.array(found & table.column("digest").is_valid().to_numpy()))


def _without(length: int, columns: list[str]):
    """Drop the bytes of each text that its spans cover."""

    def kept(text, starts, stops):
        n = len(text)
        if not len(starts) or n < length:
            return n, 0, 0, text
        steps = np.zeros(n + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, np.minimum(stops, n), -1)
        keep = np.cumsum(steps[:-1]) == 0
        spans = np.count_nonzero(np.diff(np.r_[True, keep].astype(np.int8)) == -1)
        return n, int(n - keep.sum()), int(spans), np.frombuffer(text, np.uint8)[keep].tobytes()

    def work(batches):
        for batch in batches:
            spans = batch.column("spans")
            flat, ends = spans.flatten(), np.cumsum(np.r_[0, spans.value_lengths().fill_null(0).to_numpy()])
            starts, stops = flat.field("start").to_numpy(), flat.field("stop").to_numpy()
            texts = batch.column("text").cast(pa.binary())
            rows = [kept(text.as_py(), starts[a:b], stops[a:b]) for text, a, b in zip(texts, ends[:-1], ends[1:])]
            n, removed, runs, left = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(left, pa.binary())], columns)

    return work


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                          part_bytes: int = PART_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    All copies go, the first one too; overlapping strings and those within one text count. Strings never
    cross texts and are judged on the input. Returns one row per input row: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken runs of removed bytes) and ``kept``, the other bytes joined; a cut
    may fall inside a character. A null text is empty. Ids may be null or repeat: each row counts as a
    text of its own. Other columns are ignored. A run of bytes under which more than ``part_bytes`` of
    text is filed is dealt over several shards.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn("digest", F.md5("text"))
    runs = docs.mapInArrow(_chosen_runs(length), "id long, digest string, runs array<struct<run: long, size: long, places: long>>")
    # Of exact copies one is compared; what stands in it stands again in the others.
    texts = staged(runs.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("runs").alias("runs")), "suffix-runs")
    each = texts.select("id", "digest", F.explode("runs").alias("of")).select("id", "digest", "of.*")
    shared = each.groupBy("run").agg(F.sum("places").alias("places"), F.sum("size").alias("size")).where("places > 1")
    shared = shared.select("run", F.ceil(F.col("size") / part_bytes).cast("int").alias("parts"))
    # Stored before the join: adaptive execution splits a frequent run only where both sides are plain shuffles.
    wanted = each.select("id", "digest", "run").join(staged(shared, "suffix-shared").hint("merge"), "run")
    wanted = staged(wanted.groupBy("digest", "id").agg(F.collect_list(F.struct("run", "parts")).alias("runs")), "suffix-wanted")

    pieces = docs.join(wanted.withColumnRenamed("id", "first").hint("merge"), "digest").where("id <=> first")
    pieces = pieces.select("digest", "text", "runs").mapInArrow(
        _shared_stretches(length), "run long, part int, open boolean, digest string, start int, body binary")
    pieces = pieces.repartition("run", "part").sortWithinPartitions("run", "part")
    found = staged(pieces.mapInArrow(_shards(length), "digest string, start int, stop int, print1 long, print2 long"), "suffix-found")
    open_ = found.where("print1 IS NOT NULL")
    buckets = open_.count() // MERGE_ROWS + 1
    merged = open_.groupBy(F.pmod("print1", F.lit(buckets)).alias("bucket")).applyInArrow(_merged, "digest string, start int, stop int")
    copies = texts.where("copies > 1").select("digest", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop"))
    spans = found.where("print1 IS NULL").select("digest", "start", "stop").unionByName(merged).unionByName(copies)
    spans = staged(spans.groupBy("digest").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "suffix-spans")

    marked = docs.join(spans.hint("merge"), "digest", "left").select("id", "text", "spans")
    return marked.mapInArrow(_without(length, [id_col, "n_bytes", "n_removed", "n_spans", "kept"]),
                             f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in a 200-byte string that stands elsewhere too, and a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
