"""Remove passages that an earlier document already has, by level-wise doubling.

Passages are found in two levels. Level one takes runs of half the wanted length; of the runs
inside a passage only the one with the smallest hash stands for it, so equal passages always
choose the same run and about one run in thirteen is shuffled. Where that run occurs in one
document only, nothing longer around it can be repeated. Level two extends the others to twice
the length, the full passage, and compares those. No candidate survives beyond that, because a
longer repeat consists of repeated full passages.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.staging import limit_batches, read_table, staged
from hierloom.llm.wordhash import BYTE_BASE, WORD_BASE, Words, run_hashes, text_chunks


def _slide(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        x, have = np.minimum(x[:-have], x[have:]), have * 2
    rest = width - have
    return np.minimum(x[:-rest], x[rest:]) if rest else x


class _Passages:
    """All passages of ``window`` words in a chunk of texts.

    ``starts``: index of the first word; ``text``: the text it is in; ``run``: smallest hash of
    the half-length runs in the passage.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int):
        words, half = Words(data, bounds), max(window // 2, 1)
        self.codes, self.first = words.hashes(), words.first
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
        self.starts = np.flatnonzero(text[:len(text) - window + 1] == text[window - 1:]) if len(text) >= window else np.zeros(0, np.int64)
        self.text, self.run = text[self.starts], np.zeros(0, np.uint64)
        if len(self.starts):
            at = np.arange(len(text) - half + 1)
            self.run = _slide(run_hashes(self.codes, at, at + half, WORD_BASE), window - half + 1)[self.starts]


def _chosen_runs(window: int):
    """(id, key, digest, runs): the half-length runs that stand for each document's passages.

    A document too short for a passage gives no row.
    """

    def work(batches):
        for batch in batches:
            for at, data, bounds in text_chunks(batch.column("text")):
                found = _Passages(data, bounds, window)
                if not len(found.text):
                    continue
                order = np.lexsort((found.run, found.text))
                text, run = found.text[order], found.run[order]
                new = np.r_[True, (text[1:] != text[:-1]) | (run[1:] != run[:-1])]
                text, run = text[new], run[new]
                owner, first = np.unique(text, return_index=True)
                runs = pa.ListArray.from_arrays(pa.array(np.r_[first, len(text)], pa.int32()), pa.array(run.view(np.int64)))
                rows = batch.select(["id", "key", "digest"]).take(pa.array(owner + at))
                yield pa.RecordBatch.from_arrays([*rows.columns, runs], ["id", "key", "digest", "runs"])

    return work


def _shared_passages(window: int):
    """(h1, h2, id, key, place): full passages around the runs that other documents have too."""

    def work(batches):
        for batch in batches:
            for at, data, bounds in text_chunks(batch.column("text")):
                found, runs = _Passages(data, bounds, window), batch.column("runs").slice(at, len(bounds) - 1)
                known = runs.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
                own = lambda run, text: run + text.astype(np.uint64) * np.uint64(BYTE_BASE)
                hit = np.isin(own(found.run, found.text), own(known, owner))
                starts, text = found.starts[hit], found.text[hit]
                rows = batch.select(["id", "key"]).take(pa.array(text + at))
                h1 = run_hashes(found.codes, starts, starts + window, WORD_BASE).view(np.int64)
                h2 = (run_hashes(found.codes, starts, starts + window, BYTE_BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                place = (starts - found.first[text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(h1), pa.array(h2), *rows.columns, pa.array(place)], ["h1", "h2", "id", "key", "place"])

    return work


def _without_repeats(window: int, columns: list[str]):
    """Drop each text's words that a passage in ``places`` covers; all of them in a copy."""

    def kept(text, places, copy):
        words = (text or b"").split()
        n = len(words)
        if copy and n >= window:
            return n, n, b""
        if places is None or not len(places):
            return n, 0, b" ".join(words)
        steps = np.zeros(n + 1, np.int64)
        np.add.at(steps, places, 1)
        np.add.at(steps, places + window, -1)
        keep = np.cumsum(steps[:-1]) == 0
        return n, int(n - keep.sum()), b" ".join(compress(words, keep))

    def work(batches):
        for batch in batches:
            places = batch.column("places")
            flat, ends = places.flatten().to_numpy(), np.cumsum(places.value_lengths().fill_null(0).to_numpy())
            texts = batch.column("text").cast(pa.binary())
            rows = [kept(text.as_py(), flat[ends[i - 1] if i else 0:ends[i]], copy) for i, (text, copy) in enumerate(zip(texts, batch.column("copy").to_pylist()))]
            n, removed, left = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())], columns)

    return work


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word covered by a ``window``-word passage that a document with a smaller id has.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single blanks. Passages are judged on the input, not on what is left of it. A null
    text has no words. A row without an id is never a source and loses nothing. Rows that share an
    id are one document for the comparison, so they take nothing from each other. Other columns
    are ignored.
    """
    limit_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    loose = docs.where("id IS NULL")
    docs = docs.where("id IS NOT NULL").select("id", F.xxhash64("text").alias("key"), "text")

    runs = staged(
        docs.withColumn("digest", F.md5("text")).select("id", "key", "digest", "text")
        .mapInArrow(_chosen_runs(window), "id long, key long, digest string, runs array<long>"), "passage-runs")
    # Exact copies need no comparison: the first of them stands for all.
    firsts = runs.groupBy("digest").agg(F.min("id").alias("id"), F.first("key").alias("key"), F.first("runs").alias("runs"))
    firsts = staged(firsts, "passage-firsts")
    copies = runs.select("id", "key", "digest").join(firsts.select("digest", F.col("id").alias("first")), "digest").where("id > first")
    each = firsts.select("id", "key", F.explode("runs").alias("run"))
    shared = each.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("run")
    # Stored before the join: adaptive execution splits a frequent run only where both sides are plain shuffles.
    shared = each.join(staged(shared, "passage-frequent").hint("merge"), "run").groupBy("id", "key").agg(F.collect_list("run").alias("runs"))
    shared = staged(shared, "passage-shared")

    passages = docs.join(shared, ["id", "key"]).select("id", "key", "text", "runs")
    passages = passages.mapInArrow(_shared_passages(window), "h1 long, h2 int, id long, key long, place int")
    sources = passages.groupBy("h1", "h2").agg(F.min("id").alias("source"), F.max("id").alias("last")).where("source < last")
    sources = staged(sources.drop("last"), "passage-sources")
    repeated = passages.join(sources.hint("merge"), ["h1", "h2"]).where("id > source")
    repeated = repeated.groupBy("id", "key").agg(F.collect_list("place").alias("places"), F.lit(False).alias("copy"))
    copies = copies.select("id", "key", F.array().cast("array<int>").alias("places"), F.lit(True).alias("copy")).distinct()
    marks = staged(repeated.unionByName(copies), "passage-marks")

    marked = docs.join(marks, ["id", "key"], "left").select("id", "text", "places", "copy").unionByName(
        loose.select("id", "text", F.lit(None).cast("array<int>").alias("places"), F.lit(None).cast("boolean").alias("copy")))
    return marked.mapInArrow(_without_repeats(window, [id_col, "n_words", "n_removed", "text"]),
                             f"`{id_col}` long, n_words long, n_removed long, text string")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a 50-word passage of an earlier one, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
