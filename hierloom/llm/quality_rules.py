"""Quality filter: a decision list learned from labelled documents.

Sequential covering finds rules one after another. A rule is a conjunction of thresholds on text
statistics that picks out documents labelled bad; it grows by the threshold that gains most, is
pruned on rows held back for that, and the rows it covers are set aside before the next rule is
sought. The finished list reads as an ordered ``CASE WHEN`` and is applied as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hierloom.llm.staging import free_name, limit_batches, read_table
from hierloom.llm.wordhash import WORD_BASE, Words, mix, run_hashes, text_chunks

#: Counts taken of every text, in this order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_marks")

#: Words in a window that counts as repeated when the text has it twice.
REPEAT_WINDOW = 8

#: Statistics that rules may use, as SQL over the counts.
FEATURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capitals_per_character": "n_capitals / greatest(word_chars, 1)",
    "digits_per_character": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def _class_of_bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters)] = 1
    return table


_SYMBOLS, _MARKS = _class_of_bytes(b"#*$%&|<>"), _class_of_bytes(b".,;:!?")
_CAPITALS, _DIGITS = _class_of_bytes(bytes(range(65, 91))), _class_of_bytes(bytes(range(48, 58)))


def count_chunk(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text of a chunk."""
    words, texts = Words(data, bounds), len(bounds) - 1
    codes, owner = words.hashes(), np.repeat(np.arange(texts), np.diff(words.first))

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def classes(hashes: np.ndarray, texts_of: np.ndarray):
        """Index of each value's class, and each class's first place; a class stays in one text."""
        own = mix(hashes + mix(texts_of.astype(np.uint64)))
        _, first, index = np.unique(own, return_index=True, return_inverse=True)
        return index, first

    # Characters in words: bytes that begin one and are no gap.
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, words.starts, 1)
    np.add.at(edges, words.ends, -1)
    gap = np.cumsum(edges[:-1]) == 0
    out = {"n_words": np.diff(words.first), "word_chars": per_text(((data & 0xC0) != 0x80) & ~gap)}
    for name, table in (("n_symbols", _SYMBOLS), ("n_marks", _MARKS), ("n_capitals", _CAPITALS), ("n_digits", _DIGITS)):
        out[name] = per_text(table[data])

    _, first = classes(codes, owner)
    out["n_distinct_words"] = np.bincount(owner[first], minlength=texts)

    repeated = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= REPEAT_WINDOW:
        at = np.flatnonzero(owner[:len(owner) - REPEAT_WINDOW + 1] == owner[REPEAT_WINDOW - 1:])
        if len(at):
            index, first = classes(run_hashes(codes, at, at + REPEAT_WINDOW, WORD_BASE), owner[at])
            twice = at[np.bincount(index)[index] > 1]
            np.add.at(repeated, twice, 1)
            np.add.at(repeated, twice + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(repeated[:-1]) > 0], minlength=texts)

    # Lines end at a line feed or with their text.
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.r_[bounds[:-1], feeds + 1])
    ends = np.sort(np.r_[feeds, bounds[1:]])
    some = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[some], ends[some]
    line_text = np.searchsorted(bounds, starts, "right") - 1
    _, first = classes(run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, WORD_BASE), line_text)
    out["n_lines"] = np.bincount(line_text, minlength=texts)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_text[first], minlength=texts)
    return out


def with_counts(docs: DataFrame, into: str, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add a struct column ``into`` with ``COUNTS``; every other column stays as it is."""
    limit_batches(docs.sparkSession)
    carried = [c for c in docs.columns if keep_text or c != text_col]
    kind = pa.struct([(c, pa.int64()) for c in COUNTS])

    def work(batches):
        for batch in batches:
            parts = [count_chunk(data, bounds) for _, data, bounds in text_chunks(batch.column(text_col))]
            counts = [pa.array(np.concatenate([p[c] for p in parts]).astype(np.int64) if parts else [], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.StructArray.from_arrays(counts, fields=list(kind))], [*carried, into])

    struct = StructType([StructField(c, LongType()) for c in COUNTS])
    return docs.mapInArrow(work, docs.select(*(f"`{c}`" for c in carried)).schema.add(into, struct))


def base_failed(counts: str) -> Column:
    """Too short to judge, or mostly repeating itself."""
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < 20) | (100 * repeated > 30 * words)


@dataclass(frozen=True)
class Rule:
    """Documents that meet every (feature, ``<=`` or ``>``, threshold) are rejected."""

    terms: tuple[tuple[str, str, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        met = np.ones(len(rows), bool)
        for feature, side, limit in self.terms:
            met &= (rows[feature] <= limit if side == "<=" else rows[feature] > limit).to_numpy()
        return met

    def sql(self) -> str:
        return " AND ".join(f"{feature} {side} {limit!r}D" for feature, side, limit in self.terms)


def _grown(rows: pd.DataFrame, bad: np.ndarray, cuts: dict[str, np.ndarray], max_terms: int) -> Rule:
    """Add the threshold with the largest information gain until only bad rows are covered."""
    terms, met = [], np.ones(len(rows), bool)
    while len(terms) < max_terms and not bad[met].all():
        p0, n0 = bad[met].sum(), (~bad[met]).sum()
        best = (1e-9, None)
        for feature, limits in cuts.items():
            place = np.searchsorted(limits, rows[feature].to_numpy()[met])
            p = np.bincount(place[bad[met]], minlength=len(limits) + 1).cumsum()[:-1]
            n = np.bincount(place[~bad[met]], minlength=len(limits) + 1).cumsum()[:-1]
            for side, ps, ns in (("<=", p, n), (">", p0 - p, n0 - n)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.nan_to_num(ps * (np.log2(ps / (ps + ns)) - np.log2(p0 / (p0 + n0))))
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (feature, side, float(limits[gain.argmax()])))
        if not best[1]:
            break
        terms.append(best[1])
        met &= Rule((best[1],)).covers(rows)
    return Rule(tuple(terms))


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, max_rules: int = 24, max_terms: int = 5, cuts: int = 64,
                min_precision: float = 0.95, min_rows: int = 3, seed: int = 1) -> list[Rule]:
    """Learn an ordered list of rules for the rows marked ``bad``, by sequential covering.

    One row in three is held back. A rule loses its last terms as long as that helps on the rows
    held back, and joins the list if at least ``min_precision`` of all rows it covers are bad.
    Without bad or without good rows there is nothing to learn, and the list is empty.
    """
    limits = {f: np.unique(np.quantile(rows[f], np.linspace(0, 1, cuts + 2)[1:-1])) for f in FEATURES} if len(rows) else {}
    held, rules = np.random.default_rng(seed).random(len(rows)) < 1 / 3, []
    left = np.ones(len(rows), bool)
    while len(rules) < max_rules and (bad & left & ~held).sum() >= min_rows and (~bad & left).any():
        grow = left & ~held
        rule = _grown(rows[grow], bad[grow], limits, max_terms)
        if not rule.terms:
            break

        def worth(terms: int) -> float:
            met = Rule(rule.terms[:terms]).covers(rows) & left & held
            good = (met & ~bad).sum()
            return ((met & bad).sum() - good) / max(met.sum(), 1)

        rule = Rule(rule.terms[:max(range(len(rule.terms), 0, -1), key=worth)])
        met = rule.covers(rows) & left
        if met.sum() < min_rows or bad[met].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~met
    return rules


def verdict(rules: list[Rule], counts: str) -> Column:
    """True for documents to keep: the first rule that applies rejects."""
    if not rules:
        return F.lit(True)
    cases = " ".join(f"WHEN {rule.sql()} THEN false" for rule in rules)
    for name, formula in FEATURES.items():
        own = formula
        for count in COUNTS:
            own = own.replace(count, f"`{counts}`.{count}")
        cases = cases.replace(f" {name} ", f" ({own}) ")
    return F.expr(f"CASE {cases} ELSE true END")


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                      text_col: str = "text") -> list[Rule]:
    """Learn rules from the documents that ``labels`` (id, ``quality`` 0 or 1) covers.

    At most ``max_rows`` labelled documents, the first in the order of their ids' hashes, are used;
    this bounds the table that is broadcast and the sample that reaches the driver.
    """
    known = labels.where(f"`{id_col}` IS NOT NULL AND quality IN (0, 1)").groupBy(id_col).agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    texts = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
    counted = with_counts(texts, "_counts", text_col, keep_text=False).where(~base_failed("_counts"))
    rows = counted.select("quality", id_col, "_counts.*").select(
        "quality", id_col, *(F.expr(formula).cast("double").alias(name) for name, formula in FEATURES.items())).limit(2 * max_rows).toPandas()
    rows = rows.sort_values([id_col, "words"], ignore_index=True)
    return learn_rules(rows, (rows["quality"] == 0).to_numpy())


def judge_quality(docs: DataFrame, rules: list[Rule], into: str, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add a struct column ``into``: ``COUNTS``, ``base_failed`` and ``kept``.

    A null or empty text has no words, so it fails the base check. Repeated rows are judged alike.
    """
    counted = with_counts(docs, into, text_col, keep_text)
    return counted.withColumn(into, F.struct(
        f"{into}.*", base_failed(into).alias("base_failed"), (~base_failed(into) & verdict(rules, into)).alias("kept")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base check and every learned rule, columns unchanged."""
    into = free_name(docs, "_quality")
    return judge_quality(docs, learn_from_labels(docs, labels), into).where(f"{into}.kept").drop(into)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned decision list keeps it."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    judged = judge_quality(docs.select("doc_id", "text"), learn_from_labels(docs, labels), "found", keep_text=False)
    return judged.select("doc_id", *(f"found.{c}" for c in (*COUNTS[:5], "base_failed", "kept")))
