"""Delete runs of lines that stand earlier in the corpus already.

The corpus is a sequence of lines. Prefix doubling ranks the runs of 1, 2, 4, ... lines from the ranks of their
two halves, in the order of a suffix array; a run that stands only once drops out, so each level is smaller than
the one before. Equal ranks are an interval of common prefixes. Between two levels the intervals are halved until
the length that each place shares with an earlier one is exact. That gives the maximal repeated runs; of each, only
the first copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.staging import free_name, read_table, staged
from hierloom.session import stage_frames

#: Two hashes with different seeds make 128 bits.
SEEDS = (11, 23)

#: A place in the corpus: document, hash of its text, number of the line among those with a word.
PLACE = ["id", "key", "p"]


def _place():
    return F.struct(*PLACE)


def _ranked(runs: DataFrame, names: list[str]) -> DataFrame:
    """Runs that stand at two places or more, with their ``rank`` in the order of ``names`` and their ``first`` place."""
    groups = runs.groupBy(*names).agg(F.min(_place()).alias("first"), F.max(_place()).alias("last")).where("first < last")
    ranks = groups.drop("last").orderBy(*names).withColumn("rank", F.monotonically_increasing_id())
    return runs.join(ranks.hint("merge"), names).drop(*names)


def _levels(lines: DataFrame) -> list[DataFrame]:
    """The repeated runs of 1, 2, 4, ... lines, by the place where they start."""
    spark = lines.sparkSession
    # Equal rows that share an id are one document.
    level = stage_frames(spark, "line-ranks", runs=_ranked(lines, ["hash0", "hash1"]).dropDuplicates(PLACE))["runs"]
    levels = []
    while level is not None:
        half = 1 << len(levels)
        levels.append(level)
        runs = level.select(*PLACE, F.col("rank").alias("head"))
        tails = level.select("id", "key", (F.col("p") - half).alias("p"), F.col("rank").alias("tail"))
        level = stage_frames(spark, "line-ranks", runs=_ranked(runs.join(tails.hint("merge"), PLACE), ["head", "tail"]))["runs"]
    return levels


def _shared_lengths(levels: list[DataFrame]) -> DataFrame:
    """(id, key, p, length): the longest run from each place that also starts at an earlier one.

    An interval holds places that share ``length`` lines, the earliest of which names it. Each step looks
    half as far ahead as the last. Places that go on alike form an interval of their own; its first place
    stays in the old one too, as the others do not share more with anything outside.
    """
    found = levels[-1].select(*PLACE, F.lit(1 << (len(levels) - 1)).alias("length"), "first")
    for k in reversed(range(len(levels) - 1)):
        ahead = levels[k].select("id", "key", F.col("p").alias("next"), F.col("rank").alias("then"))
        found = found.withColumn("next", F.col("p") + F.col("length")).join(ahead.hint("merge"), ["id", "key", "next"], "left")
        groups = found.where("then IS NOT NULL").groupBy("length", "first", "then").agg(
            F.min(_place()).alias("inner"), F.count("*").alias("places")).where("places > 1")
        # A key of one column is dealt anew, so that adaptive execution can split a frequent run.
        alike = F.struct("length", "first", "then").alias("alike")
        found = found.select(*PLACE, "length", "first", alike).join(groups.select(alike, "inner").hint("merge"), "alike", "left")
        found = found.select(*PLACE, F.explode(F.array_compact(F.array(
            F.when(F.col("inner").isNull() | (F.col("inner") == _place()), F.struct("length", "first")),
            F.when(F.col("inner").isNotNull(), F.struct((F.col("length") + (1 << k)).alias("length"), F.col("inner").alias("first")))))).alias("in"))
        longer = levels[k + 1].where(F.col("first") != _place()).select(*PLACE)
        shorter = levels[k].join(longer.hint("merge"), PLACE, "left_anti").select(*PLACE, F.lit(1 << k).alias("length"), "first")
        found = staged(found.select(*PLACE, "in.*").unionByName(shorter), "line-prefixes")
    return found.where(F.col("first") != _place()).select(*PLACE, "length")


def _later_copies(lines: DataFrame, min_words: int) -> DataFrame:
    """(_line_id, _line_text, _line_gone): per document the numbers of the lines in runs that stand earlier."""
    levels = _levels(lines)
    if not levels:
        return lines.sparkSession.createDataFrame([], "_line_id long, _line_text long, _line_gone array<int>")
    rows = levels[0].select(*PLACE, "at", "words").join(_shared_lengths(levels).hint("merge"), PLACE, "left")
    rows = rows.groupBy("id", "key").agg(F.sort_array(F.collect_list(F.struct("p", "at", "words", "length"))).alias("rows"))
    # A run that begins one line after another and ends with it is a part of that one.
    before = lambda i: F.get("rows", i - 1)
    part = lambda x, i: F.coalesce((before(i)["p"] == x["p"] - 1) & (before(i)["length"] == x["length"] + 1), F.lit(False))
    runs = F.transform("rows", lambda x, i: F.when(x["length"].isNotNull() & ~part(x, i), F.slice("rows", i + 1, x["length"])))
    long_enough = lambda run: F.aggregate(run, F.lit(0).cast("long"), lambda n, x: n + x["words"]) >= min_words
    gone = F.transform(F.filter(F.array_compact(runs), long_enough), lambda run: F.sequence(run[0]["at"], F.element_at(run, -1)["at"]))
    return rows.select(F.col("id").alias("_line_id"), F.col("key").alias("_line_text"),
                       F.array_distinct(F.flatten(gone)).alias("_line_gone")).where("size(_line_gone) > 0")


def remove_repeated_lines(docs: DataFrame, min_words: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete every line in a run of at least ``min_words`` words that stands earlier, in this document or another.

    With the default of one word, no line that stands earlier stays, however short it is.
    Documents are in the order of their ids, lines in the order of the text; runs are judged on the
    input. Returns the columns of ``docs``, the text without these lines, and ``lines_removed`` (with
    an underscore if taken). Lines without a word belong to the run around them and stay otherwise.
    Texts that lose nothing stay as they are, nulls and rows without an id among them. Equal rows
    that share an id are one document; rows that share only the id are ordered by a hash.
    """
    removed = free_name(docs, "lines_removed")
    key, all_lines = free_name(docs, "_line_key"), free_name(docs, "_line_all")
    whole = docs.withColumn(key, F.xxhash64(text_col))
    numbered = F.transform(F.split(text_col, "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    worded = F.filter(numbered, lambda x: x["line"].rlike(r"[^ \t\x0B\f\r]"))
    lines = whole.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(key).alias("key"), F.posexplode(worded).alias("p", "x"))
    lines = staged(lines.select(*PLACE, "x.at", F.regexp_count("x.line", F.lit(r"[^ \t\x0B\f\r]+")).cast("long").alias("words"),
                                *(F.xxhash64(F.lit(seed), "x.line").alias(f"hash{i}") for i, seed in enumerate(SEEDS))), "lines")
    gone = staged(_later_copies(lines, min_words), "line-gone")

    split = whole.withColumn(all_lines, F.split(text_col, "\n"))
    # Always a merge join, so that the plan for a small input is the one for a large input.
    marked = split.join(gone.hint("merge"), (split[id_col] == gone["_line_id"]) & (split[key] == gone["_line_text"]), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone["_line_gone"])
    text = F.when(gone["_line_gone"].isNull(), split[text_col]).otherwise(F.array_join(F.transform(left, lambda i: F.col(all_lines)[i]), "\n"))
    return marked.select(*(text.alias(c) if c == text_col else split[f"`{c}`"].alias(c) for c in docs.columns),
                         F.coalesce(F.array_size(gone["_line_gone"]), F.lit(0)).alias(removed))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier place in the corpus has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
