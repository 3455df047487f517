"""Quality rules of the validate stage: parse, not-null, no future times, reject reasons.

Every rule is a narrow transformation (no shuffle); Catalyst fuses the stacked
filters and projections into one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from hierloom import schemas
from hierloom.functions import parsing
from hierloom.functions.timecols import hour_bucket, in_window, ts_lit


def _as_of_col(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else ts_lit(as_of)


def spread(lines: DataFrame) -> DataFrame:
    """Spread raw lines over the cluster when the scan gives too few tasks.

    A landed table split into many files or row groups already scans in parallel and
    is left alone (no shuffle); a table in a handful of large row groups would parse
    in a handful of tasks, so it is redistributed round-robin first.
    """
    spark = lines.sparkSession
    target = spark.sparkContext.defaultParallelism
    if lines.isStreaming or lines.rdd.getNumPartitions() * 2 >= target:
        return lines
    return lines.repartition(target)


def _with_parse(lines: DataFrame, line_col: str, as_of=None) -> DataFrame:
    """Lines plus their parsed fields, each computed once per line.

    Each step of the parse is a projection of its own, since one expression for all of it splits
    and trims the line again wherever a field is used. The last one feeds a one-row generator, so
    filters on its output stay above it instead of being pushed down with the parse copied into them.
    """
    fields = [
        F.col("n_fields"), F.col("key_text"), F.col("amount_text"), F.col("time_text"),
        F.col("node_key"), F.col("notional"), F.col("event_time"),
    ]
    split = spread(lines).select(*lines.columns, parsing.split_fields(F.col(line_col)).alias("_fields"))
    trimmed = split.select(*lines.columns, F.size("_fields").alias("_n"), *[
        parsing.trim_ws(F.get("_fields", F.lit(i))).alias(name) for i, name in enumerate(["_key", "_amount", "_time"])])
    typed = trimmed.select(*lines.columns, parsing.parsed_fields(*map(F.col, ["_n", "_key", "_amount", "_time"])).alias("_parsed"))
    parsed = typed.select(*lines.columns, F.inline(F.array("_parsed")))
    if as_of is None:
        return parsed
    st = F.struct(*fields)
    return parsed.withColumn("outcome", parsing.outcome(F.col(line_col), st, _as_of_col(as_of)))


_PARSE_COLUMNS = ["n_fields", "key_text", "amount_text", "time_text"]


def classify_lines(lines: DataFrame, as_of=schemas.AS_OF, line_col: str = "line") -> DataFrame:
    """Add the typed fields and the first failing rule of every raw line.

    Adds ``node_key, notional, event_time`` (NULL where a field is empty or bad) and
    ``outcome``: ``blank``, ``malformed``, ``null_required``, ``future`` or ``passed``.
    """
    return _with_parse(lines, line_col, as_of).drop(*_PARSE_COLUMNS)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed scan: every non-blank, well-formed line as ``node_key, notional, event_time``.

    Blank lines are skipped and malformed ones dropped; NULL fields and future times
    stay (later rules handle them). ``keep`` names input columns to carry along.
    """
    keep = keep or []
    parsed = _with_parse(lines.select(*keep, line_col) if line_col not in keep else lines.select(*keep), line_col)
    st = F.struct(*[F.col(c) for c in _PARSE_COLUMNS + ["node_key", "notional", "event_time"]])
    return parsed.filter(~parsing.is_blank(F.col(line_col)) & ~parsing.is_malformed(st)).select(
        *keep, "node_key", "notional", "event_time"
    )


def require_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Drop rows that are NULL in any column the schema declares NOT NULL.

    File readers ignore NOT NULL, so it is enforced here. A float NaN is not NULL and stays.
    """
    cond = None
    for f in schema.fields:
        if not f.nullable and f.name in df.columns:
            c = F.col(f.name).isNotNull()
            cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def drop_future(df: DataFrame, as_of=schemas.AS_OF, cols: list[str] | None = None) -> DataFrame:
    """Keep rows whose timestamp columns are at or before ``as_of``; NULL passes.

    Timestamp columns are found by data type unless ``cols`` names them.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType))]
    limit = _as_of_col(as_of)
    for c in cols:
        df = df.filter(F.col(c).isNull() | (F.col(c) <= limit))
    return df


def with_hour(df: DataFrame, time_col: str = "event_time", out_col: str = schemas.PARTITION_COL) -> DataFrame:
    """Add the hour bucket: ``time_col`` truncated to the hour (UTC)."""
    return df.withColumn(out_col, hour_bucket(F.col(time_col)))


def validate(lines: DataFrame, as_of=schemas.AS_OF, window_start=schemas.WINDOW_START,
             window_end=schemas.WINDOW_END, keep: list[str] | None = None) -> DataFrame:
    """Validate stage for facts: parse, require keys and times, drop future, bucket, window.

    Returns ``node_key, notional, event_time, partition_time`` (plus ``keep`` columns
    in front). Repeated lines all stay, and so does NaN.
    """
    keep = keep or []
    facts = parse_lines(lines, keep=keep)
    facts = require_not_null(facts, schemas.FACT)
    facts = drop_future(facts, as_of, cols=["event_time"])
    facts = with_hour(facts)
    return facts.filter(in_window(F.col(schemas.PARTITION_COL), window_start, window_end))


def rejects(lines: DataFrame, as_of=schemas.AS_OF) -> DataFrame:
    """Every non-blank line validation drops, with the first rule it fails.

    ``reason`` is ``malformed``, ``null_required`` or ``future``. The window is not a
    reject rule.
    """
    classified = classify_lines(lines, as_of)
    return (
        classified.filter(F.col("outcome").isin(*parsing.REJECT_REASONS))
        .select("source_file", "line_no", "line", F.col("outcome").alias("reason"))
    )


def outcome_counts(classified: DataFrame, group_cols: list) -> DataFrame:
    """Per group: ``lines`` and one count per outcome (blank, passed and each reject reason)."""
    o = F.col("outcome")
    return classified.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(o == parsing.BLANK, 1)).alias("blank"),
        F.count(F.when(o == parsing.PASSED, 1)).alias("passed"),
        F.count(F.when(o == parsing.MALFORMED, 1)).alias("malformed"),
        F.count(F.when(o == parsing.NULL_REQUIRED, 1)).alias("null_required"),
        F.count(F.when(o == parsing.FUTURE, 1)).alias("future"),
    )
