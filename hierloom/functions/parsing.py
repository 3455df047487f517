"""Column expressions that parse raw headerless fact lines under the declared schema.

A landed line is meant as ``node_key,notional,event_time``. Everything here is a
built-in Spark expression, so parsing stays inside whole-stage code generation and
never leaves the JVM.

Rules:

* a line that is empty after trimming spaces and tabs is *blank* and skipped;
* otherwise it is split at every comma and must give exactly three fields;
* each field is trimmed of spaces and tabs, and an empty field is NULL;
* ``node_key`` is an optionally signed integer that fits in 64 bits;
* ``notional`` is a decimal number with an optional exponent, or ``NaN``, held as FLOAT;
* ``event_time`` is ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z`` and a real UTC calendar time;
* a non-empty field that does not parse, or a wrong field count, makes the line *malformed*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from lines and fields: space and tab only.
TRIM_CHARS = " \t"

#: Names of the trimmed field texts in a parsed line.
TEXT_COLUMNS = ("key_text", "amount_text", "time_text")

#: Shape of a valid key: optionally signed decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: Shape of a valid amount: decimal number with optional exponent, or NaN.
DECIMAL_PATTERN = r"^(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

#: Shape of a valid event time: ISO date and time in UTC with 0 to 6 fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"

#: Outcomes of validating one raw line, in the order the rules apply.
BLANK = "blank"
MALFORMED = "malformed"
NULL_REQUIRED = "null_required"
FUTURE = "future"
PASSED = "passed"

REJECT_REASONS = (MALFORMED, NULL_REQUIRED, FUTURE)


def trim_ws(col: Column) -> Column:
    """Trim spaces and tabs (not other white space) from both ends.

    Few texts hold a tab, and trimming spaces alone is much faster than trimming a set of characters.
    """
    return F.when(col.contains("\t"), F.btrim(col, F.lit(TRIM_CHARS))).otherwise(F.trim(col))


def is_blank(line: Column) -> Column:
    """True for a line that is empty after trimming spaces and tabs (NULL counts as blank)."""
    return F.coalesce(trim_ws(line) == F.lit(""), F.lit(True))


def split_fields(line: Column) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(line, ",", -1)


def parse_bigint(text: Column) -> Column:
    """BIGINT from text that is an optionally signed integer; NULL if it is not or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """FLOAT from a decimal number (optional exponent) or ``NaN``; NULL otherwise."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def parse_event_time(text: Column) -> Column:
    """TIMESTAMP from ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z``; NULL if the shape or the calendar is wrong."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def parsed_fields(n_fields: Column, key: Column, amount: Column, time: Column) -> Column:
    """Struct of the parse: field count, the texts of the trimmed fields (NULL if empty) and their typed values."""
    return F.struct(
        n_fields.alias("n_fields"),
        *[F.when(text != F.lit(""), text).alias(name) for text, name in zip((key, amount, time), TEXT_COLUMNS)],
        # An empty text has none of the shapes below, so it needs no check of its own.
        parse_bigint(key).alias("node_key"),
        parse_float(amount).alias("notional"),
        parse_event_time(time).alias("event_time"),
    )


def is_malformed(p: Column) -> Column:
    """Wrong field count, or a non-empty field that does not parse as its type."""
    return (
        (p["n_fields"] != 3)
        | (p["key_text"].isNotNull() & p["node_key"].isNull())
        | (p["amount_text"].isNotNull() & p["notional"].isNull())
        | (p["time_text"].isNotNull() & p["event_time"].isNull())
    )


def outcome(line: Column, p: Column, as_of: Column) -> Column:
    """First rule a line fails (``blank``, ``malformed``, ``null_required``, ``future``) or ``passed``.

    ``p`` is the :func:`parsed_fields` of ``line``. NULL keys or times are ``null_required``
    (a field of only spaces is NULL); times after ``as_of`` are ``future``.
    """
    return (
        F.when(is_blank(line), F.lit(BLANK))
        .when(is_malformed(p), F.lit(MALFORMED))
        .when(p["node_key"].isNull() | p["event_time"].isNull(), F.lit(NULL_REQUIRED))
        .when(p["event_time"] > as_of, F.lit(FUTURE))
        .otherwise(F.lit(PASSED))
    )
