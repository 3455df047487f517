"""Validation rules on hand-written lines, one per edge case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hierloom.operators import quality
from hierloom.plans import stages
from hierloom.sources.typed_csv import read_typed_csv

AS_OF = "2024-04-01 00:00:00"

# Made-up raw lines for the test, each with the outcome the rules give it.
CASES = [
    ("42,1250.5,2024-01-07T05:50:00Z", "passed"),
    ("42,1250.5,2024-01-07T05:50:00.123Z", "passed"),
    ("42,1250.5,2024-01-07T05:50:00.123456Z", "passed"),
    ("  42 ,\t-60.97 , 2024-01-07T05:50:00Z  ", "passed"),
    ("+42,1.250E+03,2024-01-07T05:50:00Z", "passed"),
    ("42,NaN,2024-01-07T05:50:00Z", "passed"),
    ("42,,2024-01-07T05:50:00Z", "passed"),
    ("42,0,2024-04-01T00:00:00Z", "passed"),
    ("42,0,2024-04-01T00:00:00.000001Z", "future"),
    ("42,0,2080-09-12T00:00:00.000Z", "future"),
    ("", "blank"),
    ("   \t ", "blank"),
    ("PK,NOTIONAL,EVENT_TIME", "malformed"),
    ("42,1.0,3030387", "malformed"),
    ("42,1.0,NaN", "malformed"),
    ("42,1.0,2024-13-01T00:00:00Z", "malformed"),
    ("42,1.0,2024-02-30T00:00:00Z", "malformed"),
    ("42,1.0,01-01-2024T07:30:00.000Z", "malformed"),
    ("42,1.0,2024-01-07T05:50:00.1234567Z", "malformed"),
    ("4x2,1.0,2024-01-07T05:50:00Z", "malformed"),
    ("99999999999999999999,1.0,2024-01-07T05:50:00Z", "malformed"),
    ("42,abc,2024-01-07T05:50:00Z", "malformed"),
    ("42,1.2.3,2024-01-07T05:50:00Z", "malformed"),
    ("42,1.0,2024-01-07T05:50:00Z,EUR", "malformed"),
    ("42,1.0", "malformed"),
    ("42\r,1.0,2024-01-07T05:50:00Z", "malformed"),
    ("42,1.0\n,2024-01-07T05:50:00Z", "malformed"),
    ("42,1.0,2024-01-07T05:50:00Z\r", "malformed"),
    (",1.0,2024-01-07T05:50:00Z", "null_required"),
    ("42,1.0,", "null_required"),
    ("42,1.0,   ", "null_required"),
]


def lines_df(spark, texts):
    rows = [("f.csv", i + 1, dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "source_file string, line_no int, loaded_at timestamp, line string")


def test_outcomes(spark):
    df = quality.classify_lines(lines_df(spark, [t for t, _ in CASES]), AS_OF)
    got = {r.line_no: r.outcome for r in df.collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i + 1] == want, text


def test_values(spark):
    df = quality.parse_lines(lines_df(spark, ["+42,1.250E+03,2024-01-07T05:50:00.123456Z"]))
    row = df.first()
    assert row.node_key == 42 and row.notional == 1250.0
    assert row.event_time == dt.datetime(2024, 1, 7, 5, 50, 0, 123456)


def test_window_bounds_include_first_hour_of_end_date(spark):
    texts = ["1,1,2024-01-08T00:00:00Z", "2,1,2024-01-08T00:59:59Z", "3,1,2024-01-08T01:00:00Z",
             "4,1,2024-01-06T23:59:59Z", "5,1,2024-01-07T00:00:00Z"]
    facts = stages.validated_facts(lines_df(spark, texts), AS_OF, "2024-01-07", "2024-01-08")
    assert sorted(r.node_key for r in facts.collect()) == [1, 2, 5]
    half_open = stages.window_rows(
        stages.validated_facts(lines_df(spark, texts), AS_OF, "2024-01-01", "2024-02-01"),
        "2024-01-07", "2024-01-08", closed="left",
    )
    assert sorted(r.node_key for r in half_open.collect()) == [5]


def test_law_blank_rejected_passed_cover_all(spark, small_dir):
    from hierloom.sources import read_fact_lines

    lines = read_fact_lines(spark, small_dir)
    counts = {r.outcome: r["count"] for r in quality.classify_lines(lines).groupBy("outcome").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert quality.rejects(lines).count() == sum(counts.get(k, 0) for k in ("malformed", "null_required", "future"))


def test_hour_bucket_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = quality.with_hour(lines_df(spark, ["x"]).select(F.lit("2024-01-07T05:50:00Z").cast("timestamp").alias("event_time")))
        row = df.select(F.unix_seconds("partition_time").alias("s")).first()
        assert row.s == int(dt.datetime(2024, 1, 7, 5, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_typed_csv_under_a_declared_schema(spark, tmp_path):
    # Made-up delivered lines: quotes, commas, blanks, a header and one defect each.
    lines = ['PK,FK,LOCATION', '1,,TOP', '2,1,"A, B"', '3,1,"say \\"hi\\""', '4,1, padded ', '5,"",""', ',1,no key', ' 6,1,x', '7,none,x', '8,1', '9,1,x,EUR', '9,1,x,', '', '   ', '1,,TOP']
    (tmp_path / "tree.csv").write_text("\n".join(lines))
    schema = StructType([StructField("id", LongType(), False), StructField("up", LongType()), StructField("label", StringType())])
    got = sorted((tuple(r) for r in read_typed_csv(spark, str(tmp_path), schema).collect()), key=str)
    assert got == [(1, None, "TOP"), (1, None, "TOP"), (2, 1, "A, B"), (3, 1, 'say "hi"'), (4, 1, " padded "), (5, None, None)]
