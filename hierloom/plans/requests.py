"""User export requests: validate the dates and resolve each request to its hour buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.functions.timecols import HOUR_SECONDS
from hierloom.sources.typed_csv import DATE_PATTERN

OK = "ok"
BAD_DATE = "bad_date"
REVERSED = "reversed"


def parse_request_date(text: Column) -> Column:
    """DATE from trimmed ``yyyy-MM-dd`` text; NULL for NULL, other shapes or impossible dates."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def midnight_utc(date: Column) -> Column:
    """00:00 UTC of a DATE as a TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))


def request_windows(requests: DataFrame) -> DataFrame:
    """One row per request id: ``request_id, status, window_start, window_end, hours, duplicated``.

    ``status`` is ``bad_date`` when a date does not read, ``reversed`` when the window
    runs backwards, else ``ok``. ``hours`` counts the hour buckets of the inclusive
    window (25 for consecutive days), 0 unless ``ok``. Requests stored more than once
    are ``duplicated``.
    """
    per_id = requests.groupBy("request_id").agg(
        F.first("from_date").alias("from_date"),
        F.first("to_date").alias("to_date"),
        (F.count(F.lit(1)) > 1).alias("duplicated"),
    )
    d_from, d_to = parse_request_date(F.col("from_date")), parse_request_date(F.col("to_date"))
    with_dates = per_id.select("request_id", "duplicated", d_from.alias("d_from"), d_to.alias("d_to"))
    status = (
        F.when(F.col("d_from").isNull() | F.col("d_to").isNull(), F.lit(BAD_DATE))
        .when(F.col("d_from") > F.col("d_to"), F.lit(REVERSED))
        .otherwise(F.lit(OK))
    )
    start, end = midnight_utc(F.col("d_from")), midnight_utc(F.col("d_to"))
    both = F.col("d_from").isNotNull() & F.col("d_to").isNotNull()
    hours = F.when(
        status == F.lit(OK),
        ((F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(HOUR_SECONDS) + 1).cast("int"),
    ).otherwise(F.lit(0))
    return with_dates.select(
        "request_id",
        status.alias("status"),
        F.when(both, start).alias("window_start"),
        F.when(both, end).alias("window_end"),
        hours.alias("hours"),
        "duplicated",
    )


def served_requests(requests: DataFrame) -> DataFrame:
    """Requests whose window reads and runs forward, with their save location and time."""
    windows = request_windows(requests).filter(F.col("status") == F.lit(OK))
    locations = requests.groupBy("request_id").agg(F.first("save_location").alias("save_location"), F.min("requested_at").alias("requested_at"))
    return windows.join(locations, "request_id").select(
        "request_id", "window_start", "window_end", "save_location", "requested_at"
    )


def select_for_requests(staged: DataFrame, served: DataFrame, hour_col: str = "partition_time") -> DataFrame:
    """Pair every served request with the staged rows of its window (both bounds included).

    A range join made an equi-join: each request is expanded to the UTC days it
    touches (a set bounded by the requests, not the facts) and joined on the day of
    the hour bucket, then the exact bounds are checked. The expanded requests are
    broadcast only after their size is counted.
    """
    from hierloom.operators.joins import sized_join

    days = served.select(
        "request_id", "window_start", "window_end",
        F.explode(F.sequence(F.to_date(F.col("window_start")), F.to_date(F.col("window_end")))).alias("_day"),
    )
    staged_days = staged.withColumn("_day", F.to_date(F.col(hour_col)))
    paired = sized_join(staged_days, days, "_day", by=hour_col)
    return paired.filter(
        (F.col(hour_col) >= F.col("window_start")) & (F.col(hour_col) <= F.col("window_end"))
    ).drop("_day", "window_start", "window_end")
