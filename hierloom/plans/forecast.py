"""Capacity planning: forecast the hourly number of landed fact lines for the next week.

Seasonal average: the forecast for an hour is the weighted mean line count of the same
hour of the week over the whole history (hours with nothing landed count as 0), with a
band of two standard deviations. A week counts half as much as one ``HALF_LIFE_WEEKS`` later. Everything is aggregated to one row per landing
hour first, so the model works on a table bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.functions.timecols import HOUR_SECONDS, hour_bucket, ts_lit
from hierloom.session import apply_job_conf, stage_frames
from hierloom.sources import read_fact_lines

WEEK_HOURS = 168
#: Weeks after which a week's weight has halved.
HALF_LIFE_WEEKS = 6


def hourly_landings(lines: DataFrame) -> DataFrame:
    """Landed lines per landing hour: ``load_hour, lines``."""
    return lines.groupBy(hour_bucket(F.col("loaded_at")).alias("load_hour")).agg(F.count(F.lit(1)).alias("lines"))


def forecast_landings(lines: DataFrame, history_end=None, half_life: float = HALF_LIFE_WEEKS,
                      horizon_hours: int = WEEK_HOURS) -> DataFrame:
    """Forecast ``horizon_hours`` of landed line counts after ``history_end``.

    ``history_end`` (exclusive) defaults to the hour after the last landing. Returns
    ``forecast_hour, hour_of_week, predicted_lines, low, high, weeks_used``.
    """
    spark = lines.sparkSession
    hourly = hourly_landings(lines if history_end is None else lines.filter(F.col("loaded_at") < ts_lit(history_end)))
    # One row per landing hour, stored once: the lines are scanned a single time.
    hourly = stage_frames(spark, "landings", hours=hourly)["hours"]
    if hourly is None:
        return spark.createDataFrame(
            [], "forecast_hour timestamp, hour_of_week int, predicted_lines double, low double, high double, weeks_used int"
        )
    span = hourly.agg(F.unix_seconds(F.min("load_hour")).alias("first"), F.unix_seconds(F.max("load_hour")).alias("last")).first()
    start = F.timestamp_seconds(F.lit(span["last"] + HOUR_SECONDS)) if history_end is None else ts_lit(history_end)
    horizon = spark.range(horizon_hours).select(
        F.timestamp_seconds(F.unix_seconds(start) + F.col("id") * HOUR_SECONDS).alias("forecast_hour")
    )
    samples = horizon.select(
        "forecast_hour",
        F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.expr(
            f"(unix_seconds(forecast_hour) - {span['first']}L) div {WEEK_HOURS * HOUR_SECONDS}")).cast("int"))).alias("weeks_back"),
    ).withColumn(
        "load_hour", F.timestamp_seconds(F.unix_seconds("forecast_hour") - F.col("weeks_back") * WEEK_HOURS * HOUR_SECONDS)
    )
    # The landing hours are one row per hour of the history, so they are broadcast.
    seen = samples.join(F.broadcast(hourly), "load_hour", "left").withColumn("n", F.coalesce(F.col("lines"), F.lit(0)))
    seen = seen.withColumn("w", F.pow(F.lit(0.5), F.col("weeks_back") / F.lit(half_life)))
    mean = F.sum(F.col("w") * F.col("n")) / F.sum("w")
    stats = seen.groupBy("forecast_hour").agg(
        mean.alias("predicted_lines"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(F.col("w") * F.col("n") * F.col("n")) / F.sum("w") - mean * mean)).alias("sd"),
        F.count(F.lit(1)).cast("int").alias("weeks_used"),
    )
    how = ((F.dayofweek("forecast_hour") + 5) % 7) * 24 + F.hour("forecast_hour")
    return stats.select(
        "forecast_hour",
        how.cast("int").alias("hour_of_week"),
        "predicted_lines",
        F.greatest(F.lit(0.0), F.col("predicted_lines") - 2 * F.col("sd")).alias("low"),
        (F.col("predicted_lines") + 2 * F.col("sd")).alias("high"),
        "weeks_used",
    )


def load_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's hourly landed line counts, forecast from the whole landing history."""
    apply_job_conf(spark)
    return forecast_landings(read_fact_lines(spark, data_dir))


def load_volume_forecast_accuracy(spark: SparkSession, data_dir: str, run_time: str = "2024-04-01 00:00:00") -> DataFrame:
    """The forecast of the week before ``run_time`` against what landed in it, per hour of the week.

    The forecast sees only what landed before that week. ``flat_error`` is the error of always
    forecasting the history's mean hourly count.
    """
    apply_job_conf(spark)
    lines = read_fact_lines(spark, data_dir)
    begin = F.timestamp_seconds(F.unix_seconds(ts_lit(run_time)) - WEEK_HOURS * HOUR_SECONDS)
    cut = spark.range(1).select(F.date_format(begin, "yyyy-MM-dd HH:mm:ss")).first()[0]
    hourly = hourly_landings(lines.filter(F.col("loaded_at") < ts_lit(run_time)))
    before, week = hourly.filter(F.col("load_hour") < begin), hourly.filter(F.col("load_hour") >= begin)
    hours = (F.unix_seconds(begin) - F.unix_seconds(F.min("load_hour"))) / HOUR_SECONDS
    mean = before.agg((F.sum("lines") / hours).alias("mean"))
    # One row of history figures, and at most one landing count for each hour of the week.
    found = forecast_landings(lines, cut).join(F.broadcast(week.withColumnRenamed("load_hour", "forecast_hour")), "forecast_hour", "left").join(F.broadcast(mean))
    actual = F.coalesce("lines", F.lit(0))
    return found.select("hour_of_week", actual.cast("bigint").alias("actual_lines"), F.col("predicted_lines").alias("forecast_lines"),
                        F.abs(F.col("predicted_lines") - actual).alias("mean_abs_error"), F.abs(F.col("mean") - actual).alias("flat_error"))
