"""Reports over the landed lines and the validated facts.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; none writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierloom import schemas
from hierloom.functions.timecols import HOUR_SECONDS, hour_bucket, hours_between, ts_lit, utc_date
from hierloom.operators import quality
from hierloom.operators.joins import sized_join
from hierloom.operators.summaries import fact_groups, notional_sum
from hierloom.plans import stages
from hierloom.session import apply_job_conf, stage_frames
from hierloom.sources import read_fact_lines

#: Number of keys in the notional ranking.
TOP_NODES = 20
#: Smallest number of usable amounts before a key's outliers are judged.
OUTLIER_MIN_FACTS = 20
#: How many median absolute deviations from the median make an outlier.
OUTLIER_MADS = 10.0
#: Share of all validated facts that makes a node key a heavy hitter.
HEAVY_SHARE = 0.01
#: Lag limits (hours) of the lateness classes.
ON_TIME_HOURS = 1
LATE_DAYS_HOURS = 48
#: Rank accuracy of approximate percentiles: errors stay below n / accuracy.
PERCENTILE_ACCURACY = 10_000
#: Register count (log2) of the distinct-count sketch; relative error about 1.04 / 2**(k/2).
SKETCH_LG_K = 14


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_fact_lines(spark, data_dir)


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.validated_facts(_lines(spark, data_dir))


def _passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines passing every rule and the window, keeping file, line number and load time."""
    return quality.validate(_lines(spark, data_dir), keep=["source_file", "line_no", "loaded_at"])


# ------------------------------------------------------------------ facts

def top_nodes_by_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node keys with the largest validated notional, ranked 1 to 20."""
    per_key = fact_groups(_validated(spark, data_dir), ["node_key"])
    top = per_key.orderBy(F.col("notional_sum").desc(), F.col("node_key").asc()).limit(TOP_NODES)
    # At most TOP_NODES rows remain, so the global ranking window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("notional_sum").desc(), F.col("node_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "node_key", "notional_sum", F.col("facts").cast("bigint"))


def running_notional_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly and cumulative notional per node key, in time order."""
    hourly = fact_groups(_validated(spark, data_dir), ["node_key", schemas.PARTITION_COL])
    # After aggregation a key has at most one row per hour of the window.
    w = Window.partitionBy("node_key").orderBy(schemas.PARTITION_COL).rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(
        "node_key", schemas.PARTITION_COL, F.col("facts").cast("bigint"), "notional_sum",
        F.sum("notional_sum").over(w).alias("cumulative_notional"),
    )


def exact_medians(values: DataFrame) -> DataFrame:
    """Exact median of ``x`` (double) per ``node_key``: ``node_key, n, median``.

    Values are counted in narrow ranges first; only the ranges that hold the middle ranks are
    ordered. No task ever holds all the amounts of a hot key.
    """
    # Grows with x; a range spans a thousandth of its values' size.
    span = F.rint(F.signum("x") * F.log1p(F.abs("x")) * 1000)
    counts = values.groupBy("node_key", span.alias("span"), "x").agg(F.count(F.lit(1)).alias("copies"))
    key = Window.partitionBy("node_key")
    spans = values.groupBy("node_key", span.alias("span")).agg(F.count(F.lit(1)).alias("rows")).select(
        "node_key", "span", F.sum("rows").over(key).alias("n"),
        (F.sum("rows").over(key.orderBy("span")) - F.col("rows")).alias("before"), "rows")

    def holds_middle(before, rows):
        return (before + rows >= F.floor((F.col("n") + 1) / 2)) & (before <= F.floor(F.col("n") / 2))

    middle = spans.where(holds_middle(F.col("before"), F.col("rows"))).drop("rows")
    in_span = Window.partitionBy("node_key", "span").orderBy("x")
    ranked = counts.join(middle, ["node_key", "span"]).withColumn(
        "before", F.col("before") + F.sum("copies").over(in_span) - F.col("copies"))
    return ranked.where(holds_middle(F.col("before"), F.col("copies"))).groupBy("node_key").agg(
        F.first("n").alias("n"), ((F.min("x") + F.max("x")) / 2).alias("median"))


def notional_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose notional lies more than 10 MADs from the median notional of their key; both are exact."""
    facts = _validated(spark, data_dir).filter(F.col("notional").isNotNull() & ~F.isnan("notional"))
    facts = facts.select("node_key", "event_time", "notional")
    # The medians read the amounts several times; the lines are parsed once.
    parsed = stage_frames(spark, "amounts", rows=facts)["rows"]
    facts = (facts.limit(0) if parsed is None else parsed).withColumn("x", F.col("notional").cast("double"))
    medians = exact_medians(facts.select("node_key", "x")).where(F.col("n") >= OUTLIER_MIN_FACTS).drop("n")
    medians = stage_frames(spark, "medians", rows=medians)["rows"]
    if medians is None:
        return facts.select("node_key", "event_time", "notional", F.col("x").alias("median"), F.col("x").alias("mad")).limit(0)
    with_median = sized_join(facts, medians, "node_key").withColumn("off", F.abs(F.col("x") - F.col("median")))
    mads = exact_medians(with_median.select("node_key", F.col("off").alias("x"))).where("median > 0")
    mads = stage_frames(spark, "mads", rows=mads.select("node_key", F.col("median").alias("mad")))["rows"]
    if mads is None:
        return with_median.select("node_key", "event_time", "notional", "median", F.col("x").alias("mad")).limit(0)
    flagged = sized_join(with_median, mads, "node_key").where(F.col("off") > OUTLIER_MADS * F.col("mad"))
    return flagged.select("node_key", "event_time", "notional", "median", "mad")


def approx_distinct_nodes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: exact fact count and a one-pass sketch estimate of distinct node keys."""
    facts = _validated(spark, data_dir).withColumn("event_date", utc_date(F.col(schemas.PARTITION_COL)))
    return facts.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("node_key", SKETCH_LG_K)).alias("node_keys"),
    )


def heavy_hitter_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node keys carrying at least 1% of all validated facts, with their counts.

    Counts come from a partially aggregated group-by (one row per key per task before
    the shuffle), so they are exact; the total is one scalar counted first.
    """
    facts = _validated(spark, data_dir)
    total = facts.count()
    per_key = facts.groupBy("node_key").agg(F.count(F.lit(1)).alias("est_count"))
    return per_key.filter(F.col("est_count") >= F.lit(HEAVY_SHARE * total))


def approx_lag_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: fact count and approximate median and 95th percentile of landing delay."""
    rows = _passing(spark, data_dir).select(
        utc_date(F.col("event_time")).alias("event_date"),
        hours_between(F.col("loaded_at"), F.col("event_time")).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.95], PERCENTILE_ACCURACY)
    return rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("facts"), q.alias("q")).select(
        "event_date", "facts", F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p95_lag_hours")
    )


def dedup_accepted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct validated fact (NULL equals NULL, NaN equals NaN) with its copies."""
    facts = _validated(spark, data_dir)
    return facts.groupBy("node_key", "notional", "event_time").agg(
        F.first(schemas.PARTITION_COL).alias(schemas.PARTITION_COL), F.count(F.lit(1)).alias("copies")
    )


def notional_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per validated hour: facts and how many amounts are NULL, NaN, zero or negative."""
    n = F.col("notional")
    return _validated(spark, data_dir).groupBy(schemas.PARTITION_COL).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(n.isNull(), 1)).alias("null_notional"),
        F.count(F.when(F.isnan(n), 1)).alias("nan_notional"),
        F.count(F.when(n == 0, 1)).alias("zero_notional"),
        F.count(F.when(n < 0, 1)).alias("negative"),
    )


def hour_partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour partition of the validated facts: rows, distinct keys, first and last event."""
    return _validated(spark, data_dir).groupBy(schemas.PARTITION_COL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("node_key").alias("node_keys"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def partition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of the validation window with no validated fact (missing deliveries).

    The calendar of the window is generated (one row per hour) and anti-joined with
    the distinct hours that have facts.
    """
    start = ts_lit(schemas.WINDOW_START)
    n_hours = int((ts_lit_value(schemas.WINDOW_END) - ts_lit_value(schemas.WINDOW_START)).total_seconds() // HOUR_SECONDS)
    calendar = spark.range(n_hours).select(
        F.timestamp_seconds(F.unix_seconds(start) + F.col("id") * HOUR_SECONDS).alias("hour")
    )
    seen = _validated(spark, data_dir).select(F.col(schemas.PARTITION_COL).alias("hour")).distinct()
    return calendar.join(seen, "hour", "left_anti")


def ts_lit_value(text):
    from hierloom.functions.timecols import utc_instant

    return utc_instant(text)


# ------------------------------------------------------------------ landed lines

def double_ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, line number) pairs present on more than one landed row."""
    return (
        _lines(spark, data_dir).groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def resent_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resent file against its original: presence, same lines, size and delay."""
    lines = _lines(spark, data_dir)
    resend = lines.filter(F.col("source_file").endswith("_resend.csv")).select(
        F.col("source_file").alias("resend_file"),
        F.regexp_replace("source_file", r"_resend\.csv$", ".csv").alias("original_file"),
        "line_no", "line", "loaded_at",
    )
    files = resend.groupBy("resend_file", "original_file").agg(
        F.count_distinct("line_no").alias("resend_lines"), F.min("loaded_at").alias("resend_loaded")
    )
    originals = lines.join(
        files.select(F.col("original_file").alias("source_file")).distinct(), "source_file", "left_semi"
    )
    orig_files = originals.groupBy(F.col("source_file").alias("original_file")).agg(
        F.min("loaded_at").alias("original_loaded")
    )
    a = resend.select("resend_file", "original_file", "line_no", "line").distinct()
    b = originals.select(F.col("source_file").alias("original_file"), "line_no", "line").distinct()
    b = b.join(files.select("resend_file", "original_file"), "original_file")
    # Grouping takes missing lines as equal, which a join would not.
    diff = a.unionByName(b).groupBy("resend_file", "line_no", "line").agg(F.count(F.lit(1)).alias("files"))
    diff = diff.groupBy("resend_file").agg(F.count_if(F.col("files") < 2).alias("diff"))
    out = files.join(orig_files, "original_file", "left").join(diff, "resend_file", "left")
    present = F.col("original_loaded").isNotNull()
    return out.select(
        "resend_file", "original_file",
        present.alias("original_present"),
        (present & (F.coalesce(F.col("diff"), F.lit(0)) == 0)).alias("same_lines"),
        F.col("resend_lines").cast("bigint"),
        F.when(present, hours_between(F.col("resend_loaded"), F.col("original_loaded"))).alias("delay_hours"),
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: validated facts split by landing delay (on time, hours, days, early)."""
    rows = _passing(spark, data_dir).select(
        utc_date(F.col("event_time")).alias("event_date"),
        (F.unix_micros("loaded_at") - F.unix_micros("event_time")).alias("lag_us"),
    )
    hour = 3600 * 1_000_000
    lag = F.col("lag_us")
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when((lag >= 0) & (lag < ON_TIME_HOURS * hour), 1)).alias("on_time"),
        F.count(F.when((lag >= ON_TIME_HOURS * hour) & (lag < LATE_DAYS_HOURS * hour), 1)).alias("late_hours"),
        F.count(F.when(lag >= LATE_DAYS_HOURS * hour, 1)).alias("late_days"),
        F.count(F.when(lag < 0, 1)).alias("early"),
    )


def restate_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour: validated facts it delivered and the range of hours it forces to rebuild."""
    rows = _passing(spark, data_dir).withColumn("load_hour", hour_bucket(F.col("loaded_at")))
    return rows.groupBy("load_hour").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct(schemas.PARTITION_COL).alias("touched_hours"),
        F.min(schemas.PARTITION_COL).alias("oldest_hour"),
        F.max(schemas.PARTITION_COL).alias("newest_hour"),
    )


def out_of_window_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines passing every quality rule whose hour falls outside the validation window."""
    lines = _lines(spark, data_dir)
    classified = quality.classify_lines(lines).filter(F.col("outcome") == "passed")
    hour = hour_bucket(F.col("event_time"))
    inside = (hour >= ts_lit(schemas.WINDOW_START)) & (hour <= ts_lit(schemas.WINDOW_END))
    return classified.filter(~inside).select("source_file", "line_no", "node_key", "notional", "event_time")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: load time, rows, distinct lines and the event hours its valid lines span."""
    lines = _lines(spark, data_dir)
    files = lines.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    spans = quality.validate(lines, keep=["source_file"]).groupBy("source_file").agg(
        F.min(schemas.PARTITION_COL).alias("first_event_hour"),
        F.max(schemas.PARTITION_COL).alias("last_event_hour"),
    )
    return files.join(spans, "source_file", "left")


def sample_fact_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of landed lines, drawn separately within each landing day.

    Each row is kept when a seeded hash of its identity (file, line number) falls in the
    lowest ``fraction`` of the hash range, or is the lowest of its landing day: every day
    gives its share and at least one line, and the same rows come back on every run, on any
    cluster. Copies of a row are kept or dropped together. Each sampled line carries its
    validation outcome.
    """
    lines = _lines(spark, data_dir)
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source_file", "line_no"), 1)
    lines = lines.withColumn("drawn", drawn).withColumn("day", utc_date(F.col("loaded_at")))
    # One row for each day of the landing history.
    lowest = F.broadcast(lines.groupBy("day").agg(F.min("drawn").alias("lowest")))
    sampled = lines.join(lowest, "day").filter((F.col("drawn") < F.lit(int(fraction * 2**63))) | (F.col("drawn") == F.col("lowest")))
    return quality.classify_lines(sampled).select(
        utc_date(F.col("loaded_at")).alias("load_day"), "source_file", "line_no", "loaded_at", "line", "outcome"
    )
