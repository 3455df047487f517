"""Zone writes, late data, requests, sketches and reports with no SQL statement."""

from __future__ import annotations

import math
import os
import random
import statistics

from conftest import rows_of_spark
from pyspark.sql import functions as F

from hierloom.functions.labels import normalise_label
from hierloom.plans import forecast, pipeline, reports, stages, treereports
from hierloom.operators import tree
from hierloom.plans.incremental import in_hours, merge_load, restate_tree_change
from hierloom.sinks import export_csv, write_partitioned
from hierloom.sources import read_fact_lines, read_location_nodes


def bag(df):
    return rows_of_spark(df)


def test_dynamic_overwrite_replaces_only_present_hours(spark, small_dir):
    got = pipeline.dynamic_partition_overwrite(spark, small_dir)
    lines = read_fact_lines(spark, small_dir)
    first = stages.validated_facts(lines.filter(F.col("loaded_at") < F.lit("2024-01-10 00:00:00").cast("timestamp")))
    second = stages.validated_facts(lines.filter(
        (F.col("loaded_at") >= F.lit("2024-01-10 00:00:00").cast("timestamp"))
        & (F.col("loaded_at") < F.lit("2024-01-11 00:00:00").cast("timestamp"))))
    kept = first.join(second.select("partition_time").distinct(), "partition_time", "left_anti")
    assert bag(got.select(*sorted(got.columns))) == bag(kept.unionByName(second).select(*sorted(got.columns)))


def test_late_restate_equals_full_recompute_of_touched_hours(spark, small_dir):
    got = pipeline.late_data_restate(spark, small_dir)
    lines = read_fact_lines(spark, small_dir).filter(F.col("loaded_at") < F.lit("2024-01-11 00:00:00").cast("timestamp"))
    full = stages.staged_facts(stages.validated_facts(lines), spark.read.parquet(f"{small_dir}/location_nodes.parquet"))
    touched = got.select("partition_time").distinct()
    assert bag(got) == bag(full.join(touched, "partition_time", "left_semi").select(*got.columns))


def test_load_rebuilds_only_its_hours(spark, tmp_path):
    def facts(*rows):
        return spark.createDataFrame(rows, "node_key long, notional float, at string").select(
            "node_key", "notional", F.to_timestamp("at").alias("event_time"), F.date_trunc("hour", F.to_timestamp("at")).alias("partition_time"))

    def files():
        return {str(p.relative_to(tmp_path)) for p in (tmp_path / "staged").rglob("*.parquet")}

    nodes = spark.createDataFrame([(5, None, "top")], "node_id long, parent_id long, location string")
    walk, zones = tree.levels(nodes), (str(tmp_path / "validated"), str(tmp_path / "staged"))
    merge_load(spark, facts((5, 1.0, "2024-01-02 03:04:00"), (5, 2.0, "2024-01-02 04:04:00")), 0, walk, *zones)
    before = files()
    late = facts((5, 3.0, "2024-01-02 04:05:00"), (6, 4.0, "2024-01-02 04:06:00"))
    # The second run of load 1 stands for a retried batch.
    for _ in range(2):
        touched = merge_load(spark, late, 1, walk, *zones)
        staged = stages.read_staged(spark, zones[1])
        assert sorted(r.notional for r in staged.collect()) == [1.0, 2.0, 3.0]
        assert sorted(r.notional for r in staged.where(touched).collect()) == [2.0, 3.0]
    assert {f for f in before if "03%3A" in f} == {f for f in files() if "03%3A" in f}
    plan = staged.where(touched)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_time" in plan and "2024-01-02 04:00:00" in plan
    merge_load(spark, late.limit(0), 2, walk, *zones)
    assert stages.read_staged(spark, zones[1]).count() == 3
    assert staged.where(in_hours(late.limit(0))).count() == 0


def test_export_text_and_folders(spark, small_dir):
    lines = pipeline.export_csv_lines(spark, small_dir)
    rows = pipeline.retrieve_window(spark, small_dir)
    assert lines.count() == rows.count()
    folders = {r.folder for r in lines.collect()}
    assert all(f.startswith("PARTITION_TIME=2024-01-0") and "%3A00%3A00" in f for f in folders)
    assert not any(r.csv_line.startswith("node_key") for r in lines.collect())


def test_export_text_of_odd_values(spark, tmp_path):
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, 1.5F, TIMESTAMP '2024-01-07 05:06:07.891', 'a, "b"', TIMESTAMP '2024-01-07 05:00:00'),
        (2L, NULL, TIMESTAMP '2024-01-07 05:06:07', NULL, TIMESTAMP '2024-01-07 05:00:00'),
        (3L, 2.0F, TIMESTAMP '2024-01-07 05:06:07', ' c ', TIMESTAMP '2024-01-07 05:00:00')
        AS t(node_key, notional, event_time, location, partition_time)""")
    export_csv(rows, str(tmp_path / "export"))
    assert sorted(r.csv_line for r in pipeline.read_export_lines(spark, str(tmp_path / "export")).collect()) == [
        '1,1.5,2024-01-07T05:06:07.891Z,"a, \\"b\\""', "2,,2024-01-07T05:06:07.000Z,", "3,2.0,2024-01-07T05:06:07.000Z,c"]


def test_request_export_counts_cover_ok_requests(spark, small_dir):
    counts = pipeline.request_export_counts(spark, small_dir)
    windows = pipeline.request_windows(spark, small_dir)
    assert {r.request_id for r in counts.collect()} == {r.request_id for r in windows.collect() if r.status == "ok"}


def test_distinct_sketch_within_bounds(spark, small_dir):
    est = {r.event_date: r.node_keys for r in reports.approx_distinct_nodes_per_day(spark, small_dir).collect()}
    facts = reports._validated(spark, small_dir).withColumn("d", F.to_date("partition_time"))
    exact = {r.d: r.n for r in facts.groupBy("d").agg(F.count_distinct("node_key").alias("n")).collect()}
    for day, n in exact.items():
        assert est[day] == n if n < 100 else abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, small_dir):
    got = reports.approx_lag_percentiles_by_day(spark, small_dir).collect()
    lags = reports._passing(spark, small_dir).select(
        F.to_date("event_time").alias("d"),
        ((F.unix_micros("loaded_at") - F.unix_micros("event_time")) / 3.6e9).alias("lag"))
    by_day = {}
    for r in lags.collect():
        by_day.setdefault(r.d, []).append(r.lag)
    for r in got:
        values = sorted(by_day[r.event_date])
        n = len(values)
        for q, v in ((0.5, r.p50_lag_hours), (0.95, r.p95_lag_hours)):
            ranks = [i for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_medians_match_sorting(spark):
    rng = random.Random(3)
    values = {key: [rng.choice([0.0, -0.0, 1e-9, 5.25, -3e30, rng.gauss(0, 10.0 ** key)]) for _ in range(n)]
              for key, n in enumerate([1, 2, 3, 10, 501, 2000])}
    values[6] = [7.5] * 9
    rows = spark.createDataFrame([(k, x) for k, xs in values.items() for x in xs], "node_key long, x double")
    got = {r.node_key: (r.n, r.median) for r in reports.exact_medians(rows).collect()}
    assert got == {k: (len(xs), statistics.median(xs)) for k, xs in values.items()}


def test_heavy_hitters_exact(spark, small_dir):
    facts = reports._validated(spark, small_dir)
    n = facts.count()
    exact = {r.node_key: r["count"] for r in facts.groupBy("node_key").count().collect()}
    got = {r.node_key: r.est_count for r in reports.heavy_hitter_nodes(spark, small_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(c - exact[k]) <= 0.001 * n for k, c in got.items())


def test_label_normalisation_is_idempotent(spark, small_dir):
    # Made-up spellings of one place for the test.
    for raw in [" velkora_north\t", "Velkora North", "VELKORA__NORTH", "Ｖｅｌｋｏｒａ north"]:
        assert normalise_label(raw) == "VELKORA_NORTH"
        assert normalise_label(normalise_label(raw)) == normalise_label(raw)
    groups = treereports.label_variants(spark, small_dir)
    assert groups.count() == groups.select("norm").distinct().count()


def test_sample_is_reproducible(spark, small_dir):
    a = reports.sample_fact_lines(spark, small_dir)
    b = reports.sample_fact_lines(spark, small_dir)
    assert bag(a) == bag(b)
    lines = read_fact_lines(spark, small_dir)
    days = lines.select(F.to_date("loaded_at")).distinct().count()
    assert a.select("load_day").distinct().count() == days
    assert a.count() < 0.02 * lines.count() + days


def test_forecast_beats_flat_mean_on_held_out_week(spark, small_dir):
    lines = read_fact_lines(spark, small_dir)
    cut = "2024-03-18 00:00:00"
    pred = forecast.forecast_landings(lines, history_end=cut)
    actual = forecast.hourly_landings(lines)
    joined = pred.join(actual.withColumnRenamed("load_hour", "forecast_hour"), "forecast_hour", "left") \
        .select("predicted_lines", F.coalesce("lines", F.lit(0)).alias("lines")).collect()
    history = actual.filter(F.col("load_hour") < F.lit(cut).cast("timestamp"))
    span_hours = history.agg(((F.unix_seconds(F.max("load_hour")) - F.unix_seconds(F.min("load_hour"))) / 3600 + 1).alias("h")).first().h
    flat = history.agg(F.sum("lines")).first()[0] / span_hours
    mae = sum(abs(r.predicted_lines - r.lines) for r in joined) / len(joined)
    mae_flat = sum(abs(flat - r.lines) for r in joined) / len(joined)
    assert len(joined) == 168 and mae < mae_flat


def test_paths_law_and_root_assignment(spark, small_dir):
    paths = treereports.node_ancestor_paths(spark, small_dir)
    assert paths.filter(F.size("path_ids") != F.col("depth") + 1).count() == 0
    roots = treereports.node_root_assignment(spark, small_dir)
    assert bag(roots.select("node_id", "root_id")) == bag(paths.select("node_id", "root_id").distinct())


def test_output_root_holds_zones(spark):
    assert os.path.isabs(spark.conf.get("hierloom.output.root"))


def test_hour_without_attached_facts_is_emptied(spark, tmp_path):
    facts = spark.sql("SELECT 5L AS node_key, 1.0F AS notional, TIMESTAMP '2024-01-02 03:04:00' AS event_time, "
                      "TIMESTAMP '2024-01-02 03:00:00' AS partition_time")
    old = spark.createDataFrame([(1, None, "top"), (5, 1, "leaf")], "node_id long, parent_id long, location string")
    staged = str(tmp_path / "staged")
    write_partitioned(stages.staged_facts(facts, old), staged)
    changed = restate_tree_change(spark, facts, old, old.where("node_id = 1"), staged).collect()
    assert [(r.rows_before, r.rows_after) for r in changed] == [(1, 0)]
    assert stages.read_staged(spark, staged).count() == 0


def test_tree_change_matches_the_new_snapshot(spark, small_dir):
    result = pipeline.tree_change_restate(spark, small_dir).collect()
    assert result
    fresh = stages.staged_facts(stages.validated_facts(read_fact_lines(spark, small_dir)), read_location_nodes(spark, small_dir))
    want = {r.partition_time: r["count"] for r in fresh.groupBy("partition_time").count().collect()}
    assert all(r.rows_after == want.get(r.partition_time, 0) and r.changed_keys > 0 for r in result)
