"""Hours that are rebuilt, emptied or left alone by late loads, repairs and refreshed exports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from hierloom.operators import quality, tree
from hierloom.plans import corrections, incremental, pipeline, stages
from hierloom.sinks import csv_texts, export_csv_folders, replace_hours, write_partitioned, write_snapshot
from hierloom.sources.typed_csv import read_typed_csv
from hierloom.streaming.jobs import joined_ranges

LINES = "source_file string, line_no int, loaded_at timestamp, line string"


def facts(spark, *rows):
    return spark.createDataFrame(rows, "node_key long, notional float, at string").select(
        "node_key", "notional", F.to_timestamp("at").alias("event_time"), F.date_trunc("hour", F.to_timestamp("at")).alias("partition_time"))


def walk(spark):
    return tree.levels(spark.createDataFrame([(5, None, "top")], "node_id long, parent_id long, location string"))


def files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("part-*")}


def test_stop_while_hours_are_replaced_loses_nothing(spark, tmp_path, monkeypatch):
    zones = str(tmp_path / "validated"), str(tmp_path / "staged")
    early = facts(spark, (5, 1.0, "2024-01-02 03:04:00"), (5, 2.0, "2024-01-02 04:04:00"))
    incremental.merge_load(spark, early, 0, walk(spark), *zones)

    def stop(rows, path):
        # As a writer that has removed the old hour and is stopped before the new one is there.
        rows.where("false").drop("partition_time").write.mode("overwrite").parquet(f"{path}/partition_time=2024-01-02 04%3A00%3A00")
        raise RuntimeError("stopped")

    late = facts(spark, (5, 3.0, "2024-01-02 04:05:00"))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.merge_load(spark, late, 1, walk(spark), *zones)
    incremental.merge_load(spark, late, 1, walk(spark), *zones)
    for zone in (stages.read_validated(spark, zones[0]), stages.read_staged(spark, zones[1])):
        assert sorted(r.notional for r in zone.collect()) == [1.0, 2.0, 3.0]


def test_many_loads_leave_one_folder_for_each_hour(spark, tmp_path):
    zones = str(tmp_path / "validated"), str(tmp_path / "staged")
    for load in range(6):
        incremental.merge_load(spark, facts(spark, (5, float(load), "2024-01-02 03:04:00")), load, walk(spark), *zones)
    folders = [p for p in (tmp_path / "validated").rglob("*") if p.is_dir() and not p.name.startswith("_")]
    assert [p.name for p in folders] == ["partition_time=2024-01-02 03%3A00%3A00"]
    assert sorted(r.notional for r in stages.read_staged(spark, zones[1]).collect()) == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_repair_touches_doubled_hours_only(spark, tmp_path):
    landed = dt.datetime(2024, 1, 2, 12)
    line = lambda hour, amount=1: f"5,{amount},2024-01-02T{hour:02}:00:00Z"
    # Made-up files: "a" was sent again with one line less, "b" was ingested twice, "c" is sound.
    rows = [("a.csv", 1, landed, line(1)), ("a.csv", 2, landed, line(2)), ("a_resend.csv", 1, landed, line(1)),
            ("b.csv", 1, landed, line(3)), ("b.csv", 1, landed, line(3)), ("b.csv", 2, landed, line(3)),
            ("c.csv", 1, landed, line(4)), ("c.csv", 2, landed, line(4))]
    lines = spark.createDataFrame(rows, LINES)
    validated, staged = str(tmp_path / "validated"), str(tmp_path / "staged")

    def stage(lines):
        write_partitioned(quality.validate(lines, keep=["source_file", "line_no"]), validated)
        write_partitioned(stages.staged_facts(stages.read_validated(spark, validated), spark.createDataFrame([(5, None, "top")], "node_id long, parent_id long, location string")), staged)

    stage(lines)
    before = files(tmp_path / "staged")
    got = corrections.repair_doubled_hours(spark, lines, validated, staged, walk(spark))
    assert sorted(r.partition_time.hour for r in got.collect()) == [1, 3, 3]
    hours = sorted(r.partition_time.hour for r in stages.read_staged(spark, staged).collect())
    assert hours == [1, 3, 3, 4, 4]
    sound = {f: t for f, t in before.items() if "04%3A" in f}
    assert sound and sound.items() <= files(tmp_path / "staged").items()

    single = lines.where("source_file <> 'a.csv'").dropDuplicates(["source_file", "line_no"])
    assert corrections.doubled_files(single).count() == 0
    assert corrections.repair_doubled_hours(spark, single, validated, staged, walk(spark)).count() == 0


def test_refreshed_export_equals_a_new_one(spark, tmp_path):
    asked = dt.datetime(2024, 1, 3)
    rows = [(i, asked, asked + dt.timedelta(hours=late), 5, float(n), dt.datetime(2024, 1, 2, hour, 5), "top", dt.datetime(2024, 1, 2, hour))
            for i in (1, 2) for n, (hour, late) in enumerate([(1, -1), (1, 1 if i == 1 else -1), (2, -1), (3, 1 if i == 1 else -2)])]
    selected = spark.createDataFrame(rows, "request_id long, requested_at timestamp, loaded_at timestamp, node_key long, notional float, "
                                           "event_time timestamp, location string, partition_time timestamp")
    folders = {1: "exports/1/", 2: "exports/2/", 3: "exports/3/"}
    columns = ["request_id", *stages.EXPORT_COLUMNS]
    old, new = tmp_path / "old", tmp_path / "new"
    export_csv_folders(selected.where("loaded_at <= requested_at").select(columns), folders, str(old))
    export_csv_folders(selected.select(columns), folders, str(new))
    before = files(old)
    again = corrections.refresh_stale_exports(spark, selected, folders, str(old))
    assert sorted((r.request_id, r.partition_time.hour) for r in again.collect()) == [(1, 1), (1, 1), (1, 3)]
    kept = {f: t for f, t in before.items() if "exports/2" in f or "02%3A" in f}
    assert len(kept) == 4 and kept.items() <= files(old).items()
    text = lambda root, i: sorted(map(tuple, pipeline.read_export_lines(spark, f"{root}/exports/{i}").collect()))
    assert all(text(old, i) == text(new, i) and text(old, i) for i in (1, 2)) and not list((old / "exports/3").iterdir())
    assert not list(old.glob("_parts*"))
    with pytest.raises(FileExistsError):
        export_csv_folders(selected.select(columns), folders, str(old))


def test_failed_snapshot_leaves_the_old_one(spark, tmp_path):
    path, rows = str(tmp_path / "tree"), lambda x: spark.createDataFrame([(x, None, "top")], "node_id long, parent_id long, location string")
    bad = rows(9).withColumn("location", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(FileNotFoundError):
        stages.read_tree_snapshot(spark, path)
    for version in range(1, 5):
        write_snapshot(rows(version), path)
        with pytest.raises(Exception, match="stopped"):
            write_snapshot(bad, path)
        assert [r.node_id for r in stages.read_tree_snapshot(spark, path).collect()] == [version]


def test_ranges_of_line_numbers():
    first, last = joined_ranges(np.array([7, 1, 3, 2, 9]), np.array([7, 1, 5, 2, 9]))
    assert (first.tolist(), last.tolist()) == ([1, 7, 9], [5, 7, 9])
    assert [len(x) for x in joined_ranges(np.zeros(0, int), np.zeros(0, int))] == [0, 0]


def test_dates_have_one_shape(spark, tmp_path):
    (tmp_path / "days.csv").write_text("1,2024-01-07\n2,2024\n3,2024-1-7\n4,2024-01-07T99\n5,x\n6,2024-02-30\n7,\n")
    schema = StructType([StructField("id", LongType(), False), StructField("day", DateType())])
    assert [tuple(r) for r in read_typed_csv(spark, str(tmp_path), schema).collect()] == [(1, dt.date(2024, 1, 7)), (7, None)]


def test_labels_are_not_shuffled_with_landed_facts(spark):
    lines = spark.createDataFrame([("a.csv", 1, dt.datetime(2024, 1, 2, 12), "5,1,2024-01-02T01:00:00Z")], LINES)
    rows = pipeline._landed_facts(lines, walk(spark))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("RebalancePartitions")
    assert [(r.node_key, r.location) for r in rows.collect()] == [(5, "top")]


def test_replaced_hours_are_computed_once(spark, tmp_path):
    rows = facts(spark, (5, 1.0, "2024-01-02 03:04:00"), (5, 2.0, "2024-01-02 04:04:00"), (5, 3.0, "2024-01-02 05:04:00"))
    zone, runs = str(tmp_path / "zone"), spark.sparkContext.accumulator(0)
    write_partitioned(rows, zone)

    def seen(frames):
        for frame in frames:
            runs.add(len(frame))
            yield frame

    new = rows.where("notional = 1").mapInPandas(seen, rows.schema)
    replace_hours(new, ["2024-01-02 03:00:00", "2024-01-02 04:00:00"], zone)
    assert runs.value == 1
    assert sorted(r.notional for r in stages.read_validated(spark, zone).collect()) == [1.0, 3.0]
    replace_hours(rows.where("false"), ["2024-01-02 05:00:00"], zone)
    assert [r.notional for r in stages.read_validated(spark, zone).collect()] == [1.0]


def test_shared_csv_texts_are_the_lines_of_single_exports(spark, tmp_path):
    labels = ["PLAIN", "", None, " padded ", 'two, "quoted"', "back\\slash", "two\nlines", "é"]
    rows = spark.range(0, 400, 1, 3).select(
        "id", F.when(F.col("id") % 7 > 0, F.col("id") / 7).cast("float").alias("notional"),
        F.timestamp_micros(F.col("id") * 1234567).alias("event_time"),
        F.element_at(F.array(*map(F.lit, labels)), (F.col("id") % 8 + 1).cast("int")).alias("location"),
        F.timestamp_seconds(F.floor(F.col("id") / 90) * 3600).alias("partition_time"))
    requests = spark.createDataFrame([(1,), (2,)], "request_id int")
    folders = {1: "exports/a", 2: "exports/b"}
    export_csv_folders(requests.join(rows), folders, str(tmp_path / "rows"))
    export_csv_folders(requests.join(csv_texts(rows)), folders, str(tmp_path / "texts"))

    def lines(folder):
        files = [p for p in folder.rglob("part-*")]
        assert files and all(p.suffix == ".csv" for p in files)
        return sorted((str(p.parent.relative_to(folder)), line) for p in files for line in p.read_text().split("\n"))

    texts = lines(tmp_path / "texts")
    assert [x for x in texts if x[1]] == [x for x in lines(tmp_path / "rows") if x[1]]
