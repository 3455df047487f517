"""Reports without an SQL statement, against plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from hierloom.operators import tree
from hierloom.plans import reports, treereports
from hierloom.sources import read_fact_lines, read_location_nodes


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def valid_facts(spark, data_dir):
    return reports._validated(spark, data_dir).collect()


def test_resent_files_against_their_originals(spark, data_dir):
    files = defaultdict(list)
    for row in read_fact_lines(spark, data_dir).collect():
        files[row.source_file].append(row)
    want = {}
    for name, rows in files.items():
        if name is None or not name.endswith("_resend.csv"):
            continue
        original = files.get(name.removesuffix("_resend.csv") + ".csv")
        lines = {(r.line_no, r.line) for r in rows}
        loaded = min(r.loaded_at for r in rows)
        want[name] = (
            original is not None,
            original is not None and lines == {(r.line_no, r.line) for r in original},
            len({r.line_no for r in rows}),
            original and pytest.approx((loaded - min(r.loaded_at for r in original)).total_seconds() / 3600),
        )
    got = reports.resent_file_check(spark, data_dir).collect()
    assert want and len(got) == len(want)
    assert {r.resend_file: (r.original_present, r.same_lines, r.resend_lines, r.delay_hours) for r in got} == want


def test_resent_lines_without_text_are_equal(spark, tmp_path):
    # Made-up landings for the test: one file with a missing line, sent again as it was.
    spark.sql("""
        SELECT file AS source_file, line_no, line, TIMESTAMP '2024-01-02 03:00:00' AS loaded_at
        FROM VALUES ('a.csv', 1, '5,1.0,2024-01-02T00:00:00Z'), ('a.csv', 2, NULL),
                    ('a_resend.csv', 1, '5,1.0,2024-01-02T00:00:00Z'), ('a_resend.csv', 2, NULL),
                    ('b_resend.csv', 1, NULL) AS t(file, line_no, line)
    """).write.parquet(str(tmp_path / "fact_lines.parquet"))
    got = {r.resend_file: (r.original_present, r.same_lines) for r in reports.resent_file_check(spark, str(tmp_path)).collect()}
    assert got == {"a_resend.csv": (True, True), "b_resend.csv": (False, False)}


def test_activity_of_every_reached_node(spark, data_dir):
    labels, depth = defaultdict(set), {}
    for row in tree.levels(read_location_nodes(spark, data_dir)).collect():
        labels[row.node_id].add(row.location)
        depth[row.node_id] = min(row.depth, depth.get(row.node_id, row.depth))
    facts = defaultdict(list)
    for row in valid_facts(spark, data_dir):
        facts[row.node_key].append(row)
    got = treereports.node_activity_summary(spark, data_dir).collect()
    assert len(got) == len(depth) and {r.node_id: r.min_depth for r in got} == depth
    for r in got:
        own = facts[r.node_id]
        amounts = [f.notional for f in own if f.notional is not None and not math.isnan(f.notional)]
        times = [f.event_time for f in own]
        assert r.location in labels[r.node_id] and r.facts == len(own)
        assert r.notional_sum == pytest.approx(math.fsum(amounts), rel=1e-9, abs=1e-6)
        assert (r.first_event, r.last_event) == (min(times, default=None), max(times, default=None))


def test_notional_quantiles_lie_near_their_rank(spark, data_dir):
    below = defaultdict(set)
    for row in treereports.node_root_assignment(spark, data_dir).collect():
        below[row.node_id].add(row.root_id)
    amounts = defaultdict(list)
    for row in valid_facts(spark, data_dir):
        if row.notional is not None and not math.isnan(row.notional):
            for root in below[row.node_key]:
                amounts[root].append(row.notional)
    got = treereports.approx_notional_quantiles_by_root(spark, data_dir).collect()
    assert {r.root_id: r.facts for r in got} == {root: len(values) for root, values in amounts.items()}
    for r in got:
        values = amounts[r.root_id]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first = sum(v < value for v in values) + 1
            last = sum(v <= value for v in values)
            assert first <= last
            assert first - 1 - 0.01 * len(values) <= q * len(values) <= last + 0.01 * len(values)


def test_outliers_parse_the_lines_once(spark, small_dir):
    flagged = reports.notional_outliers(spark, small_dir)
    assert flagged.columns == ["node_key", "event_time", "notional", "median", "mad"]
    assert not [path for path in flagged.inputFiles() if "fact_lines" in path]
