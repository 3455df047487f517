"""Tree walks against plain Python breadth-first versions, on small forests built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from hierloom.operators import tree
from hierloom.plans import treereports

SCHEMA = "node_id bigint, parent_id bigint, location string"


def brute_levels(rows, max_depth=1000):
    """Occurrences (row index, depth) by the definition: a repeated parent key does not repeat a child."""
    keyed = [(i, r) for i, r in enumerate(rows) if r[0] is not None]
    out, frontier, depth = [], None, 0
    current = [(i, r) for i, r in keyed if r[1] is None]
    while current:
        if depth > max_depth:
            raise RuntimeError("too deep")
        out += [(i, depth) for i, _ in current]
        frontier = {r[0] for _, r in current}
        depth += 1
        current = [(i, r) for i, r in keyed if r[1] is not None and r[1] in frontier]
    return out


def brute_chains(rows):
    keyed = [r for r in rows if r[0] is not None]
    chains = [[r] for r in keyed if r[1] is None]
    out, frontier = list(chains), chains
    while frontier:
        nxt = [c + [r] for c in frontier for r in keyed if r[1] is not None and r[1] == c[-1][0]]
        out += nxt
        frontier = nxt
    return out


def random_forest(seed, n=60):
    rnd = random.Random(seed)
    rows = []
    for k in range(1, n + 1):
        parent = None if k <= 3 else rnd.randint(1, k - 1)
        rows.append((k, parent, f"L{k % 7}"))
    # Made up for the test: an orphan, a 2-cycle, a self-parent, repeated keys and a NULL key.
    rows += [(100, 999, "orphan"), (101, 100, "below orphan"), (200, 201, "c"), (201, 200, "c"),
             (300, 300, "self"), (301, 300, "below self"), (5, 2, "moved copy"), (7, None, "copy root"),
             (None, 1, "null key"), (rows[10][0], rows[10][1], rows[10][2])]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_levels_match_brute_force(spark, seed):
    rows = random_forest(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.node_id, r.parent_id, r.location, r.depth) for r in tree.levels(df).collect())
    want = Counter((rows[i][0], rows[i][1], rows[i][2], d) for i, d in brute_levels(rows))
    assert got == want


def test_chains_match_brute_force(spark):
    rows = random_forest(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.node_id, r.depth, r.root_id, tuple(r.path_ids), tuple(r.path_labels))
                  for r in tree.ancestor_chains(df).collect())
    want = Counter((c[-1][0], len(c) - 1, c[0][0], tuple(r[0] for r in c), tuple(r[2] for r in c))
                   for c in brute_chains(rows))
    assert got == want


def test_unreached_self_parent_does_not_multiply_segments(spark):
    rows = [(1, None, "root")] + [(k, k - 1, f"n{k}") for k in range(2, 42)] + [(90, 90, "loop")] * 2
    chains = tree.ancestor_chains(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.node_id for r in chains) == list(range(1, 42))


def test_deep_chain(spark):
    rows = [(1, None, "root")] + [(k, k - 1, f"n{k}") for k in range(2, 42)]
    depths = {r.node_id: r.depth for r in tree.levels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert depths == {k: k - 1 for k in range(1, 42)}


def test_reachable_cycle_fails(spark):
    # A repeated key closes a cycle below a root: the walk must stop with an error.
    rows = [(1, None, "root"), (2, 1, "a"), (3, 2, "b"), (2, 3, "a again")]
    with pytest.raises(tree.TreeDepthError):
        tree.key_depths(spark.createDataFrame(rows, SCHEMA), max_depth=20)


def test_empty_and_rootless(spark):
    assert tree.levels(spark.createDataFrame([], SCHEMA)).count() == 0
    assert tree.levels(spark.createDataFrame([(1, 2, "a"), (2, 1, "b")], SCHEMA)).count() == 0


def brute_cycles(rows):
    parents = defaultdict(set)
    for k, p, _ in rows:
        if k is not None and p is not None:
            parents[k].add(p)
    out = {}
    for start in list(parents):
        seen, frontier, steps = set(), {start}, 0
        while frontier and steps <= len(parents) + 1:
            steps += 1
            frontier = {p for k in frontier for p in parents.get(k, ())} - seen
            if start in frontier:
                out[start] = steps
                break
            seen |= frontier
    return out


def test_cycle_lengths(spark):
    rows = random_forest(4) + [(400, 401, "x"), (401, 402, "y"), (402, 400, "z"), (403, 402, "tail")]
    got = {r.node_id: r.cycle_length for r in tree.min_cycle_lengths(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_cycles(rows)


def test_rings_and_branches(spark):
    ring = [(1000 + i, 1000 + (i + 1) % 300, "ring") for i in range(300)]
    rows = random_forest(4) + ring + [(1500, 1003, "tail"), (1501, 1500, "tail"), (7000, 7000, "self"), (7001, 7000, "tail")]
    rows += [(8000, 8001, "x"), (8001, 8002, "x"), (8002, 8000, "x"), (8001, 8000, "x"), (8003, 8001, "tail"), (None, 8000, "x"), (8005, None, "top")]
    got = {r.node_id: r.cycle_length for r in tree.cycle_lengths(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_cycles(rows) and got[1000] == 300 and got[8001] == 2 and got[8002] == 3
    assert tree.cycle_lengths(spark.createDataFrame([], SCHEMA)).count() == 0
    assert tree.cycle_lengths(spark.createDataFrame([(1, None, "a"), (2, 1, "b")], SCHEMA)).count() == 0


def test_descendants(spark):
    rows = random_forest(5)
    df = spark.createDataFrame(rows, SCHEMA)
    pairs = {(r.node_id, r.desc_id) for r in tree.descendant_pairs(df).collect()
             if r.distance > 0}
    reached = {rows[i][0] for i, _ in brute_levels(rows)}
    children = defaultdict(set)
    for k, p, _ in rows:
        if k is not None and p is not None:
            children[p].add(k)
    want = set()
    for k in reached:
        stack = list(children[k])
        while stack:
            c = stack.pop()
            if (k, c) not in want:
                want.add((k, c))
                stack += children[c]
    assert pairs == want


def test_doubled_levels_stay_small(spark):
    """Two equal rows on each of 20 levels give a million chains, but few pairs of keys."""
    rows = [(i, i - 1 if i else None, "x") for i in range(20) for _ in range(2)]
    got = {(r.node_id, r.desc_id): r.distance for r in tree.descendant_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(a, b): b - a for a in range(20) for b in range(a, 20)}


def test_longest_way_down_counts(spark):
    rows = [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (3, 1, "c"), (4, 3, "d"), (9, 9, "loop")]
    got = {(r.node_id, r.desc_id): r.distance for r in tree.descendant_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1, 4] == 3 and got[1, 3] == 2 and (9, 9) not in got


def test_snapshot_changes(spark):
    old = [(1, None, "a"), (2, 1, "b"), (2, 1, "b"), (3, 1, "c"), (4, 1, None), (None, 1, "x"), (6, 1, "f")]
    new = [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 1, "d"), (5, 1, "e"), (7, None, None)]
    frames = [spark.createDataFrame(x, SCHEMA) for x in (old, new)]
    got = {tuple(r) for r in treereports.snapshot_changes(*frames).collect()}
    assert got == {(3, "changed", True, False), (4, "changed", False, True), (5, "added", False, False), (7, "added", False, False), (6, "removed", False, False)}
