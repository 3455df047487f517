"""Hard negatives against a brute-force search, and the Hilbert curve they are laid out on."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hierloom.llm import hard_negatives
from hierloom.llm.hard_negatives import embedding_hard_negatives, hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, label, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v, label, *_ in rows
              if label is not None and v and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for i, label, x in (r for r in usable if is_anchor(r[0])):
        scores = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, other, y in usable if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(-s, k) for s, k, other in scores if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(i, j, rank, k, -p, s) for rank, (s, k) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def made_up_vectors(n, size, seed=4):
    random = np.random.default_rng(seed)
    centres = random.standard_normal((12, size))
    data = centres[random.integers(0, 12, n)] + 0.4 * random.standard_normal((n, size))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    rows = [(i, [float(c) for c in v], int(random.integers(0, 4)), 0) for i, v in enumerate(data)]
    rows += [(n + i, rows[10][1], i % 3, 0) for i in range(60)]
    return rows + [(9000, None, 1, 0), (9010, rows[0][1], None, 0), (9020, [math.nan] * size, 1, 0), (9030, [None] * size, 1, 0), (9040, [0.0] * size, 1, 0)]


def test_neighbours_on_the_curve_touch():
    for dims, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("sizes", [(1024, 64, 4096, 4096), (16, 3, 10, 7)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, sizes):
    for name, value in zip(("BLOCK_ROWS", "SLICE_BLOCKS", "SHELF_BLOCKS", "BATCH_ANCHORS"), sizes):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors(500, 8)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_small_and_empty_tables(spark):
    every = F.col("vec_id") >= 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), every).count() == 0
    rows = [(0, [1.0, 0.0], 1, 0), (1, [0.9, 0.1], 1, 0), (2, [0.5, 0.5], 2, 0)]
    assert sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), every).collect())) == brute_force(rows, lambda i: True)


def test_query_moves_labels(spark, tmp_path):
    rows = made_up_vectors(300, 8, 9)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = [(i, v, (label + 1) % 10 if label is not None and i % 7 == 0 else label) for i, v, label, _ in rows]
    assert sorted(map(tuple, embedding_hard_negatives(spark, str(tmp_path)).collect())) == brute_force(moved, lambda i: i % 100 == 0)
