"""Whitened embeddings against an eigendecomposition of the whole covariance matrix."""

import math

import numpy as np
import pytest

from hierloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def expected(rows, count=4):
    kept = [(i, v) for i, v, *_ in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for _, v in kept]
    fit = [list(v) for v in {tuple(v) for v in x}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    out = {}
    for (i, _), row in zip(kept, x):
        deviation = sum((n * c - s) ** 2 for c, s in zip(row, sums))
        for k in range(count):
            white = (np.array(row) - np.array(sums) / n) @ vectors[:, k] / math.sqrt(values[k])
            out[i, k + 1] = n, deviation, white, values[k] / values.sum()
    return out


def compare(found, wanted):
    assert {(r.vec_id, r.component) for r in found} == set(wanted) and len(found) == len(wanted)
    for k in {r.component for r in found}:
        some = [r for r in found if r.component == k]
        white = np.array([r.whitened for r in some])
        other = np.array([wanted[r.vec_id, k][2] for r in some])
        sign = np.sign(white @ other)
        assert np.allclose(white * sign, other, atol=1e-8)
        assert all((r.n, r.deviation) == wanted[r.vec_id, k][:2] for r in some)
        assert all(abs(r.explained - wanted[r.vec_id, k][3]) < 1e-9 and r.identity_error < 1e-9 for r in some)


@pytest.mark.parametrize("spread", ["flat", "steep"])
def test_components_match_eigenvectors(spark, spread):
    random = np.random.default_rng(2)
    scales = np.ones(24) if spread == "flat" else 0.7 ** np.arange(24)
    data = random.standard_normal((400, 24)) * scales
    rows = [(i, [float(c) for c in v], i) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[3][1], 0) for i in range(50)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [None] + [1.0] * 23, 0), (2003, [math.nan] * 24, 0), (2004, [math.inf] * 24, 0), (2005, [0.0] * 24, 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    compare(found, expected(rows))


def test_repeated_variances_and_few_dimensions(spark):
    corners = [(k * 6 + 2 * i + j, [(1.0 if j else -1.0) * (0.5 if i == k % 3 else 1.0) if i == at else 0.0 for at in range(3)], 0)
               for k in range(1) for i in range(3) for j in range(2)]
    found = whiten(spark.createDataFrame(corners, SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2, 3} and all(r.identity_error < 1e-9 for r in found)
    shares = sorted({(r.component, round(r.explained, 6)) for r in found})
    assert shares == [(1, round(4 / 9, 6)), (2, round(4 / 9, 6)), (3, round(1 / 9, 6))]
    line = [(i, [i / 2, i / 4, 1.0], 0) for i in range(9)]
    assert {r.component for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


def test_tables_without_spread(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).count() == 0
