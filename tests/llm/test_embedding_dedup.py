"""Links between near vectors, in dense groups and at any number of partitions."""

import numpy as np
import pytest

from hierloom.llm import embedding_dedup
from hierloom.llm.embedding_dedup import link_near_vectors, smallest_connected

SCHEMA = "vec_id long, embedding array<float>, label int, n_links int"


def dense_vectors(n, seed=6):
    """One tight group of ``n`` different vectors, looser pairs around other centres, and strangers."""
    random = np.random.default_rng(seed)
    centre = random.standard_normal(32)
    group = centre + 0.2 * np.linalg.norm(centre) / np.sqrt(32) * random.standard_normal((n, 32))
    others = random.standard_normal((200, 32))
    twins = others[:100] + 0.3 * random.standard_normal((100, 32))
    return np.concatenate([group, others, twins]).astype(np.float32)


def brute_force(x, label):
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    return near.sum(1), smallest_connected(len(x), *np.nonzero(near))


@pytest.mark.parametrize("chunk, parts", [(16384, 4), (700, 60)])
def test_all_links_of_a_dense_group(spark, monkeypatch, chunk, parts):
    monkeypatch.setattr(embedding_dedup, "CHUNK", chunk)
    x = dense_vectors(3000)
    label = np.arange(len(x)) % 40 // 39
    count, root = brute_force(x, label)
    rows = [(i, v.tolist(), int(k), 0) for i, (v, k) in enumerate(zip(x, label))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        found = link_near_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("vec_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert count.max() > 2000
    assert found.n_links.tolist() == count.tolist() and found.component_id.tolist() == root.tolist()


def test_empty_table(spark):
    assert link_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
