"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed. Each step multiplies X with a
direction v, makes the result orthogonal to all earlier ones, and multiplies it with X transposed, in one
pass over the rows. A left vector has an entry for each row, so it is never stored: it is X times a short
vector of weights, which every task can evaluate for its own rows. What is left is a small, nearly
bidiagonal matrix whose singular values and vectors give the deviations and components of X.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.staging import limit_batches, read_table, staged

#: A direction counts as found when it changes by less than this share of the largest deviation.
PRECISION = 1e-14

#: Rows multiplied at once.
BLOCK = 8192


def finite_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has components, none of them null, NaN or infinite."""
    x = F.col(vector_col).cast("array<double>")
    return vectors.where((F.size(x) > 0) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))


def whole_steps(vector_col: str, steps: int) -> Column:
    """Each component counted in whole steps of ``1 / steps``, rounded down, as longs."""
    return F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.floor(c * steps).cast("long"))


def of_common_length(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose array ``x`` has the commonest length (of equally common ones the greatest), and that length."""
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common.size if common else 0
    return rows.where(F.size("x") == size), size


def blocks(column: pa.ListArray):
    """The vectors of a batch as matrices of at most ``BLOCK`` rows."""
    flat = column.flatten().to_numpy()
    rows = flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
    for at in range(0, len(rows), BLOCK):
        yield rows[at:at + BLOCK]


def summed(table: DataFrame, measure, kind: str) -> list:
    """Add up the arrays that ``measure`` gives for blocks of the column ``x``; only the totals reach the driver."""

    def work(batches):
        total = None
        for batch in batches:
            for rows in blocks(batch.column("x")):
                part = measure(rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    parts = table.select("x").mapInArrow(work, f"at int, value {kind}")
    wide = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    return [r.value for r in parts.groupBy("at").agg(F.sum(wide).alias("value")).orderBy("at").collect()]


def principal_directions(table: DataFrame, mean: np.ndarray, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of the centred rows of ``x``, and their directions as columns.

    Fewer come back if the rows span fewer dimensions.
    """
    size = len(mean)
    random = np.random.default_rng(seed)
    # Columns: right vectors; weights and back-projections of the left ones; the small matrix between them.
    right, weights, back = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    small = np.zeros((0, 0))
    scale, settled = 0.0, None

    def fresh():
        v = random.standard_normal(size)
        for _ in range(2):
            v -= right @ (right.T @ v)
        return v / np.linalg.norm(v)

    direction, step, carried = fresh(), None, 0.0
    while True:
        right = np.column_stack([right, direction])
        small = np.pad(small, ((0, 0), (0, 1)))
        start = direction
        if carried:
            small[-1, -1] = carried
            start = direction - carried * weights[:, -1]

        def measure(rows, against=np.column_stack([start, weights])):
            centred = rows - mean
            seen = centred @ against
            return np.r_[centred.T @ seen[:, 0], seen.T @ seen[:, 0]]

        got = np.array(summed(table, measure, "double"))
        onto, overlap = got[:size], got[size + 1:]
        # Full reorthogonalisation against the earlier left vectors.
        length = sqrt(max(got[size] - overlap @ overlap, 0.0))
        scale = max(scale, length)
        carried = 0.0
        if length > PRECISION * scale:
            weights = np.column_stack([weights, (start - weights @ overlap) / length])
            back = np.column_stack([back, (onto - back @ overlap) / length])
            small = np.pad(small, ((0, 1), (0, 0)))
            small[-1, -1] = length
            step = back[:, -1] - length * direction
            for _ in range(2):
                step -= right @ (right.T @ step)
            carried = float(np.linalg.norm(step))
        if right.shape[1] == size or not scale:
            break
        left_vectors, values, _ = np.linalg.svd(small)
        top = values[:count]
        if len(top) == count and np.all(carried * np.abs(left_vectors[-1, :count]) <= PRECISION * scale):
            # One start finds a repeated value once; a fresh one must find nothing larger.
            if settled is not None and np.allclose(top, settled, rtol=1e-12):
                break
            settled, carried = top, 0.0
        carried = carried if carried > PRECISION * scale else 0.0
        direction = step / carried if carried else fresh()
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    _, values, turned = np.linalg.svd(small)
    found = int(np.count_nonzero(values[:count] > 1e-10 * values[0]))
    return values[:found], right @ turned[:found].T


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, seed: int = 1, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the directions in which they differ most, each scaled to unit variance.

    Components are counted in whole steps of ``1 / steps``. Mean and covariance are those of the distinct
    vectors, so copies do not weigh. Returns a row for each vector and component: the id, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance to the mean,
    times ``n`` squared, exact; null beyond a long), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (largest difference between the covariance of ``whitened`` and the
    identity). Vectors that are null, empty or hold null or non-finite components are left out, and so are
    those whose length is not the commonest. There are fewer components if the vectors span fewer
    dimensions, and no rows if all vectors are equal. Ids may repeat or be null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    rows = finite_vectors(vectors, vector_col).select(F.col(id_col).cast("long").alias("id"), whole_steps(vector_col, steps).alias("x"))
    rows, size = of_common_length(rows)
    fit = staged(rows.select("x").distinct(), "whitening-fit")

    totals = [int(v) for v in summed(fit, lambda x: np.r_[len(x), x.sum(0), (x * x).sum(0)], "long")]
    n, sums, squares = (totals[0], totals[1:1 + size], totals[1 + size:]) if totals else (0, [], [])
    mean = np.array([s / n for s in sums])
    values, directions = principal_directions(fit, mean, components, seed) if n > 1 else (np.zeros(0), np.zeros((size, 0)))
    count = len(values)
    all_variance = sum(n * q - s * s for q, s in zip(squares, sums)) / n**2 if n else 1.0
    explained = values**2 / n / all_variance if count else values
    scaled = directions / (values / sqrt(n)) if count else directions

    def spread(x):
        y = (x - mean) @ scaled
        return np.r_[(y.T @ y).ravel(), y.sum(0)]

    error = 0.0
    if count:
        got = np.array(summed(fit, spread, "double")) / n
        means = got[count * count:]
        error = float(np.abs(got[:count * count].reshape(count, count) - np.outer(means, means) - np.eye(count)).max())
    exact = np.array(sums, np.int64) if all(abs(s) < 2**62 for s in sums) else np.zeros(size, np.int64)

    def work(batches):
        for batch in batches:
            at = 0
            for x in blocks(batch.column("x")) if count else ():
                near = ((n * x.astype(np.float64) - exact) ** 2).sum(1)
                deviation = ((n * x - exact) ** 2).sum(1)
                white = (x - mean) @ scaled
                ids = batch.column("id").slice(at, len(x)).take(pa.array(np.repeat(np.arange(len(x)), count)))
                at += len(x)
                each = lambda values: pa.array(np.tile(values, len(x)))
                yield pa.RecordBatch.from_arrays(
                    [ids, each(np.arange(1, count + 1, dtype=np.int32)), each(np.full(count, n)),
                     pa.array(np.repeat(deviation, count), mask=np.repeat(near > 9.2e18, count)),
                     pa.array(white.ravel()), each(explained), each(np.full(count, error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(work, f"`{id_col}` long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four directions in which the distinct embeddings differ most."""
    return whiten(read_table(spark, data_dir, "embeddings"))
