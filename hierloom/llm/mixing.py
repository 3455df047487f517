"""Mix sources to target weights by Poisson replication.

A source whose target share is larger than its own is repeated, a smaller one thinned out: each
document appears a Poisson-distributed number of times whose mean is the rate its source needs. The
number comes from a hash of the document, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.staging import free_name, read_table, staged

#: Sources whose rates are broadcast; with more, the join shuffles.
BROADCAST_MAX_SOURCES = 100_000

#: Largest mean of one draw, so that the table of the distribution stays short. A higher rate is the sum of
#: several independent draws, which is Poisson-distributed too.
MAX_MEAN = 30

#: Poisson probabilities of 0 to n copies, summed up; beyond the last the rest is below 1e-16.
_CUMULATED = """
aggregate(sequence(1, 110), struct(exp(-mean) AS p, array(exp(-mean)) AS sums),
          (a, k) -> struct(a.p * mean / k AS p, concat(a.sums, array(element_at(a.sums, -1) + a.p * mean / k)) AS sums)).sums
"""


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temper: float = 0.5, source_col: str = "source") -> DataFrame:
    """(source, rate): how often each source's documents must appear on average.

    ``weights`` (source, weight) names the target shares, in any unit; a source without a positive
    weight is left out of the mix. By default a source weighs its number of documents to the power
    ``temper``. The mix has as many documents as the input, on average. Documents without a source
    are a source of their own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(temper)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.max("weight").cast("double").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    totals = sizes.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    # One row of totals meets one row for each source.
    return sizes.join(F.broadcast(totals), F.lit(True)).select("source", F.coalesce(F.expr("try_divide(weight * all_n, all_weight * n)"), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 1, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Repeat each document by its source's rate and shuffle the whole.

    Returns the columns of ``docs`` and ``copy`` (1 and up) and ``rate``; if ``docs`` has such names,
    the new ones get an underscore. Rows that share an id and a source are repeated alike. Documents
    of a source without a rate are left out.
    """
    copy, rate = free_name(docs, "copy"), free_name(docs, "rate")
    rates = staged(rates, "mixing-rates")
    of, named, count = (free_name(docs, name) for name in ("_mix", "_mix_source", "_mix_times"))
    table = rates.where("rate > 0").withColumn("draws", F.ceil(F.col("rate") / MAX_MEAN).cast("int")).withColumn("mean", F.expr("rate / draws"))
    table = table.select(F.col("source").alias(named), F.struct("rate", "draws", F.expr(_CUMULATED).alias("sums")).alias(of))
    if rates.count() <= BROADCAST_MAX_SOURCES:
        table = F.broadcast(table)
    mixed = docs.join(table, docs[source_col].eqNullSafe(table[named]))

    def drawn(turn: Column) -> Column:
        # A number from 0 to 1, the same for the same document and turn.
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, F.col(id_col), F.col(source_col)), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(f"{of}.sums", lambda x: x <= chance))

    times = F.aggregate(F.sequence(F.lit(1), F.col(f"{of}.draws")), F.lit(0), lambda total, turn: total + drawn(turn))
    mixed = mixed.withColumn(count, times).where(F.col(count) > 0)
    mixed = mixed.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col(count))).alias(copy), F.col(f"{of}.rate").alias(rate))
    turn = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(source_col), F.col(copy))
    return mixed.repartition(turn).sortWithinPartitions(turn)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a training mix in which a source weighs the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_rates(docs))
