"""Connected components of a link table, by repeated star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.staging import staged


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b: long): the smallest id it can reach.

    Each round hangs the larger neighbours of every id, then its smaller ones, on the smallest
    id seen there. The number of links never grows and the rounds grow with the logarithm of
    the component size. Hubs are pre-aggregated before the shuffle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
    links, seen = staged(links.distinct(), name), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("id", "to") % (1 << 40))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.least("id", F.min("to")).alias("low"))
        larger = both.where("to > id").join(lowest, "id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        larger = larger.distinct()
        lowest = larger.groupBy("id").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "id").select(F.col("to").alias("id"), F.col("low").alias("to")).where("id <> to")
        links = staged(smaller.unionByName(lowest.select("id", F.col("low").alias("to"))).distinct(), name)
    roots = links.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return links.select("id", F.col("to").alias("component")).unionByName(roots)
