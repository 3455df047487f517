"""Aggregations shared by the reports.

Facts are pre-aggregated by their grouping key *before* any join with tree-sized
tables: a hot node key then becomes one row per group, map-side partial aggregation
combines it before the shuffle, and joins multiply groups instead of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def notional_sum(notional: Column) -> Column:
    """Sum of an amount as DOUBLE, skipping NULL and NaN; 0 when nothing remains."""
    return F.coalesce(F.sum(F.when(~F.isnan(notional), notional.cast("double"))), F.lit(0.0))


def fact_groups(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: ``facts`` (row count) and ``notional_sum`` (double, NaN/NULL skipped)."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("facts"),
        notional_sum(F.col("notional")).alias("notional_sum"),
    )


def merge_groups(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate pre-aggregated ``facts``/``notional_sum`` groups over coarser ``keys``."""
    return groups.groupBy(*keys).agg(
        F.sum("facts").cast("bigint").alias("facts"),
        F.coalesce(F.sum("notional_sum"), F.lit(0.0)).alias("notional_sum"),
    )
