"""Joins of the (large, skewed) facts with tree-sized tables.

The facts are the big side and one node key may carry a third of them. A tree-sized
side is broadcast only after its size has been checked against a bound, so the
facts are never shuffled for it; beyond the bound the join shuffles, and adaptive
execution splits the partitions of hot keys (skew join) instead of sending a hot key
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side that is broadcast to every task, in bytes of its rows as text. A tree of a few
#: million narrow rows stays below it; the same number of long paths does not.
BROADCAST_MAX_BYTES = 256 << 20


def sized_join(big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_MAX_BYTES,
               by: str | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The side is measured first (one job over a tree-sized input). Above ``max_bytes`` the
    join is left to a shuffle, where adaptive skew handling splits hot keys. ``by`` names
    a column by which the rows of ``big`` lie together, as those read from a zone do by
    hour: a broadcast keeps them so, and after a shuffle they are gathered again.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct(*small.columns))))).first()[0] or 0
    if size <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    joined = big.join(small, on, how)
    return joined.hint("rebalance", by) if by else joined


def attach_nodes(facts: DataFrame, occurrences: DataFrame, key: str = "node_key",
                 node_key: str = "node_id", label: str = "location", by: str | None = None) -> DataFrame:
    """Attach to every fact each reached occurrence of its node: label and depth.

    Inner equi-join on the node's own key; facts whose key no root reaches are dropped,
    and a key reached k times gives k rows per fact. ``by`` is that of :func:`sized_join`.
    """
    nodes = occurrences.select(F.col(node_key).alias(key), F.col(label), F.col("depth"))
    return sized_join(facts, nodes, key, "inner", by=by)


def level_join(facts: DataFrame, occurrences: DataFrame, depth: int, key: str = "node_key",
               node_key: str = "node_id", label: str = "location") -> DataFrame:
    """Join facts with the occurrences of one depth; the parent column is dropped."""
    nodes = occurrences.filter(F.col("depth") == depth).select(F.col(node_key).alias(key), F.col(label))
    return sized_join(facts, nodes, key, "inner")
