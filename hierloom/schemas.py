"""Declared schemas and the default run parameters of the pipeline.

Schemas are declared, never inferred. Role columns (key, parent, event time, hour
bucket) are named here once and passed to the operators as parameters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Raw landed fact files, one row per text line.
FACT_LINES = StructType([
    StructField("source_file", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("loaded_at", TimestampType(), False),
    StructField("line", StringType(), False),
])

#: Typed fact as declared: key and event time are NOT NULL, the amount is a 32-bit float.
FACT = StructType([
    StructField("node_key", LongType(), False),
    StructField("notional", FloatType(), True),
    StructField("event_time", TimestampType(), False),
])

#: Validated fact: the typed fact plus its hour bucket.
VALIDATED_FACT = StructType(FACT.fields + [StructField("partition_time", TimestampType(), False)])

#: Staged fact: the validated fact with the label and depth of its tree node.
STAGED_FACT = StructType(VALIDATED_FACT.fields + [
    StructField("location", StringType(), True),
    StructField("depth", IntegerType(), False),
])

#: Adjacency list of the location forest. NULL parent marks a root.
LOCATION_NODES = StructType([
    StructField("node_id", LongType(), False),
    StructField("parent_id", LongType(), True),
    StructField("location", StringType(), True),
])

#: User export requests.
RETRIEVAL_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("from_date", StringType(), False),
    StructField("to_date", StringType(), True),
    StructField("target_format", StringType(), False),
    StructField("save_location", StringType(), False),
    StructField("requested_at", TimestampType(), False),
])

FACT_COLUMNS = [f.name for f in FACT.fields]
VALIDATED_COLUMNS = [f.name for f in VALIDATED_FACT.fields]
STAGED_COLUMNS = [f.name for f in STAGED_FACT.fields]
TREE_COLUMNS = [f.name for f in LOCATION_NODES.fields]

#: Column that holds the hour bucket in the validated and staged zones.
PARTITION_COL = "partition_time"

#: Name of the hour folders in a user export.
EXPORT_PARTITION_COL = "PARTITION_TIME"

#: Default run parameters of the hourly batch: facts after AS_OF are "future", and the
#: validate and join stages keep hour buckets from WINDOW_START to WINDOW_END, both included.
AS_OF = "2024-04-01 00:00:00"
WINDOW_START = "2023-10-01"
WINDOW_END = "2024-04-01"

#: Deepest tree level a walk may reach before it is taken as a cycle and fails.
MAX_DEPTH = 1000
