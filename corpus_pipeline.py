"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left. Its result is stored as Parquet and read
again, so a failure never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.line_dedup import remove_repeated_lines
from hierloom.llm.mixing import mix_sources, source_rates
from hierloom.llm.packing import pack_documents, read_vocabulary
from hierloom.llm.quality_rules import keep_good_documents
from hierloom.llm.simhash_dedup import keep_one_of_each_group
from hierloom.llm.staging import free_name, limit_batches, read_table, staged


def reject_bad_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base check and the rules learned from ``labels``."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier; one that loses all its words goes."""
    removed = free_name(docs, "lines_removed")
    left = remove_repeated_lines(docs).where(f"`{removed}` = 0 OR text RLIKE '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'").select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return keep_one_of_each_group(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that a source weighs the square root of its size."""
    return mix_sources(docs, source_rates(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of the documents in pieces, each with its place in a sequence of 1024 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", reject_bad_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
