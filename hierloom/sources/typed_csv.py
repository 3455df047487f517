"""Typed scan of headerless CSV files under any declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hierloom.functions.parsing import DECIMAL_PATTERN, EVENT_TIME_PATTERN, INTEGER_PATTERN

#: Dates are read as ``yyyy-MM-dd`` only.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: Shape that a field's text must have, by declared type; other types only have to cast.
SHAPES = {
    "tinyint": INTEGER_PATTERN, "smallint": INTEGER_PATTERN, "int": INTEGER_PATTERN, "bigint": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN, "double": DECIMAL_PATTERN, "timestamp": EVENT_TIME_PATTERN,
    "date": DATE_PATTERN,
}


def _typed(field: StructField, text: Column) -> Column:
    kind = field.dataType.simpleString()
    value = text if kind == "string" else text.try_cast(field.dataType)
    return F.when(text.rlike(SHAPES[kind]), value) if kind in SHAPES else value


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a file or folder of headerless CSV lines, with the columns of ``schema`` by position.

    A field may stand in double quotes, in which ``\\"`` is a quote. Empty fields are NULL. Blank lines
    are skipped; a line with another number of fields, or with a field that is not of its type, is
    dropped, and so is a row with NULL in a column declared NOT NULL. White space is part of a field.
    """
    names = [f"_{i}" for i in range(len(schema.fields))]
    raw = ", ".join(f"{name} string" for name in [*names, "_bad"])
    lines = spark.read.option("columnPruning", "false").csv(path, schema=raw, escape="\\", emptyValue="", columnNameOfCorruptRecord="_bad")
    good, columns = F.col("_bad").isNull(), []
    for field, name in zip(schema.fields, names):
        text = F.nullif(F.col(name), F.lit(""))
        value = _typed(field, text)
        good &= value.isNotNull() | text.isNull() if field.nullable else value.isNotNull()
        columns.append(value.alias(field.name))
    return lines.where(good).select(columns)
