"""Normalisation of location labels, to find spellings of the same place.

Unicode NFKC has no Spark SQL built-in, so it runs in an Arrow-batched pandas UDF
over the (tree-sized) label column; everything else stays in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_RUNS = re.compile(r"[\s_]+")


def normalise_label(text: str | None) -> str | None:
    """NFKC, trim white space, upper-case, and turn every run of white space or underscores into ``_``."""
    if text is None:
        return None
    return _RUNS.sub("_", unicodedata.normalize("NFKC", text).strip().upper())


@F.pandas_udf(StringType())
def normalised_label(labels: pd.Series) -> pd.Series:
    """Vectorised :func:`normalise_label` for a column of labels."""
    return labels.map(normalise_label, na_action="ignore")
