"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a raw-content
zstandard dictionary of labelled texts; a text is compressed with every one of them, and the
language that gives the fewest bytes is chosen. Texts and dictionaries are in lower case, so that
headlines in capitals match too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hierloom.llm.staging import limit_batches, read_table

#: Bytes compressed at once. The dictionary helps every block alike, so long texts count whole.
BLOCK = 4096

#: Parts of a language whose texts are ranked apart before the first ones of all are taken.
PARTS = 64

#: Value for texts in which no language can be seen.
UNDETERMINED = "und"


def learn_dictionaries(labelled: DataFrame, max_texts: int = 240, max_bytes: int = 60_000,
                       text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language, from a bounded sample of labelled texts.

    At most ``max_texts`` texts of each language, the first in the order of their hashes, share
    ``max_bytes`` evenly, so that no long text fills the dictionary. A longer text gives a piece from a
    place that its hash chooses, so that what many texts open with does not stand for the language. Rows
    with a null language or a blank text are left out.
    """
    texts = labelled.where(F.col(lang_col).isNotNull() & (F.trim(text_col) != "")).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("turn"), F.col(text_col).alias("text"))
    share = max(1, max_bytes // max_texts)
    start = F.pmod("turn", F.greatest(F.length("text") - share + 1, F.lit(1))).cast("int") + 1
    texts = texts.select("lang", "turn", F.substring("text", start, F.lit(share)).alias("text")).dropDuplicates(["lang", "turn"])
    # Ranked by part of the language first, so that no task sees all texts of a frequent one.
    texts = texts.withColumn("part", F.pmod("turn", F.lit(PARTS)))
    for groups in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*groups).orderBy("turn", "text")
        texts = texts.withColumn("place", F.row_number().over(first)).where(F.col("place") <= max_texts)
    rows = texts.orderBy("lang", "place")
    parts: dict[str, list[bytes]] = {}
    for row in rows.collect():
        parts.setdefault(row.lang, []).append(row.text.lower().encode())
    return {lang: b"\n".join(x[:max_bytes // len(own)] for x in own) for lang, own in parts.items()}


def predict_language(docs: DataFrame, dictionaries: dict[str, bytes], level: int = 6,
                     min_margin: float = 0.004, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``confident`` to every row (columns of these names are replaced).

    ``score`` (0 to 1) is the share of the chosen language when each byte more halves a language's
    weight. ``confident`` is false, a rejection, where the second language needs less than two bytes
    or the share ``min_margin`` more. Ties go to the language first in the alphabet. Texts that are
    null or hold no letter, and all texts when there are no dictionaries, get ``und``, score 0.
    """
    limit_batches(docs.sparkSession)
    langs = sorted(dictionaries)
    kept = docs.drop("lang_pred", "score", "confident")

    def work(batches):
        packers = []
        for lang in langs:
            own = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Matches of three bytes already tell languages apart.
            params = zstandard.ZstdCompressionParameters.from_level(level, source_size=BLOCK, dict_size=len(dictionaries[lang]), min_match=3)
            own.precompute_compress(compression_params=params)
            packers.append(zstandard.ZstdCompressor(dict_data=own, compression_params=params))

        def judged(text):
            if not packers or text is None or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            data = text.lower().encode()
            blocks = [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]
            sizes = np.array([sum(len(p.compress(x)) for x in blocks) for p in packers])
            best, rest = int(sizes.argmin()), np.sort(sizes)
            sure = len(rest) == 1 or rest[1] - rest[0] >= max(2, min_margin * rest[0])
            return langs[best], float(1 / np.exp2(np.maximum(rest[0] - rest, -60.0)).sum()), bool(sure)

        for batch in batches:
            found = [judged(x.as_py()) for x in batch.column(text_col)]
            lang, score, sure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                [*carried, "lang_pred", "score", "confident"])

    carried = [c for c in kept.columns if c != text_col]
    schema = kept.select(*(f"`{c}`" for c in carried)).schema.add("lang_pred", "string").add("score", "double").add("confident", "boolean")
    return kept.mapInArrow(work, schema)


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of learning: one in three, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    learned = learn_dictionaries(docs.where("NOT held_out"))
    return predict_language(docs.drop("lang"), learned)
