"""Pack tokenised documents into sequences of a fixed length.

A document longer than a sequence is cut so that all its pieces but the first are full. Which
pieces share a sequence depends on their lengths only, so the plan is made on the histogram of
lengths, which has at most as many entries as a sequence has tokens. Exact-complement hashing comes
first: the gap a length leaves is looked up among the lengths, the sums of two and the sums of
three, and combinations that fill it exactly are used as often as all their parts are available.
What is left is packed best-fit. Spark then numbers the pieces of each length and looks up their
places in the plan.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hierloom.llm.staging import free_name, limit_batches, read_table, staged

#: Fewest groups over which the pieces of one length are spread while they are numbered, and the pieces
#: (of all lengths) for which there is one more. A piece carries its tokens, up to 4 KB with 1024 of them.
SPREAD, PIECES_PER_GROUP = 64, 100_000

#: Words whose tokens each Python worker remembers.
REMEMBERED = 400_000

#: How a text is cut before merging: contractions, words, numbers, signs and white space.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A blank that no word follows.
LOOSE_BLANK = re.compile(r" (?!\S)")


class Encoder(dict):
    """Token ids under a byte-level BPE vocabulary, as little-endian unsigned 32-bit numbers.

    No token begins before a blank and ends behind it, unless more white space follows, so a text
    can be cut there. The dictionary keeps the ids of known words (with the blank before them).
    ``vocabulary`` is the tokenizer's JSON, whose merges must be in the order of their ids.
    """

    def __init__(self, vocabulary: str):
        model, added = (json.loads(vocabulary)[k] for k in ("model", "added_tokens"))
        special = {x["id"] for x in added}
        # The vocabulary writes bytes as characters: visible ones as themselves, others from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = (b for b in range(256) if b not in visible)
        letters = {b: b for b in visible} | {256 + i: b for i, b in enumerate(hidden)}
        ranks = {bytes(letters[ord(c)] for c in word): i for word, i in model["vocab"].items() if i not in special}
        merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's merges are not in the order of their ids")
        # Tokens that a text may spell out; they are found before the text is cut into words.
        self.added = {x["content"]: struct.pack("<I", x["id"]) for x in added}
        space = lambda taken: r"\s*" if taken else ""
        longest_first = sorted(added, key=lambda x: -len(x["content"]))
        spelled = [space(x["lstrip"]) + re.escape(x["content"]) + space(x["rstrip"]) for x in longest_first]
        self.spelled = re.compile("|".join(spelled) or "(?!)")
        self.bpe = tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        core = word.rstrip(".,")
        if core == word and word.isalpha():
            ids = self.bpe._encode_single_piece(" " + word)
            self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        elif len(word) - len(core) == 1 and core.isalpha():
            self[word] = found = self[core] + self.plain(word[-1])
        else:
            self[word] = found = self.plain(" " + word)
        return found

    def plain(self, text: str) -> bytes:
        ids = self.bpe.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        found, at = b"", 0
        for token in self.spelled.finditer(text):
            found += self.words(text[at:token.start()]) + (self.added.get(token[0]) or self.added[token[0].strip()])
            at = token.end()
        return found + self.words(text[at:])

    def words(self, text: str) -> bytes:
        if text[:1] == " " or LOOSE_BLANK.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


def tokenised_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length`` and ``ids`` (binary, 32-bit little-endian).

    Each document is its tokens and then ``end_id``; a null text is empty. ``vocabulary`` is the
    JSON of a byte-level BPE tokenizer.
    """
    limit_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def work(batches):
        encoder = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for i, ids in enumerate(encoder.ids(x.as_py() or "") + end for x in part.column(1)):
                    first = (len(ids) // 4 - 1) % capacity + 1
                    cuts = [0, *range(first, len(ids) // 4 + 1, capacity)]
                    rows += [(i, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                own, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(own)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"])

    docs = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return docs.mapInArrow(work, docs.select(id_col).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary"))


def _complement(gap: int, left: np.ndarray, most_parts: int) -> tuple[int, ...] | None:
    """Up to ``most_parts`` (at most three) available lengths that add up to ``gap``, large ones first."""
    if not most_parts:
        return None
    if left[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        a = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fit = (left[a] > 0) & (left[total - a] > (a == total - a))
        return (int(a[fit.argmax()]), int(total - a[fit.argmax()])) if fit.any() else None

    if most_parts < 2 or (found := pair(gap, gap)):
        return found if most_parts > 1 else None
    if most_parts < 3:
        return None
    for a in np.flatnonzero(left[:gap - 1])[::-1].tolist():
        if 3 * a < gap:
            break
        left[a] -= 1
        found = pair(gap - a, a)
        left[a] += 1
        if found:
            return (a, *found)
    return None


def _plan(counts: dict[int, int], capacity: int, most_parts: int) -> list[tuple[tuple[int, ...], int]]:
    """One plan: exact combinations with up to ``most_parts`` complements first, then best fit."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, rest = [((capacity,), int(left[capacity]))] if left[capacity] else [], []
    left[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            found = _complement(capacity - length, left, most_parts)
            left[length] += 1
            if not found:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            parts = (length, *found)
            times = min(int(left[x]) // n for x, n in Counter(parts).items())
            for x in parts:
                left[x] -= times
            plan.append((parts, times))

    # Best fit for the rest: the fullest open sequence with room takes the next largest piece.
    opened: dict[int, Counter] = {}
    for length, n in rest:
        while n:
            gap = min((g for g in opened if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, n)
                parts, times = (length,) * each, n // each
            else:
                parts, available = next(iter(opened[gap].items()))
                times, each = min(n, available), 1
                opened[gap][parts] -= times
                opened[gap] = +opened[gap]
                if not opened[gap]:
                    del opened[gap]
                parts = (*parts, length)
            n -= times * each
            opened.setdefault(capacity - sum(parts), Counter())[parts] += times
    return plan + [item for group in opened.values() for item in group.items()]


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``counts`` pieces of each length: (lengths in a sequence, number of such sequences).

    With few pieces, combinations of many parts can use up the small ones too early, so plans with
    fewer parts are tried as well and the one with the fewest sequences is taken.
    """
    return min((_plan(counts, capacity, parts) for parts in (3, 2, 1, 0)), key=lambda plan: sum(n for _, n in plan))


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of each length go, by rank."""
    rows, used, sequence = [], Counter(), 0
    for parts, times in plan:
        offset = 0
        for length in parts:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, capacity: int = 1024, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Columns of these names are replaced. Pieces of one length are interchangeable; they are numbered
    by ``order`` within groups by hash, so no task holds all pieces of a frequent length. ``pieces``
    is read several times and should be a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group, rank = free_name(pieces, "_group"), free_name(pieces, "_rank")
    spread = SPREAD + pieces.count() // PIECES_PER_GROUP
    grouped = pieces.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int"))
    sizes = grouped.groupBy("length", group).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    # One number for each length and group, whatever a group holds.
    sizes = sizes.select("length", group, "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(rank)).toPandas()
    places = _places(packing_plan(sizes.groupby("length")["n"].sum().to_dict(), capacity))
    starts = np.zeros((capacity + 1, spread), np.int64)
    starts[sizes["length"], sizes[group]] = sizes[rank]
    key, carried = places[:, 0] << 48 | places[:, 1], pieces.columns

    def work(batches):
        for batch in batches:
            length, own, number = (batch.column(c).to_numpy() for c in ("length", group, rank))
            number = starts[length, own] + number - 1
            row = places[np.searchsorted(key, length << 48 | number, "right") - 1] if len(length) else places[:0]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                [*carried, "sequence_id", "offset"])

    numbered = grouped.withColumn(rank, F.row_number().over(Window.partitionBy("length", group).orderBy(*order)).cast("long"))
    return numbered.mapInArrow(work, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its token ids, their checksum and its place.

    The columns are those of :func:`tokenised_pieces`, ``ids_crc32``, ``sequence_id`` and ``offset``: the ``ids``
    of a sequence's pieces, joined by ``offset``, are its tokens. Rows that share a ``doc_id`` are packed as
    documents of their own.
    """
    pieces = tokenised_pieces(docs, vocabulary, end_id, capacity).withColumn("ids_crc32", F.crc32("ids"))
    return place_pieces(staged(pieces, "pieces"), capacity, ("doc_id", "piece", "ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: the place of each piece and the checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary()).drop("ids")
