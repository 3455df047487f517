"""Suffix arrays and the removal of repeated bytes, against brute-force versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from made_up_corpus import made_up_corpus

from hierloom.llm.suffix_array import common_prefixes, packed_codes, suffix_array
from hierloom.llm.suffix_dedup import documents_without_repeated_bytes, remove_repeated_bytes

SCHEMA = "doc_id long, text string"


def without_repeats(rows, length):
    texts = [(i, (text or "").encode()) for i, text in rows]
    seen = Counter(text[at:at + length] for _, text in texts for at in range(len(text) - length + 1))
    out = []
    for i, text in texts:
        keep = np.ones(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                keep[at:at + length] = False
        spans = int(np.count_nonzero(np.diff(np.r_[True, keep].astype(int)) == -1))
        out.append((i, len(text), int(len(text) - keep.sum()), spans, np.frombuffer(text, np.uint8)[keep].tobytes()))
    return sorted(out, key=str)


def found(df):
    return sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in df.collect()), key=str)


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for letters, sizes in (("ab", 40), ("a", 700), ("abcdefgh", 300), ("ab", 1)):
        strings = ["".join(rng.choice(letters) for _ in range(rng.randint(1, sizes))) for _ in range(12)]
        strings += strings[:3]
        codes = np.frombuffer("\0".join([*strings, ""]).encode(), np.uint8)
        ends = np.flatnonzero(codes == 0)
        left = ends[np.searchsorted(ends, np.arange(len(codes)))] - np.arange(len(codes))
        keys = packed_codes(codes, left)
        order = suffix_array(keys, left)
        suffix = [(bytes(codes[i:i + left[i]]), i) for i in range(len(codes))]
        # Equal suffixes follow the order of the strings they end.
        assert order.tolist() == sorted(range(len(codes)), key=lambda i: (suffix[i][0] + b"\0", i))
        before, shared = common_prefixes(keys, left, order, 50)
        for a, b in zip(order[:-1], order[1:]):
            x, y = suffix[a][0], suffix[b][0]
            same = next((k for k in range(min(len(x), len(y))) if x[k] != y[k]), min(len(x), len(y)))
            assert before[b] == a and shared[b] == min(same, 50)


@pytest.mark.parametrize("length, part_bytes", [(200, 1 << 20), (200, 500), (20, 300), (7, 1 << 20)])
def test_repeated_bytes_match_brute_force(spark, length, part_bytes):
    rows = [(i, text) for i, text in made_up_corpus() if len(text or "") < 20_000]
    rows += [(900, "é" * 300), (901, "ab" * 400), (902, "x" * 5000), (903, "\0" * 90 + "q")]
    got = found(remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), length, part_bytes=part_bytes))
    assert got == without_repeats(rows, length)


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(100))
    rows = [(1, text, 0), (1, text, 1), (None, text + "tail", 2), (None, None, 3), (2, "short", 4), (3, "short", 5)]
    got = found(remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, n_bytes int")))
    assert got == without_repeats([r[:2] for r in rows], 200)
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_reports_digests(spark, tmp_path):
    rows = made_up_corpus()[:40]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = documents_without_repeated_bytes(spark, str(tmp_path)).collect()
    expected = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in without_repeats(rows, 200)]
    assert sorted(map(tuple, got)) == sorted(expected)
