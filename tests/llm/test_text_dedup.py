"""Passage, line and near-duplicate removal against brute-force versions."""

import random
import re

import pytest
import xxhash
from made_up_corpus import made_up_corpus

from hierloom.llm.line_dedup import remove_repeated_lines
from hierloom.llm.simhash_dedup import keep_one_of_each_group, simhash_groups
from hierloom.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def corpus():
    return made_up_corpus()


def without_passages(rows, window):
    first, out = {}, {}
    words = {i: WORD.findall(text or "") for i, text in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    for i, own in words.items():
        keep = [True] * len(own)
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                keep[at:at + window] = [False] * window
        left = [w for w, k in zip(own, keep) if k]
        out[i] = len(own), len(own) - len(left), " ".join(left)
    return out


def test_passages_match_brute_force(spark, corpus):
    for window in (50, 7):
        found = remove_repeated_passages(spark.createDataFrame(corpus, SCHEMA), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == without_passages(corpus, window)


def test_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text, 0), (1, text, 1), (2, text, 2), (None, text, 3), (None, None, 4)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect()) == [(0, 0, 0), (0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 60, 60)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def without_lines(rows, min_words):
    lines = {i: [(k, x, len(WORD.findall(x))) for k, x in enumerate(text.split("\n")) if WORD.search(x)] for i, text in rows if text is not None}
    first, gone = {}, {i: set() for i, _ in rows}
    for i in sorted(lines):
        for a in range(len(lines[i])):
            words = 0
            for b in range(a, min(a + 3 * min_words, len(lines[i]))):
                words += lines[i][b][2]
                if words >= min_words:
                    run = tuple(x[1] for x in lines[i][a:b + 1])
                    if first.setdefault(run, (i, a)) < (i, a):
                        gone[i] |= set(range(lines[i][a][0], lines[i][b][0] + 1))
    return {i: text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[i]) for i, text in rows}


def test_lines_match_brute_force(spark, corpus):
    short = [(i, text) for i, text in corpus if len(text or "") < 20_000]
    for min_words in (10, 3, 1):
        found = remove_repeated_lines(spark.createDataFrame(short, SCHEMA), min_words).collect()
        assert {r.doc_id: r.text for r in found} == without_lines(short, min_words)


def test_runs_of_few_different_lines(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice(["a", "b b", "c", "", "d d d"]) for _ in range(rng.randint(0, 14)))) for i in range(25)]
    rows += [(25, rows[4][1]), (26, "\n".join(["a"] * 21)), (27, rows[9][1] + "\nb b\n" + rows[7][1])]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), 6).collect()
    assert {r.doc_id: r.text for r in found} == without_lines(rows, 6)


def test_short_repeated_lines_go(spark):
    rows = [(1, "Share this\nfirst text\nHome"), (2, "Home\nsecond text\nShare this\n\nHome"), (3, "Home")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {1: (rows[0][1], 0), 2: ("second text\n", 3), 3: ("", 1)}


def test_lines_keep_columns_with_clashing_names(spark):
    rows = [(1, "a b\nc d", "x", 5), (2, "e f\na b", "y", 6)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _line_key string, _line_gone int"))
    assert sorted(map(tuple, found.collect())) == [(1, "a b\nc d", "x", 5, 0), (2, "e f", "y", 6, 1)]


def test_lines_keep_other_columns(spark):
    line = "a line of text that is long enough to count here"
    rows = [(1, line, 5), (2, f"{line}\nown", None), (None, line, 7), (3, None, 8)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines_removed int"))
    assert found.columns == ["doc_id", "text", "lines_removed", "lines_removed_"]
    assert {(r.doc_id, r.text, r.lines_removed_) for r in found.collect()} == {(1, line, 0), (2, "own", 1), (None, line, 0), (3, None, 0)}
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_simhash_groups_match_brute_force(spark, corpus):
    prints, group = {}, {}
    for i, text in corpus:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[a:a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in hashes) > len(hashes))
    for i in sorted(prints):
        group[i] = i
        near = {group[j] for j in list(group) if (prints[i] ^ prints[j]).bit_count() <= 4}
        group |= {j: min(near) for j, g in group.items() if g in near}
    docs = spark.createDataFrame(corpus, SCHEMA)
    found = simhash_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == sorted(set(group.values()))


def test_simhash_links_every_distance_up_to_four():
    import numpy as np

    from hierloom.llm.simhash_dedup import _spanning_links

    base = np.uint64(0x0123456789ABCDEF)
    near = np.array([base, base ^ np.uint64(0xF), base ^ np.uint64(0xFF), base ^ np.uint64(0xFFFFF)], np.uint64)
    assert sorted(map(sorted, _spanning_links(near, np.arange(4), 4))) == [[0, 1], [1, 2]]
