"""Learned operators on held-out rows, packing round trips, mixing shares and record derivation."""

import os
import random
import time
import zlib

import numpy as np
import pytest
import zstandard
from made_up_corpus import made_up_corpus
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hierloom.llm import embedding_dedup, language_id, license_scan, mixing, packing, quality_rules, warc_derivatives

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def corpus():
    return made_up_corpus()


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    vectors = [*base, *(base[:20] + 0.05 * rng.standard_normal((20, 16))), base[0], base[0]]
    rows = [(i, x.tolist(), i % 20 % 3) for i, x in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [None] * 16, 1), (104, base[0].tolist(), None), (105, [], 1)]
    want = {i: {i} for i, *_ in rows}
    for i, x, a in rows[:62]:
        for j, y, b in rows[:62]:
            if a == b and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                want[i].add(j)
    found = embedding_dedup.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(x) - 1, min(x), min(x) == i) for i, x in want.items()}


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "lo", "ren", "tu"], "bb": ["chi", "sz", "wor", "ek"], "cc": ["ña", "que", "os", "ié"]}
    rng = random.Random(2)
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices([*syllables], k=300))]
    rows += [(900, None, "aa"), (901, "12 ½ -", "bb"), (902, "", None), (903, text("aa").upper(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held", language_id.held_out("doc_id"))
    found = language_id.predict_language(docs, language_id.learn_dictionaries(docs.where("NOT held AND doc_id < 900")))
    found = {r.doc_id: r for r in found.collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:300] if found[i].held]) > 0.98
    assert [found[i].lang_pred for i in range(900, 904)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.predict_language(docs, {}).collect()} == {"und"}


def test_quality_rules_on_held_out_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(rng.randint(30, 90)))
    bad = lambda: rng.choice([lambda x: x.upper(), lambda x: x.replace(" ", "### ")])(good())
    rows = [(i, bad() if i % 4 == 0 else good()) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    rules = quality_rules.learn_from_labels(docs, labels)
    kept = {r.doc_id: r.q.kept for r in quality_rules.judge_quality(docs, rules, "q").collect()}
    assert np.mean([kept[i] == (i % 4 > 0) for i in range(300, 600)]) > 0.97 and not kept[900] and not kept[901]
    assert quality_rules.learn_from_labels(docs, labels.limit(0)) == []
    assert quality_rules.keep_good_documents(docs.withColumn("_quality", F.lit(1)), labels).columns == ["doc_id", "text", "_quality"]


def test_text_counts():
    text = "a a a a a a a a a\n\nÉb # c\nÉb # c".encode()
    counts = quality_rules.count_chunk(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert [int(counts[c][0]) for c in quality_rules.COUNTS[:5]] == [15, 17, 2, 1, 9]


@pytest.fixture(scope="module")
def vocabulary():
    return packing.read_vocabulary(os.environ["TOKENIZER_DIR"])


def test_token_ids_match_the_tokenizer(vocabulary):
    rng, tokenizer, encoder = random.Random(1), Tokenizer.from_str(vocabulary), packing.Encoder(vocabulary)
    texts = ["<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|> ", "", " ", "a  b", " a ", "don't 's", "x <|endoftext|> y", "\n a\n\n b", *("".join(rng.choices(" \n\t.,ab1'é日 s!½", k=20)) for _ in range(2000))]
    assert [np.frombuffer(encoder.ids(x), "<u4").tolist() for x in texts] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_packed_pieces_give_back_the_documents(spark, corpus, vocabulary):
    docs = spark.createDataFrame(corpus, SCHEMA)
    pieces = packing.tokenised_pieces(docs, vocabulary, 2, 128).cache()
    whole = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, b"")) // 4 and r.length == len(r.ids) // 4
        whole[r.doc_id] += r.ids
    encoder = packing.Encoder(vocabulary)
    assert whole == {i: encoder.ids(text or "") + np.array([2], "<u4").tobytes() for i, text in corpus}
    ends = {}
    for r in packing.place_pieces(pieces, 128).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128 and len(ends) <= 1.02 * sum(map(len, whole.values())) / 4 / 128 + 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packed_sequences_hold_their_tokens(spark, corpus, vocabulary):
    encoder, texts = packing.Encoder(vocabulary), {}
    for r in packing.pack_documents(spark.createDataFrame(corpus, SCHEMA), vocabulary).orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
    assert texts == {i: encoder.ids(text or "") + np.array([2], "<u4").tobytes() for i, text in corpus}


def test_mix_reaches_target_shares(spark):
    rows = [(i, None if i % 10 == 0 else "big" if i % 10 < 7 else "small", i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copy long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs, weights))
    assert mixed.columns == ["doc_id", "source", "copy", "copy_", "rate"]
    shares = {r.source: r["count"] / 20_000 for r in mixed.groupBy("source").count().collect()}
    assert shares == pytest.approx({"big": 0.25, "small": 0.5, None: 0.25}, abs=0.02)
    times = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert np.var(times + [0] * (6_000 - len(times))) == pytest.approx(10_000 / 6_000, rel=0.1)
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0


def test_copies_are_poisson_distributed_at_any_rate(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "high").otherwise("low").alias("source"), F.lit(1).alias("_mix"))
    rates = spark.createDataFrame([("high", 75.0), ("low", 2.5)], "source string, rate double")
    mixed = mixing.mix_sources(docs, rates)
    assert mixed.columns == ["doc_id", "source", "_mix", "copy", "rate"]
    for source, rate in (("high", 75.0), ("low", 2.5)):
        times = [r["count"] for r in mixed.where(F.col("source") == source).groupBy("doc_id").count().collect()]
        times += [0] * (2000 - len(times))
        assert np.mean(times) == pytest.approx(rate, rel=0.05) and np.var(times) == pytest.approx(rate, rel=0.15)


def test_license_notices_are_found(spark, corpus):
    rows = [(1000 + i, f"some words before\n{notices[0]}") for i, notices in enumerate(license_scan.NOTICES.values())]
    rows += [(2000, "The license of the driver was released."), (2001, None), (2002, "")]
    docs = spark.createDataFrame(corpus + rows, SCHEMA)
    found = {r.doc_id: r.licenses for r in license_scan.scan_licenses(docs, license_scan.train(docs)).collect()}
    assert {i: x for i, x in found.items() if x} == {1000 + i: [family] for i, family in enumerate(license_scan.NOTICES)}
    assert len(found) == len(corpus) + len(rows)


def test_licenses_in_other_phrasings_and_wrapped_lines(spark, corpus):
    # Made-up documents around common ways to name a licence, none of them a training sentence.
    cases = [
        ("Licensed under the MIT License.", ["MIT"]), ("MIT License", ["MIT"]), ("Distributed under the terms of the MIT licence", ["MIT"]),
        ("Licensed under CC BY-SA 3.0", ["CC-BY-SA"]), ("Licensed under CC BY 3.0", ["CC-BY"]), ("Text is available under CC BY-NC-SA 2.5", ["CC-BY-NC-SA"]),
        ("Apache License 2.0", ["Apache-2.0"]), ("See http://www.apache.org/licenses/LICENSE-2.0", ["Apache-2.0"]),
        ("# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation", ["GPL"]),
        ("// This file is covered by the GNU Lesser General\n// Public License, version 3", ["LGPL"]),
        ("Redistribution and use in source and binary\nforms, with or without\nmodification, are permitted", ["BSD"]),
        ("To the extent possible the author chose CC0 1.0", ["CC0"]), ("The ISC licence applies", ["ISC"]), ("Published under the Unlicense", ["Unlicense"]),
        ("Eclipse Public License - v 2.0", ["EPL"]), ("Dual licensed under the Apache License, Version 2.0 or the MIT license", ["Apache-2.0", "MIT"]),
        ("Er kam mit dem Zug", []), ("Sent with a cc by mail", []), ("Released by MIT in spring", []),
    ]
    rows = [(1000 + i, f"some words before\n{text}") for i, (text, _) in enumerate(cases)]
    docs = spark.createDataFrame(corpus + rows, SCHEMA)
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs, license_scan.train(docs)).collect()}
    assert {text: found[1000 + i].licenses for i, (text, _) in enumerate(cases)} == dict(cases)
    assert [x.line for x in found[1009].notices] == [1]


def test_classifier_decides_about_names(spark, corpus):
    # Made-up sentences: names that are no notice, and notices whose name is in no family.
    none = ["La voiture roule au GPL", "This file is not released under the MIT License.", "The program is not licensed under the Apache License 2.0"]
    unknown = ["Licensed under the Artistic License 2.0.", "Released under the zlib License.", "This font is distributed under the terms of the SIL Open Font License"]
    docs = spark.createDataFrame(corpus + [(1000 + i, f"some words before\n{text}") for i, text in enumerate(none + unknown)], SCHEMA)
    # Trained without these sentences, of which a small corpus would hold too large a share.
    model = license_scan.train(spark.createDataFrame(corpus, SCHEMA))
    found = {r.doc_id: (r.licenses, r.n_unknown) for r in license_scan.scan_licenses(docs, model).collect()}
    assert {text: found[1000 + i] for i, text in enumerate(none + unknown)} == {x: ([], 0) for x in none} | {x: ([], 1) for x in unknown}


def test_every_paragraph_counts_in_training(spark):
    # Made-up paragraphs, more of them than any fixed number of examples would take, and copies of one.
    docs = spark.range(10_000, 19_000).select(F.concat(F.lit("the song "), "id", F.lit("\nsame line")).alias("text"))
    examples = license_scan._with_terms(license_scan._examples(spark))
    terms = license_scan.CountVectorizer(binary=True, inputCol="terms", outputCol="features").fit(examples)
    counted = license_scan.ordinary_paragraphs(docs, terms).collect()
    assert sum(r.n for r in counted) == 9_001 and {r.held for r in counted} == {True, False} and len(counted) <= 4


def test_records_derived_from_a_response(spark):
    page = "<title>A &amp; B</title><script>no()</script><p>One<br>two <a href='/x'>link</a>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n"
    packer = zlib.compressobj(wbits=31)
    block = http + packer.compress(page) + packer.flush()
    fields = [("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/b/c"), ("WARC-Date", "2024-01-01T00:00:00Z")]
    rows = [(warc_derivatives.record("response", fields, block), 1), (warc_derivatives.record("request", fields, b""), 2), (None, 3), (b"junk", 4)]
    found = warc_derivatives.derived_records(spark.createDataFrame(rows, "record binary, problem int")).collect()
    assert len([r for r in found if r.problem]) == 2
    made = {r.warc_type: r for r in found if not r.problem}
    assert made.keys() == {"metadata", "conversion"}
    for r in made.values():
        _, head, content = warc_derivatives.split_headers(r.record)
        head = dict(head)
        assert head["WARC-Refers-To"] == "<urn:uuid:1>" and head["WARC-Target-URI"] == "http://a.example/b/c"
        content = content[:int(head["Content-Length"])]
        assert head["WARC-Block-Digest"] == warc_derivatives.sha1(content) == r.block_digest
        made[r.warc_type] = content.decode()
    assert made["conversion"] == "A & B\nOne\ntwo link"
    assert "outlink: http://a.example/x\r\n" in made["metadata"] and f"source-block-digest: {warc_derivatives.sha1(block)}\r\n" in made["metadata"]


def test_bodies_in_all_encodings():
    page = b"some text " * 50
    packed = lambda bits: (p := zlib.compressobj(wbits=bits)).compress(page) + p.flush()
    decoded = lambda encoding, body: warc_derivatives.decoded_body({"content-encoding": encoding}, body)
    assert decoded("gzip", packed(31) * 3 + b"\0\0") == page * 3
    assert decoded("deflate", packed(15)) == decoded("deflate", packed(-15)) == decoded("identity", page) == page
    assert decoded("zstd", zstandard.compress(page)) == decoded("zstd, gzip", zlib.compress(zstandard.compress(page))) == page
    with pytest.raises(ValueError, match="br"):
        decoded("br", page)


def test_unclosed_tags_take_no_time():
    for tag in ("<a ", "<p ", "<a href=", "<!-", "</p "):
        page, start = tag * (1_000_000 // len(tag)), time.perf_counter()
        warc_derivatives.links(page)
        warc_derivatives.plain_text(page)
        warc_derivatives.links(page + ">")
        warc_derivatives.plain_text(page + ">")
        assert time.perf_counter() - start < 5
    assert warc_derivatives.links("<a class=x href='/a>b'>1</a><A HREF=c>2</a><a name=z>3</a><a href=\"d&amp;e\">") == ["/a>b", "c", "d&e"]
