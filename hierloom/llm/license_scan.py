"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over the words and word pairs of notices tells the licence families from each other,
from notices of unknown licences and from every other paragraph. It is trained on common notices, whole and
in part, on the same with invented names and on their denials, against the paragraphs of the whole corpus.
One paragraph in three is kept out of training; on these the probability that a notice needs is calibrated.

The family that the classifier sees counts if the passage also fits the family's template, which holds its
names in all common phrasings, also across wrapped lines. What looks like a notice and fits only the
general template is of the unknown class; a name in a passage that does not look like a notice is none.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.staging import read_table, staged

#: Short public notices by which texts name their licence, by family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
        "Apache License 2.0",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "BSD License",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 3.0 Unported",
        "https://creativecommons.org/licenses/by/4.0/",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 3.0 Unported",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 3.0 Unported",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "GNU General Public License",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "Released under the GPL.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "MIT License",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "CC-BY-NC-ND": [
        "Licensed under CC BY-NC-ND 4.0.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA": [
        "Licensed under CC BY-NC-SA 4.0.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC0": [
        "Released under CC0 1.0 Universal.",
        "Creative Commons Zero",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "EPL": [
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-3.0-only",
    ],
    "Unlicense": [
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ],
}

#: The class of paragraphs without a licence notice, which comes first.
OTHER = "other"

#: The class of notices whose licence is in no family, which comes last.
UNKNOWN = "unknown"

#: How texts name a licence, and how they say that it does not hold. Filled with names they make more examples.
PHRASES = ["Licensed under the {}", "Released under the {}.", "This file is distributed under the terms of the {}",
           "Published under the {}", "The {} applies", "available under {}", "See the {}", "covered by the {}", "{}"]
DENIALS = ["This file is not released under the {}.", "It is not licensed under the {}", "not distributed under the {}", "The {} does not apply",
           "no longer available under the {}", "never published under the {}", "is not covered by the {}",
           "They are not licensed under the {}", "was not licensed under the {}", "This is not released under the {}"]

#: Names that no licence has.
INVENTED = ["Lorem License 2.0", "Ipsum License", "Dolor Public License, version 1", "Amet license v3", "Sit-2.1 licence"]

#: Ordinary paragraphs that share words with notices.
LOOKALIKES = [
    "All rights reserved.", "The driver must carry a license.", "The public may use this work free of charge.",
    "A new version was released under another name.", "The terms of use are subject to change.", "Permission was not granted to the general public.",
]

#: Probability that a family needs at least; a passage may name two licences.
LEAST_SHARE = 0.05

#: What all ordinary paragraphs together weigh in training, in examples; in a small corpus each weighs one.
ORDINARY_WEIGHT = 2_700.0

#: Characters after a line in which a name that it begins must end.
CARRIED = 120


def _name_patterns() -> dict[str, str]:
    """By family, a regular expression for its names in any common phrasing and version.

    It reads the text that ``_words`` makes. Names that also mean something else need a word such as
    "licensed under" before them or "license" after them.
    """
    gap, own = r"[ \n-]+", r"licen[sc]e"
    before = rf"(?:{own}[ds]?|(?:released|distributed|available|published|provided|offered|shared){gap}under)(?:{gap}(?:identifier|under|is|the|terms|and|conditions|of|an?)){{0,7}}{gap}"
    short = lambda name: rf"{before}{name}|{name}{gap}(?:style{gap})?{own}d?"
    public = rf"general{gap}public{gap}{own}"
    nc, sa, nd = rf"(?:nc|non[ \n-]*commercial)", r"(?:sa|share[ \n-]*alike)", r"(?:nd|no[ \n-]*deriv(?:ative)?s?)"
    other = rf"(?!{gap}(?:{nc}|{sa}|{nd})(?![\p{{L}}\p{{N}}]))"
    commons = rf"(?:creative{gap}commons{gap}(?:{own}{gap})?(?:by|attribution)|creativecommons\.org{gap}licenses{gap}by|cc{gap}by)"
    plain = rf"creative{gap}commons{gap}(?:{own}{gap})?(?:by|attribution)|creativecommons\.org{gap}licenses{gap}by|{before}cc{gap}by|cc-by|cc{gap}by(?={gap}(?:v?[1-4]\.[05]|{own}))"
    clauses = rf"(?:[0-4]|two|three|four){gap}clause"
    return {
        "AGPL": rf"affero{gap}{public}|agpl(?:v?[0-9.]+)?",
        "Apache-2.0": rf"apache{gap}(?:software{gap})?{own}(?!{gap}(?:version{gap})?v?1)|apache\.org{gap}licenses|" + short(rf"apache{gap}(?:version{gap})?v?2(?:\.0)?"),
        "BSD": rf"bsd{gap}{clauses}|{clauses}{gap}bsd|redistribution{gap}and{gap}use{gap}in{gap}source{gap}and{gap}binary{gap}forms|" + short("bsd"),
        "CC-BY": rf"(?:{plain}){other}",
        "CC-BY-NC": rf"{commons}{gap}{nc}{other}",
        "CC-BY-NC-ND": rf"{commons}{gap}{nc}{gap}{nd}",
        "CC-BY-NC-SA": rf"{commons}{gap}{nc}{gap}{sa}",
        "CC-BY-ND": rf"{commons}{gap}{nd}",
        "CC-BY-SA": rf"{commons}{gap}{sa}",
        "CC0": rf"cc0|(?:cc|creative{gap}commons){gap}zero|creativecommons\.org{gap}publicdomain{gap}zero",
        "EPL": rf"eclipse{gap}public{gap}{own}|epl{gap}v?[12]\.0",
        "GPL": rf"(?<!(?:lesser|affero|library)[ \n]){public}|gnu{gap}(?:public{gap}{own}|gpl)|gpl(?:{gap})?v?[0-9.]+|" + short("gpl"),
        "ISC": rf"permission{gap}to{gap}use{gap}copy{gap}modify{gap}and{gap}(?:or{gap})?distribute{gap}this{gap}software|" + short("isc"),
        "LGPL": rf"(?:lesser|library){gap}{public}|lgpl(?:v?[0-9.]+)?",
        "MIT": rf"permission{gap}is{gap}hereby{gap}granted{gap}free{gap}of{gap}charge{gap}to{gap}any{gap}person{gap}obtaining|" + short("mit"),
        "MPL": rf"mozilla{gap}public{gap}{own}|mpl{gap}v?[12]\.[01]|" + short("mpl"),
        "Unlicense": rf"unlicen[sc]e|free{gap}and{gap}unencumbered{gap}software",
    }


#: By family, its names as whole words.
NAMES = {family: rf"(?<![\p{{L}}\p{{N}}])(?:{names})(?![\p{{L}}\p{{N}}])" for family, names in _name_patterns().items()}

#: Any of the names.
ANY_NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_name_patterns().values())})(?![\p{{L}}\p{{N}}])"


#: A passage that says so names a licence that does not hold. It differs from a notice by a word or two.
DENIED = (r"(?<!\p{L})(?:not|never|no longer)[ \n]+(?:\p{L}+[ \n]+)?"
          r"(?:licen[sc]ed|released|distributed|published|available|provided|offered|covered)(?!\p{L})")

#: What a notice of an unknown licence speaks of.
ANY_NOTICE = r"licen[sc]e|permission|public domain|terms of"


@dataclass(frozen=True)
class LicenseModel:
    """The terms of notices, the classifier and the probability from which a paragraph without a known name counts as a notice."""

    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    least: float


def _words(text: Column) -> Column:
    """``text`` in lower case, with only its line feeds and its words: letters, digits, inner points and dashes."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.\n-]+|[.-]+(?![\p{L}\p{N}])", " ")


def _with_terms(rows: DataFrame) -> DataFrame:
    """Add ``terms``, the words and word pairs of ``line``, which ``_words`` made."""
    rows = rows.withColumn("words", F.split(F.trim(F.regexp_replace("line", "[ \n]+", " ")), " "))
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows).withColumn("terms", F.concat("words", "pairs"))


def _may_name(text: Column) -> Column:
    """Whether ``text`` holds a part that every name has, which is much cheaper to tell than a name."""
    holds = lambda parts: reduce(Column.__or__, (F.contains(text, F.lit(x)) for x in parts))
    return holds(["licen", "commons", "gpl", "epl", "mpl", "cc", "clause", "apache", "redistribution", "permission", "unencumbered"]) | (
        F.contains(text, F.lit("under")) & holds(["mit", "bsd", "isc"]))


def _passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, at, line, named): each licence name that begins in a line, with up to eight words before it, or else the line."""
    follow = lambda lines, i: F.substring(F.array_join(F.slice(lines, i + 2, 3), " "), 1, CARRIED)
    # The outer transform splits a text once, not once for each of its lines.
    carried = F.transform(F.array(F.split(text_col, "\n")), lambda lines: F.transform(lines, lambda line, i: F.concat(line, F.lit("\n"), follow(lines, i))))
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(carried[0]).alias("at", "both")).where("trim(substring_index(both, '\n', 1)) <> ''")
    lines = lines.select("id", "at", _words(F.col("both")).alias("both"))
    begun = F.regexp_extract_all("both", F.lit(rf"((?:[^ \n]+ ){{0,8}}(?={ANY_NAME})(?=.*\n){ANY_NAME})"), F.lit(1))
    begun = F.when(F.col("both").rlike(ANY_NAME), begun)
    named = F.when(_may_name(F.col("both")), begun)
    own = F.array(F.struct(F.substring_index("both", "\n", 1).alias("line"), F.lit(False).alias("named")))
    parts = lambda x: F.when(F.size(x) > 0, F.transform(x, lambda y: F.struct(y.alias("line"), F.lit(True).alias("named")))).otherwise(own)
    return lines.select("id", "at", F.inline(F.transform(F.array(named), parts)[0]))


def _examples(spark: SparkSession) -> DataFrame:
    """(label, line) of the notices, their lookalikes and denials; labels count the classes from ``OTHER`` on."""
    families = (OTHER, *sorted(NOTICES), UNKNOWN)
    # Each notice counts whole, as the scan cuts it, and as the bare name; each as much as several ordinary paragraphs.
    notices = [(i, text) for i, family in enumerate(families) for text in NOTICES.get(family, ())]
    names = [(i, name) for i, name in notices if len(name.split()) < 6 and "under" not in name and ":" not in name]
    notices += [(i, phrase.format(name)) for i, name in names for phrase in PHRASES]
    notices += [(len(families) - 1, phrase.format(name)) for name in INVENTED for phrase in PHRASES]
    notices += [(0, text) for text in LOOKALIKES + [phrase.format(name) for _, name in names for phrase in DENIALS]]
    rows = spark.range(0, 1, 1, 1).select(F.inline(F.array(*(F.struct(F.lit(float(i)).alias("label"), F.lit(text).alias("line")) for i, text in notices))))
    # The bare name in a denial is no example of anything.
    bare = F.when(F.col("label") > 0, F.regexp_extract_all("line", F.lit(f"({ANY_NAME})"), F.lit(1))).otherwise(F.array().cast("array<string>"))
    forms = F.array_union(F.array("line"), bare)
    known = rows.withColumn("line", _words(F.col("line"))).select("label", F.explode(forms).alias("line"))
    return known.unionByName(_passages(rows, "label", "line").select(F.col("id").alias("label"), "line"))


def ordinary_paragraphs(docs: DataFrame, terms: CountVectorizerModel, text_col: str = "text") -> DataFrame:
    """All distinct paragraphs that name no licence, by the terms they share with notices: ``features``, ``held``, ``n``.

    The classifier sees nothing else of a paragraph, so those with the same terms are one row that counts
    ``n`` of them. One paragraph in three is ``held`` out of training.
    """
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("line")).where("trim(line) <> ''")
    # Filters stay above the one-row generator, so the words of a line are made once, not for each part of a condition.
    lines = lines.select(F.inline(F.array(F.struct(F.xxhash64("line").alias("paragraph"), _words(F.col("line")).alias("line")))))
    lines = terms.transform(_with_terms(lines.where(~(_may_name(F.col("line")) & F.col("line").rlike(ANY_NAME)))))
    return lines.groupBy("features", (F.pmod("paragraph", F.lit(3)) == 0).alias("held")).agg(F.count_distinct("paragraph").alias("n"))


def train(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Train on the notices and on all paragraphs of the corpus that name no licence.

    One paragraph in three serves calibration instead: a notice counts as certain where it is likelier than
    not, and likelier than for 99 in 100 of these.
    """
    examples = _with_terms(_examples(docs.sparkSession)).select("label", "terms").cache()
    # Invented names are no terms, so that a notice of an unknown licence is known by the words around its name.
    terms = CountVectorizer(binary=True, inputCol="terms", outputCol="features").fit(examples.where(F.col("label") <= len(NOTICES)))
    ordinary = staged(ordinary_paragraphs(docs, terms, text_col), "license-paragraphs")
    total = ordinary.where("NOT held").agg(F.sum("n")).first()[0] or 0
    share = min(1.0, ORDINARY_WEIGHT / max(total, 1))
    seen = ordinary.where("NOT held").select(F.lit(0.0).alias("label"), (F.col("n") * share).alias("weight"), "features")
    seen = seen.unionByName(terms.transform(examples).select("label", F.lit(3.0).alias("weight"), "features"))
    model = LogisticRegression(maxIter=30, regParam=1e-4, weightCol="weight", family="multinomial").fit(seen)
    examples.unpersist()
    least = model.transform(ordinary.where("held")).agg(F.percentile(_chance(), F.lit(0.99), F.col("n"))).first()[0]
    return LicenseModel(terms, model, max(0.5, least or 0.0))


def _chance() -> Column:
    """The probability that a judged row is a notice of any licence."""
    return 1 - vector_to_array("probability")[0]


def scan_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``licenses`` (families, sorted), ``notices`` and ``n_unknown``.

    ``notices`` tells line, family and probability of each notice found; a name that is wrapped
    belongs to the line where it begins. ``n_unknown`` counts paragraphs that look like a notice to
    the classifier but name no known licence. Texts that are null, empty or free of notices get empty
    lists. Rows that share an id get what all of them hold. Other columns are ignored.
    """
    # Few passages hold a name, and only these are compared with each family.
    judged = model.classifier.transform(model.terms.transform(_with_terms(_passages(docs, id_col, text_col)))).withColumn("chance", _chance())
    judged = judged.withColumn("sure", vector_to_array("probability"))
    seen = lambda i: F.col("sure")[i] >= F.greatest(F.col("sure")[0], F.lit(LEAST_SHARE))
    families = F.when(F.col("named"), F.array_compact(F.array(*(
        F.when(seen(i) & F.col("line").rlike(NAMES[family]), F.lit(family)) for i, family in enumerate(sorted(NOTICES), 1)))))
    judged = judged.where((F.col("chance") >= 0.5) & ~F.col("line").rlike(DENIED))
    found = judged.where(F.col("named") | ((F.col("chance") >= model.least) & F.col("line").rlike(ANY_NOTICE))).select("id", "at", "chance", F.explode_outer(families).alias("family"))
    found = found.groupBy("id", "at", "family").agg(F.max("chance").alias("probability"))
    notice = F.when(F.col("family").isNotNull(), F.struct(F.col("at").alias("line"), "family", "probability"))
    found = found.groupBy("id").agg(F.array_sort(F.collect_set("family")).alias("licenses"), F.array_sort(F.collect_list(notice)).alias("notices"),
                                    F.count_if(F.col("family").isNull()).alias("n_unknown"))
    out = docs.select(F.col(id_col)).join(found, docs[id_col].eqNullSafe(found["id"]), "left")
    return out.select(id_col, *(F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("licenses", "notices")),
                      F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, train(docs))
