"""Find licence notices in texts by comparing word bigrams with templates.

Every clause, sentence and paragraph of a text, also where it runs over several lines or
comment marks, is put in lower case and cut into words. A template fits if the Dice
coefficient of both sets of word bigrams, twice the common ones over the sum of both
sizes, reaches a threshold. No set can
reach it against a template that is much smaller or larger, so sizes alone rule out most
templates. Texts without any of the words that a fitting passage can't lack are left
out before that. The best template that fits is reported.

Close relatives and other versions of a licence differ from it in a word or two, so a notice must also have
the same ``TELLING`` words as its template. The BSD licences share their opening; whether the rest of the text forbids
endorsement decides between them.

Null and empty texts, and passages of a single word, have no notices. Repeated passages and
rows are each reported. Of equally good templates the first by name wins. Very long texts are
scanned whole. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.storage import table

THRESHOLD = 0.8


def gnu(name: str, version: str) -> list[str]:
    """Usual wordings for one of the GNU licences. All have both subjects, so that only name and version decide."""
    return [f"This work is licensed under the {name}, version {version}."] + [
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version."
        for subject in ("program", "library")
    ]


def creative_commons(terms: str, name: str) -> list[str]:
    """Usual wordings for one of the Creative Commons licences, version 4.0."""
    return [f"Licensed under CC {terms} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


#: What the opening that all BSD licences share is called until the rest of the text decides.
BSD = "BSD"

#: Versions and terms that tell relatives apart.
TELLING = [
    "1", "2", "3", "4", "5", "affero", "lesser", "nc", "nd", "sa", "alike", "commercial", "derivative", "derivatives",
    "noderivatives", "noderivs", "noncommercial", "sharealike",
]

#: Usual wording of notices, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": gnu("GNU Affero General Public License", "3"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    BSD: [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Licensed under the Simplified BSD License."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "GPL-2.0": gnu("GNU General Public License", "2"),
    "GPL-3.0": gnu("GNU General Public License", "3"),
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": gnu("GNU Library General Public License", "2"),
    "LGPL-2.1": gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu("GNU Lesser General Public License", "3"),
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}

#: Characters between words; letters outside ASCII belong to words.
NO_WORD = r"[\x00-/:-@\[-`{-\x7f]"
WORD = r"[^\x00-/:-@\[-`{-\x7f]"


def words_of(text: Column) -> Column:
    """The words of a text, in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), NO_WORD + "+", " ")), " ")


def telling(words: Column) -> Column:
    """Which of the ``TELLING`` words are among ``words``."""
    return F.array_intersect(F.array(*map(F.lit, TELLING)), words)


def bigrams(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b)
    ))


def passages(text: Column) -> Column:
    """Clauses within a line, then clauses over several lines, sentences of several clauses and paragraphs of several sentences.

    The longer ones come without line breaks and without the comment marks that lines start with.
    """
    pieces = F.split(text, r"\n|(?<=[.!?:;])\s+")
    # A line without any word, such as a lone comment mark, ends a paragraph too.
    blocks = F.split(text, rf"\n{NO_WORD}*\n")
    paragraphs = F.transform(blocks, lambda p: F.regexp_replace(p, r"(^|\n)[\s#*/;%>!-]+", "$1"))
    cut = lambda parts, at: F.flatten(F.transform(parts, lambda p: F.split(p, at)))
    sentences = cut(paragraphs, r"(?<=[.!?])\s+")
    clauses = cut(sentences, r"(?<=[:;])\s+")
    longer = F.concat(
        F.filter(clauses, lambda p: p.rlike(rf"\n{NO_WORD}*{WORD}")),
        F.filter(sentences, lambda p: p.rlike(rf"[:;]\s{NO_WORD}*{WORD}")),
        F.filter(paragraphs, lambda p: p.rlike(rf"[.!?]\s{NO_WORD}*{WORD}")),
    )
    return F.concat(pieces, F.transform(longer, lambda p: F.regexp_replace(p, r"\s*\n", " ")))


def required_words(templates: list[str], threshold: float) -> list[str]:
    """Words of which every passage that fits a template has at least one."""
    chosen: list[str] = []
    for text in sorted(templates, key=len):
        words = re.findall(WORD + "+", text.lower())
        pairs = set(zip(words, words[1:]))
        spare = len(pairs) * (1 - threshold / (2 - threshold))  # pairs that a fitting passage may lack
        own: set[str] = set()
        # Most texts have the shortest words, so digits go before them.
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w) if len(w) > 2 else 0, w)):
            if sum(bool(own & set(p)) for p in pairs) > spare:
                break
            own.add(word)
        chosen += sorted(own - set(chosen))
    return chosen


def notices(docs: DataFrame, threshold: float = THRESHOLD, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row for each notice: ``doc_id``, ``license``, ``dice``, ``passage`` (its place) and ``notice`` (its text)."""
    known = docs.sparkSession.createDataFrame(
        [(name, text) for name, texts in templates.items() for text in texts], "license string, text string"
    )
    known = known.select("license", words_of(F.col("text")).alias("words"))
    known = known.select("license", bigrams(F.col("words")).alias("pairs"), telling(F.col("words")).alias("telling")).collect()  # the few templates above
    sizes = [len(t["pairs"]) for t in known]
    # Twice the smaller set over both bounds the coefficient, so sizes may differ by this factor.
    factor = (2 - threshold) / threshold
    listed = F.array(*[
        F.struct(F.lit(t["license"]).alias("license"), F.lit(len(t["pairs"])).alias("n"),
                 F.array(*map(F.lit, t["pairs"])).alias("pairs"),
                 F.array(*map(F.lit, t["telling"])).cast("array<string>").alias("telling"))
        for t in sorted(known, key=lambda t: t["license"])
    ])
    words = required_words([text for texts in templates.values() for text in texts], threshold)
    may_fit = lambda text: reduce(lambda a, b: a | b, [F.contains(text, F.lit(w)) for w in words])
    # Older licences with the same opening ask for an acknowledgement as well; they have no template.
    which = F.when(~F.contains(F.lower("text"), F.lit("endorse")), "BSD-2-Clause").when(
        ~F.col("text").rlike(r"(?i)product\W+includes\W+software"), "BSD-3-Clause")
    found = (
        docs.filter(may_fit(F.lower("text")))
        .select("doc_id", "text", which.alias("bsd"))
        .select("doc_id", "bsd", F.posexplode(passages(F.col("text"))).alias("passage", "notice"))
        .filter(may_fit(F.lower("notice")))
        .select("doc_id", "bsd", "passage", "notice", words_of(F.col("notice")).alias("words"))
        .filter(F.size("words") - 1 >= min(sizes) / factor)
        .select("doc_id", "bsd", "passage", "notice", bigrams(F.col("words")).alias("pairs"), telling(F.col("words")).alias("telling"))
        .filter(F.size("pairs").between(min(sizes) / factor, max(sizes) * factor))
    )
    n = F.size("pairs")
    near = F.filter(listed, lambda t: (t["n"] <= n * factor) & (n <= t["n"] * factor) & (t["telling"] == F.col("telling")))
    rated = F.transform(near, lambda t: F.struct(
        (2.0 * F.size(F.array_intersect(t["pairs"], F.col("pairs"))) / (t["n"] + n)).alias("dice"), t["license"].alias("license")
    ))
    best = F.reduce(rated, F.struct(F.lit(0.0).alias("dice"), F.lit("").alias("license")),
                    lambda a, b: F.when(b["dice"] > a["dice"], b).otherwise(a))
    fitting = F.filter(F.array(best), lambda t: t["dice"] >= threshold)
    named = F.when(F.col("license") == BSD, F.col("bsd")).otherwise(F.col("license")).alias("license")
    rows = found.select("doc_id", "bsd", "passage", "notice", F.inline(fitting))
    return rows.select("doc_id", named, "dice", "passage", "notice").filter(F.col("license").isNotNull())


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return notices(table(spark, root, "documents").select("doc_id", "text"))
