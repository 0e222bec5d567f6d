"""Licence notices that run over several lines. Texts around the real licence wording are made up."""

import random
import re
import textwrap

import pytest

from envmart.llm import licenses


def test_wrapped_notices_are_found_once(spark):
    mit = licenses.TEMPLATES["MIT"]
    source = f"MIT License\n\nCopyright (c) 2020 Taneri Mo\n\n{mit[2]}\n\n{mit[3]}"
    lines = [line for p in source.split("\n") for line in textwrap.wrap(p, 74) or [""]]
    texts = [
        "Taneri mo lu so ri. Rimo ne lu taso neri luso tamo. Licensed under the Apache\nLicense, Version 2.0. So lu rimo ta ne.",
        "\n".join(f"# {line}".rstrip() for line in lines) + "\n\nimport taneri",
        "\r\n".join(f"; {line}".rstrip() for line in lines),
        "Licensed under the Apache\nLicense, Version 2.0.",
        "Released under the MIT License.\nTaneri mo lu so ri ne.",
    ]
    found = licenses.notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    by_doc = [sorted(r.license for r in found if r.doc_id == k) for k in range(len(texts))]
    assert by_doc == [["Apache-2.0"], ["MIT", "MIT"], ["MIT", "MIT"], ["Apache-2.0"], ["MIT"]]


def test_gnu_headers_name_their_own_licence(spark):
    old = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    new = old.replace("software;", "software:").replace("Foundation;", "Foundation,")
    headers = [
        ("GPL-2.0", old, "", "2"), ("GPL-3.0", new, "", "3"), ("AGPL-3.0", new, "Affero ", "3"), ("LGPL-2.0", old, "Library ", "2"),
        ("LGPL-2.1", old, "Lesser ", "2.1"), ("LGPL-3.0", new, "Lesser ", "3"),
    ]
    rows = [(name, textwrap.fill(text.format(subject, kind, version), 72))
            for name, text, kind, version in headers for subject in ("program", "library", "file")]
    rows += [(name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
             for name, _, kind, version in headers]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.notices(docs).collect()} == {(k, name) for k, (name, _) in enumerate(rows)}


OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:")
ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
           "derived from this software without specific prior written permission.")
CC = "This work is licensed under a Creative Commons Attribution{} International License."


def test_relatives_get_their_own_name_or_none(spark):
    cases = [
        (f"{OPENING}\n1. Taneri mo.\n2. Lu so ri.", {"BSD-2-Clause"}),
        (f"{OPENING}\n1. Taneri mo.\n\n{ENDORSE}", {"BSD-3-Clause"}),
        (f"{OPENING}\n1. This product includes software\n by Taneri.\n2. The name Taneri must not be used to endorse products.", set()),
        (CC.format("-NoDerivatives 4.0"), {"CC-BY-ND-4.0"}),
        (CC.format("-NonCommercial-ShareAlike 4.0"), {"CC-BY-NC-SA-4.0"}),
        (CC.format("-NonCommercial-NoDerivatives 4.0"), {"CC-BY-NC-ND-4.0"}),
        (CC.format(" 4.0"), {"CC-BY-4.0"}),
        (CC.format(" 3.0"), set()),
        ("Licensed under CC BY-NC-ND 4.0.", {"CC-BY-NC-ND-4.0"}),
        ("Licensed under CC BY-SA 2.0.", set()),
        ("Licensed under the Apache License, Version 2.", {"Apache-2.0"}),
        ('Licensed under the Apache License, Version 1.1 (the "License"); you may not use this file except in compliance with the License.', set()),
        ("", set()), (None, set()),
    ]
    docs = spark.createDataFrame([(k, text, "mine") for k, (text, _) in enumerate(cases)], "doc_id long, text string, bsd string")
    found = licenses.notices(docs).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(cases))] == [want for _, want in cases]


def test_dice_equals_a_plain_count(spark):
    rng = random.Random(8)
    texts = [t for own in licenses.TEMPLATES.values() for t in own]
    docs = []
    for text in texts * 3:
        words = text.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["taneri", "mo", "license"])  # made-up changes
        docs.append(" ".join(words).replace(":", "").replace(";", "").replace(". ", " "))
    pairs = lambda t: {p for w in [re.findall(r"[a-z0-9]+", t.lower())] for p in zip(w, w[1:])}
    own_words = lambda t: set(licenses.TELLING) & set(re.findall(r"[a-z0-9]+", t.lower()))
    best = {}
    for k, doc in enumerate(docs):
        rated = [2 * len(pairs(t) & pairs(doc)) / (len(pairs(t)) + len(pairs(doc))) for t in texts if own_words(t) == own_words(doc)]
        if max(rated, default=0) >= licenses.THRESHOLD:
            best[k] = max(rated)
    found = licenses.notices(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.dice for r in found} == pytest.approx(best) and len(best) > len(texts)
