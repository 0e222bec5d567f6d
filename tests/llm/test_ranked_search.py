"""Ranked lexical search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from envmart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def scored(docs, items, k):
    """Every item's best documents, scored one by one."""
    bags = [(d, Counter(terms_of(t))) for d, t in docs if terms_of(t)]
    total, words = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in holding.items()}
    bags = [(d, bag, 75 + 25 * sum(bag.values()) * total // words) for d, bag in bags]
    out = []
    for item, text in items:
        scores, asked = [], terms_of(text)
        for doc, bag, m in bags:
            score = sum(weights[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in asked if t in bag)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if none else doc, -s) for rank, (s, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented documents with copies, nulls, long texts and characters beyond ASCII."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé한9", k=rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: rng.choice([" ", "-", ". "]).join(rng.choices(vocabulary, k=n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(150)]
    docs += [(1000 + k, docs[5][1].upper()) for k in range(12)] + [(2000, text(5000)), (2001, None), (2002, ""), (2003, "... !")]
    docs += [docs[7], docs[7], (None, docs[8][1])]
    items = [(k, text(rng.randint(1, 12))) for k in range(25)] + [(50, docs[5][1]), (51, "한 한 한"), (52, None), (53, "?"), (54, "zzzz")]
    return docs, items


def test_ranking_equals_plain_scoring(spark, rows, monkeypatch):
    docs, items = rows
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 300)  # several passes
    table = spark.createDataFrame([(d, t, "x", 1.0) for d, t in docs], "doc_id long, text string, item_id string, score double").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = [tuple(r) for r in ranked_search.ranked(table, asked, 20).collect()]
    assert sorted(found, key=str) == sorted(scored(docs, items, 20), key=str)


def test_empty_tables_give_no_rows(spark, rows):
    docs, items = rows
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.ranked(table.limit(0), asked, 5).count() == 0
    assert ranked_search.ranked(table, asked.limit(0), 5).count() == 0
    assert ranked_search.ranked(table, asked, 5).columns == ["item_id", "rank", "doc_id", "score"]


def test_registered_documents_and_items(spark, data_root):
    found = ranked_search.benchmark_documents(spark, data_root)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, found.collect())) == sorted(scored(docs, items, 20))
