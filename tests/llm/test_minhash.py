"""MinHash groups against groups from all pairs of full shingle sets."""

import random
from collections import Counter

import numpy as np
import pytest

from envmart.llm import minhash
from tests.llm.test_operators import words_of

SCHEMA = "doc_id long, text string, set_id string, kept string"


def grouped(rows, width=5, percent=85):
    """Every row's set size and smallest linked id, from all pairs."""
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append(frozenset(tuple(w[k : k + width]) for k in range(len(w) - width + 1)) or frozenset([tuple(w)] if w else []))
    different = list(dict.fromkeys(s for s in sets if s))
    group = {s: min((r[0] for r, own in zip(rows, sets) if own == s and r[0] is not None), default=None) for s in different}
    links = [(a, b) for k, a in enumerate(different) for b in different[:k] if 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min((x for x in (group[a], group[b]) if x is not None), default=None)
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return [(r[0], len(s), group[s] if s else r[0], r[0] == (group[s] if s else r[0])) for r, s in zip(rows, sets)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: a large group of edited copies, chains of edits, exact copies, and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(150)]
    texts = []
    for _ in range(120):  # pairs of these are about as often similar as not
        own = list(base)
        for _ in range(rng.randint(1, 3)):
            own[rng.randrange(len(own))] = word()
        texts.append(" ".join(own))
    for _ in range(25):
        own = [word() for _ in range(rng.randint(1, 90))]
        for _ in range(4):
            texts.append(" ".join(own))
            own[rng.randrange(len(own))] = word()
    texts += texts[:5] + [texts[9].upper()] * 20 + [None, None, "", " \n", "a b", "A  b", "a", " ".join(word() for _ in range(30_000))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [rows[0]] * 30 + [(None, texts[0]), (None, ""), (None, "only null ids")]


@pytest.mark.parametrize("piece", [1 << 22, 16])
def test_groups_equal_all_pairs(spark, rows, monkeypatch, piece):
    monkeypatch.setattr(minhash, "PIECE", piece)
    monkeypatch.setattr(minhash, "PIECE_SHINGLES", 100 * piece)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found = minhash.near_duplicates(docs).collect()
    assert Counter(map(tuple, found)) == Counter(grouped(rows))


def test_groups_that_first_links_miss_are_found(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash, "FIRST_LINKS", 0)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    assert Counter(map(tuple, minhash.near_duplicates(docs).collect())) == Counter(grouped(rows))


def test_signatures_agree_as_sets_do():
    rng = np.random.default_rng(2)
    shingles = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    a, b = minhash.minima([np.sort(shingles[:2000]), np.sort(shingles[1000:])])
    assert abs((a == b).mean() - 1 / 3) < 0.12


def test_empty_table_gives_no_rows(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_registered_documents(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, minhash.document_near_duplicates(spark, data_root).collect())) == Counter(grouped(rows))
