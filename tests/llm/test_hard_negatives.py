"""Hard negatives against a search through all pairs."""

import numpy as np
import pytest

from envmart.llm import hard_negatives

SCHEMA = "id long, label int, v array<long>, score string"


def mined(rows, is_anchor, k=5):
    """What every anchor should get, from all pairs of distinct rows."""
    rows = {(i, label, tuple(v)) for i, label, v in rows if i is not None and label is not None and v and None not in v}
    out = []
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(np.dot(v, w)), i, other == label) for i, other, w in rows if i != anchor and len(w) == len(v))
        for s, positive, _ in [x for x in scored if x[2]][:k]:
            fits = [x for x in scored if not x[2] and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture
def rows():
    """Invented vectors around a few directions, with ties, nulls, repeats and odd lengths."""
    rng = np.random.default_rng(4)
    middles = rng.normal(0, 60, (6, 8))
    rows = [(k, int(rng.integers(3)), (middles[k % 6] + rng.normal(0, 12, 8)).astype(int).tolist()) for k in range(400)]
    rows += [(1000 + k, k % 2, rows[3][2]) for k in range(60)]  # one very common vector
    rows += rows[:4] + [rows[0]] * 3 + [(10, 1, [300_000] * 8), (20, 2, [0] * 8), (30, 0, [1, 2]), (31, 1, [1, 2]), (40, 0, [1, 2])]
    return rows + [(50, None, [1] * 8), (None, 1, [1] * 8), (60, 1, None), (70, 1, [None] + [1] * 7), (80, 1, [])]


def test_mining_equals_all_pairs(spark, rows, monkeypatch):
    for name, size in {"BLOCK": 64, "MEMBERS": 8, "STEP": 16, "STRETCH": 2}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    table = spark.createDataFrame([(*r, "kept out") for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, table.id % 10 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda k: k % 10 == 0)


def test_walks_end_early(rows):
    near = np.array([r[2] for r in rows[:400:6]], float)
    every = np.array([r[2] for r in rows[:400]], float)
    names = np.arange(400)
    listed = hard_negatives.SharedList(near, {"id": names, "label": names % 2, "v": every})
    assert (np.diff(listed.bounds) <= 0).all()
    best = (near @ every.T).max(1)
    assert hard_negatives._lengths(near).max() * listed.bounds[300] < best.min()  # most of the list is never walked


def test_empty_table_gives_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(nothing, nothing.id % 10 == 0).count() == 0


def test_registered_embeddings(spark, data_root):
    found = hard_negatives.embedding_hard_negatives(spark, data_root)
    table = spark.read.parquet(f"{data_root}/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    rows = [(i, (n + 1) % 10 if i % 7 == 0 else n, np.floor(np.array(v, float) * 256).astype(int).tolist()) for i, n, v in table]
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda k: k % 100 == 0)
