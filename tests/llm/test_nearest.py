"""Search by inner product among large components and repeated rows, against brute force."""

import numpy as np

from envmart.llm import nearest


def test_large_components_keep_their_sign(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-200_000, 200_001, (200, 8))
    vectors[::3] //= 5000
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, v array<long>")
    found = nearest.nearest(table, table.id % 10 == 0, 5, block=64, queries=8).collect()
    want = set()
    for q in range(0, 200, 10):
        best = sorted((-int(vectors[q] @ v), k) for k, v in enumerate(vectors) if k != q)[:5]
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_repeated_rows_lose_no_neighbours(spark):
    rng = np.random.default_rng(7)
    rows = [(k, v) for k, v in enumerate(rng.integers(-30, 30, (120, 4)).tolist())]
    rows += [(0, rows[0][1])] * 2  # a repeated query
    rows += [(10, [9, -9, 9, -9])]  # an id with two vectors
    rows += [(k, [40, 40, 40, 40]) for k in [200] * 7 + list(range(201, 212))]  # equal vectors, one id repeated
    table = spark.createDataFrame(rows, "id long, v array<long>")
    found = nearest.nearest(table, table.id % 10 == 0, 5, block=32, queries=4).collect()
    want = []
    for q, v in {(q, tuple(v)) for q, v in rows if q % 10 == 0}:
        best = sorted((-int(np.dot(v, w)), k) for k, w in rows if k != q)[:5]
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(want)
