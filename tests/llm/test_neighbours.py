import numpy as np
import pytest

from edgetally.llm import neighbours as nb


def brute_force(vectors, is_query, k):
    out = {}
    for q, a in vectors.items():
        if is_query(q):
            scored = sorted((-float(np.dot(a, b)), i) for i, b in vectors.items() if i != q)[:k]
            out[q] = [(i, -s) for s, i in scored]
    return out


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 30)])
def test_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(6)
    vectors = {i: rng.integers(-9, 9, 8).astype(float) * rng.choice([1e-3, 1, 50]) for i in range(300)}
    vectors |= {301: vectors[5], 302: vectors[5], 303: vectors[10]}
    vectors = {i: v for i, v in vectors.items() if v.any()}
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()]
    rows += [(400, None, 0), (420, [0.0] * 8, 0), (440, [None] + [1.0] * 7, 0), (460, [float("nan")] * 8, 0),
             (480, [float("inf")] * 8, 0), (None, [1.0] * 8, 0), (5, vectors[5].tolist(), 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    single = {i: v.astype(np.float32).astype(float) for i, v in vectors.items()}
    got = {}
    for r in nb.nearest(frame, "vec_id % 20 = 0", 6, *blocks).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    expected = brute_force(single, lambda i: i % 20 == 0, 6)
    assert got.keys() == expected.keys()
    for q, found in got.items():
        assert [s for _, s in found] == pytest.approx([s for _, s in expected[q]], rel=1e-12)
        assert [i for i, _ in found] == [i for i, _ in expected[q]]


def test_error_bounds_hold():
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(50, 64)), rng.normal(size=(60, 64)) * 30
    tile, error = nb.Rounded(a).products(nb.Rounded(b))
    assert (np.abs(tile - a @ b.T) <= error).all() and error.max() < 0.05 * np.abs(a @ b.T).max()


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nb.nearest(spark.createDataFrame([], schema), "true").count() == 0
    assert nb.nearest(spark.createDataFrame([(1, [1.0])], schema), "true").count() == 0
    two = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (3, [1.0, 2.0])], schema)
    assert sorted(tuple(r) for r in nb.nearest(two, "true").collect()) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
