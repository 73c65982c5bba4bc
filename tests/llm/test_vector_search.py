"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwell.llm.bit_codes import nearest_by_bit_codes
from gridwell.llm.pivot_index import exact_top_k


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 24))
    m = centres[rng.integers(12, size=900)] + 0.5 * rng.standard_normal((900, 24))
    m[500:540] = m[500]  # a group of copies, so that scores tie
    return m.astype(np.float32)


def expected(ids, m, k):
    scores = m @ m.T
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        s = scores[q].copy()
        s[q] = -np.inf
        order = np.lexsort((ids, -s))[:k]
        out[int(ids[q])] = [(int(ids[j]), s[j]) for j in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def table(spark, m):
    rows = [(i, v.tolist()) for i, v in enumerate(m)]
    bad = [(2000, None), (2020, [float("nan")] * 24), (2040, [None] * 24), (None, [1.0] * 24), rows[3]]
    return spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(3)


def test_exact_search_equals_brute_force(spark, vectors):
    got = found(exact_top_k(table(spark, vectors), F.col("vec_id") % 20 == 0, k=20, pack_rows=64, query_rows=16, sample_rows=300))
    assert got == expected(np.arange(900), np.floor(64 * vectors.astype(float)), 20)


def test_bit_codes_find_nearly_all_neighbours_with_exact_scores(spark, vectors):
    got = found(nearest_by_bit_codes(table(spark, vectors), F.col("vec_id") % 20 == 0, k=20, pack_rows=64, query_rows=16))
    want = expected(np.arange(900), vectors.astype(float), 20)
    assert got.keys() == want.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) >= 0.9
    for q, rows in got.items():
        assert np.allclose([s for _, s in rows], [vectors[q].astype(float) @ vectors[i].astype(float) for i, _ in rows])


@pytest.mark.parametrize("search, scale", [(exact_top_k, 64), (nearest_by_bit_codes, None)])
def test_rows_sharing_an_id_are_rows_of_their_own(spark, vectors, search, scale):
    ids = np.arange(900) // 3 * 5  # three different vectors to each id
    ids[500:540] = np.arange(500, 540) * 1000 + 1
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>")
    got = {}
    for r in search(df.repartition(4), F.col("vec_id") % 20 == 0, k=5, pack_rows=16, query_rows=4).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.score))
    m = np.floor(64 * vectors.astype(float)) if scale else vectors.astype(float)
    want = {}
    for q in np.flatnonzero(ids % 20 == 0):
        best = np.sort(np.delete(m @ m[q], q))[::-1][:5]
        want.setdefault(int(ids[q]), []).extend(zip(range(1, 6), best))
    assert got.keys() == want.keys()
    close = [np.allclose(sorted(got[q]), sorted(want[q])) for q in want]
    assert np.mean(close) >= (1 if scale else 0.9)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    none = few.where("vec_id < 0")
    for search, n in ((exact_top_k, 2), (nearest_by_bit_codes, 1)):  # only the second leaves out zero vectors
        assert search(few, F.col("vec_id") % 20 == 0).count() == n
        assert search(none, F.col("vec_id") % 20 == 0).count() == 0
