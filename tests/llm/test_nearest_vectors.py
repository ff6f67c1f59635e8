"""Recall against brute force, exact scores, and the order of ties."""

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import nearest_vectors as search

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = (vectors * vectors[list(ids).index(q)]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 500)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1000:1900] = vectors[1000]  # one vector that many rows repeat
    vectors[2000:2100] *= 3
    ids = np.arange(3000)
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors, strict=True)]
    odd = [(4000, None, 0), (4020, [0.0] * 24, 0), (4040, [float("nan")] * 24, 0), (4060, [None] + [1.0] * 23, 0),
           (4080, [float("inf")] + [1.0] * 23, 0), (4100, [1.0], 0), (4120, [], 0), rows[5]]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = search.nearest_vectors(df, df.where(F.col("vec_id") % 20 == 0)).collect()
    want = brute_force(ids, vectors.astype(float), ids[::20], 20)
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(want)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    tied = [i for i, _ in want[1000] if 1000 < i < 1900]
    assert len(tied) > 5 and [i for i, _ in found[1000]][-len(tied):] == tied == list(range(1001, 1001 + len(tied)))
    for q, rows in found.items():
        exact = [(vectors[q].astype(float) * vectors[i].astype(float)).sum() for i, _ in rows]
        assert np.allclose([s for _, s in rows], exact, rtol=1e-12) and rows == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_recall_on_uneven_lengths(spark):
    for dimensions in (24, 768):
        for one_long in (True, False):
            rng = np.random.default_rng(7)
            vectors = rng.normal(size=(1500, dimensions))
            vectors *= np.where(np.arange(1500) == 7, 10, 1)[:, None] if one_long else rng.lognormal(size=(1500, 1))
            df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors.astype(np.float32))], SCHEMA)
            found = {}
            for r in search.nearest_vectors(df, df.where(F.col("vec_id") % 20 == 0)).collect():
                found.setdefault(r.query_id, set()).add(r.vec_id)
            want = brute_force(np.arange(1500), vectors, range(0, 1500, 20), 20)
            hits = sum(len(found.get(q, set()) & {i for i, _ in want[q]}) for q in want)
            assert hits >= 0.9 * 20 * len(want), (dimensions, one_long, hits / 20 / len(want))


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [2.0, 1.0], 0)], SCHEMA)
    assert [tuple(r) for r in search.nearest_vectors(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert search.nearest_vectors(df.limit(0), df.limit(0)).count() == 0
    assert search.nearest_vectors(df, df.limit(0)).count() == 0


def test_few_vectors_are_all_found(spark):
    for seed in range(4):
        vectors = np.random.default_rng(seed).normal(size=(15, 8))
        df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
        assert search.nearest_vectors(df, df).count() == 15 * 14
