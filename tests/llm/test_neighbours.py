"""Nearest neighbours against a full comparison of all vectors."""

import os

import numpy as np

from docsentinel.llm import neighbours
from docsentinel.llm.neighbours import CollisionIndex, embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score double"


def exact(ids, vectors, query, k):
    distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
    return [int(i) for d, i in sorted(zip(distance, ids)) if i != query][:k]


def test_recall_on_all_embeddings(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids = np.array([r.vec_id for r in rows])
    vectors = np.array([r.embedding for r in rows], np.float64)
    found = {}
    for r in embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == sorted(i for i in ids.tolist() if i % 100 == 0)
    hits = [len(set(found[q]) & set(exact(ids, vectors, q, 10))) for q in found]
    assert np.mean(hits) / 10 > 0.95


def test_several_blocks_give_the_exact_order_of_what_they_find(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((200, 6)).astype(np.float32)
    vectors[150:] = vectors[3]  # copies tie, and the smaller id comes first
    df = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(vectors)], SCHEMA)
    out = nearest_neighbours(df.where("vec_id < 20"), df, k=5).orderBy("query_id", "rank").collect()
    ids, wide = np.arange(200), vectors.astype(np.float64)
    got = {q: [r.vec_id for r in out if r.query_id == q] for q in range(20)}
    assert got[3] == [150, 151, 152, 153, 154]
    assert np.mean([got[q] == exact(ids, wide, q, 5) for q in got]) > 0.9
    for r in out:
        assert abs(r.score - np.linalg.norm(wide[r.vec_id] - wide[r.query_id])) < 1e-12


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (9, []), (2, [0.0, 1.0])]
    df = spark.createDataFrame([(*r, 0.0) for r in rows], SCHEMA)
    out = [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(df.where("vec_id != 2"), df).collect()]
    assert sorted(out) == [(1, 1, 2), (1, 2, 2)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0


def test_identical_vectors_end_the_search():
    found = CollisionIndex(np.ones((30, 4))).search(np.ones((1, 4)), 5)
    assert len(found[0][0]) >= 5


def test_rows_without_a_key_take_no_part(spark):
    rows = [(None, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(1, 2), (2, 1)]
