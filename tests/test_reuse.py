"""Links between ids with similar vectors, against all pairs."""

import os

import numpy as np
import pyarrow as pa
import pytest

from docsentinel.operators import similar_vectors
from docsentinel.operators.similar_vectors import band_plan, likely_pairs, similar_pairs
from docsentinel.plans.reuse import (
    REUSED_IDENTITY_RINGS_SQL, REUSED_PICTURE_LINKS_SQL, reused_identity_rings_job, reused_picture_links)
from tests.sql_check import duck


def plain(ids, vectors, least=0.9):
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    best = {}
    for i, j in np.argwhere(unit @ unit.T >= least):
        if ids[i] < ids[j]:
            best[ids[i], ids[j]] = max(best.get((ids[i], ids[j]), 0), float(unit[i] @ unit[j]))
    return best


@pytest.mark.parametrize("group_rows", [4096, 5])
def test_links_of_noisy_copies(spark, monkeypatch, group_rows):
    monkeypatch.setattr(similar_vectors, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(group_rows)
    base = rng.standard_normal((120, 64)).astype(np.float32)
    # Copies at similarities from 0.85 up, spread over other ids; one id has very many rows.
    noise = rng.standard_normal((300, 64)) * rng.uniform(0.05, 0.6, (300, 1))
    vectors = np.concatenate([base, (base[rng.integers(0, 120, 300)] + noise).astype(np.float32), np.zeros((3, 64), np.float32)])
    ids = [f"d{i}" for i in range(120)] + ["hot" if i % 3 else f"c{i % 40}" for i in range(300)] + ["z1", "z2", "z3"]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)] + [(None, vectors[0].tolist()), ("n", None), (ids[5], vectors[5].tolist())]
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(spark.createDataFrame(rows, "id string, features array<float>")).collect()}
    want = plain(ids, vectors.astype(np.float64))
    assert set(got) <= set(want) and len(got) >= 0.95 * len(want) > 50
    assert all(abs(got[pair] - want[pair]) < 0.05 for pair in got)


def test_small_buckets_are_compared_at_once():
    rng = np.random.default_rng(11)
    sketches = [rng.bytes(64) for _ in range(9)]

    def bucket(size):
        return [{"row": int(r), "id": int(r) % 7, "sketch": sketches[r % 9]} for r in rng.integers(0, 10**6, size)]

    buckets = [bucket(rng.integers(1, 6)) for _ in range(2000)]
    others = [bucket(3) if k % 4 == 0 else None for k in range(2000)]
    item = pa.struct([("row", pa.int64()), ("id", pa.int64()), ("sketch", pa.binary())])
    found = list(likely_pairs(pa.array(buckets, pa.list_(item)), pa.array(others, pa.list_(item)), 100))
    want = sorted((a["row"], b["row"]) for own, other in zip(buckets, others) for i, a in enumerate(own)
                  for b in (own[i + 1:] if other is None else other) if a["id"] != b["id"] and a["sketch"] == b["sketch"])
    assert sorted((int(a), int(b)) for first, second in found for a, b in zip(first, second)) == want != []
    assert len(found) <= 4


def test_rows_of_a_bucket_are_compared_together(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal(32) + 0.4 * rng.standard_normal((300, 32))
    df = spark.createDataFrame([(f"d{i}", v.tolist()) for i, v in enumerate(vectors)], "id string, features array<float>")
    compared = []
    run = type(df).mapInArrow

    def counted(self, function, schema, *args, **kwargs):
        if schema == "row_a long, row_b long":
            compared.append(self.count())
        return run(self, function, schema, *args, **kwargs)

    monkeypatch.setattr(type(df), "mapInArrow", counted)
    got = {(r.id_a, r.id_b) for r in similar_pairs(df).collect()}
    want = plain([f"d{i}" for i in range(300)], vectors)
    assert got <= set(want) and len(got) >= 0.95 * len(want) > 1000
    assert 0 < compared[0] <= 300 * band_plan(300, 0.9, 0.99)[1] / 2


def test_larger_tables_get_longer_and_more_bands():
    plans = [band_plan(n, 0.9, 0.99) for n in (10, 10_000, 10_000_000_000)]
    assert plans == sorted(plans) and plans[0][0] == 10 and plans[-1][0] == 20


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_documents_with_the_same_picture(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    want = {(a, b): s for a, b, s in duck(path).execute(REUSED_PICTURE_LINKS_SQL).fetchall()}
    got = {(r.id_a, r.id_b): r.similarity for r in reused_picture_links(spark, path).collect()}
    assert set(got) <= set(want) and len(got) >= 0.95 * len(want) > 0
    assert all(abs(got[pair] - want[pair]) < 0.001 for pair in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rings_of_documents_with_shared_pictures(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    want = set(duck(path).execute(REUSED_IDENTITY_RINGS_SQL).fetchall())
    got = [tuple(r) for r in reused_identity_rings_job(spark, path).collect()]
    assert len(got) == len(set(got)) and len(want) > 0
    assert len(set(got) ^ want) <= max(1, 0.05 * len(want))
