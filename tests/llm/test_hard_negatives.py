"""Hard negatives against exact products of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from docsentinel.llm import hard_negatives
from docsentinel.llm.hard_negatives import mine_hard_negatives


def plain(rows, is_anchor, positives=5, negatives=3):
    rows = [(i, label, v) for i, label, v in rows
            if None not in (i, label, v) and None not in v and all(abs(x) < float("inf") for x in v)]
    found = []
    for i, label, v in rows:
        if is_anchor(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, own) for j, own, w in rows if j != i)
            for p, j, _ in [s for s in scores if s[2] == label][:positives]:
                inside = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
                found += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(inside[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, asked, size", [(16_384, 1024, 20), (50, 3, 11)])
def test_whole_numbers(spark, monkeypatch, block, asked, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", asked)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 8) for _ in range(size)] for _ in range(4)]
    rows = [(i, rng.randrange(4), [float(round(c + rng.gauss(0, 5))) for c in centres[rng.randrange(4)]]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(9)]
    rows += [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] * size), (503, 1, [float("nan")] * size), (None, 1, rows[0][2])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, id string")
    got = mine_hard_negatives(df.union(df.where("vec_id < 9")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(df.where("label = 1"), F.lit(True)).count() == 0
