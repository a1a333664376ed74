"""Training of the dense head: gradients, learning, and saved weights."""

import os

import numpy as np
import pytest

from docsentinel.operators import head_training
from docsentinel.operators.head_training import gradients, head_table, train_head
from docsentinel.operators.scoring import DenseHead, score_vectors
from docsentinel.plans.reports import dense_head_scoring


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(1)
    weights = [rng.standard_normal(s) for s in ((5, 3), 5, 5, 1)]
    x, y, kept = rng.standard_normal((8, 3)), rng.integers(0, 2, 8), rng.integers(0, 2, (8, 5)) / 0.5

    def loss():
        hidden = np.maximum(x @ weights[0].T + weights[1], 0) * kept
        return np.mean(np.logaddexp(0, (1 - 2 * y) * (hidden @ weights[2] + weights[3])))

    for w, g in zip(weights, gradients(weights, x, y, kept)):
        for at in np.ndindex(w.shape):
            w[at] += 1e-6
            above = loss()
            w[at] -= 2e-6
            assert abs((above - loss()) / 2e-6 - g[at]) < 1e-5
            w[at] += 1e-6


@pytest.mark.parametrize("copy_rows", [4096, 500])
def test_learns_what_no_straight_line_separates(spark, monkeypatch, copy_rows):
    monkeypatch.setattr(head_training, "MIN_COPY_ROWS", copy_rows)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 6)) * 4 + 10
    y = ((x[:, 0] > 10) != (x[:, 1] > 10)).astype(int)
    rows = [(v.tolist(), int(c), s) for v, c, s in zip(x, y, rng.choice(["train", "validation", "test"], 3000, p=[.7, .15, .15]))]
    df = spark.createDataFrame([*rows, (None, 1, "train"), ([1.0], 0, "train")], "features array<float>, isfraud int, split string")
    head, history = train_head(df, epochs=20, rate=3e-3)
    assert [e.epoch for e in history] == list(range(1, 21))
    assert history[-1].val_acc > 0.9 and history[-1].train_loss < history[0].train_loss
    saved = DenseHead.from_table(head_table(spark, head))
    test = score_vectors(df.where("split = 'validation'"), saved)
    assert abs(test.where("label = isfraud").count() / test.count() - history[-1].val_acc) < 0.01


def test_without_training_rows(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1, "validation")], "features array<float>, isfraud int, split string")
    for rows in (df, df.limit(0)):
        history = train_head(rows, epochs=2)[1]
        assert len(history) == 2 and all(e.train_loss is None and e.train_acc is None for e in history)


def test_driver_gets_one_set_of_weights_from_any_number_of_copies(spark, monkeypatch):
    df = spark.range(2000).selectExpr("array(cast(id % 7 as float), cast(id % 5 as float)) as features",
                                      "cast(id % 7 > 3 as int) as isfraud", "'train' as split")
    received = []

    def counted(fetch):
        def fetched(self, *args, **kwargs):
            rows = list(fetch(self, *args, **kwargs))
            received[-1] += sum(len(v) for row in rows for v in row if isinstance(v, bytes | bytearray))
            return iter(rows) if fetch.__name__ == "toLocalIterator" else rows
        return fetched

    for name in ("collect", "toLocalIterator"):
        monkeypatch.setattr(type(df), name, counted(getattr(type(df), name)))
    for copy_rows in (4096, 250):
        monkeypatch.setattr(head_training, "MIN_COPY_ROWS", copy_rows)
        received.append(0)
        train_head(df, epochs=2, units=8)
    assert received[0] == received[1] > 0
