"""Training of the dense fraud head across the cluster.

Every epoch is one pass over the stored rows.  Each partition starts from the
same weights, measures them on its rows, and trains a copy of its own in small
batches with dropout.  The copies are then averaged by the number of rows that
they saw, unit by unit across the cluster, so the driver gets one set of weights
however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from docsentinel.operators.scaling import Standardizer
from docsentinel.operators.scoring import DenseHead, vectors_to_matrix
from docsentinel.session import cut_lineage
from docsentinel.sources.schemas import HEAD_WEIGHTS

#: Partitions that train copies.
MAX_COPIES = 128
#: Rows that are worth a partition of their own.
MIN_COPY_ROWS = 4096


@dataclass(frozen=True)
class Epoch:
    """Mean cross-entropy and accuracy after an epoch; null for a split without rows."""

    epoch: int
    train_loss: float | None
    val_loss: float | None
    train_acc: float | None
    val_acc: float | None


class Adam:
    """Gradient steps whose size adapts to each weight."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for w, m, s, g in zip(self.weights, self.mean, self.square, gradients):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(s / (1 - 0.999 ** self.steps)) + 1e-8)


def gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, kept: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; ``kept`` scales each hidden output, by 0 where it is dropped."""
    w1, b1, w2, b2 = weights
    hidden = np.maximum(x @ w1.T + b1, 0) * kept
    error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -60, 60))) - y) / len(y)
    back = error[:, None] * w2 * kept * (hidden > 0)
    return [back.T @ x, back.sum(axis=0), error @ hidden, error.sum(keepdims=True)]


def measure(head: DenseHead, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sums of cross-entropy and of right answers, and the number of rows."""
    margin = head.margins(x)
    return np.array([np.logaddexp(0, np.where(y == 1, -margin, margin)).sum(), ((margin > 0) == (y == 1)).sum(), len(y)], np.float64)


def train_head(rows: DataFrame, epochs: int = 15, units: int = 256, dropout: float = 0.3, batch: int = 64,
               rate: float = 1e-3, seed: int = 42) -> tuple[DenseHead, list[Epoch]]:
    """Fit a head on the ``train`` rows of a table with ``features``, ``isfraud`` and ``split``.

    Features are standardised while training, and the scaling is then folded into
    the weights, so the head takes features as they are.  Without train rows the
    head keeps its random first weights.  Vectors must have the same length; rows
    with a null or differently long one are left out.
    """
    used = rows.where("split in ('train', 'validation') and isfraud is not null").select(
        "features", F.col("isfraud").cast("double").alias("label"), (F.col("split") == "train").alias("train"))
    copies = min(MAX_COPIES, max(1, ceil(used.count() / MIN_COPY_ROWS)))
    used = cut_lineage(used.repartition(copies))
    first = used.where("features is not null").select(F.size("features")).first()
    dim = first[0] if first else 1
    train = used.where(F.col("train") & (F.size("features") == dim))
    scaler = Standardizer(np.zeros(dim), np.ones(dim), 0) if train.isEmpty() else Standardizer.fit(train)

    rng = np.random.default_rng(seed)
    weights = [rng.standard_normal((units, dim)) * np.sqrt(2 / dim), np.zeros(units),
               rng.standard_normal(units) * np.sqrt(1 / units), np.zeros(1)]

    def folded(weights: list[np.ndarray]) -> DenseHead:
        w1 = weights[0] / scaler.scale
        return DenseHead(w1, weights[1] - w1 @ scaler.mean, weights[2], float(weights[3][0]))

    def one_pass(epoch: int, weights: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Averaged weights after the epoch, and what the given ones achieve on each split."""
        sent = used.sparkSession.sparkContext.broadcast((weights, folded(weights)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, head = sent.value
            own = [w.copy() for w in start]
            steps, sums, draw = Adam(own, rate), np.zeros((2, 3)), None
            for rows in batches:
                x, valid = vectors_to_matrix(rows.column(0), dim)
                y, trains = rows.column(1).to_numpy(), rows.column(2).to_numpy(zero_copy_only=False)
                for split, chosen in enumerate((trains & valid, ~trains & valid)):
                    if chosen.any():
                        sums[split] += measure(head, x[chosen], y[chosen])
                x, y = (x[trains & valid] - scaler.mean) / scaler.scale, y[trains & valid]
                draw = draw or np.random.default_rng([seed, epoch, len(x)])
                order = draw.permutation(len(x))
                for at in range(0, len(x), batch):
                    part = order[at:at + batch]
                    kept = (draw.random((len(part), units)) >= dropout) / (1 - dropout)
                    steps.step(gradients(own, x[part], y[part], kept))
            # One row for each hidden unit, one for the output unit, and one for the sums.
            parts = [*np.column_stack([own[0], own[1]]), np.concatenate(own[2:])]
            parts = [*(sums[0, 2] * part for part in parts), sums.ravel()]
            copy = np.full(len(parts), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(parts))), pa.array(copy), pa.array([part.tobytes() for part in parts])],
                names=["part", "copy", "numbers"])

        def add_up(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("copy")  # the same order, and so the same rounding, in every run
            total = sum(np.frombuffer(numbers) for numbers in rows["numbers"].to_pylist())
            return pa.table({"part": rows["part"][:1], "numbers": [total.tobytes()]})

        trained = used.mapInArrow(run, "part long, copy long, numbers binary")
        summed = trained.groupBy("part").applyInArrow(add_up, "part long, numbers binary").collect()
        *parts, total = (np.frombuffer(row.numbers) for row in sorted(summed, key=lambda row: row.part)) if summed else [np.zeros(6)]
        total = total.reshape(2, 3)
        sent.destroy()
        if not total[0, 2]:
            return weights, total
        hidden, output = np.stack(parts[:-1]) / total[0, 2], parts[-1] / total[0, 2]
        return [hidden[:, :-1], hidden[:, -1], output[:-1], output[-1:]], total

    history = []
    for epoch in range(epochs + 1):
        # A pass measures the weights of the epoch before; the last pass only measures.
        trained, sums = one_pass(epoch, weights)
        if epoch:
            (train_loss, train_acc), (val_loss, val_acc) = (
                (float(s[0] / s[2]), float(s[1] / s[2])) if s[2] else (None, None) for s in sums)
            history.append(Epoch(epoch, train_loss, val_loss, train_acc, val_acc))
        if epoch < epochs:
            weights = trained
    return folded(weights), history


def head_table(spark: SparkSession, head: DenseHead) -> DataFrame:
    """The head as a ``head_weights`` table, which ``DenseHead.from_table`` reads."""
    rows = [(f"fc1.{u}", 1, u, float(b), w.tolist()) for u, (b, w) in enumerate(zip(head.b1, head.w1))]
    return spark.createDataFrame([*rows, ("fc2.0", 2, 0, head.b2, head.w2.tolist())], HEAD_WEIGHTS)
