"""Scoring embeddings with a fixed dense fraud head.

The head is Linear(d, u) -> ReLU -> Linear(u, 1) -> sigmoid; dropout plays no
part at inference.  Its weights are a small fixed table, collected once with a
size bound and broadcast; each executor multiplies whole Arrow batches of
embeddings with NumPy, so no row crosses into Python on its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from docsentinel.sources.schemas import FEATURE_PREFIX

MAX_HEAD_UNITS = 16384
MAX_HEAD_BYTES = 256 * 1024 * 1024


def feature_columns_of(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Wide feature columns of ``df``, ordered by numeric suffix (feat_2 before feat_10)."""
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    found = [(int(m.group(1)), c) for c in df.columns if (m := pattern.match(c))]
    found.sort()
    if [i for i, _ in found] != list(range(len(found))):
        raise ValueError(f"feature columns {prefix}0.. are not contiguous")
    return [c for _, c in found]


def feature_vector(df: DataFrame, prefix: str = FEATURE_PREFIX) -> Column:
    """One ``array<float>`` of the wide feature columns in numeric order."""
    # One parsed expression: hundreds of separate column calls take a second.
    listed = ", ".join(f"`{c}`" for c in feature_columns_of(df, prefix))
    return F.expr(f"cast(array({listed}) as array<float>)")


def assemble_features(df: DataFrame, prefix: str = FEATURE_PREFIX, out: str = "features") -> DataFrame:
    """Replace the wide feature columns by one float vector column ``out``."""
    cols = feature_columns_of(df, prefix)
    keep = [c for c in df.columns if c not in set(cols)]
    return df.select(*keep, feature_vector(df, prefix).alias(out))


@dataclass(frozen=True)
class DenseHead:
    """Weights of the two-layer head in float64."""

    w1: np.ndarray  # (units, dim)
    b1: np.ndarray  # (units,)
    w2: np.ndarray  # (units,)
    b2: float

    @property
    def dim(self) -> int:
        return int(self.w1.shape[1])

    @classmethod
    def from_table(cls, weights: DataFrame) -> "DenseHead":
        """Read a head table: rows ``fc1.<u>`` (layer 1) and ``fc2.0`` (layer 2).

        At most ``MAX_HEAD_UNITS + 1`` rows are fetched, so an oversized table
        fails here instead of filling the driver.
        """
        rows = (weights.select("layer", "unit", "bias", "weights")
                .limit(MAX_HEAD_UNITS + 2).collect())
        if len(rows) > MAX_HEAD_UNITS + 1:
            raise ValueError("head table is larger than a dense head can be")
        first = sorted((r for r in rows if r["layer"] == 1), key=lambda r: r["unit"])
        second = [r for r in rows if r["layer"] == 2]
        if not first or len(second) != 1:
            raise ValueError("head table needs layer-1 units and exactly one layer-2 unit")
        if [r["unit"] for r in first] != list(range(len(first))):
            raise ValueError("layer-1 units must be numbered 0..u-1 once each")
        w1 = np.asarray([r["weights"] for r in first], dtype=np.float64)
        if w1.nbytes > MAX_HEAD_BYTES:
            raise ValueError("head weights exceed the broadcast bound")
        b1 = np.asarray([r["bias"] for r in first], dtype=np.float64)
        w2 = np.asarray(second[0]["weights"], dtype=np.float64)
        if w2.shape != (len(first),):
            raise ValueError("layer-2 weights must have one value per layer-1 unit")
        return cls(w1, b1, w2, float(second[0]["bias"]))

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Pre-sigmoid outputs for a (rows, dim) matrix."""
        h = x @ self.w1.T
        h += self.b1
        np.maximum(h, 0.0, out=h)
        return h @ self.w2 + self.b2


def vectors_to_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<float> Arrow array as a float64 matrix plus a validity mask.

    Null vectors and vectors of the wrong length are marked invalid; their
    matrix rows are zero.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    n = len(vectors)
    lengths = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)
    valid = lengths == dim
    if valid.all():
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        return values.astype(np.float64, copy=False).reshape(n, dim), valid
    matrix = np.zeros((n, dim), dtype=np.float64)
    for i in np.flatnonzero(valid):
        matrix[i] = vectors[int(i)].values.to_numpy(zero_copy_only=False)
    return matrix, valid


def _active_spark() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


def head_margin(head: DenseHead, vectors: Column) -> Column:
    """Column of the head's pre-sigmoid output for a vector column (double)."""
    bc = _active_spark().sparkContext.broadcast(head)
    dim = head.dim

    @F.arrow_udf(T.DoubleType())
    def dense_head_margin(v: pa.Array) -> pa.Array:
        matrix, valid = vectors_to_matrix(v, dim)
        out = bc.value.margins(matrix)
        return pa.array(out, type=pa.float64(), mask=~valid)

    # Marked non-deterministic so the optimizer never copies the call into a
    # pushed-down filter, which would run the model twice per row.
    return dense_head_margin.asNondeterministic()(vectors)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def threshold_label(score, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above ``threshold``, else 0; null for null or NaN."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull() & ~F.isnan(s), (s > F.lit(threshold)).cast("int"))


def score_vectors(df: DataFrame, head: DenseHead, features: str = "features",
                  threshold: float = 0.5, keep_margin: bool = False) -> DataFrame:
    """Add ``probability`` and ``label`` (strictly above ``threshold``) to a vector table."""
    out = df.withColumn("margin", head_margin(head, F.col(features)))
    out = out.withColumn("probability", sigmoid(F.col("margin")))
    out = out.withColumn("label", threshold_label("probability", threshold))
    return out if keep_margin else out.drop("margin")


def score_wide(df: DataFrame, head: DenseHead, keep: tuple[str, ...] = ("id",),
               threshold: float = 0.5, keep_margin: bool = False) -> DataFrame:
    """Score a wide embedding table (``feat_0 ..``) without keeping the vector."""
    margin = head_margin(head, feature_vector(df))
    out = df.select(*keep, margin.alias("margin"))
    out = out.withColumn("probability", sigmoid(F.col("margin")))
    out = out.withColumn("label", threshold_label("probability", threshold))
    return out if keep_margin else out.drop("margin")
