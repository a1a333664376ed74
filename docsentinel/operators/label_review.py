"""Documents whose embeddings contradict their label.

Every document is judged by a linear discriminant that was fitted without it.  One
pass gathers, for each fold, the sums of products of all features and the label.
What a fold's classifier learns from is the total less the fold's own sums, so
more folds cost no further pass.  Features are rounded to whole numbers first: their sums
are exact, and the order of the rows cannot change a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from docsentinel.operators.scoring import vectors_to_matrix
from docsentinel.operators.split import cut_points

FOLDS = 5
#: The largest value of a feature becomes this number.  Sums of products then fit 64 bits up to 8 billion rows.
LARGEST = 2 ** 15 - 1
#: Tasks that gather sums.  Each sends a square table for every fold.
MAX_PARTS = 512


def fold_of_ids(rows: DataFrame, folds: int = FOLDS, seed: int = 42, bucket_bits: int = 10) -> Column:
    """The fold, from 0, of the column ``id``.

    Ids are put in the order of a hash, and cut into ranges whose numbers of
    distinct ids differ by one at most.
    """
    place = F.struct(F.xxhash64(F.lit(seed), "id").alias("first"), F.col("id").alias("second"))
    ids = rows.select("id").distinct()
    n = ids.count()
    cuts = rows.sparkSession.createDataFrame([(0, k, k * n // folds) for k in range(1, folds)], "class int, cut int, rank long")
    found = cut_points(ids.select(F.lit(0).alias("all"), place.alias("place")), "all", cuts, bucket_bits).collect()
    last = {r.cut: F.struct(F.lit(r.place.first).alias("first"), F.lit(r.place.second).alias("second")) for r in found}
    # With fewer ids than folds, nothing lies before the first cuts.
    passed = [(place > last[k]).cast("int") if k in last else F.lit(1) for k in range(1, folds)]
    return sum(passed, F.lit(0))


def product_sums(rows: DataFrame, folds: int, unit: np.ndarray) -> np.ndarray:
    """For each fold, the sums of products of any two of: 1, the label, and the features times ``unit``.

    ``rows`` has ``features``, ``isfraud`` and ``fold``.
    """
    dim = len(unit)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((folds, dim + 2, dim + 2), np.int64)
        for batch in batches:
            x, _ = vectors_to_matrix(batch.column(0), dim)
            label, fold = (batch.column(i).to_numpy() for i in (1, 2))
            values = np.column_stack([np.ones(len(x)), label, np.rint(x * unit)])
            for f in np.unique(fold):
                part = values[fold == f]
                sums[f] += (part.T @ part).astype(np.int64)
        for f in np.flatnonzero(sums[:, 0, 0]):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(dim + 2, f), pa.int32()), pa.array(range(dim + 2), pa.int32()),
                pa.array(list(sums[f]), pa.list_(pa.int64()))], names=["fold", "line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        total = lines["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dim + 2).sum(axis=0)
        return lines.slice(0, 1).set_column(2, "sums", pa.array([total], pa.list_(pa.int64())))

    schema = "fold int, line int, sums array<long>"
    result = np.zeros((folds, dim + 2, dim + 2), np.int64)
    gathered = rows.select("features", "isfraud", "fold").coalesce(MAX_PARTS).mapInArrow(gather, schema)
    for r in gathered.groupBy("fold", "line").applyInArrow(add, schema).toLocalIterator():
        result[r.fold, r.line] = r.sums
    return result


def discriminant(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias whose sum with a row is its log-odds of fraud, from the sums of products.

    Both classes share one covariance.  It is drawn towards independent
    features, and less so the more rows there are.  With rows of one class only,
    every row belongs to that class.
    """
    n, frauds, dim = float(sums[0, 0]), float(sums[0, 1]), len(sums) - 2
    if frauds in (0, n):
        return np.zeros(dim), np.inf if frauds else -np.inf
    mean = sums[0, 2:] / n
    deviation = np.sqrt(np.maximum(np.diag(sums)[2:] / n - mean ** 2, 0))
    deviation[deviation == 0] = 1
    fraud = (sums[1, 2:] / frauds - mean) / deviation
    genuine = ((sums[0, 2:] - sums[1, 2:]) / (n - frauds) - mean) / deviation
    products = (sums[2:, 2:] / n - np.outer(mean, mean)) / np.outer(deviation, deviation)
    within = products - np.outer(fraud, fraud) * frauds / n - np.outer(genuine, genuine) * (1 - frauds / n)
    drawn = dim / (n + dim)
    within = (1 - drawn) * within + (drawn * np.trace(within) / dim + 1e-9) * np.eye(dim)
    weights = np.linalg.solve(within, fraud - genuine)
    bias = np.log(frauds / (n - frauds)) - weights @ (fraud + genuine) / 2
    return weights / deviation, float(bias - weights @ (mean / deviation))


def review_labels(rows: DataFrame, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """One row per id: ``isfraud``, ``fold``, ``n_rows``, ``probability`` of fraud and ``suspect``.

    ``rows`` is a stored table with ``id``, ``features`` (all of one length) and
    ``isfraud``, the same on all rows of an id.  The probability is the mean over the
    id's rows, and the id is suspect if its label is the less likely one.  Both are
    null if other folds have no rows to learn from.  Vectors that are null or hold
    a null, NaN or infinite value are counted, but take no other part.
    """
    finite = F.coalesce(F.forall("features", lambda x: F.abs(x) < float("inf")), F.lit(False))
    dealt = rows.select("id", "isfraud", fold_of_ids(rows, folds, seed).alias("fold"),
                        F.when(finite, F.col("features")).alias("features"))
    known = dealt.where("features is not null")
    models = []
    if not known.isEmpty():
        ends = known.select(Summarizer.metrics("max", "min").summary(array_to_vector("features")).alias("s")).first().s
        largest = np.maximum(np.abs(ends["max"].toArray()), np.abs(ends["min"].toArray()))
        unit = LARGEST / np.where(largest > 0, largest, 1)
        sums = product_sums(known, folds, unit)
        for fold, others in enumerate(sums.sum(axis=0) - sums):
            if others[0, 0]:
                weights, bias = discriminant(others)
                models.append((fold, (weights * unit).tolist(), float(bias)))
    fitted = rows.sparkSession.createDataFrame(models, "fold int, weights array<double>, bias double")
    products = F.zip_with("features", "weights", lambda x, w: x * w)
    odds = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) + F.col("bias")
    # Decimals add up to the same mean in any order.
    probability = F.round(1 / (1 + F.exp(-odds)), 12).cast("decimal(13,12)")
    judged = dealt.join(F.broadcast(fitted), "fold", "left").groupBy("id").agg(
        F.min("isfraud").cast("int").alias("isfraud"), F.min("fold").alias("fold"), F.count("*").alias("n_rows"),
        F.avg(probability).cast("double").alias("probability"))
    return judged.withColumn("suspect", (F.col("probability") > 0.5) != (F.col("isfraud") == 1))
