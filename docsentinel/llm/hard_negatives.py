"""Hard negatives: rows of another label that an anchor is almost as close to as to its positives.

Closeness is the inner product.  A block of vectors is kept by dimension, and an
anchor reads the dimensions in the order of its own largest components.  After
every few of them, the least and the most that the remaining dimensions can add
bound each candidate's score.  Candidates that can no longer be among the
results leave, so few of them need all dimensions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docsentinel.llm.blocks import finite, matrix, search_blocks
from docsentinel.session import cut_lineage

BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 1024
#: Dimensions read before candidates are judged again.
STEP = 8

#: Of the least and the most that candidates can reach, who stays.
Judge = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ColumnBlock:
    """Vectors by dimension, with the smallest and largest value of each."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.ends = np.array([self.columns.min(axis=1), self.columns.max(axis=1)])

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, judge: Judge) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that ``judge`` keeps to the end, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights, added = anchor[order], self.ends[:, order] * anchor[order]
        # What dimensions from each on can add; sums in another order may differ by a rounding error.
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (added.min(axis=0), added.max(axis=0)))
        slack = 1e-12 * np.abs(added).sum()
        scores = np.zeros(len(candidates))
        for first in range(0, len(order), STEP):
            end = min(first + STEP, len(order))
            scores += weights[first:end] @ self.columns[order[first:end, None], candidates]
            stays = judge(scores + (least[end] - slack), scores + (most[end] + slack))
            candidates, scores = candidates[stays], scores[stays]
        return candidates, scores


def largest(n: int) -> Judge:
    """Keeps whoever can be among the ``n`` largest scores."""
    def judge(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -n)[-n] if len(least) > n else np.ones(len(least), bool)
    return judge


def largest_within(windows: list[tuple[float, float]], n: int) -> Judge:
    """Keeps whoever can be among the ``n`` largest scores in one of the windows."""
    def judge(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(least), bool)
        for low, high in windows:
            inside = least[(least >= low) & (most <= high)]
            stays |= (most >= (np.partition(inside, -n)[-n] if len(inside) > n else low)) & (least <= high)
        return stays
    return judge


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _first(df: DataFrame, n: int, group: list[str], score: str, key: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(df: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the closest negatives in a window below the positive.

    Anchors are the rows for which ``anchor`` holds.  An anchor's positives are the
    ``positives`` rows of its label with the largest inner products.  Negatives have
    another label and a product between ``low_percent`` and ``high_percent`` of the
    positive's; the ``negatives`` largest are returned.  Ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Scores are doubles, and exact for
    vectors of whole numbers.  Pairs of anchor and positive without a negative have
    no row.  Rows with a null key or label, a null vector, or a null or non-finite
    component take no part, nor do vectors of different length meet.  Of rows that
    repeat a key, only the one with the smallest label and vector counts.
    """
    rows = (df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"),
                      anchor.alias("anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector")) & (F.size("vector") > 0)))
    rows = cut_lineage(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    held, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")
    id_type = df.schema[key].dataType
    scored = T.StructType([T.StructField("anchor_id", id_type), T.StructField("positive_id", id_type),
                           T.StructField("positive_score", T.DoubleType())])
    mined = T.StructType([*scored, T.StructField("negative_id", id_type), T.StructField("negative_score", T.DoubleType())])
    scored_schema, mined_schema = to_arrow_schema(scored), to_arrow_schema(mined)

    def open_positives(block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        columns, ids, labels = ColumnBlock(matrix(block["vector"])), block["id"].to_numpy(), block["label"].to_numpy()

        def answer(asking: pa.Table) -> pa.Table:
            found = []
            for own, own_label, weights in zip(asking["id"].to_pylist(), asking["label"].to_pylist(), matrix(asking["vector"])):
                at, scores = columns.scan(weights, np.flatnonzero((labels == own_label) & (ids != own)), largest(positives))
                best = np.lexsort((ids[at], -scores))[:positives]
                found += [(own, i, s) for i, s in zip(ids[at][best].tolist(), scores[best].tolist())]
            return _table(found, scored_schema)

        return answer

    best = _first(search_blocks(held, anchors, BLOCK_ROWS, BLOCK_ANCHORS, open_positives, scored), positives,
                  ["anchor_id"], "positive_score", "positive_id")
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = cut_lineage(anchors.join(listed, "id"))

    def open_negatives(block: pa.Table) -> Callable[[pa.Table], pa.Table]:
        columns, ids, labels = ColumnBlock(matrix(block["vector"])), block["id"].to_numpy(), block["label"].to_numpy()

        def answer(asking: pa.Table) -> pa.Table:
            found = []
            for own, own_label, weights, targets in zip(asking["id"].to_pylist(), asking["label"].to_pylist(),
                                                        matrix(asking["vector"]), asking["positives"].to_pylist()):
                windows = [(low_percent * t["positive_score"] / 100, high_percent * t["positive_score"] / 100) for t in targets]
                at, scores = columns.scan(weights, np.flatnonzero(labels != own_label), largest_within(windows, negatives))
                order = np.lexsort((ids[at], -scores))
                at, scores = ids[at][order], scores[order]
                for target in targets:
                    score = target["positive_score"]
                    inside = np.flatnonzero((low_percent * score <= 100 * scores) & (100 * scores <= high_percent * score))[:negatives]
                    found += [(own, target["positive_id"], score, i, s) for i, s in zip(at[inside].tolist(), scores[inside].tolist())]
            return _table(found, mined_schema)

        return answer

    found = search_blocks(held, asking, BLOCK_ROWS, BLOCK_ANCHORS, open_negatives, mined)
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
