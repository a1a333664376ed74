"""Nearest neighbours by counting collisions on single random projections.

The index of a block of vectors is one sorted array per random projection.  A
query opens a window around its own projection in every array and widens all
windows step by step, as if the vectors were hashed again with wider buckets.
Vectors that fall into enough windows are verified by their true distance.  The
search ends once enough verified neighbours lie within the current radius: by
then, any closer vector would almost surely have collided often enough.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docsentinel.llm.blocks import finite, matrix, search_blocks
from docsentinel.sources.tables import read_table

#: Random projections, and the share of them in which a neighbour has to collide.
#: A vector at the current radius collides in 0.68 of the windows on average.
PROJECTIONS = 64
COLLISIONS = 0.52
#: Factor by which windows grow, and the first radius relative to the spread of the data.
GROWTH = 1.25
FIRST_RADIUS = 0.05
#: Vectors in one index, and queries that run against it at a time.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = np.random.default_rng(17).standard_normal((vectors.shape[1], PROJECTIONS))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0).T.astype(np.int32)
        self.sorted = np.sort(projected, axis=0).T.copy()
        self.first_radius = FIRST_RADIUS * float(projected.std()) or 1.0

    def _bounds(self, centres: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Window ends of every query in every projection."""
        low = [np.searchsorted(s, c - radius, "left") for s, c in zip(self.sorted, centres)]
        high = [np.searchsorted(s, c + radius, "right") for s, c in zip(self.sorted, centres)]
        return np.array(low).T, np.array(high).T

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, the verified vectors (positions and distances): at least
        ``k`` of them, or all vectors of the block."""
        centres = (queries @ self.directions).T
        rows, need = len(self.vectors), ceil(COLLISIONS * PROJECTIONS)
        counts = np.zeros((len(queries), rows), np.uint8)
        distances = np.full((len(queries), rows), np.inf)
        active = np.arange(len(queries))
        radius = self.first_radius
        low, high = self._bounds(centres, 0.0)
        high = low.copy()
        while len(active):
            new_low, new_high = self._bounds(centres[:, active], radius)
            going = []
            for q, left, right in zip(active, new_low, new_high):
                # Only the parts that the windows gained are counted.
                gained = [o[a:b] for o, a, b in zip(self.order, left, low[q])]
                gained += [o[a:b] for o, a, b in zip(self.order, high[q], right)]
                counts[q] += np.bincount(np.concatenate(gained), minlength=rows).astype(np.uint8)
                low[q], high[q] = left, right
                fresh = np.flatnonzero((counts[q] >= need) & np.isinf(distances[q]))
                apart = self.vectors[fresh] - queries[q]
                distances[q, fresh] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
                if np.count_nonzero(distances[q] <= radius) < k and np.isinf(distances[q]).any():
                    going.append(q)
            active = np.array(going, np.int64)
            radius *= GROWTH
        return [((found := np.flatnonzero(np.isfinite(d))), d[found]) for d in distances]


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates found for each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the candidate's key and ``score``,
    the distance in double precision.  Ties go to the smaller key.  A candidate
    with the query's own key is left out.  Rows with a null key take no part, nor do
    vectors that are null, zero or hold a null or non-finite component, and vectors
    of different length are never compared.  Repeated candidates count once each.
    With fewer than ``k`` candidates all are returned.

    Candidates are cut into blocks of about ``BLOCK_ROWS``.  Each is indexed once,
    and all queries pass through it.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
                .where(F.col("id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)))

    schema = T.StructType([
        T.StructField("query_id", queries.schema[key].dataType), T.StructField(key, candidates.schema[key].dataType),
        T.StructField("score", T.DoubleType())])
    arrow_schema = to_arrow_schema(schema)

    def open_index(held: pa.Table) -> Callable[[pa.Table], pa.Table]:
        ids, index = held.column("id").to_numpy(), CollisionIndex(matrix(held.column("vector")))

        def answer(asking: pa.Table) -> pa.Table:
            found = []
            # One more than k, since the query itself may be among the candidates.
            results = index.search(matrix(asking.column("vector")), k + 1)
            for query, (at, distance) in zip(asking.column("id").to_pylist(), results):
                other = ids[at] != query
                best = np.lexsort((ids[at][other], distance[other]))[:k]
                found += [(query, i, d) for i, d in zip(ids[at][other][best].tolist(), distance[other][best].tolist())]
            columns = list(zip(*found)) or [[], [], []]
            return pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

        return answer

    found = search_blocks(usable(candidates), usable(queries), BLOCK_ROWS, BLOCK_QUERIES, open_index, schema)
    order = Window.partitionBy("query_id").orderBy("score", key)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding (by id) among all others."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.where(F.col("vec_id") % 100 == 0), embeddings)
