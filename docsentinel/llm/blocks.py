"""Searches of vectors for vectors, one block of the searched ones at a time.

The searched rows are dealt into blocks of bounded size and shuffled once.  The
asking rows follow into every block, and pass through it in batches after it has
been prepared, so a task holds one block and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Prepares a block, and returns what answers a batch of asking rows.
OpenBlock = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]


def finite(vector: Column) -> Column:
    """Whether a vector has only finite components; false for a null vector."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def search_blocks(held: DataFrame, asking: DataFrame, block_rows: int, asked_rows: int, open_block: OpenBlock,
                  schema: T.StructType) -> DataFrame:
    """What every block of about ``block_rows`` rows of ``held`` answers to every row of ``asking``.

    Both have a non-null ``id`` and a ``vector``, and only vectors of equal length
    meet.  Columns that only one of them has are null in the other.  A call gets
    at most ``asked_rows`` asking rows, and returns a table with the given schema.
    """
    blocks = max(1, ceil(held.count() / block_rows))
    both = held.select("*", F.lit(False).alias("_asking"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("_block"))
    both = both.unionByName(asking.select("*", F.lit(True).alias("_asking"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
                                          .alias("_block")), allowMissingColumns=True)
    place = ["_dimension", "_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, answer = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = np.array([table.column(c).to_numpy() for c in (*place, "_asking")], np.int64)
            ends = [*(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), len(table)]
            for start, end in zip([0, *ends], ends):
                if start == end:
                    continue
                *here, asks = keys[:, start].tolist()
                if here != current:
                    current, waiting, answer = here, [], None
                if not asks:
                    waiting.append(table.slice(start, end - start))
                    continue
                if waiting:
                    answer, waiting = open_block(pa.concat_tables(waiting)), []
                if answer:
                    for first in range(start, end, asked_rows):
                        yield from answer(table.slice(first, min(asked_rows, end - first))).to_batches()

    return (both.withColumn("_dimension", F.size("vector")).repartition(*place).sortWithinPartitions(*place, "_asking")
            .mapInArrow(run, schema))
