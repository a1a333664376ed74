"""Groups of similar items from hash buckets.

Items that share a bucket are candidates.  Large buckets are cut into tiles, and
every pair of tiles is compared in a task of bounded size.  A task returns only
enough links to hold its groups together, never all similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsentinel.session import cut_lineage

#: Items of a bucket that one task compares with as many others.
TILE_ITEMS = 1024
#: Largest table, by an estimate of its size in memory, that a join sends to all executors.
MAX_BROADCAST_BYTES = 32 << 20


def join_measured(large: DataFrame, small: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a stored table, which is broadcast only if it is counted to be small.

    This spares large texts a shuffle.  Beyond the bound, both sides are shuffled.
    """
    arrays = [F.coalesce(F.greatest(F.size(f.name), F.lit(0)), F.lit(0)) * 8
              for f in small.schema if f.dataType.typeName() == "array"]
    row_bytes = sum(arrays, F.lit(32 + 16 * len(small.columns)))
    size = small.agg(F.sum(row_bytes)).first()[0] or 0
    return large.join(F.broadcast(small) if size <= MAX_BROADCAST_BYTES else small, on, how)


def connected_components(links: DataFrame) -> DataFrame:
    """``item`` and ``group``, its component's smallest item, for all ends of the links (a, b).

    Alternates two steps.  First every item links its larger neighbours to its
    smallest one, then its smaller neighbours.  Components shrink to stars in a
    number of rounds that grows with the logarithm of their size.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct())
    # Done once no item has two links, and no group is itself an item of another.
    roots = lambda: edges.select(F.col("v").alias("u")).distinct()
    while not edges.select("u").union(roots()).groupBy("u").count().where("count > 1").isEmpty():
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = cut_lineage(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                            .where("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(small.where("u != v").distinct())
    return edges.select(F.col("u").alias("item"), F.col("v").alias("group")).union(
        edges.select(F.col("v").alias("item"), F.col("v").alias("group")).distinct())


def shared_buckets(entries: DataFrame) -> DataFrame:
    """The distinct (bucket, item) entries of buckets with more than one item, and the bucket's ``size``.

    Very similar items meet in many buckets.  Buckets that hold the same items
    become one, numbered by a hash of those items, so such items are compared once.
    """
    in_bucket = Window.partitionBy("bucket")
    # Most buckets have one item.  Repeats are only looked for in the others.
    several = entries.select("bucket", "item", F.min("item").over(in_bucket).alias("low"), F.max("item").over(in_bucket).alias("high"))
    sized = several.where("low < high").select("bucket", "item").distinct().select(
        "item", F.count("*").over(in_bucket).alias("size"),
                           F.bit_xor(F.xxhash64("item")).over(in_bucket).alias("bucket"))
    return cut_lineage(sized.select("bucket", "item", "size").distinct())


def group_similar(shared: DataFrame, contents: DataFrame,
                  link: Callable[[list], Iterable[tuple[int, int]]]) -> DataFrame:
    """``item`` and ``group`` of all items that are linked to another one.

    ``shared`` comes from ``shared_buckets`` with distinct entries, and
    ``contents`` has the ``content`` of each ``item``.  ``link`` gets the contents
    of some items, as Arrow scalars, and returns pairs of positions that connect
    all similar ones.
    """
    tiles = F.ceil(F.col("size") / TILE_ITEMS).cast("int")
    own = F.pmod(F.xxhash64("item"), tiles).cast("int")
    task = ["bucket", "low", "high"]
    dealt = (shared.select("bucket", "item", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "item")
             .join(contents, "item").select(*task, "item", "content"))

    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, items, held = None, [], []

        def found() -> pa.RecordBatch:
            pairs = [(items[i], items[j]) for i, j in link(held)] if len(held) > 1 else []
            a, b = zip(*pairs) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for key, item, content in zip(keys, batch.column(3).to_pylist(), batch.column(4)):
                if key != current:
                    yield found()
                    current, items, held = key, [], []
                items.append(item)
                held.append(content)
        yield found()

    links = dealt.repartition(*task).sortWithinPartitions(*task).mapInArrow(links_of, "a long, b long")
    return connected_components(links)
