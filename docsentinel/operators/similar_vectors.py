"""Pairs of ids whose vectors point in almost the same direction.

Random hyperplanes give every vector a string of bits, and similar vectors agree
in most of them.  Bands of bits serve as keys of buckets.  The rows of a bucket are
compared together by a longer sketch of bits first, and only likely pairs by their
vectors.  Longer tables get longer bands, so that buckets stay small, and more
of them, so that as many pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from docsentinel.operators.scoring import vectors_to_matrix
from docsentinel.session import cut_lineage

SKETCH_BITS = 512
MIN_BAND_BITS, MAX_BAND_BITS = 10, 20
#: Rows of a bucket that stay together.
GROUP_ROWS = 4096
#: An id with more rows has groups of its own, which never meet each other.
BUSY_ROWS = 256
#: Comparisons of sketches that a worker makes at once.
COMPARED_AT_ONCE = 1 << 15


def band_plan(rows: int, min_similarity: float, recall: float) -> tuple[int, int]:
    """Bits of a band, and bands, that pairs at the least similarity share with that chance."""
    bits = min(MAX_BAND_BITS, max(MIN_BAND_BITS, ceil(log2(max(rows, 2)))))
    shared = (1 - acos(min_similarity) / pi) ** bits
    return bits, ceil(log(1 - recall) / log(1 - shared))


def cosine(a: str, b: str) -> Column:
    """Cosine similarity of two vector columns, in double precision."""
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _items(buckets: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The size of each bucket, and the rows, ids and sketches of all items one after another."""
    sizes = pc.fill_null(pc.list_value_length(buckets), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows, ids, sketches = buckets.flatten().flatten()
    bits = np.array(sketches.cast(pa.binary(SKETCH_BITS // 8)).to_numpy(zero_copy_only=False), f"V{SKETCH_BITS // 8}")
    return sizes, rows.to_numpy(), ids.to_numpy(), bits.view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def likely_pairs(buckets: pa.ListArray, others: pa.ListArray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of different ids whose sketches differ in at most ``limit`` bits.

    The items of a bucket (row, id and sketch) are compared with those of its
    counterpart in ``others``, or with each other where that is null.  Most buckets are
    small, so comparisons are made for many buckets at once.
    """
    sizes, rows, ids, sketches = _items(buckets)
    other_sizes, *other_items = _items(others)
    bucket, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(rows))
    following = np.where(others.is_null().to_numpy(zero_copy_only=False)[bucket], np.cumsum(sizes)[bucket] - at - 1, 0)
    # Every item meets a run of partners: where it starts, and how many they are.
    for partners, first, count in (((rows, ids, sketches), at + 1, following),
                                   (other_items, (np.cumsum(other_sizes) - other_sizes)[bucket], other_sizes[bucket])):
        partner_rows, partner_ids, partner_sketches = partners
        before = np.cumsum(count) - count
        start = 0
        while start < len(at):
            end = max(start + 1, int(np.searchsorted(before + count, before[start] + COMPARED_AT_ONCE, "right")))
            part = slice(start, end)
            i = np.repeat(at[part], count[part])
            j = np.arange(len(i)) + np.repeat(first[part] - before[part] + before[start], count[part])
            differ = np.bitwise_count(sketches[i] ^ partner_sketches[j]).sum(axis=1, dtype=np.int32)
            near = (differ <= limit) & (ids[i] != partner_ids[j])
            if near.any():
                yield rows[i[near]], partner_rows[j[near]]
            start = end


def similar_pairs(df: DataFrame, min_similarity: float = 0.9, key: str = "id", vector: str = "features",
                  recall: float = 0.99, seed: int = 42) -> DataFrame:
    """``id_a``, ``id_b`` and ``similarity`` for different ids with similar vectors.

    Two ids are linked when some row of one and some row of the other have a
    cosine similarity of at least ``min_similarity``, which must be above 0;
    ``similarity`` is the highest among their rows that met.  A pair at exactly
    that similarity is found with the chance ``recall``, closer pairs more
    surely, and no other pair is returned.  Null ids, null vectors and vectors of
    zeros are left out, and repeated rows don't matter.
    """
    usable = df.where(F.col(key).isNotNull() & F.exists(vector, lambda x: x != 0))
    rows = cut_lineage(usable.select(F.col(key).alias("id"), F.col(vector).alias("vector"),
                                     F.xxhash64(key, vector).alias("row")).dropDuplicates(["row"]))
    bits, bands = band_plan(rows.count(), min_similarity, recall)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    planes = df.sparkSession.sparkContext.broadcast(
        np.random.default_rng(seed).standard_normal((longest, max(bands * bits, SKETCH_BITS))))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 2.0 ** np.arange(bits)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                matrix, _ = vectors_to_matrix(part.column(1), longest)
                above = matrix @ planes.value > 0
                numbers = above[:, :bands * bits].reshape(-1, bits).astype(np.float64) @ powers
                keys = numbers.astype(np.int64).reshape(-1, bands) * bands + np.arange(bands)
                sketches = np.packbits(above[:, :SKETCH_BITS], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([s.tobytes() for s in sketches], pa.binary()),
                     pa.array(list(keys), pa.list_(pa.int64()))], names=["id", "row", "sketch", "bands"])

    signed = cut_lineage(rows.select("id", "vector", "row").mapInArrow(
        sign, "id string, row long, sketch binary, bands array<long>"))
    busy = signed.groupBy("id").count().where(F.col("count") > BUSY_ROWS).select("id", F.col("id").alias("busy"))
    entries = (signed.join(F.broadcast(busy), "id", "left")
               .select(F.explode("bands").alias("band"), F.coalesce("busy", F.lit("")).alias("owner"),
                       F.struct("row", F.xxhash64("id").alias("id"), "sketch").alias("item")))
    # Large buckets are cut into groups, and every group then meets the others of its band.
    large = cut_lineage(entries.groupBy("band", "owner").count().where(F.col("count") > GROUP_ROWS)
                        .select("band", "owner", F.ceil(F.col("count") / GROUP_ROWS).alias("groups")))
    group = F.coalesce(F.pmod("item.row", "groups"), F.lit(0))
    held = cut_lineage(entries.join(large, ["band", "owner"], "left").groupBy("band", "owner", group.alias("group"))
                       .agg(F.collect_list("item").alias("items")))
    further = held.where("owner != '' or group > 0").select(
        "band", F.col("owner").alias("owner_b"), F.col("group").alias("group_b"), F.col("items").alias("items_b"))
    met = (held.where("owner = '' and size(items) > 1").select(F.col("items").alias("items_a"), F.lit(None).cast(held.schema["items"].dataType).alias("items_b"))
           .union(held.join(further, "band")
                  .where("owner < owner_b or owner = '' and owner_b = '' and group < group_b").select("items", "items_b")))
    # Bits that differ at the least similarity, and four standard deviations more.
    differing = acos(min_similarity) / pi
    limit = SKETCH_BITS * differing + 4 * sqrt(SKETCH_BITS * differing * (1 - differing))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second in likely_pairs(batch.column(0), batch.column(1), limit):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(first, second)), pa.array(np.maximum(first, second))],
                                                 names=["row_a", "row_b"])

    pairs = cut_lineage(met.mapInArrow(likely, "row_a long, row_b long").distinct())
    sides = [rows.select(F.col("row").alias(f"row_{x}"), F.col("id").alias(f"id_{x}"), F.col("vector").alias(f"vector_{x}")) for x in "ab"]
    return (pairs.join(sides[0], "row_a").join(sides[1], "row_b").where(F.size("vector_a") == F.size("vector_b"))
            .select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), cosine("vector_a", "vector_b").alias("similarity")).where(F.col("similarity") >= min_similarity)
            .groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity")))
