"""Near copies of documents by weighted MinHash signatures of their word shingles.

A document is the multiset of its five-word shingles.  Its BagMinHash signature
comes from Poisson processes, one for each shingle and range of weights
[0, 1), [1, 2), [2, 4), ...  A point of a process has a time, a component of
the signature and a weight; it counts if the shingle occurs more often than that
weight.  Each component keeps its earliest point, and processes stop once they
can no longer be earliest.  Two documents agree on a component with a
probability equal to their weighted Jaccard similarity.

Documents that agree on a band of components are candidates, and the true
overlap of their multisets decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsentinel.llm.contamination import words_of
from docsentinel.llm.grouping import group_similar, join_measured, shared_buckets
from docsentinel.llm.workers import return_memory
from docsentinel.session import cut_lineage
from docsentinel.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 20 bands of 5 components: of pairs with a similarity of 0.8, 99.96 % share a band.
BANDS = 20
BAND_ROWS = 5
COMPONENTS = BANDS * BAND_ROWS
#: Shingles that are signed together.
SIGNED_SHINGLES = 30_000
#: Shingles whose sharing is counted by one matrix product.
PRODUCT_COLUMNS = 2048


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-distributed 64-bit hashes of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def shingles(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles and how often each occurs.  A shorter text,
    if not empty, is one shingle."""
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(words) - size + 1 + i] + np.uint64(1)
    return np.unique(_mixed(rolled), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """BagMinHash signatures, one row for each multiset of (elements, weights).

    Multisets are independent; they are signed together because short arrays are slow.
    """
    owners = np.repeat(np.arange(len(bags)), [len(e) for e, _ in bags])
    elements, weights = (np.concatenate(x) for x in zip(*bags))
    # One process for each element and range of weights that starts below its weight.
    state, owner, excess, width = [], [], [], []
    low, high = 0, 1
    while (reached := weights > low).any():
        state.append(_mixed(elements[reached] + np.uint64(high)))
        owner.append(owners[reached] * COMPONENTS)
        excess.append((weights[reached] - low) / (high - low))
        width.append(np.full(reached.sum(), 1.0 * (high - low)))
        low, high = high, high * 2
    state, owner, excess, width = map(np.concatenate, (state, owner, excess, width))
    time = np.zeros(len(state))
    earliest = np.full(len(bags) * COMPONENTS, np.inf)
    points = np.zeros(len(bags) * COMPONENTS, np.uint64)
    while len(state):
        state = _mixed(state + np.uint64(0x9E3779B97F4A7C15))
        other = _mixed(state)
        time = time - np.log(_uniform(state)) / width
        component = owner + (other % np.uint64(COMPONENTS)).astype(np.int64)
        # The point counts if its weight, relative to the range, is one that the element reaches.
        counts = np.flatnonzero((_uniform(_mixed(other)) < excess) & (time < earliest[component]))
        np.minimum.at(earliest, component[counts], time[counts])
        won = counts[time[counts] == earliest[component[counts]]]
        points[component[won]] = state[won]
        going = time < earliest.reshape(-1, COMPONENTS).max(1)[owner // COMPONENTS]
        state, time, owner, excess, width = state[going], time[going], owner[going], excess[going], width[going]
    return points.reshape(-1, COMPONENTS)


def band_buckets(points: np.ndarray) -> np.ndarray:
    """A bucket number for each band of each signature."""
    buckets = np.tile(np.arange(BANDS, dtype=np.uint64), (len(points), 1))
    for row in range(BAND_ROWS):
        buckets = _mixed(buckets + points[:, row::BAND_ROWS])
    return buckets.view(np.int64)


def similar_sets(sets: list[pa.Scalar], min_similarity: float) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets with that Jaccard similarity.

    Elements in more than one set are the columns of a matrix, and its product
    with itself has the size of every intersection.
    """
    sizes = np.array([len(s) for s in sets])
    elements, column, uses = np.unique(np.concatenate([s.values.to_numpy() for s in sets]),
                                       return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[column] > 1
    column, owner = (np.cumsum(uses > 1) - 1)[column[shared]], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(np.count_nonzero(uses > 1)), PRODUCT_COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + PRODUCT_COLUMNS]))
        held = np.zeros((len(sets), PRODUCT_COLUMNS), np.float32)
        held[owner[part], column[part] - first] = 1
        common += held @ held.T
    similar = common >= min_similarity * (sizes[:, None] + sizes - common)
    links, open_ = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        waiting = [start] if open_[start] else []
        open_[start] = False
        while waiting:
            at = waiting.pop()
            reached = np.flatnonzero(similar[at] & open_)
            open_[reached] = False
            waiting += reached.tolist()
            links += [(at, i) for i in reached.tolist()]
    return links


def _text_id(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def find_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text",
                     min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns the key, ``class_id`` and ``keep``.  ``class_id`` is the smallest key
    among all documents linked to this one, directly or through others, by a
    weighted Jaccard similarity of at least ``min_similarity``.  ``keep`` marks
    one document of each group, the one with that key.

    Words are compared in lower case and without ASCII punctuation, so texts
    with the same words are copies, whatever their length.  Null texts and texts
    without words resemble nothing and form groups of their own.  Rows stay one
    to one; rows that repeat a key are each reported, and marked alike.
    Columns other than the key and the text are not read.

    Copies are reduced to one text before the search, so their number does not
    matter.
    """
    key_type = df.schema[key].dataType

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            ids: list[int | None] = []
            buckets: dict[int, np.ndarray] = {}
            waiting: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            size = 0

            def flush() -> None:
                if waiting:
                    buckets.update(zip(waiting, band_buckets(signatures(list(waiting.values())))))
                    waiting.clear()

            for value in batch.column(1):
                words = words_of(value.as_py())
                ids.append(_text_id(words) if words else None)
                if words and ids[-1] not in buckets and ids[-1] not in waiting:
                    waiting[ids[-1]] = shingles(words)
                    size += len(waiting[ids[-1]][0])
                    if size > SIGNED_SHINGLES:
                        flush()
                        size = 0
            flush()
            # The bands of a text that repeats are written once.
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()),
                 pa.array([buckets.pop(i, None) for i in ids], pa.list_(pa.int64()))], names=["key", "text_id", "bands"])

    signed = cut_lineage(df.select(key, text).mapInArrow(sign, T.StructType([
        T.StructField("key", key_type), T.StructField("text_id", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])))
    texts = signed.where("text_id is not null").groupBy("text_id").agg(
        F.min("key").alias("first"), F.any_value("bands", ignoreNulls=F.lit(True)).alias("bands"))
    shared = shared_buckets(texts.select(F.explode("bands").alias("bucket"), F.col("text_id").alias("item")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The multiset of each text as a set, in which repeats of a shingle are told apart."""
        return_memory()
        for batch in batches:
            ids, sets = [], []
            for value in batch.column(0):
                words = words_of(value.as_py())
                elements, weights = shingles(words)
                repeat = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                told = _mixed(np.repeat(elements, weights) + repeat.astype(np.uint64)) >> np.uint64(32)
                ids.append(_text_id(words))
                sets.append(told.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int32()))], names=["item", "content"])

    # Any document with a candidate text will do, so the first key of each text finds it.
    wanted = cut_lineage(shared.select(F.col("item").alias("text_id")).distinct().join(texts, "text_id")
                         .select(F.col("first").alias("_key")).distinct())
    contents = cut_lineage(
        join_measured(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), wanted, "_key", "left_semi")
        .select("_text").mapInArrow(collect, "item long, content array<int>").dropDuplicates(["item"]))

    groups = group_similar(shared, contents, lambda sets: similar_sets(sets, min_similarity))
    labels = cut_lineage(texts.select("text_id", "first").join(groups.withColumnRenamed("item", "text_id"), "text_id", "left")
                         .withColumn("group", F.coalesce("group", "text_id")))
    first = labels.groupBy("group").agg(F.min("first").alias("class_id"))
    classes = labels.join(first, "group").select("text_id", "class_id")
    own = F.coalesce(F.col("class_id"), F.col("key"))
    return signed.join(classes, "text_id", "left").select(
        F.col("key").alias(key), own.alias("class_id"), (F.col("key") == own).alias("keep"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return find_near_copies(read_table(spark, folder, "documents"))
