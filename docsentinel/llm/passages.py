"""Removal of passages that an earlier document already has.

A passage is a run of at least ``window`` words that occurs in several
documents.  Hashes of short word sequences serve as seeds: of all sequences in a
window, the one with the smallest hash is its seed, so equal windows have equal
seeds.  Neighbouring windows mostly share a seed and form one stretch.

Documents meet at their seeds.  Stretches that are equal as a whole are found at
once, and their number does not matter.  Where stretches around one seed differ,
the match is extended both ways from the seed, window by window.  What an
extension has in common with others is found by grouping, so no pair of
documents is ever formed.  Windows that overlap join into maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsentinel.session import cut_lineage, run_folder
from docsentinel.sources.csv_io import materialize
from docsentinel.sources.tables import read_table

WINDOW_WORDS = 50
#: Words of a seed.  The shorter they are, the longer the stretches, and the more of them meet by chance.
SEED_WORDS = 20
#: An odd number, so that it has an inverse among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class WordHashes:
    """Hashes of all word sequences of one text, from sums over its words."""

    def __init__(self, words: list[bytes]):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(words)))])
        self.shifts = _powers(_INVERSE, len(words))

    def sequences(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """A hash for each sequence from ``start`` up to ``end``, wherever in the text it is."""
        shifts = self.shifts[start]
        return _mixed((self.sums[end] - self.sums[start][:len(shifts)]) * shifts)

    def windows(self, size: int) -> np.ndarray:
        return self.sequences(slice(0, len(self.shifts) - size + 1), slice(size, None))


def seeds_of_windows(hashes: WordHashes, window: int, seed: int) -> np.ndarray:
    """The smallest hash of ``seed`` words inside each window."""
    lowest, width, want = hashes.windows(seed), 1, window - seed + 1
    while width < want:
        step = min(width, want - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def find_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                           seed: int = SEED_WORDS) -> DataFrame:
    """Windows of each text whose words also stand in a row with a smaller key.

    Returns ``key``, ``text_id`` (a hash of the text) and ``ranges``, the first
    and end word of runs of words that such windows cover.  Runs may overlap, and
    texts without any are left out.
    """
    keyed = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text")).where(
        "key is not null and text is not null")
    own = [T.StructField("key", df.schema[key].dataType), T.StructField("text_id", T.LongType())]

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = [np.empty(0, np.int64)], [np.empty((4, 0), np.uint64)]
            for row, value in enumerate(batch.column(2)):
                words = words_of(value.as_py())
                if len(words) < window:
                    continue
                hashes = WordHashes(words)
                seeds = seeds_of_windows(hashes, window, seed)
                start = np.concatenate([[0], np.flatnonzero(seeds[1:] != seeds[:-1]) + 1])
                count = np.diff(start, append=len(seeds))
                content = hashes.sequences(start, start + count + window - 1)
                rows.append(np.full(len(start), row))
                parts.append(np.array([start.astype(np.uint64), count.astype(np.uint64), seeds[start], content]))
            start, count, seeds, content = np.concatenate(parts, axis=1)
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32)), _signed(seeds), _signed(content)],
                names=["key", "text_id", "start", "windows", "seed", "content"])

    stretches = materialize(keyed.mapInArrow(stretch, T.StructType([
        *own, T.StructField("start", T.IntegerType()), T.StructField("windows", T.IntegerType()),
        T.StructField("seed", T.LongType()), T.StructField("content", T.LongType())])), run_folder(df.sparkSession, "stretches"))

    # Stored tables join here, as Spark splits the hot keys of those only.
    met = cut_lineage(stretches.groupBy("seed").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                      .where("low < high").select("seed"))
    meeting = cut_lineage(stretches.join(met, "seed"))
    # Equal stretches count once from here on; the first row that has one may still repeat parts of others.
    alike = cut_lineage(meeting.groupBy("seed", "content").agg(F.min("key").alias("first"), F.max("key").alias("last")))
    differing = cut_lineage(alike.groupBy("seed").agg(F.min("first").alias("low"), F.max("first").alias("high"))
                            .where("low < high").select("seed", F.lit(True).alias("extend")))
    shared = cut_lineage(alike.join(differing, "seed", "left").where("first < last or extend").select(
        "seed", "content", "first", F.coalesce("extend", F.lit(False)).alias("extend")))
    found = cut_lineage(meeting.join(shared, ["seed", "content"]).where("key > first or extend")
                        .select("key", "text_id", "start", "windows", (F.col("key") > F.col("first")).alias("whole")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of the listed stretches."""
        for batch in batches:
            for row, value in enumerate(batch.column(2)):
                hashes = WordHashes(words_of(value.as_py()))
                starts = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in batch.column(3)[row].as_py()])
                seeds, content = seeds_of_windows(hashes, window, seed)[starts], hashes.windows(window)[starts]
                at = pa.array(np.full(len(starts), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts.astype(np.int32)),
                     _signed(seeds), _signed(content)], names=["key", "text_id", "start", "seed", "content"])

    unsettled = cut_lineage(found.where("not whole").groupBy("key", "text_id").agg(
        F.collect_set(F.struct("start", "windows")).alias("stretches")))
    extended = cut_lineage(keyed.join(unsettled, ["key", "text_id"]).mapInArrow(extend, T.StructType([
        *own, T.StructField("start", T.IntegerType()), T.StructField("seed", T.LongType()), T.StructField("content", T.LongType())])))
    first = cut_lineage(extended.groupBy("seed", "content").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                        .where("first < last").drop("last"))
    repeated = extended.join(first, ["seed", "content"]).where("key > first")

    covered = found.where("whole").select("key", "text_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))
    return (covered.union(repeated.select("key", "text_id", "start", F.col("start") + window))
            .groupBy("key", "text_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))


def drop_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                           seed: int = SEED_WORDS) -> DataFrame:
    """Texts without the passages that a row with a smaller key already has.

    Returns the key, ``n_words``, ``removed`` (first and end word of each maximal
    run that goes) and the text, its remaining words joined by single spaces.  A
    word goes if it lies in some ``window`` consecutive words that also stand in
    a row with a smaller key.  Input texts decide, not what is left of them.

    Rows stay one to one, and other columns are not read.  A null text has no
    words and becomes empty.  Texts shorter than a window stay whole.  Rows with a
    null key take no part: they keep all words and remove none.  Rows that share
    a key do not remove each other's passages.
    """
    if not 0 < seed <= window:
        raise ValueError("a seed has at least one word and fits into a window")
    found = cut_lineage(find_repeated_passages(df, key, text, window, seed))
    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("removed", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
        T.StructField(text, T.StringType())])
    ranges_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for value, ranges in zip(batch.column(1), batch.column(2)):
                words = words_of(value.as_py())
                counts.append(len(words))
                runs: list[dict[str, int]] = []
                for r in sorted(ranges.as_py() or [], key=lambda r: r["start"]):
                    if runs and r["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], r["end"])
                    else:
                        runs.append(r)
                for run in reversed(runs):
                    del words[run["start"]:run["end"]]
                removed.append(runs)
                texts.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, ranges_type), pa.array(texts, pa.string())],
                names=schema.names)

    return (rows.join(found, ["key", "text_id"], "left").select("key", "text", "ranges")
            .mapInArrow(remove, schema))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of all documents before and after removal of passages of 50
    words that an earlier document has, and a digest of the words that stay."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
