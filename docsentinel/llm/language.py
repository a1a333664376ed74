"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its frequent n-grams.  The filters are
stored as slices: row r holds, as a bit mask, the languages whose filter has
bit r.  Looking an n-gram up takes one mask per hash function, and their
conjunction names all languages that have the n-gram.  A text belongs to the
language with the most hits once the hits expected by chance are taken off.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsentinel.llm.workers import return_memory
from docsentinel.sources.tables import read_table

UNKNOWN = "und"
#: Labelled rows of each language to learn from, about; chosen by a hash of the key.
TRAINING_ROWS = 5_000
#: Share of a language's n-grams that one n-gram must make up to count as frequent,
MIN_SHARE = 5e-6
#: and how that share must compare with the n-gram's share in any other language.
MIN_RATIO = 0.2
#: Rows of the filters, as a power of two, and the multipliers of the hash functions.
ROW_BITS = 21
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
#: Characters read at once.
PIECE = 1 << 20
#: N-grams counted together, about; a worker needs some 40 bytes for each.
COUNTED_NGRAMS = 1 << 21
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point, its lower-case letter in 16 bits, or a space."""
    table = np.full(0x110000, SPACE, np.uint64)
    for point in range(0x110000):
        if unicodedata.category(char := chr(point))[0] in "LM":
            table[point] = max(ord(char.lower()[0]) & 0xFFFF, SPACE + 1)
    return table


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Packed 3-grams and 4-grams of the words of a text, with one space at word ends."""
    for at in range(0, len(text), PIECE):
        piece = text[max(0, at - 3):at + PIECE]
        chars = _letters()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
        chars = np.concatenate([[np.uint64(SPACE)], chars, [np.uint64(SPACE)]])
        space = chars == SPACE
        chars = chars[~space | np.concatenate([[True], ~space[:-1]])]
        inner = chars[1:-1] != SPACE
        three = chars[:-2] << np.uint64(32) | chars[1:-1] << np.uint64(16) | chars[2:]
        yield three[inner]
        yield (three[:-1] << np.uint64(16) | chars[3:])[inner[:-1] & inner[1:]]


def count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams and their numbers, for one group of texts after the other."""
    found, size = [], 0
    for value in texts:
        for grams in ngrams(value.as_py()):
            found.append(grams)
            size += len(grams)
            if size >= COUNTED_NGRAMS:
                yield np.unique(np.concatenate(found), return_counts=True)
                found, size = [], 0
    if size:
        yield np.unique(np.concatenate(found), return_counts=True)


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[l // 64, r]`` has bit l % 64 set if the filter of ``languages[l]`` has bit r."""

    languages: list[str]
    slices: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
        """``owners[i]`` is the position of the language that has n-gram ``grams[i]``."""
        slices = np.zeros((max(1, -(-len(languages) // 64)), 1 << ROW_BITS), np.uint64)
        for row in cls._rows(grams):
            np.bitwise_or.at(slices, (owners // 64, row), np.uint64(1) << (owners % 64).astype(np.uint64))
        fill = np.array([np.mean(slices[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))])
        return cls(languages, slices, fill ** len(MULTIPLIERS))

    @staticmethod
    def _rows(grams: np.ndarray) -> list[np.ndarray]:
        return [grams * np.uint64(m) >> np.uint64(64 - ROW_BITS) for m in MULTIPLIERS]

    def hits(self, text: str) -> tuple[int, np.ndarray]:
        """Number of n-grams, and how many each language has beyond chance."""
        total, found = 0, np.zeros(len(self.languages))
        for grams in ngrams(text):
            rows = self._rows(grams)
            total += len(grams)
            for start, masks in zip(range(0, len(found), 64), self.slices):
                first, *others = (masks[row] for row in rows)
                for mask in others:
                    first &= mask
                found[start:start + 64] += [np.count_nonzero(first & np.uint64(1 << i)) for i in range(min(64, len(found) - start))]
        return total, np.maximum(0, (found - total * self.false_rate) / (1 - self.false_rate))


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Filters from labelled texts; rows without a text or a language are left out.

    Learns from about ``rows`` texts of each language, picked by a hash of the
    key, and from all of them where there are fewer.  A language holds at most
    ``2 / MIN_SHARE`` n-grams, so the filters have a fixed size.  Languages come
    in the order of their number of rows, which settles ties.
    """
    usable = (labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
              .dropna(subset=["text", "lang"]))
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r.lang for r in sizes]
    if not languages:
        return LanguageFilters.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    share = F.create_map(*[x for r in sizes for x in (F.lit(r.lang), F.lit(min(1.0, rows / r["count"])))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    picked = usable.where(draw < share[F.col("lang")]).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for language in pa.compute.unique(batch.column(1)).to_pylist():
                own = batch.column(0).filter(pa.compute.equal(batch.column(1), language))
                for grams, counts in count_ngrams(own):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                        names=["lang", "gram", "n"])

    counts = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    best = (shares.where(F.col("share") >= MIN_SHARE).groupBy("gram")
            .agg(F.max("share").alias("top"), F.collect_list(F.struct("lang", "share")).alias("found"))
            .select("gram", F.explode(F.filter("found", lambda x: x["share"] >= MIN_RATIO * F.col("top"))).alias("x"))
            .select("gram", "x.lang").toArrow())
    position = {name: i for i, name in enumerate(languages)}
    owners = np.array([position[x] for x in best.column("lang").to_pylist()], np.int64)
    return LanguageFilters.build(languages, best.column("gram").to_numpy().view(np.uint64), owners)


def identify_languages(df: DataFrame, filters: LanguageFilters, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns the key, ``lang_pred``, ``score`` (its share of all languages' hits)
    and ``coverage`` (the share of the text's n-grams that the language has).
    A text that is null or has no letter is ``und``, with a score of 0.  A text
    without a known n-gram gets the most common language, with a score of 0;
    with no language learned, all texts are ``und``.  Rows stay one to one, and
    other columns are not read.
    """
    sent = df.sparkSession.sparkContext.broadcast(filters)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("coverage", T.DoubleType())])

    def decide(text: str | None) -> tuple[str, float, float]:
        # Combining marks are part of words, but no letters of their own.
        if not sent.value.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, 0.0
        total, hits = sent.value.hits(text)
        best = int(np.argmax(hits))
        return sent.value.languages[best], float(hits[best] / max(hits.sum(), 1e-9)), float(hits[best] / max(total, 1))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            names, scores, coverage = zip(*[decide(t.as_py()) for t in batch.column(1)]) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(coverage, pa.float64())], names=schema.names)

    return df.select(key, text).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document.  A quarter of the labelled documents, chosen
    by id, is held out from learning to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = learn_languages(docs.where(~held_out))
    found = identify_languages(docs, filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "coverage")
