"""Removal of lines that repeat, with small differences, anywhere in a corpus.

Lines are compared by their words in lower case.  Those that share a key are
candidates, their edit similarity decides, and each connected group of lines
keeps its first occurrence.  A short line has a key for the whole line and one for
each word left out, so any two that differ in one word meet.  Longer lines have
keys from samples of a few words.  A word is drawn by its hash, so similar lines
mostly draw the same ones, and more often the longer it is, since edits count by
characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsentinel.llm.contamination import WORD_BYTES
from docsentinel.llm.grouping import group_similar, join_measured, shared_buckets
from docsentinel.llm.workers import return_memory
from docsentinel.session import cut_lineage, run_folder
from docsentinel.sources.csv_io import materialize
from docsentinel.sources.tables import read_table

#: As for benchmark passages, but lines stay apart.
_NORMAL = WORD_BYTES[:10] + b"\n" + WORD_BYTES[11:]
#: A character of a script without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\U00020000-\U0003ffff]")
#: Shorter lines are copies only if all their words are equal.
MIN_WORDS = 5
MIN_SIMILARITY = 0.8
#: Lines up to this many words have keys with one word left out.
MAX_LEFT_OUT = 10
#: Lines from this many words on have keys from samples.  The ranges overlap, as similar lines differ in length.
MIN_SAMPLED = 8
SAMPLES = 12
SAMPLE_WORDS = 4
#: Words of a line that samples are drawn from, a power of two.
THINNED_WORDS = 32
#: Words up to this many bytes are hashed together.
VECTOR_BYTES = 20
#: What each last byte adds to a CRC-32.
_CRC_TABLE = np.array([zlib.crc32(bytes([i ^ 0xFF])) ^ 0xFF000000 for i in range(256)], np.uint32)
#: Distances from one line to at least so many others are computed together, for so many at once, if it is not longer.
MIN_TOGETHER = 6
LINES_TOGETHER = 256
MAX_TOGETHER_CHARS = 5000


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, one to one."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _draw(words: np.ndarray, shares: np.ndarray, seed: int) -> np.ndarray:
    """A number from 0 for each 32-bit word hash, the same in all lines; words with small ``shares`` tend to have small ones."""
    words = words + np.uint32(seed * 0x9E3779B1 & 0xFFFFFFFF)
    words = (words ^ words >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    words = (words ^ words >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    uniform = ((words ^ words >> np.uint32(16)) >> np.uint32(8)).astype(np.float32) * np.float32(2 ** -24)
    return (0 - np.log(uniform + np.float32(2 ** -25))) * shares


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word in a buffer.  One byte of all words is added after the other; the few long words take turns."""
    by_length = np.argsort(np.minimum(lengths, VECTOR_BYTES + 1).astype(np.uint8), kind="stable")[::-1]
    first = starts[by_length]
    own = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for place, n in enumerate(len(lengths) - np.cumsum(np.bincount(lengths.clip(max=VECTOR_BYTES)))[:-1]):
        own[:n] = _CRC_TABLE[own[:n].astype(np.uint8) ^ data[first[:n] + place]] ^ own[:n] >> np.uint32(8)
    hashes = np.empty_like(own)
    hashes[by_length] = ~own
    for at in np.flatnonzero(lengths > VECTOR_BYTES).tolist():
        hashes[at] = zlib.crc32(data[starts[at]:starts[at] + lengths[at]])
    return hashes


def sampled_keys(lines: list[bytes], counts: list[int]) -> np.ndarray:
    """``SAMPLES`` keys of each line, from ``SAMPLE_WORDS`` of its words in their order.  ``counts`` has their numbers of words."""
    data = np.frombuffer(b" ".join(lines) + b" ", np.uint8)
    ends = np.flatnonzero(data == ord(" "))
    lengths = np.diff(ends, prepend=-1) - 1
    hashes, shares = word_hashes(data, ends - lengths, lengths), 1 / lengths.astype(np.float32)
    # Long lines are thinned out to the same number of words first.  Numbers from 0 sort like their bits.
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), counts)
    drawn = np.argsort(line << np.uint64(32) | _draw(hashes, shares, 0).view(np.uint32), kind="stable")
    # Repeats of a word in a line are drawn one after the other, and the first one counts.
    drawn = drawn[np.append(True, (np.diff(hashes[drawn]) != 0) | (np.diff(line) != 0))]
    counts = np.bincount(line[drawn].astype(np.int64), minlength=len(lines))
    column = np.arange(THINNED_WORDS, dtype=np.int32)
    inside = column < counts[:, None]
    at = np.where(inside, drawn[np.minimum((np.cumsum(counts) - counts)[:, None] + column, len(drawn) - 1)], len(ends))
    at.sort(axis=1)
    at = np.minimum(at, len(ends) - 1)
    hashes, shares = np.where(inside, hashes[at], np.uint32(0)), np.where(inside, shares[at], np.float32(np.inf))
    words = _mixed(hashes.astype(np.uint64))
    keys = np.empty((len(lines), SAMPLES), np.int64)
    for sample in range(SAMPLES):
        # The last bits of each number give way to its column.
        draw = _draw(hashes, shares, sample + 1).view(np.int32) & np.int32(-THINNED_WORDS) | column
        chosen = np.sort(np.partition(draw, SAMPLE_WORDS - 1, axis=1)[:, :SAMPLE_WORDS] & np.int32(THINNED_WORDS - 1), axis=1)
        key = np.full(len(lines), sample, np.uint64)
        for word in np.take_along_axis(words, chosen, axis=1).T:
            key = _mixed(key * np.uint64(3) + word)
        keys[:, sample] = key.view(np.int64)
    return keys


def line_keys(lines: list[bytes]) -> list[np.ndarray]:
    """Keys of each line, given as words with one space between; similar lines nearly always have one in common."""
    keys = [np.empty(0, np.int64)] * len(lines)
    counts = [line.count(b" ") + 1 for line in lines]
    long = [i for i, count in enumerate(counts) if count >= MIN_SAMPLED]
    if long:
        for i, own in zip(long, sampled_keys([lines[i] for i in long], [counts[i] for i in long])):
            keys[i] = own
    for i, count in enumerate(counts):
        if count <= MAX_LEFT_OUT:
            words = lines[i].split()
            shorter = {_line_id(lines[i]), *(_line_id(b" ".join(words[:at] + words[at + 1:])) for at in range(count))}
            keys[i] = np.concatenate([keys[i], np.fromiter(shorter, np.int64)])
    return keys


def candidate_keys(lines: list[list[bytes]]) -> list[np.ndarray]:
    """The ``line_keys`` of lines given as lists of words."""
    return line_keys([b" ".join(words) for words in lines])


def edit_distance(a: str, b: str, limit: float = float("inf")) -> int:
    """Levenshtein distance, or some number above ``limit`` if it exceeds that.

    A column of the table is two bit vectors: where the next value is one more,
    and where it is one less."""
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    ones = more = (1 << len(a)) - 1
    less = 0
    for start in range(0, len(b), 16):
        for char in b[start:start + 16]:
            same = places.get(char, 0)
            diagonal = ((same & more) + more ^ more) | same | less
            right_more = (less | ones ^ (diagonal | more)) << 1 | 1
            more, less = ((more & diagonal) << 1 | ones ^ (diagonal | right_more)) & ones, right_more & diagonal & ones
        left = len(b) - start - 16
        if 0 < left < len(a):
            # Values never fall along a diagonal, and this one ends at the distance.
            above = (1 << len(a) - left) - 1
            least = start + 16 + (more & above).bit_count() - (less & above).bit_count()
            if least > limit:
                return least
    return len(b) + more.bit_count() - less.bit_count()


def character_places(text: str) -> dict[str, bytes]:
    """The places of each character as bits, in whole bytes with a free bit at the end."""
    places: dict[str, int] = {}
    for i, char in enumerate(text):
        places[char] = places.get(char, 0) | 1 << i
    return {char: bits.to_bytes(len(text) // 8 + 1, "little") for char, bits in places.items()}


def edit_distances(texts: list[str], places: list[dict[str, bytes]], b: str) -> list[int]:
    """Levenshtein distances of ``b`` to all texts, given their ``character_places``.

    The same steps as in ``edit_distance``, with the columns of all texts in one long
    number.  The free bits keep what one text carries over from the next text.
    """
    widths = [len(a) // 8 + 1 for a in texts]
    none = [bytes(width) for width in widths]
    join = lambda parts: int.from_bytes(b"".join(parts), "little")
    same_as = {char: join([own.get(char, no) for own, no in zip(places, none)]) for char in set(b)}
    ones = join([((1 << len(a)) - 1).to_bytes(width, "little") for a, width in zip(texts, widths)])
    first = join([b"\1" + no[1:] for no in none])
    more, less = ones, 0
    for char in b:
        same = same_as[char]
        diagonal = ((same & more) + more ^ more) | same | less
        right_more = (less | ones ^ ((diagonal | more) & ones)) << 1 | first
        right_less = (more & diagonal) << 1
        more = (right_less | ones ^ ((diagonal | right_more) & ones)) & ones
        less = right_more & diagonal & ones
    size = sum(widths)
    more_bytes, less_bytes = more.to_bytes(size, "little"), less.to_bytes(size, "little")
    distances, at = [], 0
    for width in widths:
        part = slice(at, at + width)
        distances.append(len(b) + int.from_bytes(more_bytes[part]).bit_count() - int.from_bytes(less_bytes[part]).bit_count())
        at += width
    return distances


#: Words to skip in two lines, at most 3 in each, until they match again.
_SKIPS = sorted(((x, y) for x in range(4) for y in range(4) if x or y), key=sum)


def edits_by_words(a: str, b: str, limit: float = float("inf")) -> int:
    """Edits that surely suffice to turn one text into the other, or some number above ``limit``.

    Walks through the words of both.  Where they differ, it skips to the nearest
    words that match, a few at most, and replaces what lies between.
    """
    left, right = a.split(" "), b.split(" ")
    n, m = len(left), len(right)
    # What follows the last words matches nothing.
    left += [None] * 4
    right += [0] * 4
    i = j = edits = 0
    while i < n and j < m:
        if left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        for x, y in _SKIPS:
            if left[i + x] == right[j + y]:
                break
        else:
            x = y = 1
        edits += max(sum(map(len, left[i:i + x])) + x, sum(map(len, right[j:j + y])) + y)
        if edits > limit:
            return edits
        i, j = i + x, j + y
    return edits + max(sum(map(len, left[i:n])) + n - i, sum(map(len, right[j:m])) + m - j)


def _room(a: str, b: str, min_similarity: float) -> float:
    """The edits that leave that share of the longer text; the bound itself passes, whatever its rounding."""
    return (1 - min_similarity) * max(len(a), len(b)) + 1e-6


def similar(a: str, b: str, min_similarity: float = MIN_SIMILARITY) -> bool:
    """Whether the edits from one to the other leave that share of the longer text."""
    room = _room(a, b, min_similarity)
    if abs(len(a) - len(b)) > room:
        return False
    if edits_by_words(a, b, room) <= room:
        return True
    start = len(commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(commonprefix([a[::-1], b[::-1]]))
    return edit_distance(a[:len(a) - end], b[:len(b) - end], room) <= room


def clean_lines(text: str) -> list[bytes]:
    """The words of each line with one space between: digits, letters in lower case and non-ASCII characters."""
    data = text.encode("utf-8", "replace").translate(_NORMAL)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return [line.strip() for line in data.split(b"\n")]


def compared_words(line: bytes) -> bytes:
    """The line with every character of a script without spaces as a word of its own."""
    if line.isascii() or not _UNSPACED.search(text := line.decode()):
        return line
    return b" ".join(_UNSPACED.sub(r" \g<0> ", text).encode().split())


def _line_id(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def find_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to drop: ``key`` and ``lines``, their numbers from 0 in order.

    Of each group of similar lines, the occurrence with the smallest key and
    line number stays.  Documents that lose no line are left out.
    """
    lines = materialize(df.select(F.col(key).alias("key"), text).mapInArrow(_hash_lines, T.StructType([
        T.StructField("key", df.schema[key].dataType), T.StructField("number", T.IntegerType()),
        T.StructField("line_id", T.LongType()), T.StructField("buckets", T.ArrayType(T.LongType()))])),
        run_folder(df.sparkSession, "lines"))
    distinct = cut_lineage(lines.groupBy("line_id").agg(
        F.min(F.struct("key", "number")).alias("first"), F.count("*").alias("uses")))
    # A line has its buckets once for each batch it is in.
    shared = shared_buckets(lines.select(F.explode("buckets").alias("bucket"), F.col("line_id").alias("item")))

    wanted = cut_lineage(shared.select(F.col("item").alias("line_id")).distinct())
    holders = cut_lineage(join_measured(distinct, wanted, "line_id", "left_semi").select(
        F.col("first.key").alias("_key")).distinct())
    found = (join_measured(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), holders, "_key", "left_semi")
             .select("_text").mapInArrow(_read_lines, "item long, content string"))
    contents = cut_lineage(join_measured(found, wanted.withColumnRenamed("line_id", "item"), "item", "left_semi")
                           .dropDuplicates(["item"]))

    groups = group_similar(shared, contents, similar_lines).withColumnRenamed("item", "line_id")
    grouped = distinct.join(groups, "line_id", "left").withColumn("group", F.coalesce("group", "line_id"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.sum("uses").alias("uses")).where("uses > 1")
    repeated = cut_lineage(grouped.select("line_id", "group").join(kept, "group").select("line_id", "kept"))
    return (lines.select("key", "number", "line_id").join(repeated, "line_id")
            .where(F.struct("key", "number") != F.col("kept"))
            .groupBy("key").agg(F.sort_array(F.collect_set("number")).alias("lines")))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, identity and candidate keys of every line with words; short
    lines have no keys, and those of a line that repeats in a batch are written once."""
    return_memory()
    for batch in batches:
        seen: set[int] = set()
        for rows in _document_groups(batch.column(1)):
            documents, numbers, ids, new, new_at = [], [], [], [], []
            for row, text in rows:
                for number, line in enumerate(clean_lines(text)):
                    if line:
                        documents.append(row)
                        numbers.append(number)
                        ids.append(_line_id(line))
                        if ids[-1] not in seen:
                            seen.add(ids[-1])
                            compared = compared_words(line)
                            if compared.count(b" ") + 1 >= MIN_WORDS:
                                new_at.append(len(ids) - 1)
                                new.append(compared)
            keys = line_keys(new)
            sizes = np.zeros(len(ids) + 1, np.int32)
            sizes[np.array(new_at, np.int64) + 1] = list(map(len, keys))
            buckets = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate([np.empty(0, np.int64), *keys]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(documents, pa.int64())), pa.array(numbers, pa.int32()),
                pa.array(ids, pa.int64()), buckets],
                names=["key", "number", "line_id", "buckets"])


def _document_groups(texts: pa.Array, characters: int = 500_000) -> Iterator[list[tuple[int, str]]]:
    group, size = [], 0
    for row, value in enumerate(texts):
        group.append((row, value.as_py() or ""))
        size += len(group[-1][1])
        if size > characters:
            yield group
            group, size = [], 0
    yield group


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _document_groups(batch.column(0)):
            found = [line for _, text in rows for line in clean_lines(text) if line]
            yield pa.RecordBatch.from_arrays([
                pa.array(map(_line_id, found), pa.int64()), pa.array(found, pa.binary()).cast(pa.string())], names=["item", "content"])


class _Lines:
    """Lines to compare with each other."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.places: dict[int, dict[str, bytes]] = {}

    def _places(self, at: int) -> dict[str, bytes]:
        if at not in self.places:
            self.places[at] = character_places(self.texts[at])
        return self.places[at]

    def similar_to(self, at: int, others: set[int]) -> list[int]:
        """The others that are similar to the line at ``at``."""
        text = self.texts[at]
        found, unsure = [], []
        for i in others:
            room = _room(text, self.texts[i], MIN_SIMILARITY)
            if abs(len(text) - len(self.texts[i])) <= room:
                (found if edits_by_words(text, self.texts[i], room) <= room else unsure).append(i)
        if len(unsure) < MIN_TOGETHER or len(text) > MAX_TOGETHER_CHARS:
            return found + [i for i in unsure if similar(text, self.texts[i])]
        for start in range(0, len(unsure), LINES_TOGETHER):
            part = unsure[start:start + LINES_TOGETHER]
            distances = edit_distances([self.texts[i] for i in part], [self._places(i) for i in part], text)
            found += [i for i, edits in zip(part, distances) if edits <= _room(text, self.texts[i], MIN_SIMILARITY)]
        return found


def similar_lines(lines: list[pa.Scalar]) -> list[tuple[int, int]]:
    """Pairs of positions that connect all similar lines.  A line that was reached
    is not compared with its group again."""
    texts = _Lines([line.as_py() for line in lines])
    links, open_ = [], set(range(len(lines)))
    while open_:
        waiting = [open_.pop()]
        while waiting and open_:
            at = waiting.pop()
            reached = texts.similar_to(at, open_)
            open_ -= set(reached)
            waiting += reached
            links += [(at, i) for i in reached]
    return links


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``df`` with repeated lines taken out of the text, and
    ``lines_dropped``, their numbers in the old text.

    One occurrence of each group of similar lines stays in the corpus, also when
    a document repeats its own line.  Lines of fewer than ``MIN_WORDS`` words
    go only if all words are equal, and lines without any word always stay.  A text that loses all lines becomes empty, and a null text
    stays null.  Keys should be unique: rows that repeat one lose the same lines.
    """
    drops = cut_lineage(find_repeated_lines(df, key, text).select(
        F.col("key").alias("_key"), F.col("lines").alias("lines_dropped")))
    joined = join_measured(df.drop("lines_dropped").withColumn("_key", F.col(key)), drops, "_key", "left")
    dropped = F.col("lines_dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), dropped)
    shorter = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return (joined.withColumn("_lines", F.when(dropped.isNotNull(), F.split(F.col(text), "\n")))
            .withColumn(text, F.when(dropped.isNull(), F.col(text)).otherwise(shorter))
            .withColumn("lines_dropped", F.coalesce(dropped, F.array().cast("array<int>"))).drop("_key", "_lines"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
