"""Benchmark passages inside training documents, found by one Aho-Corasick scan.

Texts are lower-cased (A-Z) and cut into words of digits, a-z and non-ASCII
characters.  Every run of ``window`` words of a benchmark item is one key of the
automaton; an item with fewer words is one key as a whole.  A key is a sequence
of word numbers, so the automaton reads a document once, word by word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsentinel.llm.workers import return_memory
from docsentinel.sources.tables import read_table

#: ASCII letters in lower case, digits and the bytes of other characters; all else is a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
#: Benchmark words in one automaton; about 1 KB of memory each in a Python worker.
WORDS_PER_AUTOMATON = 100_000
#: Largest benchmark, in bytes of text, that is sent to the executors.
MAX_BENCHMARK_BYTES = 256 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Matcher:
    """An automaton over the windows of some benchmark items."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        keys: dict[tuple[int, ...], set[str | None]] = {}
        for item_id, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                keys.setdefault(tuple(ids[i:i + window]), set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, owners in keys.items():
            self.automaton.add_word(key, (len(key), owners))
        self.automaton.make_automaton()
        self.empty = not keys

    def scan(self, words: list[bytes], hit: set[int], items: set[str | None]) -> None:
        """Add the positions of words inside an occurrence, and the items found."""
        if self.empty or not words:
            return
        number = self.numbers.get
        for end, (length, owners) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            hit.update(range(end - length + 1, end + 1))
            items.update(owners)


def passages(text: str, hit: set[int]) -> list[dict[str, int]]:
    """Runs of hit words as code point ranges (end exclusive) of the original text."""
    raw = text.encode("utf-8", "replace")
    out: list[dict[str, int]] = []
    points = at = 0
    last = -2
    for i, word in enumerate(re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))):
        if i in hit:
            start = points + len(raw[at:word.start()].decode())
            points, at = start + len(raw[word.start():word.end()].decode()), word.end()
            if last == i - 1:
                out[-1]["end"] = points
            else:
                out.append({"start": start, "end": points})
            last = i
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Per document: how much of it lies inside passages of the benchmark.

    Returns the key, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items`` (items with an occurrence), ``items_sha256`` (of their
    ids, sorted as strings and joined by commas), ``contaminated`` and
    ``passages`` (code point ranges in the original text).

    A null text has no words, in either table.  Items without an id are
    matched, but not counted in ``n_items``.  Repeated documents are each
    reported.  With an empty benchmark nothing is contaminated.  Other columns
    are not read.

    The benchmark is measured before it is sent to the executors.  Up to
    ``MAX_BENCHMARK_BYTES`` it is split into automata of bounded size, which
    workers build one after the other; a larger one raises ``ValueError`` and
    has to be passed in parts.
    """
    spark = docs.sparkSession
    item_rows = benchmark.select(F.col(item_key).cast("string").alias("id"), F.col(item_text).alias("text")).dropna(
        subset="text").distinct()
    size = item_rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts of {MAX_BENCHMARK_BYTES}")
    parts, room = [[]], WORDS_PER_AUTOMATON
    for row in item_rows.toLocalIterator():
        count = len(words_of(row.text))
        if count > room and parts[-1]:
            parts.append([])
            room = WORDS_PER_AUTOMATON
        parts[-1].append((row.id, row.text))
        room -= count
    sent = [spark.sparkContext.broadcast(p) for p in parts]

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()), T.StructField("n_items", T.LongType()),
        T.StructField("items_sha256", T.StringType()), T.StructField("contaminated", T.BooleanType()),
        T.StructField("passages", T.ArrayType(T.StructType([
            T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        only = Matcher(sent[0].value, window) if len(sent) == 1 else None
        for batch in batches:
            texts = batch.column(1)
            counts = [0] * len(texts)
            hits: list[set[int]] = [set() for _ in counts]
            found: list[set[str | None]] = [set() for _ in counts]
            for part in sent:
                matcher = only or Matcher(part.value, window)
                for i, value in enumerate(texts):
                    words = words_of(value.as_py())
                    counts[i] = len(words)
                    matcher.scan(words, hits[i], found[i])
            ids = [sorted(x for x in f if x is not None) for f in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array([len(h) for h in hits], pa.int64()),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in ids]),
                pa.array([bool(h) for h in hits]),
                pa.array([passages(texts[i].as_py(), h) if h else [] for i, h in enumerate(hits)],
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=schema.names)

    return docs.select(key, text).mapInArrow(scan, schema)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
