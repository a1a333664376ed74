"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized once and cut where they exceed a sequence.  Packing
then runs in supersteps over lengths, longest first: all pieces of one length
look for their successor among the gaps, the smallest gap that holds them.
Pieces of equal length are interchangeable, and so are gaps of equal size, so
a superstep matches ranks with ranks: the r-th piece of a length goes to the
r-th free sequence, which settles conflicts without any exchange.  The gaps
shrink, and the next superstep starts.  There are no more lengths than tokens
in a sequence, so the matching needs only a table of counts, whose size is
independent of the data; the pieces themselves are ranked and joined with it
across the cluster.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from docsentinel.llm.numbering import number_rows
from docsentinel.llm.workers import return_memory
from docsentinel.session import cut_lineage
from docsentinel.sources.tables import read_table

END = (0).to_bytes(4, "little")
#: Words whose ids a worker remembers, slots in which it notes new words, and characters that it tokenizes at once.
CACHE_WORDS = 250_000
MET_SLOTS = 1 << 22
GROUP_CHARS = 2_000_000
PUNCTUATION = string.punctuation
#: Latin letters whose lower case is one letter.
LATIN_WORD = "^[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+$"
#: Byte-level tokenizers write a byte as the Latin-1 character of that number, and bytes
#: without a printable one as the characters from 256 on.
BYTE_CHARS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def _listed(values: pa.Array) -> list:
    """The values, none of them null; several times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Token ids of texts, for lower-casing byte-level tokenizers that split at white space.

    Most words of a corpus are repeats.  Arrow finds the distinct words of a group
    of texts, and each is tokenized once.  From the second group with a word on,
    its ids, as little-endian 32-bit numbers, are remembered.  A new word of Latin
    letters, perhaps with ASCII punctuation after it, goes straight to the
    tokenizer's model; all others pass through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}
        self.met = bytearray(MET_SLOTS)  # 1 at the hashes of words that were new before

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of Latin letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARS)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(word)])

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        stems = pc.utf8_rtrim(pa.array(words, pa.string()), PUNCTUATION)
        latin = _listed(pc.match_substring_regex(stems, LATIN_WORD))
        lower = _listed(pc.utf8_lower(stems))
        letters = {stem: self.known.get(stem) or self._letters(stem) for stem in set(compress(lower, latin))}
        # A letter and its lower case have the same number of characters here.
        tails = [word[len(stem):] if known else word for word, stem, known in zip(words, lower, latin)]
        whole = list(set(tails))
        encoded = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        rest = {word: b"".join([self.packed[i] for i in e.ids]) for word, e in zip(whole, encoded)}
        ids = {word: letters[stem] + rest[tail] if known else rest[tail]
               for word, stem, tail, known in zip(words, lower, tails, latin)}
        self._remember(ids)
        return ids

    def _remember(self, ids: dict[str, bytes]) -> None:
        for word, own in ids.items():
            slot = hash(word) % MET_SLOTS
            if not self.met[slot]:
                self.met[slot] = 1
            elif len(self.known) < CACHE_WORDS:
                self.known[word] = own

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words = _listed(coded.dictionary)
        ids = list(map(self.known.get, words))
        new = self._encode_new([word for word, found in zip(words, ids) if found is None])
        ids = [new[word] if found is None else found for word, found in zip(words, ids)]
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy()))
        data = memoryview(joined.buffers()[2] or b"")
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        for start, end in pairwise(ends[first].tolist()):
            yield bytes(data[start:end])


@dataclass
class Definition:
    """A tokenizer definition, broadcast to workers.

    A worker keeps a broadcast value between the tasks that use it and drops it
    before the first one that does not, and the encoder's memory goes with it.
    """

    text: str

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.text)


def _grouped(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in groups of about ``GROUP_CHARS`` characters."""
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // GROUP_CHARS, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield texts.slice(start, end - start)


def tokenize_pieces(df: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts and checksums of every document's pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizer definition, read on the driver.  A
    document is the ids of its text, then id 0; a null text is empty.  Returns
    the key, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers).
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(Definition(file.read()))
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        encoder = definition.value.encoder

        def documents(texts: pa.Array) -> Iterator[bytes]:
            for group in _grouped(texts):
                for ids in encoder.encode(group):
                    yield ids + END
                return_memory()

        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(documents(batch.column(1))):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=schema.names)

    return df.select(key, text).mapInArrow(tokenize, schema)


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit matching of ``counts[length]`` pieces with sequences.

    Returns (length, first rank, end rank, first sequence, offset): of the
    pieces with that length, the one at ``first rank + i`` goes to sequence
    ``first sequence + i`` at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, sequences)
    sizes: list[int] = []  # the keys of gaps, in order
    placed, opened = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            insort(sizes, gap)
        gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            successor = bisect_left(sizes, length)
            if successor == len(sizes):
                new = -(-(end - rank) // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            gap = sizes[successor]
            first, free = gaps[gap].pop()
            n = min(free, end - rank)
            if n < free:
                gaps[gap].append((first + n, free - n))
            elif not gaps[gap]:
                del gaps[gap], sizes[successor]
            placed.append((length, rank, rank + n, first, capacity - gap))
            if gap > length:
                put(gap - length, first, n)
            rank += n
    return placed


def pack(pieces: DataFrame, capacity: int, row_id: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, so that sequences hold ``capacity`` at most.

    ``length`` must lie between 1 and ``capacity``.  ``pieces`` is read three
    times, so it should be a stored table or a checkpoint.  An empty table
    stays empty.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    places = pieces.sparkSession.createDataFrame(
        match_lengths(counts, capacity),
        "_length long, _first_rank long, _end_rank long, _first_sequence long, offset long")
    ranked = number_rows(pieces, length, row_id, "_rank")
    here = ((F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_first_rank"))
            & (F.col("_rank") < F.col("_end_rank")))
    return (ranked.join(places, here)
            .withColumn("sequence_id", F.col("_first_sequence") + F.col("_rank") - F.col("_first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(df: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every document, in pieces where it is longer than a sequence, with its place.

    Rows that repeat a key are packed each on their own.  Columns other than
    the key and the text are not read.
    """
    pieces = cut_lineage(tokenize_pieces(df, tokenizer, capacity, key, text))
    return pack(pieces, capacity, [key, "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens.  The tokenizer definition
    defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
