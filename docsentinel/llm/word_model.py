"""Log-bilinear language model, trained with noise-contrastive estimation.

Every word has a vector as context of the next one, and every outcome has a
vector and a bias; the score of an outcome is the product of both vectors plus
the bias.  Outcomes are the end of a text, the most frequent words, and classes
of all other words by their last letters; within a class, words share the
probability by their counts.

Training tells the outcomes that follow a context from noise.  Outcomes are few,
so what the corpus says about them is a table of counts of fixed size, which the
cluster sums over all texts, and noise needs no draws: its expected effect is
exact.  One matrix product then gives the normalised log probabilities of all
outcomes after all contexts, and scoring a token is a lookup.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsentinel.session import run_folder
from docsentinel.sources.csv_io import materialize
from docsentinel.sources.tables import read_table

#: Words with an outcome of their own, and classes for all others.
FREQUENT_WORDS = 1535
CLASSES = 512
OUTCOMES = 1 + FREQUENT_WORDS + CLASSES
END = 0
#: Words whose counts are sent to the executors; the counts of others are joined.
KNOWN_WORDS = 200_000
DIMENSION = 24
#: Noise outcomes for each true one, and steps of the optimiser.
NOISE = 20
STEPS = 80
LEARNING_RATE = 0.05

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def class_of(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


@dataclass(frozen=True)
class Parameters:
    context: np.ndarray
    outcome: np.ndarray
    bias: np.ndarray

    def scores(self) -> np.ndarray:
        """Score of every outcome (column) after every context (row)."""
        return self.context @ self.outcome.T + self.bias

    def log_probabilities(self) -> np.ndarray:
        """Natural log probability of every outcome after every context."""
        scores = self.scores()
        top = scores.max(1, keepdims=True)
        return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


def gradients(params: Parameters, counts: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascent direction of the noise-contrastive objective for each parameter.

    ``counts`` has how often each outcome follows each context, and ``noise``
    the noise expected there.
    """
    real = 1 / (1 + noise * np.exp(-np.clip(params.scores(), -60, 60)))
    error = counts - (counts + counts.sum(1, keepdims=True) * noise) * real
    return error @ params.outcome, error.T @ params.context, error.sum(0)


def fit(counts: np.ndarray) -> Parameters:
    """Parameters for a table of (context, outcome) counts, by the Adam optimiser."""
    outcome_counts = counts.sum(0, dtype=np.float64)
    shares = ((outcome_counts + 1) / (outcome_counts.sum() + len(outcome_counts))).astype(np.float32)
    rng = np.random.default_rng(11)
    vectors = rng.normal(0, 0.1, (2, OUTCOMES, DIMENSION)).astype(np.float32)
    params = Parameters(vectors[0], vectors[1], np.log(shares))
    parts = (params.context, params.outcome, params.bias)
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    # Frequent contexts count more, but not in proportion, so that rare ones are learned too.
    balanced = counts / (1 + np.sqrt(counts.sum(1, keepdims=True)))
    for step in range(1, STEPS + 1):
        for part, up, m, s in zip(parts, gradients(params, balanced, NOISE * shares), mean, square):
            m += 0.1 * (up - m)
            s += 0.01 * (up * up - s)
            part += LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return params


class Positions(dict):
    """Position of each known word; a word of class c that is not known has position -1 - c."""

    def __missing__(self, word: bytes) -> int:
        return -1 - class_of(word)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, in falling order of their counts, and totals of all
    words without an outcome of their own, by class."""

    words: list[bytes]
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    ends: int
    word_counts: DataFrame | None = None

    @property
    def tokens(self) -> int:
        return int(self.outcome_counts.sum())

    @property
    def distinct(self) -> int:
        return min(len(self.counts), FREQUENT_WORDS) + int(self.class_words.sum()) + (self.ends > 0)

    @property
    def outcome_counts(self) -> np.ndarray:
        frequent = np.zeros(FREQUENT_WORDS)
        frequent[:len(self.counts)] = self.counts[:FREQUENT_WORDS]
        return np.concatenate([[self.ends], frequent, self.class_tokens])


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """``word``, ``class`` and ``n`` over all texts.  The empty word counts the ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for value in batch.column(0):
                found.update(words_of(value.as_py()))
            found[b""] = len(batch)
            yield pa.RecordBatch.from_arrays([
                pa.array(list(found), pa.binary()).cast(pa.string()), pa.array([class_of(w) for w in found], pa.int32()),
                pa.array(list(found.values()), pa.int64())], names=["word", "class", "n"])

    return (texts.select(text).mapInArrow(count, "word string, class int, n long")
            .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))


def learn_vocabulary(texts: DataFrame, text: str = "text") -> Vocabulary:
    """Words of all texts; a null text is empty.

    The counts of all words are stored in the run's folder of the shared storage.
    As many of the most frequent as ``KNOWN_WORDS`` allows are kept at hand.
    """
    word_counts = materialize(count_words(texts, text), run_folder(texts.sparkSession, "word-counts"))
    words = word_counts.where("word != ''").withColumn("level", F.floor(F.log2("n") * 8))
    lowest, room = float("inf"), KNOWN_WORDS
    for level, size in sorted(map(tuple, words.groupBy("level").count().collect()), reverse=True):
        room -= size
        if room < 0:
            break
        lowest = level
    known = words.where(F.col("level") >= lowest).select("word", "class", "n").toArrow()
    order = np.lexsort((known.column("word").to_numpy(), -known.column("n").to_numpy()))
    listed = [w.encode() for w in known.column("word").take(pa.array(order)).to_pylist()]
    counts = known.column("n").to_numpy()[order]
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_tokens[row["class"]], class_words[row["class"]] = row.n, row.words
    own = known.column("class").to_numpy()[order][:FREQUENT_WORDS]
    class_tokens -= np.bincount(own, counts[:FREQUENT_WORDS], CLASSES)
    class_words -= np.bincount(own, minlength=CLASSES)
    ends = word_counts.where("word = ''").agg(F.sum("n")).first()[0] or 0
    return Vocabulary(listed, counts, class_tokens, class_words, int(ends), word_counts)


def encode_texts(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every whole text as a stored row, read once for training and scoring.

    Holds a ``row`` number, the key, ``n_tokens``, ``outcomes`` (16-bit numbers,
    the last is ``END``), and what the known words contribute to the scores: the
    number ``n_known``, ``base`` and ``in_class``.  ``rare`` lists the other words.
    """
    spark = df.sparkSession
    sent = spark.sparkContext.broadcast(replace(vocabulary, word_counts=None))
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField(key, df.schema[key].dataType),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("base", T.DoubleType()), T.StructField("in_class", T.DoubleType()),
        T.StructField("outcomes", T.BinaryType()), T.StructField("rare", T.ArrayType(T.StringType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        position = Positions((w, i) for i, w in enumerate(known.words)).__getitem__
        outcome = np.arange(1, len(known.words) + 1)
        outcome[FREQUENT_WORDS:] = [1 + FREQUENT_WORDS + class_of(w) for w in known.words[FREQUENT_WORDS:]]
        count_log = np.log10(known.counts + 1.0)
        class_log = np.log10(known.class_tokens + known.class_words + 1)
        total_log = np.log10(known.tokens + known.distinct + 1)
        end_log = np.log10(known.ends + 1)
        for batch in batches:
            rows, rare, offsets = [], [], [0]
            for value in batch.column(2):
                words = words_of(value.as_py())
                at = np.fromiter(map(position, words), np.int64, len(words))
                missing = np.flatnonzero(at < 0)
                logs = np.zeros(len(words))
                coded = np.zeros(len(words) + 1, np.uint16)
                found = at >= 0
                logs[found] = count_log[at[found]]
                coded[:-1][found] = outcome[at[found]]
                coded[missing] = FREQUENT_WORDS - at[missing]
                classes = coded[:-1][coded[:-1] > FREQUENT_WORDS] - np.uint16(1 + FREQUENT_WORDS)
                rare += [words[i] for i in missing]
                offsets.append(len(rare))
                rows.append((len(coded), len(words) - len(missing) + (known.ends > 0),
                             logs.sum() + end_log - len(coded) * total_log,
                             logs[coded[:-1] > FREQUENT_WORDS].sum() - class_log[classes].sum(), coded.tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rare, pa.binary()).cast(pa.string()))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, columns, types), lists], names=schema.names)

    numbered = df.select(F.monotonically_increasing_id().alias("row"), key, text)
    return materialize(numbered.mapInArrow(encode, schema), run_folder(spark, "encoded-texts"))


def train(encoded: DataFrame) -> Parameters:
    """Parameters learned from all encoded texts.  With no texts, all outcomes are
    equally likely."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(OUTCOMES * OUTCOMES, np.int64)
        for batch in batches:
            # The end of a text is the context of the next one's first word.
            outcomes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16).astype(np.int64)
            total += np.bincount(previous(outcomes) * OUTCOMES + outcomes, minlength=len(total))
        rows = total.reshape(OUTCOMES, OUTCOMES)
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([rows[i].tobytes() for i in used], pa.binary())],
            names=["context", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c.as_buffer(), np.int64) for c in rows.column("counts")], 0)
        return pa.table({"context": rows.column("context")[:1],
                         "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "context int, counts binary"
    counts = np.zeros((OUTCOMES, OUTCOMES), np.float32)
    for row in encoded.select("outcomes").mapInArrow(count, schema).groupBy("context").applyInArrow(add, schema).collect():
        counts[row.context] = np.frombuffer(row.counts, np.float32)
    return fit(counts)


def previous(outcomes: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], outcomes[:-1]])[:len(outcomes)]


def score_encoded(encoded: DataFrame, vocabulary: Vocabulary, params: Parameters, key: str = "doc_id") -> DataFrame:
    """Log10 probability of every encoded text.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``base_score`` (add-one unigram model) and ``score`` (this
    model).  A null text is empty.  Rows stay one to one, repeated keys too.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(params)
    fields = [f for f in encoded.schema if f.name not in ("outcomes", "rare")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value.log_probabilities() / np.log(10)
        for batch in batches:
            texts = (np.frombuffer(t.as_buffer(), np.uint16).astype(np.int64) for t in batch.column(0))
            logs = [table[previous(t), t].sum(dtype=np.float64) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(logs, pa.float64())],
                                             names=[f.name for f in fields] + ["ordered"])

    scored = encoded.select("outcomes", *[f.name for f in fields]).mapInArrow(
        score, T.StructType([*fields, T.StructField("ordered", T.DoubleType())]))
    # A rare word has the same count in both models, so one sum completes both scores.
    found = (encoded.select("row", F.explode("rare").alias("word")).join(vocabulary.word_counts, "word")
             .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce(F.col("more"), F.lit(0.0))
    return scored.join(found, "row", "left").select(
        key, "n_tokens", (F.col("n_known") + F.coalesce(F.col("more_known"), F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base_score"), (F.col("ordered") + F.col("in_class") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document.  A seventh of the documents, chosen by
    id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    vocabulary = learn_vocabulary(docs.where(~held_out))
    encoded = encode_texts(docs, vocabulary)
    params = train(encoded.where(~held_out))
    return score_encoded(encoded, vocabulary, params).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
