"""Grouping of words that are spelling variants of more common ones.

Two words are near if one edit turns one into the other: a character inserted,
deleted or replaced.  An edit leaves at least one half of a word as it was.  So
the search matches either half exactly and extends the match across the other
half, allowing for one edit on the way.

The vocabulary, with a delimiter around every word, is kept in full-text indexes
that find all places of a string as one interval of suffix ranks, and extend the
string by a character in two binary searches.  Such an index extends in one
direction only, so there is one of the words as written and one of the words
reversed.  Both are cut into blocks of the alphabet's order; words that share
a half stand side by side in that order, so a word is looked up in hardly more
than one block of each.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsentinel.session import cut_lineage

MIN_CHARS = 7
MIN_USES = 2
#: A word is a variant of a near one that is so many times as common.
COMMON_FACTOR = 10
#: Words in one index, and words looked up together.
BLOCK_WORDS = 50_000
LOOKUP_WORDS = 4096

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_END, _DELIMITER = 0, 10


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "replace").translate(_LOWER).decode()


def count_words(df: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_uses: int = MIN_USES) -> DataFrame:
    """``word`` and ``n``, its number of uses, over all texts.

    Words are runs of Latin letters, with A-Z in lower case.  Null texts have none.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch.column(0):
                found.update(pattern.findall(lower_ascii(value.as_py() or "")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return (df.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_uses))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order; the last code must be the only smallest one."""
    rank, width = codes, 1
    while True:
        following = np.zeros_like(rank)
        following[:-width] = rank[width:] + 1
        keys = rank * (following.max() + 1) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == len(rank) - 1:
            return order
        width *= 2


class Vocabulary:
    """Index of distinct words, given in code point order, that extends matches to the left."""

    def __init__(self, words: list[str]):
        codes = _codes("\n" + "".join(w + "\n" for w in words) + "\0")
        self.size = len(codes)
        self.letters = np.setdiff1d(codes, [_END, _DELIMITER])
        # Suffixes by the character before them, then by rank: the place in this list is the rank of the longer suffix.
        self.preceded = np.sort(codes[suffix_order(codes) - 1] * self.size + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the strings of the given intervals with a character put before them."""
        first = code * self.size
        return np.searchsorted(self.preceded, first + low), np.searchsorted(self.preceded, first + high)

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions, in ``words`` and in the vocabulary, of words one edit apart.

        The last ``exact[i]`` characters of a word have to match as they are.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts, codes = np.cumsum(lengths) - lengths, _codes("".join(words))

        # A state has a word, how many of its characters are left, and the interval of what was matched.
        def step(states: np.ndarray) -> np.ndarray:
            word, left, low, high = states
            low, high = self.extend(low, high, codes[starts[word] + left - 1])
            return np.array([word, left - 1, low, high])[:, low < high]

        def match(states: np.ndarray, stop: np.ndarray) -> np.ndarray:
            """Go on until ``stop`` characters of each word are left."""
            done = []
            while states.shape[1]:
                over = states[1] <= stop[states[0]]
                done.append(states[:, over])
                states = step(states[:, ~over])
            return np.concatenate([states, *done], axis=1)

        every = np.arange(len(words))
        low, high = self.extend(np.zeros_like(every), np.full_like(every, self.size), _DELIMITER)
        states = match(np.array([every, lengths, low, high]), lengths - exact)
        edited = [np.empty((4, 0), np.int64)]
        while states.shape[1]:
            word, left, low, high = states
            inner = left > 0
            own = np.where(inner, codes[np.minimum(starts[word] + left, len(codes)) - 1], _END)
            edited.append(np.array([word, left - 1, low, high])[:, inner])  # leaves a character out
            for code in self.letters:
                new_low, new_high = self.extend(low, high, code)
                hit = new_low < new_high
                edited.append(np.array([word, left, new_low, new_high])[:, hit])  # puts one in
                edited.append(np.array([word, left - 1, new_low, new_high])[:, hit & inner & (own != code)])
            states = step(states[:, inner])
        word, _, low, high = match(np.concatenate(edited, axis=1), np.zeros_like(lengths))
        low, high = self.extend(low, high, _DELIMITER)
        # The first two suffixes are the end and the last delimiter; then come the words in their order.
        pairs = np.unique(np.array([word, low - 2])[:, low < high], axis=1)
        return pairs[0], pairs[1]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs one edit apart, in both directions.

    ``words`` is a stored table of distinct ``word`` and ``n``.
    """
    blocks = max(1, ceil(words.count() / BLOCK_WORDS))
    turned = {False: F.reverse("word"), True: F.col("word")}

    def first_words(column: Column) -> list[str]:
        dealt = words.select(column.alias("at")).repartitionByRange(blocks, "at")
        return sorted(r.first for r in dealt.groupBy(F.spark_partition_id()).agg(F.min("at").alias("first")).collect())

    cuts = {backwards: first_words(column) for backwards, column in turned.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word goes to the blocks that may hold words with an equal half, and is indexed in its own."""
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for backwards, text in ((False, word), (True, word[::-1])):
                    exact = len(word) // 2 if backwards else len(word) - len(word) // 2
                    at, half = text[::-1], text[::-1][:exact]
                    home = bisect_right(cuts[backwards], at)
                    last = bisect_right(cuts[backwards], half + "\U0010ffff")
                    rows += [(backwards, block, text, exact, n, block == home)
                             for block in range(max(1, bisect_right(cuts[backwards], half)), last + 1)]
            names = ["backwards", "block", "word", "exact", "n", "indexed"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema([
                ("backwards", pa.bool_()), ("block", pa.int32()), ("word", pa.string()), ("exact", pa.int32()),
                ("n", pa.int64()), ("indexed", pa.bool_())]))

    def search(block: pa.Table) -> pa.Table:
        held = block.filter(block.column("indexed")).sort_by("word")
        index = Vocabulary(held.column("word").to_pylist())
        found = []
        for first in range(0, len(block), LOOKUP_WORDS):
            part = block.slice(first, LOOKUP_WORDS)
            asked, near = index.one_edit_away(part.column("word").to_pylist(), part.column("exact").to_numpy())
            found.append(pa.table([part.column("word").take(pa.array(asked)), held.column("word").take(pa.array(near)),
                                   held.column("n").take(pa.array(near))], names=["word", "near", "near_n"]))
        table = pa.concat_tables(found)
        if block.column("backwards")[0].as_py():
            table = pa.table([pc.utf8_reverse(table.column(i)) for i in range(2)] + [table.column(2)], names=table.column_names)
        return table

    dealt = words.select("word", "n").mapInArrow(
        deal, "backwards boolean, block int, word string, exact int, n long, indexed boolean")
    return dealt.groupBy("backwards", "block").applyInArrow(search, "word string, near string, near_n long").distinct()


def group_spellings(df: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_uses: int = MIN_USES,
                    factor: int = COMMON_FACTOR) -> DataFrame:
    """The words of all texts with the more common words that they are variants of.

    Returns ``word``, ``form`` (its most common near word, the first by code
    point among equals, if that is at least ``factor`` times as common, else
    null), ``root`` (where its forms lead in the end, or the word itself),
    ``n`` (uses), ``n_near`` (near words) and ``form_n`` (uses of the form).
    Words of fewer than ``min_chars`` characters or ``min_uses`` uses take no
    part.  Null and empty texts have no words, repeated rows count each time, and
    other columns are not read.
    """
    words = cut_lineage(count_words(df, text, min_chars, min_uses))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    formed = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= factor * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("found"))
        .select("word", "n", "n_near", "found.*"))
    # A form is much more common than its word, so chains are short; each step doubles the way that is known.
    roots = cut_lineage(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(roots.join(onward, "root", "left"))
        if longer.where("next is not null").isEmpty():
            break
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
