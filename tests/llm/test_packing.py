"""Packing: token ids match the tokenizer's, every token has one place, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docsentinel.llm import packing
from docsentinel.llm.packing import match_lengths, pack, pack_documents


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_packed_once_and_in_order(spark, definition, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_CHARS", 300)
    monkeypatch.setattr(packing, "CACHE_WORDS", 20)
    rng = random.Random(2)
    words = ["The", "the.", "don't", "É", "été", "\n", " ", "42nd", "<|endoftext|>", "x\ty", "日本", "", "Σας"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(100, None, 1), (101, "", 1), (3, texts[3], 1)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), definition, capacity=32)
    found = sorted(out.collect())

    tokenizer = Tokenizer.from_file(definition)
    want = []
    for i, t, _ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k, k * 32, len(p), zlib.crc32(p.tobytes()))
                 for k, p in enumerate(ids[a:a + 32] for a in range(0, len(ids), 32))]
    assert [tuple(r)[:5] for r in found] == sorted(want)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 32


def test_a_word_is_tokenized_once_in_all_its_forms(definition, monkeypatch):
    with open(definition, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    asked = []
    letters = encoder._letters
    monkeypatch.setattr(encoder, "_letters", lambda word: asked.append(word) or letters(word))
    texts = ["River rivers\nRIVER river, (river) Été", None, "", "river\triver. été!"]
    found = list(encoder.encode(pa.array(texts)))
    assert sorted(asked) == ["river", "rivers", "été"]
    tokenizer = Tokenizer.from_file(definition)
    assert found == [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@pytest.mark.parametrize("seed", range(5))
def test_matching_places_all_pieces_like_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [min(100, int(rng.expovariate(1 / 20)) + 1) for _ in range(3000)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    placed = match_lengths(counts, 100)
    fill, ranks = defaultdict(int), defaultdict(set)
    for length, first, end, sequence, offset in placed:
        for i in range(end - first):
            assert fill[sequence + i] == offset
            fill[sequence + i] += length
            ranks[length].add(first + i)
    assert {n: len(r) for n, r in ranks.items()} == counts
    assert max(fill.values()) <= 100

    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        gap = min(fitting) if fitting else 100
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - n)
    assert len(fill) == len(gaps)


def test_empty_table_and_wrong_lengths(spark):
    df = spark.createDataFrame([(1, 5)], "id long, length long")
    assert pack(df.limit(0), 4, ["id"]).count() == 0
    with pytest.raises(ValueError):
        pack(df, 4, ["id"])
