"""Spelling variants against plain comparison of all words."""

import random
import re
from collections import Counter

import pytest

from docsentinel.llm import spelling
from docsentinel.llm.spelling import group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)) if a[:i] == b[:i])


def plain(texts, min_chars, min_uses, factor):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(w for w in runs if len(w) >= min_chars).items() if c >= min_uses}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if n[x] >= factor * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


@pytest.mark.parametrize("block, looked_up", [(50_000, 4096), (40, 7)])
def test_random_words(spark, monkeypatch, block, looked_up):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "LOOKUP_WORDS", looked_up)
    rng = random.Random(block)
    words = {"".join(rng.choice("abÀéa") for _ in range(rng.randrange(2, 9))): rng.choice([1, 2, 3, 30, 900]) for _ in range(400)}
    words |= {"x" * n: 3 ** n for n in range(3, 8)}
    listed = [w for w, n in words.items() for _ in range(n)]
    rng.shuffle(listed)
    texts = [" ".join(listed[i::50]) for i in range(50)] + [None, "", "3 ÷", "Abababab,ABABABAB ÀBABABAB", "y" * 3000 + " " + "y" * 2999, "y" * 3000]
    df = spark.createDataFrame([(t, "clash", 1) for t in texts], "body string, word string, n int")
    got = group_spellings(df, "body", min_chars=3, min_uses=2, factor=3)
    assert sorted(map(tuple, got.collect())) == plain(texts, 3, 2, 3)


def test_no_words(spark):
    df = spark.createDataFrame([(None,), ("short words only",)], "text string")
    assert group_spellings(df).collect() == [] and group_spellings(df.limit(0)).collect() == []


def test_documents_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = sorted(map(tuple, group_spellings(docs).collect()))
    assert got == plain([r.text for r in docs.collect()], 7, 2, 10) and any(r[1] for r in got)
