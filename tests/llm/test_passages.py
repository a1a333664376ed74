"""Repeated passages against a brute-force search over all windows."""

import hashlib
import random

import pytest

from docsentinel.llm.passages import documents_without_repeats, drop_repeated_passages


def plain(docs, window):
    """Words that stay of each (key, text), by a table of every window."""
    first = {}
    words = [(key, (text or "").encode().split()) for key, text in docs]
    for key, w in words:
        for i in range(len(w) - window + 1 if key is not None else 0):
            at = tuple(w[i:i + window])
            first[at] = min(first.get(at, key), key)
    kept = []
    for key, w in words:
        gone = set()
        for i in range(len(w) - window + 1 if key is not None else 0):
            if first[tuple(w[i:i + window])] < key:
                gone |= set(range(i, i + window))
        kept.append((key, len(w), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return kept


@pytest.mark.parametrize("window, seed, letters", [(5, 2, "abc"), (8, 3, "abcdefgh"), (6, 6, "ab"), (12, 5, "abcdefghijklmnop")])
def test_random_texts_with_shared_passages(spark, window, seed, letters):
    rng = random.Random(window)
    run = lambda n: [rng.choice(letters) for _ in range(n)]
    passages = [run(rng.randrange(window - 2, 4 * window)) for _ in range(4)]
    docs = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += run(rng.randrange(8)) + rng.choice([passage, passage[:cut], passage[cut:]])
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(60 + i, docs[7][1]) for i in range(5)]
    got = drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(7), window=window, seed=seed)
    assert sorted((r.doc_id, r.n_words, r.text) for r in got.collect()) == sorted(plain(docs, window))


def test_odd_rows(spark):
    long = " ".join(map(str, range(30_000)))
    part = " ".join(map(str, range(500, 560)))
    docs = [(None, part), (None, None), (1, part), (1, part), (1, f"x {part}"), (2, None), (3, ""), (4, " \n"),
            (5, long), (6, f"ü y {part} z"), (6, f"ü y {part} z"), (7, "q " * 120), (8, "q " * 70)]
    df = spark.createDataFrame([(*d, "extra", 0, 0) for d in docs], "id long, body string, text string, key int, seed int")
    got = drop_repeated_passages(df, key="id", text="body")
    order = lambda rows: sorted(rows, key=str)
    assert order((r.id, r.n_words, r.body) for r in got.collect()) == order(plain(docs, 50))
    removed = {r.id: [tuple(x) for x in r.removed] for r in got.collect()}
    assert removed[5] == [(500, 560)] and removed[6] == [(1, 61)] and removed[8] == [(0, 70)] and removed[7] == []
    assert drop_repeated_passages(df.limit(0), key="id", text="body").count() == 0


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {key: (n, n - len(text.split()), hashlib.sha256(text.encode()).hexdigest()) for key, n, text in plain(docs, 50)}
    rows = documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert len(rows) == len(docs) and sum(r.n_removed for r in rows) > 0
