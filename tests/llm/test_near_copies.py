"""Near copies: unbiased signatures, and groups against a comparison of all pairs."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from docsentinel.llm.contamination import words_of
from docsentinel.llm.near_copies import document_near_copies, find_near_copies, signatures


def similarity(a, b):
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common)


def bag(text):
    words = words_of(text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0))


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = n = parent[parent[n]]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_signatures_agree_as_often_as_the_multisets_overlap():
    rng = np.random.default_rng(0)
    agreed, expected = [], []
    for _ in range(150):
        elements = rng.integers(0, 1 << 62, 80).astype(np.uint64)
        a, b = rng.integers(0, 9, (2, 80))
        agreed.append(np.mean(np.equal(*signatures([(elements[a > 0], a[a > 0]), (elements[b > 0], b[b > 0])]))))
        expected.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert np.mean(agreed) == pytest.approx(np.mean(expected), abs=0.015)


def test_groups_agree_with_a_comparison_of_all_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bags = {r.doc_id: bag(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    holders = defaultdict(list)
    for doc, shingles in bags.items():
        for s in shingles:
            holders[s].append(doc)
    pairs = {(a, b) for docs in holders.values() for i, b in enumerate(docs) for a in docs[:i]}
    want = components(bags, [(a, b) for a, b in pairs if similarity(bags[a], bags[b]) >= 0.8])
    got = {r.doc_id: r.class_id for r in document_near_copies(spark, folder).collect()}
    assert len(set(want.values())) < len(want)
    assert got == want


def test_odd_rows_and_a_large_group_around_one_original(spark):
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in range(60)]
    # Copies with two edits resemble the original, but hardly each other.
    copies = []
    for i in range(120):
        words = list(base)
        words[0] = f"a{i}"
        words[int(rng.integers(10, 50))] = f"b{i}"
        copies.append((100 + i, " ".join(words)))
    rows = copies + [(99, " ".join(base)), (1, None), (2, ""), (3, "..."), (4, "One two"), (5, "one, TWO!"), (5, "x"),
                     (6, "w1 " * 50_000), (7, "w1 " * 50_000), (8, "w1 " * 9)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, class_id int")
    out = find_near_copies(df).collect()
    assert len(out) == len(rows)
    got = defaultdict(set)
    for r in out:
        got[r.doc_id].add(r.class_id)
    assert {min(got[i]) for i, _ in copies} == {99} and got[99] == {99}
    assert [got[i] for i in (1, 2, 3, 4, 6, 7, 8)] == [{1}, {2}, {3}, {4}, {6}, {6}, {8}]
    assert got[5] == {4, 5}
    assert find_near_copies(df.limit(0)).count() == 0
