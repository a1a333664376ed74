"""Review of truth labels by classifiers that did not see them."""

import os
from collections import Counter

import numpy as np

from docsentinel.operators.label_review import discriminant, fold_of_ids, review_labels
from docsentinel.sources.csv_io import read_csv_typed

SCHEMA = "id string, features array<float>, isfraud int"


def test_wrong_labels_are_found_in_any_row_order(spark):
    rng = np.random.default_rng(2)
    rows, wrong = [], set()
    for i in range(403):
        fraud = i % 3 == 0
        vector = (rng.standard_normal(6) + (3 if fraud else -3) * np.array([1, 1, 0, 0, 0, 0])).tolist()
        if i % 40 == 7:  # labels turned round for the test
            wrong.add(f"d{i}")
            fraud = not fraud
        rows += [(f"d{i}", vector, int(fraud))] * (1 + i % 2)
    rows += [("odd", [float("nan")] * 6, 1), ("odd", None, 1), ("d1", [float("inf")] + [0.0] * 5, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: r for r in review_labels(df).collect()}
    assert {i for i, r in found.items() if r.suspect} == wrong
    assert {i: r.n_rows for i, r in found.items()} == Counter(r[0] for r in rows)
    assert found["odd"].probability is None and found["odd"].suspect is None and found["d1"].probability < 0.5
    sizes = Counter(r.fold for r in found.values())
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    again = spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)
    assert {r.id: r for r in review_labels(again).collect()} == found


def test_discriminant_separates_by_class_means_and_covariance():
    rng = np.random.default_rng(4)
    label = rng.random(5000) < 0.3
    mix = rng.standard_normal((4, 4))
    x = np.rint((rng.standard_normal((5000, 4)) @ mix + np.outer(label, [1, 0, -1, 2])) * 1000)
    values = np.column_stack([np.ones(5000), label, x])
    weights, bias = discriminant((values.T @ values).astype(np.int64))
    within = (np.cov(x[label].T, bias=True) * label.sum() + np.cov(x[~label].T, bias=True) * (~label).sum()) / 5000
    means = x[label].mean(axis=0), x[~label].mean(axis=0)
    expected = np.linalg.solve(within, means[0] - means[1])
    odds = x @ expected - expected @ (means[0] + means[1]) / 2 + np.log(label.mean() / (1 - label.mean()))
    assert np.corrcoef(x @ weights + bias, odds)[0, 1] > 0.999
    assert np.mean((x @ weights + bias > 0) == (odds > 0)) > 0.99


def test_few_rows_and_one_class(spark):
    few = spark.createDataFrame([("a", [1.0], 1), ("b", [2.0], 1), ("b", [2.0], 1)], SCHEMA)
    assert sorted((r.id, r.n_rows, r.probability, r.suspect) for r in review_labels(few).collect()) == [
        ("a", 1, 1.0, False), ("b", 2, 1.0, False)]
    assert [(r.probability, r.suspect) for r in review_labels(few.where("id = 'a'")).collect()] == [(None, None)]
    assert review_labels(few.limit(0)).collect() == []
    ids = spark.range(23).selectExpr("cast(id as string) id")
    counts = ids.groupBy(fold_of_ids(ids, bucket_bits=2).alias("fold")).count().collect()
    assert sorted(r["count"] for r in counts) == [4, 4, 5, 5, 5]
