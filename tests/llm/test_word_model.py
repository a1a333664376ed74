"""Language model: exact counts, normalised probabilities, and gain over a unigram model."""

import os
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsentinel.llm import word_model
from docsentinel.llm.word_model import (
    OUTCOMES, Parameters, document_scores, encode_texts, fit, gradients, learn_vocabulary, score_encoded, train)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_tokens string"


def scores(df, training):
    vocabulary = learn_vocabulary(training)
    return vocabulary, score_encoded(
        encode_texts(df, vocabulary), vocabulary, train(encode_texts(training, vocabulary)))


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_base_score_agrees_with_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(word_model, "KNOWN_WORDS", 5)
    rows = [(1, "The cat sat, THE end", ""), (2, "the É é the\tend\x1cx", ""), (3, None, ""), (4, "", ""), (4, "cat the", "")]
    others = [(5, "the dog sat, unseen unseen", ""), (6, None, ""), (5, "the dog sat, unseen unseen", "")]
    vocabulary, out = scores(spark.createDataFrame(rows + others, SCHEMA), spark.createDataFrame(rows, SCHEMA))
    counts = Counter(t for r in rows for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    assert (vocabulary.tokens, vocabulary.distinct) == (total, distinct)
    want = sorted((r[0], len(t := tokens(r[1])), sum(counts[x] > 0 for x in t),
                   round(sum(log10((counts[x] + 1) / (total + distinct + 1)) for x in t), 9)) for r in rows + others)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9)) for r in out.collect()) == want


def test_outcomes_after_any_context_sum_to_one():
    params = fit(np.random.default_rng(3).poisson(0.1, (OUTCOMES, OUTCOMES)).astype(np.float32))
    assert np.exp(params.log_probabilities().astype(np.float64)).sum(1) == pytest.approx(np.ones(OUTCOMES), abs=1e-3)


def test_gradient_is_the_slope_of_the_objective():
    rng = np.random.default_rng(1)
    counts, noise = rng.integers(0, 5, (7, 9)).astype(float), rng.random(9)
    params = Parameters(rng.normal(size=(7, 3)), rng.normal(size=(9, 3)), rng.normal(size=9))

    def objective():
        score = params.scores() - np.log(noise)
        return -(counts * np.log1p(np.exp(-score)) + counts.sum(1, keepdims=True) * noise * np.log1p(np.exp(score))).sum()

    slopes = gradients(params, counts, noise)
    for part, slope in zip((params.context, params.outcome, params.bias), slopes):
        for i in np.ndindex(part.shape):
            middle = part[i]
            part[i] = middle + 1e-6
            high = objective()
            part[i] = middle - 1e-6
            assert (high - objective()) / 2e-6 == pytest.approx(slope[i], rel=1e-4, abs=1e-5)
            part[i] = middle


def test_held_out_documents_are_likelier_than_by_word_counts(spark, data_root):
    out = document_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    gain, better = out.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens"),
                           F.avg(F.expr("int(score > base_score)"))).first()
    assert gain > 0.1 and better > 0.85


def test_empty_training_table(spark):
    df = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    row = scores(df, df.limit(0))[1].first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score < 0
    assert scores(df.limit(0), df)[1].count() == 0
