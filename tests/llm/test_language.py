"""Language filters: membership, held-out accuracy, and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from docsentinel.llm import language
from docsentinel.llm.language import LanguageFilters, document_languages, identify_languages, learn_languages, ngrams

SCHEMA = "doc_id long, text string, lang string"


def test_ngrams_stay_inside_words_and_ignore_case_digits_and_spacing():
    grams = lambda t: sorted(np.concatenate(list(ngrams(t))).tolist())
    assert grams("Été  là!") == grams("\n12 éTé, LÀ")
    assert len(grams("ab cde")) == len([" ab", "ab ", " ab ", " cd", "cde", "de ", " cde", "cde "])
    assert grams("42 -- !") == []


def test_a_long_text_has_the_ngrams_of_its_pieces(monkeypatch):
    text = "the quick brown fox " * 50
    whole = [np.concatenate(list(ngrams(text))[i::2]) for i in (0, 1)]
    monkeypatch.setattr(language, "PIECE", 100)
    pieces = [np.concatenate(list(ngrams(text))[i::2]) for i in (0, 1)]
    for a, b in zip(whole, pieces):
        assert set(a) <= set(b)


def test_filters_return_every_owner_of_an_ngram():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    owners = np.repeat([0, 1, 2], 1000)
    filters = LanguageFilters.build(["a", "b", "c"], np.concatenate([grams, grams[:100]]),
                                    np.concatenate([owners, np.full(100, 2)]))
    masks = np.bitwise_and.reduce([filters.slices[0, r] for r in filters._rows(grams)])
    assert np.all(masks >> owners.astype(np.uint64) & np.uint64(1))
    assert np.all(masks[:100] & np.uint64(4))
    assert np.mean(masks[100:] == np.uint64(1) << owners[100:].astype(np.uint64)) > 0.999


def test_held_out_documents_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, rows = found.agg(F.sum(F.expr("int(lang_pred = lang)")), F.count("*")).first()
    assert rows > 200 and right / rows > 0.97


def test_odd_rows(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate([
        ("the house and the garden", "en"), ("the dog was in the house", "en"), ("das Haus und der Garten", "de"),
        (None, "en"), ("le jardin", None)])]
    filters = learn_languages(spark.createDataFrame(rows, SCHEMA))
    assert filters.languages == ["en", "de"]
    texts = [(1, "The HOUSE"), (2, "und der"), (3, None), (4, ""), (5, "12 + 3"), (6, "日本語"), (6, "日本語")]
    df = spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id long, text string, score double")
    out = sorted((r.doc_id, r.lang_pred, r.score > 0) for r in identify_languages(df, filters).collect())
    assert out == [(1, "en", True), (2, "de", True), (3, "und", False), (4, "und", False), (5, "und", False),
                   (6, "en", False), (6, "en", False)]
    assert identify_languages(df.limit(0), filters).count() == 0


def test_nothing_learned_means_unknown(spark):
    df = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    assert identify_languages(df, learn_languages(df)).first().lang_pred == "und"


def test_a_hundred_languages_are_told_apart():
    texts = ["".join(chr(0x4E00 + 40 * i + j) for j in range(12)) for i in range(100)]
    grams = [np.concatenate(list(ngrams(t))) for t in texts]
    filters = LanguageFilters.build(list(map(str, range(100))), np.concatenate(grams),
                                    np.repeat(np.arange(100), [len(g) for g in grams]))
    assert [int(np.argmax(filters.hits(t)[1])) for t in texts] == list(range(100))


def test_marks_without_letters_have_no_language(spark):
    df = spark.createDataFrame([(1, "\u2764\ufe0f 12", "en"), (2, "some text", "en"), (3, "e\u0301t\u00e9", "fr")], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(df, learn_languages(df)).collect()}
    assert found == {1: "und", 2: "en", 3: "fr"}


def test_ngrams_are_counted_in_groups_of_bounded_size(monkeypatch):
    texts = ["the quick brown fox jumps over it"] * 200
    whole = dict(zip(*np.unique(np.concatenate([g for t in texts for g in ngrams(t)]), return_counts=True)))
    monkeypatch.setattr(language, "COUNTED_NGRAMS", 500)
    groups = list(language.count_ngrams(pa.array(texts)))
    assert max(counts.sum() for _, counts in groups) < 500 + 40
    assert {gram: sum(dict(zip(*group)).get(gram, 0) for group in groups) for gram in whole} == whole
    assert list(language.count_ngrams(pa.array(["", "12"]))) == []
