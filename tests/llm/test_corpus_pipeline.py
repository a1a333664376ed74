"""The whole preparation on a small corpus with one case for each stage.

All texts are made up for the test.
"""

import random

import pytest

import corpus_pipeline
from docsentinel.session import run_folder
from docsentinel.sources.csv_io import materialize

LETTERS = {"en": "abcdefgh", "de": "mnopqrst"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    word = lambda lang: "".join(rng.choice(LETTERS[lang]) for _ in range(rng.randrange(3, 8)))
    sentence = lambda lang, n: " ".join(word(lang) for _ in range(n))
    docs = {i: ("\n".join(sentence(lang, 15) for _ in range(4)), lang)
            for i in range(60) for lang in [rng.choice(["en", "de"])]}
    docs[100] = ("数据 处理 系统 很 大", None)
    docs[101] = ("42 + 1", None)
    docs[102] = (None, "en")
    shared = sentence("en", 55)
    for i in (0, 1, 2):
        docs[i] = (docs[i][0] + "\n" + shared, docs[i][1])
    # A copy broken into other lines passes the line stage, but not the next one.
    docs[103] = (docs[10][0].replace("\n", " "), docs[10][1])
    question = sentence("en", 14)
    docs[104] = (f"{sentence('en', 30)} {question.upper()} {sentence('en', 30)}", "en")
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, "web", len(t or "")) for i, (t, lang) in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, shared


def test_each_stage_drops_its_case_and_keeps_the_rest(spark, folder):
    root, shared = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.collect()}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], [{100, 101, 102}, set(), {103}, {104}]):
        docs = materialize(stage(spark, docs, root), run_folder(spark, name.replace(" ", "-")))
        assert docs.columns == columns
        kept -= gone
        rows = docs.collect()
        assert {r.doc_id for r in rows} == kept, name
        assert all(r.n_chars == len(r.text) for r in rows)
        if name != "language":
            assert sum(shared in r.text for r in rows) == 1
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.collect()} == kept


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_each_on_its_own(spark, folder):
    root, _ = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good, question = (docs.where(f"doc_id = {i}").first() for i in (20, 104))
    odd = [(None, "12 34"), (None, question.text), (None, good.text + " zusatz"), (7, question.text), (7, good.text), (7, good.text)]
    rows = [(i, t, "en", "web", len(t)) for i, t in odd]
    left = spark.createDataFrame(rows, docs.schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, left, root), run_folder(spark, "left"))
    assert [r.text.split("\n")[0] for r in left.collect()] == [good.text.split("\n")[0]]
