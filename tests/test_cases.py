"""Case rows, loaded CSV exports and the fraud-rate trend against SQL and the original tables."""

import os

import pytest

from docsentinel.plans import cases, reports
from docsentinel.session import job_folder
from docsentinel.sources import csv_io
from docsentinel.streaming import jobs
from tests.sql_check import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


def folder_of(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} data")
    return path


@pytest.mark.parametrize("name", FOLDERS)
def test_fraud_rate_trend_matches_sql(spark, data_root, name, scratch):
    root = folder_of(data_root, name)
    assert_same(jobs.streaming_fraud_rate_trend(spark, root, scratch),
                duck(root).execute(jobs.STREAMING_FRAUD_RATE_TREND_SQL).df())
    again = jobs.streaming_fraud_rate_trend(spark, root, scratch)
    assert again.count() == jobs.streaming_fraud_rate_trend(spark, root).count()


@pytest.mark.parametrize("name", FOLDERS)
def test_case_rows_sum_to_their_tables(spark, data_root, name):
    root = folder_of(data_root, name)
    rows = cases.document_case_table_job(spark, root).collect()
    con = duck(root)
    count = lambda sql: con.execute(sql).fetchall()[0][0]
    assert len({r.id for r in rows}) == len(rows)
    assert sum(r.n_uploads for r in rows) == count("SELECT count(name) FROM idimage")
    assert sum(r.n_usable for r in rows) == count("SELECT count(name) FILTER (length(imageData) >= 5000) FROM idimage")
    for column, table in (("n_embeddings", "clip_features"), ("n_label", "idlabel"), ("n_meta", "idmeta")):
        assert sum(r[column] for r in rows) == count(f"SELECT count(id) FROM {table}")
    assert sum(len(r.patterns) > 0 for r in rows) > 0
    best = max(r.max_probability for r in rows if r.max_probability is not None)
    scored = reports.dense_head_scoring(spark, root).where("id is not null").agg({"probability": "max"}).first()[0]
    assert best == pytest.approx(scored)


def test_loaded_exports_equal_the_original_tables(spark, data_root, scratch):
    root = folder_of(data_root, "sf0.001")
    original = {name: spark.read.parquet(f"{root}/{name}.parquet") for name in cases.EXPORTS}
    for name, df in original.items():
        csv_io.write_csv(df, f"{scratch}/in/{name}.csv")
    counts = {r.table_name: r for r in cases.load_csv_exports(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    for name, df in original.items():
        loaded = spark.read.parquet(f"{scratch}/out/{name}.parquet")
        assert loaded.dtypes == df.dtypes and counts[name].n_rows == df.count()
        text = [c for c, kind in df.dtypes if kind == "string"]
        plain, back = df.fillna("", text), loaded.fillna("", text)
        assert plain.exceptAll(back).isEmpty() and back.exceptAll(plain).isEmpty()


def test_exports_loaded_again_replace_the_tables(spark, data_root, scratch):
    root = folder_of(data_root, "sf0.001")
    for name in cases.EXPORTS:
        csv_io.write_csv(spark.read.parquet(f"{root}/{name}.parquet"), f"{scratch}/{name}.csv")
    first = {r.table_name: r.n_rows for r in cases.load_csv_exports(spark, scratch).collect()}
    csv_io.write_csv(spark.read.parquet(f"{root}/idlabel.parquet").limit(2), f"{scratch}/idlabel.csv")
    again = {r.table_name: r.n_rows for r in cases.load_csv_exports(spark, scratch).collect()}
    assert again == {**first, "idlabel": 2}
    assert spark.read.parquet(f"{job_folder(spark, 'tables', scratch)}/idlabel.parquet").count() == 2
