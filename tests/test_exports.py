"""Export jobs lose nothing: line breaks, null ids, all report groups, long vectors.

The tables with line breaks are made up for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from docsentinel.plans import exports, labelling
from docsentinel.sources import csv_io


@pytest.fixture(scope="module")
def broken_lines(spark, data_root, tmp_path_factory):
    """A data folder whose ids and attributes hold line breaks."""
    root, source = str(tmp_path_factory.mktemp("broken")), os.path.join(data_root, "sf0.001")
    for name in ("idimage", "idlabel", "idmeta", "clip_features", "head_weights"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name != "head_weights":
            first = df.columns[0]
            df = df.withColumn(first, F.when(F.xxhash64(first) % 3 == 0, F.concat(F.lit('a "b",\n'), first)).otherwise(F.col(first)))
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_values_with_line_breaks_survive(spark, broken_lines, scratch):
    read = lambda name: spark.read.parquet(f"{broken_lines}/{name}.parquet")
    got = exports.image_csv_round_trip(spark, broken_lines, f"{scratch}/i")
    assert rows(got, "name", "imageData") == rows(read("idimage"), "name", "imageData")
    labels = read("idlabel")
    assert rows(exports.label_export_csv_read(spark, broken_lines, f"{scratch}/l"), *labels.columns) == rows(labels, *labels.columns)
    assert exports.truth_combination_job(spark, broken_lines, f"{scratch}/t").count() == labels.count() + read("idmeta").count()
    assert exports.wide_features_csv_round_trip(spark, broken_lines, f"{scratch}/w").count() == read("clip_features").count()


def test_every_unmatched_row_and_report_group_is_written(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.1")
    exports.ground_truth_attachment_job(spark, root, f"{scratch}/g")
    unmatched = csv_io.read_csv_strings(spark, f"{scratch}/g/unmatched")
    assert rows(unmatched, "id") == rows(labelling.unmatched_feature_ids(spark, root), "id")
    assert unmatched.where("id is null").count() > 0
    written = exports.prediction_report_job(spark, root, f"{scratch}/p")
    groups = written.where("ethnicity is not null").select("ethnicity").distinct().count()
    assert csv_io.read_csv_strings(spark, f"{scratch}/p/fraud_rate_by_ethnicity").count() == groups > 20


def test_jobs_replace_their_earlier_output(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = exports.truth_combination_job(spark, root).inputFiles()
    second = exports.truth_combination_job(spark, root).inputFiles()
    assert os.path.dirname(first[0]) == os.path.dirname(second[0]) and set(first).isdisjoint(second)


def test_one_column_of_nulls_is_refused(spark, scratch):
    with pytest.raises(ValueError, match="second column"):
        csv_io.write_csv(spark.createDataFrame([("a",), (None,)], "id string"), f"{scratch}/n")


def test_sql_over_predictions_sees_every_row(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    counted = exports.ad_hoc_prediction_sql(spark, root, "SELECT count(*) AS n, avg(probability) AS mean FROM predictions")
    values = [r.probability for r in exports.predictions(exports.Tables(spark, root)).collect()]
    assert counted.first().n == len(values) and counted.first().mean == pytest.approx(np.mean(values))
    assert exports.ad_hoc_prediction_sql(spark, root).columns == ["doc_type", "mean_probability", "youngest"]
