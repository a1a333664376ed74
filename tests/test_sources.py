"""CSV sinks keep values exactly; Parquet materialisation cuts lineage."""

import numpy as np
from pyspark.sql import functions as F

from docsentinel.sources import csv_io


def test_text_round_trip_keeps_padding_quotes_and_empty_text(spark, scratch):
    rows = [("007", ' "quoted", text ', "\tpad "), ("", None, "line\nbreak"), (None, "a,b", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    csv_io.write_csv(df, f"{scratch}/t")
    back = csv_io.read_csv_strings(spark, f"{scratch}/t", multi_line=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_wide_features_read_back_by_name(spark, scratch):
    df = spark.createDataFrame([("0042", [1.5, -2.25, 3e-8]), (None, [0.0, 1.0, 2.0])],
                               "id string, features array<float>")
    csv_io.write_wide_features(df, f"{scratch}/w")
    reordered = spark.read.option("header", True).csv(f"{scratch}/w").select("feat_2", "id", "feat_0", "feat_1")
    reordered.write.option("header", True).csv(f"{scratch}/r")
    back = {r["id"]: r["features"] for r in csv_io.read_wide_features(spark, f"{scratch}/r").collect()}
    assert back["0042"] == [float(np.float32(v)) for v in (1.5, -2.25, 3e-8)]
    assert back[None] == [0.0, 1.0, 2.0]


def test_materialize_reads_the_written_copy(spark, scratch):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    back = csv_io.materialize(df, f"{scratch}/m")
    assert "parquet" in back.inputFiles()[0] or back.inputFiles()[0].endswith(".parquet")
    assert sorted(r["x"] for r in back.collect()) == [0, 2, 4, 6, 8]


def test_types_are_inferred_from_whole_values(spark, scratch):
    df = spark.createDataFrame([("a\nb", 1), ("c", 2), ("007", None)], "note string, n int").repartition(1)
    assert csv_io.write_csv(df, f"{scratch}/i").multi_line and csv_io.has_line_breaks(spark, f"{scratch}/i")
    back = csv_io.read_csv_typed(spark, f"{scratch}/i", multi_line=True)
    assert dict(back.dtypes)["n"] == "int" and back.count() == 3
    csv_io.write_csv(df.where("n = 2"), f"{scratch}/j")
    assert not csv_io.has_line_breaks(spark, f"{scratch}/j")
