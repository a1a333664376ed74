"""Column expressions on small hand-made rows, odd values included."""

from pyspark.sql import functions as F

from docsentinel.functions.flags import birth_year, parse_fraud_flag
from docsentinel.functions.ids import clean_id, image_id, strip_ws
from docsentinel.operators.sampling import fraction_threshold_hex


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_image_id_removes_extensions_anywhere_case_sensitively(spark):
    got = _one(spark, ["a.jpg", "a.png.b", "a.JPG", "a.jpeg", " b.png ", "a.p.jpgng", None], image_id)
    assert got == ["a", "a.b", "a.JPG", "a.jpeg", " b ", "a.png", None]


def test_clean_id_strips_then_removes_jpg_then_png(spark):
    got = _one(spark, [" a.jpg", "a.JPG ", "\ta.png\n", "a.p.jpgng", "　x ", "\x1cy\x1f", None], clean_id)
    assert got == ["a", "a.JPG", "a", "a", "x", "y", None]


def test_strip_keeps_inner_space(spark):
    assert _one(spark, ["  a b  "], strip_ws) == ["a b"]


def test_fraud_flag_texts(spark):
    # Flag spellings made up for the test.
    texts = ["True", "1", "true", "TRUE ", " t", "yes", "Y", "n", "no", "0", "False", "f",
             "maybe", "2", "1.0", "", None]
    assert _one(spark, texts, parse_fraud_flag) == [1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0,
                                                      None, None, None, None, None]


def test_birth_year_needs_exact_iso_dates(spark):
    texts = ["1990-05-17", "17/05/1990", "1990-5-7", "1990-02-30", "unknown", "", None,
             "1990-05-17 00:00:00", " 1990-05-17", "2000-02-29"]
    assert _one(spark, texts, birth_year) == [1990, None, None, None, None, None, None, None, None, 2000]


def test_sampling_threshold_is_exact():
    assert fraction_threshold_hex(0.01) == "028f5c28f5c28f5d"
    assert fraction_threshold_hex(0.5) == "8000000000000000"
