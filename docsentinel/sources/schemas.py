"""Declared schemas of the input tables.

Batch reads take the schema from the Parquet footer; streaming reads and CSV
reads need it declared.  Extra columns in the data pass through batch reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEATURE_DIM = 512
FEATURE_PREFIX = "feat_"

IDIMAGE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("imageData", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

IDLABEL = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("isfraud", T.StringType()),
    T.StructField("fraudpattern", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("eye_color", T.StringType()),
])

IDMETA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("ethnicity", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("eye_color", T.StringType()),
    T.StructField("doc_type", T.StringType()),
])

HEAD_WEIGHTS = T.StructType([
    T.StructField("param", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("bias", T.FloatType()),
    T.StructField("weights", T.ArrayType(T.FloatType())),
])


def feature_columns(dim: int = FEATURE_DIM, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Names of the wide embedding columns in numeric order."""
    return [f"{prefix}{i}" for i in range(dim)]


def clip_features(dim: int = FEATURE_DIM) -> T.StructType:
    """Schema of the wide embedding export: ``id`` and ``feat_0 .. feat_{dim-1}``."""
    return T.StructType([T.StructField("id", T.StringType())] +
                        [T.StructField(c, T.FloatType()) for c in feature_columns(dim)])


EMBEDDING_FEED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])


SCHEMAS = {
    "idimage": IDIMAGE,
    "idlabel": IDLABEL,
    "idmeta": IDMETA,
    "head_weights": HEAD_WEIGHTS,
    "clip_features": clip_features(),
    "embedding_feed": EMBEDDING_FEED,
}
