"""Access to a folder of input tables, batch or streaming.

A table named ``t`` lives at ``<root>/t.parquet``: either a single Parquet
file or a folder of part files.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from docsentinel.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail early, by name, when a known table lacks a column the jobs use.

    Extra columns pass through untouched; types come from the files.
    """
    expected = schemas.SCHEMAS.get(name)
    if expected is not None:
        missing = [f.name for f in expected.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table; filters and projections reach the scan."""
    return require_columns(spark.read.parquet(table_path(root, name)), name)


def read_images_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan an image table (``name``, ``imageData`` and any other columns)."""
    return spark.read.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def tables_version(spark: SparkSession, root: str, names: list[str]) -> str:
    """A digest of the tables' files, their sizes and times, which changes when the data do."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(path)]
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


def stream_table(spark: SparkSession, root: str, name: str,
                 schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its files, with a declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter, since the file source lists folders; new files arriving in a
    table folder are picked up batch by batch.
    """
    schema = schema or schemas.SCHEMAS[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


class Tables:
    """Lazily opened input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def idimage(self) -> DataFrame:
        return self.read("idimage")

    @cached_property
    def idlabel(self) -> DataFrame:
        return self.read("idlabel")

    @cached_property
    def idmeta(self) -> DataFrame:
        return self.read("idmeta")

    @cached_property
    def clip_features(self) -> DataFrame:
        return self.read("clip_features")

    @cached_property
    def head_weights(self) -> DataFrame:
        return self.read("head_weights")
