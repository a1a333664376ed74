"""Tables that other work starts from: one case row per document, and typed tables
loaded from CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from docsentinel.functions.ids import clean_id
from docsentinel.functions.payload import payload_status
from docsentinel.operators.scoring import DenseHead, score_wide
from docsentinel.session import job_folder
from docsentinel.sources import csv_io
from docsentinel.sources.schemas import SCHEMAS
from docsentinel.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

EXPORTS = {"idimage": "name", "idlabel": "id", "idmeta": "id", "clip_features": "id"}


def document_case_table_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per document id: uploads, highest fraud score and truth entries.

    Ids are cleaned alike in all four tables.  Each table is summed per id in the
    same narrow form, so the sums meet in one aggregation and no join fans out.
    The table is written to ``out``, replacing the one before.
    """
    t = Tables(spark, root)
    scores = score_wide(t.clip_features.where(F.col("id").isNotNull()), DenseHead.from_table(t.head_weights))
    usable = payload_status("imageData") == "ok"
    parts = [
        t.idimage.select(clean_id("name").alias("id"), F.lit(1).alias("n_uploads"), usable.cast("int").alias("n_usable"),
                         F.col("captured_at").alias("last_capture")),
        scores.select(clean_id("id").alias("id"), F.lit(1).alias("n_embeddings"), F.col("probability").alias("max_probability")),
        t.idlabel.select(clean_id("id").alias("id"), F.lit(1).alias("n_label"), F.col("fraudpattern").alias("pattern")),
        t.idmeta.select(clean_id("id").alias("id"), F.lit(1).alias("n_meta")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    cases = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        count("n_uploads"), count("n_usable"), F.max("last_capture").alias("last_capture"), count("n_embeddings"),
        F.max("max_probability").alias("max_probability"), count("n_label"), count("n_meta"),
        F.sort_array(F.collect_set("pattern")).alias("patterns"))
    return csv_io.materialize(cases, out or job_folder(spark, "document-cases", root))


def load_csv_exports(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """Load the original CSV exports into typed tables that every job can read.

    ``exports`` holds ``idimage.csv``, ``idlabel.csv``, ``idmeta.csv`` and
    ``clip_features.csv``, each a file or a folder of part files with a header.
    Values may hold quotes, commas and line breaks.  Only a table with line breaks
    inside values is read by one task for each file; others are read in parts.
    Writes ``<table>.parquet`` under ``out``, by default the same folder for every
    run on these exports, replacing earlier ones.  Returns row and id counts per table.
    """
    out = out or job_folder(spark, "tables", exports)
    counts = None
    for name, key in EXPORTS.items():
        types = {f.name: f.dataType for f in SCHEMAS[name]}
        path = f"{exports}/{name}.csv"
        rows = csv_io.read_csv_typed(spark, path, types=types, multi_line=csv_io.has_line_breaks(spark, path))
        loaded = csv_io.materialize(rows, table_path(out, name))
        given = F.when(F.col(key) != "", F.col(key))
        count = loaded.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                           (F.count(F.lit(1)) - F.count(given)).alias("n_missing_ids"),
                           F.count_distinct(given).alias("n_distinct_ids"))
        counts = count if counts is None else counts.unionByName(count)
    log.info("tables written to %s", out)
    return counts
