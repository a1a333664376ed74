"""Preparation of the documents table for language-model training, in stages.

Each stage takes the documents that the one before it kept, and ``run`` stores
them in between, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsentinel.llm.contamination import find_contamination
from docsentinel.llm.grouping import join_measured
from docsentinel.llm.language import UNKNOWN, identify_languages, learn_languages
from docsentinel.llm.line_dedup import drop_repeated_lines
from docsentinel.llm.near_copies import find_near_copies
from docsentinel.llm.packing import pack_documents
from docsentinel.session import cut_lineage, run_folder
from docsentinel.sources.csv_io import materialize
from docsentinel.sources.tables import read_table

#: A text belongs to no known language if the nearest one has a smaller share of its n-grams.
MIN_COVERAGE = 0.15
SEQUENCE_TOKENS = 2048
#: Identity of a row within a stage.  Rows are dropped by it, since ids can be null or repeat.
ROW = "_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with an identity for each row: its id, then a number from its place in the stored files.

    Every file has a random range of 62-bit numbers, so the ranges of a million files
    hardly ever meet.  Documents that are not read straight from files are stored first.
    """
    try:
        place = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:
        return _numbered(spark, materialize(docs, run_folder(spark, "corpus-rows")))
    number = F.shiftrightunsigned(F.xxhash64("_file"), 2) + F.col("_index")
    return place.withColumn(ROW, F.struct("doc_id", number.alias("number"))).drop("_file", "_index")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered documents whose row is not listed."""
    return join_measured(docs, cut_lineage(rejected.select(ROW)), ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the labelled languages."""
    docs = _numbered(spark, docs)
    filters = learn_languages(docs, ROW)
    found = identify_languages(docs, filters, ROW)
    unknown = F.col("lang_pred") == UNKNOWN
    if filters.languages:
        unknown |= F.col("coverage") < MIN_COVERAGE
    return _without(docs, found.where(unknown))


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat elsewhere, and documents that hold nothing else."""
    left = drop_repeated_lines(_numbered(spark, docs), ROW)
    emptied = (F.size("lines_dropped") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return (left.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs = _numbered(spark, docs)
    return _without(docs, find_near_copies(docs, ROW).where(~F.col("keep")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = _numbered(spark, docs)
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), key=ROW)
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_text),
    ("near copies", keep_one_of_near_copies),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), run_folder(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
