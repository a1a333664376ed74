"""Jobs that write tables and read them back: CSV exports, labelled embeddings,
the combined truth table, scored copies and the prediction report job.

Unless a path is given, jobs write to a folder of their own for each data folder,
below the shared checkpoint root, and round trips to a fresh one.  Every write
replaces earlier output at its path.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from docsentinel.functions.flags import birth_year
from docsentinel.operators import reports as R
from docsentinel.operators.scoring import DenseHead, assemble_features, score_wide
from docsentinel.operators.truth import attach_ground_truth, unmatched_ids, wide_truth
from docsentinel.plans.result_sql import FEATURE_LIST, KEYS_CTE, SCORED_CTE, strip_sql
from docsentinel.session import cut_lineage, job_folder, run_folder
from docsentinel.sources import csv_io
from docsentinel.sources.schemas import IDLABEL
from docsentinel.sources.tables import Tables

log = logging.getLogger(__name__)


def image_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the image table as header CSV and read it back with unbounded fields."""
    out = out or run_folder(spark, "idimage-csv")
    written = csv_io.write_csv(Tables(spark, root).idimage.select("name", "imageData"), out)
    return csv_io.read_images_csv(spark, out, written.multi_line)


def label_export_csv_read(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the label export as header CSV and read it back with every column as text."""
    out = out or run_folder(spark, "idlabel-csv")
    written = csv_io.write_csv(Tables(spark, root).idlabel, out)
    return csv_io.read_csv_strings(spark, out, written.multi_line).select(*IDLABEL.names)


def wide_features_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write embeddings as wide CSV and read them back typed, as a vector column."""
    out = out or run_folder(spark, "features-csv")
    written = csv_io.write_csv(Tables(spark, root).clip_features, out)
    return csv_io.read_wide_features(spark, out, multi_line=written.multi_line).select("id", "features")


def feature_vector_assembly(spark: SparkSession, root: str) -> DataFrame:
    """The 512 wide embedding columns as one float vector in numeric suffix order."""
    return assemble_features(Tables(spark, root).clip_features).select("id", "features")


def scored_table_materialize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score embeddings, write the scores as Parquet and continue from that copy."""
    t = Tables(spark, root)
    scored = score_wide(t.clip_features, DenseHead.from_table(t.head_weights))
    return csv_io.materialize(scored, out or run_folder(spark, "scored"))


COMBINED_TRUTH_TYPES = {"isfraud": T.IntegerType()}


def truth_combination_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge both truth exports into one wide table (isfraud 1 / 0 by source) and write it.

    Returns the written table read back; logs its row count.
    """
    t = Tables(spark, root)
    out = out or job_folder(spark, "combined-truth", root)
    written = csv_io.write_csv(wide_truth(t.idlabel, t.idmeta), out)
    log.info("combined truth rows: %d", written.rows)
    return csv_io.read_csv_typed(spark, out, types=COMBINED_TRUTH_TYPES, default=T.StringType(),
                                 multi_line=written.multi_line)


def ground_truth_attachment_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Label embedding rows from the truth exports, write them, report unmatched ids.

    Writes ``labelled/`` (wide CSV with ``isfraud``) and ``unmatched/`` (a row
    for each embedding without a truth row, with its id and the reason) under
    ``out``; logs both row counts and returns the labelled table read back from
    its copy.
    """
    t = Tables(spark, root)
    out = out or job_folder(spark, "labelled-features", root)
    features = assemble_features(t.clip_features)
    # Joining and spreading 512 columns in one stage would exceed what Spark compiles.
    labelled = cut_lineage(attach_ground_truth(features, t.idlabel, t.idmeta).select("id", "features", "isfraud"))
    written = csv_io.write_wide_features(labelled, f"{out}/labelled")
    reason = F.when(F.col("id").isNull(), "no id").otherwise("not in the truth exports")
    missing = csv_io.write_csv(unmatched_ids(t.clip_features.select("id"), t.idlabel, t.idmeta)
                               .select("id", reason.alias("reason")), f"{out}/unmatched")
    log.info("labelled rows written: %d; unmatched embedding ids: %d", written.rows, missing.rows)
    table = csv_io.read_wide_features(spark, f"{out}/labelled", multi_line=written.multi_line)
    return table.withColumn("isfraud", F.col("isfraud").cast("int")).select("id", "features", "isfraud")


PREDICTION_COLUMNS = ["id", "isfraud", "fraudpattern", "ethnicity", "class", "eye_color",
                      "doc_type", "birthday", "birth_year", "probability", "label"]
PREDICTION_TYPES = {"isfraud": T.IntegerType(), "birth_year": T.IntegerType(),
                    "probability": T.DoubleType(), "label": T.IntegerType()}


# Adds ``probability`` and ``label`` to embedding rows and drops their features.
Scorer = Callable[[DataFrame], DataFrame]


def predictions(tables: Tables, scorer: Scorer | None = None) -> DataFrame:
    """Row-level predictions: scored embeddings joined to the wide truth on exact id.

    ``scorer`` defaults to the fixed dense head.  Scoring happens before the join
    so embeddings are never shuffled and a document listed twice is not scored
    twice.
    """
    features = tables.clip_features.where(F.col("id").isNotNull())
    scored = scorer(features) if scorer else score_wide(features, DenseHead.from_table(tables.head_weights))
    truth = wide_truth(tables.idlabel, tables.idmeta)
    joined = scored.join(truth, "id", "inner")
    return joined.withColumn("birth_year", birth_year("birthday")).select(*PREDICTION_COLUMNS)


def query_predictions(preds: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` with ``preds`` exposed as the temporary view ``predictions``."""
    preds.createOrReplaceTempView("predictions")
    return preds.sparkSession.sql(sql)


def prediction_report_job(spark: SparkSession, root: str, out: str | None = None,
                          scorer: Scorer | None = None) -> DataFrame:
    """Write the predictions table, expose it as view ``predictions`` and run four reports.

    The reports read the written copy, so scoring and the join run once.  Under
    ``out``, ``predictions/`` has the table and each report has a folder of its
    own with every row.  The written predictions are returned.
    """
    out = out or job_folder(spark, "prediction-report" if scorer is None else "scored-prediction-report", root)
    table = csv_io.write_csv(predictions(Tables(spark, root), scorer), f"{out}/predictions")
    written = csv_io.read_csv_typed(spark, f"{out}/predictions", types=PREDICTION_TYPES, default=T.StringType(),
                                    multi_line=table.multi_line)
    written = written.select(*PREDICTION_COLUMNS)
    written.createOrReplaceTempView("predictions")
    weighted = R.as_weighted(spark.table("predictions"))
    reports = {
        "predicted_label_counts": R.predicted_label_counts(weighted),
        "fraud_rate_by_ethnicity": R.fraud_rate_by(weighted, "ethnicity", "total_docs"),
        "top_segments": R.top_segments(weighted),
        "fraud_rate_by_class": R.fraud_rate_by(weighted, "class", "total", total_first=True),
    }
    for name, report in reports.items():
        log.info("%s: %d rows in %s", name, csv_io.write_csv(report, f"{out}/{name}").rows, f"{out}/{name}")
    return written


AD_HOC_EXAMPLE_SQL = """SELECT doc_type, AVG(probability) AS mean_probability, MAX(birth_year) AS youngest
FROM predictions GROUP BY doc_type"""


def ad_hoc_prediction_sql(spark: SparkSession, root: str, sql: str = AD_HOC_EXAMPLE_SQL) -> DataFrame:
    """A user's SQL over the scored predictions (view ``predictions``)."""
    return query_predictions(predictions(Tables(spark, root)), sql)


_FEATURES = f"CAST([{FEATURE_LIST}] AS FLOAT[])"

IMAGE_CSV_ROUND_TRIP_SQL = "SELECT name, imageData FROM idimage"

LABEL_EXPORT_CSV_READ_SQL = "SELECT id, isfraud, fraudpattern, birthday, ethnicity, class, eye_color FROM idlabel"

WIDE_FEATURES_CSV_ROUND_TRIP_SQL = f"SELECT id, {_FEATURES} AS features FROM clip_features"

FEATURE_VECTOR_ASSEMBLY_SQL = WIDE_FEATURES_CSV_ROUND_TRIP_SQL

SCORED_TABLE_MATERIALIZE_SQL = f"WITH {SCORED_CTE}\nSELECT id, probability, label FROM scored"

TRUTH_COMBINATION_SQL = """SELECT id, 1 AS isfraud, fraudpattern, birthday, ethnicity, class, eye_color,
       CAST(NULL AS VARCHAR) AS doc_type FROM idlabel
UNION ALL SELECT id, 0, NULL, birthday, ethnicity, class, eye_color, doc_type FROM idmeta"""

GROUND_TRUTH_ATTACHMENT_SQL = f"""WITH {KEYS_CTE}
SELECT {strip_sql('c.id')} AS id, {_FEATURES} AS features, CAST(k.isfraud AS INTEGER) AS isfraud
FROM clip_features c JOIN keys k ON {strip_sql('c.id')} = k.key"""

PREDICTION_REPORT_SQL = f"""WITH {SCORED_CTE},
truth AS (SELECT id, 1 AS isfraud, fraudpattern, ethnicity, class, eye_color,
                 CAST(NULL AS VARCHAR) AS doc_type, birthday FROM idlabel
          UNION ALL SELECT id, 0, NULL, ethnicity, class, eye_color, doc_type, birthday FROM idmeta)
SELECT s.id, t.isfraud, t.fraudpattern, t.ethnicity, t.class, t.eye_color, t.doc_type, t.birthday,
       CAST(CASE WHEN regexp_full_match(t.birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN year(try_strptime(t.birthday, '%Y-%m-%d')) END AS INTEGER) AS birth_year,
       s.probability, s.label
FROM scored s JOIN truth t ON s.id = t.id"""
