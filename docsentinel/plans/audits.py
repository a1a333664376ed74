"""Audits of the raw exports and the labelling flow."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from docsentinel.functions.flags import parse_fraud_flag
from docsentinel.functions.ids import image_id, strip_ws
from docsentinel.operators import audit as A
from docsentinel.operators.scoring import feature_vector
from docsentinel.operators.truth import label_images, narrow_truth, truth_keys
from docsentinel.plans.result_sql import (
    FLAG_SQL, KEYS_CTE, NARROW_TRUTH_CTE, image_id_sql, strip_sql)
from docsentinel.sources.tables import Tables

log = logging.getLogger(__name__)


def _labelled_feature_count(t: Tables) -> DataFrame:
    keys = truth_keys(t.idlabel, t.idmeta)
    per_id = (t.clip_features.select(strip_ws("id").alias("id")).where(F.col("id").isNotNull())
              .groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    joined = per_id.join(keys, per_id["id"] == keys["key"], "inner")
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage of the labelling flow, as one table."""
    t = Tables(spark, root)
    truth = narrow_truth(t.idlabel, t.idmeta)
    raw = A.stage_row_counts({"idimage": t.idimage, "idlabel": t.idlabel, "idmeta": t.idmeta,
                              "clip_features": t.clip_features, "truth": truth})
    images = A.labelled_image_count(t.idimage, truth).select(
        F.lit("labelled_images").alias("stage"), F.col("n").alias("n_rows"))
    feats = _labelled_feature_count(t).select(
        F.lit("labelled_features").alias("stage"), F.col("n").alias("n_rows"))
    return raw.unionByName(images).unionByName(feats)


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in keys, payloads, flags and labels at each stage of the labelling flow."""
    t = Tables(spark, root)
    truth = narrow_truth(t.idlabel, t.idmeta)
    labels = t.idlabel.withColumn("label", parse_fraud_flag("isfraud"))
    stages = A.null_audit({
        "idimage": (t.idimage, ["name", "imageData", "captured_at"]),
        "idlabel": (labels, ["id", "isfraud", "label"]),
        "idmeta": (t.idmeta, ["id"]),
        "truth": (truth, ["id", "label"]),
    })
    labelled = label_images(t.idimage.select("name", F.col("imageData").isNull().alias("no_payload")), truth)
    counts = labelled.agg(F.count_if("no_payload").alias("imageData"), F.count_if(F.col("label").isNull()).alias("label"))
    nulls = counts.unpivot([], ["imageData", "label"], "column_name", "n_null")
    return stages.unionByName(nulls.withColumn("stage", F.lit("labelled_images")))


def duplicate_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids on more than one row of each input table, with distinct-row counts.

    Whole rows are compared in a narrow form: image payloads by SHA-256 digest,
    the 512 embedding columns by two 64-bit hashes.
    """
    t = Tables(spark, root)
    images = t.idimage.select("name", F.sha2("imageData", 256).alias("digest"), "captured_at")
    vector = feature_vector(t.clip_features)
    features = t.clip_features.select("id", F.xxhash64(F.lit(1), vector).alias("digest"),
                                      F.xxhash64(F.lit(2), vector).alias("digest_2"))
    return (A.duplicate_keys(images, image_id("name"), "idimage")
            .unionByName(A.duplicate_keys(t.idlabel, F.col("id"), "idlabel"))
            .unionByName(A.duplicate_keys(t.idmeta, F.col("id"), "idmeta"))
            .unionByName(A.duplicate_keys(features, F.col("id"), "clip_features")))


def fraud_document_count(spark: SparkSession, root: str) -> DataFrame:
    """Label-export rows carrying a fraud pattern."""
    return Tables(spark, root).idlabel.agg(F.count("fraudpattern").alias("n_fraud"))


def fraud_pattern_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Fraudulent documents per pattern; logs the overall count and its query time.

    A row is fraudulent when it carries a pattern, whatever its flag says.
    """
    labels = Tables(spark, root).idlabel
    fraudulent = labels.where(F.col("fraudpattern").isNotNull())
    start = time.perf_counter()
    total = fraudulent.count()
    log.info("fraudulent documents: %d (query time %.2f s)", total, time.perf_counter() - start)
    return fraudulent.groupBy("fraudpattern").agg(F.count(F.lit(1)).alias("n_docs"))


def fraud_definition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tabulation of the three meanings of fraud in the exports."""
    t = Tables(spark, root)
    return A.fraud_definition_crosstab(t.idlabel, t.idmeta)


def attribute_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw holder-attribute values per export, with normalised forms."""
    t = Tables(spark, root)
    return A.attribute_profile({"idlabel": t.idlabel, "idmeta": t.idmeta})


def document_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """Documents uploaded more than once, with distinct payloads and capture span."""
    return A.resubmissions(Tables(spark, root).idimage)


def upload_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Documents uploaded two or more times within one capture hour."""
    return A.upload_bursts(Tables(spark, root).idimage, "1 hour", 2)


def upload_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Repeated-upload sessions: uploads of one document less than 30 minutes apart."""
    return A.upload_sessions(Tables(spark, root).idimage, gap_seconds=1800, slice_seconds=3600, min_uploads=2)


def approx_distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact upload count and approximate distinct document count."""
    return A.approx_distinct_documents(Tables(spark, root).idimage)


_IMG = f"img AS (SELECT {image_id_sql('name')} AS id, imageData, captured_at FROM idimage)"

STAGE_ROW_COUNTS_SQL = f"""WITH {NARROW_TRUTH_CTE}, {_IMG}, {KEYS_CTE}
SELECT 'idimage' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM idimage
UNION ALL SELECT 'idlabel', count(*) FROM idlabel
UNION ALL SELECT 'idmeta', count(*) FROM idmeta
UNION ALL SELECT 'clip_features', count(*) FROM clip_features
UNION ALL SELECT 'truth', count(*) FROM narrow
UNION ALL SELECT 'labelled_images', count(*) FROM img i LEFT JOIN narrow n ON i.id = n.id
UNION ALL SELECT 'labelled_features', count(*) FROM clip_features c
          JOIN keys k ON {strip_sql('c.id')} = k.key"""

NULL_AUDIT_SQL = f"""WITH {NARROW_TRUTH_CTE}, {_IMG},
li AS (SELECT i.imageData, coalesce(n.label, 0) AS label FROM img i LEFT JOIN narrow n ON i.id = n.id)
SELECT 'idimage' AS stage, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS n_null FROM idimage
UNION ALL SELECT 'idimage', 'imageData', count(*) FILTER (WHERE imageData IS NULL) FROM idimage
UNION ALL SELECT 'idimage', 'captured_at', count(*) FILTER (WHERE captured_at IS NULL) FROM idimage
UNION ALL SELECT 'idlabel', 'id', count(*) FILTER (WHERE id IS NULL) FROM idlabel
UNION ALL SELECT 'idlabel', 'isfraud', count(*) FILTER (WHERE isfraud IS NULL) FROM idlabel
UNION ALL SELECT 'idlabel', 'label', count(*) FILTER (WHERE ({FLAG_SQL}) IS NULL) FROM idlabel
UNION ALL SELECT 'idmeta', 'id', count(*) FILTER (WHERE id IS NULL) FROM idmeta
UNION ALL SELECT 'truth', 'id', count(*) FILTER (WHERE id IS NULL) FROM narrow
UNION ALL SELECT 'truth', 'label', count(*) FILTER (WHERE label IS NULL) FROM narrow
UNION ALL SELECT 'labelled_images', 'imageData', count(*) FILTER (WHERE imageData IS NULL) FROM li
UNION ALL SELECT 'labelled_images', 'label', count(*) FILTER (WHERE label IS NULL) FROM li"""

DUPLICATE_ID_AUDIT_SQL = f"""WITH
a AS (SELECT 'idimage' AS table_name, {image_id_sql('name')} AS id, count(*) AS n_rows
      FROM idimage GROUP BY 2),
ad AS (SELECT id, count(*) AS nd FROM (SELECT DISTINCT {image_id_sql('name')} AS id, name, imageData, captured_at
       FROM idimage) GROUP BY id),
b AS (SELECT 'idlabel' AS table_name, id, count(*) AS n_rows FROM idlabel GROUP BY id),
bd AS (SELECT id, count(*) AS nd FROM (SELECT DISTINCT * FROM idlabel) GROUP BY id),
c AS (SELECT 'idmeta' AS table_name, id, count(*) AS n_rows FROM idmeta GROUP BY id),
cd AS (SELECT id, count(*) AS nd FROM (SELECT DISTINCT * FROM idmeta) GROUP BY id),
d AS (SELECT 'clip_features' AS table_name, id, count(*) AS n_rows FROM clip_features GROUP BY id),
dd AS (SELECT id, count(*) AS nd FROM (SELECT DISTINCT * FROM clip_features) GROUP BY id)
SELECT table_name, a.id, CAST(n_rows AS BIGINT) AS n_rows, CAST(nd AS BIGINT) AS n_distinct_rows
FROM a JOIN ad ON a.id = ad.id WHERE n_rows >= 2
UNION ALL SELECT table_name, b.id, n_rows, nd FROM b JOIN bd ON b.id = bd.id WHERE n_rows >= 2
UNION ALL SELECT table_name, c.id, n_rows, nd FROM c JOIN cd ON c.id = cd.id WHERE n_rows >= 2
UNION ALL SELECT table_name, d.id, n_rows, nd FROM d JOIN dd ON d.id = dd.id WHERE n_rows >= 2"""

FRAUD_DOCUMENT_COUNT_SQL = "SELECT CAST(count(fraudpattern) AS BIGINT) AS n_fraud FROM idlabel"

FRAUD_PATTERN_SUMMARY_SQL = """SELECT fraudpattern, CAST(count(*) AS BIGINT) AS n_docs
FROM idlabel WHERE fraudpattern IS NOT NULL GROUP BY fraudpattern"""

FRAUD_DEFINITION_AUDIT_SQL = f"""WITH r AS (
  SELECT true AS in_label_export, CAST({FLAG_SQL} AS INTEGER) AS parsed_flag,
         fraudpattern IS NOT NULL AS has_pattern FROM idlabel
  UNION ALL SELECT false, CAST(NULL AS INTEGER), false FROM idmeta)
SELECT in_label_export, parsed_flag, has_pattern, CAST(count(*) AS BIGINT) AS n_rows
FROM r GROUP BY ALL"""

_PROFILE_PARTS = " UNION ALL ".join(
    f"SELECT '{src}' AS source, '{col}' AS column_name, \"{col}\" AS value FROM {src}"
    for src in ("idlabel", "idmeta") for col in ("ethnicity", "class", "eye_color"))

ATTRIBUTE_VALUE_PROFILE_SQL = f"""WITH v AS ({_PROFILE_PARTS})
SELECT source, column_name, value, lower({strip_sql('value')}) AS norm_value,
       CAST(count(*) AS BIGINT) AS n_rows
FROM v GROUP BY source, column_name, value"""

DOCUMENT_RESUBMISSIONS_SQL = f"""SELECT {image_id_sql('name')} AS id, CAST(count(*) AS BIGINT) AS n_uploads,
       CAST(count(DISTINCT imageData) AS BIGINT) AS n_distinct_payloads,
       timezone('UTC', min(captured_at)) AS first_capture, timezone('UTC', max(captured_at)) AS last_capture
FROM idimage WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

UPLOAD_BURSTS_SQL = f"""SELECT {image_id_sql('name')} AS id,
       timezone('UTC', date_trunc('hour', captured_at)) AS window_start,
       timezone('UTC', date_trunc('hour', captured_at) + INTERVAL 1 HOUR) AS window_end,
       CAST(count(*) AS BIGINT) AS n_uploads, CAST(count(DISTINCT imageData) AS BIGINT) AS n_distinct_payloads
FROM idimage WHERE name IS NOT NULL AND captured_at IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

UPLOAD_SESSIONS_SQL = f"""WITH r AS (
  SELECT {image_id_sql('name')} AS id, captured_at AS t, imageData FROM idimage
  WHERE name IS NOT NULL AND captured_at IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY id ORDER BY t) IS NULL
                      OR t - lag(t) OVER (PARTITION BY id ORDER BY t) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session FROM r),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY t
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT id, timezone('UTC', min(t)) AS session_start, timezone('UTC', max(t)) AS session_end,
       CAST(count(*) AS BIGINT) AS n_uploads, CAST(count(DISTINCT imageData) AS BIGINT) AS n_distinct_payloads
FROM g GROUP BY id, session HAVING count(*) >= 2"""
