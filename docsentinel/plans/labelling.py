"""Ground-truth reconciliation: labelling images, cleaning ids, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from docsentinel.functions.ids import image_id
from docsentinel.functions.payload import payload_status
from docsentinel.operators import audit as A
from docsentinel.operators import reports as R
from docsentinel.operators import sampling as S
from docsentinel.operators.truth import label_images, narrow_truth, repair_ids, unmatched_ids
from docsentinel.plans.result_sql import (
    FLAG_SQL, KEYS_CTE, NARROW_TRUTH_CTE, clean_sql, image_id_sql, strip_sql)
from docsentinel.sources.tables import Tables


def narrow_truth_table(spark: SparkSession, root: str) -> DataFrame:
    """``(id, label, fraudpattern)`` from both exports, null ids dropped."""
    t = Tables(spark, root)
    return narrow_truth(t.idlabel, t.idmeta)


def image_labelling(spark: SparkSession, root: str) -> DataFrame:
    """Every image row with truth label and pattern; unmatched images count as genuine."""
    t = Tables(spark, root)
    return label_images(t.idimage, narrow_truth(t.idlabel, t.idmeta)).select(
        "id", "imageData", "captured_at", "label", "fraudpattern")


def truth_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the combined truth, unparsable flags as their own group."""
    return R.label_distribution(narrow_truth_table(spark, root))


def fraud_flag_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Rows per distinct raw fraud-flag text, with its parsed value."""
    return A.flag_text_counts(Tables(spark, root).idlabel)


def unmatched_feature_ids(spark: SparkSession, root: str) -> DataFrame:
    """Embedding rows with no truth row in either export, id as stored."""
    t = Tables(spark, root)
    return unmatched_ids(t.clip_features.select("id"), t.idlabel, t.idmeta).select("id")


def image_id_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Distinct image file names with their document id and row count."""
    return A.image_name_ids(Tables(spark, root).idimage)


def truth_id_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw truth ids with cleaned form and counts per export."""
    t = Tables(spark, root)
    return A.truth_id_forms(t.idlabel, t.idmeta)


def truth_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Documents listed both as fraudulent and as genuine after id cleaning."""
    t = Tables(spark, root)
    return A.truth_conflicts(t.idlabel, t.idmeta)


def birth_year_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Birth year per distinct birthday text of both exports."""
    t = Tables(spark, root)
    return A.birth_years([t.idlabel, t.idmeta])


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Payload status of every image row before any decoding."""
    img = Tables(spark, root).idimage
    return img.select(image_id("name").alias("id"), F.length("imageData").alias("n_chars"),
                      payload_status("imageData").alias("status"))


def document_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five label rows (id, flag) by id, then flag, nulls last."""
    return S.preview(Tables(spark, root).idlabel, ["id", "isfraud"], n=5)


def document_sampling(spark: SparkSession, root: str, fraction: float = 0.01, n: int = 5,
                      seed: int = 42) -> DataFrame:
    """Labelled image rows of a small, repeatable sample of document ids.

    Ids are sampled from the images alone; images and truth rows of the
    sampled ids are fetched with broadcast semi joins, so the labelling join
    runs on the sample only and no payload is shuffled.
    """
    t = Tables(spark, root)
    images = t.idimage.withColumn("id", image_id("name"))
    ids = S.sample_ids(images, fraction, n, seed)
    picked = S.rows_of_ids(images, ids).drop("id")
    truth = S.rows_of_ids(narrow_truth(t.idlabel, t.idmeta), ids)
    return label_images(picked, truth).select("id", "imageData", "label", "fraudpattern")


def unmatched_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """The truth entries that embeddings without one probably belong to, at most one edit away."""
    t = Tables(spark, root)
    return repair_ids(t.clip_features, t.idlabel, t.idmeta)


_IMG = f"img AS (SELECT {image_id_sql('name')} AS id, imageData, captured_at FROM idimage)"

NARROW_TRUTH_SQL = f"""WITH {NARROW_TRUTH_CTE}
SELECT id, CAST(label AS INTEGER) AS label, fraudpattern FROM narrow"""

IMAGE_LABELLING_SQL = f"""WITH {NARROW_TRUTH_CTE}, {_IMG}
SELECT i.id, i.imageData, timezone('UTC', i.captured_at) AS captured_at,
       CAST(coalesce(n.label, 0) AS INTEGER) AS label, n.fraudpattern
FROM img i LEFT JOIN narrow n ON i.id = n.id"""

TRUTH_LABEL_DISTRIBUTION_SQL = f"""WITH {NARROW_TRUTH_CTE}
SELECT CAST(label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS count FROM narrow GROUP BY label"""

FRAUD_FLAG_PARSING_SQL = f"""SELECT isfraud, CAST({FLAG_SQL} AS INTEGER) AS label,
       CAST(count(*) AS BIGINT) AS n_rows
FROM idlabel GROUP BY isfraud"""

UNMATCHED_FEATURE_IDS_SQL = f"""WITH {KEYS_CTE}
SELECT c.id FROM clip_features c
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.key = {strip_sql('c.id')})"""

IMAGE_ID_NORMALIZATION_SQL = f"""SELECT name, {image_id_sql('name')} AS id,
       CAST(count(*) AS BIGINT) AS n_rows
FROM idimage WHERE name IS NOT NULL GROUP BY name"""

TRUTH_ID_CLEANING_SQL = f"""WITH ids AS (SELECT id, 1 AS l, 0 AS m FROM idlabel
                   UNION ALL SELECT id, 0 AS l, 1 AS m FROM idmeta)
SELECT id AS raw_id, {clean_sql('id')} AS clean_id, CAST(sum(l) AS BIGINT) AS n_label,
       CAST(sum(m) AS BIGINT) AS n_meta
FROM ids WHERE id IS NOT NULL GROUP BY id"""

TRUTH_CONFLICTS_SQL = f"""WITH lab AS (SELECT {clean_sql('id')} AS id, fraudpattern FROM idlabel WHERE id IS NOT NULL),
meta AS (SELECT {clean_sql('id')} AS id FROM idmeta WHERE id IS NOT NULL),
lc AS (SELECT id, count(*) AS n_label, list_sort(list_distinct(list(fraudpattern))) AS patterns
       FROM lab GROUP BY id),
mc AS (SELECT id, count(*) AS n_meta FROM meta GROUP BY id)
SELECT lc.id, CAST(n_label AS BIGINT) AS n_label, CAST(n_meta AS BIGINT) AS n_meta, patterns
FROM lc JOIN mc ON lc.id = mc.id"""

BIRTH_YEAR_EXTRACTION_SQL = """WITH b AS (SELECT birthday FROM idlabel UNION ALL SELECT birthday FROM idmeta)
SELECT birthday,
       CAST(CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN year(try_strptime(birthday, '%Y-%m-%d')) END AS INTEGER) AS birth_year,
       CAST(count(*) AS BIGINT) AS n_rows
FROM b GROUP BY birthday"""

PAYLOAD_VALIDATION_SQL = f"""SELECT {image_id_sql('name')} AS id, CAST(length(imageData) AS INTEGER) AS n_chars,
       CASE WHEN imageData IS NULL OR length(imageData) = 0 THEN 'empty'
            WHEN length(imageData) < 5000 THEN 'too_short' ELSE 'ok' END AS status
FROM idimage"""

DOCUMENT_PREVIEW_SQL = """SELECT id, isfraud FROM idlabel
ORDER BY id ASC NULLS LAST, isfraud ASC NULLS LAST LIMIT 5"""

DOCUMENT_SAMPLING_SQL = f"""WITH {NARROW_TRUTH_CTE}, {_IMG},
ids AS (SELECT DISTINCT id FROM img WHERE id IS NOT NULL),
s AS (SELECT id FROM ids WHERE substr(md5('42:' || id), 1, 16) < '028f5c28f5c28f5d'
      ORDER BY substr(md5('42:' || id), 1, 16), id LIMIT 5)
SELECT i.id, i.imageData, CAST(coalesce(n.label, 0) AS INTEGER) AS label, n.fraudpattern
FROM img i LEFT JOIN narrow n ON i.id = n.id WHERE i.id IN (SELECT id FROM s)"""

UNMATCHED_ID_REPAIR_SQL = f"""WITH {KEYS_CTE},
asked AS (SELECT DISTINCT {strip_sql('id')} AS id FROM clip_features WHERE id IS NOT NULL),
near AS (SELECT a.id, k.key AS candidate_id, k.isfraud,
                levenshtein(split_part(a.id, '.', 1), split_part(k.key, '.', 1)) AS edits
         FROM asked a JOIN keys k ON levenshtein(split_part(a.id, '.', 1), split_part(k.key, '.', 1)) <= 1
         WHERE a.id NOT IN (SELECT key FROM keys))
SELECT id, candidate_id, CAST(edits AS INTEGER) AS edits, CAST(isfraud AS INTEGER) AS isfraud
FROM near QUALIFY edits = min(edits) OVER (PARTITION BY id)"""
