"""Prediction reports: embeddings scored by the fixed head, joined to the truth exports.

Scores are computed once per embedding row and summed per document id
before any join, so embeddings never cross a shuffle and repeated uploads of
one document cannot skew the join (see ``operators.reports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from docsentinel.functions.numeric import ratio_half_up
from docsentinel.operators import reports as R
from docsentinel.operators.scoring import DenseHead, score_wide
from docsentinel.operators.truth import narrow_truth, wide_truth
from docsentinel.plans.result_sql import (
    NARROW_TRUTH_CTE, PREDICTIONS_CTE, SCORED_CTE, half_up_sql)
from docsentinel.sources.tables import Tables


def scored_embeddings(tables: Tables, threshold: float = 0.5, with_id_only: bool = False) -> DataFrame:
    """``id, probability, label`` for every embedding row.

    With ``with_id_only`` rows without an id, which can never join a truth
    row, are dropped at the scan, before the model runs.
    """
    head = DenseHead.from_table(tables.head_weights)
    features = tables.clip_features
    if with_id_only:
        features = features.where(F.col("id").isNotNull())
    return score_wide(features, head, threshold=threshold)


def _weighted(spark: SparkSession, root: str, dims, required=None) -> DataFrame:
    t = Tables(spark, root)
    truth = wide_truth(t.idlabel, t.idmeta)
    return R.weighted_predictions(scored_embeddings(t, with_id_only=True), truth, dims, required)


def dense_head_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Probability and 0.5-label of every embedding row under the fixed head."""
    return scored_embeddings(Tables(spark, root))


def fraud_rate_by_ethnicity(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: predicted fraud rate per ethnicity, highest first."""
    return R.fraud_rate_by(_weighted(spark, root, ["ethnicity"]), "ethnicity", "total_docs")


def fraud_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Predicted fraud rate per licence class, highest first."""
    return R.fraud_rate_by(_weighted(spark, root, ["class"]), "class", "total", total_first=True)


def top_segments(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest (ethnicity, class, eye colour) segments with fraud counts."""
    dims = ["ethnicity", "class", "eye_color"]
    return R.top_segments(_weighted(spark, root, dims), dims, k=10)


def predicted_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Prediction rows per predicted label, fraud first."""
    return R.predicted_label_counts(_weighted(spark, root, [], required=[]))


def mean_score_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per true label over embeddings paired with narrow truth rows."""
    t = Tables(spark, root)
    return R.mean_score_by_label(scored_embeddings(t), narrow_truth(t.idlabel, t.idmeta))


def mean_score_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and row count per fraud pattern, unlabelled rows as the null group."""
    t = Tables(spark, root)
    return R.mean_score_by_pattern(scored_embeddings(t), narrow_truth(t.idlabel, t.idmeta))


def high_risk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Embedding rows scoring strictly above 0.9, with id and true label."""
    t = Tables(spark, root)
    return R.high_risk_documents(scored_embeddings(t), narrow_truth(t.idlabel, t.idmeta), 0.9)


def fraud_detection_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Share of known-fraud documents (label-export rows with a pattern) the head flags, per pattern."""
    t = Tables(spark, root)
    patterns = t.idlabel.where(F.col("fraudpattern").isNotNull()).select("id", "fraudpattern")
    weighted = R.weighted_predictions(scored_embeddings(t, with_id_only=True), patterns, ["fraudpattern"])
    totals = weighted.groupBy("fraudpattern").agg(F.sum("n_rows").alias("n_docs"),
                                                  F.sum("n_fraud").alias("n_flagged"))
    return totals.select("fraudpattern", "n_docs", "n_flagged",
                         ratio_half_up("n_flagged", "n_docs", 4).alias("detection_rate"))


def false_alarm_rate_by_doc_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of genuine documents the head flags as fraud, per document type.

    Only the genuine-document export carries ``doc_type``, so every flag
    counted here is a false alarm; a type with a high rate needs attention
    before the head is trusted on it.
    """
    t = Tables(spark, root)
    genuine = t.idmeta.where(F.col("doc_type").isNotNull()).select("id", "doc_type")
    weighted = R.weighted_predictions(scored_embeddings(t, with_id_only=True), genuine, ["doc_type"])
    totals = weighted.groupBy("doc_type").agg(F.sum("n_rows").alias("n_genuine"),
                                              F.sum("n_fraud").alias("n_flagged"))
    return totals.select("doc_type", "n_genuine", "n_flagged",
                         ratio_half_up("n_flagged", "n_genuine", 4).alias("false_alarm_rate")).orderBy(
        F.desc("false_alarm_rate"), "doc_type")


DENSE_HEAD_SCORING_SQL = f"WITH {SCORED_CTE}\nSELECT id, probability, label FROM scored"

FRAUD_RATE_BY_ETHNICITY_SQL = f"""WITH {PREDICTIONS_CTE},
g AS (SELECT ethnicity, CAST(sum(label) AS BIGINT) AS f, CAST(count(*) AS BIGINT) AS n
      FROM preds WHERE ethnicity IS NOT NULL GROUP BY ethnicity)
SELECT ethnicity, f AS frauds, n - f AS non_frauds, n AS total_docs,
       {half_up_sql('f', 'n')} AS fraud_rate
FROM g ORDER BY fraud_rate DESC, ethnicity"""

FRAUD_RATE_BY_CLASS_SQL = f"""WITH {PREDICTIONS_CTE},
g AS (SELECT class, CAST(sum(label) AS BIGINT) AS f, CAST(count(*) AS BIGINT) AS n
      FROM preds WHERE class IS NOT NULL GROUP BY class)
SELECT class, n AS total, f AS frauds, n - f AS non_frauds, {half_up_sql('f', 'n')} AS fraud_rate
FROM g ORDER BY fraud_rate DESC, class"""

TOP_SEGMENTS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT ethnicity, class, eye_color, CAST(count(*) AS BIGINT) AS total,
       CAST(sum(label) AS BIGINT) AS frauds, CAST(count(*) - sum(label) AS BIGINT) AS non_frauds,
       round(avg(probability), 4) AS avg_prob
FROM preds WHERE ethnicity IS NOT NULL AND class IS NOT NULL AND eye_color IS NOT NULL
GROUP BY ethnicity, class, eye_color
ORDER BY total DESC, ethnicity, class, eye_color LIMIT 10"""

PREDICTED_LABEL_COUNTS_SQL = f"""WITH {PREDICTIONS_CTE}
SELECT CAST(label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS doc_count
FROM preds GROUP BY label ORDER BY label DESC"""

_SCORED_WITH_NARROW = f"""{SCORED_CTE},{NARROW_TRUTH_CTE},
paired AS (SELECT s.id, s.probability, coalesce(n.label, 0) AS label, n.fraudpattern
           FROM scored s LEFT JOIN narrow n ON s.id = n.id)"""

MEAN_SCORE_BY_LABEL_SQL = f"""WITH {_SCORED_WITH_NARROW}
SELECT CAST(label AS INTEGER) AS label, avg(probability) AS avg_prediction
FROM paired GROUP BY label"""

MEAN_SCORE_BY_PATTERN_SQL = f"""WITH {_SCORED_WITH_NARROW}
SELECT fraudpattern, avg(probability) AS avg_prediction, CAST(count(*) AS BIGINT) AS n_rows
FROM paired GROUP BY fraudpattern"""

HIGH_RISK_DOCUMENTS_SQL = f"""WITH {_SCORED_WITH_NARROW}
SELECT id, CAST(label AS INTEGER) AS label, probability FROM paired
WHERE probability > 0.9 AND NOT isnan(probability)"""

FRAUD_DETECTION_BY_PATTERN_SQL = f"""WITH {SCORED_CTE},
p AS (SELECT s.label, l.fraudpattern FROM scored s JOIN idlabel l ON s.id = l.id
      WHERE l.fraudpattern IS NOT NULL),
g AS (SELECT fraudpattern, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS f
      FROM p GROUP BY fraudpattern)
SELECT fraudpattern, n AS n_docs, f AS n_flagged, {half_up_sql('f', 'n')} AS detection_rate FROM g"""

FALSE_ALARM_RATE_BY_DOC_TYPE_SQL = f"""WITH {SCORED_CTE},
p AS (SELECT s.label, m.doc_type FROM scored s JOIN idmeta m ON s.id = m.id WHERE m.doc_type IS NOT NULL),
g AS (SELECT doc_type, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS f FROM p GROUP BY doc_type)
SELECT doc_type, n AS n_genuine, f AS n_flagged, {half_up_sql('f', 'n')} AS false_alarm_rate
FROM g ORDER BY false_alarm_rate DESC, doc_type"""
