"""Pictures that occur under several document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from docsentinel.functions.ids import strip_ws
from docsentinel.operators.components import connected_groups
from docsentinel.operators.similar_vectors import similar_pairs
from docsentinel.session import cut_lineage, job_folder
from docsentinel.sources.csv_io import materialize
from docsentinel.sources.tables import Tables, read_table


def reused_picture_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents with almost the same picture, a sign of one card image
    that is used for several identities."""
    feed = read_table(spark, root, "embedding_feed")
    return similar_pairs(feed.select(strip_ws("id").alias("id"), "features"))


def _document(column: str) -> Column:
    """An id without white space around it and without a leftover file suffix."""
    return F.substring_index(strip_ws(column), ".", 1)


def reused_identity_rings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rings of documents that share a picture, directly or through others, for investigators.

    Each member comes with its ring's first id and size, and with ``isfraud``: 0 if
    the exports list it as genuine, else 1 if they list it as fraud, else null.
    """
    tables = Tables(spark, root)
    links = similar_pairs(tables.read("embedding_feed").select(_document("id").alias("id"), "features"))
    members = cut_lineage(connected_groups(links, "id_a", "id_b"))
    sizes = members.groupBy("root").agg(F.count("*").alias("ring_size"))
    known = (tables.idmeta.select(_document("id").alias("id"), F.lit(0).alias("isfraud"))
             .union(tables.idlabel.select(_document("id"), F.lit(1))).groupBy("id").agg(F.min("isfraud").alias("isfraud")))
    rings = members.join(sizes, "root").join(known, "id", "left").select("id", F.col("root").alias("ring_id"), "ring_size", "isfraud")
    return materialize(rings, out or job_folder(spark, "identity-rings", root))


REUSED_PICTURE_LINKS_SQL = r"""
WITH rows AS (
  SELECT DISTINCT regexp_replace(id, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g') AS id, features::DOUBLE[] AS features
  FROM embedding_feed WHERE id IS NOT NULL AND list_max(list_transform(features, lambda x: abs(x))) > 0)
SELECT a.id AS id_a, b.id AS id_b, max(list_cosine_similarity(a.features, b.features)) AS similarity
FROM rows a JOIN rows b ON a.id < b.id AND list_cosine_similarity(a.features, b.features) >= 0.9
GROUP BY ALL
"""

_DOCUMENT_SQL = r"split_part(regexp_replace(id, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g'), '.', 1)"

REUSED_IDENTITY_RINGS_SQL = f"""
WITH RECURSIVE rows AS (
  SELECT DISTINCT {_DOCUMENT_SQL} AS id, features::DOUBLE[] AS features
  FROM embedding_feed WHERE id IS NOT NULL AND list_max(list_transform(features, lambda x: abs(x))) > 0),
links AS (SELECT DISTINCT a.id AS a, b.id AS b
  FROM rows a JOIN rows b ON a.id <> b.id AND list_cosine_similarity(a.features, b.features) >= 0.9),
reached AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a),
known AS (SELECT id, min(isfraud) AS isfraud FROM (
  SELECT {_DOCUMENT_SQL} AS id, 0 AS isfraud FROM idmeta UNION ALL SELECT {_DOCUMENT_SQL}, 1 FROM idlabel) GROUP BY id)
SELECT r.id, min(other) AS ring_id, count(*) AS ring_size, any_value(k.isfraud) AS isfraud
FROM reached r LEFT JOIN known k ON r.id = k.id GROUP BY r.id
"""
