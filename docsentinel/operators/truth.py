"""Reconciling the two truth exports with images and embeddings.

"Fraud" has three meanings in the exports and each is kept where it is used:

- ``narrow_truth``: the label export's parsed free-text flag (0 for genuine
  rows), for labelling images;
- ``wide_truth``: presence in the label export (isfraud forced to 1, genuine
  rows to 0), for the prediction reports;
- ``truth_keys``: presence in the genuine export wins (0), else 1, after id
  cleaning, for attaching labels to embeddings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from docsentinel.functions.flags import parse_fraud_flag
from docsentinel.functions.ids import clean_id, image_id, strip_ws
from docsentinel.session import cut_lineage

LABEL_EXPORT_COLUMNS = ["id", "isfraud", "fraudpattern", "birthday", "ethnicity", "class", "eye_color"]


def narrow_truth(idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """``(id, label, fraudpattern)``: parsed flags for label rows, 0 for genuine rows.

    Rows without an id are dropped; every other row stays, repeats included.
    """
    labels = idlabel.where(F.col("id").isNotNull()).select(
        "id", parse_fraud_flag("isfraud").alias("label"), "fraudpattern")
    genuine = idmeta.where(F.col("id").isNotNull()).select(
        "id", F.lit(0).alias("label"), F.lit(None).cast("string").alias("fraudpattern"))
    return labels.unionByName(genuine)


def wide_truth(idlabel: DataFrame, idmeta: DataFrame, with_source_rank: bool = False) -> DataFrame:
    """Every row of both exports with ``isfraud`` forced to 1 (label rows) or 0.

    Columns missing from one export are null on its rows.  Label-export
    columns come first, then the genuine-only ones; with ``with_source_rank``
    a ``source_rank`` of 0 (label) or 1 (genuine) records where a row came from.
    """
    labels = idlabel.withColumn("isfraud", F.lit(1))
    genuine = idmeta.withColumn("isfraud", F.lit(0))
    if with_source_rank:
        labels = labels.withColumn("source_rank", F.lit(0))
        genuine = genuine.withColumn("source_rank", F.lit(1))
    combined = labels.unionByName(genuine, allowMissingColumns=True)
    order = list(labels.columns) + [c for c in genuine.columns if c not in labels.columns]
    return combined.select(*order)


def label_images(images: DataFrame, truth: DataFrame, default_label: int | None = 0) -> DataFrame:
    """Attach truth label and pattern to every image row.

    The id is the file name with image extensions removed.  An image pairs
    with every truth row of equal id; an image with none keeps one row with a
    null pattern.  Missing or null labels become ``default_label``.
    """
    img = images.withColumn("id", image_id("name")).drop("name")
    cols = ["id"] + [c for c in img.columns if c != "id"]
    joined = img.select(*cols).join(truth.select("id", "label", "fraudpattern"), "id", "left")
    label = F.col("label") if default_label is None else F.coalesce("label", F.lit(default_label))
    return joined.withColumn("label", label.cast("int"))


def truth_keys(idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Distinct cleaned truth ids with ``isfraud``: 0 when listed as genuine, else 1.

    One row per cleaned id, so joining to it never fans out.  The result is
    stored: Spark splits the hot key of a join only if neither side is an
    aggregation.
    """
    keys = (idlabel.select(clean_id("id").alias("key"), F.lit(0).alias("is_genuine"))
            .unionByName(idmeta.select(clean_id("id").alias("key"), F.lit(1).alias("is_genuine"))))
    return cut_lineage(keys.where(F.col("key").isNotNull())
                       .groupBy("key").agg((F.lit(1) - F.max("is_genuine")).alias("isfraud")))


def attach_ground_truth(features: DataFrame, idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Embedding rows whose stripped id matches a cleaned truth id, with ``isfraud``.

    The id is stripped of white space only.  Unmatched and null-id rows are
    dropped; repeated embedding rows stay repeated.  Other columns pass through.
    """
    keys = truth_keys(idlabel, idmeta)
    f = features.withColumn("id", strip_ws("id")).where(F.col("id").isNotNull())
    joined = f.join(keys, f["id"] == keys["key"], "inner").drop("key")
    cols = ["id"] + [c for c in features.columns if c != "id"] + ["isfraud"]
    return joined.select(*cols)


def unmatched_ids(features: DataFrame, idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Embedding rows with no truth row, id as stored; complements ``attach_ground_truth``."""
    keys = idlabel.select(clean_id("id").alias("key")).union(idmeta.select(clean_id("id").alias("key")))
    f = features.withColumn("_key", strip_ws("id"))
    return f.join(keys, f["_key"] == keys["key"], "left_anti").drop("_key")


def _deletion_keys(text: Column) -> Column:
    """The text, and the text with each of its characters left out; any two within one edit share one."""
    places = F.sequence(F.lit(1), F.length(text))
    shorter = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def repair_ids(features: DataFrame, idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Truth ids that an unmatched embedding id probably stands for.

    Ids are compared without what follows their first dot, such as a leftover file
    suffix.  Returns ``id``, ``candidate_id``, ``edits`` (0 if they are then equal,
    1 if one character inserted, removed or replaced makes them so) and the
    candidate's ``isfraud``.  An id with an equal candidate lists no others, and
    ids without a candidate are left out.  Candidates meet on keys with one
    character left out, so no pair of unlike ids is formed.
    """
    stem = lambda c: F.substring_index(c, ".", 1)
    keys = truth_keys(idlabel, idmeta)
    unmatched = cut_lineage(features.select(strip_ws("id").alias("id")).where("id is not null").distinct()
                            .join(keys, F.col("id") == F.col("key"), "left_anti"))
    asked = unmatched.select("id", stem("id").alias("stem"))
    listed = keys.select(F.col("key").alias("candidate_id"), stem("key").alias("candidate_stem"), "isfraud")
    equal = cut_lineage(asked.join(listed, F.col("stem") == F.col("candidate_stem")).select(
        "id", "candidate_id", F.lit(0).alias("edits"), "isfraud"))
    met = (asked.join(equal, "id", "left_anti").withColumn("part", F.explode(_deletion_keys(F.col("stem"))))
           .join(listed.withColumn("part", F.explode(_deletion_keys(F.col("candidate_stem")))), "part")
           .where(F.levenshtein("stem", "candidate_stem") == 1))
    return equal.union(met.select("id", "candidate_id", F.lit(1), "isfraud").distinct())
