"""A written score table that follows deliveries of embeddings.

Under one folder, ``days/run=<n>`` lists the capture days that delivery n added,
changed or removed, with a digest of their rows, and ``scores/run=<n>`` has the
scores of those days.  The newest entry of a day is the one that counts.  The list
is written last and as one file, so a delivery that stops half-way leaves the
table as it was and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from docsentinel.operators.scoring import DenseHead, score_vectors
from docsentinel.session import cut_lineage

_DAYS = "capture_day date, rows long, digest_a decimal(38,0), digest_b decimal(38,0), run int"
_SCORES = "id string, probability double, label int, run int, capture_day date"


def capture_day(time: Column) -> Column:
    """The UTC date of a time, whatever time zone the session has."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def _latest_days(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    listed = spark.read.schema(_DAYS).parquet(f"{out}/days")
    if before is not None:
        listed = listed.where(F.col("run") < before)
    newest = F.max_by(F.struct("rows", "digest_a", "digest_b", "run"), "run").alias("newest")
    return listed.groupBy("capture_day").agg(newest).select("capture_day", "newest.*")


def refresh_scores(delivered: DataFrame, head: DenseHead, out: str, run: int) -> DataFrame:
    """Bring the score table under ``out`` in line with delivery ``run`` and return its changed days.

    ``delivered`` is the whole latest delivery: ``id``, ``captured_at`` and
    ``features``.  Deliveries count from 1.  Every row is read for the digests,
    but only days whose rows are new or changed are scored; rows without a
    capture time form a day of their own.  The result has ``capture_day`` and
    ``rows``, which is 0 for a day that is gone.
    """
    spark = delivered.sparkSession
    rows = delivered.select("id", "features", "captured_at", capture_day(F.col("captured_at")).alias("capture_day"))
    content = [F.col("id"), F.col("captured_at"), F.col("features")]
    digest = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("decimal(38,0)")
    found = rows.groupBy("capture_day").agg(
        F.count("*").alias("rows"), digest(*content).alias("digest_a"), digest(F.lit(1), *content).alias("digest_b"))
    known = (_latest_days(spark, out, before=run) if run > 1 else spark.createDataFrame([], _DAYS)).alias("known")
    found = found.alias("found")
    same = F.col("found.capture_day").eqNullSafe(F.col("known.capture_day"))
    values = ("rows", "digest_a", "digest_b")
    gone = known.join(found, same, "left_anti").where("rows > 0").select(
        "capture_day", F.lit(0).cast("long"), F.lit(None), F.lit(None))
    unchanged = [F.col(f"found.{v}") == F.col(f"known.{v}") for v in values]
    changed = cut_lineage(found.join(known, same & unchanged[0] & unchanged[1] & unchanged[2], "left_anti")
                          .select("capture_day", *values).union(gone))
    to_score = changed.where("rows > 0").select(F.col("capture_day").alias("day"))
    if not to_score.isEmpty():
        # There are fewer than four million dates, so the list of days always fits.
        due = rows.join(F.broadcast(to_score), F.col("capture_day").eqNullSafe(F.col("day")), "left_semi")
        (score_vectors(due, head).select("id", "probability", "label", "capture_day")
         .write.mode("overwrite").partitionBy("capture_day").parquet(f"{out}/scores/run={run}"))
    changed.coalesce(1).write.mode("overwrite").parquet(f"{out}/days/run={run}")
    return changed.select("capture_day", "rows")


def current_scores(spark: SparkSession, out: str) -> DataFrame:
    """The score table as of the latest delivery: ``id``, ``capture_day``, ``probability``,
    ``label`` and ``run``, the delivery that last changed the row's day."""
    days = _latest_days(spark, out).where("rows > 0").select(F.col("capture_day").alias("day"), F.col("run").alias("day_run"))
    scores = spark.read.schema(_SCORES).parquet(f"{out}/scores")
    newest = F.col("capture_day").eqNullSafe(F.col("day")) & (F.col("run") == F.col("day_run"))
    return scores.join(F.broadcast(days), newest, "left_semi").select("id", "capture_day", "probability", "label", "run")
