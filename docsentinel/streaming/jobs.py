"""Streaming jobs over arriving image and embedding files.

Each job reads its source as a stream with a declared schema, keeps progress
in a checkpoint under its output folder and writes to a sink there.  Running
a job again with the same ``out`` resumes from the checkpoint: files already
processed are skipped and nothing is written twice.

Sinks:

- append jobs use the Parquet file sink, whose commit log makes each batch
  visible exactly once;
- aggregations that revise earlier rows write each micro-batch with
  ``foreachBatch`` to its own ``batch_id=<n>`` folder, overwriting it if the
  batch is replayed, and readers take the latest value per key.

The jobs use ``availableNow`` triggers: they process everything present and
stop, which suits scheduled runs; a continuous deployment swaps the trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docsentinel.functions.ids import image_id
from docsentinel.functions.numeric import ratio_half_up
from docsentinel.functions.payload import payload_status
from docsentinel.operators.reports import high_risk
from docsentinel.operators.scoring import DenseHead, score_vectors, score_wide
from docsentinel.operators.truth import wide_truth
from docsentinel.plans.result_sql import SCORED_CTE
from docsentinel.session import run_folder
from docsentinel.sources.tables import Tables, stream_table

LATE_DATA_TOLERANCE = "30 days"


def _append(df: DataFrame, out: str) -> DataFrame:
    q = (df.writeStream.format("parquet").outputMode("append")
         .option("path", f"{out}/sink").option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(f"{out}/sink")


def _for_each_batch(df: DataFrame, out: str, mode: str, shape) -> None:
    sink = f"{out}/sink"

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    q = (df.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def _batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All written micro-batch folders with their ``batch_id``; empty if none yet."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(f"{out}/sink")
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def validate_uploads(images: DataFrame) -> DataFrame:
    """Payload status of each upload; stateless, so it runs on streams and tables alike."""
    return images.select(image_id("name").alias("id"), "captured_at",
                         F.length("imageData").alias("n_chars"), payload_status("imageData").alias("status"))


def streaming_image_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append each arriving upload's payload status to a sink table."""
    out = out or run_folder(spark, "stream-validation")
    return _append(validate_uploads(stream_table(spark, root, "idimage")), out)


def streaming_feature_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the fixed head's score of each arriving embedding row."""
    out = out or run_folder(spark, "stream-scores")
    head = DenseHead.from_table(Tables(spark, root).head_weights)
    return _append(score_wide(stream_table(spark, root, "clip_features"), head), out)


def streaming_high_risk_alerts(spark: SparkSession, root: str, out: str | None = None,
                               threshold: float = 0.9) -> DataFrame:
    """One alert per arriving embedding row scoring strictly above ``threshold``."""
    out = out or run_folder(spark, "stream-alerts")
    head = DenseHead.from_table(Tables(spark, root).head_weights)
    scored = score_wide(stream_table(spark, root, "clip_features"), head)
    return _append(high_risk(scored, threshold=threshold).select("id", "probability"), out)


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("n_images", T.LongType())])


def hourly_intake_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Uploads per capture hour and payload status, revised as late captures arrive.

    Window state is kept until the watermark, 30 days behind the latest
    capture seen, passes the window's end, then released.  Rows without a
    capture time are left out.
    """
    out = out or run_folder(spark, "stream-hourly")
    uploads = stream_table(spark, root, "idimage").where(F.col("captured_at").isNotNull())
    counts = (uploads.withWatermark("captured_at", LATE_DATA_TOLERANCE)
              .groupBy(F.window("captured_at", "1 hour"), payload_status("imageData").alias("status"))
              .agg(F.count(F.lit(1)).alias("n_images")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "status", "n_images")

    _for_each_batch(counts, out, "update", shape)
    batches = _batches(spark, out, HOURLY_SCHEMA)
    latest = batches.groupBy("window_start", "window_end", "status").agg(
        F.max_by("n_images", "batch_id").alias("n_images"))
    return latest.select("window_start", "window_end", "status", "n_images")


TREND_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("total", T.LongType()), T.StructField("frauds", T.LongType()),
    T.StructField("fraud_rate", T.DoubleType()), T.StructField("avg_prob", T.DoubleType())])


def streaming_fraud_rate_trend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted fraud rate of the seven days from each midnight (UTC), by capture time.

    Embeddings without a capture time are left out.  Late ones revise their
    windows until the watermark, 30 days behind the latest capture seen, passes.
    """
    out = out or run_folder(spark, "stream-trend")
    head = DenseHead.from_table(Tables(spark, root).head_weights)
    arriving = stream_table(spark, root, "embedding_feed").where(F.col("captured_at").isNotNull())
    scored = score_vectors(arriving.withWatermark("captured_at", LATE_DATA_TOLERANCE), head)
    counts = (scored.groupBy(F.window("captured_at", "7 days", "1 day"))
              .agg(F.count(F.lit(1)).alias("total"), F.sum(F.col("label").cast("long")).alias("frauds"),
                   F.avg("probability").alias("avg_prob")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "total", "frauds", ratio_half_up("frauds", "total", 4).alias("fraud_rate"), "avg_prob")

    _for_each_batch(counts, out, "update", shape)
    values = [c for c in TREND_SCHEMA.names if not c.startswith("window")]
    latest = _batches(spark, out, TREND_SCHEMA).groupBy("window_start", "window_end").agg(
        F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select("window_start", "window_end", "v.*")


RATE_SCHEMA = T.StructType([
    T.StructField("ethnicity", T.StringType()), T.StructField("frauds", T.LongType()),
    T.StructField("non_frauds", T.LongType()), T.StructField("total_docs", T.LongType()),
    T.StructField("fraud_rate", T.DoubleType())])


def streaming_fraud_rate_by_ethnicity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-ethnicity predicted fraud rate, republished in full after every batch.

    The static truth side is reduced to (id, ethnicity, rows) before the
    stream joins it, so repeated truth rows multiply counts instead of rows.
    """
    out = out or run_folder(spark, "stream-ethnicity")
    t = Tables(spark, root)
    head = DenseHead.from_table(t.head_weights)
    truth = (wide_truth(t.idlabel, t.idmeta)
             .where(F.col("id").isNotNull() & F.col("ethnicity").isNotNull())
             .groupBy("id", "ethnicity").agg(F.count(F.lit(1)).alias("mult")))
    arriving = stream_table(spark, root, "clip_features").where(F.col("id").isNotNull())
    scored = score_wide(arriving, head)
    counts = (scored.join(truth, "id", "inner").groupBy("ethnicity")
              .agg(F.sum("mult").alias("total"), F.sum(F.col("mult") * F.col("label")).alias("fraud")))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("ethnicity", F.col("fraud").cast("long").alias("frauds"),
                            (F.col("total") - F.col("fraud")).cast("long").alias("non_frauds"),
                            F.col("total").cast("long").alias("total_docs"),
                            ratio_half_up("fraud", "total", 4).alias("fraud_rate"))

    _for_each_batch(counts, out, "complete", shape)
    batches = _batches(spark, out, RATE_SCHEMA)
    last = batches.agg(F.max("batch_id")).first()[0]
    latest = batches.where(F.col("batch_id") == F.lit(last)) if last is not None else batches
    return latest.select(*RATE_SCHEMA.names).orderBy(F.desc("fraud_rate"), "ethnicity")


def captures(images: DataFrame) -> DataFrame:
    """``id`` and ``captured_at`` of the uploads that have both, with a watermark."""
    return (images.select(image_id("name").alias("id"), "captured_at").where("id IS NOT NULL AND captured_at IS NOT NULL")
            .withWatermark("captured_at", LATE_DATA_TOLERANCE))


def streaming_missing_embeddings(spark: SparkSession, root: str, out: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploads for which no embedding with the same id and capture time arrives.

    Either may come first.  An upload waits in the join's state until the
    watermark, 30 days behind the latest capture of the slower stream, passes its
    capture time, and is then reported once for each time it was delivered.  After
    a restart, the watermark moves once both streams have brought new rows.
    """
    out = out or run_folder(spark, "stream-missing-embeddings")
    uploads = captures(stream_table(spark, root, "idimage", max_files_per_trigger=max_files_per_trigger))
    feed = stream_table(spark, root, "embedding_feed", max_files_per_trigger=max_files_per_trigger)
    embedded = (feed.select(F.col("id").alias("embedded_id"), F.col("captured_at").alias("embedded_at"))
                .where("embedded_id IS NOT NULL AND embedded_at IS NOT NULL")
                .withWatermark("embedded_at", LATE_DATA_TOLERANCE).dropDuplicates(["embedded_id", "embedded_at"]))
    joined = uploads.join(embedded, F.expr("id = embedded_id AND captured_at = embedded_at"), "left_outer")
    return _append(joined.where("embedded_id IS NULL").select("id", "captured_at"), out)


#: Uploads of one document at most this far apart raise an alert.
REPEAT_DAYS = 7
_REPEAT_MICROS = REPEAT_DAYS * 86_400_000_000


def _repeats(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Captures of one document and period that have an earlier one within ``REPEAT_DAYS``.

    Periods are as long as the alert reaches, so of all captures in a period only
    the first can lack an earlier one, and only the last capture of the period
    before can be near it.  The state holds these two.
    """
    if state.hasTimedOut:
        state.remove()
        return
    document, period = key[0], int(key[1])
    first, alerted, before = state.get if state.exists else (None, False, None)
    raised: list[int] = []
    for part in parts:
        earlier = part.loc[part["period_before"], "micros"]
        if len(earlier):
            before = max(int(earlier.max()), before if before is not None else int(earlier.max()))
        own = sorted(part.loc[~part["period_before"], "micros"].tolist())
        if own and (first is None or own[0] < first):
            if first is not None and not alerted:
                raised.append(first)
            first, alerted = own.pop(0), False
        raised += own
    if first is not None and not alerted and before is not None and first - before <= _REPEAT_MICROS:
        raised.append(first)
        alerted = True
    state.update((first, alerted, before))
    # No capture of this period can arrive once the watermark has passed its end.
    state.setTimeoutTimestamp(max((period + 1) * _REPEAT_MICROS // 1000, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"id": [document] * len(raised), "micros": pd.Series(raised, dtype="int64")})


def streaming_repeat_upload_alerts(spark: SparkSession, root: str, out: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each capture that follows another of the same document within seven days.

    The alert is raised by whichever of the two arrives last.  Repeated delivery
    of one capture is no repeat.  State is kept per document and week, so a
    document that is uploaded all the time is spread over tasks, and released
    once the watermark, 30 days behind the latest capture seen, has passed.
    """
    out = out or run_folder(spark, "stream-repeat-uploads")
    once = captures(stream_table(spark, root, "idimage", max_files_per_trigger=max_files_per_trigger)).dropDuplicates(
        ["id", "captured_at"])
    micros = F.unix_micros("captured_at")
    # Each capture also goes to the next period, as one of the period before.
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("period_before")
    periods = once.select("id", "captured_at", micros.alias("micros"), sides).withColumn(
        "period", F.floor(F.col("micros") / F.lit(_REPEAT_MICROS)) + F.col("period_before").cast("long"))
    alerts = periods.groupBy("id", "period").applyInPandasWithState(
        _repeats, "id string, micros long", "first long, alerted boolean, before long", "append",
        GroupStateTimeout.EventTimeTimeout)
    return _append(alerts.select("id", F.timestamp_micros("micros").alias("captured_at")), out)


STREAMING_FRAUD_RATE_TREND_SQL = """WITH units AS (
  SELECT unit, bias, weights FROM head_weights WHERE layer = 1),
top AS (SELECT bias, weights FROM head_weights WHERE layer = 2),
feed AS (SELECT row_number() OVER () AS r, captured_at, features FROM embedding_feed WHERE captured_at IS NOT NULL),
hidden AS (SELECT f.r, f.captured_at, u.unit,
    greatest(0, CAST(u.bias AS DOUBLE) + list_dot_product(CAST(u.weights AS DOUBLE[]), CAST(f.features AS DOUBLE[]))) AS h
  FROM feed f CROSS JOIN units u),
scored AS (SELECT h.r, any_value(h.captured_at) AS captured_at,
    1 / (1 + exp(-(any_value(t.bias) + sum(CAST(t.weights[h.unit + 1] AS DOUBLE) * h.h)))) AS p
  FROM hidden h CROSS JOIN top t GROUP BY h.r),
days AS (SELECT date_trunc('day', captured_at) - to_days(CAST(d AS INTEGER)) AS window_start, p
  FROM scored CROSS JOIN range(7) AS n(d))
SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_start + INTERVAL 7 DAY) AS window_end,
       count(*) AS total, count(*) FILTER (p > 0.5) AS frauds,
       floor(count(*) FILTER (p > 0.5) * 10000.0 / count(*) + 0.5) / 10000 AS fraud_rate, avg(p) AS avg_prob
FROM days GROUP BY ALL"""

_IMAGE_ID_SQL = "regexp_replace(name, '\\.jpg|\\.png', '', 'g')"
_STATUS_SQL = ("CASE WHEN imageData IS NULL OR length(imageData) = 0 THEN 'empty' "
               "WHEN length(imageData) < 5000 THEN 'too_short' ELSE 'ok' END")

STREAMING_IMAGE_VALIDATION_SQL = f"""SELECT {_IMAGE_ID_SQL} AS id, timezone('UTC', captured_at) AS captured_at,
       CAST(length(imageData) AS INTEGER) AS n_chars, {_STATUS_SQL} AS status FROM idimage"""

HOURLY_INTAKE_COUNTS_SQL = f"""SELECT timezone('UTC', date_trunc('hour', captured_at)) AS window_start,
       timezone('UTC', date_trunc('hour', captured_at) + INTERVAL 1 HOUR) AS window_end,
       {_STATUS_SQL} AS status, CAST(count(*) AS BIGINT) AS n_images
FROM idimage WHERE captured_at IS NOT NULL GROUP BY 1, 2, 3"""

STREAMING_REPEAT_UPLOAD_ALERTS_SQL = f"""WITH captures AS (
  SELECT DISTINCT {_IMAGE_ID_SQL} AS id, captured_at FROM idimage WHERE name IS NOT NULL AND captured_at IS NOT NULL),
ordered AS (SELECT *, lag(captured_at) OVER (PARTITION BY id ORDER BY captured_at) AS earlier FROM captures)
SELECT id, timezone('UTC', captured_at) AS captured_at FROM ordered WHERE captured_at - earlier <= INTERVAL 7 DAY"""

STREAMING_HIGH_RISK_ALERTS_SQL = f"""WITH {SCORED_CTE}
SELECT id, probability FROM scored WHERE probability > 0.9"""
