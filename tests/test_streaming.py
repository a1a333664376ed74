"""Streaming jobs resume from their checkpoint with no row lost or repeated."""

import os
import shutil

import pyarrow.parquet as pq

from docsentinel.plans import labelling, reports
from docsentinel.streaming import jobs


def _split_copy(src_dir: str, dst_dir: str, table: str, part: int) -> None:
    """Copy half of a table (first or second) as one file of ``dst_dir/<table>.parquet/``."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    half = data.num_rows // 2
    piece = data.slice(0, half) if part == 0 else data.slice(half)
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(piece, os.path.join(folder, f"part-{part}.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_resume_after_stop(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01")
    for name in ("head_weights", "idlabel", "idmeta"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    for table in ("idimage", "clip_features"):
        _split_copy(src, scratch, table, 0)
    out = {k: f"{scratch}/out-{k}" for k in ("val", "score", "alert", "hour", "rate")}
    jobs.streaming_image_validation(spark, scratch, out["val"])
    jobs.streaming_feature_scoring(spark, scratch, out["score"])
    jobs.hourly_intake_counts(spark, scratch, out["hour"])
    first_rate = jobs.streaming_fraud_rate_by_ethnicity(spark, scratch, out["rate"]).count()
    assert first_rate > 0
    for table in ("idimage", "clip_features"):
        _split_copy(src, scratch, table, 1)
    val = jobs.streaming_image_validation(spark, scratch, out["val"])
    scores = jobs.streaming_feature_scoring(spark, scratch, out["score"])
    alerts = jobs.streaming_high_risk_alerts(spark, scratch, out["alert"])
    hours = jobs.hourly_intake_counts(spark, scratch, out["hour"])
    rate = jobs.streaming_fraud_rate_by_ethnicity(spark, scratch, out["rate"])

    expected_val = labelling.payload_validation(spark, src)
    assert _rows(val.select("id", "n_chars", "status")) == _rows(expected_val)
    assert _rows(scores) == _rows(reports.dense_head_scoring(spark, src))
    assert alerts.count() == reports.dense_head_scoring(spark, src).where("probability > 0.9").count()
    assert hours.agg({"n_images": "sum"}).first()[0] == spark.read.parquet(
        os.path.join(src, "idimage.parquet")).where("captured_at IS NOT NULL").count()
    assert _rows(rate) == _rows(reports.fraud_rate_by_ethnicity(spark, src))


def test_hourly_counts_keep_late_rows_within_thirty_days(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up uploads: the second file arrives later, with captures 25 and 35 days
    # older than the latest capture seen in the first batch.
    base = dt.datetime(2026, 3, 1, 12, 30, tzinfo=dt.timezone.utc)
    payload = "A" * 6000

    def write(rows, part):
        folder = os.path.join(scratch, "idimage.parquet")
        os.makedirs(folder, exist_ok=True)
        table = pa.table({"name": [r[0] for r in rows], "imageData": [r[1] for r in rows],
                          "captured_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC"))})
        pq.write_table(table, os.path.join(folder, f"part-{part}.parquet"))

    write([("a.png", payload, base), ("b.png", "", base), ("c.png", payload, None)], 0)
    out = f"{scratch}/out"
    first = {(r["window_start"].day, r["status"]): r["n_images"] for r in jobs.hourly_intake_counts(spark, scratch, out).collect()}
    assert first == {(1, "ok"): 1, (1, "empty"): 1}
    write([("d.png", payload, base - dt.timedelta(days=25)), ("e.png", payload, base),
           ("f.png", payload, base - dt.timedelta(days=35))], 1)
    second = {(r["window_start"].strftime("%m-%d %H"), r["status"]): r["n_images"]
              for r in jobs.hourly_intake_counts(spark, scratch, out).collect()}
    assert second[("03-01 12", "ok")] == 2
    assert second[("03-01 12", "empty")] == 1
    assert second[((base - dt.timedelta(days=25)).strftime("%m-%d %H"), "ok")] == 1
    assert all(r["window_start"] is not None for r in jobs.hourly_intake_counts(spark, scratch, out).collect())
