"""Streams that watch uploads: arrival in any order, late rows and restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docsentinel.streaming import jobs

# All uploads and embeddings are made up for the tests.
BASE = dt.datetime(2026, 3, 1, 12, 30, tzinfo=dt.timezone.utc)


def day(n: float) -> dt.datetime:
    return BASE + dt.timedelta(days=n)


def deliver(root: str, table: str, part: int, rows: list[tuple]) -> None:
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    times = pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC"))
    names = pa.array([r[0] for r in rows], pa.string())
    if table == "idimage":
        data = pa.table({"name": names, "imageData": pa.nulls(len(rows), pa.string()), "captured_at": times})
    else:
        data = pa.table({"id": names, "captured_at": times,
                         "features": pa.array([[0.0]] * len(rows), pa.list_(pa.float32()))})
    pq.write_table(data, os.path.join(folder, f"part-{part}.parquet"))


def rows(df) -> list[tuple]:
    return sorted((r["id"], round((r["captured_at"].astimezone(dt.timezone.utc) - BASE).total_seconds() / 86400, 4))
                  for r in df.collect())


def test_alerts_come_once_whichever_upload_arrives_last(spark, scratch):
    out = f"{scratch}/out"
    run = lambda: rows(jobs.streaming_repeat_upload_alerts(spark, scratch, out))
    deliver(scratch, "idimage", 0, [("a.png", day(7)), ("a.png", day(7)), ("b.png", day(0)), ("b.jpg", day(7.0001)),
                                    (None, day(1)), ("c.png", None), ("c.png", day(1))])
    assert run() == []
    deliver(scratch, "idimage", 1, [("a.png", day(0)), ("a.png", day(7)), ("b.png", day(3)), ("c.png", day(1))])
    want = [("a", 7.0), ("b", 3.0), ("b", 7.0001)]
    assert run() == want
    assert run() == want
    deliver(scratch, "idimage", 2, [("a.png", day(-5)), ("a.png", day(8)), ("z.png", day(60))])
    want = sorted([*want, ("a", 0.0), ("a", 8.0)])
    assert run() == want
    # Older than the watermark, so it is left out and finds no state.
    deliver(scratch, "idimage", 3, [("a.png", day(9)), ("z.png", day(61))])
    assert run() == sorted([*want, ("z", 61.0)])


def test_alerts_do_not_depend_on_the_size_of_batches(spark, scratch):
    import random

    random.seed(5)
    uploads = [(f"{random.choice('aaab')}{random.randrange(3)}.png", day(random.randrange(0, 25 * 24) / 24)) for _ in range(200)]
    for part in range(5):
        deliver(scratch, "idimage", part, uploads[part * 40:part * 40 + 40])
    taken = sorted({(n[:-4], t) for n, t in uploads})
    want = [(i, round((t - BASE).total_seconds() / 86400, 4)) for i, t in taken
            if any(i == j and dt.timedelta(0) < t - u <= dt.timedelta(days=7) for j, u in taken)]
    assert rows(jobs.streaming_repeat_upload_alerts(spark, scratch, f"{scratch}/one", max_files_per_trigger=1)) == want


def test_missing_embeddings_wait_until_they_are_overdue(spark, scratch):
    out = f"{scratch}/out"
    run = lambda: rows(jobs.streaming_missing_embeddings(spark, scratch, out))
    deliver(scratch, "idimage", 0, [("a.png", day(0)), ("b.png", day(0)), ("b.png", day(0)), ("c.png", day(0)),
                                    ("d.png", day(10)), (None, day(0)), ("e.png", None)])
    deliver(scratch, "embedding_feed", 0, [("a", day(0)), ("a", day(0)), ("b", day(1)), (None, day(0)), ("e", None)])
    assert run() == []
    deliver(scratch, "embedding_feed", 1, [("c", day(0)), ("z", day(35))])
    assert run() == []
    deliver(scratch, "idimage", 1, [("z.png", day(35))])
    deliver(scratch, "embedding_feed", 2, [("y", day(36))])
    assert run() == [("b", 0.0), ("b", 0.0)]
    assert run() == [("b", 0.0), ("b", 0.0)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_missing_embeddings_of_whole_tables(spark, data_root, size):
    root = os.path.join(data_root, size)
    found = jobs.streaming_missing_embeddings(spark, root)
    uploads = jobs.captures(spark.read.parquet(f"{root}/idimage.parquet"))
    feed = spark.read.parquet(f"{root}/embedding_feed.parquet")
    every = uploads.join(feed, ["id", "captured_at"], "left_anti")
    last = min(t.agg({"captured_at": "max"}).first()[0] for t in (uploads, feed))
    due = every.where(every.captured_at < last - dt.timedelta(days=31))
    assert due.count() > 0
    assert due.exceptAll(found).count() == 0 and found.exceptAll(every).count() == 0
