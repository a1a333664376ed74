"""A score table that follows deliveries equals a full scoring of the last one."""

import datetime as dt

import numpy as np

from docsentinel.operators import refresh
from docsentinel.operators.refresh import current_scores, refresh_scores
from docsentinel.operators.scoring import DenseHead, score_vectors
from docsentinel.sources.tables import Tables

SCHEMA = "id string, captured_at timestamp, features array<float>"


def test_only_changed_days_are_scored(spark, data_root, scratch, monkeypatch):
    head = DenseHead.from_table(Tables(spark, f"{data_root}/sf0.001").head_weights)
    rng = np.random.default_rng(1)

    def row(name, day):
        # Made-up embeddings, some of them on the last second of a day.
        time = day and dt.datetime(2026, 3, day, 23, 59, 59, tzinfo=dt.timezone.utc)
        return name, time, rng.standard_normal(head.dim).astype(np.float32).tolist()

    a, b, c, d, none = row("a", 1), row("b", 2), row("c", 3), row(None, 3), row("n", None)
    changed = (*b[:2], a[2])
    deliveries = [
        ([a, a, b, c, none], {1: 1, 2: 1, 3: 1, None: 1}),
        ([none, c, a, b, a], {1: 1, 2: 1, 3: 1, None: 1}),
        ([a, changed, c, d, none], {1: 3, 2: 3, 3: 3, None: 1}),
        ([a, c, d], {1: 3, 3: 3}),
        ([], {}),
        ([b, a], {1: 6, 2: 6}),
    ]
    scored = []
    monkeypatch.setattr(refresh, "score_vectors", lambda df, h: (scored.append(df.count()), score_vectors(df, h))[1])
    for run, (rows, runs) in enumerate(deliveries, 1):
        delivered = spark.createDataFrame(rows, SCHEMA)
        days = refresh_scores(delivered, head, scratch, run)
        if run == 4:  # repeating a delivery changes nothing
            days = refresh_scores(delivered, head, scratch, run)
        assert {r.capture_day.day if r.capture_day else None for r in days.collect() if r.rows} == {
            d for d, last in runs.items() if last == run}
        got = current_scores(spark, scratch).collect()
        want = score_vectors(delivered, head).collect()
        key = lambda r: (str(r.id), round(r.probability, 12), r.label)
        assert sorted(map(key, got)) == sorted(map(key, want))
        assert {r.capture_day.day if r.capture_day else None: r.run for r in got} == runs
    assert scored == [5, 4, 2]
