"""Pre-aggregated reports equal the row-level join they replace, however data is partitioned."""

from collections import Counter, defaultdict

from hypothesis import given, settings, strategies as st

from docsentinel.operators import reports as R

IDS = st.sampled_from(["a", "b", "c", "hot", None])
ETH = st.sampled_from(["asian", "white", " white", None])
scored_rows = st.lists(st.tuples(IDS, st.floats(0, 1, allow_nan=False)), min_size=0, max_size=40)
truth_rows = st.lists(st.tuples(IDS, ETH), min_size=0, max_size=15)


def brute_force(scored, truth):
    groups = defaultdict(lambda: [0, 0])
    for sid, p in scored:
        for tid, eth in truth:
            if sid is not None and sid == tid and eth is not None:
                groups[eth][0] += 1
                groups[eth][1] += int(p > 0.5)
    return {k: tuple(v) for k, v in groups.items()}


@settings(max_examples=15, deadline=None)
@given(scored_rows, truth_rows, st.integers(1, 5))
def test_weighted_report_equals_row_level_join(spark, scored, truth, parts):
    s = spark.createDataFrame([(i, p, int(p > 0.5)) for i, p in scored],
                              "id string, probability double, label int").repartition(parts)
    t = spark.createDataFrame(truth, "id string, ethnicity string").repartition(parts)
    out = R.fraud_rate_by(R.weighted_predictions(s, t, ["ethnicity"]), "ethnicity")
    got = {r["ethnicity"]: (r["total_docs"], r["frauds"]) for r in out.collect()}
    assert got == brute_force(scored, truth)


@settings(max_examples=10, deadline=None)
@given(scored_rows, truth_rows)
def test_label_counts_equal_row_level_join(spark, scored, truth):
    s = spark.createDataFrame([(i, p, int(p > 0.5)) for i, p in scored], "id string, probability double, label int")
    t = spark.createDataFrame(truth, "id string, ethnicity string")
    got = {r["label"]: r["doc_count"] for r in R.predicted_label_counts(R.weighted_predictions(s, t, [], [])).collect()}
    want = Counter(int(p > 0.5) for sid, p in scored for tid, _ in truth if sid is not None and sid == tid)
    assert got == dict(want)
