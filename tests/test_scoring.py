"""The dense head against NumPy, and the 0.5 and 0.9 boundaries."""

import numpy as np

from docsentinel.operators.reports import high_risk
from docsentinel.operators.scoring import DenseHead, assemble_features, score_vectors


def _head_table(spark, w1, b1, w2, b2):
    rows = [(f"fc1.{u}", 1, u, float(b1[u]), [float(x) for x in w1[u]]) for u in range(len(b1))]
    rows.append(("fc2.0", 2, 0, float(b2), [float(x) for x in w2]))
    return spark.createDataFrame(rows, "param string, layer int, unit int, bias float, weights array<float>")


def test_head_matches_numpy(spark):
    rng = np.random.default_rng(3)
    w1, b1 = rng.normal(size=(6, 4)).astype(np.float32), rng.normal(size=6).astype(np.float32)
    w2, b2 = rng.normal(size=6).astype(np.float32), np.float32(0.3)
    head = DenseHead.from_table(_head_table(spark, w1, b1, w2, b2))
    x = rng.normal(size=(50, 4)).astype(np.float32)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id int, features array<float>")
    got = score_vectors(df, head).orderBy("id").toPandas()
    h = np.maximum(0, x.astype(np.float64) @ w1.astype(np.float64).T + b1)
    p = 1 / (1 + np.exp(-(h @ w2.astype(np.float64) + float(b2))))
    assert np.allclose(got.probability.values, p, rtol=1e-12, atol=1e-15)
    assert (got.label.values == (p > 0.5)).all()


def test_exactly_half_is_not_fraud_and_exactly_09_is_not_high_risk(spark):
    head = DenseHead.from_table(_head_table(spark, np.zeros((2, 3)), np.zeros(2), np.zeros(2), 0.0))
    df = spark.createDataFrame([(1, [0.5, 1.0, -2.0])], "id int, features array<float>")
    r = score_vectors(df, head).first()
    assert r["probability"] == 0.5 and r["label"] == 0
    s = spark.createDataFrame([(1, 0.9), (2, 0.9000001), (3, float("nan"))], "id int, probability double")
    assert [r["id"] for r in high_risk(s).collect()] == [2]


def test_assembly_orders_by_numeric_suffix(spark):
    cols = [f"feat_{i}" for i in range(12)]
    shuffled = cols[::-1]
    df = spark.createDataFrame([tuple(float(c.split("_")[1]) for c in shuffled) + ("x",)],
                               ", ".join(f"{c} float" for c in shuffled) + ", id string")
    assert assemble_features(df).first()["features"] == [float(i) for i in range(12)]
