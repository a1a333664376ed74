"""Principal components and standardisation against NumPy."""

import numpy as np

from docsentinel.operators.projection import principal_components


def test_components_match_numpy(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id int, features array<double>")
    comps = principal_components(df, 3)
    cov = np.cov(x.T)
    w, v = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1][:3]
    assert np.allclose(comps.variances, w[order], rtol=1e-9)
    for j, k in enumerate(order):
        ref = v[:, k] * np.sign(v[np.argmax(np.abs(v[:, k])), k])
        assert np.allclose(comps.vectors[:, j], ref, atol=1e-9)
    xs = df.select("id", comps.project("features", 0).alias("x")).orderBy("id").toPandas()
    ref = (x - x.mean(0)) @ comps.vectors[:, 0]
    assert np.allclose(xs.x.values, ref, atol=1e-9)
