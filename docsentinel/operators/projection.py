"""Principal components of embeddings, for explained variance and 2-D maps.

The covariance is accumulated by MLlib across executors (one pass for the
means, one for the centred Gramian, each partial sum of size d x d); the
eigendecomposition of that d x d matrix happens once on the driver.  Only
the k leading components come back, and projections are computed with
array expressions inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from docsentinel.operators.scaling import double_array


@dataclass(frozen=True)
class Components:
    """Leading principal components (columns), their variances and the data mean."""

    vectors: np.ndarray        # (d, k)
    variances: np.ndarray      # (k,), sample covariance eigenvalues
    total_variance: float      # trace of the sample covariance
    mean: np.ndarray           # (d,)
    count: int

    def project(self, features, j: int) -> Column:
        """Coordinate of each row on component ``j`` (0-based), centred on the mean."""
        f = F.col(features) if isinstance(features, str) else features
        mean, w = double_array(self.mean), double_array(self.vectors[:, j])
        terms = F.transform(f, lambda x, i: (x.cast("double") - F.element_at(mean, i + 1))
                            * F.element_at(w, i + 1))
        return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def principal_components(df: DataFrame, k: int, features: str = "features") -> Components:
    """The leading min(k, rows, dimensions) components of the sample covariance of ``features``.

    Each component's sign is fixed so that its largest-magnitude entry is
    positive, which makes coordinates repeatable across runs and libraries.
    """
    v = df.select(array_to_vector(F.col(features)).alias("v"))
    stats = v.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")).first()["s"]
    n = int(stats["count"])
    mean = stats["mean"].toArray() if n else np.zeros(0)
    total = float(np.sum(stats["variance"].toArray())) if n > 1 else 0.0
    d = len(mean)
    k = max(0, min(k, d, n))
    if n < 2 or k == 0:
        return Components(np.zeros((d, k)), np.zeros(k), total, mean, n)
    model = PCA(k=k, inputCol="v", outputCol="p").fit(v)
    vectors = model.pc.toArray()
    ratios = model.explainedVariance.toArray()
    lead = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[lead, np.arange(k)])
    signs[signs == 0] = 1.0
    return Components(vectors * signs, ratios * total, total, mean, n)
