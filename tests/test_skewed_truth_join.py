"""A document with a tenth of all rows is split over tasks where truth is attached."""

import os

import pytest
from pyspark.sql import functions as F

from docsentinel.operators.truth import attach_ground_truth, unmatched_ids
from docsentinel.sources.tables import Tables

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.shuffle.partitions": "16"}


@pytest.fixture()
def strict(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


class Skewed(Tables):
    """The data folder with one document's embeddings repeated over many files."""

    @property
    def clip_features(self):
        rows = self.read("clip_features")
        features = [F.rand(i).cast("float").alias(c) for i, c in enumerate(rows.columns[1:])]
        hot = self.spark.range(5000).select(F.lit("idc_el_9999999999").alias("id"), *features)
        return rows.union(hot).repartition(12)


@pytest.mark.parametrize("join", [
    lambda t: attach_ground_truth(t.clip_features.select("id", "feat_0"), t.idlabel, t.idmeta),
    lambda t: unmatched_ids(t.clip_features.select("id", "feat_0"), t.idlabel, t.idmeta),
])
def test_the_hot_document_is_split(strict, data_root, join):
    df = join(Skewed(strict, os.path.join(data_root, "sf0.01")))
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
