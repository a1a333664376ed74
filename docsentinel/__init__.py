"""Fraud analytics on identity-document images, built on Spark.

The package loads image, label, metadata and embedding tables, reconciles
their ground truth, scores embeddings and images in Arrow batches, trains and
calibrates a kernel classifier, and returns audits, fraud breakdowns and
evaluation metrics as DataFrames.

Layout:

- ``sources``: table readers, declared schemas, CSV and Parquet sinks.
- ``functions``: column expressions (id cleaning, flag parsing, payload checks).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: end-to-end jobs and reports over a folder of tables.
- ``streaming``: the same validations and scores as Structured Streaming jobs.
"""

__version__ = "0.1.0"
