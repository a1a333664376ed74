"""End-to-end jobs and reports over a folder of input tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding
``<table>.parquet`` files, and returns a DataFrame; helpers that take an
already opened ``Tables`` build the shared inputs (scored embeddings,
labelled rows) the jobs start from.
"""
