"""Preparation of text corpora and embeddings for training language models.

Each module holds one operator with a general interface, and a job that applies
it to the ``documents``, ``embeddings`` or ``pages`` table of a data folder.
"""
