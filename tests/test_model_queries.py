"""Trained-model and image queries against NumPy and stated invariants."""

import os
from dataclasses import replace

import numpy as np
import pytest
from docsentinel.plans import  reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_top_segments_come_in_order(spark, folder):
    rows = reports.top_segments(spark, folder).collect()
    order = [(-r.total, r.ethnicity, r["class"], r.eye_color) for r in rows]
    assert 0 < len(rows) <= 10 and order == sorted(order)
