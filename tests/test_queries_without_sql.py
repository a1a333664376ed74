"""Queries whose result SQL cannot state exactly, checked against brute force on real tables."""

import base64
import math
import os
import struct
import zlib

import duckdb
import numpy as np
import pytest

from docsentinel.plans import audits
from docsentinel.plans.exports import GROUND_TRUTH_ATTACHMENT_SQL
from docsentinel.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_distinct_documents_within_five_percent(spark, sf):
    got = audits.approx_distinct_documents(spark, sf).first()
    exact, n = duckdb.sql(
        f"SELECT count(DISTINCT regexp_replace(name, '\\.jpg|\\.png', '', 'g')), count(*) "
        f"FROM '{sf}/idimage.parquet'").fetchall()[0]
    assert got["n_images"] == n
    assert abs(got["approx_distinct_ids"] - exact) <= 0.05 * exact


def _expected_status(payload):
    """Independent status: base64 by the standard library, PNG structure by chunk walk."""
    if payload is None or payload == "":
        return "empty"
    if len(payload) % 4 or not all(c.isalnum() or c in "+/=" for c in payload) or "=" in payload.rstrip("="):
        return "bad_base64"
    data = base64.b64decode(payload)
    if not data.startswith(b"\x89PNG\r\n\x1a\n"):
        return "bad_image"
    pos, idat, seen_end = 8, b"", False
    while pos + 12 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        if pos + 12 + length > len(data):
            return "bad_image"
        if kind == b"IDAT":
            idat += data[pos + 8:pos + 8 + length]
        if kind == b"IEND":
            seen_end = True
            break
        pos += 12 + length
    if not seen_end:
        return "bad_image"
    try:
        zlib.decompress(idat)
    except zlib.error:
        return "bad_image"
    return "ok"


@pytest.mark.parametrize("slice_seconds", [600, 3600, 3 * 86400])
def test_sessions_do_not_depend_on_the_slice_length(spark, sf, slice_seconds):
    from docsentinel.operators.audit import upload_sessions
    images = Tables(spark, sf).idimage
    gap = 20 * 86400  # long enough that sessions cross many slices
    base = sorted(map(tuple, upload_sessions(images, gap, 3600).collect()), key=str)
    assert sorted(map(tuple, upload_sessions(images, gap, slice_seconds).collect()), key=str) == base
