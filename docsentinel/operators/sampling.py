"""Repeatable sampling and previews.

A sample is drawn by hashing each distinct id with a seed, never with
``sample()``, so the same seed picks the same ids on every run, partitioning
and cluster.  The sampled id set is capped at ``n``, which bounds what is
broadcast back to fetch the sampled rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, functions as F

def id_hash_prefix(id_col, seed: int = 42) -> Column:
    """First 16 hex digits of the md5 of ``'<seed>:<id>'``.

    Read as an unsigned integer over 2**64 this is a uniform fraction in
    [0, 1); as fixed-width lower-case hex it sorts in the same order.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), c)), 1, 16)


def fraction_threshold_hex(fraction: float) -> str:
    """Smallest 16-digit hex prefix whose fraction of 2**64 is not below ``fraction``."""
    bound = Fraction(str(fraction)) * 2 ** 64
    first_out = math.floor(bound) + (0 if bound == math.floor(bound) else 1)
    return format(min(first_out, 2 ** 64), "016x")


def sample_ids(df: DataFrame, fraction: float = 0.01, n: int = 5, seed: int = 42,
               id_col: str = "id") -> DataFrame:
    """Distinct non-null ids whose hash fraction is below ``fraction``, the ``n`` smallest.

    The comparison is exact: hash prefixes are compared as fixed-width hex.
    """
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    hashed = ids.withColumn("_h", id_hash_prefix(id_col, seed))
    if fraction < 1:
        hashed = hashed.where(F.col("_h") < F.lit(fraction_threshold_hex(fraction)))
    return hashed.orderBy("_h", id_col).limit(n).select(id_col)


def rows_of_ids(df: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose id is in ``ids`` (a bounded set, broadcast), each once."""
    return df.join(F.broadcast(ids), id_col, "left_semi")


def preview(df: DataFrame, cols: Sequence[str], n: int = 5,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols`` in a repeatable order (nulls last)."""
    order = list(order_by or cols)
    return df.select(*cols).orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)
