"""Comparison of Spark results with result SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("idimage", "idlabel", "idmeta", "clip_features", "embedding_feed", "head_weights")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, list):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= 1e-9 + 1e-9 * abs(b)
    return a == b


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_plain(v) for v in rec) for rec in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def assert_same(spark_df, duck_pdf: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns)
    a = [tuple(_plain(v) for v in r) for r in got.itertuples(index=False)] if ordered else rows(got)
    b = [tuple(_plain(v) for v in r) for r in duck_pdf.itertuples(index=False)] if ordered else rows(duck_pdf)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"
