"""Comparison of a Spark result with the result of an independent DuckDB statement."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "TIMESTAMP": "timestamp",
}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]


def assert_same(spark_df, con, sql: str, tol: float = 1e-9, check_types: bool = True) -> None:
    """Same columns, types, and multiset of rows (floats within ``tol``)."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t) for t in rel.types]
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    if check_types:
        spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
        expected = [DUCK_TO_SPARK.get(t, t.lower()) for t in duck_types]
        assert spark_types == expected, list(zip(duck_cols, spark_types, expected))
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted(rows_of(rel.df()), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y, tol) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
