"""Helpers shared by the tests: DuckDB views over the landing tables and
order-insensitive frame comparison with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_query(root: str | Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in Path(root).glob("*.parquet"):
        con.execute(f"create view {f.stem} as select * from read_parquet('{f}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, float_cols) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        vals = []
        for c, v in zip(df.columns, rec):
            v = _norm_value(v)
            if c in float_cols and v is not None:
                v = float(v)
            vals.append(v)
        rows.append(tuple(vals))

    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in r)

    return sorted(rows, key=lambda r: tuple((k[0], str(k[1])) for k in key(r)))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    """Equal as multisets; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    float_cols = {c for c in actual.columns if actual[c].dtype.kind == "f" or expected[c].dtype.kind == "f"}
    a, e = _rows(actual, float_cols), _rows(expected, float_cols)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, i, ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (c, i, ra, re_)
            else:
                assert x == y, (c, i, ra, re_)


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark result to pandas without Arrow type surprises."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
