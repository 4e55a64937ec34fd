"""Newest-row selection and its single-key ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leaguelake.operators.latest import latest_per_key
from leaguelake.plans.ingest import newest_order_key


def test_order_key_sorts_like_the_pair(spark):
    # Made-up stamps and fetch ids, including negative ids, extremes and a missing stamp.
    stamps = [None, dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2026, 4, 5, 12), dt.datetime(2026, 4, 5, 12, 0, 0, 1)]
    fetches = [-(2**63), -1, 0, 7, 2**63 - 1]
    rows = [(s, f) for s in stamps for f in fetches]
    df = spark.createDataFrame(rows, "ts timestamp, fetch_id long")
    got = [(r.ts, r.fetch_id) for r in df.orderBy(newest_order_key(F.col("ts"), F.col("fetch_id"))).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or dt.datetime.min, r[1]))
    assert got == expected


def test_latest_per_key_keeps_newest_and_collapses_copies(spark):
    rows = [(1, 10, 5, "a"), (1, 10, 5, "a"), (1, 10, 3, "b"), (2, 10, 1, None), (2, 11, 2, "c")]
    df = spark.createDataFrame(rows, "gw long, id long, version long, payload string")
    for per_column in (False, True):
        got = latest_per_key(df, ["gw", "id"], [F.col("version")], per_column=per_column).orderBy("gw", "id")
        assert [tuple(r) for r in got.collect()] == [(1, 10, 5, "a"), (2, 10, 1, None), (2, 11, 2, "c")]
    oldest = latest_per_key(df, ["gw", "id"], [F.col("version")], oldest=True).orderBy("gw", "id")
    assert [tuple(r) for r in oldest.collect()][0] == (1, 10, 3, "b")
