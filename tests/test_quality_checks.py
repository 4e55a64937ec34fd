"""Validity checks used by the cast audit and the quarantine, on made-up odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaguelake.functions.columns import iso_date_ok, iso_timestamp_ok, plain_decimal_ok

# Made-up values for the test: well-formed ones and near misses.
DECIMALS = [("0.3", True), ("-12", True), ("10.25", True), ("1e5", False), (" 0.3", False), ("0.3.1", False),
            ("", False), ("abc", False), (".5", False), ("5.", False)]
DATES = [("2026-04-05", True), ("2026-13-01", False), ("2026-02-30", False), ("05/04/2026", False),
         ("2026-04-05T10:00:00", False)]
STAMPS = [("2026-04-05T12:00:00.123456", True), ("2026-04-05T12:00:00Z", True), ("2026-04-05T12:00:00", True),
          ("2026-04-05", True), ("2026-04-05 12:00:00", False), ("2026-04-05T25:00:00", False),
          ("2026-04-05T12:00:00+02:00", False), ("yesterday", False)]


@pytest.mark.parametrize("check,cases", [(plain_decimal_ok, DECIMALS), (iso_date_ok, DATES),
                                         (iso_timestamp_ok, STAMPS)])
def test_checks(spark, check, cases):
    df = spark.createDataFrame(cases + [(None, None)], "v string, expected boolean")
    got = {r.v: r.ok for r in df.select("v", check(F.col("v")).alias("ok")).collect()}
    for value, expected in cases:
        assert bool(got[value]) is expected, value
