"""Column expressions: casts, result flags, ratios and stamp text."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoneless ISO text with six fractional digits, the raw tables' stamp format.
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO date-time with optional fraction and optional trailing Z.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(c: str | Column) -> Column:
    """Text stamp (zoneless or ending in Z) as a timestamp; the session zone is UTC."""
    return col(c).cast("timestamp")


def is_true(c: str | Column) -> Column:
    """True only for a boolean true; NULL and false give false."""
    return col(c).eqNullSafe(F.lit(True))


def is_false(c: str | Column) -> Column:
    """True only for a boolean false; NULL and true give false."""
    return col(c).eqNullSafe(F.lit(False))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    n, d = col(num), col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def flag(cond: Column) -> Column:
    """1 when cond is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def stamp_text(ts: datetime | str) -> Column:
    """A run time as the zoneless ISO text stamp the raw tables use."""
    return F.lit(format_stamp(ts))


def format_stamp(ts: datetime | str) -> str:
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")


def as_datetime(ts: datetime | str) -> datetime:
    """A UTC run time as a naive datetime (the session zone is UTC)."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def plain_decimal_ok(c: str | Column) -> Column:
    """True when text is a plain decimal number that casts to double."""
    x = col(c)
    return x.rlike(PLAIN_DECIMAL) & x.try_cast("double").isNotNull()


def iso_date_ok(c: str | Column) -> Column:
    x = col(c)
    return x.rlike(ISO_DATE) & x.try_cast("date").isNotNull()


def iso_timestamp_ok(c: str | Column) -> Column:
    x = col(c)
    return (x.rlike(ISO_DATETIME) | x.rlike(ISO_DATE)) & x.try_cast("timestamp").isNotNull()
