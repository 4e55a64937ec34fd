"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def spare_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def word_count(name: str = "text") -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.regexp_count(text_or_empty(name), F.lit(WORD)).cast("long")


def slice_bounds(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Start and stop of runs of about ``size`` bytes; a value larger than that is a run of its own."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield start, stop
        start = stop


def text_slices(texts: pa.Array, size: int = 2 << 20) -> Iterator[list]:
    """The values of a batch in order, in lists of about ``size`` bytes, to keep few Python objects at a time."""
    for start, stop in slice_bounds(texts, size):
        yield texts.slice(start, stop - start).to_pylist()
