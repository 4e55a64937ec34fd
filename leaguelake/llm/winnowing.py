"""Document fingerprints by winnowing.

A rolling hash runs over all k-grams of characters; of every window of
consecutive hashes the smallest is kept, the rightmost one if several are equal.
Two texts that share a passage of at least ``window + gram - 1`` characters
always share a fingerprint hash, and the kept positions say where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelake.llm.columns import text_or_empty, text_slices

BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
FINGERPRINT = "hashes array<long>, positions array<int>"
BATCH_BYTES = 8 << 20


def winnow_text(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions in code points. ``gram`` and ``window`` are powers of two.

    A text shorter than a gram counts as one gram; an empty one keeps nothing.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int32)
    if len(points) < gram:
        points = np.concatenate([points, np.zeros(gram - len(points), np.uint64)])
    hashes, covered, power = points, 1, BASE
    with np.errstate(over="ignore"):
        while covered < gram:
            hashes = hashes[:-covered] * power + hashes[covered:]
            covered, power = 2 * covered, power * power
        hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
        hashes ^= hashes >> np.uint64(32)
    least, at, covered = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while covered < min(window, len(hashes)):
        step = min(covered, len(least) - 1, window - covered)
        if step == 0:
            break
        right = least[step:] <= least[:-step]
        least, at = np.where(right, least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        covered += step
    kept = at[np.flatnonzero(np.diff(at, prepend=-1))]
    return hashes[kept].view(np.int64), kept


def winnow(docs: DataFrame, columns: dict[str, str], gram: int = 8, window: int = 16) -> DataFrame:
    """Add fingerprints: ``columns`` names the text column of each new one.

    A fingerprint is a struct of kept ``hashes`` and ``positions``. Null texts count
    as empty and have empty arrays; equal texts have equal fingerprints. By default
    a shared passage of 23 characters is sure to show, so that short texts count too.
    The session's Arrow batches are set to ``BATCH_BYTES``, as fingerprints take about
    as much memory as their texts.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    @F.arrow_udf(FINGERPRINT)
    def of(texts: pa.Array) -> pa.Array:
        found = [winnow_text(t, gram, window) for part in text_slices(texts) for t in part]
        offsets = np.cumsum([0] + [len(h) for h, _ in found]).astype(np.int32)
        hashes = np.concatenate([np.empty(0, np.int64), *(h for h, _ in found)])
        positions = np.concatenate([np.empty(0, np.int32), *(p for _, p in found)])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, hashes), pa.ListArray.from_arrays(offsets, positions)],
            ["hashes", "positions"],
        )

    return docs.withColumns({to: of(text_or_empty(text)) for to, text in columns.items()})


def likeness(a: str, b: str) -> Column:
    """Shared hashes of two fingerprints over all their hashes: 0 to 1; two empty ones are alike."""
    shared, either = (F.size(f(f"{a}.hashes", f"{b}.hashes")) for f in (F.array_intersect, F.array_union))
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as ``hash@position`` entries, comma-joined in text order; the hash's upper half in hex."""
    entries = F.zip_with(
        f"{fingerprint}.hashes", f"{fingerprint}.positions",
        lambda h, p: F.concat(F.lower(F.hex(F.shiftrightunsigned(h, 32))), F.lit("@"), p.cast("string")),
    )
    return F.array_join(entries, ",")
