"""Newest-version selection: one row per key, by an ordering of columns.

Rows first go to the partition of their key and are numbered there, so each row is
shuffled once as it is, and no task sorts a whole input split. Columns that a later
step never reads drop out of the shuffle, and their fields out of the Parquet scan.
The number of partitions follows the number of rows: stats shrink to a fraction when
they are compressed, so partitions sized by shuffled bytes hold too many rows to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered in one partition; those with every stat take some 120 MB to sort.
PARTITION_ROWS = 250_000
# Up to so many partitions are written row by row; for more, a task holds its whole input
# split to sort it. So these are filled further before there are more of them.
PLAIN_PARTITIONS = 200
MOST_PARTITION_ROWS = 2_000_000


def partitions_for(rows: int) -> int:
    """How many partitions to deal ``rows`` to; at least two, as a single one is shuffled again for a join."""
    return max(min(2 + rows // PARTITION_ROWS, PLAIN_PARTITIONS), rows // MOST_PARTITION_ROWS)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    oldest: bool = False,
    per_column: bool = False,
    placed_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the row with the largest (or smallest) ``order``.

    Ties on the whole ordering must be identical rows for the result to be
    deterministic; callers order by enough columns to make that so. Rows are
    placed by ``placed_by``, some of the keys (default all): later steps that group
    or join by these need no second shuffle. ``per_column`` has no effect any more.
    The rows are counted first, which reads only the columns that ``df`` filters by.
    """
    ranked = [c.asc() if oldest else c.desc() for c in order]
    placed = list(placed_by or keys)  # sorted by these first, which also serves a later join by them
    sorted_by = placed + [k for k in keys if k not in placed]
    nth = F.row_number().over(Window.partitionBy(*sorted_by).orderBy(*ranked))
    newest = df.repartition(partitions_for(df.count()), *placed).withColumn("_nth", nth).where("_nth = 1")
    return newest.select(*keys, *[c for c in df.columns if c not in keys])
