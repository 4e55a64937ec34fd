"""Exact top-k search by inner product, over integer vectors.

Queries meet all candidates in blocks. In a block the candidates are kept as
postings, one list of (row, weight) for each component; the queries are worked
off component by component, each adding its weighted postings to dense score
arrays. The best of each block are selected by partition and merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
# Score rows held at once within a block: 256 x 8192 x 8 bytes are 16 MB.
SCORE_ROWS = 256


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best candidates of each query: (query_id, rank, vec_id, score).

    Both tables have ``vec_id`` and ``vector`` (whole numbers; a missing tail counts
    as zeros). Ties go to the smaller id. Rows with a null id or vector take no
    part. Rows with the query's id are no candidates of it; other rows that share an
    id all are. Of queries that share an id the smallest vector counts.
    """
    asked, offered = (t.where("vec_id is not null and vector is not null").select("vec_id", "vector")
                      for t in (queries, candidates))
    asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_query, n_candidate = 1 + asked.count() // QUERY_BLOCK, 1 + offered.count() // CANDIDATE_BLOCK

    # Both sides need block numbers of one type: equal numbers of other types go to other partitions.
    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = asked.select("*", own(n_query).alias("query_block"), every(n_candidate).alias("block"))
    offered = offered.select("*", every(n_query).alias("query_block"), own(n_candidate).alias("block"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_of_block(left, right.sort_by("vec_id"), k)

    keys = ["query_block", "block"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _entries(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and weight of all components that are not zero, by component."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    weights = np.asarray(lists.flatten())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(weights)
    used = used[np.argsort(terms[used], kind="stable")]
    return rows[used], terms[used], weights[used]


def _best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    ids, asked = candidates.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(asked):
        post_row, post_term, post_weight = _entries(candidates.column("vector"))
        for at in range(0, len(asked), SCORE_ROWS):
            part = queries.slice(at, SCORE_ROWS)
            row, term, weight = _entries(part.column("vector"))
            scores = np.zeros((len(part), len(ids)), np.int64)
            for t in np.unique(term):
                mine = slice(*np.searchsorted(term, [t, t + 1]))
                posting = slice(*np.searchsorted(post_term, [t, t + 1]))
                columns = post_row[posting]
                for r, w in zip(row[mine].tolist(), weight[mine].tolist()):
                    if len(columns) == len(ids):  # every candidate is on the list, in order
                        scores[r] += w * post_weight[posting]
                    else:
                        scores[r, columns] += w * post_weight[posting]
            for query, score in zip(asked[at : at + SCORE_ROWS], scores):
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = np.partition(score[others], len(others) - k)[len(others) - k]
                    others = others[score[others] >= least]
                top = others[np.argsort(-score[others], kind="stable")][:k]  # ids ascend, so ties do
                out.append((np.full(len(top), query), ids[top], score[top]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))
