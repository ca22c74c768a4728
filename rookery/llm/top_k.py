"""Exact top-k inner products by reading sorted lists only.

Candidates are held in blocks. A block has one list per dimension, sorted by
component, and a query reads all lists from their best end. What it has read of a
candidate bounds its score from below and above. Reading stops when few candidates
can still be among the k best, and only their scores are completed. Every block of
queries meets every block of candidates in a task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.llm.vectors import matrix, usable_vectors
from rookery.session import checkpoint_root


class SortedLists:
    """A block of candidates with its components sorted in every dimension."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.sorted = np.take_along_axis(rows, self.order, 0)

    def best(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each query's k best candidates and their scores, by score and then place.

        All queries read the lists together, so one product of matrices gives a bound
        for every query and candidate. A positive weight reads its list from the top,
        a negative one from the bottom. ``own`` is each query's own place, which takes
        no part, or -1."""
        n, width = self.rows.shape
        weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], 1)
        # What is known of each component: its value once read, the list's far end before.
        top, bottom = np.tile(self.sorted[0], (n, 1)), np.tile(self.sorted[-1], (n, 1))
        found: list = [None] * len(queries)
        open_, dims, depth, step = np.arange(len(queries)), np.arange(width), 0, max(1, n // 4)
        while len(open_):
            to = min(n, depth + step)
            top[self.order[n - to : n - depth], dims] = self.sorted[n - to : n - depth]
            bottom[self.order[depth:to], dims] = self.sorted[depth:to]
            # An unread component is no better than the last one read of its list.
            low = weights[open_] @ np.concatenate([top, bottom], 1).T
            high = weights[open_] @ np.concatenate([np.maximum(top, self.sorted[n - to]), np.minimum(bottom, self.sorted[to - 1])], 1).T
            mine = np.flatnonzero(own[open_] >= 0)
            low[mine, own[open_[mine]]] = high[mine, own[open_[mine]]] = -np.inf
            least = np.partition(low, max(0, n - k), axis=1)[:, max(0, n - k)]
            able = (high >= least[:, None]) & (high > -np.inf)
            done = able.sum(1) <= max(4 * k, n // 16) if to < n else np.full(len(open_), True)
            for at in np.flatnonzero(done):
                left = np.flatnonzero(able[at])
                score = self.rows[left] @ queries[open_[at]]
                first = np.lexsort((left, -score))[:k]
                found[open_[at]] = left[first], score[first]
            open_, depth = open_[~done], to
        return found


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, block_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """(query_id, rank, id, score): each query's k best candidates, never itself.

    Components x count as floor(scale * x), so scores are exact integers as long
    as they stay below 2**53. Equal scores rank by smaller id. Vectors that are
    null or empty or hold null or non-finite components take no part."""
    checkpoint_root(queries.sparkSession)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    asked, offered = (usable_vectors(d, id_col, vector_col).select("id", whole.alias("vector")).checkpoint() for d in (queries, candidates))
    query_blocks, blocks = (max(1, -(-d.count() // size)) for d, size in ((asked, query_rows), (offered, block_rows)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    cells = asked.select("*", own(query_blocks).alias("q"), F.lit(True).alias("asks")).withColumn("c", every(blocks)).unionByName(
        offered.select("*", own(blocks).alias("c"), F.lit(False).alias("asks")).withColumn("q", every(query_blocks))
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        ids, asks, rows = table["id"].to_numpy(), table["asks"].to_numpy(), matrix(table["vector"])
        own, out = ids[~asks], []
        if len(own):
            asked_ids = ids[asks]
            at = np.minimum(np.searchsorted(own, asked_ids), len(own) - 1)
            best = SortedLists(rows[~asks]).best(rows[asks], k, np.where(own[at] == asked_ids, at, -1))
            out = [(np.full(len(found), query), own[found], score.astype(np.int64)) for query, (found, score) in zip(asked_ids, best)]
        parts = [np.concatenate(x) for x in zip(*out)] if out else [ids[:0]] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), parts)))

    best = cells.groupBy("q", "c").applyInArrow(search, "query_id long, id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
