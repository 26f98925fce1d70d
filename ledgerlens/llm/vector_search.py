"""Exact top-k inner-product search by columnar branch and bound.

Queries and candidates are cut into blocks of bounded size, and every pair of blocks is searched
by its own task, so neither side is ever gathered in one place. Inside a task the candidates lie
in vertical layout, one row per dimension. Scores accumulate dimension block by dimension block;
after each one the Cauchy-Schwarz bound on the remaining mass removes the candidates that can no
longer reach a query's k best, and the survivors are compacted.

Defined cases: vectors that are null, empty, or hold null or non-finite components take no part,
nor do rows without an id; vectors of different length are never compared; a repeated id counts
once, with its largest vector; equal scores rank the smaller id first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
DIMENSIONS_PER_STEP = 16
QUERIES_PER_TILE = 16


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x), for the usable rows only."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.max("vector").alias("vector")))


def search_tile(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best candidates of each query as (query position, ids, scores).

    ``queries`` has a row per query, ``candidates`` a row per dimension and a column per vector, in
    ascending order of ``ids``. ``own`` holds the queries' ids, which are not their own answers.
    """
    live = np.arange(candidates.shape[1])
    partial = np.where(own[:, None] == ids[None, :], -np.inf, 0.0)
    steps = range(0, queries.shape[0] and queries.shape[1], DIMENSIONS_PER_STEP)
    for first in steps:
        last = first + DIMENSIONS_PER_STEP
        partial += queries[:, first:last] @ candidates[first:last, live]
        if len(live) <= k or last >= queries.shape[1]:
            continue
        query_rest = np.sqrt((queries[:, last:] ** 2).sum(axis=1))
        candidate_rest = np.sqrt((candidates[last:, live] ** 2).sum(axis=0))
        slack = np.outer(query_rest, candidate_rest) * (1 + 1e-9) + 1e-6
        kth_best = np.partition(partial - slack, len(live) - k, axis=1)[:, len(live) - k]
        survives = (partial + slack >= kth_best[:, None]).any(axis=0)
        live, partial = live[survives], partial[:, survives]
    for row, scores in enumerate(partial):
        best = np.argsort(-scores, kind="stable")[:k]
        best = best[np.isfinite(scores[best])]
        yield row, ids[live[best]], scores[best].astype(np.int64)


def _search_blocks(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id")
            ids = candidates["vec_id"].to_numpy()
            columns = np.ascontiguousarray(np.stack(candidates["vector"].to_list()).T.astype(np.float64))
            # The dimensions with the most mass first: the bound on the rest is tight early.
            order = np.argsort(-(columns ** 2).sum(axis=1))
            columns = columns[order]
            wanted = np.stack(queries["vector"].to_list()).astype(np.float64)[:, order]
            own = queries["vec_id"].to_numpy()
            for first in range(0, len(own), QUERIES_PER_TILE):
                tile = slice(first, first + QUERIES_PER_TILE)
                for row, best, scores in search_tile(wanted[tile], own[tile], columns, ids, k):
                    found.append(pd.DataFrame({"query_id": own[first + row], "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK,
                candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best candidates by inner product.

    Both inputs have the columns of ``quantized``. The number of blocks follows the row counts.
    """
    query_blocks = max(1, -(-queries.count() // query_block))
    candidate_blocks = max(1, -(-candidates.count() // candidate_block))

    def blocked(vectors: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (vectors.select("vec_id", "vector", F.size("vector").alias("dimensions"),
                               F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))

    keys = ["query_block", "candidate_block", "dimensions"]
    found = (blocked(queries, "query_block", query_blocks, "candidate_block", candidate_blocks).groupBy(*keys)
             .cogroup(blocked(candidates, "candidate_block", candidate_blocks, "query_block", query_blocks)
                      .groupBy(*keys))
             .applyInPandas(_search_blocks(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
