"""Exact nearest vectors by inner product, read from sorted lists.

The vectors are cut into blocks.  In a block every dimension has a list of its
values in order, which a query reads from the end that suits the sign of its own
component.  What has been read bounds every vector's score from below and above:
unread components lie between the list's frontier and its far end.  A query stops
reading when no vector outside a small set can still enter its best k, and that
set's scores are then computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
QUERY_ROWS = 4096
#: Shares of the lists read before bounds are compared.
DEPTHS = (0.1, 0.25, 0.5, 1.0)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  depths: tuple[float, ...] = DEPTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of query, positions of vector and scores of each query's best ``k`` others in one block.

    Components are whole numbers held as doubles, so sums below 2**53 are exact.
    Vectors with the query's own id are left out; ties go to the smaller id.
    """
    n, width = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    # positive components read the lists from the top, negative ones from the bottom
    signed = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
    open_, found = np.arange(len(queries)), []
    for depth in depths:
        read = min(n, max(k + 1, int(np.ceil(depth * n))))
        top, bottom = place >= n - read, place < read
        front_top = vectors[order[n - read], np.arange(width)]
        front_bottom = vectors[order[read - 1], np.arange(width)]
        upper = signed[open_] @ np.concatenate([np.where(top, vectors, front_top), np.where(bottom, vectors, front_bottom)], axis=1).T
        lower = signed[open_] @ np.concatenate([np.where(top, vectors, low), np.where(bottom, vectors, high)], axis=1).T
        own = query_ids[open_][:, None] == ids[None, :]
        lower[own], upper[own] = -np.inf, -np.inf
        least = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(open_), -np.inf)
        possible = (upper >= least[:, None]) & ~own
        done = np.ones(len(open_), bool) if read == n else possible.sum(axis=1) <= max(4 * k, n // 16)
        rows, columns = np.nonzero(possible[done])
        rows = open_[done][rows]
        scores = np.einsum("ij,ij->i", queries[rows], vectors[columns])
        best = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[best], columns[best], scores[best]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        found.append((rows[rank < k], columns[rank < k], scores[rank < k]))
        open_ = open_[~done]
        if not len(open_):
            break
    return tuple(np.concatenate(part) for part in zip(*found))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64) -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's ``k`` vectors of highest inner product, all if there are fewer.

    Both tables hold whole-number ids below 2**63.  A component x counts as
    ``floor(scale * x)``.  Ties go to the smaller id, and a query never finds its
    own id.  Rows whose id or vector is null, or whose vector holds a null or
    non-finite component, take no part; shorter vectors count as ending in zeros.
    Blocks of queries meet blocks of vectors, so every task's size is bounded.
    """

    def whole(df: DataFrame, rows: int, block: str) -> tuple[DataFrame, int]:
        held = df.select(F.col(id_col).cast("bigint").alias("id"), F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.when(
            ~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x * scale).cast("double"))).alias("v")).filter(
            "id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
        blocks = max(1, -(-df.count() // rows))
        return held.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    held, held_blocks = whole(vectors, BLOCK_ROWS, "block")
    asked, asked_blocks = whole(queries, QUERY_ROWS, "part")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        width = max(1, left.v.map(len).max(), right.v.map(len).max())
        q, v = (np.stack([np.pad(x, (0, width - len(x))) for x in side.v]) for side in (left, right))
        rows, columns, scores = best_in_block(q, left.id.to_numpy(), v, right.id.to_numpy(), k)
        return pd.DataFrame({"query_id": left.id.to_numpy()[rows], "id": right.id.to_numpy()[columns], "score": scores.astype("int64")})

    def spread(df: DataFrame, column: str, count: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    found = (spread(asked, "block", held_blocks).groupBy("part", "block")
             .cogroup(spread(held, "part", asked_blocks).groupBy("part", "block"))
             .applyInPandas(search, "query_id bigint, id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
