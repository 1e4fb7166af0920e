"""Top-k rankings.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps only its best k rows, so there is
no full sort.  A top-k per group uses ``row_number() <= k``, for which Spark
inserts a partial ``WindowGroupLimit`` before the shuffle; a hot group sends
at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), with a 1-based rank."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with a 1-based rank per group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
