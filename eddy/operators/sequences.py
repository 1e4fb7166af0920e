"""Gaps and runs in the values of a key, without putting a whole key in one task.

Consecutive distinct times of a key are found in two levels: inside buckets of
``bucket_ms`` (a window over at most ``bucket_ms`` distinct millisecond values
per key and bucket), and across buckets from a small table holding each
bucket's first and last value.  A key with a very large share of all rows is
thus spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.timecols import clipped_difference, window_number

HOUR_MS = 3_600_000


def consecutive_gaps(df: DataFrame, key: str, time_col: str, min_gap: int, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Rows ``(key, gap_start_ms, gap_end_ms, gap_ms)`` for consecutive distinct times more than ``min_gap`` apart."""
    distinct = df.select(key, time_col).filter(F.col(time_col).isNotNull()).distinct()
    b = distinct.withColumn("_bucket", window_number(F.col(time_col), bucket_ms))
    w = Window.partitionBy(key, "_bucket").orderBy(time_col)
    inside = b.select(key, F.lag(time_col).over(w).alias("gap_start_ms"), F.col(time_col).alias("gap_end_ms"))
    inside = inside.filter(F.col("gap_start_ms").isNotNull())
    bounds = b.groupBy(key, "_bucket").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    across = bounds.select(key, F.lag("_last").over(wb).alias("gap_start_ms"), F.col("_first").alias("gap_end_ms"))
    across = across.filter(F.col("gap_start_ms").isNotNull())
    gaps = inside.unionByName(across).withColumn("gap_ms", clipped_difference(F.col("gap_end_ms"), F.col("gap_start_ms")))
    return gaps.filter(F.col("gap_ms") > min_gap).select(key, "gap_start_ms", "gap_end_ms", "gap_ms")


def with_next(df: DataFrame, key: str, order: str, marked: Column, out: str, bits: int = 12) -> DataFrame:
    """Add ``out``: the ``order`` of the next row of the same key for which ``marked`` is true, null if there is none.

    ``order`` is a whole number.  Rows are looked at in pieces of ``2 ** bits`` numbers; the
    first marked row of every piece is carried to the pieces before it.
    """
    rows = df.withColumn("_piece", F.shiftright(order, bits)).withColumn("_mark", F.when(marked, F.col(order)))
    ahead = Window.partitionBy(key, "_piece").orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    later = Window.partitionBy(key).orderBy("_piece").rowsBetween(1, Window.unboundedFollowing)
    carried = rows.groupBy(key, "_piece").agg(F.min("_mark").alias("_first")).select(key, "_piece", F.min("_first").over(later).alias("_carried"))
    found = rows.withColumn(out, F.min("_mark").over(ahead)).join(carried, [key, "_piece"])
    return found.withColumn(out, F.coalesce(out, "_carried")).drop("_piece", "_mark", "_carried")
